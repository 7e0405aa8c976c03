"""Group documents whose 64-bit SimHash fingerprints differ in few bits.

Two fingerprints within the radius have a value halfway between them, so every fingerprint emits all
variants within half the radius, and close ones meet at a common variant.  To send little over the network, a fingerprint first
goes only to the leading bits that its variants begin with; the variants are written out there, piece by piece.
Fingerprints that meet are linked in a chain, never all with each other, and each task returns one link for each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agripanel.llm.common import read_table, store, text_slices
from agripanel.llm.components import connected_components

BITS = 64
HASH_SEED = 42
RADIUS = 4
LOWERED = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
SHINGLES_AT_ONCE = 50_000
#: Fingerprints whose variants begin alike: about ``WANTED`` are sent together, and groups of more than ``MOST`` are split again.
LEAST_BITS, WANTED, MOST = 7, 1 << 18, 1 << 20
VARIANTS_AT_ONCE = 4_000_000


def fingerprint(text: bytes, size: int = 4) -> int:
    """The SimHash of a text's ``size``-word shingles, repeats counted, letters A-Z in lower case.

    A bit is set if it is set in over half of the shingles' XXH64 hashes.  A text of fewer words is one shingle;
    a text without words has fingerprint zero.
    """
    words = text.translate(LOWERED).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    del words
    last = ends[min(size, len(ends)) - 1 :]
    counts = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(last), SHINGLES_AT_ONCE):
        stops = last[at : at + SHINGLES_AT_ONCE]
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts[at : at + len(stops)].tolist(), stops.tolist())], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int("".join("1" if 2 * c > len(last) else "0" for c in counts), 2)


def fingerprint_documents(docs: DataFrame, size: int, id_column: str, text_column: str) -> DataFrame:
    """(doc_id, print): the fingerprint of each row's text as a signed number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column(1)):
                prints = np.array([fingerprint(t, size) for t in texts.cast(pa.large_binary()).to_pylist()], np.uint64)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), pa.array(prints.view(np.int64))], names=["doc_id", "print"])
                at += len(texts)

    return docs.select(F.col(id_column).cast("long"), text_column).mapInArrow(run, "doc_id long, print long")


def flips(bits: range, most: int) -> list[int]:
    """All masks of at most ``most`` of these bits, counted from the lowest."""
    return [sum(1 << b for b in chosen) for n in range(most + 1) for chosen in combinations(bits, n)]


def join_groups(group: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """``group`` (each row's group, named by its smallest row) after linking the rows ``one`` with ``other``."""
    while True:
        a, b = group[one], group[other]
        apart = a != b
        if not apart.any():
            return group
        one, other, a, b = one[apart], other[apart], a[apart], b[apart]
        np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))
        while (group[group] != group).any():
            group = group[group]


class Meetings:
    """Finds which fingerprints of one task share a variant."""

    def __init__(self, prints: np.ndarray, radius: int):
        self.prints, self.radius = prints, radius
        self.group = np.arange(len(prints))
        self.balls: dict[tuple[int, int], np.ndarray] = {}

    def ball(self, open_bits: int, left: int) -> np.ndarray:
        if (open_bits, left) not in self.balls:
            self.balls[open_bits, left] = np.array(flips(range(open_bits), left), np.uint64)
        return self.balls[open_bits, left]

    def visit(self, rows: np.ndarray, variants: np.ndarray, left: np.ndarray, known: int) -> None:
        """Link the ``rows`` that meet, given variants that agree in the first ``known`` bits and may flip ``left`` more."""
        if len(rows) < 2:
            return
        balls = [self.ball(BITS - known, n) for n in range(self.radius // 2 + 1)]
        if known < BITS and sum(int((left == n).sum()) * len(ball) for n, ball in enumerate(balls)) > VARIANTS_AT_ONCE:
            bit = np.uint64(1 << (BITS - known - 1))
            for wanted in (np.uint64(0), bit):
                differs = (variants & bit) != wanted
                kept = ~differs | (left > 0)
                self.visit(rows[kept], np.where(differs, variants ^ bit, variants)[kept], (left - differs)[kept], known + 1)
            return
        written = [(variants[left == n, None] ^ ball).reshape(-1) for n, ball in enumerate(balls)]
        owners = np.concatenate([np.repeat(rows[left == n], len(ball)) for n, ball in enumerate(balls)])
        self.link(np.concatenate(written), owners)

    def link(self, variants: np.ndarray, owners: np.ndarray) -> None:
        ordered = np.sort(variants)
        shared = ordered[1:][ordered[1:] == ordered[:-1]]
        if not len(shared):
            return
        # Only variants that occur twice are sorted together with their owners; a table of hashes picks them, and a few others.
        slot = lambda values: (values * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)
        table = np.zeros(1 << 22, bool)
        table[slot(shared)] = True
        chosen = table[slot(variants)]
        variants, owners = variants[chosen], owners[chosen]
        order = np.argsort(variants, kind="stable")
        variants, owners = variants[order], owners[order]
        same = variants[1:] == variants[:-1]
        pairs = np.unique(owners[:-1][same] * len(self.prints) + owners[1:][same])
        one, other = pairs // len(self.prints), pairs % len(self.prints)
        near = np.bitwise_count(self.prints[one] ^ self.prints[other]) <= self.radius
        self.group = join_groups(self.group, one[near], other[near])


def close_fingerprints(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) that connect all fingerprints of the distinct column ``print`` at most ``radius`` bits apart, directly or over others."""
    if radius % 2:
        raise ValueError(f"radius must be even, not {radius}: only then do all that share a variant lie within it")
    half, count = radius // 2, prints.count()
    known = next(n for n in range(LEAST_BITS, BITS + 1) if count * len(flips(range(n), half)) <= WANTED << n or n == BITS)
    copies = _sent_to(prints.withColumn("prefix", F.lit(0).cast("long")), 0, known, half)
    links = []
    while True:
        large = store(copies.groupBy("prefix").count().where(F.col("count") > MOST).select("prefix"), "prefixes")
        done = known == BITS or large.isEmpty()
        fitting = copies if done else copies.join(large, "prefix", "left_anti")
        links.append(store(fitting.groupBy("prefix").applyInArrow(meet(known, radius), "a long, b long"), "links"))
        if done:
            return reduce(DataFrame.unionByName, links)
        more = min(8, BITS - known)
        copies = _sent_to(copies.join(large, "prefix", "left_semi"), known, more, half)
        known += more


def meet(known: int, radius: int) -> Callable[[pa.Table], pa.Table]:
    """Makes links (a, b) from each fingerprint to one of its group, given those with variants that begin with the same ``known`` bits."""

    def run(table: pa.Table) -> pa.Table:
        prints = table["print"].to_numpy().view(np.uint64)
        rest = np.uint64((1 << (BITS - known)) - 1)
        variants = (table["prefix"].to_numpy().view(np.uint64) << np.uint64(BITS - known)) | (prints & rest)
        found = Meetings(prints, radius)
        found.visit(np.arange(len(prints)), variants, radius // 2 - np.bitwise_count(prints ^ variants).astype(np.int64), known)
        linked = np.flatnonzero(found.group != np.arange(len(prints)))
        return pa.table({"a": prints[linked].view(np.int64), "b": prints[found.group[linked]].view(np.int64)})

    return run


def _sent_to(copies: DataFrame, known: int, more: int, half: int) -> DataFrame:
    """(print, prefix) for every way to lengthen the prefix by ``more`` bits with at most ``half`` bits flipped in all."""
    begins = F.shiftrightunsigned("print", BITS - known - more)
    flipped = F.shiftleft(F.col("prefix").bitwiseXOR(F.shiftrightunsigned("print", BITS - known) if known else F.lit(0)), more)
    every = F.array(*[F.lit(mask).cast("long") for mask in flips(range(more), half)])
    longer = copies.select("print", begins.alias("begins"), F.explode(F.transform(every, lambda mask: mask.bitwiseOR(flipped))).alias("flipped"))
    return longer.where(F.bit_count("flipped") <= half).select("print", F.col("begins").bitwiseXOR(F.col("flipped")).alias("prefix"))


def group_by_fingerprint(
    docs: DataFrame, size: int = 5, radius: int = RADIUS, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return doc_id, print (the fingerprint as a signed number) and component_id for every row.

    Documents are linked where their fingerprints differ in at most ``radius`` bits (an even number);
    component_id is the smallest id reachable over links.  Null texts and texts without words have fingerprint
    zero and are linked like any other.
    """
    prints = store(fingerprint_documents(docs, size, id_column, text_column), "fingerprints")
    nodes = store(prints.groupBy("print").agg(F.min("doc_id").alias("least")), "fingerprints")
    components = connected_components(close_fingerprints(nodes.select("print"), radius))
    placed = nodes.join(components.withColumnRenamed("node", "print"), "print", "left").withColumn("component", F.coalesce("component", "print"))
    placed = store(placed, "fingerprints")
    names = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    labelled = store(placed.join(names, "component").select("print", "component_id"), "fingerprints")
    return prints.join(labelled, "print").select("doc_id", "print", "component_id")


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint over four-word shingles and its group of close fingerprints."""
    groups = group_by_fingerprint(read_table(spark, data_dir, "documents"), size=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
