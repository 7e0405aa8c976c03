"""Group documents that share most of their word shingles.

Documents with equal shingle sets count as one from the start.  Fast similarity sketching
gives each set a fixed number of coordinates: in every round all shingles are thrown into
hashed bins, a bin keeps the least value of the first round that reached it, and the rounds stop once
all bins are filled.  Coordinates in bands send similar sets to common buckets, and every link
is confirmed on the full sets of both texts.  In a bucket all are first compared with one hub, then
with another; only what is still in different components after that is compared with each other,
unless single bits of much longer sketches rule a link out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agripanel.llm.common import read_table, store, text_slices
from agripanel.llm.components import connected_components
from agripanel.llm.shingles import HASH_BITS, mix, owner, shingle_sets

COORDINATES = 360
#: Longer sketches give one bit for each coordinate.
FINE_COORDINATES = 2048
HUB_TURNS = 2
SLICE = 2_000_000
SKETCHES = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"


def band_count(percent: int) -> int:
    """The fewest bands that a pair of this similarity misses altogether with a chance below 1 in 50 million: 60 for 80 percent."""
    for rows in (6, 5, 4, 3, 2, 1):
        if (1 - (percent / 100) ** rows) ** (COORDINATES // rows) < 2e-8:
            return COORDINATES // rows
    raise ValueError(f"percent must be at least 5, not {percent}")


def most_different(percent: int) -> int:
    """How many bits of long sketches differ at most, but for 1 in 10 million pairs of this similarity: 275 for 80 percent."""
    share = (1 - percent / 100) / 2
    return math.ceil(FINE_COORDINATES * share + 5.17 * math.sqrt(FINE_COORDINATES * share * (1 - share)))


def sketch(keys: np.ndarray, texts: int, coordinates: int) -> np.ndarray:
    """The similarity sketch of each text's shingles (from ``shingle_sets``), one row per text.

    Rows of texts without shingles keep the greatest value everywhere.
    """
    low = np.uint64((1 << 40) - 1)
    values = np.full((texts, coordinates), np.iinfo(np.uint64).max, np.uint64)
    text, hashes = owner(keys), keys & np.uint64((1 << HASH_BITS) - 1)
    for turn in range(2 * coordinates):
        drawn = mix(hashes + np.uint64(((turn + 1) * 0x9E3779B97F4A7C15) % (1 << 64)))
        ranked = (drawn & low) | np.uint64(turn << 40)
        bins = (drawn >> np.uint64(40)).astype(np.int64) % coordinates if turn < coordinates else turn - coordinates
        np.minimum.at(values.reshape(-1), text * coordinates + bins, ranked)
        filled = (values != np.iinfo(np.uint64).max).all(axis=1)
        if filled.any():
            going = ~filled[text]
            text, hashes = text[going], hashes[going]
        if not len(text):
            break
    return values


def band_keys(values: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key for each band of coordinates of each sketch; equal keys mean equal bands."""
    grouped = values.reshape(len(values), bands, -1)
    total = np.broadcast_to(np.arange(bands, dtype=np.uint64), grouped.shape[:2]).copy()
    for k in range(grouped.shape[2]):
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + grouped[:, :, k])
    return total.view(np.int64)


def sketch_documents(docs: DataFrame, size: int, bands: int, id_column: str, text_column: str) -> DataFrame:
    """For each row: its number of distinct shingles, a 128-bit fingerprint of the set and its band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column(1), SLICE):
                ids = batch.column(0).slice(at, len(texts))
                at += len(texts)
                keys = shingle_sets(texts, size)
                text, hashes = owner(keys), keys & np.uint64((1 << HASH_BITS) - 1)
                counts = np.bincount(text, minlength=len(texts))
                prints = np.zeros((2, len(texts)), np.uint64)
                for k in range(2):
                    np.add.at(prints[k], text, mix(hashes + np.uint64((k + 1) << 50)))
                values = sketch(keys, len(texts), COORDINATES)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(counts), *(pa.array(p.view(np.int64)) for p in prints), _lists(band_keys(values, bands))],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "bands"],
                )

    return docs.select(F.col(id_column).cast("long"), text_column).mapInArrow(run, SKETCHES)


def fine_sketches(texts: DataFrame, size: int) -> DataFrame:
    """(node, bits): one bit of each of ``FINE_COORDINATES`` sketch coordinates of each text, packed into 64-bit numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for some in text_slices(batch.column(1), SLICE, most_rows=2_000):
                values = sketch(shingle_sets(some, size), len(some), FINE_COORDINATES)
                bits = np.packbits((mix(values) & np.uint64(1)).astype(np.uint8), axis=1).view(np.int64)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(some)), _lists(bits)], names=["node", "bits"])
                at += len(some)

    return texts.select("node", "text").mapInArrow(run, "node long, bits array<long>")


def _lists(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.reshape(-1)))


def confirm_links(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose texts share at least ``percent`` of all their distinct shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for left in text_slices(batch.column(2), SLICE):
                some = batch.slice(at, len(left))
                at += len(left)
                first = shingle_sets(left, size)
                second = np.concatenate([_numbered(keys, start) for start, keys in _sets(some.column(3), size)])
                shared = np.bincount(owner(np.intersect1d(first, second, assume_unique=True)), minlength=len(left))
                both = np.bincount(owner(first), minlength=len(left)) + np.bincount(owner(second), minlength=len(left)) - shared
                alike = pa.array((100 * shared >= percent * both) & (shared > 0))
                yield pa.RecordBatch.from_arrays([some.column(0).filter(alike), some.column(1).filter(alike)], names=["a", "b"])

    first = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    return pairs.select("a", "b").join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def _sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    at = 0
    for some in text_slices(texts, SLICE):
        yield at, shingle_sets(some, size)
        at += len(some)


def _numbered(keys: np.ndarray, start: int) -> np.ndarray:
    return keys + np.uint64(start << HASH_BITS)


def group_near_duplicates(
    docs: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return doc_id, n_shingles and component_id (the smallest id reachable over links) for every row.

    Two documents are linked where their sets of distinct ``size``-word shingles have at least ``percent`` of
    their union in common.  Null texts and texts without words have no shingles and no links.
    Rows with the same id count as one document.
    """
    sketches = store(sketch_documents(docs, size, band_count(percent), id_column, text_column), "sketches")
    some = sketches.where("n_shingles > 0")
    sets = store(some.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("node")), "sets")
    chosen = some.join(sets.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    buckets = chosen.select(F.explode("bands").alias("bucket"), F.col("doc_id").alias("node"), F.col("n_shingles").alias("n"))
    components = docs.sparkSession.createDataFrame([], "node long, component long")
    texts = None
    for turn in range(HUB_TURNS):
        buckets = store(_with_hubs(buckets, components, turn), "buckets")
        if texts is None:
            candidates = buckets.select("node").distinct()
            texts = docs.select(F.col(id_column).cast("long").alias("node"), F.col(text_column).alias("text"))
            texts = store(texts.join(candidates, "node", "left_semi").dropDuplicates(["node"]), "texts")
        spokes = buckets.where((F.col("component") != F.col("hub.component")) & _close(F.col("n"), F.col("hub.n"), percent))
        links = confirm_links(_pairs(F.col("hub.node"), F.col("node"), spokes), texts, size, percent)
        components = store(connected_components(_stars(components).unionByName(links)), "components")

    rest = store(_with_hubs(buckets, components, 0).drop("hub"), "buckets")
    unsettled = texts.join(rest.select("node").distinct(), "node", "left_semi")
    rest = rest.join(store(fine_sketches(unsettled, size), "fine_sketches"), "node").join(chosen.select(F.col("doc_id").alias("node"), "bands"), "node")
    other = rest.select("bucket", *(F.col(c).alias(f"{c}_b") for c in ("node", "n", "component", "bits", "bands")))
    words = range(FINE_COORDINATES // 64)
    different = sum((F.bit_count(F.col("bits")[i].bitwiseXOR(F.col("bits_b")[i])) for i in words), F.lit(0))
    first_shared = F.array_min(F.array_intersect("bands", "bands_b")) == F.col("bucket")  # a pair counts once, not in every bucket it shares
    apart = rest.join(other, "bucket").where(
        (F.col("node") < F.col("node_b")) & (F.col("component") != F.col("component_b")) & _close(F.col("n"), F.col("n_b"), percent) & (different <= most_different(percent)) & first_shared
    )
    links = confirm_links(_pairs(F.col("node"), F.col("node_b"), apart), texts, size, percent)
    components = store(connected_components(_stars(components).unionByName(links)), "components")

    labelled = sets.join(components, "node", "left").select("set_a", "set_b", F.coalesce("component", "node").alias("component"))
    return sketches.join(labelled, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id")
    )


def _close(n: Column, m: Column, percent: int) -> Column:
    """Whether sets of these sizes can have ``percent`` of their union in common."""
    return F.least(n, m) * 100 >= F.greatest(n, m) * percent


def _pairs(one: Column, other: Column, rows: DataFrame) -> DataFrame:
    return rows.select(F.least(one, other).alias("a"), F.greatest(one, other).alias("b")).distinct()


def _stars(components: DataFrame) -> DataFrame:
    return components.select(F.col("component").alias("a"), F.col("node").alias("b"))


def _with_hubs(buckets: DataFrame, components: DataFrame, turn: int) -> DataFrame:
    """The rows of buckets whose members are in several components, with their component and this turn's hub.

    First the smallest id is the hub, which many buckets share; later turns draw one for each bucket.
    """
    rows = buckets.select("bucket", "node", "n").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    rank = F.xxhash64("bucket", "node", F.lit(turn)) if turn else F.col("node")
    hubs = rows.groupBy("bucket").agg(
        F.min(F.struct(rank.alias("rank"), "node", "n", "component")).alias("hub"), F.min("component").alias("lowest"), F.max("component").alias("highest")
    )
    return rows.join(hubs.where("lowest < highest").select("bucket", "hub"), "bucket")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near copies by four-word shingles, and whether it is the one to keep."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"), size=4)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
