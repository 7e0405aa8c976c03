"""Pack documents into fixed training windows with little padding.

Documents longer than a window give whole windows and a rest; the rests are binned
by length.  All shallow combinations of bins that fill a window are enumerated, a
non-negative least-squares fit to the length histogram says how often to repeat each,
and what rounding leaves over is packed greedily, longest first.  Only the histogram,
whose size the window fixes, reaches the driver; documents find their place by
their number within their bin.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agripanel.llm.common import read_table, store, text_slices
from agripanel.llm.encoding import TextEncoder, with_end

PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary, bin int, part int, place long"
RUNS = "run_bin int, first long, last long, first_sequence long, slot int"


def cut_documents(
    docs: DataFrame, tokenizer_path: str, window: int, end_id: int, grain: int,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Encode each document, end it with ``end_id`` and cut it every ``window`` ids.

    A piece carries its ids (unsigned 32-bit, little-endian), the bin of its length
    (``grain`` lengths to a bin) and its number within bin and task.  A null text is
    empty and still has its end id.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = TextEncoder(tokenizer_path), TaskContext.get().partitionId()
        seen = np.zeros(-(-window // grain) + 1, np.int64)
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column(1)):
                doc_ids = batch.column(0).slice(at, len(texts))
                at += len(texts)
                ids, tokens = with_end(*encoder.encode(texts), end_id)
                pieces = -(-tokens // window)
                doc = np.repeat(np.arange(len(tokens)), pieces)
                start = window * (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
                length = np.minimum(window, tokens[doc] - start)
                bins = -(-length // grain)
                order = np.argsort(bins, kind="stable")
                counts = np.bincount(bins, minlength=len(seen))
                place = np.empty(len(doc), np.int64)
                place[order] = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(seen, counts)
                seen += counts
                bounds = np.concatenate([[0], np.cumsum(length)]) * 4
                raw = pa.Array.from_buffers(pa.large_binary(), len(doc), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.take(pa.array(doc)), pa.array(start), pa.array(length), pa.array(tokens[doc]), raw.cast(pa.binary()),
                     pa.array(bins, pa.int32()), pa.array(np.full(len(doc), part), pa.int32()), pa.array(place)],
                    names=["doc_id", "start", "length", "doc_tokens", "ids", "bin", "part", "place"],
                )

    return docs.select(F.col(id_column).cast("long"), F.col(text_column)).mapInArrow(cut, PIECES)


def fillings(bins: int, depth: int) -> list[tuple[int, ...]]:
    """All non-increasing combinations of at most ``depth`` bins that add up to ``bins``."""

    def grow(left: int, most: int, parts: int) -> Iterator[tuple[int, ...]]:
        if left == 0:
            yield ()
        elif parts:
            for first in range(min(left, most), -(-left // parts) - 1, -1):
                yield from ((first, *rest) for rest in grow(left - first, first, parts - 1))

    return list(grow(bins, bins, depth))


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 with the smallest ||a x - b||, by the active-set method; few entries are not 0."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    tolerance = 1e-9 * max(1.0, float(np.abs(b).max(initial=0)))
    for _ in range(3 * a.shape[0]):
        gain = np.where(active, -np.inf, (b - a[:, active] @ x[active]) @ a)
        if gain.max(initial=-np.inf) <= tolerance:
            break
        active[np.argmax(gain)] = True
        while True:
            at = np.flatnonzero(active)
            used = a[:, at]
            solved = np.linalg.solve(used.T @ used + 1e-10 * np.eye(len(at)), used.T @ b)  # the last term keeps it solvable
            if (solved > 0).all():
                x[:] = 0
                x[at] = solved
                break
            low = solved <= 0
            step = np.min(x[at][low] / np.maximum(x[at][low] - solved[low], 1e-300))
            x[at] += step * (solved - x[at])
            active[at[x[at] <= 1e-12]] = False
            x[~active] = 0
            if not active.any():
                break
    return x


def plan_sequences(histogram: np.ndarray, depth: int) -> list[tuple[tuple[int, ...], int]]:
    """(bins that share a sequence, how many such sequences) so that every counted piece has a place.

    ``histogram[b]`` counts the pieces of bin b; the last bin fills a window.
    """
    left = histogram.astype(np.int64).copy()
    full = len(left) - 1
    plan = []
    options = fillings(full, depth)
    uses = np.zeros((full + 1, len(options)))
    for column, option in enumerate(options):
        np.add.at(uses[:, column], list(option), 1)
    repeats = np.rint(non_negative_least_squares(uses, left.astype(float))).astype(np.int64)
    for column in np.argsort(-repeats, kind="stable"):
        needs = uses[:, column].astype(np.int64)
        times = min(int(repeats[column]), int((left[needs > 0] // needs[needs > 0]).min()))
        if times > 0:
            plan.append((options[column], times))
            left -= times * needs
    while left.any():
        chosen, room, taken = [], full, np.zeros_like(left)
        while (fits := np.flatnonzero((left - taken)[: room + 1])).size:
            chosen.append(int(fits[-1]))
            taken[fits[-1]] += 1
            room -= chosen[-1]
        times = int((left[taken > 0] // taken[taken > 0]).min())
        plan.append((tuple(chosen), times))
        left -= times * taken
    return plan


def sequence_runs(spark: SparkSession, histogram: np.ndarray, depth: int) -> DataFrame:
    """Which numbers of each bin go to which sequences: a table whose size the bins bound."""
    used, sequence, rows = np.zeros_like(histogram), 0, []
    for bins, times in plan_sequences(histogram, depth):
        for slot, b in enumerate(bins):
            rows.append((b, int(used[b]), int(used[b]) + times, sequence, slot))
            used[b] += times
        sequence += times
    return spark.createDataFrame(rows, RUNS)


def pack(pieces: DataFrame, window: int = 2048, grain: int = 8, depth: int = 3) -> DataFrame:
    """Give each piece of a stored :func:`cut_documents` table its ``sequence_id`` and ``offset``.

    Offsets are gapless from 0 in every sequence; a sequence never exceeds ``window`` ids.
    With an empty table the result is empty.
    """
    counts = pieces.groupBy("bin", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("bin").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select(
        F.col("bin").alias("shift_bin"), F.col("part").alias("shift_part"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift"),
    )
    histogram = np.zeros(-(-window // grain) + 1, np.int64)
    for b, n in counts.groupBy("bin").agg(F.sum("n")).collect():
        histogram[b] = n
    runs = sequence_runs(pieces.sparkSession, histogram, depth)
    number = F.col("place") + F.col("shift")
    placed = (
        pieces.join(shifts, (F.col("bin") == F.col("shift_bin")) & (F.col("part") == F.col("shift_part")))
        .withColumn("number", number)
        .join(F.broadcast(runs), (F.col("bin") == F.col("run_bin")) & (F.col("number") >= F.col("first")) & (F.col("number") < F.col("last")))
        .withColumn("sequence_id", F.col("first_sequence") + F.col("number") - F.col("first"))
    )
    earlier = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0))).drop(
        "bin", "part", "place", "number", "slot", *shifts.columns, *(c for c in runs.columns if c != "slot")
    )


def pack_documents(
    docs: DataFrame, tokenizer_path: str, window: int = 2048, end_id: int = 1, grain: int = 8, depth: int = 3,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Tokenize and pack ``docs``: one row per piece with its ids and its place in a sequence.

    Columns: doc_id, start, length, doc_tokens, ids, ids_crc32, sequence_id, offset.  Repeated
    rows are packed as often as they occur; other columns of ``docs`` are not looked at.
    """
    pieces = store(cut_documents(docs, tokenizer_path, window, end_id, grain, id_column, text_column), "pieces")
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")), window, grain, depth)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into windows of 2,048 ids; ids are given by their checksum."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
