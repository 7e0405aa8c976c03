"""Helpers shared by the text-corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agripanel.session import fresh_path

HELD_OUT_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` below ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared folder and return the written table.

    Later jobs read the files, so a lost executor costs a re-read, not a recomputation,
    and only the columns they need are read.
    """
    path = fresh_path(df.sparkSession, "corpus", name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no classifier learns from."""
    return F.crc32(doc_id.cast("string")) % HELD_OUT_FOLDS == 0


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(UTF-8 bytes of all texts in a row, where each text begins and the last ends), from a slice of :func:`text_slices`."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data else np.empty(0, np.uint8)
    return raw, bounds - bounds[0]


def text_slices(texts: pa.Array, most_bytes: int = 8_000_000, most_rows: int = 50_000) -> Iterator[pa.Array]:
    """Consecutive slices of a string column, each of at most ``most_bytes`` or one single longer text.

    Null texts become empty ones.  Working slice by slice bounds a task's memory
    whatever the number of rows in an Arrow batch.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + most_bytes, side="right")))
        stop = min(stop, start + most_rows)
        yield texts.slice(start, stop - start)
        start = stop


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most_rows: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(text, label) of at most ``most_rows`` labelled documents outside the held-out fold, the same ones every time."""
    usable = labels.where(F.col(label).isNotNull() & ~held_out(F.col("doc_id")))
    chosen = usable.select(F.col("doc_id").alias("labelled_id"), F.col(label).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(most_rows)
    found = docs.select(F.col(id_column).alias("labelled_id"), F.col(text_column).alias("text"))
    return found.join(F.broadcast(chosen), "labelled_id").select("text", "label")  # most_rows bounds what is sent
