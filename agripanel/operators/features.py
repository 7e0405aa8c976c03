"""Codes, ordered row numbers, hold-out split, folds and robust scaling.

Ordered numbering (codes in text order, contiguous folds) needs a global order.
:func:`global_row_index` gets it without a single-partition window: rows are
range-partitioned and sorted, each row's position inside its partition comes
from ``monotonically_increasing_id``, and each partition's offset from a
running sum over the per-partition counts (one row per partition).  The sorted
table is written first, so both passes see the same partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agripanel.functions.quantiles import column_quantiles
from agripanel.functions.scalar import is_test_row
from agripanel.session import cut_lineage

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in its lower 33 bits


def global_row_index(df: DataFrame, order: Sequence[str | Column], name: str = "row_index") -> DataFrame:
    """Add a 0-based, gap-free position in ``order`` (ascending) to every row."""
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    tagged = cut_lineage(
        ranged.withColumn("_pid", F.spark_partition_id()).withColumn(
            "_local", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
        )
    )
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: a single-task running sum is bounded by the partition count.
    offsets = sizes.select(
        "_pid",
        (F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, ["_offset"])
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_pid", "_local", "_offset")
    )


def code_lists(df: DataFrame, cols: Sequence[str], names: Sequence[str]) -> list[DataFrame]:
    """For each text column ``(col, name)``: every distinct non-null value with its 0-based rank in code-point order.

    Spark compares strings by their UTF-8 bytes, which orders them by code point.  All columns
    share one pass over ``df`` and one distributed order; the ranks are written, so that joins know
    the size of a list and broadcast a small one without shuffling the other side.
    """
    values = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("_col"), F.col(c).alias("_val")) for c in cols])))
    distinct = cut_lineage(values.where(F.col("_val").isNotNull()).distinct())
    ranked = cut_lineage(global_row_index(distinct, ["_col", "_val"], "_at"))
    first = dict(ranked.groupBy("_col").agg(F.min("_at")).collect())  # one row per column
    return [
        ranked.where(F.col("_col") == c).select(F.col("_val").alias(c), (F.col("_at") - first.get(c, 0)).cast("int").alias(n))
        for c, n in zip(cols, names, strict=True)
    ]


def dense_codes(df: DataFrame, col: str, code: str | None = None) -> DataFrame:
    """The :func:`code_lists` of one column."""
    return code_lists(df, [col], [code or f"encoded_{col}"])[0]


def add_codes(df: DataFrame, cols: Sequence[str], names: Sequence[str] | None = None) -> DataFrame:
    """Join the dense code of each text column of ``cols`` (ranked over ``df``'s own values)."""
    names = list(names) if names is not None else [f"encoded_{c}" for c in cols]
    for c, codes in zip(cols, code_lists(df, cols, names), strict=True):
        df = df.join(codes, c, "left")
    return df


class UnseenLabel(ValueError):
    """Raised when rows carry a label that a fitted code list does not know."""


def apply_encoding(df: DataFrame, codes: DataFrame, col: str, code: str | None = None) -> DataFrame:
    """Attach fitted codes (``col, code`` rows from :func:`dense_codes`) to new rows.

    A non-null label missing from the code list is an error, as with a fitted
    label encoder; the check is one anti-join against the (small) code list.
    """
    code = code or f"encoded_{col}"
    unseen = df.select(col).where(F.col(col).isNotNull()).join(codes.select(col), col, "left_anti").limit(5).collect()
    if unseen:
        raise UnseenLabel(f"unseen {col} labels: {[r[0] for r in unseen]}")
    return df.join(codes.select(col, code), col, "left")


def encode_observations(long: DataFrame) -> DataFrame:
    """Area, item and element replaced by their dense codes; year and value unchanged."""
    coded = add_codes(cut_lineage(long), ["area", "item", "element"], ["_ca", "_ci", "_ce"])
    return coded.select(
        F.col("_ca").alias("area"), F.col("_ci").alias("item"), F.col("_ce").alias("element"), "year", "value"
    )


def split_rows(df: DataFrame, keys: Sequence[str] = ("area", "item", "year")) -> DataFrame:
    """Add ``is_test``: a seeded MD5 hash of the keys, 20 % held out, independent of
    row order and partitioning."""
    return df.withColumn("is_test", is_test_row(*keys))


def assign_folds(df: DataFrame, k: int = 5, order: Sequence[str] = ("area", "item", "year")) -> DataFrame:
    """Add ``fold``: ``k`` contiguous, unshuffled blocks in ``order``; the first ``n mod k``
    blocks hold one extra row."""
    indexed = global_row_index(df, list(order), "_row")
    n = indexed.agg(F.count(F.lit(1)).alias("_n"))
    big = F.floor(F.col("_n") / k) + 1
    r = F.col("_n") % k
    cut = r * big  # rows before this index sit in the larger folds
    fold = F.when(F.col("_row") < cut, F.floor(F.col("_row") / big)).otherwise(
        r + F.floor((F.col("_row") - cut) / F.greatest(big - 1, F.lit(1)))
    )
    return indexed.crossJoin(F.broadcast(n)).withColumn("fold", fold.cast("int")).drop("_row", "_n")


SCALED_FEATURES = ["year", "area_harvested", "yield"]


def robust_scaler_stats(train: DataFrame, cols: Sequence[str] = SCALED_FEATURES) -> dict[str, tuple[float, float]]:
    """Median and interquartile range of each column over ``train`` (exact, interpolated).

    Returns ``{col: (median, scale)}`` where scale is Q3 - Q1, or 1 when that is 0.
    """
    stats = {}
    for c, quartiles in column_quantiles(train, {c: F.col(c) for c in cols}, [0.25, 0.5, 0.75]).items():
        if quartiles is None:
            raise ValueError(f"no values to scale in column {c}")
        q1, median, q3 = quartiles
        stats[c] = (median, q3 - q1 if q3 != q1 else 1.0)
    return stats


def scaled_column(c: str, median: float, scale: float) -> Column:
    return ((F.col(c).cast("double") - F.lit(median)) / F.lit(scale)).alias(f"{c}_scaled")


def apply_robust_scaling(df: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    return df.select("*", *[scaled_column(c, m, s) for c, (m, s) in stats.items()])
