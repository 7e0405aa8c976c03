"""Profiling of a raw table: shape, per-column statistics, duplicates and first rows.

Per-column statistics are computed in one wide aggregate over the table and then
unpivoted, so each profile costs a single scan regardless of the column count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agripanel.functions.quantiles import column_quantiles

# Leading sort columns of the export's key order; the remaining columns follow in table order.
OBSERVATION_ORDER = ["area_code", "item_code", "element_code", "year", "released_at"]


def _floating(dt: T.DataType) -> bool:
    return isinstance(dt, (T.DoubleType, T.FloatType))


def _missing(f: T.StructField) -> Column:
    c = F.col(f.name)
    return (c.isNull() | F.isnan(c)) if _floating(f.dataType) else c.isNull()


def _present(f: T.StructField) -> Column:
    c = F.col(f.name)
    return F.when(~F.isnan(c), c) if _floating(f.dataType) else c


def _unpivot(one_row: DataFrame, fields: Sequence[T.StructField], metrics: Sequence[str]) -> DataFrame:
    """Turn ``<metric>__<column>`` columns of a one-row aggregate into one row per column."""
    structs = []
    for pos, f in enumerate(fields, start=1):
        structs.append(
            F.struct(
                F.lit(pos).alias("position"),
                F.lit(f.name).alias("column"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                *[F.col(f"{m}__{f.name}").alias(m) for m in metrics],
            )
        )
    return one_row.select(F.inline(F.array(*structs)))


def table_shape(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n_rows")).withColumn("n_columns", F.lit(len(df.columns)).cast("int"))


def column_info(df: DataFrame) -> DataFrame:
    """Position (1-based), name, simple type name and non-missing count of every column."""
    fields = df.schema.fields
    agg = df.agg(*[F.count(_present(f)).alias(f"non_null__{f.name}") for f in fields])
    return _unpivot(agg, fields, ["non_null"]).select(
        F.col("position").cast("int"), "column", "data_type", F.col("non_null").cast("bigint")
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Missing (null, or NaN in a floating column) count of each column that has any."""
    fields = df.schema.fields
    agg = df.agg(*[F.count_if(_missing(f)).alias(f"missing__{f.name}") for f in fields])
    return _unpivot(agg, fields, ["missing"]).where(F.col("missing") > 0).select("column", F.col("missing").cast("bigint"))


def _distinct_text(f: T.StructField) -> Column:
    """A column's non-missing values as exact text: one text per distinct value
    (doubles in round-trip form with negative zero folded into zero, timestamps
    to the microsecond)."""
    v = _present(f)
    if _floating(f.dataType):
        v = v + F.lit(0.0)
    return v.cast("string")


def column_profile(df: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """One quality line per column: type, present, missing, zero and distinct counts.

    Present, missing and zero counts come from one wide aggregate.  Distinct
    counts come from the unpivoted ``(column, value-as-text)`` stream: exactly,
    by counting its distinct pairs per column (one shuffle of the pairs after a
    map-side dedupe), or with ``approximate=True`` by one HyperLogLog sketch per
    column (one pass, fixed memory per column).
    """
    fields = df.schema.fields
    aggs = []
    for f in fields:
        c = F.col(f.name)
        aggs.append(F.count(_present(f)).alias(f"non_null__{f.name}"))
        aggs.append(F.count_if(_missing(f)).alias(f"missing__{f.name}"))
        if isinstance(f.dataType, T.NumericType):
            aggs.append(F.count_if(c == 0).alias(f"zeros__{f.name}"))
        else:
            aggs.append(F.lit(None).cast("bigint").alias(f"zeros__{f.name}"))
    prof = _unpivot(df.agg(*aggs), fields, ["non_null", "missing", "zeros"])
    pairs = df.select(
        F.inline(F.array(*[F.struct(F.lit(f.name).alias("column"), _distinct_text(f).alias("v")) for f in fields]))
    ).where(F.col("v").isNotNull())
    if approximate:
        counts = pairs.groupBy("column").agg(F.approx_count_distinct("v", rsd).alias("distinct"))
    else:
        counts = pairs.distinct().groupBy("column").agg(F.count(F.lit(1)).alias("distinct"))
    prof = prof.join(counts, "column", "left").withColumn("distinct", F.coalesce("distinct", F.lit(0)))
    name = "distinct_approx" if approximate else "distinct"
    return prof.select(
        "column",
        "data_type",
        F.col("non_null").cast("bigint"),
        F.col("missing").cast("bigint"),
        F.col("zeros").cast("bigint"),
        F.col("distinct").cast("bigint").alias(name),
    )


def describe_numeric(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each numeric column.

    Null and NaN are skipped.  Moments come from one wide aggregate, quartiles
    from :func:`column_quantiles`.
    """
    fields = [f for f in df.schema.fields if isinstance(f.dataType, T.NumericType) and (cols is None or f.name in cols)]
    aggs = []
    for f in fields:
        v = _present(f).cast("double")
        aggs += [
            F.count(v).alias(f"count__{f.name}"),
            F.avg(v).alias(f"mean__{f.name}"),
            F.stddev_samp(v).alias(f"std__{f.name}"),
            F.min(v).alias(f"min__{f.name}"),
            F.max(v).alias(f"max__{f.name}"),
        ]
    moments = _unpivot(df.agg(*aggs), fields, ["count", "mean", "std", "min", "max"])
    quartiles = column_quantiles(df, {f.name: _present(f) for f in fields}, [0.25, 0.5, 0.75])
    rows = [(name, *(q or [None] * 3)) for name, q in quartiles.items()]
    out = moments.join(df.sparkSession.createDataFrame(rows, "column string, q25 double, median double, q75 double"), "column")
    return out.select(
        "column",
        F.col("count").cast("bigint"),
        "mean",
        "std",
        "min",
        "q25",
        "median",
        "q75",
        "max",
    )


def duplicate_count(df: DataFrame) -> DataFrame:
    """Rows, distinct rows (nulls equal, NaNs equal) and copies beyond each first occurrence."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return per_row.agg(
        F.sum("_copies").cast("bigint").alias("n_rows"), F.count(F.lit(1)).cast("bigint").alias("n_distinct")
    ).select(
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        "n_distinct",
        (F.coalesce("n_rows", F.lit(0)) - F.col("n_distinct")).cast("bigint").alias("duplicates"),
    )


def key_order(df: DataFrame, leading: Sequence[str] = OBSERVATION_ORDER) -> list[Column]:
    """Ascending, nulls-first order on the leading key columns, then every other column."""
    rest = [c for c in df.columns if c not in leading]
    return [F.col(c).asc_nulls_first() for c in [*leading, *rest]]


def preview_rows(df: DataFrame, n: int = 5, leading: Sequence[str] = OBSERVATION_ORDER) -> DataFrame:
    """The first ``n`` rows in key order (a distributed top-n, no full sort)."""
    return df.orderBy(*key_order(df, leading)).limit(n)


def leading_nulls(df: DataFrame, leading: Sequence[str] = OBSERVATION_ORDER) -> DataFrame:
    """Columns missing (null or NaN) in the first row in key order."""
    first = preview_rows(df, 1, leading)
    flags = F.array(*[F.when(_missing(f), F.lit(f.name)) for f in df.schema.fields])
    return first.select(F.explode(flags).alias("column")).where(F.col("column").isNotNull())
