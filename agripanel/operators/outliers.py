"""Interquartile-range fences, outlier flags, sequential trimming and box-plot numbers.

Whole-table fences are two numbers per measure; they are computed by the
distributed exact-quantile pass, brought to the driver as literals and applied
as plain filter expressions, which Catalyst can push into later scans.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agripanel.functions.quantiles import column_quantiles, quantiles
from agripanel.functions.scalar import log_target
from agripanel.operators.cleaning import drop_nulls, require_rows
from agripanel.operators.features import add_codes
from agripanel.operators.reshape import pair_measures, widen_measures
from agripanel.session import cut_lineage

IQR_FACTOR = 1.5
TRIM_ORDER = ["area_harvested", "yield", "production"]


@dataclass(frozen=True)
class Fence:
    measure: str
    q1: float | None
    q3: float | None
    factor: float = IQR_FACTOR

    @property
    def iqr(self) -> float | None:
        return None if self.q1 is None else self.q3 - self.q1

    @property
    def lower(self) -> float | None:
        return None if self.q1 is None else self.q1 - self.factor * self.iqr

    @property
    def upper(self) -> float | None:
        return None if self.q1 is None else self.q3 + self.factor * self.iqr


def fence_table(df: DataFrame, cols: Sequence[str], method: str = "exact", accuracy: int | None = None) -> DataFrame:
    """``measure, q1, q3, iqr, lower, upper`` for each column with values, over all of them that are not null."""
    if method == "exact":
        found = column_quantiles(df, {c: F.col(c) for c in cols}, [0.25, 0.75])
        qs = df.sparkSession.createDataFrame([(c, *q) for c, q in found.items() if q], "measure string, q1 double, q3 double")
    else:
        long = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("v")) for c in cols])))
        qs = quantiles(long, "v", [0.25, 0.75], by=["measure"], names=["q1", "q3"], method=method, **({"accuracy": accuracy} if accuracy else {}))
    iqr = F.col("q3") - F.col("q1")
    return qs.select(
        "measure",
        "q1",
        "q3",
        iqr.alias("iqr"),
        (F.col("q1") - IQR_FACTOR * iqr).alias("lower"),
        (F.col("q3") + IQR_FACTOR * iqr).alias("upper"),
    )


def compute_fences(df: DataFrame, cols: Sequence[str], method: str = "exact", accuracy: int | None = None) -> dict[str, Fence]:
    rows = {r["measure"]: r for r in fence_table(df, cols, method, accuracy).collect()}
    return {c: Fence(c, rows[c]["q1"] if c in rows else None, rows[c]["q3"] if c in rows else None) for c in cols}


def outside(col: str, fence: Fence):
    """Strictly beyond a fence; a missing value is never an outlier."""
    if fence.q1 is None:
        return F.lit(False)
    c = F.col(col)
    return F.coalesce((c < F.lit(fence.lower)) | (c > F.lit(fence.upper)), F.lit(False))


def within(col: str, fence: Fence):
    """Inside the fences, bounds included; missing values are not within."""
    if fence.q1 is None:
        return F.lit(False)
    return F.col(col).between(F.lit(fence.lower), F.lit(fence.upper))


def flag_yield_production_outliers(long: DataFrame, method: str = "exact") -> DataFrame:
    """PAIR: yield and production per item, area and year, each flagged against the
    whole table's 1.5-IQR fences.  The joined table is written once because the
    fences and the flags both read it."""
    pair = cut_lineage(pair_measures(long))
    fences = compute_fences(pair, ["yield", "production"], method)
    return pair.withColumns(
        {"yield_outlier": outside("yield", fences["yield"]), "production_outlier": outside("production", fences["production"])}
    )


def outlier_rows(pair: DataFrame) -> DataFrame:
    """One row per true flag: a pair flagged on both measures appears twice."""
    cols = ["item", "area", "year", "yield", "production"]
    y = pair.where("yield_outlier").select(F.lit("yield").alias("measure"), *cols)
    p = pair.where("production_outlier").select(F.lit("production").alias("measure"), *cols)
    return y.unionByName(p)


def outliers_by(pair: DataFrame, measure: str, key: str) -> DataFrame:
    """Flagged rows of one measure counted per ``key`` (year or area); keys without any are absent."""
    return pair.where(F.col(f"{measure}_outlier")).groupBy(key).agg(F.count(F.lit(1)).alias("outliers"))


@dataclass(frozen=True)
class TrimStep:
    step: int
    measure: str
    lower: float | None
    upper: float | None
    rows_left: int | None = None


def trim_sequential(
    wide: DataFrame,
    cols: Sequence[str] = TRIM_ORDER,
    method: str = "exact",
    accuracy: int | None = None,
    count_rows: bool = False,
) -> tuple[DataFrame, list[TrimStep]]:
    """Trim each column in turn to its inclusive 1.5-IQR fences, each step's fences
    computed over the survivors of the step before (not fused into one pass).

    ``wide`` should be materialised (see :func:`agripanel.session.cut_lineage`):
    every step re-reads it with the earlier fences as pushed-down filters.
    """
    cond = F.lit(True)
    steps: list[TrimStep] = []
    for i, c in enumerate(cols, start=1):
        survivors = wide.where(cond)
        fence = compute_fences(survivors, [c], method, accuracy)[c]
        cond = cond & within(c, fence)
        n = wide.where(cond).count() if count_rows else None
        steps.append(TrimStep(i, c, fence.lower, fence.upper, n))
    return wide.where(cond), steps


def trimmed_table(long: DataFrame, method: str = "exact", accuracy: int | None = None) -> DataFrame:
    """The wide table trimmed measure by measure, with ``production_log``.  Raises on an empty result.

    The long table is written first, because each of the three measures reads it.
    """
    trimmed, _ = trim_sequential(cut_lineage(widen_measures(cut_lineage(long))), TRIM_ORDER, method, accuracy)
    return require_rows(drop_nulls(trimmed.withColumn("production_log", log_target("production"))), "training table")


def training_table(long: DataFrame, method: str = "exact", accuracy: int | None = None) -> DataFrame:
    """TRAINING: :func:`trimmed_table` with the dense codes of area and item over its rows."""
    return add_codes(trimmed_table(long, method, accuracy), ["area", "item"]).select(
        "area", "item", "year", "area_harvested", "yield", "production", "production_log", "encoded_area", "encoded_item"
    )


def trim_step_counts(long: DataFrame) -> DataFrame:
    """Rows left after each step of the sequential trim, with that step's fences."""
    spark = long.sparkSession
    wide = cut_lineage(widen_measures(cut_lineage(long)))
    n0 = wide.count()
    _, steps = trim_sequential(wide, TRIM_ORDER, count_rows=True)
    rows = [(0, None, None, None, n0)] + [(s.step, s.measure, s.lower, s.upper, s.rows_left) for s in steps]
    return spark.createDataFrame(rows, "step int, measure string, lower double, upper double, rows_left bigint")


def box_stats(
    df: DataFrame, by: Sequence[str], measure: str, method: str = "exact", accuracy: int | None = None,
    bounded_groups: bool = False,
) -> DataFrame:
    """Box-plot numbers of ``measure`` per group: n, quartiles, the group's own 1.5-IQR
    fences, whiskers (extreme values inside the fences, bounds included) and the
    number of values outside.

    Quartiles come from the distributed quantile pass; the whiskers and flier count
    need one more aggregate over the rows joined to their group's fences.
    """
    by = list(by)
    kwargs = {"accuracy": accuracy} if accuracy else {}
    if method == "exact":
        kwargs["bounded_groups"] = bounded_groups
    qs = quantiles(df, measure, [0.25, 0.5, 0.75], by=by, names=["q1", "median", "q3"], method=method, **kwargs)
    iqr = F.col("q3") - F.col("q1")
    fences = qs.select(
        *by, "n", "q1", "median", "q3", (F.col("q1") - IQR_FACTOR * iqr).alias("lower_fence"),
        (F.col("q3") + IQR_FACTOR * iqr).alias("upper_fence"),
    )
    v = F.col(measure)
    inside = v.between(F.col("lower_fence"), F.col("upper_fence"))
    tails = (
        df.where(v.isNotNull())
        .select(*by, measure)
        .join(fences.select(*by, "lower_fence", "upper_fence"), by)
        .groupBy(*by)
        .agg(
            F.min(F.when(inside, v)).alias("whisker_low"),
            F.max(F.when(inside, v)).alias("whisker_high"),
            F.count_if(~inside).alias("n_fliers"),
        )
    )
    return fences.join(tails, by).select(
        *by,
        F.col("n").cast("bigint"),
        "q1",
        "median",
        "q3",
        "lower_fence",
        "upper_fence",
        "whisker_low",
        "whisker_high",
        F.col("n_fliers").cast("bigint"),
    )


def box_fliers(df: DataFrame, by: Sequence[str], measure: str, stats: DataFrame) -> DataFrame:
    """Rows whose ``measure`` lies strictly beyond their own group's fences in ``stats``."""
    by = list(by)
    v = F.col(measure)
    return (
        df.join(stats.select(*by, "lower_fence", "upper_fence"), by)
        .where((v < F.col("lower_fence")) | (v > F.col("upper_fence")))
        .drop("lower_fence", "upper_fence")
    )
