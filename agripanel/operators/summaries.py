"""Frequencies, totals, yearly aggregates, rankings and per-area views.

All aggregates are grouped Spark aggregates with map-side partial aggregation,
so a hot key (one item holding a large share of rows) is pre-reduced in every
task before the shuffle.  Rankings are distributed top-k (``limit`` after
``orderBy`` plans as TakeOrderedAndProject); per-group rankings filter a
``row_number`` window, which Spark limits per group before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agripanel.functions.quantiles import quantiles
from agripanel.functions.scalar import forecast_horizon, scale_units
from agripanel.operators.reshape import filter_element, pivot_table, slice_rows


def row_counts(long: DataFrame, key: str) -> DataFrame:
    """Rows per distinct ``key`` (exact text), repeats counted."""
    return long.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))


def frequency_extremes(freq: DataFrame, key: str) -> DataFrame:
    """Most and least frequent ``key``; ties go to the value that sorts first."""
    n = F.col("row_count")
    return freq.agg(
        F.min_by(F.col(key), F.struct(-n, F.col(key))).alias(f"most_{key}"),
        F.max(n).alias("most_rows"),
        F.min_by(F.col(key), F.struct(n, F.col(key))).alias(f"least_{key}"),
        F.min(n).alias("least_rows"),
    )


def ranked(df: DataFrame, order: Sequence[Column], k: int, cols: Sequence[str]) -> DataFrame:
    """Top ``k`` rows in ``order`` with a 1-based ``rank``; ``order`` must make rows unique."""
    top = df.orderBy(*order).limit(k)
    # The window runs over at most k rows.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *cols)


def top_by_count(freq: DataFrame, key: str, k: int = 10) -> DataFrame:
    return ranked(freq, [F.desc("row_count"), F.asc(key)], k, [key, "row_count"])


def area_item_totals(long: DataFrame) -> DataFrame:
    """Sum of value per area and item over every element (units mixed on purpose)."""
    return long.groupBy("area", "item").agg(F.sum("value").alias("total"))


def top_area_items(long: DataFrame, k: int = 15) -> DataFrame:
    return ranked(area_item_totals(long), [F.desc("total"), F.asc("area"), F.asc("item")], k, ["area", "item", "total"])


def pivot_top_area_items(long: DataFrame, k: int = 15) -> DataFrame:
    """Area-by-item matrix of the ``k`` largest area-item totals; other cells are null."""
    top = top_area_items(long, k)
    return pivot_table(top, "area", "item", "total")


def yearly_area_harvested(long: DataFrame) -> DataFrame:
    return filter_element(long, "Area harvested").groupBy("year").agg(
        scale_units(F.sum("value"), 1e7).alias("area_harvested_1e7_ha")
    )


def yearly_mean_yield(long: DataFrame) -> DataFrame:
    return filter_element(long, "Yield").groupBy("year").agg(F.avg("value").alias("mean_yield"))


def yearly_production(long: DataFrame) -> DataFrame:
    return filter_element(long, "Production").groupBy("year").agg(F.sum("value").alias("production"))


def yearly_production_by(long: DataFrame, key: str) -> DataFrame:
    """Production per year and ``key`` (item or area)."""
    return filter_element(long, "Production").groupBy("year", key).agg(F.sum("value").alias("production"))


def yearly_element_summary(long: DataFrame) -> DataFrame:
    """Area harvested, mean yield and production per year side by side.

    One aggregate with conditional sums replaces three aggregates and two joins:
    each year's figures come from the same grouped pass.
    """
    e = F.col("element")
    v = F.col("value")
    out = long.where(e.isin("Area harvested", "Yield", "Production")).groupBy("year").agg(
        F.sum(F.when(e == "Area harvested", v)).alias("_ah"),
        F.count_if(e == "Area harvested").alias("_nah"),
        F.avg(F.when(e == "Yield", v)).alias("mean_yield"),
        F.sum(F.when(e == "Production", v)).alias("_p"),
        F.count_if(e == "Production").alias("_np"),
    )
    return out.select(
        "year",
        F.when(F.col("_nah") > 0, scale_units("_ah", 1e7)).alias("area_harvested_1e7_ha"),
        "mean_yield",
        F.when(F.col("_np") > 0, F.col("_p")).alias("production"),
    )


def year_matrix(long: DataFrame, key: str, values: Sequence | None = None) -> DataFrame:
    """Year-by-``key`` matrix of production totals, one column per key value."""
    return pivot_table(yearly_production_by(long, key), "year", key, "production", values)


# ---------------------------------------------------------------- training-table views


def production_by_area(training: DataFrame, item: str | None = None) -> DataFrame:
    return slice_rows(training, item=item).groupBy("area").agg(F.sum("production").alias("production"))


def top_producers(training: DataFrame, k: int = 15, item: str | None = None) -> DataFrame:
    return ranked(production_by_area(training, item), [F.desc("production"), F.asc("area")], k, ["area", "production"])


def top_producers_by_item(training: DataFrame, k: int = 15) -> DataFrame:
    """For every item, its ``k`` largest producing areas, ranked."""
    per = training.groupBy("item", "area").agg(F.sum("production").alias("production"))
    w = Window.partitionBy("item").orderBy(F.desc("production"), F.asc("area"))
    return per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "item", F.col("rank").cast("int"), "area", "production"
    )


def scorable_areas(training: DataFrame) -> DataFrame:
    """Distinct areas with their position in code-point order (equal to ``encoded_area``)."""
    return training.select(F.col("encoded_area").alias("position"), "area").distinct().select(
        F.col("position").cast("int"), "area"
    )


def items_by_area(training: DataFrame) -> DataFrame:
    return training.groupBy("area", "item").agg(F.count_distinct("year").alias("n_years"))


def year_range(training: DataFrame) -> DataFrame:
    """First and last year, and the single-year and multi-year forecast horizons."""
    r = training.agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    return r.select(
        F.col("first_year").cast("int"),
        F.col("last_year").cast("int"),
        forecast_horizon("last_year", False).alias("horizon"),
        forecast_horizon("last_year", True).alias("future_horizon"),
    )


def median_area_harvested(training: DataFrame, method: str = "exact") -> DataFrame:
    """Median area harvested per area and item.  A pair has at most one row per year
    and revision, so its values fit one aggregation buffer."""
    kwargs = {"bounded_groups": True} if method == "exact" else {}
    q = quantiles(training, "area_harvested", [0.5], by=["area", "item"], names=["median_area_harvested"], method=method, **kwargs)
    return q.select("area", "item", "median_area_harvested")


def median_yield_by_item(training: DataFrame, method: str = "exact") -> DataFrame:
    """Median yield per item over all areas; items can be very large, so the exact
    median uses the skew-safe distributed quantile pass."""
    q = quantiles(training, "yield", [0.5], by=["item"], names=["median_yield"], method=method)
    return q.select("item", "median_yield")


def scenario_defaults(training: DataFrame) -> DataFrame:
    """The default what-if row of every scorable area and item pair."""
    pairs = training.select("area", "item", "encoded_area", "encoded_item").distinct()
    last = training.agg(F.max("year").cast("int").alias("year"))
    return (
        pairs.join(median_area_harvested(training), ["area", "item"], "left")
        .join(median_yield_by_item(training), "item", "left")
        .crossJoin(F.broadcast(last))
        .select(
            "area",
            "item",
            "year",
            F.col("median_area_harvested").alias("area_harvested"),
            F.col("median_yield").alias("yield"),
            "encoded_area",
            "encoded_item",
        )
    )


def area_scatter_points(training: DataFrame, area: str) -> DataFrame:
    return slice_rows(training, area=area).select("item", "year", "area_harvested", "production")
