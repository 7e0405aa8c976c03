"""Year-over-year change on a shared year axis, mean growth and growth rankings.

The year axis is the list of distinct years present in the input, so a year
missing for every series is bridged, while a year missing for one series breaks
that series' chain.  ``lag`` over a per-series window finds the series' own
previous year; the change counts only when it equals the axis' previous year.
A series holds at most one row per year, so the windows stay small even for the
largest item.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agripanel.operators.reshape import filter_element
from agripanel.operators.summaries import ranked


def year_axis(yearly: DataFrame) -> DataFrame:
    """``year, prev_axis_year`` over the distinct years (a calendar-bounded table)."""
    years = yearly.select("year").distinct()
    return years.select("year", F.lag("year").over(Window.orderBy("year")).alias("prev_axis_year"))


def yoy_change(yearly: DataFrame, keys: Sequence[str], value: str = "production") -> DataFrame:
    """Add ``change``: value minus the series' value in the axis year just before."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("year")
    axis = year_axis(yearly)
    with_prev = yearly.select(
        *keys, "year", value, F.lag("year").over(w).alias("_py"), F.lag(value).over(w).alias("_pv")
    ).join(F.broadcast(axis), "year")
    change = F.when(F.col("_py") == F.col("prev_axis_year"), F.col(value) - F.col("_pv"))
    return with_prev.select(*keys, "year", value, change.alias("change"))


def yearly_production_series(long: DataFrame, keys: Sequence[str]) -> DataFrame:
    return filter_element(long, "Production").groupBy(*keys, "year").agg(F.sum("value").alias("production"))


def mean_growth(long: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mean of the non-null year-over-year production changes per series."""
    return mean_change(yearly_production_series(long, keys), keys)


def mean_change(yearly: DataFrame, keys: Sequence[str]) -> DataFrame:
    """As :func:`mean_growth`, from one ``production`` figure per series and year."""
    return yoy_change(yearly, keys).groupBy(*keys).agg(F.count("change").alias("n_changes"), F.avg("change").alias("mean_growth"))


def growth_ranking(growth: DataFrame, key: str, direction: str, k: int = 5) -> DataFrame:
    """Rank series by mean growth.

    ``rising``: positive growth, largest first.  ``falling``: negative growth taken
    from the top of the descending list, i.e. the mildest declines first.
    ``steepest``: negative growth, most negative first.  Ties go to the key that
    sorts first.
    """
    g = F.col("mean_growth")
    if direction == "rising":
        df, order = growth.where(g > 0), [F.desc("mean_growth"), F.asc(key)]
    elif direction == "falling":
        df, order = growth.where(g < 0), [F.desc("mean_growth"), F.asc(key)]
    elif direction == "steepest":
        df, order = growth.where(g < 0), [F.asc("mean_growth"), F.asc(key)]
    else:
        raise ValueError(f"unknown direction {direction!r}")
    return ranked(df, order, k, [key, "mean_growth"])


def trend_label(growth_col: str = "mean_growth"):
    g = F.col(growth_col)
    return F.when(g > 0, "rising").when(g < 0, "falling").when(g == 0, "flat")
