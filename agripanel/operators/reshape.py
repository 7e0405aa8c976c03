"""Filters on measures, the wide and paired measure tables, and pivots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agripanel.session import cut_lineage

PANEL_KEY = ["area", "item", "year"]
# Measure names as exported, and the column each becomes in the wide table.
MEASURES = {"Area harvested": "area_harvested", "Yield": "yield", "Production": "production"}


def filter_element(long: DataFrame, element: str) -> DataFrame:
    """Rows of one measure, matched exactly (``Yield`` covers both of its units)."""
    return long.where(F.col("element") == F.lit(element))


def extract_measure(long: DataFrame, element: str, name: str, keys: Sequence[str] = PANEL_KEY) -> DataFrame:
    """Keys plus the measure's value, renamed to ``name``."""
    return filter_element(long, element).select(*keys, F.col("value").alias(name))


def slice_rows(df: DataFrame, area: str | None = None, item: str | None = None) -> DataFrame:
    """Rows of one area, one item, both or neither (exact text)."""
    cond = F.lit(True)
    if area is not None:
        cond = cond & (F.col("area") == F.lit(area))
    if item is not None:
        cond = cond & (F.col("item") == F.lit(item))
    return df.where(cond)


def widen_measures(long: DataFrame) -> DataFrame:
    """Area harvested, yield and production side by side per area, item and year.

    Two inner equi-joins on the same key: a key needs all three measures and
    repeated keys multiply.  Both joins hash-partition on (area, item, year), so
    the second join reuses the first one's partitioning.
    """
    a = extract_measure(long, "Area harvested", "area_harvested")
    y = extract_measure(long, "Yield", "yield")
    p = extract_measure(long, "Production", "production")
    return a.join(y, PANEL_KEY, "inner").join(p, PANEL_KEY, "inner").select(
        *PANEL_KEY, "area_harvested", "yield", "production"
    )


def pair_measures(long: DataFrame) -> DataFrame:
    """Yield joined to production per item, area and year (repeated keys multiply)."""
    y = extract_measure(long, "Yield", "yield", ["item", "area", "year"])
    p = extract_measure(long, "Production", "production", ["item", "area", "year"])
    return y.join(p, ["item", "area", "year"], "inner").select("item", "area", "year", "yield", "production")


def pivot_table(df: DataFrame, row: str, col: str, value: str, values: Sequence | None = None) -> DataFrame:
    """``row`` by ``col`` matrix of summed ``value``; cells without rows are null.

    Pass ``values`` to fix the output columns; otherwise the sorted distinct values
    of ``col`` are used, and ``df`` is written first because it is read twice.  Choose a ``col``
    with few values: each becomes a column.
    """
    if values is None:
        df = cut_lineage(df)
        values = [r[0] for r in df.select(col).distinct().orderBy(col).collect()]
    return df.groupBy(row).pivot(col, list(values)).agg(F.sum(value)).orderBy(row)
