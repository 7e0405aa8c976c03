"""Exploration jobs over the long table: frequencies, totals, yearly trends and growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agripanel.operators import reshape, summaries, trends
from agripanel.plans import common
from agripanel.session import cut_lineage


def item_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.row_counts(common.recorded(spark, data_dir), "item")


def area_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.row_counts(common.recorded(spark, data_dir), "area")


def item_frequency_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.frequency_extremes(item_frequency(spark, data_dir), "item")


def area_frequency_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.frequency_extremes(area_frequency(spark, data_dir), "area")


def top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.top_by_count(item_frequency(spark, data_dir), "item", 10)


def top_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.top_by_count(area_frequency(spark, data_dir), "area", 10)


def area_item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.area_item_totals(common.long(spark, data_dir))


def top_area_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.top_area_items(common.long(spark, data_dir), 15)


def pivot_top_area_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.pivot_top_area_items(common.long(spark, data_dir), 15)


def yearly_area_harvested(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.yearly_area_harvested(common.long(spark, data_dir))


def yearly_mean_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.yearly_mean_yield(common.long(spark, data_dir))


def yearly_production(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.yearly_production(common.long(spark, data_dir))


def yearly_element_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.yearly_element_summary(common.long(spark, data_dir))


def yearly_production_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.yearly_production_by(common.long(spark, data_dir), "item").select("year", "item", "production")


def yearly_production_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.yearly_production_by(common.long(spark, data_dir), "area").select("year", "area", "production")


def year_by_item_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.year_matrix(common.long(spark, data_dir), "item")


def year_by_area_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per area and one column per year: areas grow with the data and differ in letter case, years do neither."""
    totals = summaries.yearly_production_by(common.long(spark, data_dir), "area")
    return reshape.pivot_table(totals, "area", "year", "production")


def yoy_production_change_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.yoy_change(yearly_production_by_item(spark, data_dir), ["item"])


def yoy_production_change_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.yoy_change(yearly_production_by_area(spark, data_dir), ["area"])


def mean_growth_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.mean_growth(common.long(spark, data_dir), ["item"]).select("item", "mean_growth")


def mean_growth_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.mean_growth(common.long(spark, data_dir), ["area"]).select("area", "mean_growth")


def mean_growth_by_area_item(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.mean_growth(common.long(spark, data_dir), ["area", "item"]).select(
        "area", "item", "n_changes", "mean_growth"
    )


def rising_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.growth_ranking(mean_growth_by_item(spark, data_dir), "item", "rising")


def rising_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.growth_ranking(mean_growth_by_area(spark, data_dir), "area", "rising")


def falling_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.growth_ranking(mean_growth_by_item(spark, data_dir), "item", "falling")


def falling_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.growth_ranking(mean_growth_by_area(spark, data_dir), "area", "falling")


def steepest_falling_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.growth_ranking(mean_growth_by_item(spark, data_dir), "item", "steepest")


def steepest_falling_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.growth_ranking(mean_growth_by_area(spark, data_dir), "area", "steepest")


def item_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: row count, total production, mean production growth and its direction.

    The long table is aggregated once, per item and year; all columns come from those few rows."""
    made = F.when(F.col("element") == "Production", F.col("value"))
    yearly = cut_lineage(
        common.long(spark, data_dir).groupBy("item", "year").agg(F.count(F.lit(1)).alias("rows"), F.sum(made).alias("production"))
    )
    base = yearly.groupBy("item").agg(F.sum("rows").alias("row_count"), F.sum("production").alias("production_total"))
    growth = trends.mean_change(yearly.where("production IS NOT NULL"), ["item"]).select("item", "mean_growth")
    return base.join(growth, "item", "left").select(
        "item", "row_count", "production_total", "mean_growth", trends.trend_label().alias("trend")
    )


# ---------------------------------------------------------------- equivalent SQL (DuckDB)

_L = "WITH " + common.LONG_TABLE_SQL
_PROD = _L + """,
prod AS (SELECT year, item, area, value FROM long WHERE element = 'Production')"""

ITEM_FREQUENCY_SQL = _L + " SELECT item, count(*) AS row_count FROM long GROUP BY item"
AREA_FREQUENCY_SQL = _L + " SELECT area, count(*) AS row_count FROM long GROUP BY area"


def _extremes_sql(key: str) -> str:
    return _L + f""", f AS (SELECT {key}, count(*) AS n FROM long GROUP BY {key})
SELECT (SELECT {key} FROM f ORDER BY n DESC, {key} LIMIT 1) AS most_{key}, (SELECT max(n) FROM f) AS most_rows,
       (SELECT {key} FROM f ORDER BY n ASC, {key} LIMIT 1) AS least_{key}, (SELECT min(n) FROM f) AS least_rows"""


def _top_count_sql(key: str, k: int) -> str:
    return _L + f""", f AS (SELECT {key}, count(*) AS row_count FROM long GROUP BY {key})
SELECT CAST(row_number() OVER (ORDER BY row_count DESC, {key}) AS INTEGER) AS rank, {key}, row_count
FROM f QUALIFY rank <= {k}"""


ITEM_FREQUENCY_EXTREMES_SQL = _extremes_sql("item")
AREA_FREQUENCY_EXTREMES_SQL = _extremes_sql("area")
TOP_ITEMS_SQL = _top_count_sql("item", 10)
TOP_AREAS_SQL = _top_count_sql("area", 10)
AREA_ITEM_TOTALS_SQL = _L + " SELECT area, item, sum(value) AS total FROM long GROUP BY area, item"
TOP_AREA_ITEMS_SQL = _L + """, t AS (SELECT area, item, sum(value) AS total FROM long GROUP BY area, item)
SELECT CAST(row_number() OVER (ORDER BY total DESC, area, item) AS INTEGER) AS rank, area, item, total
FROM t QUALIFY rank <= 15"""
YEARLY_AREA_HARVESTED_SQL = _L + """ SELECT year, sum(value) / 1e7 AS area_harvested_1e7_ha
FROM long WHERE element = 'Area harvested' GROUP BY year"""
YEARLY_MEAN_YIELD_SQL = _L + " SELECT year, avg(value) AS mean_yield FROM long WHERE element = 'Yield' GROUP BY year"
YEARLY_PRODUCTION_SQL = _L + " SELECT year, sum(value) AS production FROM long WHERE element = 'Production' GROUP BY year"
YEARLY_ELEMENT_SUMMARY_SQL = _L + """,
a AS (SELECT year, sum(value) / 1e7 AS area_harvested_1e7_ha FROM long WHERE element = 'Area harvested' GROUP BY year),
y AS (SELECT year, avg(value) AS mean_yield FROM long WHERE element = 'Yield' GROUP BY year),
p AS (SELECT year, sum(value) AS production FROM long WHERE element = 'Production' GROUP BY year),
years AS (SELECT year FROM a UNION SELECT year FROM y UNION SELECT year FROM p)
SELECT years.year, a.area_harvested_1e7_ha, y.mean_yield, p.production
FROM years LEFT JOIN a USING (year) LEFT JOIN y USING (year) LEFT JOIN p USING (year)"""
YEARLY_PRODUCTION_BY_ITEM_SQL = _PROD + " SELECT year, item, sum(value) AS production FROM prod GROUP BY year, item"
YEARLY_PRODUCTION_BY_AREA_SQL = _PROD + " SELECT year, area, sum(value) AS production FROM prod GROUP BY year, area"


def _yoy_cte(keys: list[str]) -> str:
    k = ", ".join(keys)
    on = " AND ".join(f"s.{c} = p.{c}" for c in keys)
    return _PROD + f""",
series AS (SELECT {k}, year, sum(value) AS production FROM prod GROUP BY {k}, year),
axis AS (SELECT year, lag(year) OVER (ORDER BY year) AS prev_year FROM (SELECT DISTINCT year FROM series)),
yoy AS (SELECT {", ".join("s." + c for c in keys)}, s.year, s.production, s.production - p.production AS change
        FROM series s JOIN axis a ON s.year = a.year
        LEFT JOIN series p ON {on} AND p.year = a.prev_year)"""


YOY_PRODUCTION_CHANGE_BY_ITEM_SQL = _yoy_cte(["item"]) + " SELECT item, year, production, change FROM yoy"
YOY_PRODUCTION_CHANGE_BY_AREA_SQL = _yoy_cte(["area"]) + " SELECT area, year, production, change FROM yoy"
MEAN_GROWTH_BY_ITEM_SQL = _yoy_cte(["item"]) + " SELECT item, avg(change) AS mean_growth FROM yoy GROUP BY item"
MEAN_GROWTH_BY_AREA_SQL = _yoy_cte(["area"]) + " SELECT area, avg(change) AS mean_growth FROM yoy GROUP BY area"
MEAN_GROWTH_BY_AREA_ITEM_SQL = _yoy_cte(["area", "item"]) + """
SELECT area, item, count(change) AS n_changes, avg(change) AS mean_growth FROM yoy GROUP BY area, item"""


def _growth_rank_sql(key: str, where: str, order: str) -> str:
    return _yoy_cte([key]) + f""", g AS (SELECT {key}, avg(change) AS mean_growth FROM yoy GROUP BY {key})
SELECT CAST(row_number() OVER (ORDER BY {order}, {key}) AS INTEGER) AS rank, {key}, mean_growth
FROM g WHERE {where} QUALIFY rank <= 5"""


RISING_ITEMS_SQL = _growth_rank_sql("item", "mean_growth > 0", "mean_growth DESC")
RISING_AREAS_SQL = _growth_rank_sql("area", "mean_growth > 0", "mean_growth DESC")
FALLING_ITEMS_SQL = _growth_rank_sql("item", "mean_growth < 0", "mean_growth DESC")
FALLING_AREAS_SQL = _growth_rank_sql("area", "mean_growth < 0", "mean_growth DESC")
STEEPEST_FALLING_ITEMS_SQL = _growth_rank_sql("item", "mean_growth < 0", "mean_growth ASC")
STEEPEST_FALLING_AREAS_SQL = _growth_rank_sql("area", "mean_growth < 0", "mean_growth ASC")
ITEM_SUMMARY_SQL = _yoy_cte(["item"]) + """,
g AS (SELECT item, avg(change) AS mean_growth FROM yoy GROUP BY item),
f AS (SELECT item, count(*) AS row_count,
             sum(CASE WHEN element = 'Production' THEN value END) AS production_total
      FROM long GROUP BY item)
SELECT f.item, f.row_count, f.production_total, g.mean_growth,
       CASE WHEN g.mean_growth > 0 THEN 'rising' WHEN g.mean_growth < 0 THEN 'falling'
            WHEN g.mean_growth = 0 THEN 'flat' END AS trend
FROM f LEFT JOIN g USING (item)"""

EQUIVALENT_SQL = {
    "item_frequency": ITEM_FREQUENCY_SQL,
    "area_frequency": AREA_FREQUENCY_SQL,
    "item_frequency_extremes": ITEM_FREQUENCY_EXTREMES_SQL,
    "area_frequency_extremes": AREA_FREQUENCY_EXTREMES_SQL,
    "top_items": TOP_ITEMS_SQL,
    "top_areas": TOP_AREAS_SQL,
    "area_item_totals": AREA_ITEM_TOTALS_SQL,
    "top_area_items": TOP_AREA_ITEMS_SQL,
    "item_summary": ITEM_SUMMARY_SQL,
    "yearly_area_harvested": YEARLY_AREA_HARVESTED_SQL,
    "yearly_mean_yield": YEARLY_MEAN_YIELD_SQL,
    "yearly_production": YEARLY_PRODUCTION_SQL,
    "yearly_element_summary": YEARLY_ELEMENT_SUMMARY_SQL,
    "yearly_production_by_item": YEARLY_PRODUCTION_BY_ITEM_SQL,
    "yearly_production_by_area": YEARLY_PRODUCTION_BY_AREA_SQL,
    "yoy_production_change_by_item": YOY_PRODUCTION_CHANGE_BY_ITEM_SQL,
    "yoy_production_change_by_area": YOY_PRODUCTION_CHANGE_BY_AREA_SQL,
    "mean_growth_by_item": MEAN_GROWTH_BY_ITEM_SQL,
    "mean_growth_by_area": MEAN_GROWTH_BY_AREA_SQL,
    "mean_growth_by_area_item": MEAN_GROWTH_BY_AREA_ITEM_SQL,
    "rising_items": RISING_ITEMS_SQL,
    "rising_areas": RISING_AREAS_SQL,
    "falling_items": FALLING_ITEMS_SQL,
    "falling_areas": FALLING_AREAS_SQL,
    "steepest_falling_items": STEEPEST_FALLING_ITEMS_SQL,
    "steepest_falling_areas": STEEPEST_FALLING_AREAS_SQL,
}
