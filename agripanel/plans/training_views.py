"""Views over the training table: producers, domains, defaults, split, scaling and folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agripanel.operators import features, summaries
from agripanel.plans import common
from agripanel.session import cut_lineage


def top_producers(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.top_producers(common.trimmed(spark, data_dir), 15)


def top_producers_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.top_producers_by_item(common.trimmed(spark, data_dir), 15)


def production_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.production_by_area(common.trimmed(spark, data_dir))


def scorable_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.scorable_areas(common.training(spark, data_dir))


def items_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.items_by_area(common.trimmed(spark, data_dir))


def training_year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.year_range(common.trimmed(spark, data_dir))


def median_area_harvested(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.median_area_harvested(common.trimmed(spark, data_dir))


def median_yield_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.median_yield_by_item(common.trimmed(spark, data_dir))


def approx_median_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    training = common.trimmed(spark, data_dir)
    area = summaries.median_area_harvested(training, method="approx")
    yld = summaries.median_yield_by_item(training, method="approx")
    return area.join(yld, "item", "left").select(
        "area",
        "item",
        F.col("median_area_harvested").alias("median_area_harvested_approx"),
        F.col("median_yield").alias("median_yield_approx"),
    )


def scenario_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.scenario_defaults(cut_lineage(common.training(spark, data_dir)))


def area_scatter_points_for(spark: SparkSession, data_dir: str, area: str) -> DataFrame:
    return summaries.area_scatter_points(common.trimmed(spark, data_dir), area)


def area_scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scatter points of the area a selection starts from: the first scorable area."""
    rows = common.trimmed(spark, data_dir)
    return summaries.area_scatter_points(rows, rows.agg(F.min("area")).collect()[0][0])


def split_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.split_rows(common.trimmed(spark, data_dir)).select(
        "area", "item", "year", "area_harvested", "yield", "production", "is_test"
    )


def robust_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    split = features.split_rows(common.trimmed(spark, data_dir))
    stats = features.robust_scaler_stats(split.where(~F.col("is_test")))
    return features.apply_robust_scaling(split, stats).select(
        "area", "item", "year", "is_test", "year_scaled", "area_harvested_scaled", "yield_scaled"
    )


def assign_cv_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.assign_folds(common.trimmed(spark, data_dir), 5).select(
        "area", "item", "year", "area_harvested", "yield", "production", "fold"
    )


# ---------------------------------------------------------------- equivalent SQL (DuckDB)

_T = "WITH " + common.TRAINING_TABLE_SQL
_SPLIT = _T + """,
split AS (SELECT *, CAST(('0x' || substr(md5('42|' || area || '|' || item || '|' || CAST(year AS VARCHAR)), 1, 8))
                          AS BIGINT) % 100 < 20 AS is_test FROM training)"""

TOP_PRODUCERS_SQL = _T + """, p AS (SELECT area, sum(production) AS production FROM training GROUP BY area)
SELECT CAST(row_number() OVER (ORDER BY production DESC, area) AS INTEGER) AS rank, area, production
FROM p QUALIFY rank <= 15"""
TOP_PRODUCERS_BY_ITEM_SQL = _T + """, p AS (SELECT item, area, sum(production) AS production FROM training GROUP BY item, area)
SELECT item, CAST(row_number() OVER (PARTITION BY item ORDER BY production DESC, area) AS INTEGER) AS rank, area, production
FROM p QUALIFY rank <= 15"""
PRODUCTION_BY_AREA_SQL = _T + " SELECT area, sum(production) AS production FROM training GROUP BY area"
SCORABLE_AREAS_SQL = _T + """ SELECT CAST(row_number() OVER (ORDER BY area) - 1 AS INTEGER) AS position, area
FROM (SELECT DISTINCT area FROM training)"""
ITEMS_BY_AREA_SQL = _T + " SELECT area, item, count(DISTINCT year) AS n_years FROM training GROUP BY area, item"
TRAINING_YEAR_RANGE_SQL = _T + """, r AS (SELECT min(year) AS first_year, max(year) AS last_year,
                 CAST(round_even(max(year), -1) AS INTEGER) AS d FROM training)
SELECT first_year, last_year, CASE WHEN d > last_year THEN d ELSE last_year END AS horizon,
       CASE WHEN d > last_year THEN d ELSE d + 10 END AS future_horizon FROM r"""
MEDIAN_AREA_HARVESTED_SQL = _T + """ SELECT area, item, quantile_cont(area_harvested, 0.5) AS median_area_harvested
FROM training GROUP BY area, item"""
MEDIAN_YIELD_BY_ITEM_SQL = _T + " SELECT item, quantile_cont(yield, 0.5) AS median_yield FROM training GROUP BY item"
SCENARIO_DEFAULTS_SQL = _T + """,
ma AS (SELECT area, item, quantile_cont(area_harvested, 0.5) AS m FROM training GROUP BY area, item),
my AS (SELECT item, quantile_cont(yield, 0.5) AS m FROM training GROUP BY item),
pairs AS (SELECT DISTINCT area, item, encoded_area, encoded_item FROM training)
SELECT p.area, p.item, (SELECT max(year) FROM training) AS year, ma.m AS area_harvested, my.m AS yield,
       p.encoded_area, p.encoded_item
FROM pairs p JOIN ma USING (area, item) JOIN my USING (item)"""
AREA_SCATTER_POINTS_SQL = _T + """ SELECT item, year, area_harvested, production FROM training
WHERE area = (SELECT min(area) FROM training)"""
SPLIT_TRAINING_ROWS_SQL = _SPLIT + " SELECT area, item, year, area_harvested, yield, production, is_test FROM split"
ROBUST_SCALED_FEATURES_SQL = _SPLIT + """,
s AS (SELECT quantile_cont(year, 0.5) AS ym, quantile_cont(year, 0.75) - quantile_cont(year, 0.25) AS yi,
             quantile_cont(area_harvested, 0.5) AS am,
             quantile_cont(area_harvested, 0.75) - quantile_cont(area_harvested, 0.25) AS ai,
             quantile_cont(yield, 0.5) AS lm, quantile_cont(yield, 0.75) - quantile_cont(yield, 0.25) AS li
      FROM split WHERE NOT is_test)
SELECT area, item, year, is_test,
       (year - ym) / CASE WHEN yi = 0 THEN 1 ELSE yi END AS year_scaled,
       (area_harvested - am) / CASE WHEN ai = 0 THEN 1 ELSE ai END AS area_harvested_scaled,
       (yield - lm) / CASE WHEN li = 0 THEN 1 ELSE li END AS yield_scaled
FROM split, s"""

EQUIVALENT_SQL = {
    "top_producers": TOP_PRODUCERS_SQL,
    "top_producers_by_item": TOP_PRODUCERS_BY_ITEM_SQL,
    "production_by_area": PRODUCTION_BY_AREA_SQL,
    "scorable_areas": SCORABLE_AREAS_SQL,
    "items_by_area": ITEMS_BY_AREA_SQL,
    "training_year_range": TRAINING_YEAR_RANGE_SQL,
    "median_area_harvested": MEDIAN_AREA_HARVESTED_SQL,
    "median_yield_by_item": MEDIAN_YIELD_BY_ITEM_SQL,
    "scenario_defaults": SCENARIO_DEFAULTS_SQL,
    "area_scatter_points": AREA_SCATTER_POINTS_SQL,
    "split_training_rows": SPLIT_TRAINING_ROWS_SQL,
    "robust_scaled_features": ROBUST_SCALED_FEATURES_SQL,
}
