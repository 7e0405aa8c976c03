"""Shared inputs of the jobs: the raw export, the long table and the training table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agripanel.operators.cleaning import clean_observations, distinct_rows
from agripanel.operators.outliers import flag_yield_production_outliers, training_table, trimmed_table
from agripanel.sources.observations import load_raw_observations, read_observations, read_requests


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export with its schema enforced and NaN turned into null."""
    return load_raw_observations(spark, data_dir)


def raw_as_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export with its schema enforced, NaN kept."""
    return read_observations(spark, data_dir)


def long(spark: SparkSession, data_dir: str) -> DataFrame:
    """LONG: area, item, element, year, value after dedupe and mean imputation."""
    return clean_observations(raw(spark, data_dir))


def recorded(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of LONG for jobs that only count them, so nothing is filled."""
    return distinct_rows(raw(spark, data_dir))


def pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """PAIR: yield and production per item, area and year with whole-table outlier flags."""
    return flag_yield_production_outliers(long(spark, data_dir))


def trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trimmed wide table with log target, without codes."""
    return trimmed_table(long(spark, data_dir))


def training(spark: SparkSession, data_dir: str) -> DataFrame:
    """TRAINING: the trimmed wide table with log target and codes."""
    return training_table(long(spark, data_dir))


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_requests(spark, data_dir)


# ---------------------------------------------------------------- equivalent SQL (DuckDB)
# Common table expressions restating the shared inputs in SQL, used by the
# equivalent statements of the jobs (tables registered as views under their names).

LONG_TABLE_SQL = """
raw AS (
  SELECT domain_code, domain, area_code, area, element_code, element, item_code, item, year, unit,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
         flag, flag_description, note, released_at
  FROM crop_observations),
distinct_rows AS (SELECT DISTINCT * FROM raw),
zeroed AS (SELECT area, item, element, NULLIF(year, 0) AS year, NULLIF(value, 0) AS value FROM distinct_rows),
fill AS (SELECT avg(value) AS mean_value, round_even(avg(year), 0) AS mean_year FROM zeroed),
long AS (SELECT area, item, element, CAST(coalesce(z.year, f.mean_year) AS INTEGER) AS year,
                coalesce(z.value, f.mean_value) AS value
         FROM zeroed z CROSS JOIN fill f)"""

PAIR_TABLE_SQL = LONG_TABLE_SQL + """,
pair_base AS (
  SELECT y.item, y.area, y.year, y.value AS yield, p.value AS production
  FROM long y JOIN long p ON y.item = p.item AND y.area = p.area AND y.year = p.year
  WHERE y.element = 'Yield' AND p.element = 'Production'),
pair_fences AS (
  SELECT quantile_cont(yield, 0.25) AS yq1, quantile_cont(yield, 0.75) AS yq3,
         quantile_cont(production, 0.25) AS pq1, quantile_cont(production, 0.75) AS pq3
  FROM pair_base),
pair AS (
  SELECT b.item, b.area, b.year, b.yield, b.production,
         coalesce(b.yield < yq1 - 1.5 * (yq3 - yq1) OR b.yield > yq3 + 1.5 * (yq3 - yq1), false) AS yield_outlier,
         coalesce(b.production < pq1 - 1.5 * (pq3 - pq1) OR b.production > pq3 + 1.5 * (pq3 - pq1), false)
           AS production_outlier
  FROM pair_base b CROSS JOIN pair_fences)"""

WIDE_TABLE_SQL = LONG_TABLE_SQL + """,
wide AS (
  SELECT a.area, a.item, a.year, a.value AS area_harvested, y.value AS yield, p.value AS production
  FROM long a
  JOIN long y ON a.area = y.area AND a.item = y.item AND a.year = y.year
  JOIN long p ON a.area = p.area AND a.item = p.item AND a.year = p.year
  WHERE a.element = 'Area harvested' AND y.element = 'Yield' AND p.element = 'Production')"""

TRAINING_TABLE_SQL = WIDE_TABLE_SQL + """,
f1 AS (SELECT quantile_cont(area_harvested, 0.25) AS q1, quantile_cont(area_harvested, 0.75) AS q3 FROM wide),
w1 AS (SELECT w.* FROM wide w, f1 WHERE area_harvested BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)),
f2 AS (SELECT quantile_cont(yield, 0.25) AS q1, quantile_cont(yield, 0.75) AS q3 FROM w1),
w2 AS (SELECT w.* FROM w1 w, f2 WHERE yield BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)),
f3 AS (SELECT quantile_cont(production, 0.25) AS q1, quantile_cont(production, 0.75) AS q3 FROM w2),
w3 AS (SELECT w.* FROM w2 w, f3 WHERE production BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)),
logged AS (SELECT *, ln(1 + production) AS production_log FROM w3 WHERE production > -1),
training AS (
  SELECT area, item, year, area_harvested, yield, production, production_log,
         CAST(dense_rank() OVER (ORDER BY area) - 1 AS INTEGER) AS encoded_area,
         CAST(dense_rank() OVER (ORDER BY item) - 1 AS INTEGER) AS encoded_item
  FROM logged)"""
