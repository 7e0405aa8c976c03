"""Outlier jobs: pairs and fences, flagged rows, box-plot numbers and the training table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agripanel.operators import outliers
from agripanel.operators.reshape import pair_measures, widen_measures as widen
from agripanel.plans import common
from agripanel.session import cut_lineage, export_path
from agripanel.sources.csv_io import read_csv, write_csv

TRAINING_SCHEMA = T.StructType(
    [
        T.StructField("area", T.StringType()),
        T.StructField("item", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("area_harvested", T.DoubleType()),
        T.StructField("yield", T.DoubleType()),
        T.StructField("production", T.DoubleType()),
        T.StructField("production_log", T.DoubleType()),
        T.StructField("encoded_area", T.IntegerType()),
        T.StructField("encoded_item", T.IntegerType()),
    ]
)


def flag_yield_production_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.pair(spark, data_dir)


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    pair = cut_lineage(pair_measures(common.long(spark, data_dir)))
    return outliers.fence_table(pair, ["yield", "production"])


def approx_iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    pair = pair_measures(common.long(spark, data_dir))
    return outliers.fence_table(pair, ["yield", "production"], method="approx", accuracy=10_000)


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.outlier_rows(common.pair(spark, data_dir))


def yield_outliers_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.outliers_by(common.pair(spark, data_dir), "yield", "year")


def production_outliers_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.outliers_by(common.pair(spark, data_dir), "production", "year")


def yield_outliers_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.outliers_by(common.pair(spark, data_dir), "yield", "area")


def production_outliers_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.outliers_by(common.pair(spark, data_dir), "production", "area")


def yield_box_stats_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    pair = cut_lineage(pair_measures(common.long(spark, data_dir)))
    return outliers.box_stats(pair, ["item"], "yield")


def approx_box_stats_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    pair = cut_lineage(pair_measures(common.long(spark, data_dir)))
    return outliers.box_stats(pair, ["item"], "yield", method="approx", accuracy=10_000)


def yield_box_fliers(spark: SparkSession, data_dir: str) -> DataFrame:
    pair = cut_lineage(pair_measures(common.long(spark, data_dir)))
    stats = outliers.box_stats(pair, ["item"], "yield")
    return outliers.box_fliers(pair, ["item"], "yield", stats).select("item", "area", "year", "yield", "production")


def production_box_stats_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.box_stats(common.trimmed(spark, data_dir), ["item"], "production")


def production_box_stats_by_area_item(spark: SparkSession, data_dir: str) -> DataFrame:
    # One area and item hold at most one row per year and revision: bounded groups.
    return outliers.box_stats(common.trimmed(spark, data_dir), ["area", "item"], "production", bounded_groups=True)


def widen_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return widen(common.long(spark, data_dir))


def trim_step_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.trim_step_counts(common.long(spark, data_dir))


def build_training_table_to(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Build TRAINING, write it as a headed CSV folder at ``out_path`` (replacing
    earlier output) and return the table as written.  Fails when no row remains."""
    write_csv(common.training(spark, data_dir), out_path)
    return read_csv(spark, out_path, TRAINING_SCHEMA)


def build_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_training_table_to(spark, data_dir, export_path(spark, "training_table", data_dir))


def approx_trim_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """TRAINING built with sketch quartiles (rank error at most n / 10,000) at each trim step."""
    return outliers.training_table(common.long(spark, data_dir), method="approx", accuracy=10_000)


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.training(spark, data_dir).select(*[F.col(f.name) for f in TRAINING_SCHEMA.fields])


# ---------------------------------------------------------------- equivalent SQL (DuckDB)

_P = "WITH " + common.PAIR_TABLE_SQL
_T = "WITH " + common.TRAINING_TABLE_SQL


def _box_sql(prefix: str, table: str, keys: list[str], measure: str) -> str:
    k = ", ".join(keys)
    on = " AND ".join(f"t.{c} = q.{c}" for c in keys)
    return prefix + f""",
q AS (SELECT {k}, count({measure}) AS n, quantile_cont({measure}, 0.25) AS q1, quantile_cont({measure}, 0.5) AS median,
             quantile_cont({measure}, 0.75) AS q3 FROM {table} WHERE {measure} IS NOT NULL GROUP BY {k}),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT {", ".join("q." + c for c in keys)}, q.n, q.q1, q.median, q.q3, q.lower_fence, q.upper_fence,
       min(CASE WHEN t.{measure} BETWEEN q.lower_fence AND q.upper_fence THEN t.{measure} END) AS whisker_low,
       max(CASE WHEN t.{measure} BETWEEN q.lower_fence AND q.upper_fence THEN t.{measure} END) AS whisker_high,
       count(*) FILTER (WHERE NOT (t.{measure} BETWEEN q.lower_fence AND q.upper_fence)) AS n_fliers
FROM {table} t JOIN f q ON {on}
GROUP BY {", ".join("q." + c for c in keys)}, q.n, q.q1, q.median, q.q3, q.lower_fence, q.upper_fence"""


FLAG_YIELD_PRODUCTION_OUTLIERS_SQL = _P + " SELECT * FROM pair"
IQR_FENCES_SQL = _P + """
SELECT 'yield' AS measure, yq1 AS q1, yq3 AS q3, yq3 - yq1 AS iqr, yq1 - 1.5 * (yq3 - yq1) AS lower,
       yq3 + 1.5 * (yq3 - yq1) AS upper FROM pair_fences
UNION ALL
SELECT 'production', pq1, pq3, pq3 - pq1, pq1 - 1.5 * (pq3 - pq1), pq3 + 1.5 * (pq3 - pq1) FROM pair_fences"""
OUTLIER_ROWS_SQL = _P + """
SELECT 'yield' AS measure, item, area, year, yield, production FROM pair WHERE yield_outlier
UNION ALL
SELECT 'production', item, area, year, yield, production FROM pair WHERE production_outlier"""
YIELD_OUTLIERS_BY_YEAR_SQL = _P + " SELECT year, count(*) AS outliers FROM pair WHERE yield_outlier GROUP BY year"
PRODUCTION_OUTLIERS_BY_YEAR_SQL = _P + " SELECT year, count(*) AS outliers FROM pair WHERE production_outlier GROUP BY year"
YIELD_OUTLIERS_BY_AREA_SQL = _P + " SELECT area, count(*) AS outliers FROM pair WHERE yield_outlier GROUP BY area"
PRODUCTION_OUTLIERS_BY_AREA_SQL = _P + " SELECT area, count(*) AS outliers FROM pair WHERE production_outlier GROUP BY area"
YIELD_BOX_STATS_BY_ITEM_SQL = _box_sql(_P, "pair_base", ["item"], "yield")
YIELD_BOX_FLIERS_SQL = _P + """,
q AS (SELECT item, quantile_cont(yield, 0.25) AS q1, quantile_cont(yield, 0.75) AS q3 FROM pair_base GROUP BY item)
SELECT b.item, b.area, b.year, b.yield, b.production FROM pair_base b JOIN q USING (item)
WHERE b.yield < q1 - 1.5 * (q3 - q1) OR b.yield > q3 + 1.5 * (q3 - q1)"""
PRODUCTION_BOX_STATS_BY_ITEM_SQL = _box_sql(_T, "training", ["item"], "production")
PRODUCTION_BOX_STATS_BY_AREA_ITEM_SQL = _box_sql(_T, "training", ["area", "item"], "production")
WIDEN_MEASURES_SQL = "WITH " + common.WIDE_TABLE_SQL + " SELECT * FROM wide"
TRIM_STEP_COUNTS_SQL = _T + """
SELECT 0 AS step, NULL AS measure, NULL AS lower, NULL AS upper, (SELECT count(*) FROM wide) AS rows_left
UNION ALL SELECT 1, 'area_harvested', q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1), (SELECT count(*) FROM w1) FROM f1
UNION ALL SELECT 2, 'yield', q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1), (SELECT count(*) FROM w2) FROM f2
UNION ALL SELECT 3, 'production', q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1), (SELECT count(*) FROM w3) FROM f3"""
BUILD_TRAINING_TABLE_SQL = _T + " SELECT * FROM training"

EQUIVALENT_SQL = {
    "flag_yield_production_outliers": FLAG_YIELD_PRODUCTION_OUTLIERS_SQL,
    "iqr_fences": IQR_FENCES_SQL,
    "outlier_rows": OUTLIER_ROWS_SQL,
    "yield_outliers_by_year": YIELD_OUTLIERS_BY_YEAR_SQL,
    "production_outliers_by_year": PRODUCTION_OUTLIERS_BY_YEAR_SQL,
    "yield_outliers_by_area": YIELD_OUTLIERS_BY_AREA_SQL,
    "production_outliers_by_area": PRODUCTION_OUTLIERS_BY_AREA_SQL,
    "yield_box_stats_by_item": YIELD_BOX_STATS_BY_ITEM_SQL,
    "yield_box_fliers": YIELD_BOX_FLIERS_SQL,
    "production_box_stats_by_item": PRODUCTION_BOX_STATS_BY_ITEM_SQL,
    "production_box_stats_by_area_item": PRODUCTION_BOX_STATS_BY_AREA_ITEM_SQL,
    "widen_measures": WIDEN_MEASURES_SQL,
    "trim_step_counts": TRIM_STEP_COUNTS_SQL,
    "build_training_table": BUILD_TRAINING_TABLE_SQL,
}
