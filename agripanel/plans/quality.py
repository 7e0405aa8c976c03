"""Jobs over the raw export: loading, profiling, dedupe, cleaning and exports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agripanel.operators import cleaning, profiling
from agripanel.operators.features import encode_observations as encode_long
from agripanel.plans import common
from agripanel.session import export_path
from agripanel.sources.csv_io import read_csv, write_csv
from agripanel.sources.observations import LONG_SCHEMA, OBSERVATION_SCHEMA, load_and_report

log = logging.getLogger(__name__)

ENCODED_SCHEMA = T.StructType(
    [
        T.StructField("area", T.IntegerType()),
        T.StructField("item", T.IntegerType()),
        T.StructField("element", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("value", T.DoubleType()),
    ]
)


def load_raw_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export with its declared schema enforced (mismatch fails) and NaN as null;
    logs the row and column counts."""
    return load_and_report(spark, data_dir)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.table_shape(common.raw_as_stored(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.describe_numeric(common.raw_as_stored(spark, data_dir))


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.column_info(common.raw_as_stored(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.column_profile(common.raw_as_stored(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.column_profile(common.raw_as_stored(spark, data_dir), approximate=True)


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.duplicate_count(common.raw_as_stored(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.null_counts(common.raw_as_stored(spark, data_dir))


def leading_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.leading_nulls(common.raw_as_stored(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.preview_rows(common.raw_as_stored(spark, data_dir), 5)


def dedupe_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_duplicates(common.raw_as_stored(spark, data_dir))


def _log_report(report: DataFrame) -> None:
    for r in report.collect():  # one row per column
        log.info(
            "column %s: %d missing before filling, %d after; %d repeated rows removed",
            r["column"], r["missing_before"], r["missing_after"], r["repeats_removed"],
        )


def fill_raw_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole export without repeats and gaps: means for numbers, most frequent values for the rest."""
    filled, report = cleaning.fill_with_report(common.raw(spark, data_dir))
    _log_report(report)
    return filled


def clean_observations_to(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Clean the export into the long table, log what the cleaning did, write the
    long table as a headed CSV folder at ``out_path`` (replacing earlier output) and
    return the table as written."""
    long, report = cleaning.clean_with_report(common.raw(spark, data_dir))
    _log_report(report)
    write_csv(long, out_path)
    return read_csv(spark, out_path, LONG_SCHEMA)


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`clean_observations_to` writing below the shared folder."""
    return clean_observations_to(spark, data_dir, export_path(spark, "long_table", data_dir))


def export_long_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the long table as CSV and read it back with an explicit schema."""
    path = export_path(spark, "long_table_roundtrip", data_dir)
    write_csv(common.long(spark, data_dir), path)
    return read_csv(spark, path, LONG_SCHEMA)


def encode_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes in place of text in the long table, written as a headed CSV folder."""
    path = export_path(spark, "encoded_long_table", data_dir)
    write_csv(encode_long(common.long(spark, data_dir)), path)
    return read_csv(spark, path, ENCODED_SCHEMA)


def impute_value_by_element(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.impute_value_by_element(common.raw(spark, data_dir))


def fill_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.fill_series_gaps(common.raw_as_stored(spark, data_dir))


def long_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long table without writing it anywhere."""
    return common.long(spark, data_dir).select(*[F.col(c) for c in LONG_SCHEMA.fieldNames()])


# ---------------------------------------------------------------- equivalent SQL (DuckDB)

_NUMERIC = ["area_code", "element_code", "year_code", "year", "value"]
_COLUMNS = OBSERVATION_SCHEMA.fieldNames()
_L = "WITH " + common.LONG_TABLE_SQL

TABLE_SHAPE_SQL = "SELECT count(*) AS n_rows, 16 AS n_columns FROM crop_observations"
DUPLICATE_COUNT_SQL = """SELECT (SELECT count(*) FROM crop_observations) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM crop_observations)) AS n_distinct,
       (SELECT count(*) FROM crop_observations) - (SELECT count(*) FROM (SELECT DISTINCT * FROM crop_observations))
         AS duplicates"""
NULL_COUNTS_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column, count(*) FILTER (WHERE {c} IS NULL"
    + (" OR isnan(value)" if c == "value" else "")
    + ") AS missing FROM crop_observations"
    for c in _COLUMNS
) + ") WHERE missing > 0"
COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, '{OBSERVATION_SCHEMA[c].dataType.simpleString()}' AS data_type, "
    f"count({'CASE WHEN NOT isnan(value) THEN value END' if c == 'value' else c}) AS non_null, "
    f"count(*) FILTER (WHERE {c} IS NULL{' OR isnan(value)' if c == 'value' else ''}) AS missing, "
    + (f"count(*) FILTER (WHERE {c} = 0)" if c in _NUMERIC else "CAST(NULL AS BIGINT)")
    + f" AS zeros, count(DISTINCT {'CASE WHEN NOT isnan(value) THEN value END' if c == 'value' else c}) AS distinct "
    "FROM crop_observations"
    for c in _COLUMNS
)
DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CAST({c} AS DOUBLE) AS v FROM crop_observations WHERE {c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE)))"""
    for c in _NUMERIC
)
_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in ["area_code", "item_code", "element_code", "year", "released_at"]
                   + [c for c in _COLUMNS if c not in ("area_code", "item_code", "element_code", "year", "released_at")])
PREVIEW_ROWS_SQL = f"SELECT * FROM crop_observations ORDER BY {_ORDER} LIMIT 5"
LEADING_NULLS_SQL = f"WITH f AS (SELECT * FROM crop_observations ORDER BY {_ORDER} LIMIT 1) " + " UNION ALL ".join(
    f"SELECT '{c}' AS column FROM f WHERE {c} IS NULL" + (" OR isnan(value)" if c == "value" else "") for c in _COLUMNS
)
DEDUPE_OBSERVATIONS_SQL = "SELECT DISTINCT * FROM crop_observations"
CLEAN_OBSERVATIONS_SQL = _L + " SELECT * FROM long"
EXPORT_LONG_TABLE_SQL = CLEAN_OBSERVATIONS_SQL
ENCODE_OBSERVATIONS_SQL = _L + """
SELECT CAST(dense_rank() OVER (ORDER BY area) - 1 AS INTEGER) AS area,
       CAST(dense_rank() OVER (ORDER BY item) - 1 AS INTEGER) AS item,
       CAST(dense_rank() OVER (ORDER BY element) - 1 AS INTEGER) AS element, year, value
FROM long"""
IMPUTE_VALUE_BY_ELEMENT_SQL = "WITH " + common.LONG_TABLE_SQL.replace(
    "long AS", "unused_long AS"
) + """,
em AS (SELECT element, avg(value) AS m FROM zeroed GROUP BY element)
SELECT z.area, z.item, z.element, CAST(coalesce(z.year, f.mean_year) AS INTEGER) AS year, coalesce(z.value, em.m) AS value
FROM zeroed z CROSS JOIN fill f LEFT JOIN em ON z.element = em.element"""
FILL_SERIES_GAPS_SQL = """
WITH s AS (SELECT area_code, item_code, element_code, year, released_at,
                  CASE WHEN isnan(value) THEN NULL ELSE value END AS v,
                  value IS NULL OR isnan(value) AS filled FROM crop_observations)
SELECT area_code, item_code, element_code, year, released_at,
       coalesce(last_value(v IGNORE NULLS) OVER (PARTITION BY area_code, item_code, element_code
                    ORDER BY year, released_at, v ASC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                first_value(v IGNORE NULLS) OVER (PARTITION BY area_code, item_code, element_code
                    ORDER BY year, released_at, v ASC NULLS LAST ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
         AS value, filled
FROM s"""
_FILLED_NUMBERS = ["area_code", "element_code", "year", "value"]
FILL_RAW_OBSERVATIONS_SQL = "WITH " + common.LONG_TABLE_SQL + ", z AS (SELECT * REPLACE (" + ", ".join(
    f"nullif({c}, 0) AS {c}" for c in _FILLED_NUMBERS
) + ") FROM distinct_rows) SELECT " + ", ".join(
    f"coalesce({c}, (SELECT " + (
        "avg(value) FROM z" if c == "value"
        else f"CAST(round_even(avg({c}), 0) AS BIGINT) FROM z" if c in _FILLED_NUMBERS
        else f"{c} FROM z WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1"
    ) + f")) AS {c}"
    for c in _COLUMNS if c != "year_code"
) + " FROM z"

EQUIVALENT_SQL = {
    "fill_raw_observations": FILL_RAW_OBSERVATIONS_SQL,
    "table_shape": TABLE_SHAPE_SQL,
    "duplicate_count": DUPLICATE_COUNT_SQL,
    "null_counts": NULL_COUNTS_SQL,
    "column_profile": COLUMN_PROFILE_SQL,
    "describe_numeric": DESCRIBE_NUMERIC_SQL,
    "preview_rows": PREVIEW_ROWS_SQL,
    "leading_nulls": LEADING_NULLS_SQL,
    "dedupe_observations": DEDUPE_OBSERVATIONS_SQL,
    "clean_observations": CLEAN_OBSERVATIONS_SQL,
    "export_long_table": EXPORT_LONG_TABLE_SQL,
    "encode_observations": ENCODE_OBSERVATIONS_SQL,
    "impute_value_by_element": IMPUTE_VALUE_BY_ELEMENT_SQL,
    "fill_series_gaps": FILL_SERIES_GAPS_SQL,
}
