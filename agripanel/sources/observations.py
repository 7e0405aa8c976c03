"""Declared schemas and readers for the crop statistics export and its companion tables."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

# The bulk export: one row per published figure.
OBSERVATION_SCHEMA = T.StructType(
    [
        T.StructField("domain_code", T.StringType()),
        T.StructField("domain", T.StringType()),
        T.StructField("area_code", T.LongType()),
        T.StructField("area", T.StringType()),
        T.StructField("element_code", T.LongType()),
        T.StructField("element", T.StringType()),
        T.StructField("item_code", T.StringType()),
        T.StructField("item", T.StringType()),
        T.StructField("year_code", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("unit", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("flag", T.StringType()),
        T.StructField("flag_description", T.StringType()),
        T.StructField("note", T.StringType()),
        T.StructField("released_at", T.TimestampType()),
    ]
)

# What-if questions sent to the production model.
REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("channel", T.StringType()),
        T.StructField("area", T.StringType()),
        T.StructField("item", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("area_harvested", T.DoubleType()),
        T.StructField("yield", T.DoubleType()),
        T.StructField("future", T.BooleanType()),
    ]
)

# The long analysis table: one figure per area, item, measure and year.
LONG_SCHEMA = T.StructType(
    [
        T.StructField("area", T.StringType()),
        T.StructField("item", T.StringType()),
        T.StructField("element", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("value", T.DoubleType()),
    ]
)

# Identifying columns of an observation; a row missing any of them cannot be placed.
OBSERVATION_KEY_FIELDS = ("area_code", "area", "element_code", "element", "item_code", "item", "year")


class SchemaMismatch(ValueError):
    """Raised when a table's columns or types differ from the declared schema."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def check_schema(df: DataFrame, expected: T.StructType, what: str = "table") -> DataFrame:
    """Fail unless ``df`` has exactly the declared column names and types, in order.

    Nullability is not compared: Parquet marks every column nullable.  A column
    that is missing, extra, renamed or of another type is an error rather than a
    silent cast.
    """
    got = [(f.name, f.dataType) for f in df.schema.fields]
    want = [(f.name, f.dataType) for f in expected.fields]
    if got != want:
        missing = [n for n, _ in want if n not in dict(got)]
        extra = [n for n, _ in got if n not in dict(want)]
        retyped = [
            f"{n}: {dict(got)[n].simpleString()} != {t.simpleString()}"
            for n, t in want
            if n in dict(got) and dict(got)[n] != t
        ]
        raise SchemaMismatch(
            f"{what} does not match its declared schema; missing={missing} "
            f"extra={extra} retyped={retyped} order={[n for n, _ in got]}"
        )
    return df


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null; every other value, null included, is unchanged."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def with_nan_as_null(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Replace NaN by null in the given (default: all floating-point) columns."""
    if cols is None:
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    return df.withColumns({c: nan_to_null(c) for c in cols}) if cols else df


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export exactly as stored, checked against its declared schema (NaN kept)."""
    return check_schema(read_table(spark, data_dir, "crop_observations"), OBSERVATION_SCHEMA, "crop_observations")


def load_raw_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export with its declared schema enforced and NaN values turned into nulls.

    Nothing else changes: no trimming, case folding, dedupe or filtering.
    """
    return with_nan_as_null(read_observations(spark, data_dir), ["value"])


def load_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`load_raw_observations`, logging the row and column counts it read."""
    df = load_raw_observations(spark, data_dir)
    log.info("crop_observations: %d rows, %d columns", df.count(), len(df.columns))
    return df


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast requests as received, schema enforced, retried copies still present."""
    return check_schema(read_table(spark, data_dir, "forecast_requests"), REQUEST_SCHEMA, "forecast_requests")


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request id.  Client retries repeat a whole row, so any copy will do."""
    return requests.dropDuplicates(["request_id"])
