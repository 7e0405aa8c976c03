"""Headed CSV folders that round-trip text and doubles exactly.

Spark's CSV writer trims surrounding whitespace and leaves embedded quotes
unescaped by default; both are switched off here so that names such as
``' Maize, "green" '`` come back byte for byte.  Doubles are written with
Java's round-trip representation, so they keep full precision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}
_EMPTY_MARK = "\u0000empty\u0000"


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as a headed CSV folder, replacing earlier output at ``path``."""
    # An empty string is written as "" so that it differs from a null (nothing).
    df.write.mode("overwrite").options(**_OPTIONS, emptyValue='""').csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV folder written by :func:`write_csv` with an explicit schema.

    ``multiLine`` keeps quoted line breaks inside one record; each part file is
    still read by its own task.
    """
    df = (
        spark.read.options(**_OPTIONS, emptyValue=_EMPTY_MARK, multiLine="true", mode="FAILFAST", enforceSchema="false")
        .schema(schema)
        .csv(path)
    )
    # A quoted empty field ("") reads as the marker, an unquoted one as null.
    text = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c)) for c in text}) if text else df
