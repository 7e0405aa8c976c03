"""Readers, declared schemas and CSV sinks."""

from agripanel.sources.csv_io import read_csv, write_csv
from agripanel.sources.observations import (
    LONG_SCHEMA,
    OBSERVATION_KEY_FIELDS,
    OBSERVATION_SCHEMA,
    REQUEST_SCHEMA,
    SchemaMismatch,
    check_schema,
    distinct_requests,
    load_and_report,
    load_raw_observations,
    nan_to_null,
    read_observations,
    read_requests,
    read_table,
    table_path,
    with_nan_as_null,
)

__all__ = [
    "LONG_SCHEMA",
    "OBSERVATION_KEY_FIELDS",
    "OBSERVATION_SCHEMA",
    "REQUEST_SCHEMA",
    "SchemaMismatch",
    "check_schema",
    "distinct_requests",
    "load_and_report",
    "load_raw_observations",
    "nan_to_null",
    "read_csv",
    "read_observations",
    "read_requests",
    "read_table",
    "table_path",
    "with_nan_as_null",
    "write_csv",
]
