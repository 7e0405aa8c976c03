"""Column expressions shared by the jobs.  All are native Spark expressions (no UDFs)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The hold-out split used by every model: seed text and the share of rows held out.
SPLIT_SEED = "42"
TEST_PERCENT = 20


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str, floating: bool = True) -> Column:
    """True for null, and for NaN when the column is floating point."""
    c = _col(c)
    return (c.isNull() | F.isnan(c)) if floating else c.isNull()


def zero_to_null(c: Column | str) -> Column:
    """A numeric zero becomes null; other values are unchanged."""
    c = _col(c)
    return F.when(c != 0, c)


def scale_units(c: Column | str, divisor: float = 1e7) -> Column:
    """Divide a measure by a constant, e.g. hectares into units of ten million hectares."""
    return _col(c) / F.lit(float(divisor))


def log_target(c: Column | str) -> Column:
    """ln(1 + x); null where it is undefined (x <= -1)."""
    c = _col(c)
    return F.when(c > -1, F.log1p(c))


def restore_target(c: Column | str) -> Column:
    """e^x - 1, the inverse of :func:`log_target`."""
    return F.expm1(_col(c))


def abs_pct_error(label: Column | str, prediction: Column | str) -> Column:
    """|label - prediction| / |label|; null for a zero label."""
    label, prediction = _col(label), _col(prediction)
    return F.abs(F.try_divide(label - prediction, label))


def decade_round(year: Column | str) -> Column:
    """Round a year to a multiple of ten, halves to even (2025 -> 2020, 2035 -> 2040)."""
    return F.bround(_col(year), -1).cast("int")


def forecast_horizon(last_year: Column | str, future: Column | str | bool) -> Column:
    """Latest year a request may ask for.

    With d the decade-rounded last year: d when it lies after the last year;
    otherwise d + 10 for a multi-year forecast and the last year itself for a
    single-year one.
    """
    last_year = _col(last_year)
    future = F.lit(future) if isinstance(future, bool) else _col(future)
    d = decade_round(last_year)
    return F.when(d > last_year, d).when(future, d + 10).otherwise(last_year).cast("int")


def split_hash(*parts: Column | str, seed: str = SPLIT_SEED) -> Column:
    """First 8 hex digits of MD5('seed|part1|part2|...') as an unsigned integer."""
    text = F.concat_ws("|", F.lit(seed), *[_col(p).cast("string") for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def is_test_row(*parts: Column | str, seed: str = SPLIT_SEED, test_percent: int = TEST_PERCENT) -> Column:
    """Seeded, order-independent hold-out flag: true for about ``test_percent`` % of keys."""
    return (split_hash(*parts, seed=seed) % 100) < test_percent


def row_digest(fields: Iterable[T.StructField]) -> Column:
    """SHA-256 of the values of these columns (32 bytes); equal rows, nulls included, have equal digests.

    Timestamps count in microseconds, so the session's time zone changes nothing, and
    negative zero equals zero.
    """

    def exact_text(f: T.StructField) -> Column:
        c = F.col(f.name)
        if isinstance(f.dataType, T.TimestampType):
            c = F.unix_micros(c)
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = c + F.lit(0.0)
        return c.cast("string")

    return F.unhex(F.sha2(F.to_json(F.array(*map(exact_text, fields))), 256))
