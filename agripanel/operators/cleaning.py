"""Cleaning: dedupe, zero-to-missing, imputation, ordered fills and the long table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agripanel.functions.scalar import is_missing, zero_to_null
from agripanel.session import cut_lineage

LONG_COLUMNS = ["area", "item", "element", "year", "value"]
SERIES_KEY = ["area_code", "item_code", "element_code"]


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def select_by_type(df: DataFrame, kind: str) -> DataFrame:
    """Only the numeric (``kind='numeric'``) or the text (``kind='text'``) columns."""
    cols = {"numeric": numeric_columns, "text": text_columns}[kind](df)
    return df.select(*cols)


def drop_duplicates(df: DataFrame) -> DataFrame:
    """One copy of each distinct row; nulls compare equal, as do NaNs.

    Spark plans this as a hash aggregate on every column with a map-side partial
    step, so repeats that share a partition never cross the network.
    """
    return df.dropDuplicates()


def zero_to_null_columns(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    cols = list(cols) if cols is not None else numeric_columns(df)
    return df.withColumns({c: zero_to_null(c) for c in cols}) if cols else df


def impute_mean(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), round_integral: bool = True) -> DataFrame:
    """Fill nulls with the mean of the column's non-null values (per ``by`` group if given).

    Means are computed in one aggregate.  Without ``by`` the aggregate is a single
    row and is broadcast; with ``by`` it is written first, so that its size is known
    and a small one is broadcast without shuffling ``df``.  Integral columns keep their type,
    taking the mean rounded half to even.
    """
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    means = df.groupBy(*by).agg(*[F.avg(c).alias(f"_mean_{c}") for c in cols])
    joined = df.crossJoin(F.broadcast(means)) if not by else df.join(cut_lineage(means), list(by), "left")

    def fill(c: str):
        m = F.col(f"_mean_{c}")
        if isinstance(types[c], T.IntegralType) and round_integral:
            m = F.bround(m).cast(types[c])
        elif not isinstance(types[c], T.IntegralType):
            m = m.cast(types[c])
        return F.coalesce(F.col(c), m).alias(c)

    return joined.select(*[fill(c) if c in cols else F.col(c) for c in df.columns])


def mode_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row with the most frequent non-null value of each column; ties go to the smallest.

    Counting happens in a distributed grouped aggregate per (column, value); only
    the per-column winners are reduced to one row.
    """
    pairs = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("_col"), F.col(c).cast("string").alias("_val")) for c in cols]))
    ).where(F.col("_val").isNotNull())
    counts = pairs.groupBy("_col", "_val").count()
    best = counts.groupBy("_col").agg(F.min_by("_val", F.struct(-F.col("count"), F.col("_val"))).alias("_mode"))
    return best.groupBy().pivot("_col", list(cols)).agg(F.first("_mode"))


def impute_mode(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill nulls with the column's most frequent value (smallest on a tie)."""
    modes = mode_values(df, cols).select(*[F.col(c).alias(f"_mode_{c}") for c in cols])
    joined = df.crossJoin(F.broadcast(modes))
    types = {f.name: f.dataType for f in df.schema.fields}
    return joined.select(*[F.coalesce(F.col(c), F.col(f"_mode_{c}").cast(types[c])).alias(c) if c in cols else F.col(c) for c in df.columns])


def drop_nulls(df: DataFrame) -> DataFrame:
    return df.dropna(how="any")


def require_rows(df: DataFrame, what: str = "table") -> DataFrame:
    """Pass ``df`` through, raising ``ValueError`` if it has no rows."""
    if df.isEmpty():
        raise ValueError(f"{what} is empty: no rows remain")
    return df


def distinct_rows(raw: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """The long table's columns (and those of ``also``) of each distinct source row, the year code not counting, and its number of ``_copies``.

    The other columns take part as 128 bits of hashes, compared only between rows that agree in
    all long-table columns, so the shuffle carries no free text.  ``_nulls`` says which of them (in
    table order) are missing, which the hashes skip.  Rows are dealt out before they are compared: few repeat,
    so comparing them where they are read would only fill memory with whole input splits.
    """
    rest = _other_fields(raw)
    nulls = F.array(*[F.col(f.name).isNull() for f in rest])
    hashes = [F.xxhash64(F.lit(i), *[F.col(f.name) for f in rest]).alias(f"_hash_{i}") for i in range(2)]
    rows = raw.select(*LONG_COLUMNS, *also, *hashes, nulls.alias("_nulls"))
    dealt = rows.repartition("area", "item", "element", "year", "_hash_0")
    return dealt.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies")).drop("_hash_0", "_hash_1")


def _other_fields(raw: DataFrame) -> list[T.StructField]:
    return [f for f in raw.schema.fields if f.name not in (*LONG_COLUMNS, "year_code")]


def clean_observations(raw: DataFrame) -> DataFrame:
    """The long table (area, item, element, year, value) from the raw export.

    ``raw`` must already carry NaN as null (see ``load_raw_observations``).  The
    year code is dropped, exact repeats over every remaining column are removed,
    zeros become missing, and missing values (and zero years) take the mean of the
    remaining values over the whole table, years rounded half to even.  Text is
    kept exactly as stored.
    """
    return impute_mean(_zeroed_projection(raw), ["year", "value"]).select(*LONG_COLUMNS)


def impute_value_by_element(raw: DataFrame) -> DataFrame:
    """As :func:`clean_observations`, but a missing value takes the mean of its own element."""
    years_filled = impute_mean(cut_lineage(_zeroed_projection(raw)), ["year"])
    return impute_mean(years_filled, ["value"], by=["element"]).select(*LONG_COLUMNS)


def _zeroed_projection(raw: DataFrame) -> DataFrame:
    """Distinct source rows with zeros made missing."""
    return zero_to_null_columns(distinct_rows(raw), ["year", "value"])


def missing_report(missing: dict[str, Column], filled: Sequence[str], rows: DataFrame) -> DataFrame:
    """One line per column: how often ``missing`` holds in ``rows`` before and after filling, and how
    many repeats are gone by their ``_copies`` (the same on every line).

    A filled column is still missing only where it has no value at all to fill from.
    """
    repeats = F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).alias("_repeats")
    counts = rows.agg(F.count(F.lit(1)).alias("_n"), repeats, *[F.count_if(m).alias(f"_miss_{c}") for c, m in missing.items()])

    def line(c: str) -> Column:
        before = F.col(f"_miss_{c}")
        after = F.when(before < F.col("_n"), F.lit(0)).otherwise(before) if c in filled else before
        return F.struct(
            F.lit(c).alias("column"), before.cast("bigint").alias("missing_before"), after.cast("bigint").alias("missing_after"),
            F.col("_repeats").cast("bigint").alias("repeats_removed"),
        )

    return counts.select(F.inline(F.array(*map(line, missing))))


def clean_with_report(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The long table and its :func:`missing_report` over all columns but the year code, from one dedupe.

    The distinct rows are written once; the report, the fill means and the output all
    read that copy instead of repeating the dedupe shuffle.
    """
    zeroed = cut_lineage(_zeroed_projection(raw))
    missing = {c: F.col(c).isNull() for c in LONG_COLUMNS}
    missing |= {f.name: F.col("_nulls")[i] for i, f in enumerate(_other_fields(raw))}
    report = missing_report(missing, ["year", "value"], zeroed)
    return impute_mean(zeroed, ["year", "value"]).select(*LONG_COLUMNS), report


def fill_with_report(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All columns of the distinct source rows without gaps, and the :func:`missing_report`.

    Zeros count as missing.  Numbers take their column's mean, all else its most frequent value.
    """
    raw = raw.drop("year_code")
    counted = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    kept = cut_lineage(zero_to_null_columns(counted, numeric_columns(raw)))
    rows = kept.drop("_copies")
    numbers = select_by_type(rows, "numeric").columns
    others = [c for c in rows.columns if c not in numbers]
    report = missing_report({c: F.col(c).isNull() for c in rows.columns}, rows.columns, kept)
    return impute_mode(impute_mean(rows, numbers), others), report


def ordered_fill(
    df: DataFrame,
    cols: Sequence[str],
    order_by: Sequence,
    by: Sequence[str] = (),
    forward: bool = True,
    backward: bool = True,
    chunks: int | None = None,
) -> DataFrame:
    """Fill nulls in ``cols`` within each ``by`` group in ``order_by`` order: from the
    nearest earlier non-null value (``forward``), and where there is none, from the
    nearest later one (``backward``).

    No group is ever held by one task.  Rows are range-partitioned on the group and
    order keys, so a large group spans several chunks (one chunk per partition,
    pinned by a checkpoint).  Each chunk is filled locally by windows over
    ``(group, chunk)``; a per-chunk summary (its last and first non-null values,
    one row per group and chunk) supplies the value carried in from earlier or
    later chunks of the same group.  ``chunks`` fixes the number of chunks; by
    default adaptive execution sizes them from the data volume.
    """
    by = list(by)
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    keys = [*[F.col(b) for b in by], *order]
    ranged = df.repartitionByRange(chunks, *keys) if chunks else df.repartitionByRange(*keys)
    chunked = cut_lineage(ranged.withColumn("_chunk", F.spark_partition_id()))
    key = [*by, "_chunk"]
    upto = Window.partitionBy(*key).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    onward = Window.partitionBy(*key).orderBy(*order).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    local = chunked.select(
        "*",
        F.row_number().over(Window.partitionBy(*key).orderBy(*order)).alias("_rn"),
        *[F.last(c, ignorenulls=True).over(upto).alias(f"_f_{c}") for c in cols],
        *[F.first(c, ignorenulls=True).over(onward).alias(f"_b_{c}") for c in cols],
    )
    summary = local.groupBy(*key).agg(
        *[F.max_by(f"_f_{c}", "_rn").alias(f"_last_{c}") for c in cols],
        *[F.min_by(f"_b_{c}", "_rn").alias(f"_first_{c}") for c in cols],
    )
    # One row per chunk of a group: bounded by the number of partitions.
    earlier = Window.partitionBy(*by).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(*by).orderBy("_chunk").rowsBetween(1, Window.unboundedFollowing)
    carry = summary.select(
        *key,
        *[F.last(f"_last_{c}", ignorenulls=True).over(earlier).alias(f"_cf_{c}") for c in cols],
        *[F.first(f"_first_{c}", ignorenulls=True).over(later).alias(f"_cb_{c}") for c in cols],
    )
    joined = local.join(carry, key, "left")

    def filled(c: str):
        parts = []
        if forward:
            parts += [F.col(f"_f_{c}"), F.col(f"_cf_{c}")]
        if backward:
            parts += [F.col(f"_b_{c}"), F.col(f"_cb_{c}")]
        return F.coalesce(F.col(c), *parts).alias(c)

    return joined.select(*[filled(c) if c in cols else F.col(c) for c in df.columns])


def forward_fill(df: DataFrame, cols: Sequence[str], order_by: Sequence, by: Sequence[str] = ()) -> DataFrame:
    """Carry the last non-missing value down each ``by`` group in ``order_by`` order."""
    return ordered_fill(df, cols, order_by, by, forward=True, backward=False)


def backward_fill(df: DataFrame, cols: Sequence[str], order_by: Sequence, by: Sequence[str] = ()) -> DataFrame:
    """Carry the next non-missing value up each ``by`` group, covering leading gaps."""
    return ordered_fill(df, cols, order_by, by, forward=False, backward=True)


def fill_series_gaps(raw: DataFrame) -> DataFrame:
    """Fill each missing value of an area-item-element series from the nearest earlier
    figure, or, for leading gaps, from the nearest later one.

    A series is ordered by year, release time, then value (missing last); NaN counts
    as missing and zero as a value.  ``filled`` marks the rows whose value was missing.
    """
    base = raw.select(*SERIES_KEY, "year", "released_at", "value").withColumn(
        "filled", is_missing("value")
    ).withColumn("value", F.when(~F.col("filled"), F.col("value")))
    order = [F.col("year"), F.col("released_at"), F.col("value").asc_nulls_last()]
    return ordered_fill(base, ["value"], order, SERIES_KEY).select(
        *SERIES_KEY, "year", "released_at", "value", "filled"
    )
