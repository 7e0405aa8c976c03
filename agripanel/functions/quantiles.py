"""Exact and approximate quantiles that stay distributed when one group is huge.

``F.percentile`` is exact but keeps every distinct value of a group in one
aggregation buffer, so a whole-table quartile, or the quartiles of an item that
holds a third of all rows, would land in a single task.  :func:`exact_quantiles`
avoids that in two passes:

1. A mergeable sketch (``percentile_approx``) per group gives, for each wanted
   probability, a narrow value range that must contain the exact order
   statistics (its rank error is at most ``n / accuracy``).
2. Rows below the range are only counted; rows inside it are reduced to
   ``(value, count)`` pairs.  A running count over those few pairs locates the
   exact values at positions ``floor(p(n-1))`` and ``ceil(p(n-1))``, which are
   interpolated linearly, the same rule as ``F.percentile``.

Every range is checked; if a sketch ever missed (it cannot by its guarantee, but
the check is cheap) the affected groups are resolved again from their full range.
Where the caller knows that a group stays small at any volume (one area and item over
the years), ``bounded_groups=True`` takes one ``F.percentile`` aggregate instead.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agripanel.session import cut_lineage

DEFAULT_ACCURACY = 100_000
SMALL_GROUP = 4096  # up to here the range is the whole group, as a sketch's ranks are too coarse


def _names(probs: Sequence[float], names: Sequence[str] | None) -> list[str]:
    if names is None:
        return [f"q{i}" for i in range(len(probs))]
    if len(names) != len(probs):
        raise ValueError("one name per probability is required")
    return list(names)


def _interpolate(n: Column, p: Column, v_lo: Column, v_hi: Column) -> Column:
    pos = (n - 1) * p
    lo, hi = F.floor(pos), F.ceil(pos)
    return F.when(lo == hi, v_lo).otherwise((hi - pos) * v_lo + (pos - lo) * v_hi)


def _resolve(base: DataFrame, brackets: DataFrame, by: list[str]) -> DataFrame:
    """Exact order statistics for each (group, probability) row of ``brackets``."""
    joined = base.join(brackets, by) if by else base.crossJoin(F.broadcast(brackets))
    v = F.col("_v")
    # Values below the bracket collapse into one null key that only carries a count.
    key = F.when(v >= F.col("_lo"), v)
    pairs = joined.where(v <= F.col("_hi")).groupBy(*by, "_i", "_n", "_p", key.alias("_k")).agg(F.count(F.lit(1)).alias("_c"))
    run = Window.partitionBy(*by, "_i").orderBy(F.col("_k").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    pairs = pairs.withColumn("_end", F.sum("_c").over(run))
    pos = (F.col("_n") - 1) * F.col("_p")
    r_lo, r_hi = F.floor(pos), F.ceil(pos)
    start = F.col("_end") - F.col("_c")

    def hit(r: Column) -> Column:
        return F.col("_k").isNotNull() & (start <= r) & (r < F.col("_end"))

    return pairs.groupBy(*by, "_i", "_n", "_p").agg(
        F.max(F.when(hit(r_lo), F.col("_k"))).alias("_vl"),
        F.max(F.when(hit(r_hi), F.col("_k"))).alias("_vh"),
    )


def exact_quantiles(
    df: DataFrame,
    col: str | Column,
    probs: Sequence[float],
    by: Sequence[str] = (),
    names: Sequence[str] | None = None,
    accuracy: int = DEFAULT_ACCURACY,
    bounded_groups: bool = False,
    small_group: int = SMALL_GROUP,
) -> DataFrame:
    """Exact quantiles of ``col`` (nulls skipped) per group of ``by``.

    Returns ``by..., n, <name>...``: ``n`` counts the non-null values and each
    quantile is the linear interpolation at position ``p * (n - 1)`` of the
    sorted values, repeats counted.  Without ``by`` the result is one row, with
    null quantiles when there are no values.  Groups without any value are absent.

    ``df`` is read twice, so a caller writes an expensive one first.  The groups' ranges are
    written too: their size is then known, and few groups are broadcast, so that a hot one is
    not shuffled to a single task.
    """
    by = list(by)
    names = _names(probs, names)
    value = F.col(col) if isinstance(col, str) else col
    base = df.select(*by, value.cast("double").alias("_v")).where(F.col("_v").isNotNull())

    if bounded_groups and by:
        out = base.groupBy(*by).agg(F.count("_v").alias("n"), F.percentile("_v", list(probs)).alias("_q"))
        return out.select(*by, "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])

    delta = 3.0 / accuracy
    sketch_probs: list[float] = []
    for p in probs:
        sketch_probs += [max(0.0, p - delta), min(1.0, p + delta)]
    stats = cut_lineage(base.groupBy(*by).agg(
        F.count("_v").alias("_n"),
        F.min("_v").alias("_min"),
        F.max("_v").alias("_max"),
        F.percentile_approx("_v", sketch_probs, accuracy).alias("_ap"),
    ))

    small = F.col("_n") <= small_group
    brackets = stats.where(F.col("_n") > 0).select(
        *by,
        "_n",
        "_min",
        "_max",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("_i"),
                        F.lit(float(p)).alias("_p"),
                        F.when(small, F.col("_min")).otherwise(F.col("_ap")[2 * i]).alias("_lo"),
                        F.when(small, F.col("_max")).otherwise(F.col("_ap")[2 * i + 1]).alias("_hi"),
                    )
                    for i, p in enumerate(probs)
                ]
            )
        ),
    )
    found = cut_lineage(_resolve(base, brackets, by))
    failed = F.col("_vl").isNull() | F.col("_vh").isNull()
    if not found.where(failed).isEmpty():
        retry = (
            brackets.join(found.where(failed).select(*by, "_i"), [*by, "_i"])
            .withColumn("_lo", F.col("_min"))
            .withColumn("_hi", F.col("_max"))
        )
        found = found.where(~failed).unionByName(_resolve(base, retry, by))

    qcol = _interpolate(F.col("_n"), F.col("_p"), F.col("_vl"), F.col("_vh"))
    wide = found.groupBy(*by).agg(*[F.max(F.when(F.col("_i") == i, qcol)).alias(nm) for i, nm in enumerate(names)])
    counts = stats.select(*by, F.col("_n").alias("n"))
    if by:
        return counts.join(wide, by, "left").select(*by, "n", *names)
    return counts.join(wide, how="left").select("n", *names)


def column_quantiles(
    df: DataFrame, columns: dict[str, Column], probs: Sequence[float], accuracy: int = DEFAULT_ACCURACY, small: int = SMALL_GROUP
) -> dict[str, list[float] | None]:
    """The exact quantiles of whole columns, nulls skipped; None for a column without values.

    As :func:`exact_quantiles`, but with one range for each column and probability, so the few ranges
    are brought to the driver and go into the next scan as literals; nothing is written in between.
    """
    values = df.select(*[c.cast("double").alias(f"v{k}") for k, c in enumerate(columns.values())])
    sketch = [min(1.0, max(0.0, p + d)) for p in probs for d in (-3.0 / accuracy, 3.0 / accuracy)]
    stats = values.select(
        *[F.struct(F.count(v).alias("n"), F.min(v).alias("min"), F.max(v).alias("max"), F.percentile_approx(v, sketch, accuracy).alias("near")) for v in values.columns]
    ).collect()[0]
    spots = {}  # (column, probability): the range that holds the wanted values
    for k, s in enumerate(stats):
        for i in range(len(probs) if s["n"] else 0):
            spots[k, i] = (s["min"], s["max"]) if s["n"] <= small else (s["near"][2 * i], s["near"][2 * i + 1])
    position = {(k, i): (stats[k]["n"] - 1) * probs[i] for k, i in spots}
    found: dict[tuple[int, int], float] = {}
    while spots:
        below = values.agg(*[F.count_if(F.col(f"v{k}") < lo) for (k, _), (lo, _) in spots.items()]).collect()[0]
        inside = []
        for (k, i), (lo, hi), under in zip(spots, spots.values(), below):
            v, at = F.col(f"v{k}"), position[k, i]
            ranks = [F.lit(math.floor(at) - under).alias("first"), F.lit(math.ceil(at) - under).alias("last")]
            inside.append(F.when(v.between(lo, hi), F.struct(F.lit(k).alias("k"), F.lit(i).alias("i"), *ranks, v.alias("v"))))
        counts = values.select(F.inline(F.array_compact(F.array(*inside)))).groupBy("k", "i", "first", "last", "v").count()
        end = F.sum("count").over(Window.partitionBy("k", "i").orderBy("v"))  # over the few values inside a range
        hit = lambda rank: (F.col("end") - F.col("count") <= F.col(rank)) & (F.col(rank) < F.col("end"))
        picked = counts.withColumn("end", end).groupBy("k", "i").agg(
            F.max(F.when(hit("first"), F.col("v"))).alias("low"), F.max(F.when(hit("last"), F.col("v"))).alias("high")
        )
        for r in picked.where("low IS NOT NULL AND high IS NOT NULL").collect():
            part = position[r["k"], r["i"]] % 1
            found[r["k"], r["i"]] = r["low"] if part == 0 else (1 - part) * r["low"] + part * r["high"]
        # A sketch that missed, against its guarantee, is made up for by the whole range.
        spots = {(k, i): (stats[k]["min"], stats[k]["max"]) for k, i in spots if (k, i) not in found}
    return {name: [found[k, i] for i in range(len(probs))] if stats[k]["n"] else None for k, name in enumerate(columns)}


def approx_quantiles(
    df: DataFrame,
    col: str | Column,
    probs: Sequence[float],
    by: Sequence[str] = (),
    names: Sequence[str] | None = None,
    accuracy: int = 10_000,
) -> DataFrame:
    """Quantiles from a mergeable sketch: each is a value of the column whose rank is
    within ``n / accuracy`` of the exact position.  One pass, bounded memory per group."""
    by = list(by)
    names = _names(probs, names)
    value = F.col(col) if isinstance(col, str) else col
    base = df.select(*by, value.cast("double").alias("_v")).where(F.col("_v").isNotNull())
    out = base.groupBy(*by).agg(F.count("_v").alias("n"), F.percentile_approx("_v", list(probs), accuracy).alias("_q"))
    return out.select(*by, "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])


def quantiles(
    df: DataFrame,
    col: str | Column,
    probs: Sequence[float],
    by: Sequence[str] = (),
    names: Sequence[str] | None = None,
    method: str = "exact",
    **kwargs,
) -> DataFrame:
    """Dispatch to :func:`exact_quantiles` or :func:`approx_quantiles`."""
    if method == "exact":
        return exact_quantiles(df, col, probs, by, names, **kwargs)
    if method == "approx":
        return approx_quantiles(df, col, probs, by, names, **kwargs)
    raise ValueError(f"unknown quantile method {method!r}")
