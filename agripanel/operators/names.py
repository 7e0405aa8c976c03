"""Find the listed name that a mistyped one means."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agripanel.session import cut_lineage

MOST_EDITS = 2
NAMES_PER_TASK = 10_000  # each has some 200 shortened forms


def shortened(text: Column) -> Column:
    """``text`` with up to two characters left out, in every way.

    Two texts at most two edits apart have one of these in common, so an equality join finds all such pairs.
    """
    without = lambda t, i: F.concat(F.substring(t, F.lit(1), i), F.substring(t, i + 2, F.length(t)))
    places = lambda t: F.when(F.length(t) > 0, F.sequence(F.lit(0), F.length(t) - 1)).otherwise(F.array().cast("array<int>"))
    once = F.transform(places(text), lambda i: without(text, i))
    twice = F.flatten(F.transform(once, lambda t: F.transform(places(t), lambda i: without(t, i))))
    return F.array_distinct(F.concat(F.array(text), once, twice))


def with_keys(names: DataFrame, text: str) -> DataFrame:
    """A row for each shortened form of ``text``, with its hash as ``key``; a task makes those of about ``NAMES_PER_TASK`` names."""
    dealt = names.repartition(max(1, -(-names.count() // NAMES_PER_TASK)))
    return dealt.withColumn("key", F.explode(F.transform(shortened(F.col(text)), lambda t: F.xxhash64(t))))


def match_names(typed: DataFrame, listed: DataFrame, column: str) -> DataFrame:
    """``column, match, distance`` for every distinct name in ``typed`` that means one of those in ``listed``.

    A name listed as typed means itself.  Others mean the nearest listed name, at most two edits away without regard to
    letter case and outer spaces, unless several are equally near.
    """
    plain = lambda c: F.trim(F.lower(F.col(c)))
    known = listed.select(F.col(column).alias("match")).where("match IS NOT NULL").distinct()
    longest = known.agg(F.max(F.length(plain("match"))).alias("longest"))
    asked = cut_lineage(typed.select(column).where(F.col(column).isNotNull()).distinct())
    exact = asked.join(known, F.col(column) == F.col("match"), "left_semi").select(column, F.col(column).alias("match"), F.lit(0).alias("distance"))
    open_names = asked.join(known, F.col(column) == F.col("match"), "left_anti").crossJoin(F.broadcast(longest))  # one row
    # A text longer than any listed name by more than the edits allowed means none, however long it is.
    open_names = open_names.where(F.length(plain(column)) <= F.col("longest") + MOST_EDITS)
    left = with_keys(open_names.select(column, plain(column).alias("a")), "a")
    right = with_keys(known.select("match", plain("match").alias("b")), "b")
    # Sorted, not broadcast: the shortened forms take far more room than the planner expects of the names.
    near = left.join(right.hint("merge"), "key").select(column, "match", "a", "b").distinct()
    near = near.withColumn("distance", F.levenshtein("a", "b")).where(F.col("distance") <= MOST_EDITS)
    ranked = near.groupBy(column, "distance").agg(F.count(F.lit(1)).alias("equal"), F.min("match").alias("match"))
    nearest = ranked.groupBy(column).agg(F.min_by(F.struct("match", "distance", "equal"), "distance").alias("best"))
    return cut_lineage(exact.unionByName(nearest.where("best.equal = 1").select(column, "best.match", "best.distance")))
