"""Yearly series: neighbouring figures, spikes, level shifts and trends carried forward."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agripanel.functions.quantiles import exact_quantiles
from agripanel.operators.outliers import IQR_FACTOR
from agripanel.session import cut_lineage

SERIES = ["area_code", "item_code", "element_code"]
NEIGHBOUR_YEARS = 3
LEAST_RUN = 5  # figures between two level shifts
SHIFT_COST = 0.2  # squared log error that one more level shift must save
LEVEL_GAIN, TREND_GAIN = 0.3, 0.01  # how far a new figure moves the level and the yearly trend


def neighbour_median(figures: DataFrame, years: int = NEIGHBOUR_YEARS, by: Sequence[str] = SERIES) -> DataFrame:
    """Add ``neighbour_median``: the median of the series' figures up to ``years`` calendar years before and after each one.

    Missing figures don't count; without any neighbour the median is null.  A year occurs once in a series.
    """
    near = Window.partitionBy(*by).orderBy("year")
    before, after = (F.collect_list("value").over(near.rangeBetween(*span)) for span in ((-years, -1), (1, years)))
    middle = lambda v: F.when(F.size(v) > 0, (F.get(v, F.floor((F.size(v) - 1) / 2).cast("int")) + F.get(v, F.floor(F.size(v) / 2).cast("int"))) / 2)
    ordered = figures.withColumn("_near", F.sort_array(F.concat(before, after)))
    return ordered.withColumn("neighbour_median", middle(F.col("_near"))).drop("_near")


def find_spikes(figures: DataFrame) -> DataFrame:
    """Figures whose ratio to their neighbours' median lies beyond the 1.5-IQR fences of all ratios of their element."""
    known = neighbour_median(figures.where(F.col("value").isNotNull())).select(*SERIES, "year", "value", "neighbour_median")
    ratios = cut_lineage(known.where("neighbour_median != 0")).withColumn("ratio", F.col("value") / F.col("neighbour_median"))  # cheaper to take again than to keep
    q = exact_quantiles(ratios, "ratio", [0.25, 0.75], by=["element_code"], names=["q1", "q3"])
    margin = IQR_FACTOR * (F.col("q3") - F.col("q1"))
    beyond = (F.col("ratio") < F.col("q1") - margin) | (F.col("ratio") > F.col("q3") + margin)
    return ratios.join(F.broadcast(q), "element_code").where(beyond).select(*SERIES, "year", "value", "neighbour_median", "ratio")  # one row per element


def best_cut(years: np.ndarray, x: np.ndarray, least: int = LEAST_RUN, cost: float = SHIFT_COST) -> tuple[list[int], list[float]]:
    """Cut a series into runs with a least-squares line each: where each run but the first begins, and its jump from the line before.

    The cut has the smallest sum of squared residuals plus ``cost`` per run, over all cuts into runs of at
    least ``least`` figures; dynamic programming finds it from the best cuts of all shorter beginnings.
    """
    n = len(x)
    if n < 2 * least:
        return [], []
    t, v = years - years.mean(), x - x.mean()
    sums = np.concatenate([np.zeros((1, 6)), np.cumsum(np.stack([np.ones(n), t, v, t * t, t * v, v * v], axis=1), axis=0)])
    count, st, sv, stt, stv, svv = np.moveaxis(sums[None] - sums[:, None], 2, 0)  # [i, j]: over figures i to j - 1
    with np.errstate(divide="ignore", invalid="ignore"):
        slope = (stv - st * sv / count) / (stt - st * st / count)
        error = svv - sv * sv / count - slope * (stv - st * sv / count)
    best, begin = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    best[0] = 0
    for end in range(least, n + 1):
        starts = np.arange(0, end - least + 1)
        totals = best[starts] + np.maximum(error[starts, end], 0) + cost
        begin[end], best[end] = starts[totals.argmin()], totals.min()
    cuts, end = [n], n
    while end:
        end = int(begin[end])
        cuts.append(end)
    cuts.reverse()
    line = lambda a, b, at: sv[a, b] / count[a, b] + slope[a, b] * (t[at] - st[a, b] / count[a, b])
    return cuts[1:-1], [float(line(b, c, b) - line(a, b, b)) for a, b, c in zip(cuts, cuts[1:], cuts[2:])]


def find_level_shifts(figures: DataFrame, by: Sequence[str] = SERIES) -> DataFrame:
    """``year, factor`` for each lasting jump of a series' positive figures, from :func:`best_cut` over their logarithms.

    A series has one figure a year at most, so it is gathered whole.
    """
    points = figures.where("value > 0").groupBy(*by).agg(F.sort_array(F.collect_list(F.struct("year", F.log("value").alias("x")))).alias("points"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, years, factors = [], [], []
            points = batch.column(len(by))
            bounds = points.offsets.to_numpy()
            year, x = (points.values.field(i).to_numpy(zero_copy_only=False).astype(float) for i in range(2))
            for row, (a, b) in enumerate(zip(bounds, bounds[1:])):
                begins, jumps = best_cut(year[a:b], x[a:b])
                rows += [row] * len(begins)
                years += [int(year[a + k]) for k in begins]
                factors += np.exp(jumps).tolist()
            keys = [batch.column(i).take(pa.array(rows, pa.int64())) for i in range(len(by))]
            yield pa.RecordBatch.from_arrays([*keys, pa.array(years, pa.int32()), pa.array(factors, pa.float64())], names=[*by, "year", "factor"])

    kinds = {f.name: f.dataType.simpleString() for f in points.schema}
    return points.where(F.size("points") >= 2 * LEAST_RUN).mapInArrow(run, ", ".join([*(f"{c} {kinds[c]}" for c in by), "year int", "factor double"]))


def carry_trend(yearly: DataFrame, by: Sequence[str], year: str = "year", x: str = "x") -> DataFrame:
    """``at`` (last year), ``level`` and ``trend`` of each series after exponential smoothing along its years.

    Each figure moves the level by a share of its surprise and the yearly trend by a smaller one; gaps
    between years stretch the step and damp the change of the trend.  A series has one row a year.
    """
    points = F.sort_array(F.collect_list(F.struct(F.col(year).alias("year"), F.col(x).cast("double").alias("x"))))

    def step(state: Column, point: Column) -> Column:
        gap = point["year"] - state["at"]
        expected = state["level"] + gap * state["trend"]
        surprise = point["x"] - expected
        return F.struct(point["year"].alias("at"), (expected + LEVEL_GAIN * surprise).alias("level"), (state["trend"] + TREND_GAIN * surprise / gap).alias("trend"))

    first = F.struct(F.get("points", 0)["year"].alias("at"), F.get("points", 0)["x"].alias("level"), F.lit(0.0).alias("trend"))
    series = yearly.groupBy(*by).agg(points.alias("points"))
    return series.select(*by, F.reduce(F.slice("points", 2, F.greatest(F.size("points") - 1, F.lit(0))), first, step).alias("s")).select(*by, "s.*")
