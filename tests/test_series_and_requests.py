"""Series, forecasts, releases and requests, against plain versions on small made-up rows and by their laws on the small tables."""

import datetime as dt
import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from agripanel.operators import  names, series
from agripanel.plans import figures
from tests.test_models_and_streams import training_rows

FIGURE = "area_code long, item_code string, element_code long, year int, value double"


def plain_cost(years, x):
    """The least cost over all cuts of a series, tried one by one."""
    n, least = len(x), series.LEAST_RUN
    best = math.inf
    for k in range(n // least + 1):
        for cuts in combinations(range(least, n - least + 1), k):
            ends = [0, *cuts, n]
            if all(b - a >= least for a, b in zip(ends, ends[1:])):
                best = min(best, cost_of(years, x, ends))
    return best


def cost_of(years, x, ends):
    errors = 0
    for a, b in zip(ends, ends[1:]):
        line = np.polyfit(years[a:b] - years[a], x[a:b], 1)
        errors += ((np.polyval(line, years[a:b] - years[a]) - x[a:b]) ** 2).sum()
    return errors + series.SHIFT_COST * (len(ends) - 1)


def test_cuts_are_as_good_as_the_best_of_all():
    draw = np.random.default_rng(3)
    for turn in range(40):
        n = draw.integers(10, 19)
        years = np.cumsum(draw.integers(1, 4, n)) + 1960.0
        x = draw.normal(0, 0.2, n) + np.where(np.arange(n) >= draw.integers(4, n), draw.choice([0, 0.7, 3]), 0)
        begins, _ = series.best_cut(years, x)
        assert cost_of(years, x, [0, *begins, n]) == pytest.approx(plain_cost(years, x), abs=1e-9)


def test_planted_shifts_and_spikes_are_found(spark):
    rows = [(1, "a", 1, 1980 + k, 100.0 * 1.02**k * (3 if k >= 12 else 1)) for k in range(30) if k != 7]
    rows += [(2, "a", 1, 1980 + k, 50.0 + k % 3) for k in range(30)]
    shifts = series.find_level_shifts(spark.createDataFrame(rows, FIGURE)).collect()
    assert [(r.area_code, r.year) for r in shifts] == [(1, 1992)] and shifts[0].factor == pytest.approx(3)
    spiked = [(*r[:4], r[4] * 1000 if r[:4] == (2, "a", 1, 1990) else r[4]) for r in rows]
    found = series.find_spikes(spark.createDataFrame(spiked, FIGURE)).collect()
    assert (2, 1990) in {(r.area_code, r.year) for r in found}
    assert all(r.ratio == r.value / r.neighbour_median for r in found)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_names_equal_plain_search(spark):
    draw = random.Random(2)
    listed = ["Maize", "maize", "Rye", "Rice", "Oats", "Jalapeño", "Ñandú", "Nandu", "Ab", "", *("".join(draw.choices("abé", k=6)) for _ in range(15))]
    typed = [None, "", " ", "Rice", " RICE ", "MAIZE", "Mays", "x" * 500, *("".join(draw.choices("abé", k=draw.randint(3, 8))) for _ in range(60))]
    typed += ["".join(c for c in n if draw.random() > 0.15) for n in listed * 3]
    found = names.match_names(spark.createDataFrame([(t,) for t in typed], "n string"), spark.createDataFrame([(n,) for n in listed], "n string"), "n")
    expected = {}
    for t in {t for t in typed if t is not None}:
        near = sorted((edits(t.lower().strip(" "), n.lower().strip(" ")), n) for n in set(listed))
        if t in listed:
            expected[t] = (t, 0)
        elif near[0][0] <= 2 and near[0][0] < near[1][0]:
            expected[t] = (near[0][1], near[0][0])
    assert {r.n: (r.match, r.distance) for r in found.collect()} == expected


def test_estimates_beat_the_item_mean(spark, data_root):
    known = figures.current_figures(spark, f"{data_root}/sf0.001")
    errors = figures.estimate_errors(known).first()
    assert errors.estimate_error < errors.item_mean_error
    wanted = spark.createDataFrame([(-1, "0015", 2330, 2000, None)], FIGURE)
    assert figures.estimates_from_similar(known, wanted).first().estimate is None


def test_crop_sets_equal_counted_ones(spark, data_root):
    data = f"{data_root}/sf0.001"
    grown = figures.current_figures(spark, data).where("element_code = 2310 AND value > 0").select("area_code", "item_code").distinct().collect()
    areas = {}
    for r in grown:
        areas.setdefault(r.area_code, set()).add(r.item_code)
    counts = Counter(s for crops in areas.values() for k in range(1, 4) for s in combinations(sorted(crops), k))
    found = {tuple(r["items"]): r for r in figures.crops_grown_together(spark, data).collect()}
    expected = {s: n for s, n in counts.items() if len(s) > 1 and n >= max(2, 0.05 * len(areas))}
    assert {s: r.n_areas for s, r in found.items() if len(s) <= 3} == expected
    for s, r in found.items():
        assert r.lift == pytest.approx(r.n_areas / len(areas) / math.prod(counts[i,] / len(areas) for i in s))
