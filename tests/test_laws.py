"""Jobs whose result SQL cannot state exactly, checked by their laws on real tables."""

import math

import pytest
from pyspark.sql import functions as F

from agripanel.plans import exploration, outlier_jobs, quality, training_views


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def test_load_raw_keeps_every_row_and_nulls_nan(spark, small):
    raw = quality.load_raw_observations(spark, small)
    stored = spark.read.parquet(f"{small}/crop_observations.parquet")
    assert raw.count() == stored.count()
    assert raw.where(F.isnan("value")).count() == 0
    assert raw.where(F.col("value").isNull()).count() == stored.where(F.col("value").isNull() | F.isnan("value")).count()


def test_approx_profile_within_five_percent(spark, small):
    exact = {r["column"]: r for r in quality.column_profile(spark, small).collect()}
    approx = {r["column"]: r for r in quality.approx_column_profile(spark, small).collect()}
    assert exact.keys() == approx.keys()
    for c, e in exact.items():
        a = approx[c]
        assert (a["non_null"], a["missing"], a["zeros"]) == (e["non_null"], e["missing"], e["zeros"])
        assert abs(a["distinct_approx"] - e["distinct"]) <= max(1, 0.05 * e["distinct"])


def _rank_ok(values, v, pos, tol):
    ranks = [i for i, x in enumerate(values) if x == v]
    return bool(ranks) and min(abs(i - pos) for i in ranks) <= tol


def test_approx_fences_rank_error(spark, small):
    pairs = outlier_jobs.flag_yield_production_outliers(spark, small)
    cols = {m: sorted(r[0] for r in pairs.select(m).collect()) for m in ("yield", "production")}
    for r in outlier_jobs.approx_iqr_fences(spark, small).collect():
        vals = cols[r["measure"]]
        n = len(vals)
        for p, q in ((0.25, r["q1"]), (0.75, r["q3"])):
            assert _rank_ok(vals, q, p * (n - 1), max(1, 0.001 * n))
        assert math.isclose(r["lower"], r["q1"] - 1.5 * (r["q3"] - r["q1"]))


def test_approx_trim_close_to_exact(spark, small):
    exact = outlier_jobs.build_training_table(spark, small).count()
    approx = outlier_jobs.approx_trim_training(spark, small)
    assert abs(approx.count() - exact) <= 0.01 * exact
    wide = outlier_jobs.widen_measures(spark, small)
    cols = ["area", "item", "year", "area_harvested", "yield", "production"]
    assert approx.select(*cols).exceptAll(wide.select(*cols)).count() == 0


def test_approx_medians_lie_in_their_groups(spark, small):
    training = outlier_jobs.training_rows(spark, small)
    bounds = {
        (r["area"], r["item"]): r
        for r in training.groupBy("area", "item").agg(F.min("area_harvested").alias("lo"), F.max("area_harvested").alias("hi")).collect()
    }
    for r in training_views.approx_median_defaults(spark, small).collect():
        b = bounds[(r["area"], r["item"])]
        assert b["lo"] <= r["median_area_harvested_approx"] <= b["hi"]


def test_approx_box_stats_consistent(spark, small):
    exact = {r["item"]: r for r in outlier_jobs.yield_box_stats_by_item(spark, small).collect()}
    for r in outlier_jobs.approx_box_stats_by_item(spark, small).collect():
        assert r["n"] == exact[r["item"]]["n"]
        assert math.isclose(r["upper_fence"], r["q3"] + 1.5 * (r["q3"] - r["q1"]), rel_tol=1e-12, abs_tol=1e-9)
        assert r["whisker_low"] >= r["lower_fence"] and r["whisker_high"] <= r["upper_fence"]


def test_pivots_agree_with_long_forms(spark, small):
    top = {(r["area"], r["item"]): r["total"] for r in exploration.top_area_items(spark, small).collect()}
    piv = exploration.pivot_top_area_items(spark, small).collect()
    cells = {(r["area"], c): r[c] for r in piv for c in r.asDict() if c != "area" and r[c] is not None}
    assert cells == top
    by_item = {(r["year"], r["item"]): r["production"] for r in exploration.yearly_production_by_item(spark, small).collect()}
    mat = exploration.year_by_item_matrix(spark, small).collect()
    cells = {(r["year"], c): r[c] for r in mat for c in r.asDict() if c != "year" and r[c] is not None}
    assert cells.keys() == by_item.keys()
    assert all(math.isclose(cells[k], v, rel_tol=1e-9) for k, v in by_item.items())


def test_cv_folds_on_training_rows(spark, small):
    rows = training_views.assign_cv_folds(spark, small).collect()
    n = len(rows)
    assert n == outlier_jobs.training_rows(spark, small).count()
    sizes = [sum(1 for r in rows if r["fold"] == f) for f in range(5)]
    q, rem = divmod(n, 5)
    assert sizes == [q + 1] * rem + [q] * (5 - rem)

    def key(r):
        # UTF-8 bytes order text by code point, as Spark does.
        return (r["area"].encode(), r["item"].encode(), r["year"])

    for f in range(4):
        assert max(key(r) for r in rows if r["fold"] == f) <= min(key(r) for r in rows if r["fold"] == f + 1)


def test_scatter_for_unknown_area_is_empty(spark, small):
    assert training_views.area_scatter_points_for(spark, small, "no such area").count() == 0
