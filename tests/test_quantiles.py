"""The distributed exact quantiles equal the textbook definition, skewed groups included."""

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from agripanel.functions.quantiles import approx_quantiles, column_quantiles, exact_quantiles

PROBS = [0.0, 0.25, 0.5, 0.75, 1.0]


def textbook(values, p):
    return float(np.percentile(np.array(values, dtype=float), p * 100, method="linear"))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    groups=st.dictionaries(
        st.sampled_from(["a", "b", "c"]),
        st.lists(st.one_of(st.integers(-50, 50).map(float), st.floats(-1e6, 1e6, allow_nan=False)), min_size=1, max_size=60),
        min_size=1,
    )
)
def test_matches_linear_interpolation(spark, groups):
    rows = [(g, v) for g, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "g string, v double")
    # small_group=0 and a coarse sketch force the bracketing path even on tiny groups.
    for kwargs in ({"small_group": 0, "accuracy": 10}, {}, {"bounded_groups": True}):
        out = {r["g"]: r for r in exact_quantiles(df, "v", PROBS, by=["g"], **kwargs).collect()}
        for g, vs in groups.items():
            assert out[g]["n"] == len(vs)
            for i, p in enumerate(PROBS):
                assert np.isclose(out[g][f"q{i}"], textbook(vs, p), rtol=1e-12, atol=1e-9)


def test_hot_group_and_global(spark):
    # One group holds most rows, with many repeated values.
    rows = [("hot", float(i % 97)) for i in range(20000)] + [("cold", float(i)) for i in range(7)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(8)
    out = {r["g"]: r for r in exact_quantiles(df, "v", [0.1, 0.5, 0.9], by=["g"], small_group=100, accuracy=1000).collect()}
    hot = [float(i % 97) for i in range(20000)]
    for i, p in enumerate([0.1, 0.5, 0.9]):
        assert out["hot"][f"q{i}"] == pytest.approx(textbook(hot, p))
        assert out["cold"][f"q{i}"] == pytest.approx(textbook(list(map(float, range(7))), p))
    glob = exact_quantiles(df, "v", [0.5], small_group=100, accuracy=1000).collect()[0]
    assert glob["q0"] == pytest.approx(textbook([v for _, v in rows], 0.5))


def test_nulls_skipped_and_empty_global(spark):
    df = spark.createDataFrame([(None,), (1.0,), (3.0,)], "v double")
    r = exact_quantiles(df, "v", [0.5]).collect()[0]
    assert (r["n"], r["q0"]) == (2, 2.0)
    empty = exact_quantiles(df.where(F.lit(False)), "v", [0.5]).collect()
    assert len(empty) == 1 and empty[0]["n"] == 0 and empty[0]["q0"] is None


def test_approx_rank_error_bound(spark):
    vals = [float(i) for i in range(10000)]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    r = approx_quantiles(df, "v", [0.25, 0.75], accuracy=10000).collect()[0]
    for i, p in enumerate([0.25, 0.75]):
        assert abs(vals.index(r[f"q{i}"]) - p * (len(vals) - 1)) <= 0.001 * len(vals)


@pytest.mark.parametrize("limits", [{}, {"small": 0, "accuracy": 1000}, {"small": 0, "accuracy": 10}])
def test_whole_columns(spark, limits):
    draw = np.random.default_rng(1)
    a, b = draw.normal(size=3000), draw.integers(0, 9, 3000)
    df = spark.createDataFrame([(float(x), int(y), None) for x, y in zip(a, b)] + [(None, 3, None)], "a double, b int, c double")
    found = column_quantiles(df, {c: F.col(c) for c in "abc"}, PROBS, **limits)
    assert found["a"] == pytest.approx([textbook(a, p) for p in PROBS])
    assert found["b"] == pytest.approx([textbook([*b, 3], p) for p in PROBS])
    assert found["c"] is None
