"""Hand-sized cases for the semantics the jobs must keep."""

import math

import pytest
from pyspark.sql import functions as F

from agripanel.functions import scalar
from agripanel.functions.quantiles import exact_quantiles
from agripanel.operators import cleaning, features, outliers, profiling, reshape, summaries, trends
from agripanel.sources.csv_io import read_csv, write_csv
from agripanel.sources.observations import LONG_SCHEMA, SchemaMismatch, check_schema, OBSERVATION_SCHEMA


def col(df, name):
    return [r[name] for r in df.collect()]


def test_dedupe_keeps_one_copy_of_rows_with_nulls(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("a", None)], "x string, v double")
    dup = profiling.duplicate_count(df).collect()[0]
    assert (dup["n_rows"], dup["n_distinct"], dup["duplicates"]) == (3, 1, 2)
    assert cleaning.drop_duplicates(df).count() == 1


def test_zero_then_mean(spark):
    df = spark.createDataFrame([(1, 10.0), (2, 0.0), (3, None), (4, 30.0)], "k int, v double")
    z = cleaning.zero_to_null_columns(df, ["v"])
    out = cleaning.impute_mean(z, ["v"]).orderBy("k")
    assert col(out, "v") == [10.0, 20.0, 20.0, 30.0]


def test_integer_mean_rounds_half_to_even(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "y int")
    assert sorted(col(cleaning.impute_mean(df, ["y"]), "y")) == [1, 2, 2]
    df = spark.createDataFrame([(1,), (4,), (None,)], "y int")
    assert sorted(col(cleaning.impute_mean(df, ["y"]), "y")) == [1, 2, 4]


def test_all_null_column_stays_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "v double")
    assert col(cleaning.impute_mean(df, ["v"]), "v") == [None, None]


def test_mode_tie_goes_to_smallest(spark):
    vals = ["b", "b", "c", "c", "a", "a", None, None, None]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    assert set(col(cleaning.impute_mode(df, ["s"]), "s")) == {"a", "b", "c"}
    assert col(cleaning.mode_values(df, ["s"]), "s") == ["a"]


def test_forward_then_backward_fill(spark):
    df = spark.createDataFrame([(0, None), (1, 5.0), (2, None), (3, 7.0), (4, None)], "i int, v double")
    ff = cleaning.forward_fill(df, ["v"], ["i"])
    assert col(ff.orderBy("i"), "v") == [None, 5.0, 5.0, 7.0, 7.0]
    bf = cleaning.backward_fill(ff, ["v"], ["i"])
    assert col(bf.orderBy("i"), "v") == [5.0, 5.0, 5.0, 7.0, 7.0]


def test_fill_across_many_chunks_of_one_group(spark):
    # One large group spread over many range partitions, with gaps at chunk edges.
    n = 3000
    rows = [(g, i, (float(i) if i % 97 == 5 else None)) for g in ("hot", "cold") for i in range(n)]
    rows.append(("empty", 0, None))
    df = spark.createDataFrame(rows, "g string, i int, v double").repartition(16)
    filled = cleaning.ordered_fill(df, ["v"], ["i"], ["g"], chunks=16)
    out = {(r["g"], r["i"]): r["v"] for r in filled.collect()}
    known = [i for i in range(n) if i % 97 == 5]
    for i in range(n):
        prev = [k for k in known if k <= i]
        want = float(prev[-1]) if prev else float(known[0])
        assert out[("hot", i)] == want
    assert out[("empty", 0)] is None


def test_clean_observations_semantics(spark):
    rows = [
        ("A", "Maize", "Yield", 2000, 10.0, "x"),
        ("A", "Maize", "Yield", 2000, 10.0, "x"),  # exact repeat: dropped
        ("A", "Maize", "Yield", 2000, 10.0, "y"),  # differs in a dropped column: kept
        ("A ", "Maize", "Yield", 2001, 0.0, "x"),  # zero becomes the mean; padded name kept
        ("A", "Maize", "Yield", 0, float("nan"), "x"),  # NaN and zero year become means
    ]
    raw = spark.createDataFrame(rows, "area string, item string, element string, year int, value double, flag string")
    raw = raw.withColumn("year_code", F.col("year")).withColumn("value", F.when(~F.isnan("value"), F.col("value")))
    long = cleaning.clean_observations(raw).collect()
    assert len(long) == 4
    assert sorted(r["area"] for r in long) == ["A", "A", "A", "A "]
    assert all(r["value"] == 10.0 for r in long)
    assert sorted(r["year"] for r in long) == [2000, 2000, 2000, 2001]
    same, report = cleaning.clean_with_report(raw)
    assert sorted(map(tuple, same.collect())) == sorted(map(tuple, long))
    rep = {r["column"]: r for r in report.collect()}
    assert rep["value"]["missing_before"] == 2 and rep["value"]["missing_after"] == 0
    assert rep["year"]["missing_before"] == 1 and rep["year"]["missing_after"] == 0
    assert rep["area"]["missing_before"] == 0 and rep["area"]["repeats_removed"] == 1


def test_fences_and_box_stats(spark):
    df = spark.createDataFrame([(v,) for v in [1.0, 2.0, 3.0, 4.0, 10.0, 20.0]], "v double")
    f = outliers.compute_fences(df, ["v"])["v"]
    assert (f.q1, f.q3) == (2.25, 8.5)
    assert (f.lower, f.upper) == (-7.125, 17.875)
    b = outliers.box_stats(df.withColumn("g", F.lit("x")), ["g"], "v").collect()[0]
    assert (b["q1"], b["median"], b["q3"]) == (2.25, 3.5, 8.5)
    assert (b["whisker_low"], b["whisker_high"], b["n_fliers"]) == (1.0, 10.0, 1)


def test_value_on_fence_is_kept_and_not_flagged(spark):
    df = spark.createDataFrame([(v,) for v in [1.0, 2.0, 3.0, 4.0, 7.0]], "v double")
    f = outliers.compute_fences(df, ["v"])["v"]
    assert f.upper == 7.0
    assert df.where(outliers.outside("v", f)).count() == 0
    assert df.where(outliers.within("v", f)).count() == 5


def test_sequential_trim_differs_from_fused(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 1.0), (3.0, 1.0), (4.0, 9.0), (100.0, 9.0)], "a double, b double")
    trimmed, steps = outliers.trim_sequential(df, ["a", "b"])
    assert trimmed.count() == 3
    assert [s.measure for s in steps] == ["a", "b"]


def test_widen_multiplies_repeated_keys_and_needs_all_measures(spark):
    rows = [
        ("A", "i", 2000, "Area harvested", 1.0),
        ("A", "i", 2000, "Yield", 2.0),
        ("A", "i", 2000, "Yield", 3.0),
        ("A", "i", 2000, "Production", 4.0),
        ("B", "i", 2000, "Area harvested", 1.0),
        ("B", "i", 2000, "Production", 4.0),
    ]
    long = spark.createDataFrame(rows, "area string, item string, year int, element string, value double")
    wide = reshape.widen_measures(long).collect()
    assert len(wide) == 2 and {r["area"] for r in wide} == {"A"}


def test_growth_with_year_gaps(spark):
    rows = [("A", 2019, 10.0), ("A", 2020, 20.0), ("A", 2022, 50.0), ("A", 2023, 40.0)]
    rows += [("B", y, v) for y, v in zip(range(2019, 2024), [9.0, 8.0, 7.0, 6.0, 5.0])]
    rows += [("C", 2019, 1.0)]
    yearly = spark.createDataFrame(rows, "item string, year int, production double")
    ch = trends.yoy_change(yearly, ["item"])
    a = {r["year"]: r["change"] for r in ch.where("item = 'A'").collect()}
    assert a == {2019: None, 2020: 10.0, 2022: None, 2023: -10.0}
    growth = {r["item"]: r["g"] for r in ch.groupBy("item").agg(F.avg("change").alias("g")).collect()}
    assert growth == {"A": 0.0, "B": -1.0, "C": None}
    # Without B, 2021 is missing for every item and is bridged.
    ch2 = trends.yoy_change(yearly.where("item != 'B'"), ["item"])
    a2 = {r["year"]: r["change"] for r in ch2.where("item = 'A'").collect()}
    assert a2 == {2019: None, 2020: 10.0, 2022: 30.0, 2023: -10.0}


def test_falling_lists_mildest_first(spark):
    g = spark.createDataFrame([("a", -1.0), ("b", -5.0), ("c", -9.0), ("d", 0.0), ("e", 3.0)], "item string, mean_growth double")
    assert col(trends.growth_ranking(g, "item", "falling", 2), "mean_growth") == [-1.0, -5.0]
    assert col(trends.growth_ranking(g, "item", "steepest", 2), "mean_growth") == [-9.0, -5.0]
    assert col(trends.growth_ranking(g, "item", "rising", 5), "item") == ["e"]


def test_codes_follow_code_point_order(spark):
    df = spark.createDataFrame([("Brand#2",), ("Brand#10",), ("Brand#1",), ("brand#1",), ("Émile",)], "b string")
    codes = dict((r["b"], r["encoded_b"]) for r in features.dense_codes(df, "b").collect())
    assert codes == {"Brand#1": 0, "Brand#10": 1, "Brand#2": 2, "brand#1": 3, "Émile": 4}


def test_unseen_label_raises(spark):
    fitted = features.dense_codes(spark.createDataFrame([("a",), ("b",)], "x string"), "x")
    ok = features.apply_encoding(spark.createDataFrame([("b",), (None,)], "x string"), fitted, "x")
    assert sorted(r["encoded_x"] for r in ok.collect() if r["x"]) == [1]
    with pytest.raises(features.UnseenLabel):
        features.apply_encoding(spark.createDataFrame([("c",)], "x string"), fitted, "x")


def test_robust_scaling(spark):
    df = spark.createDataFrame(
        [(float(a), float(b)) for a, b in zip([1, 2, 3, 4, 10, 20], [5, 5, 5, 5, 5, 9])], "x double, y double"
    )
    stats = features.robust_scaler_stats(df, ["x", "y"])
    out = features.apply_robust_scaling(df, stats).collect()
    assert math.isclose(max(r["x_scaled"] for r in out), (20 - 3.5) / 6.25)
    assert max(r["y_scaled"] for r in out) == 4.0


@pytest.mark.parametrize("n", [12, 10, 3, 1])
def test_folds_are_contiguous_blocks(spark, n):
    df = spark.createDataFrame([(f"a{i:03d}", "x", 2000 + i) for i in range(n)], "area string, item string, year int")
    folds = features.assign_folds(df, 5).orderBy("area").collect()
    sizes = [sum(1 for r in folds if r["fold"] == f) for f in range(5)]
    q, r = divmod(n, 5)
    assert sizes == [q + 1] * r + [q] * (5 - r)
    assert [r["fold"] for r in folds] == sorted(r["fold"] for r in folds)


def test_horizon(spark):
    df = spark.createDataFrame([(2023,), (2025,), (2026,)], "y int")
    fut = col(df.select(scalar.forecast_horizon("y", True).alias("h")), "h")
    now = col(df.select(scalar.forecast_horizon("y", False).alias("h")), "h")
    assert fut == [2030, 2030, 2030]
    assert now == [2023, 2025, 2030]


def test_split_is_seeded_md5(spark):
    df = spark.createDataFrame([("a", "b", 2000)], "area string, item string, year int")
    import hashlib

    h = df.select(scalar.split_hash("area", "item", "year").alias("h")).collect()[0]["h"]
    assert h == int(hashlib.md5(b"42|a|b|2000").hexdigest()[:8], 16)
    assert features.split_rows(df).collect()[0]["is_test"] == (h % 100 < 20)


def test_csv_round_trip_keeps_text_exactly(spark, scratch):
    # Made-up names exercising commas, quotes, padding, case and accents.
    rows = [
        ('Maize, "green"', " Jalapeño ", "Yield", 2001, 0.1 + 0.2),
        ("UPPER", "x", "Production", 1961, 1e300),
        ("", "trailing ", "Area harvested", 2023, -0.0),
    ]
    df = spark.createDataFrame(rows, LONG_SCHEMA)
    write_csv(df, scratch)
    back = read_csv(spark, scratch, LONG_SCHEMA).collect()
    assert sorted(map(tuple, back)) == sorted(rows)


def test_schema_mismatch_fails(spark):
    df = spark.createDataFrame([(1,)], "area_code int")
    with pytest.raises(SchemaMismatch):
        check_schema(df, OBSERVATION_SCHEMA)


def test_top_k_ties_go_to_first_key(spark):
    freq = spark.createDataFrame([("b", 5), ("a", 5), ("c", 7)], "item string, row_count bigint")
    top = summaries.top_by_count(freq, "item", 2).collect()
    assert [(r["rank"], r["item"]) for r in top] == [(1, "c"), (2, "a")]
    ext = summaries.frequency_extremes(freq, "item").collect()[0]
    assert (ext["most_item"], ext["least_item"]) == ("c", "a")


def test_exact_quantiles_single_value_group(spark):
    df = spark.createDataFrame([("g", 4.0)], "g string, v double")
    r = exact_quantiles(df, "v", [0.25, 0.5, 0.75], by=["g"]).collect()[0]
    assert (r["n"], r["q0"], r["q1"], r["q2"]) == (1, 4.0, 4.0, 4.0)
