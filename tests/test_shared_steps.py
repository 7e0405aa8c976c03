"""Steps that many jobs share: what they shuffle and where they do it."""

import datetime as dt

from agripanel.operators import names, outliers, series
from agripanel.operators.cleaning import distinct_rows
from agripanel.plans import common
from agripanel.sources.observations import OBSERVATION_SCHEMA


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_repeats_are_compared_after_the_shuffle(spark):
    at = dt.datetime(2020, 1, 1)
    row = ("CLP", "Crops", 1, "Aland", 2330, "Production", "0015", "Maize", 2000, 2000, "t", 5.0, None, None, None, at)
    other = row[:12] + ("A", None, None, at)
    rows = distinct_rows(spark.createDataFrame([row, row, other], OBSERVATION_SCHEMA))
    plan = _plan(rows)
    assert plan.count("Exchange") == 1 and plan.rindex("Aggregate") < plan.index("Exchange")
    assert sorted(r["_copies"] for r in rows.collect()) == [1, 2]


def test_ratios_to_neighbours_are_not_written(spark, monkeypatch):
    kept, write = [], series.cut_lineage
    monkeypatch.setattr(series, "cut_lineage", lambda df: kept.append(df.columns) or write(df))
    figures = spark.createDataFrame([(1, "0015", 2330, 2000 + i, 900.0 if i == 9 else 10.0 + i % 3) for i in range(20)], "area_code long, item_code string, element_code long, year int, value double")
    assert 2009 in [r["year"] for r in series.find_spikes(figures).collect()]
    assert "ratio" not in kept[0]


def test_training_reads_a_written_long_table(spark, data_root, monkeypatch):
    seen, widen = [], outliers.widen_measures
    monkeypatch.setattr(outliers, "widen_measures", lambda long: seen.append(long) or widen(long))
    outliers.trimmed_table(common.long(spark, f"{data_root}/sf0.001"))
    assert "Exchange" not in _plan(seen[0])


def test_names_are_matched_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(names, "NAMES_PER_TASK", 2)
    listed = spark.createDataFrame([("Maize",), ("Wheat",), ("Rye",), ("Oats",), ("Rice",)], "item string")
    typed = spark.createDataFrame([("maise",), (" Wheat",), ("Oats",), ("Barley",), ("Rie",)], "item string")
    assert names.with_keys(typed, "item").rdd.getNumPartitions() == 3
    found = {r["item"]: (r["match"], r["distance"]) for r in names.match_names(typed, listed, "item").collect()}
    assert found == {"maise": ("Maize", 1), " Wheat": ("Wheat", 0), "Oats": ("Oats", 0)}  # "Rie" is as near to Rye as to Rice
