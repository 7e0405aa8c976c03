"""Model invariants and stream guarantees on small tables built here."""

import datetime as dt
import math

import pytest
from agripanel.sources.observations import OBSERVATION_SCHEMA
from agripanel.streaming import running_totals


def training_rows(spark, n=400):
    """A learnable training table: production follows area harvested times yield."""
    rows = []
    for i in range(n):
        area = f"area{i % 7}"
        item = f"item{i % 5}"
        year = 1990 + (i % 34)
        ah = 100.0 + (i * 37) % 900
        yl = 1000.0 + (i * 53) % 4000
        prod = ah * yl / 1000.0
        rows.append((area, item, year, ah, yl, prod, math.log1p(prod), i % 7, i % 5))
    return spark.createDataFrame(
        rows,
        "area string, item string, year int, area_harvested double, yield double, production double, "
        "production_log double, encoded_area int, encoded_item int",
    )


def observation(i, area_code=1, value=1.0, released=None, year=2000, element="Production", area="A"):
    """A made-up export row for the stream tests."""
    released = released or dt.datetime(2020, 1, 1)
    return ("CLP", "Crops", area_code, area, 2330, element, "0001", "Maize", year, year, "t", value, "A",
            "Official", None, released + dt.timedelta(seconds=i))


def test_running_totals_count_each_distinct_row_once(spark, scratch):
    landing = f"{scratch}/landing"
    rows = [observation(i, value=float(i + 1), year=2000 + i % 2) for i in range(4)]
    spark.createDataFrame(rows, OBSERVATION_SCHEMA).write.parquet(landing)
    running_totals.run_yearly_production(spark, landing, f"{scratch}/out", f"{scratch}/c")
    spark.createDataFrame(rows[:2] + [observation(9, value=100.0, year=1990)], OBSERVATION_SCHEMA).write.mode(
        "append"
    ).parquet(landing)
    running_totals.run_yearly_production(spark, landing, f"{scratch}/out", f"{scratch}/c")
    got = {r["year"]: (r["production"], r["n_rows"]) for r in running_totals.read_totals(spark, f"{scratch}/out").collect()}
    assert got == {2000: (4.0, 2), 2001: (6.0, 2), 1990: (100.0, 1)}


def test_year_by_area_matrix_has_every_cell(spark, data_root):
    from agripanel.plans import exploration

    folder = f"{data_root}/sf0.001"
    cells = {(r.area, r.year): r.production for r in exploration.yearly_production_by_area(spark, folder).collect() if r.production is not None}
    found = {(r["area"], int(y)): v for r in exploration.year_by_area_matrix(spark, folder).collect() for y, v in r.asDict().items() if y != "area" and v is not None}
    assert found.keys() == cells.keys()
    assert all(abs(found[k] - v) <= 1e-9 * abs(v) for k, v in cells.items())
