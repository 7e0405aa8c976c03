"""Jobs on the current figures: unit repair, spikes and level shifts, growth by source, estimates, and what releases changed."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml.fpm import FPGrowth
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agripanel.functions.scalar import is_test_row
from agripanel.operators import series
from agripanel.operators.features import code_lists
from agripanel.plans import common
from agripanel.plans.reports import AREA_HARVESTED, CURRENT_MEASURES_SQL, PRODUCTION, YIELD, current_figures
from agripanel.session import cut_lineage, export_path, fresh_path
from agripanel.sources.observations import read_table
from agripanel.streaming.upsert import KEY

log = logging.getLogger(__name__)

MEASURES = {"area_harvested": AREA_HARVESTED, "yield": YIELD, "production": PRODUCTION}


# ---------------------------------------------------------------- spikes and shifts

def find_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single figures that stand out from the years around them, as typing and unit errors do."""
    return series.find_spikes(current_figures(spark, data_dir))


def find_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years in which a series jumps to a new level for good; spikes are left out first."""
    figures = cut_lineage(current_figures(spark, data_dir).select(*KEY, "value"))
    return series.find_level_shifts(figures.join(series.find_spikes(figures).select(*KEY), KEY, "left_anti"))


# ---------------------------------------------------------------- the clean panel

def repaired_measures(figures: DataFrame) -> DataFrame:
    """Area harvested, yield and production side by side, figures a thousandfold off their neighbours put right and one missing measure derived."""
    known = series.neighbour_median(figures.where(F.col("element_code").isin(*MEASURES.values()) & F.col("value").isNotNull()))
    off = F.round(F.log(1000.0, F.abs(F.col("value") / F.col("neighbour_median"))))
    known = known.withColumn("_off", F.when(F.col("neighbour_median") != 0, off).otherwise(0.0))
    known = known.withColumn("value", F.col("value") / F.pow(F.lit(1000.0), "_off"))
    wide = known.groupBy("area_code", "item_code", "year").agg(
        *[F.max(F.when(F.col("element_code") == code, F.col("value"))).alias(name) for name, code in MEASURES.items()],
        F.coalesce(F.max(F.col("_off") != 0), F.lit(False)).alias("repaired"),
    )
    area, yl, tons = (F.col(c) for c in MEASURES)
    ways = {"area_harvested": 1000 * tons / yl, "yield": 1000 * tons / area, "production": area * yl / 1000}  # null unless the other two are there
    derived = F.coalesce(*[F.when(F.col(c).isNull() & way.isNotNull(), F.lit(c)) for c, way in ways.items()])
    filled = [F.coalesce(F.col(c), way).alias(c) for c, way in ways.items()]
    return wide.select("area_code", "item_code", "year", *filled, "repaired", derived.alias("derived"))


def clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel of :func:`build_clean_panel` without writing it."""
    areas = read_table(spark, data_dir, "geo_areas").select("area_code", "area")
    items = read_table(spark, data_dir, "crop_items").select("item_code", "item")
    panel = repaired_measures(current_figures(spark, data_dir)).join(areas, "area_code", "left").join(items, "item_code", "left")
    return panel.select("area_code", "item_code", "year", "area", "item", *MEASURES, "repaired", "derived")


def build_clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the analysis-ready panel, replacing earlier output, and return the table as written."""
    path, panel = export_path(spark, "clean_panel", data_dir), clean_panel(spark, data_dir)
    panel.write.mode("overwrite").parquet(path)
    return spark.read.schema(panel.schema).parquet(path)


def production_growth_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each crop's yearly production change, split into the part of more or less land and that of better or worse yields.

    Areas count where both land and yield are known in a year and in the year before.
    """
    panel = repaired_measures(current_figures(spark, data_dir)).where("area_harvested IS NOT NULL AND yield IS NOT NULL")
    last_year = Window.partitionBy("area_code", "item_code").orderBy("year").rangeBetween(-1, -1)
    pairs = panel.select("item_code", "year", F.col("area_harvested").alias("a1"), F.col("yield").alias("y1"),
                         F.first("area_harvested").over(last_year).alias("a0"), F.first("yield").over(last_year).alias("y0"))
    return pairs.where("a0 IS NOT NULL").groupBy("item_code", "year").agg(
        F.count(F.lit(1)).alias("n_areas"), F.sum(F.expr("(a1 - a0) * (y0 + y1) / 2000")).alias("land_effect"),
        F.sum(F.expr("(y1 - y0) * (a0 + a1) / 2000")).alias("yield_effect"), F.sum(F.expr("(a1 * y1 - a0 * y0) / 1000")).alias("change"),
    )


# ---------------------------------------------------------------- releases and code lists

def compare_releases(
    spark: SparkSession, data_dir: str,
    old: dt.datetime = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc), new: dt.datetime = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """Every figure released before ``new``: added, revised or left unchanged since the releases before ``old``.

    One grouped pass keeps the latest release before either date; of several at one time the greatest value counts.
    """
    latest = lambda before: F.max(F.when(F.col("released_at") < F.lit(before), F.struct("released_at", "value")))
    figures = common.raw(spark, data_dir).groupBy("area_code", "item_code", "element_code", "year").agg(latest(old).alias("old"), latest(new).alias("new"))
    status = F.when(F.col("old").isNull(), "added").when(F.col("old.value").eqNullSafe(F.col("new.value")), "unchanged").otherwise("revised")
    changes = cut_lineage(figures.where("new IS NOT NULL").select(
        "area_code", "item_code", "element_code", "year", F.col("old.value").alias("old_value"), F.col("new.value").alias("new_value"), status.alias("status")
    ))
    for r in changes.groupBy("status").count().collect():  # three kinds
        log.info("%d figures %s", r["count"], r["status"])
    return changes


CHECKS = ["unknown_area", "area_name", "unknown_item", "item_name", "unit", "flag"]


def failed_code_checks(rows: DataFrame, areas: DataFrame, items: DataFrame, units: DataFrame, flags: DataFrame) -> DataFrame:
    """``rows`` with ``failed``, the names of the code-list checks that each of them fails."""
    listed = F.lit(True)
    rows = rows.join(areas.select("area_code", F.col("area").alias("_area")), "area_code", "left")
    rows = rows.join(items.select("item_code", F.col("item").alias("_item")), "item_code", "left")
    rows = rows.join(units.select("element_code", "element", "unit", listed.alias("_unit")).distinct(), ["element_code", "element", "unit"], "left")
    rows = rows.join(flags.select("flag", "flag_description", listed.alias("_flag")).distinct(), ["flag", "flag_description"], "left")
    conditions: list[Column] = [
        F.col("_area").isNull(), F.col("_area") != F.col("area"), F.col("_item").isNull(), F.col("_item") != F.col("item"), F.col("_unit").isNull(),
        F.col("_flag").isNull() & ~(F.col("flag").isNull() & F.col("flag_description").isNull()),
    ]
    failed = F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in zip(CHECKS, conditions, strict=True)]))
    return rows.withColumn("failed", failed).drop("_area", "_item", "_unit", "_flag")


def audit_code_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the export that disagree with the code lists, counted per check; they are written to a quarantine table, once each."""
    lists = [read_table(spark, data_dir, name) for name in ("geo_areas", "crop_items", "element_units", "flag_legend")]
    path = fresh_path(spark, "quarantine", "code_lists")
    failed_code_checks(common.raw_as_stored(spark, data_dir), *lists).where(F.size("failed") > 0).write.parquet(path)
    log.info("rows that fail a code-list check are in %s", path)
    counts = spark.read.parquet(path).select("area_code", F.explode("failed").alias("check_name")).groupBy("check_name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("area_code").alias("n_areas")
    )
    every = spark.createDataFrame([(c,) for c in CHECKS], "check_name string")
    return every.join(counts, "check_name", "left").fillna(0, ["n_rows", "n_areas"])


# ---------------------------------------------------------------- likeness of areas and crops

FACTORS, TURNS, RESTRAINT = 8, 10, 0.05


def estimates_from_similar(known: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` keys (area, item, element and year) with an ``estimate`` of their figure, learned from the ``known`` ones above 0.

    Logarithms are taken apart into the item's mean, the year's common deviation, and what
    area and item have in common beyond that: factors learned by alternating least squares.  Codes carry their element, so units
    never mix.  The estimate is null where the area or the item has no known figure of the element.
    """
    place, crop = F.concat_ws("|", "element_code", "area_code"), F.concat_ws("|", "element_code", "item_code")
    logs = known.where("value > 0").select(*KEY, F.log("value").alias("x"), place.alias("place"), crop.alias("crop"))
    means = cut_lineage(logs.groupBy("crop").agg(F.avg("x").alias("mean")))
    logs = logs.join(means, "crop").withColumn("x", F.col("x") - F.col("mean"))
    pairs = cut_lineage(logs.groupBy("place", "crop").agg(F.avg("x").alias("pair_mean"), F.count(F.lit(1)).alias("years")))
    yearly = cut_lineage(logs.join(pairs, ["place", "crop"]).groupBy("element_code", "year").agg(F.avg(F.col("x") - F.col("pair_mean")).alias("in_year")))
    places, crops = code_lists(pairs, ["place", "crop"], ["place_id", "crop_id"])
    coded = pairs.join(places, "place").join(crops, "crop")
    model = ALS(rank=FACTORS, maxIter=TURNS, regParam=RESTRAINT, userCol="place_id", itemCol="crop_id", ratingCol="pair_mean", seed=42, coldStartStrategy="nan").fit(coded)
    asked = wanted.select(*KEY, place.alias("place"), crop.alias("crop")).join(places, "place", "left").join(crops, "crop", "left").join(means, "crop", "left")
    # A pair with figures of its own in other years needs no likeness: they are the closest there is.
    asked = asked.join(pairs, ["place", "crop"], "left").join(yearly, ["element_code", "year"], "left").fillna(-1, ["place_id", "crop_id"])
    likeness = F.when(F.col("place_id") >= 0, F.coalesce("pair_mean", "prediction"))
    estimate = F.exp(F.col("mean") + likeness + F.coalesce("in_year", F.lit(0.0)))
    return model.transform(asked).select(*KEY, estimate.alias("estimate"))


def estimate_errors(known: DataFrame) -> DataFrame:
    """One row: the mean absolute log error on a hidden tenth of the figures, of the estimates and of the item's plain mean."""
    hidden = is_test_row(*KEY, test_percent=10)
    rest, held = known.where("value > 0").where(~hidden), known.where("value > 0").where(hidden)
    means = rest.groupBy("item_code", "element_code").agg(F.avg("value").alias("item_mean"))
    scored = held.select(*KEY, "value").join(estimates_from_similar(rest, held), KEY).join(means, ["item_code", "element_code"])
    error = lambda c: F.avg(F.abs(F.log(F.col(c) / F.col("value"))))
    return scored.where("estimate IS NOT NULL").agg(F.count(F.lit(1)).alias("n_hidden"), error("estimate").alias("estimate_error"), error("item_mean").alias("item_mean_error"))


def impute_from_similar(spark: SparkSession, data_dir: str) -> DataFrame:
    """An estimate for each missing figure from similar areas and crops; the error on hidden figures is logged beside the item mean's."""
    figures = cut_lineage(current_figures(spark, data_dir).select(*KEY, "value"))
    if not figures.where("value > 0").isEmpty():
        log.info("errors on hidden figures: %s", estimate_errors(figures).first().asDict())
        return estimates_from_similar(figures, figures.where("value IS NULL"))
    return figures.select(*KEY, F.lit(None).cast("double").alias("estimate"))


def crops_grown_together(spark: SparkSession, data_dir: str, least_areas: int = 2, least_share: float = 0.05) -> DataFrame:
    """Sets of crops that many areas grow together, with ``lift``: how much more often than if areas chose each crop by itself."""
    grown = current_figures(spark, data_dir).where((F.col("element_code") == AREA_HARVESTED) & (F.col("value") > 0))
    baskets = cut_lineage(grown.groupBy("area_code").agg(F.sort_array(F.collect_set("item_code")).alias("items")))
    n = baskets.count()
    if n == 0:
        return spark.createDataFrame([], "items array<string>, n_areas bigint, lift double")
    support = max(least_areas, least_share * n) / n
    found = cut_lineage(FPGrowth(itemsCol="items", minSupport=support * (1 - 1e-9)).fit(baskets).freqItemsets)
    single = found.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), F.log(F.col("freq") / n).alias("share"))
    sets = found.where(F.size("items") > 1).select(F.sort_array("items").alias("items"), F.col("freq").alias("n_areas"))
    chance = sets.select("items", "n_areas", F.explode("items").alias("item")).join(F.broadcast(single), "item")  # one row per listed crop
    return chance.groupBy("items", "n_areas").agg(F.exp(F.log(F.col("n_areas") / n) - F.sum("share")).alias("lift"))


# ---------------------------------------------------------------- equivalent SQL (DuckDB)

CURRENT_SQL = CURRENT_MEASURES_SQL.split("measures AS")[0].rstrip().rstrip(",")
NEIGHBOURS_SQL = CURRENT_SQL + """,
figures AS (SELECT * FROM latest WHERE value IS NOT NULL),
neighbours AS (
  SELECT f.area_code, f.item_code, f.element_code, f.year, any_value(f.value) AS value, median(n.value) AS neighbour_median
  FROM figures f LEFT JOIN figures n ON n.area_code = f.area_code AND n.item_code = f.item_code AND n.element_code = f.element_code
    AND n.year BETWEEN f.year - 3 AND f.year + 3 AND n.year <> f.year
  GROUP BY f.area_code, f.item_code, f.element_code, f.year)"""
FIND_SPIKES_SQL = "WITH " + NEIGHBOURS_SQL + """,
ratios AS (SELECT *, value / neighbour_median AS ratio FROM neighbours WHERE neighbour_median <> 0),
q AS (SELECT element_code, quantile_cont(ratio, 0.25) AS q1, quantile_cont(ratio, 0.75) AS q3 FROM ratios GROUP BY element_code)
SELECT r.* FROM ratios r JOIN q USING (element_code) WHERE ratio < q1 - 1.5 * (q3 - q1) OR ratio > q3 + 1.5 * (q3 - q1)"""
REPAIRED_MEASURES_SQL = NEIGHBOURS_SQL + """,
repaired AS (
  SELECT *, CASE WHEN neighbour_median <> 0 THEN round(ln(abs(value / neighbour_median)) / ln(1000)) ELSE 0 END AS k
  FROM neighbours WHERE element_code IN (2310, 2320, 2330)),
side_by_side AS (
  SELECT area_code, item_code, year, max(value / pow(1000, k)) FILTER (WHERE element_code = 2310) AS a,
         max(value / pow(1000, k)) FILTER (WHERE element_code = 2320) AS y, max(value / pow(1000, k)) FILTER (WHERE element_code = 2330) AS p,
         coalesce(bool_or(k <> 0), false) AS repaired
  FROM repaired GROUP BY area_code, item_code, year),
panel AS (
  SELECT area_code, item_code, year, coalesce(a, 1000 * p / y) AS area_harvested, coalesce(y, 1000 * p / a) AS yield,
         coalesce(p, a * y / 1000) AS production, repaired,
         CASE WHEN a IS NULL AND p / y IS NOT NULL THEN 'area_harvested' WHEN y IS NULL AND p / a IS NOT NULL THEN 'yield'
              WHEN p IS NULL AND a * y IS NOT NULL THEN 'production' END AS derived
  FROM side_by_side)"""
BUILD_CLEAN_PANEL_SQL = "WITH " + REPAIRED_MEASURES_SQL + """
SELECT area_code, item_code, year, area, item, area_harvested, yield, production, repaired, derived
FROM panel LEFT JOIN geo_areas USING (area_code) LEFT JOIN crop_items USING (item_code)"""
PRODUCTION_GROWTH_SOURCES_SQL = "WITH " + REPAIRED_MEASURES_SQL + """
SELECT n.item_code, n.year, count(*) AS n_areas, sum((n.area_harvested - o.area_harvested) * (o.yield + n.yield) / 2000) AS land_effect,
       sum((n.yield - o.yield) * (o.area_harvested + n.area_harvested) / 2000) AS yield_effect,
       sum((n.area_harvested * n.yield - o.area_harvested * o.yield) / 1000) AS change
FROM panel n JOIN panel o ON o.area_code = n.area_code AND o.item_code = n.item_code AND o.year = n.year - 1
WHERE n.area_harvested * n.yield * o.area_harvested * o.yield IS NOT NULL GROUP BY n.item_code, n.year"""


def _snapshot_sql(before: str) -> str:
    return f"""SELECT area_code, item_code, element_code, year, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM crop_observations WHERE released_at < TIMESTAMP '{before}'
  QUALIFY row_number() OVER (PARTITION BY area_code, item_code, element_code, year
    ORDER BY released_at DESC, CASE WHEN isnan(value) THEN NULL ELSE value END DESC NULLS LAST) = 1"""


COMPARE_RELEASES_SQL = f"""
WITH old AS ({_snapshot_sql("2020-01-01")}), new AS ({_snapshot_sql("2025-01-01")})
SELECT n.area_code, n.item_code, n.element_code, n.year, o.value AS old_value, n.value AS new_value,
       CASE WHEN o.year IS NULL THEN 'added' WHEN o.value IS NOT DISTINCT FROM n.value THEN 'unchanged' ELSE 'revised' END AS status
FROM new n LEFT JOIN old o ON (n.area_code, n.item_code, n.element_code, n.year) = (o.area_code, o.item_code, o.element_code, o.year)"""

_FAILURES = {
    "unknown_area": "area_code NOT IN (SELECT area_code FROM geo_areas)",
    "area_name": "EXISTS (FROM geo_areas g WHERE g.area_code = o.area_code AND g.area <> o.area)",
    "unknown_item": "item_code NOT IN (SELECT item_code FROM crop_items)",
    "item_name": "EXISTS (FROM crop_items c WHERE c.item_code = o.item_code AND c.item <> o.item)",
    "unit": "NOT EXISTS (FROM element_units u WHERE (u.element_code, u.element, u.unit) = (o.element_code, o.element, o.unit))",
    "flag": """(flag IS NOT NULL OR flag_description IS NOT NULL)
      AND NOT EXISTS (FROM flag_legend f WHERE f.flag = o.flag AND f.flag_description = o.flag_description)""",
}
AUDIT_CODE_LISTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, count(*) AS n_rows, count(DISTINCT area_code) AS n_areas FROM crop_observations o WHERE {fails}" for name, fails in _FAILURES.items()
)

EQUIVALENT_SQL = {
    "find_spikes": FIND_SPIKES_SQL,
    "build_clean_panel": BUILD_CLEAN_PANEL_SQL,
    "production_growth_sources": PRODUCTION_GROWTH_SOURCES_SQL,
    "compare_releases": COMPARE_RELEASES_SQL,
    "audit_code_lists": AUDIT_CODE_LISTS_SQL,
}
