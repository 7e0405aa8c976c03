"""Reports that put several results together or look at figures by code: revisions, coverage, regions and units."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agripanel.functions.scalar import zero_to_null
from agripanel.operators import outliers, summaries, trends
from agripanel.operators.cleaning import distinct_rows
from agripanel.plans import common, exploration, outlier_jobs
from agripanel.session import cut_lineage
from agripanel.sources.observations import read_table
from agripanel.streaming.upsert import KEY

# Codes of the crop measures in the export.
AREA_HARVESTED, YIELD, PRODUCTION = 2310, 2320, 2330
FIRST_YEAR = 1961  # of the statistics; areas without a start year exist since then


def current_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest value of every area, item, element and year; a zero counts as missing.

    Of several values released at one time the greatest counts.  Names, units and flags are left out, so that they are not shuffled.
    """
    latest = F.max(F.struct("released_at", "value"))["value"]  # a missing value is the smallest
    return common.raw(spark, data_dir).groupBy(*KEY).agg(latest.alias("value")).withColumn("value", zero_to_null("value"))


def current_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current area harvested, yield and production side by side per area, item and year (one grouped pass)."""
    codes = {"area_harvested": AREA_HARVESTED, "yield": YIELD, "production": PRODUCTION}
    figures = current_figures(spark, data_dir).where(F.col("element_code").isin(*codes.values()))
    return figures.groupBy("area_code", "item_code", "year").agg(
        *[F.max(F.when(F.col("element_code") == code, F.col("value"))).alias(name) for name, code in codes.items()]
    )


def find_unit_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production that is thousands of times off harvested area times yield, as when tons and kilograms are mixed up."""
    expected = F.col("area_harvested") * F.col("yield") / 1000
    found = current_measures(spark, data_dir).dropna().withColumn("expected_production", expected)
    off = F.round(F.log10(F.abs(F.col("production") / F.col("expected_production"))) / 3).cast("int")
    return found.withColumn("thousands_off", off).where("thousands_off != 0")


REPORT_KEY = ["area_group", "item_group", "year"]


def _regional_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sums per region, item group and year; those with an underscore cover only figures that have both measures."""
    areas = read_table(spark, data_dir, "geo_areas").select("area_code", "area_group")
    items = read_table(spark, data_dir, "crop_items").select("item_code", "item_group")
    figures = current_measures(spark, data_dir).where("area_harvested IS NOT NULL OR production IS NOT NULL")
    both = F.col("area_harvested").isNotNull() & F.col("production").isNotNull()
    return figures.join(areas, "area_code", "left").join(items, "item_code", "left").groupBy(
        F.coalesce("area_group", F.lit("Unknown")).alias("area_group"), F.coalesce("item_group", F.lit("Unknown")).alias("item_group"), "year"
    ).agg(
        F.sum("area_harvested").alias("area_harvested"), F.sum("production").alias("production"),
        F.sum(F.when(both, F.col("production"))).alias("_tons"), F.sum(F.when(both, F.col("area_harvested"))).alias("_hectares"),
    )


def _with_yield(sums: DataFrame) -> DataFrame:
    return sums.withColumn("yield_kg_ha", 1000 * F.col("_tons") / zero_to_null("_hectares")).drop("_tons", "_hectares")


def regional_crop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly production, harvested area and area-weighted yield per region and item group."""
    return _with_yield(_regional_sums(spark, data_dir))


def crop_report_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regional crop report with all its subtotals, up to the grand total; a null key means all.

    Subtotals add up the report's own few rows, not the figures again.
    """
    measures = ["area_harvested", "production", "_tons", "_hectares"]
    return _with_yield(_regional_sums(spark, data_dir).cube(*REPORT_KEY).agg(*[F.sum(c).alias(c) for c in measures]))


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each figure was released and how far it moved from the first release to the latest.

    Of several values released at one time the greatest counts, a missing one only if there is no other.
    """
    releases = common.raw(spark, data_dir).groupBy(*KEY, "released_at").agg(F.max("value").alias("value"))
    found = releases.groupBy(*KEY).agg(
        F.count("released_at").alias("releases"), F.min("released_at").alias("first_released_at"), F.max("released_at").alias("last_released_at"),
        F.min_by("value", "released_at").alias("first_value"), F.max_by("value", "released_at").alias("last_value"),
    )
    return found.withColumn("change", F.col("last_value") - F.col("first_value"))


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many years of an area's lifetime each of its items has figures for, and how many lie outside it.

    Areas missing from the list have no known lifetime and get nulls.
    """
    raw = common.raw(spark, data_dir)
    last = raw.agg(F.max("year").alias("last_year"))
    areas = read_table(spark, data_dir, "geo_areas").crossJoin(F.broadcast(last)).select(
        "area_code", F.coalesce("start_year", F.lit(FIRST_YEAR)).alias("start"), F.coalesce("end_year", "last_year").alias("end")
    )
    years = raw.groupBy("area_code", "item_code", "year").agg(F.count(zero_to_null("value")).alias("figures"))
    alive = F.col("year").between(F.col("start"), F.col("end"))
    counts = years.join(areas, "area_code", "left").groupBy("area_code", "item_code", "start", "end").agg(
        F.count_if(alive & (F.col("figures") > 0)).cast("int").alias("reported"), F.count_if(~alive & (F.col("figures") > 0)).cast("int").alias("outside")
    )
    expected = F.greatest(F.col("end") - F.col("start") + 1, F.lit(0))
    known = lambda c: F.when(F.col("start").isNotNull(), c)
    return counts.select(
        "area_code", "item_code", known(expected).alias("years_expected"), known(F.col("reported")).alias("years_reported"),
        known(expected - F.col("reported")).alias("years_missing"), known(F.col("outside")).alias("years_outside"),
    )


def item_yield_trend_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean yield per item, unit and year, beside the mean over all items of that unit; missing values are left out."""
    yields = common.raw(spark, data_dir).where("element = 'Yield' AND value != 0")
    sums = distinct_rows(yields, ["unit"]).groupBy("item", "unit", "year").agg(F.count("value").alias("n_values"), F.sum("value").alias("_sum"))
    sums = cut_lineage(sums)
    units = sums.groupBy("unit", "year").agg((F.sum("_sum") / F.sum("n_values")).alias("unit_mean_yield"))
    return sums.join(units, ["unit", "year"]).select("item", "unit", "year", "n_values", (F.col("_sum") / F.col("n_values")).alias("mean_yield"), "unit_mean_yield")


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole exploration as one table: each section holds the rows of the job it is named after.

    The long table, the growth rates and the flagged pairs are computed once for all sections.
    """
    long = cut_lineage(common.long(spark, data_dir))
    pair = outliers.flag_yield_production_outliers(long)

    def section(name: str, rows: DataFrame, value: str) -> DataFrame:
        kinds = {"rank": "int", "area": "string", "item": "string", "year": "int"}
        keys = [(F.col(c) if c in rows.columns else F.lit(None)).cast(kind).alias(c) for c, kind in kinds.items()]
        return rows.select(F.lit(name).alias("section"), *keys, F.col(value).cast("double").alias("value"))

    def extremes(rows: DataFrame, key: str) -> DataFrame:
        line = lambda rank, which: F.struct(F.lit(rank).alias("rank"), F.col(f"{which}_{key}").alias(key), F.col(f"{which}_rows").alias("row_count"))
        return rows.where(f"most_{key} IS NOT NULL").select(F.inline(F.array(line(1, "most"), line(2, "least"))))

    report = section("top_area_items", summaries.top_area_items(long, 15), "total")
    report = report.unionByName(section("yearly_area_harvested", summaries.yearly_area_harvested(long), "area_harvested_1e7_ha"))
    report = report.unionByName(section("yearly_mean_yield", summaries.yearly_mean_yield(long), "mean_yield"))
    report = report.unionByName(section("yearly_production", summaries.yearly_production(long), "production"))
    for key in ("item", "area"):
        counts = cut_lineage(summaries.row_counts(long, key))
        growth = cut_lineage(trends.mean_growth(long, [key]))
        report = report.unionByName(section(f"top_{key}s", summaries.top_by_count(counts, key, 10), "row_count"))
        report = report.unionByName(section(f"{key}_frequency_extremes", extremes(summaries.frequency_extremes(counts, key), key), "row_count"))
        for direction in ("rising", "falling"):
            report = report.unionByName(section(f"{direction}_{key}s", trends.growth_ranking(growth, key, direction), "mean_growth"))
    for measure in ("yield", "production"):
        for key in ("year", "area"):
            report = report.unionByName(section(f"{measure}_outliers_by_{key}", outliers.outliers_by(pair, measure, key), "outliers"))
    return report


# ---------------------------------------------------------------- equivalent SQL (DuckDB)

CURRENT_MEASURES_SQL = """
latest AS (
  SELECT area_code, item_code, element_code, year, CASE WHEN isnan(value) OR value = 0 THEN NULL ELSE value END AS value
  FROM crop_observations
  QUALIFY row_number() OVER (PARTITION BY area_code, item_code, element_code, year
    ORDER BY released_at DESC, CASE WHEN isnan(value) THEN NULL ELSE value END DESC NULLS LAST) = 1),
measures AS (
  SELECT area_code, item_code, year, max(value) FILTER (WHERE element_code = 2310) AS area_harvested,
         max(value) FILTER (WHERE element_code = 2320) AS yield, max(value) FILTER (WHERE element_code = 2330) AS production
  FROM latest GROUP BY area_code, item_code, year)"""
FIND_UNIT_ERRORS_SQL = "WITH " + CURRENT_MEASURES_SQL + """
SELECT area_code, item_code, year, area_harvested, yield, production, area_harvested * yield / 1000 AS expected_production,
       CAST(round(log10(abs(production / (area_harvested * yield / 1000))) / 3) AS INTEGER) AS thousands_off
FROM measures WHERE area_harvested IS NOT NULL AND yield IS NOT NULL AND production IS NOT NULL AND thousands_off <> 0"""
REGIONAL_CROP_REPORT_SQL = "WITH " + CURRENT_MEASURES_SQL + """
SELECT coalesce(area_group, 'Unknown') AS area_group, coalesce(item_group, 'Unknown') AS item_group, year,
       sum(area_harvested) AS area_harvested, sum(production) AS production,
       1000 * sum(production) FILTER (WHERE area_harvested IS NOT NULL)
         / nullif(sum(area_harvested) FILTER (WHERE production IS NOT NULL), 0) AS yield_kg_ha
FROM measures LEFT JOIN geo_areas USING (area_code) LEFT JOIN crop_items USING (item_code)
WHERE area_harvested IS NOT NULL OR production IS NOT NULL GROUP BY 1, 2, 3"""
CROP_REPORT_SUBTOTALS_SQL = REGIONAL_CROP_REPORT_SQL.replace("GROUP BY 1, 2, 3", "GROUP BY CUBE (1, 2, 3) HAVING count(*) > 0").replace(
    "coalesce(area_group, 'Unknown') AS area_group, coalesce(item_group, 'Unknown') AS item_group", "region AS area_group, kind AS item_group"
).replace("FROM measures LEFT JOIN geo_areas USING (area_code) LEFT JOIN crop_items USING (item_code)", """FROM (
  SELECT *, coalesce(area_group, 'Unknown') AS region, coalesce(item_group, 'Unknown') AS kind
  FROM measures LEFT JOIN geo_areas USING (area_code) LEFT JOIN crop_items USING (item_code))""")
REVISION_HISTORY_SQL = """
WITH r AS (SELECT area_code, item_code, element_code, year, released_at, max(CASE WHEN isnan(value) THEN NULL ELSE value END) AS v
           FROM crop_observations GROUP BY ALL),
k AS (SELECT area_code, item_code, element_code, year, count(*) AS releases, min(released_at) AS a, max(released_at) AS b
      FROM r GROUP BY ALL)
SELECT k.*, f.v AS first_value, l.v AS last_value, l.v - f.v AS change
FROM k JOIN r f ON (k.area_code, k.item_code, k.element_code, k.year, k.a) = (f.area_code, f.item_code, f.element_code, f.year, f.released_at)
JOIN r l ON (k.area_code, k.item_code, k.element_code, k.year, k.b) = (l.area_code, l.item_code, l.element_code, l.year, l.released_at)"""
SERIES_COVERAGE_SQL = """
WITH life AS (SELECT area_code, coalesce(start_year, 1961) AS s, coalesce(end_year, (SELECT max(year) FROM crop_observations)) AS e FROM geo_areas),
o AS (SELECT area_code, item_code, CASE WHEN value <> 0 AND NOT isnan(value) THEN year END AS y FROM crop_observations)
SELECT o.area_code, item_code, greatest(any_value(e - s + 1), CASE WHEN any_value(s) IS NOT NULL THEN 0 END) AS years_expected,
       CASE WHEN any_value(s) IS NOT NULL THEN count(DISTINCT y) FILTER (WHERE y BETWEEN s AND e) END AS years_reported,
       years_expected - years_reported AS years_missing,
       CASE WHEN any_value(s) IS NOT NULL THEN count(DISTINCT y) FILTER (WHERE y NOT BETWEEN s AND e) END AS years_outside
FROM o LEFT JOIN life USING (area_code) GROUP BY o.area_code, item_code"""
ITEM_YIELD_TREND_BY_UNIT_SQL = "WITH " + common.LONG_TABLE_SQL + """,
y AS (SELECT item, unit, year, value FROM distinct_rows WHERE element = 'Yield' AND value <> 0),
u AS (SELECT unit, year, avg(value) AS unit_mean_yield FROM y GROUP BY unit, year)
SELECT item, unit, year, count(*) AS n_values, avg(value) AS mean_yield, any_value(unit_mean_yield) AS unit_mean_yield
FROM y JOIN u USING (unit, year) GROUP BY item, unit, year"""


def _report_sql() -> str:
    """The statements of all sections under one another."""
    sections = {
        "top_items": "rank, NULL, item, NULL, row_count", "top_areas": "rank, area, NULL, NULL, row_count",
        "top_area_items": "rank, area, item, NULL, total", "yearly_area_harvested": "NULL, NULL, NULL, year, area_harvested_1e7_ha",
        "yearly_mean_yield": "NULL, NULL, NULL, year, mean_yield", "yearly_production": "NULL, NULL, NULL, year, production",
        **{f"{d}_items": "rank, NULL, item, NULL, mean_growth" for d in ("rising", "falling")},
        **{f"{d}_areas": "rank, area, NULL, NULL, mean_growth" for d in ("rising", "falling")},
        **{f"{m}_outliers_by_year": "NULL, NULL, NULL, year, outliers" for m in ("yield", "production")},
        **{f"{m}_outliers_by_area": "NULL, area, NULL, NULL, outliers" for m in ("yield", "production")},
    }
    known = {**exploration.EQUIVALENT_SQL, **outlier_jobs.EQUIVALENT_SQL}
    parts = [f"SELECT '{name}' AS section, {columns} FROM ({known[name]})" for name, columns in sections.items()]
    for rank, which in ((1, "most"), (2, "least")):
        parts.append(f"SELECT 'item_frequency_extremes', {rank}, NULL, {which}_item, NULL, {which}_rows FROM ({known['item_frequency_extremes']})")
        parts.append(f"SELECT 'area_frequency_extremes', {rank}, {which}_area, NULL, NULL, {which}_rows FROM ({known['area_frequency_extremes']})")
    return " UNION ALL ".join(parts)


EQUIVALENT_SQL = {
    "find_unit_errors": FIND_UNIT_ERRORS_SQL,
    "regional_crop_report": REGIONAL_CROP_REPORT_SQL,
    "crop_report_subtotals": CROP_REPORT_SUBTOTALS_SQL,
    "revision_history": REVISION_HISTORY_SQL,
    "series_coverage": SERIES_COVERAGE_SQL,
    "item_yield_trend_by_unit": ITEM_YIELD_TREND_BY_UNIT_SQL,
    "exploration_report": _report_sql(),
}
