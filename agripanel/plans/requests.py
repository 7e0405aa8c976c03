"""What-if requests as they were meant, and what was known when they were sent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agripanel.operators.names import match_names
from agripanel.plans import common
from agripanel.plans.reports import PRODUCTION
from agripanel.sources.observations import distinct_requests, read_table


def repair_request_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listed area and item that each request means, although mistyped, padded or in another case.

    Names are matched once each, however often they are asked for.
    """
    requests = distinct_requests(common.requests(spark, data_dir)).select("request_id", "area", "item")
    for column, table in (("area", "geo_areas"), ("item", "crop_items")):
        found = match_names(requests, read_table(spark, data_dir, table), column)
        requests = requests.join(found.withColumnsRenamed({"match": f"matched_{column}", "distance": f"{column}_distance"}), column, "left")
    return requests.select("request_id", "area", "item", "matched_area", "area_distance", "matched_item", "item_distance")


def figures_known_at_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest production figure that was already published when each request was sent.

    All releases of an area and item form one short list, newest year and release first.  A request
    looks through the list of its pair, so releases are never multiplied by requests.
    """
    areas = read_table(spark, data_dir, "geo_areas").select("area_code", "area")
    items = read_table(spark, data_dir, "crop_items").select("item_code", "item")
    figures = common.raw(spark, data_dir).where(F.col("element_code") == PRODUCTION)
    release = F.struct("year", "released_at", "value")  # nulls are the smallest, so the greatest value of a release comes first
    releases = figures.groupBy("area_code", "item_code").agg(F.sort_array(F.collect_set(release), asc=False).alias("releases"))
    pairs = releases.join(areas, "area_code").join(items, "item_code").select("area", "item", "releases")

    requests = distinct_requests(common.requests(spark, data_dir)).select("request_id", "submitted_at", "area", "item")
    asked = requests.join(pairs, ["area", "item"], "left")
    known = asked.withColumn("known", F.filter("releases", lambda r: r["released_at"] <= F.col("submitted_at")))
    counting = F.filter("known", lambda r, i: (i == 0) | (F.get("known", i - 1)["year"] != r["year"]))
    latest = F.get(F.filter(counting, lambda r: r["value"] != 0), 0)
    best = known.select("request_id", "submitted_at", latest.alias("latest")).groupBy("request_id", "submitted_at").agg(F.max("latest").alias("latest"))
    return best.select("request_id", "submitted_at", F.col("latest.year").alias("known_year"), F.col("latest.value").alias("production"), "latest.released_at")


# ---------------------------------------------------------------- equivalent SQL (DuckDB)

FIGURES_KNOWN_AT_REQUEST_SQL = """
WITH r AS (SELECT DISTINCT request_id, submitted_at, area, item FROM forecast_requests),
known AS (
  SELECT r.request_id, o.area_code, o.item_code, o.year, o.released_at, CASE WHEN isnan(o.value) THEN NULL ELSE o.value END AS value
  FROM r JOIN geo_areas g ON g.area = r.area JOIN crop_items c ON c.item = r.item
  JOIN crop_observations o ON o.area_code = g.area_code AND o.item_code = c.item_code AND o.element_code = 2330 AND o.released_at <= r.submitted_at),
counting AS (SELECT * FROM known
  QUALIFY row_number() OVER (PARTITION BY request_id, area_code, item_code, year ORDER BY released_at DESC, value DESC NULLS LAST) = 1),
best AS (SELECT * FROM counting WHERE value <> 0
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY year DESC, released_at DESC, value DESC) = 1)
SELECT r.request_id, r.submitted_at, b.year AS known_year, b.value AS production, b.released_at FROM r LEFT JOIN best b USING (request_id)"""

EQUIVALENT_SQL = {"figures_known_at_request": FIGURES_KNOWN_AT_REQUEST_SQL}
