"""Model jobs: train and evaluate, cross-validate, explain, and score requests.

The production model is fitted once per distinct training table: it is saved
below the shared folder under a content fingerprint of the training table and
the forest settings, and later scoring jobs reload it instead of refitting.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agripanel.operators import forecasts, models, scenarios
from agripanel.operators.features import encode_observations
from agripanel.plans import common
from agripanel.session import cut_lineage, finished_copy, work_path, written_once

log = logging.getLogger(__name__)


def _model_path(spark: SparkSession, training: DataFrame, params: models.ForestParams) -> str:
    return work_path(spark, "models", "production", f"{models.training_fingerprint(training)}-{params.key()}")


def production_model(
    spark: SparkSession, training: DataFrame, params: models.ForestParams = models.ForestParams()
) -> tuple[models.ProductionForest, DataFrame]:
    """The fitted production pipeline for ``training`` and its hold-out metrics.

    Both are saved below the shared folder under the training table's content
    fingerprint; a later call with the same table and settings reloads them
    instead of refitting.
    """
    path = _model_path(spark, training, params)
    if finished_copy(spark, f"{path}/metrics"):  # written last, so the forest is whole; a failure to load it is an error
        metrics = spark.read.parquet(finished_copy(spark, f"{path}/metrics"))
        return models.ProductionForest.load(spark, metrics.first()["forest"]), metrics.drop("forest")
    log.info("no saved production model at %s; fitting", path)
    model, metrics = models.train_and_evaluate(training, params)
    forest = f"{path}/forest/{uuid.uuid4().hex}"
    model.save(forest)
    return model, written_once(spark, f"{path}/metrics", lambda: metrics.withColumn("forest", F.lit(forest))).drop("forest")


def train_production_model(spark: SparkSession, data_dir: str, params: models.ForestParams = models.ForestParams()) -> DataFrame:
    """Fit the production forest on the train rows, keep it for scoring, and report
    test-row errors on the tonnage scale."""
    training = cut_lineage(common.training(spark, data_dir))
    _, metrics = production_model(spark, training, params)
    return metrics


def cross_validate_production_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_fold_metrics(spark, data_dir).select("fold", "n_rows", "r2")


def training_fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fold's log-scale r2 and its errors in tons, from models fitted on the other folds.

    Their predictions are kept under the training table's fingerprint, for a resumed run and for other jobs."""
    training, params = cut_lineage(common.training(spark, data_dir)), models.ForestParams()
    path = work_path(spark, "models", "folds", f"{models.training_fingerprint(training)}-{params.key()}")
    return models.cross_validate(training, 5, params, path)


def production_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    training = cut_lineage(common.training(spark, data_dir))
    model, _ = production_model(spark, training)
    return models.feature_importance(spark, model)


def complete_scenario_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    training = cut_lineage(common.training(spark, data_dir))
    completed = scenarios.complete_requests(common.requests(spark, data_dir), training)
    return completed.select(*scenarios.COMPLETED_COLUMNS)


def request_validation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """The checks that each invalid request failed, one row for each."""
    training = cut_lineage(common.training(spark, data_dir))
    return scenarios.failed_checks(scenarios.complete_requests(common.requests(spark, data_dir), training))


def predict_scenario_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    training = cut_lineage(common.training(spark, data_dir))
    model, _ = production_model(spark, training)
    completed = scenarios.complete_requests(common.requests(spark, data_dir), training)
    return scenarios.predict_requests(model, completed, training)


def forecast_scenario_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    training = cut_lineage(common.training(spark, data_dir))
    model, _ = production_model(spark, training)
    completed = scenarios.complete_requests(common.requests(spark, data_dir), training)
    return scenarios.forecast_requests(model, completed, training)


def score_all_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    training = cut_lineage(common.training(spark, data_dir))
    model, _ = production_model(spark, training)
    return scenarios.score_defaults(model, training)


def backtest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the model's multi-year forecast would have done, fitted on earlier years and asked for the latest ones."""
    training, params = cut_lineage(common.training(spark, data_dir)), models.ForestParams()
    path = work_path(spark, "models", "backtest", f"{models.training_fingerprint(training)}-{params.key()}")
    return forecasts.backtest_model(training, params, path)


def forecast_with_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production of every area and item in the coming years, continuing each series' own trend."""
    training = cut_lineage(common.training(spark, data_dir))
    for r in forecasts.backtest_trend(training).orderBy("year").collect():  # a few years
        log.info("forecasts of %d would have been off by %.0f t, the last known value by %.0f t", r["year"], r["mae"], r["last_value_mae"])
    last, horizon = forecasts.forecast_years(training)
    return forecasts.trend_forecasts(training, last + 1, horizon)


def backtest_trend_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well forecasts by trend would have done over the latest years."""
    return forecasts.backtest_trend(cut_lineage(common.training(spark, data_dir)))


def compare_baseline_models(spark: SparkSession, data_dir: str) -> DataFrame:
    encoded = cut_lineage(encode_observations(common.long(spark, data_dir)))
    params = models.BaselineParams()
    path = work_path(spark, "models", "baseline", f"{models.training_fingerprint(encoded)}-{params.key()}")
    return models.compare_baseline_models(encoded, params, path)


def linear_baseline_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    encoded = cut_lineage(encode_observations(common.long(spark, data_dir)))
    return models.linear_baseline_coefficients(encoded)


# ---------------------------------------------------------------- equivalent SQL (DuckDB)

COMPLETED_REQUESTS_SQL = "WITH " + common.TRAINING_TABLE_SQL + """,
req AS (SELECT DISTINCT ON (request_id) * FROM forecast_requests ORDER BY request_id),
ma AS (SELECT area, item, quantile_cont(area_harvested, 0.5) AS m FROM training GROUP BY area, item),
my AS (SELECT item, quantile_cont(yield, 0.5) AS m FROM training GROUP BY item),
yr AS (SELECT min(year) AS first_year, max(year) AS last_year, CAST(round_even(max(year), -1) AS INTEGER) AS d
       FROM training),
c AS (
  SELECT r.request_id, r.area, r.item, CAST(coalesce(r.year, yr.last_year) AS INTEGER) AS year,
         coalesce(r.area_harvested, ma.m) AS area_harvested, coalesce(r.yield, my.m) AS yield, r.future,
         ma.m IS NOT NULL AS known_pair, yr.first_year,
         CASE WHEN yr.d > yr.last_year THEN yr.d WHEN r.future THEN yr.d + 10 ELSE yr.last_year END AS horizon
  FROM req r LEFT JOIN ma ON r.area = ma.area AND r.item = ma.item LEFT JOIN my ON r.item = my.item CROSS JOIN yr)
"""
COMPLETE_SCENARIO_REQUESTS_SQL = COMPLETED_REQUESTS_SQL + """
SELECT request_id, area, item, year, area_harvested, yield, future,
       coalesce(area IS NOT NULL AND item IS NOT NULL AND known_pair AND year BETWEEN first_year AND horizon
                AND area_harvested >= 0 AND yield >= 0, false) AS valid
FROM c"""

REQUEST_VALIDATION_REASONS_SQL = COMPLETED_REQUESTS_SQL + """
SELECT request_id, 'unknown_pair' AS reason FROM c WHERE area IS NULL OR item IS NULL OR NOT known_pair
UNION ALL SELECT request_id, 'year_outside_range' FROM c WHERE year NOT BETWEEN first_year AND horizon
UNION ALL SELECT request_id, 'negative_measure' FROM c WHERE area_harvested < 0 OR yield < 0
UNION ALL SELECT request_id, 'missing_measure' FROM c WHERE area_harvested IS NULL OR yield IS NULL"""

EQUIVALENT_SQL = {
    "complete_scenario_requests": COMPLETE_SCENARIO_REQUESTS_SQL,
    "request_validation_reasons": REQUEST_VALIDATION_REASONS_SQL,
}
