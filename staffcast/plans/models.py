"""Model jobs: splits, scalers, per-segment fits, the what-if analyses and backtests.

Jobs that fit models also store them under the session's shared folder, where later applications find them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.operators import backtest, forecast
from staffcast.operators import models as M
from staffcast.operators import whatif as W
from staffcast.operators.features import KEYS
from staffcast.operators.windows import SEGMENT_KEYS
from staffcast.plans.datamart import daily_datamart
from staffcast.plans.jobs import job_dir
from staffcast.plans.shared import shared_table
from staffcast.sources.store import append_accuracy_log, load_models, read_datamart, save_models, save_table
from staffcast.sources.tables import Inputs, require_columns


def feature_rows(spark: SparkSession, root: str) -> DataFrame:
    """The feature matrix with each segment's time split, computed once per application."""
    return shared_table(spark, root, "feature_rows", lambda: W.pca_rows(daily_datamart(spark, root)))


def _model(spark: SparkSession, root: str, name: str, fit) -> DataFrame:
    """A fitted model table, stored once per application and read back by every job that scores with it."""
    return shared_table(spark, root, f"model_{name}", fit)


def pca_model(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root, "segment_pca", lambda: W.segment_pca(feature_rows(spark, root)))


def pcr_model(spark: SparkSession, root: str) -> DataFrame:
    rows, pca = feature_rows(spark, root), pca_model(spark, root)
    return _model(spark, root, "staffing_pcr", lambda: W.staffing_pcr(W.pca_projection(rows, pca), pca))


def requirement_models(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root, "requirement", lambda: W.requirement_model(daily_datamart(spark, root)))


def demand_models(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root, "demand_requirement", lambda: W.demand_requirement_model(daily_datamart(spark, root)))


def service_level_models(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root, "service_level", lambda: W.service_level_model(daily_datamart(spark, root)))


def _publish(spark: SparkSession, root: str, name: str, model: DataFrame) -> None:
    save_models(model, job_dir(spark, root, "models", name))


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Reproducible 80/20 train/test assignment per segment."""
    return M.holdout_split(daily_datamart(spark, root)).select(*KEYS, "split")


def time_split(spark: SparkSession, root: str) -> DataFrame:
    """First 70 percent of each segment's days train, the rest test."""
    return M.time_split(daily_datamart(spark, root)).select(*KEYS, "split")


def segment_scaler(spark: SparkSession, root: str) -> DataFrame:
    """Standardisation parameters of the model inputs from training days."""
    train = M.time_split(daily_datamart(spark, root)).where(F.col("split") == "train")
    return M.fit_scaler(train, W.SCALER_FEATURES)


def service_level_model(spark: SparkSession, root: str) -> DataFrame:
    """Per-segment service-level model with held-out error; stored with its features and coefficients."""
    models = service_level_models(spark, root)
    table = models.select(
        *SEGMENT_KEYS, F.array(F.lit("q2"), F.lit("abn_pct")).alias("features"), F.array("coef_q2", "coef_abn").alias("coefficients"), "intercept", F.col("n_train").alias("n")
    )
    _publish(spark, root, "service_level", table)
    return models


def requirement_model(spark: SparkSession, root: str) -> DataFrame:
    """Per-segment requirement models in demand and calls forms; stored for scoring jobs."""
    models = requirement_models(spark, root)
    _publish(spark, root, "requirement", models)
    return models


def demand_requirement_model(spark: SparkSession, root: str) -> DataFrame:
    """Per-segment requirement on standardised demand, time split; stored, and its accuracy logged."""
    models = demand_models(spark, root)
    _publish(spark, root, "demand_requirement", models)
    accuracy = models.select(*SEGMENT_KEYS, "r2_train", "r2_test", "mse_train", "mse_test")
    append_accuracy_log(accuracy, job_dir(spark, root, "accuracy_log"), dt.datetime.now(dt.timezone.utc))
    return models


def kpi_models(spark: SparkSession, root: str) -> DataFrame:
    """Unsegmented models of service level, queue time and abandon rate."""
    return W.kpi_models(daily_datamart(spark, root))


def segment_pca(spark: SparkSession, root: str) -> DataFrame:
    """Per-segment principal components of the standardised 36 features; stored with means and scales."""
    models = pca_model(spark, root)
    _publish(spark, root, "segment_pca", models)
    return models


def pca_projection(spark: SparkSession, root: str) -> DataFrame:
    """Component scores of every feature row."""
    return W.pca_projection(feature_rows(spark, root), pca_model(spark, root)).select(*KEYS, "split", "scores")


def staffing_pcr_model(spark: SparkSession, root: str) -> DataFrame:
    """Per-segment principal-component regression of staffing; stored with the standardisation and loadings it needs."""
    models = pcr_model(spark, root)
    basis = pca_model(spark, root).select(*SEGMENT_KEYS, "means", "scales", "loadings")
    _publish(spark, root, "staffing_pcr", models.join(basis, SEGMENT_KEYS))
    return models


def service_level_what_if(spark: SparkSession, root: str) -> DataFrame:
    """Service level per segment at requested queue times and abandon rates."""
    t = Inputs(spark, root)
    return W.service_level_what_if(service_level_models(spark, root), t.point_requests)


def requirement_what_if(spark: SparkSession, root: str) -> DataFrame:
    """Required FTEs per segment for requested inputs and sensitivities."""
    t = Inputs(spark, root)
    dm = daily_datamart(spark, root)
    return W.requirement_what_if(dm, requirement_models(spark, root), t.point_requests)


def requirement_model_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Every datamart day scored by its segment's requirement models."""
    dm = daily_datamart(spark, root)
    return W.requirement_scoring(dm, requirement_models(spark, root))


def period_forecast(spark: SparkSession, root: str) -> DataFrame:
    """FTE forecast over requested periods per segment, against actuals."""
    t = Inputs(spark, root)
    dm = daily_datamart(spark, root)
    return W.period_forecast(dm, demand_models(spark, root), t.period_requests)


def calls_per_fte_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Median calls per FTE under staffing changes of -10..+10 percent."""
    return W.calls_per_fte_sweep(daily_datamart(spark, root))


def kpi_impact_what_if(spark: SparkSession, root: str) -> DataFrame:
    """Required FTEs when calls, queue time and abandon rate move together."""
    dm = daily_datamart(spark, root)
    return W.kpi_impact(dm, requirement_models(spark, root))


def week_profile(spark: SparkSession, root: str) -> DataFrame:
    """Feature means over each shock request's seven-day window per segment."""
    t = Inputs(spark, root)
    rows = feature_rows(spark, root)
    return W.week_profile(rows, t.shock_requests)


def feature_shock_what_if(spark: SparkSession, root: str) -> DataFrame:
    """Predicted staffing when one feature of a week's profile is scaled."""
    t = Inputs(spark, root)
    return W.feature_shock(feature_rows(spark, root), pca_model(spark, root), pcr_model(spark, root), t.shock_requests)


def adjusted_loadings(spark: SparkSession, root: str) -> DataFrame:
    """Component loadings with each shock request's feature scaled."""
    t = Inputs(spark, root)
    return W.adjusted_loadings(pca_model(spark, root), t.shock_requests)



def store_forecast_inputs(spark: SparkSession, root: str, folder: str) -> None:
    """Store the datamart and its demand models in ``folder``, for forecasts by later applications."""
    save_table(daily_datamart(spark, root), f"{folder}/datamart", partition_by=["language"])
    save_models(demand_models(spark, root), f"{folder}/demand_models")


def forecast_from_store(spark: SparkSession, folder: str, requests: DataFrame) -> DataFrame:
    """Daily forecasts for the requested periods from stored tables alone.

    Stops with an error that names the stored table or column that is missing.
    """
    dm = read_datamart(spark, f"{folder}/datamart")
    models = load_models(spark, f"{folder}/demand_models")
    require_columns(dm, "datamart", [*KEYS, "demand", "requirement"])
    require_columns(models, "demand_models", [*SEGMENT_KEYS, "mean", "scale", "a", "b"])
    return W.daily_forecast(dm, models, requests)


def stored_model_daily_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Required staff for every day of the requested periods, forecast from a stored datamart and stored models."""
    folder = job_dir(spark, root, "forecast")
    store_forecast_inputs(spark, root, folder)
    return forecast_from_store(spark, folder, Inputs(spark, root).period_requests)


def demand_model_backtest(spark: SparkSession, root: str) -> DataFrame:
    """For each month how the demand model, fitted on earlier days, would have done."""
    return backtest.demand_model_backtest(daily_datamart(spark, root))


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Daily demand and required staff of the coming weeks per segment, with a test on the latest weeks."""
    return forecast.demand_forecast(daily_datamart(spark, root))
