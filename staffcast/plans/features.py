"""Feature jobs: trimmed days and the staffing-model feature families."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffcast.operators import features as ops
from staffcast.plans.datamart import daily_datamart


def trim_staffing_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Days whose staffing lies between the segment's 5th and 95th percentiles."""
    return ops.trim_staffing(daily_datamart(spark, root)).select(*ops.KEYS, "staffing")


def lag_rolling_features(spark: SparkSession, root: str) -> DataFrame:
    """Previous-day values and the seven-day rolling mean of calls."""
    return ops.lag_rolling_features(daily_datamart(spark, root))


def calendar_weekday_features(spark: SparkSession, root: str) -> DataFrame:
    """Calendar parts and weekday profile means."""
    return ops.calendar_weekday_features(daily_datamart(spark, root))


def per_staff_features(spark: SparkSession, root: str) -> DataFrame:
    """Workload per staffed FTE and coverage ratios."""
    return ops.per_staff_features(daily_datamart(spark, root))


def ratio_features(spark: SparkSession, root: str) -> DataFrame:
    """Interaction, median-relative and ratio features."""
    return ops.ratio_features(daily_datamart(spark, root))


def feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """The imputed 36-feature matrix of the staffing model."""
    return ops.feature_matrix(daily_datamart(spark, root))
