"""Streaming jobs over the usage log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffcast.plans.jobs import job_dir
from staffcast.sources.tables import stream_table
from staffcast.streaming.tracking import follow_log


def _followed(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Sessions and visits of the log so far; each run reads only what was added since the last one."""
    return follow_log(stream_table(spark, root, "usage_events"), job_dir(spark, root, "usage_tracking_stream"))


def usage_sessions_stream(spark: SparkSession, root: str) -> DataFrame:
    """Sessions of the usage log, read as a stream that takes up where it stopped."""
    return _followed(spark, root)[0]


def usage_tracking_stream(spark: SparkSession, root: str) -> DataFrame:
    """Tool visits of the usage log, recorded together with their sessions as each session ends."""
    return _followed(spark, root)[1]
