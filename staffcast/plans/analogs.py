"""Analog-day jobs: baselines, matched days, answers and their display text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffcast.operators import analogs as ops
from staffcast.operators import backtest, outlook
from staffcast.plans.datamart import daily_datamart
from staffcast.plans.jobs import job_dir
from staffcast.plans.planner import read_workbook_cells
from staffcast.sources.store import save_table
from staffcast.sources.tables import Inputs


def analog_baselines(spark: SparkSession, root: str) -> DataFrame:
    """Baseline-week summary of every analog request."""
    t = Inputs(spark, root)
    return ops.baselines(daily_datamart(spark, root), t.analog_requests)


def analog_matches(spark: SparkSession, root: str) -> DataFrame:
    """Historical days resembling each request after its change."""
    t = Inputs(spark, root)
    dm = daily_datamart(spark, root)
    found = ops.matches(dm, ops.adjusted_baselines(dm, t.analog_requests))
    return found.select("request_id", "date", "location", "level", "demand", "staffing")


def analog_what_if(spark: SparkSession, root: str) -> DataFrame:
    """Answer to every analog request: adjusted baseline, analogs, reliability, KPIs; stored as a table."""
    t = Inputs(spark, root)
    return save_table(ops.analog_what_if(daily_datamart(spark, root), t.analog_requests), job_dir(spark, root, "analog_answers"))


def analog_report_format(spark: SparkSession, root: str) -> DataFrame:
    """Analog answers rendered as display text."""
    t = Inputs(spark, root)
    dm = daily_datamart(spark, root)
    return ops.report_text(ops.analog_what_if(dm, t.analog_requests), ops.baselines(dm, t.analog_requests))


def analog_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How well similar earlier days predict a day's service, by reliability."""
    return backtest.analog_backtest(daily_datamart(spark, root))


def plan_service_outlook(spark: SparkSession, root: str) -> DataFrame:
    """For each week of the plans received as workbooks: required staff, the gap, and the service of similar past days."""
    return outlook.service_outlook(outlook.latest_plans(read_workbook_cells(spark, root)), daily_datamart(spark, root))
