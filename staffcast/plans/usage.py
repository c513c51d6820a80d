"""Usage jobs: de-duplicated log, sessions, visits, status and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffcast.operators import usage as ops
from staffcast.plans.shared import shared_table
from staffcast.sources.tables import Inputs


def _events(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).usage_events


def sessioned_events(spark: SparkSession, root: str) -> DataFrame:
    """De-duplicated events with their session number, stored once per application."""
    return shared_table(spark, root, "sessioned_events", lambda: ops.assign_sessions(ops.dedup_events(_events(spark, root)).drop("received_at")))


def usage_events_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Each usage event once, at its first arrival."""
    return ops.dedup_events(_events(spark, root))


def usage_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions per user by the 195-second idle limit or logout."""
    return ops.sessions_from_events(sessioned_events(spark, root))


def tool_visits(spark: SparkSession, root: str) -> DataFrame:
    """Unbroken stays in a tool within each session."""
    return ops.visits_from_sessioned(sessioned_events(spark, root))


def idle_status(spark: SparkSession, root: str) -> DataFrame:
    """Each user's activity state at the latest event time."""
    return ops.idle_status(_events(spark, root))


def daily_tool_usage(spark: SparkSession, root: str) -> DataFrame:
    """Daily visits, users, time and sessions per tool."""
    return ops.daily_tool_usage(ops.visits_from_sessioned(sessioned_events(spark, root)))


def user_usage_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-user session counts, time, logouts and tools."""
    return ops.user_usage_summary(ops.sessions_from_events(sessioned_events(spark, root)))


def late_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily arrival-delay profile of the usage log."""
    return ops.late_event_report(_events(spark, root))


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based distinct active users per day."""
    return ops.approx_daily_active_users(_events(spark, root))
