"""Datamart jobs: staffing totals, thresholds, the datamart and its summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.functions.parse import language_code
from staffcast.operators import datamart as dm_ops
from staffcast.operators import feeds as feed_ops
from staffcast.operators import planner as planner_ops
from staffcast.operators import segments as seg_ops
from staffcast.plans.shared import shared_table
from staffcast.sources.tables import Inputs


def staffing_totals_from(t: Inputs) -> DataFrame:
    return dm_ops.daily_staffing_totals(feed_ops.clean_fte_feed(t.fte_feed), feed_ops.clean_hybrid_feed(t.hybrid_feed))


def datamart_from(t: Inputs) -> DataFrame:
    """The datamart as one lazy plan over the raw inputs of ``t``."""
    current = feed_ops.latest_calls(feed_ops.clean_call_feed(t.call_feed))
    occ = feed_ops.clean_occupancy_feed(t.occupancy_feed)
    assumptions = planner_ops.daily_occ_assumptions(planner_ops.planner_long(t.planner_cells))
    return dm_ops.build_datamart(current, occ, assumptions, staffing_totals_from(t))


def daily_staffing_totals(spark: SparkSession, root: str) -> DataFrame:
    """Staffed FTEs per day, language, location and level, with hybrid agents allocated."""
    return staffing_totals_from(Inputs(spark, root))


def low_staffing_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Per-language 20th-percentile staffing threshold and days above it."""
    return dm_ops.low_staffing_threshold(staffing_totals_from(Inputs(spark, root)))


def approx_staffing_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based staffing percentiles per language."""
    return dm_ops.approx_staffing_percentiles(staffing_totals_from(Inputs(spark, root)))


def daily_datamart(spark: SparkSession, root: str) -> DataFrame:
    """The daily datamart from the raw feeds and planner cells, computed once per application."""
    return shared_table(spark, root, "datamart", lambda: datamart_from(Inputs(spark, root)))


def segment_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Segments in the datamart with day counts and date range."""
    return seg_ops.segment_catalog(daily_datamart(spark, root))


def segment_medians(spark: SparkSession, root: str) -> DataFrame:
    """Per-segment medians of the measures held fixed by what-if scenarios."""
    return seg_ops.segment_medians(daily_datamart(spark, root))


def weekly_segment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Weekly demand, calls and call-weighted service measures per segment."""
    return seg_ops.weekly_summary(daily_datamart(spark, root))


def occupancy_vs_assumption(spark: SparkSession, root: str) -> DataFrame:
    """Weekly actual versus planned occupancy per segment."""
    return seg_ops.occupancy_vs_assumption(daily_datamart(spark, root))


def staffing_coverage_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Weekly staffing against requirement per segment."""
    return seg_ops.staffing_coverage_weekly(daily_datamart(spark, root))


def _planned_days(planned: DataFrame) -> DataFrame:
    """The seven days of every planned week."""
    days = F.explode(F.sequence("week_of", F.date_add("week_of", 6))).alias("date")
    return planned.select("language_code", "location", "level", "week_of", days)


def planner_vs_actual_volume(spark: SparkSession, root: str) -> DataFrame:
    """Weekly planned phone volume against actual calls per language code and cell."""
    t = Inputs(spark, root)
    long = planner_ops.planner_long(t.planner_cells)
    planned = (
        planner_ops.location_leaves(long, ["Volume (ACTUAL)"])
        .select(F.upper(F.substring("file", 1, 3)).alias("language_code"), "week_of", "location", "level", "value")
        .groupBy("language_code", "week_of", "location", "level")
        .agg(F.sum("value").alias("planned"))
    )
    current = feed_ops.latest_calls(feed_ops.clean_call_feed(t.call_feed))
    # The few planned weeks are spread over their days, so calls days are joined once each.
    actual_days = current.where(F.col("media") == "OPI").select(
        language_code("language").alias("language_code"), "location", "level", "date", "calls"
    )
    day_weeks = actual_days.join(_planned_days(planned), ["language_code", "location", "level", "date"])
    actual = day_weeks.groupBy("language_code", "week_of", "location", "level").agg(
        F.sum("calls").alias("actual"), F.count(F.lit(1)).alias("days")
    )
    return (
        planned.join(actual, ["language_code", "week_of", "location", "level"], "left")
        .select(
            "language_code",
            "week_of",
            "location",
            "level",
            "planned",
            "actual",
            F.coalesce("days", F.lit(0)).cast("long").alias("days"),
            (F.col("actual") - F.col("planned")).alias("diff"),
        )
    )


def planner_vs_actual_requirement(spark: SparkSession, root: str) -> DataFrame:
    """Weekly planned staffing requirement against the requirement derived from actual calls.

    Planned: the phone planners' ``Staffing Requirement (ACTUAL)`` per language code, week,
    location and level. Actual: the mean daily requirement of the datamart's phone rows of that
    language code, location and level over the week's seven days, with the days counted.
    """
    t = Inputs(spark, root)
    long = planner_ops.planner_long(t.planner_cells)
    planned = (
        planner_ops.location_leaves(long, ["Staffing Requirement (ACTUAL)"])
        .select(F.upper(F.substring("file", 1, 3)).alias("language_code"), "week_of", "location", "level", "value")
        .groupBy("language_code", "week_of", "location", "level")
        .agg(F.sum("value").alias("planned_requirement"))
    )
    days = (
        daily_datamart(spark, root)
        .where(F.col("media") == "OPI")
        .select(language_code("language").alias("language_code"), "location", "level", "date", "requirement")
        .join(_planned_days(planned), ["language_code", "location", "level", "date"])
    )
    actual = days.groupBy("language_code", "week_of", "location", "level").agg(
        F.avg("requirement").alias("actual_requirement"), F.count(F.lit(1)).alias("days")
    )
    return planned.join(actual, ["language_code", "week_of", "location", "level"], "left").select(
        "language_code", "week_of", "location", "level", "planned_requirement", "actual_requirement",
        F.coalesce("days", F.lit(0)).cast("long").alias("days"),
        (F.col("actual_requirement") - F.col("planned_requirement")).alias("diff"),
    )
