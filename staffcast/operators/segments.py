"""Per-segment and per-week summaries of the datamart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffcast.functions.parse import safe_div, sunday_week
from staffcast.operators.windows import SEGMENT_KEYS

MEDIAN_MEASURES = ["calls", "demand", "q2", "abn_pct", "occ_assumption", "staffing", "occupancy"]
ZERO_FILL_MEASURES = [
    "abns", "calls", "q2", "aht", "abn_pct", "met", "missed",
    "demand", "occ_assumption", "requirement", "staffing", "occupancy", "staffing_diff",
]


def zero_filled(dm: DataFrame) -> DataFrame:
    """Datamart rows with every missing measure set to 0, as the what-if models expect."""
    return dm.fillna(0.0, subset=ZERO_FILL_MEASURES)


def segment_catalog(dm: DataFrame) -> DataFrame:
    """Segments present in the datamart, with day counts and date range."""
    return dm.groupBy(*SEGMENT_KEYS).agg(
        F.count(F.lit(1)).alias("days"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )


def segment_medians(dm: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Exact medians per segment after zero-fill, so zeros count.

    A segment's values are bounded by its calendar, so exact medians are cheap.
    """
    cols = cols or MEDIAN_MEASURES
    return zero_filled(dm).groupBy(*SEGMENT_KEYS).agg(*[F.median(c).alias(c) for c in cols])


def weekly_summary(dm: DataFrame) -> DataFrame:
    """Weekly sums and call-weighted service measures per segment."""
    calls_ok = F.col("calls").isNotNull()

    def weighted(x: str):
        both = F.col(x).isNotNull() & calls_ok
        num = F.sum(F.when(both, F.col(x) * F.col("calls")))
        return safe_div(num, F.sum("calls"))

    return (
        dm.withColumn("week_of", sunday_week("date"))
        .groupBy("week_of", *SEGMENT_KEYS)
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.coalesce(F.sum("calls"), F.lit(0.0)).alias("calls"),
            F.coalesce(F.sum("abns"), F.lit(0.0)).alias("abns"),
            F.coalesce(F.sum("demand"), F.lit(0.0)).alias("demand"),
            weighted("q2").alias("q2_weighted"),
            weighted("occupancy").alias("occupancy_weighted"),
            F.avg("staffing").alias("staffing_mean"),
            F.avg("requirement").alias("requirement_mean"),
        )
    )


def occupancy_vs_assumption(dm: DataFrame) -> DataFrame:
    """Weekly actual occupancy against the planned assumption per segment."""
    return (
        dm.withColumn("week_of", sunday_week("date"))
        .groupBy("week_of", *SEGMENT_KEYS)
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.avg("occupancy").alias("occupancy_mean"),
            F.avg("occ_assumption").alias("assumption_mean"),
            F.count_if(F.col("occupancy") > F.col("occ_assumption")).alias("days_above"),
        )
        .withColumn("gap", F.col("occupancy_mean") - F.col("assumption_mean"))
        .select("week_of", *SEGMENT_KEYS, "days", "occupancy_mean", "assumption_mean", "gap", "days_above")
    )


def staffing_coverage_weekly(dm: DataFrame) -> DataFrame:
    """Weekly staffing against requirement, counting understaffed days."""
    paired = F.col("staffing").isNotNull() & F.col("requirement").isNotNull()
    return (
        dm.withColumn("week_of", sunday_week("date"))
        .groupBy("week_of", *SEGMENT_KEYS)
        .agg(
            F.count_if(paired).alias("paired_days"),
            F.coalesce(F.sum(F.when(paired, F.col("staffing"))), F.lit(0.0)).alias("staffing_sum"),
            F.coalesce(F.sum(F.when(paired, F.col("requirement"))), F.lit(0.0)).alias("requirement_sum"),
            F.count_if(paired & (F.col("staffing") < F.col("requirement"))).alias("understaffed_days"),
        )
        .withColumn("coverage", safe_div(F.col("staffing_sum"), F.col("requirement_sum")))
        .select(
            "week_of", *SEGMENT_KEYS, "paired_days", "staffing_sum", "requirement_sum", "coverage", "understaffed_days"
        )
    )
