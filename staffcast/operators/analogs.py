"""Analog-day what-if: find past days that look like a proposed week.

A request names a dataset (language and media), a baseline week and a change to
demand and staffing. The baseline week is summarised, adjusted, and every
historical day of the dataset whose demand and staffing fall inside a band
around the adjusted values is an analog. All requests are answered in one job:
requests are rows, and the band search is a join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffcast.functions.parse import norm_language, safe_div
from staffcast.operators.datamart import FTE_MINUTES_PER_WEEK

BAND_LOW = 0.9
BAND_HIGH = 1.1
# Width of a demand bucket in log space: one band spans at most two buckets.
LOG_BUCKET = math.log(BAND_HIGH / BAND_LOW)
# Bucket of days with zero demand; they can only match a zero adjusted demand.
ZERO_BUCKET = -(2**31)
RELIABILITY = [(5, "Low"), (10, "Moderate")]  # under 5 Low, 5-10 Moderate, above 10 High

DATASET_KEYS = ["language", "media"]


def _requests(requests: DataFrame) -> DataFrame:
    return requests.select(
        "request_id",
        norm_language("language").alias("language"),
        F.col("req_media").alias("media"),
        "start_date",
        "location",
        "level",
        "demand_pct",
        "staffing_method",
        "staffing_direction",
        "staffing_amount",
    )


def baselines(dm: DataFrame, requests: DataFrame) -> DataFrame:
    """Summary of each request's seven-day baseline; requests without data are kept.

    Each request is expanded to its seven dates and equi-joined to the datamart,
    an interval join that touches only the baseline days.
    """
    reqs = _requests(requests)
    days = reqs.select(
        "request_id",
        "language",
        "media",
        "location",
        "level",
        F.explode(F.sequence(F.col("start_date"), F.date_add("start_date", 6))).alias("date"),
    )
    rows = days.join(
        dm.select("date", "language", "media", "location", "level", "demand", "staffing", "occ_assumption"),
        ["date", "language", "media", "location", "level"],
    )
    agg = rows.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("baseline_days"),
        F.sum("demand").alias("weekly_demand"),
        F.avg("staffing").alias("staffing_mean"),
        F.max("staffing").alias("staffing_max"),
        F.avg("occ_assumption").alias("occ_assumption_mean"),
    )
    weekly = F.coalesce(F.col("weekly_demand"), F.lit(0.0))
    requirement = safe_div(weekly, F.lit(FTE_MINUTES_PER_WEEK) * F.col("occ_assumption_mean"))
    return (
        reqs.join(agg, "request_id", "left")
        .withColumn("weekly_demand", weekly)
        .select(
            "request_id",
            F.coalesce("baseline_days", F.lit(0)).cast("long").alias("baseline_days"),
            "weekly_demand",
            (F.col("weekly_demand") / F.lit(7.0)).alias("daily_demand"),
            "staffing_mean",
            "staffing_max",
            "occ_assumption_mean",
            F.coalesce(requirement.try_cast("long"), F.lit(0)).cast("long").alias("weekly_fte_requirement"),
        )
    )


def _adjust_staffing(value: Column) -> Column:
    amount = F.col("staffing_amount")
    up = F.col("staffing_direction") == "increase"
    pct = F.when(up, value * (1 + amount / 100.0)).otherwise(value * (1 - amount / 100.0))
    absolute = F.when(up, value + amount).otherwise(F.greatest(value - amount, F.lit(0.0)))
    return F.when(F.col("staffing_method") == "percentage", pct).otherwise(absolute)


def adjusted_baselines(dm: DataFrame, requests: DataFrame) -> DataFrame:
    """Baselines with the requested demand and staffing changes applied."""
    reqs = _requests(requests)
    return (
        baselines(dm, requests)
        .join(reqs, "request_id")
        .withColumn("adjusted_demand", F.col("daily_demand") * (1 + F.col("demand_pct") / 100.0))
        .withColumn("adjusted_staffing_mean", _adjust_staffing(F.col("staffing_mean")))
        .withColumn("adjusted_staffing_max", _adjust_staffing(F.col("staffing_max")))
    )


def _demand_bucket(demand: Column) -> Column:
    return F.when(demand > 0, F.floor(F.ln(demand) / F.lit(LOG_BUCKET)).cast("long")).when(
        demand == 0, F.lit(ZERO_BUCKET).cast("long")
    )


def _band_buckets(target: Column) -> Column:
    """Every demand bucket that a band around ``target`` can touch."""
    lo = F.floor(F.ln(target * BAND_LOW) / F.lit(LOG_BUCKET)).cast("long")
    hi = F.floor(F.ln(target * BAND_HIGH) / F.lit(LOG_BUCKET)).cast("long")
    return (
        F.when(target > 0, F.sequence(lo, hi))
        .when(target == 0, F.array(F.lit(ZERO_BUCKET).cast("long")))
        .otherwise(F.array().cast("array<long>"))
    )


def matches(dm: DataFrame, adjusted: DataFrame) -> DataFrame:
    """Every (request, analog day) pair inside both bands, bounds inclusive.

    The band join is an equi-join on the dataset keys plus a log-scale demand
    bucket, then the exact band predicates; each request meets only the days of
    its dataset whose demand is already within a bucket of the band.
    """
    probes = adjusted.select(
        "request_id",
        *DATASET_KEYS,
        "adjusted_demand",
        "adjusted_staffing_mean",
        F.explode(_band_buckets(F.col("adjusted_demand"))).alias("bucket"),
    )
    days = dm.select(
        "date", *DATASET_KEYS, "location", "level", "demand", "staffing", "calls", "q2", "occupancy", "abn_pct"
    ).withColumn("bucket", _demand_bucket(F.col("demand")))
    d, s = F.col("demand"), F.col("staffing")
    a_d, a_s = F.col("adjusted_demand"), F.col("adjusted_staffing_mean")
    return (
        probes.join(days, [*DATASET_KEYS, "bucket"])
        .where(
            (d >= F.lit(BAND_LOW) * a_d)
            & (d <= F.lit(BAND_HIGH) * a_d)
            & (s >= F.lit(BAND_LOW) * a_s)
            & (s <= F.lit(BAND_HIGH) * a_s)
        )
        .drop("bucket", "adjusted_demand", "adjusted_staffing_mean")
    )


def reliability(n: Column) -> Column:
    expr = None
    for limit, label in RELIABILITY:
        cond = n < limit if label == "Low" else n <= limit
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit("High"))


def call_weighted(x: str) -> Column:
    both = F.col(x).isNotNull() & F.col("calls").isNotNull()
    weighted = F.sum(F.when(both, F.col(x) * F.col("calls"))) / F.sum("calls")
    total = F.sum("calls")
    return F.when(total.isNotNull() & (total > 0), F.coalesce(weighted, F.lit(0.0))).otherwise(F.avg(x))


def service_of(found: DataFrame) -> DataFrame:
    """How many days each request matched, and their call-weighted service."""
    return found.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n_matches"), *(call_weighted(measure).alias(measure) for measure in ("q2", "occupancy", "abn_pct"))
    )


def analog_what_if(dm: DataFrame, requests: DataFrame) -> DataFrame:
    """One answer per request: adjusted baseline, analog count, reliability and KPIs."""
    adjusted = adjusted_baselines(dm, requests)
    found = service_of(matches(dm, adjusted))
    n = F.coalesce(F.col("n_matches"), F.lit(0)).cast("long")
    return adjusted.join(found, "request_id", "left").select(
        "request_id",
        "baseline_days",
        "daily_demand",
        "staffing_mean",
        "staffing_max",
        "adjusted_demand",
        "adjusted_staffing_mean",
        "adjusted_staffing_max",
        n.alias("n_matches"),
        reliability(n).alias("reliability"),
        "q2",
        "occupancy",
        "abn_pct",
        "weekly_fte_requirement",
    )


def report_text(answers: DataFrame, baselines_: DataFrame) -> DataFrame:
    """Answers as display text: truncated integers, two decimals, percentages and millions.

    Missing numbers display as 0, as on the analysis page.
    """
    def as_int(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0.0)).cast("long").cast("string")

    def fixed(c: str, scale: float = 1.0, decimals: int = 2, suffix: str = "") -> Column:
        value = F.coalesce(F.col(c), F.lit(0.0)) * F.lit(scale)
        return F.concat(F.format_string(f"%.{decimals}f", value), F.lit(suffix))

    def millions(c: str) -> Column:
        return F.format_number(F.coalesce(F.col(c), F.lit(0.0)) / F.lit(1_000_000.0), 4)

    joined = answers.join(baselines_.select("request_id", "weekly_demand"), "request_id")
    return joined.select(
        "request_id",
        as_int("weekly_demand").alias("weekly_demand"),
        millions("weekly_demand").alias("weekly_demand_millions"),
        as_int("daily_demand").alias("daily_demand"),
        as_int("adjusted_demand").alias("adjusted_demand"),
        as_int("staffing_max").alias("average_staffing"),
        as_int("adjusted_staffing_max").alias("adjusted_staffing"),
        F.col("weekly_fte_requirement").cast("string").alias("fte_requirement"),
        F.concat(F.col("reliability"), F.lit(" Reliability")).alias("reliability"),
        F.col("n_matches").cast("string").alias("matches"),
        fixed("q2").alias("new_average_q2_time"),
        fixed("occupancy", scale=100.0, decimals=1, suffix="%").alias("new_average_occupancy_rate"),
        fixed("abn_pct", suffix="%").alias("new_average_abandon_rate"),
    )
