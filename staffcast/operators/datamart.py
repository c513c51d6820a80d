"""The daily datamart: demand, planned occupancy, required and actual staff.

Grain: one row per day and segment (language, media, location, level). Every
input is reduced to that grain (or coarser) by an aggregation before it is
joined, so joins never multiply rows, and per-language statistics are small
aggregates joined back rather than windows over a whole language.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffcast.functions.parse import language_code, safe_div
from staffcast.operators.feeds import CALL_KEYS, first_hybrid_line
from staffcast.operators.windows import by_key, by_segment

STAFF_KEYS = ["date", "language", "location", "level"]
# Minutes in a 37.5-hour working week: one FTE's weekly capacity.
FTE_MINUTES_PER_WEEK = 2250.0
LOW_STAFFING_QUANTILE = 0.2

DATAMART_COLUMNS = [
    "date", "language", "media", "location", "level",
    "abns", "calls", "q2", "aht", "abn_pct", "met", "missed",
    "demand", "occ_assumption", "requirement", "staffing", "occupancy", "staffing_diff",
]


def daily_staffing_totals(clean_fte: DataFrame, clean_hybrid: DataFrame, apply_hybrid: bool = True) -> DataFrame:
    """Staffed FTEs per day, language, location and level, by product.

    Hybrid agents work both phone and video: their FTEs times the language's
    L4 or L5 hybrid-minute share are added to both totals.
    """
    keyed = clean_fte.where(
        F.col("date").isNotNull()
        & F.col("language").isNotNull()
        & F.col("location").isNotNull()
        & F.col("level").isNotNull()
    ).dropDuplicates(["source_file", *STAFF_KEYS, "product", "ftes"])
    by_product = {
        name: F.coalesce(F.sum(F.when(F.col("product") == product, F.col("ftes"))), F.lit(0.0)).alias(name)
        for name, product in (("opi", "OPI"), ("video", "VIDEO"), ("hybrid", "Hybrid"))
    }
    totals = keyed.groupBy(*STAFF_KEYS).agg(*by_product.values())
    shares = first_hybrid_line(clean_hybrid).select("language", "l4_share", "l5_share")
    share = (
        F.when(F.col("level") == "L4", F.col("l4_share")).when(F.col("level") == "L5", F.col("l5_share"))
        if apply_hybrid
        else F.lit(None)
    )
    return (
        totals.join(shares, "language", "left")
        .withColumn("share", F.coalesce(share, F.lit(0.0)).cast("double"))
        .withColumn("hybrid_alloc", F.col("hybrid") * F.col("share"))
        .select(
            *STAFF_KEYS,
            "opi",
            "video",
            "hybrid",
            "share",
            "hybrid_alloc",
            (F.col("opi") + F.col("hybrid_alloc")).alias("opi_total"),
            (F.col("video") + F.col("hybrid_alloc")).alias("vri_total"),
        )
    )


def staffing_thresholds(totals: DataFrame, q: float = LOW_STAFFING_QUANTILE) -> DataFrame:
    """Per language, the exact interpolated ``q`` percentile of OPI staffing.

    Exact percentiles keep a group's values in memory; a language's group is
    bounded by days x locations x levels, not by data volume.
    """
    return totals.groupBy("language").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile("opi_total", F.lit(q)).alias("threshold"),
    )


def low_staffing_threshold(totals: DataFrame, q: float = LOW_STAFFING_QUANTILE) -> DataFrame:
    """Threshold per language and how many days lie strictly above it."""
    thr = staffing_thresholds(totals, q)
    kept = (
        totals.join(thr.select("language", "threshold"), "language")
        .groupBy("language")
        .agg(F.count_if(F.col("opi_total") > F.col("threshold")).alias("rows_kept"))
    )
    return thr.join(kept, "language").select("language", "rows", "threshold", "rows_kept")


def approx_staffing_percentiles(totals: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate staffing percentiles per language, for histories too long for exact ones.

    ``percentile_approx`` keeps a bounded sketch per group, so memory does not
    grow with the number of days.
    """
    qs = [0.05, 0.2, 0.5, 0.95]
    return totals.groupBy("language").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("opi_total", qs, accuracy).alias("p"),
    ).select(
        "language",
        "n",
        *[F.col("p")[i].cast("double").alias(name) for i, name in enumerate(["p05", "p20", "p50", "p95"])],
    )


def reliable_staffing(totals: DataFrame, q: float = LOW_STAFFING_QUANTILE) -> DataFrame:
    """OPI staffing on days strictly above the language's low-staffing threshold."""
    thr = staffing_thresholds(totals, q).select("language", "threshold")
    return (
        totals.join(thr, "language")
        .where(F.col("opi_total") > F.col("threshold"))
        .select(*STAFF_KEYS, F.col("opi_total").alias("staffing"))
    )


def occupancy_by_key(clean_occ: DataFrame) -> DataFrame:
    """Mean non-NULL occupancy of each day and segment that has any occupancy line."""
    return (
        clean_occ.where(F.col("date").isNotNull())
        .groupBy(*CALL_KEYS)
        .agg(F.avg("occupancy").alias("occupancy"))
    )


def build_datamart(
    current_calls: DataFrame,
    clean_occ: DataFrame,
    occ_assumptions: DataFrame,
    totals: DataFrame,
    fte_minutes_per_week: float = FTE_MINUTES_PER_WEEK,
) -> DataFrame:
    """Join the day-grain inputs and derive demand, requirement and staffing change.

    Calls days need an occupancy line and a planned assumption (inner joins);
    staffing is optional (left join), since low-staffing days are blanked.
    Missing occupancy and assumptions are filled with the language's mean over
    the output rows.
    """
    calls = current_calls.withColumn("language_code", language_code("language"))
    joined = (
        calls.join(by_key(occupancy_by_key(clean_occ)), CALL_KEYS)
        .join(by_key(occ_assumptions), ["date", "language_code", "media", "location", "level"])
        .join(by_key(reliable_staffing(totals)), STAFF_KEYS, "left")
    )
    means = joined.groupBy("language").agg(
        F.avg("occupancy").alias("_occ_mean"), F.avg("occ_assumption").alias("_assump_mean")
    )
    imputed = (
        joined.join(means, "language")
        .withColumn("occupancy", F.coalesce("occupancy", "_occ_mean"))
        .withColumn("occ_assumption", F.coalesce("occ_assumption", "_assump_mean"))
    )
    demand = F.col("calls") * F.col("aht")
    divisor = F.lit(fte_minutes_per_week / 7.0) * F.col("occ_assumption")
    derived = imputed.withColumn("demand", demand).withColumn("requirement", safe_div(F.col("demand"), divisor))
    w = by_segment().orderBy("date")
    return derived.withColumn("staffing_diff", F.col("staffing") - F.lag("staffing").over(w)).select(
        *DATAMART_COLUMNS
    )


def duplicate_keys(dm: DataFrame) -> DataFrame:
    """Day-and-segment keys that occur more than once (should be empty)."""
    return dm.groupBy(*CALL_KEYS).count().where(F.col("count") > 1)
