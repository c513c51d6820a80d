"""Model features per segment day: lags, rolling means, calendar and ratios.

All ordered windows are partitioned by segment and ordered by date. A segment
holds one row per day, so each window partition is bounded by the calendar and
Spark sorts every segment independently; the features share one sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffcast.functions.parse import safe_div
from staffcast.functions.sql import sql_over
from staffcast.operators.windows import SEGMENT_KEYS, segment_by_date

KEYS = ["date", *SEGMENT_KEYS]

# The 36 model features, in the order the staffing model uses them.
FEATURES = [
    "occupancy", "calls", "met", "q2", "aht", "abandon_demand", "staffing_diff", "abn_pct",
    "calls_lag1", "calls_roll7", "demand_x_aht", "abandon_demand_x_aht", "weekday", "month", "quarter",
    "demand_lag1", "aht_lag1", "occupancy_lag1", "weekday_aht", "weekday_calls", "calls_per_staff",
    "demand_per_staff", "met_rel_q2", "staffing_per_requirement", "coverage_rel_met", "staffing_per_demand",
    "projected_fte_demand_110", "met_per_occ", "q2_per_occ", "abn_pct_per_occ", "q2_per_staff",
    "abn_pct_per_staff", "met_per_staff", "met_per_cpf", "q2_per_cpf", "abns_per_cpf",
]

# Names used for the same features on the scenario pages, in the same order.
DISPLAY_NAMES = [
    "Occupancy Rate", "Calls", "Service Level", "Q2", "AHT", "Abandon Demand", "Staffing Diff", "ABN %",
    "Calls_Lag1", "Calls_Rolling7", "Demand_AHT", "Abandon_Demand_AHT", "Weekday", "Month", "Quarter",
    "Previous_Demand", "Previous_AHT", "Previous_Occupancy_Rate", "Weekday_AHT", "Weekday_Calls",
    "Calls_per_FTE", "Demand_per_FTE", "Min_Service_Level_Target", "FTE_per_Requirement",
    "FTE_Change_per_Service_Level", "FTE_per_Demand", "Projected_FTE_for_10%_Demand_Increase",
    "Service_Level_per_OCC", "Q2_per_OCC", "ABN_per_OCC", "Q2_per_Staffing", "ABN_per_Staffing",
    "Service_Level_per_Staffing", "Service_Level_per_Calls_per_FTE", "Q2_per_Calls_per_FTE",
    "ABN_per_Calls_per_FTE",
]

TRIM_LOW = 0.05
TRIM_HIGH = 0.95
ROLL_DAYS = 7


def trim_staffing(dm: DataFrame, lo: float = TRIM_LOW, hi: float = TRIM_HIGH) -> DataFrame:
    """Rows with positive staffing between the segment's ``lo`` and ``hi`` percentiles."""
    staffed = dm.where(F.col("staffing") > 0)
    bounds = staffed.groupBy(*SEGMENT_KEYS).agg(
        F.percentile("staffing", F.lit(lo)).alias("_lo"), F.percentile("staffing", F.lit(hi)).alias("_hi")
    )
    return (
        staffed.join(bounds, SEGMENT_KEYS)
        .where((F.col("staffing") >= F.col("_lo")) & (F.col("staffing") <= F.col("_hi")))
        .drop("_lo", "_hi")
    )


def lag_rolling_columns() -> dict[str, Column]:
    """Previous-row values and the trailing seven-row mean of calls."""
    w = segment_by_date()
    frame = w.rowsBetween(-(ROLL_DAYS - 1), 0)
    full = F.count("calls").over(frame) == ROLL_DAYS
    return {
        "calls_lag1": F.lag("calls").over(w),
        "demand_lag1": F.lag("demand").over(w),
        "aht_lag1": F.lag("aht").over(w),
        "occupancy_lag1": F.lag("occupancy").over(w),
        "calls_roll7": F.when(full, F.avg("calls").over(frame)),
    }


def calendar_columns() -> dict[str, Column]:
    """Weekday (Monday 0), month and quarter."""
    return {
        "weekday": F.weekday("date"),
        "month": F.month("date"),
        "quarter": F.quarter("date"),
    }


def weekday_mean_columns() -> dict[str, Column]:
    """Mean handle time and calls over the segment's days with the same weekday."""
    w = Window.partitionBy(*SEGMENT_KEYS, F.weekday("date"))
    return {"weekday_aht": F.avg("aht").over(w), "weekday_calls": F.avg("calls").over(w)}


def _per_staff(x: str) -> Column:
    staffing = F.col("staffing")
    return F.when(staffing.isNull() | (staffing == 0), F.lit(0.0)).otherwise(F.col(x) / staffing)


def per_staff_columns() -> dict[str, Column]:
    """Workload per staffed FTE (0 without staff) and staffing coverage ratios."""
    staffing_per_demand = safe_div(F.col("staffing"), F.col("demand"))
    return {
        "calls_per_staff": _per_staff("calls"),
        "demand_per_staff": _per_staff("demand"),
        "q2_per_staff": _per_staff("q2"),
        "abn_pct_per_staff": _per_staff("abn_pct"),
        "met_per_staff": _per_staff("met"),
        "staffing_per_requirement": safe_div(F.col("staffing"), F.col("requirement")),
        "staffing_per_demand": staffing_per_demand,
        "projected_fte_demand_110": staffing_per_demand * F.col("demand") * F.lit(1.10),
    }


def with_segment_medians(df: DataFrame) -> DataFrame:
    """Attach the segment's medians of non-NULL ``q2`` and ``met`` as ``m_q2`` and ``m_met``."""
    medians = df.groupBy(*SEGMENT_KEYS).agg(F.median("q2").alias("m_q2"), F.median("met").alias("m_met"))
    return df.join(medians, SEGMENT_KEYS, "left")


def ratio_columns() -> dict[str, Column]:
    """Interaction, median-relative and ratio features; needs ``m_q2`` and ``m_met``."""
    c = F.col
    abandon_demand = c("abn_pct") * c("demand")
    cpf = safe_div(c("calls"), c("staffing"))
    return {
        "abandon_demand": abandon_demand,
        "demand_x_aht": c("demand") * c("aht"),
        "abandon_demand_x_aht": abandon_demand * c("aht"),
        "met_x_occupancy": c("met") * c("occupancy"),
        "met_rel_q2": safe_div(c("met") * c("q2"), c("m_q2")),
        "coverage_rel_met": safe_div(safe_div(c("staffing"), c("requirement")) * c("met"), c("m_met")),
        "met_per_occ": safe_div(c("met"), c("occ_assumption")),
        "q2_per_occ": safe_div(c("q2"), c("occ_assumption")),
        "abn_pct_per_occ": safe_div(c("abn_pct"), c("occ_assumption")),
        "met_per_cpf": safe_div(c("met"), cpf),
        "q2_per_cpf": safe_div(c("q2"), cpf),
        "abns_per_cpf": safe_div(c("abns"), cpf),
    }


def lag_rolling_features(dm: DataFrame) -> DataFrame:
    return dm.select(*KEYS, *[e.alias(n) for n, e in lag_rolling_columns().items()])


def calendar_weekday_features(dm: DataFrame) -> DataFrame:
    cols = {**calendar_columns(), **weekday_mean_columns()}
    return dm.select(*KEYS, *[e.alias(n) for n, e in cols.items()])


def per_staff_features(dm: DataFrame) -> DataFrame:
    return dm.select(*KEYS, *[e.alias(n) for n, e in per_staff_columns().items()])


def ratio_features(dm: DataFrame) -> DataFrame:
    return with_segment_medians(dm).select(*KEYS, *[e.alias(n) for n, e in ratio_columns().items()])


def impute_segment_mean(df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace NULL and non-finite values with the segment's mean of the finite ones.

    The segment means are one grouped aggregate joined back on the segment keys.
    """
    finite = {
        c: f"CASE WHEN isnan(`{c}`) OR abs(`{c}`) = double('inf') THEN NULL ELSE CAST(`{c}` AS DOUBLE) END"
        for c in cols
    }
    others = [f"`{c}`" for c in df.columns if c not in finite]
    cleaned = df.selectExpr(*others, *[f"{e} AS `{c}`" for c, e in finite.items()])
    means = sql_over(
        df.sparkSession,
        "SELECT " + ", ".join(f"`{k}`" for k in SEGMENT_KEYS) + ", "
        + ", ".join(f"avg(`{c}`) AS `_mean_{c}`" for c in cols)
        + " FROM {cleaned} GROUP BY " + ", ".join(f"`{k}`" for k in SEGMENT_KEYS),
        cleaned=cleaned,
    )
    joined = cleaned.join(means, SEGMENT_KEYS)
    return joined.selectExpr(
        *[f"`{c}`" for c in df.columns if c not in finite],
        *[f"coalesce(`{c}`, `_mean_{c}`) AS `{c}`" for c in cols],
    ).select(*df.columns)


def feature_matrix(dm: DataFrame) -> DataFrame:
    """The 36 staffing-model features on the trimmed rows, imputed per segment.

    Lags, weekday means and medians are taken among the trimmed rows only.
    """
    kept = trim_staffing(dm)
    staged = with_segment_medians(kept).withColumns(
        {**lag_rolling_columns(), **calendar_columns(), **weekday_mean_columns()}
    )
    staged = staged.withColumns({**per_staff_columns(), **ratio_columns()})
    typed = staged.select(*KEYS, "staffing", *[F.col(f).cast("double").alias(f) for f in FEATURES])
    return impute_segment_mean(typed, FEATURES)
