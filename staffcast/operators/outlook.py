"""What the coming weeks' plans lead to: whether planned staff suffice, and what service similar past days had."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffcast.functions.parse import language_code, safe_div
from staffcast.operators import analogs
from staffcast.operators.datamart import FTE_MINUTES_PER_WEEK
from staffcast.operators.planner import location_leaves, planner_long

PLAN_KEYS = ["language_code", "week_of", "location", "level"]
#: The planner metrics an outlook needs.
METRICS = {"volume": "Volume (ACTUAL)", "aht": "AHT (ACTUAL)", "occ_assumption": "OCC Assumptions", "planned_staffing": "Staffing (ACTUAL/FORECASTED)"}


def latest_plans(cells: DataFrame) -> DataFrame:
    """Planned volume, handle time, occupancy and staff per week, location and level, from the last file of each language code."""
    code = F.upper(F.substring("file", 1, 3))
    latest = cells.groupBy(code.alias("language_code")).agg(F.max("file").alias("file"))
    values = location_leaves(planner_long(cells), list(METRICS.values())).join(latest, "file")
    columns = [F.sum(F.when(F.col("metric") == metric, F.col("value"))).alias(name) for name, metric in METRICS.items()]
    return values.groupBy(*PLAN_KEYS).agg(*columns).where("volume IS NOT NULL")


def service_outlook(plans: DataFrame, dm: DataFrame) -> DataFrame:
    """Each planned week's required staff and gap, and the service of past phone days with similar demand and staffing."""
    plans = plans.withColumns(
        {
            "daily_demand": F.col("volume") * F.col("aht") / 7,
            "required_fte": safe_div(F.col("volume") * F.col("aht"), FTE_MINUTES_PER_WEEK * F.col("occ_assumption")),
        }
    )
    # A plan is a request for analog days whose language is its code.
    asked = plans.select(
        F.struct(*PLAN_KEYS).alias("request_id"), F.col("language_code").alias("language"), F.lit("OPI").alias("media"),
        F.col("daily_demand").alias("adjusted_demand"), F.col("planned_staffing").alias("adjusted_staffing_mean"),
    )
    found = analogs.service_of(analogs.matches(dm.withColumn("language", language_code("language")), asked)).select("request_id.*", "n_matches", "q2", "occupancy", "abn_pct")
    n = F.coalesce("n_matches", F.lit(0)).cast("long")
    return plans.join(found, PLAN_KEYS, "left").select(
        *PLAN_KEYS, "daily_demand", "required_fte", "planned_staffing", (F.col("planned_staffing") - F.col("required_fte")).alias("gap"),
        n.alias("n_matches"), analogs.reliability(n).alias("reliability"), "q2", "occupancy", "abn_pct",
    )
