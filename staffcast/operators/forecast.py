"""Forecasting daily demand from each segment's own recent weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffcast.functions.parse import safe_div
from staffcast.operators.datamart import FTE_MINUTES_PER_WEEK
from staffcast.operators.segments import segment_medians
from staffcast.operators.windows import SEGMENT_KEYS

HORIZON_DAYS = 91
#: Rows of the same weekday that a forecast averages.
RECENT_ROWS = 8


def _recent_mean(history: DataFrame, keys: list[str], name: str) -> DataFrame:
    """The mean demand of the last rows of each group; a segment has at most one row a day, so groups stay small."""
    latest = Window.partitionBy(*keys).orderBy(F.desc("date"))
    recent = history.withColumn("back", F.row_number().over(latest)).where(F.col("back") <= RECENT_ROWS)
    return recent.groupBy(*keys).agg(F.avg("demand").alias(name))


def weekday_forecast(history: DataFrame, origin: dt.date, horizon: int) -> DataFrame:
    """Demand for the ``horizon`` days after ``origin``: the recent mean of that weekday, or of all days if it has no rows."""
    known = history.where(F.col("date") <= F.lit(origin)).withColumn("weekday", F.weekday("date"))
    days = F.explode(F.sequence(F.date_add(F.lit(origin), 1), F.date_add(F.lit(origin), horizon))).alias("date")
    ahead = _recent_mean(known, SEGMENT_KEYS, "any_day").select("*", days).withColumn("weekday", F.weekday("date"))
    same_day = _recent_mean(known, [*SEGMENT_KEYS, "weekday"], "same_day")
    return ahead.join(same_day, [*SEGMENT_KEYS, "weekday"], "left").select(
        *SEGMENT_KEYS, "date", F.greatest(F.coalesce("same_day", "any_day"), F.lit(0.0)).alias("demand")
    )


def demand_forecast(dm: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Each segment's demand and required staff for the days after the datamart ends, and a test on its last days.

    Rows of kind ``test`` are forecast from what was known ``horizon`` days before the end, beside the actual demand; those
    of kind ``future`` from everything.
    """
    history = dm.where("demand IS NOT NULL").select(*SEGMENT_KEYS, "date", "demand")
    end = history.agg(F.max("date")).first()[0] or dt.date(1970, 1, 1)
    actual = history.withColumnRenamed("demand", "actual")
    test = weekday_forecast(history, end - dt.timedelta(days=horizon), horizon).join(actual, [*SEGMENT_KEYS, "date"], "left")
    future = weekday_forecast(history, end, horizon).withColumn("actual", F.lit(None).cast("double"))
    both = test.withColumn("kind", F.lit("test")).unionByName(future.withColumn("kind", F.lit("future")))
    planned = segment_medians(dm).select(*SEGMENT_KEYS, "occ_assumption")
    required = safe_div(F.col("demand"), FTE_MINUTES_PER_WEEK / 7 * F.col("occ_assumption"))
    return both.join(planned, SEGMENT_KEYS, "left").select(*SEGMENT_KEYS, "kind", "date", "demand", required.alias("required_fte"), "actual")
