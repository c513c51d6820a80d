"""How well the planning methods would have done: each day or month is predicted from earlier ones only."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffcast.operators import analogs as A
from staffcast.operators.planner import location_leaves
from staffcast.operators.whatif import complete_days
from staffcast.operators.windows import SEGMENT_KEYS, by_key

FORECASTS = {"original": "Staffing Requirement (ORIGINAL FORECAST)", "adjusted": "Staffing Requirement (ADJUSTED FORECAST)"}
ACTUAL = "Staffing Requirement (ACTUAL)"


def demand_model_backtest(dm: DataFrame) -> DataFrame:
    """For each segment and month the error of requirement ~ demand, fitted on all days before the month.

    A month's sums are aggregated once; running totals over a segment's months give every fit.
    """
    segment = Window.partitionBy(*SEGMENT_KEYS)
    # Measured from the segment's means, which keeps the sums of squares exact enough to subtract.
    days = complete_days(dm).select(
        *SEGMENT_KEYS, F.trunc("date", "month").alias("month"), "requirement",
        F.avg("demand").over(segment).alias("x0"), F.avg("requirement").over(segment).alias("y0"), "demand",
    ).withColumns({"x": F.col("demand") - F.col("x0"), "y": F.col("requirement") - F.col("y0")})
    months = days.groupBy(*SEGMENT_KEYS, "month").agg(
        F.count("*").alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"), F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"), F.min("demand").alias("low"), F.max("demand").alias("high"),
    )
    earlier = segment.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    sums = {f"{c}_": F.sum(c).over(earlier) for c in ("n", "sx", "sy", "sxx", "sxy")}
    fits = months.select(*SEGMENT_KEYS, "month", *(c.alias(name) for name, c in sums.items()), (F.min("low").over(earlier) == F.max("high").over(earlier)).alias("flat")).where("n_ >= 2")
    slope = F.when(F.col("flat"), 0.0).otherwise(F.expr("(sxy_ - sx_ * sy_ / n_) / (sxx_ - sx_ * sx_ / n_)"))
    fits = fits.select(*SEGMENT_KEYS, "month", F.col("n_").alias("n_train"), slope.alias("b"), (F.col("sx_") / F.col("n_")).alias("mx"), (F.col("sy_") / F.col("n_")).alias("my"))
    scored = days.join(by_key(fits), [*SEGMENT_KEYS, "month"]).withColumn("predicted", F.expr("y0 + my + b * (x - mx)"))
    mse = F.avg((F.col("requirement") - F.col("predicted")) ** 2)
    return scored.groupBy(*SEGMENT_KEYS, "month").agg(
        F.max("n_train").alias("n_train"), F.count("*").alias("n_test"), F.avg("requirement").alias("actual_mean"),
        F.avg("predicted").alias("predicted_mean"), F.when(mse < 1e-9, 0.0).otherwise(mse).alias("mse"),
    )


def analog_backtest(dm: DataFrame) -> DataFrame:
    """Errors of predicting a day's service from similar earlier days, by how many of these there are."""
    measures = ("q2", "occupancy", "abn_pct")
    days = dm.where("demand is not null and staffing is not null")
    day = F.struct("date", "location", "level").alias("request_id")
    asked = days.select(day, *A.DATASET_KEYS, F.col("demand").alias("adjusted_demand"), F.col("staffing").alias("adjusted_staffing_mean"))
    found = A.matches(days, asked).where("date < request_id.date").groupBy(*A.DATASET_KEYS, "request_id").agg(
        F.count("*").alias("n"), *(A.call_weighted(x).alias(f"{x}_predicted") for x in measures)
    )
    scored = days.select(day, *A.DATASET_KEYS, *measures).join(found, [*A.DATASET_KEYS, "request_id"], "left")
    scored = scored.withColumn("n", F.coalesce("n", F.lit(0))).withColumn("reliability", A.reliability(F.col("n")))
    return scored.groupBy(*A.DATASET_KEYS, "reliability").agg(
        F.count("*").alias("days"), F.count_if(F.col("n") == 0).alias("days_without_analogs"), F.avg("n").alias("mean_analogs"),
        *(F.avg(F.abs(F.col(f"{x}_predicted") - F.col(x))).alias(f"mae_{x}") for x in measures),
    )


def planner_forecast_accuracy(long: DataFrame) -> DataFrame:
    """Bias and error of the planners' original and adjusted staffing forecasts against the actual requirement."""
    leaves = location_leaves(long, [ACTUAL, *FORECASTS.values()])
    weeks = leaves.groupBy("file", "week_of", "location", "level").agg(
        *(F.sum(F.when(F.col("metric") == metric, F.col("value"))).alias(name) for name, metric in {"actual": ACTUAL, **FORECASTS}.items())
    )
    kinds = F.explode(F.array(*(F.struct(F.lit(name).alias("forecast"), F.col(name).alias("value")) for name in FORECASTS)))
    pairs = weeks.select(F.upper(F.substring("file", 1, 3)).alias("language_code"), "location", "level", "actual", kinds.alias("f"))
    pairs = pairs.where("actual is not null and f.value is not null").withColumn("error", F.col("f.value") - F.col("actual"))
    total = F.sum("actual")
    return pairs.groupBy("language_code", "location", "level", "f.forecast").agg(
        F.count("*").alias("weeks"), F.avg("error").alias("bias"), F.avg(F.abs("error")).alias("mae"),
        F.when(total != 0, 100 * F.sum(F.abs("error")) / total).alias("error_pct"),
    )
