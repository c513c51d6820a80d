"""Backtests and forecast accuracy against plain computations of their definitions."""

import os

import numpy as np
import pandas as pd
import pytest

from staffcast.operators import backtest, planner
from staffcast.operators.datamart import build_datamart
from staffcast.operators.whatif import DEMAND_MODEL_COLUMNS
from staffcast.plans.analogs import analog_backtest
from staffcast.plans.datamart import daily_datamart
from staffcast.plans.models import demand_model_backtest, stored_model_daily_forecast

SEGMENT = ["language", "media", "location", "level"]


@pytest.fixture(scope="module")
def dm(spark, sf):
    found = daily_datamart(spark, sf).toPandas()
    return found.assign(date=pd.to_datetime(found["date"]))


def test_months_are_scored_by_earlier_days(spark, sf, dm):
    expected = {}
    for segment, rows in dm.dropna(subset=DEMAND_MODEL_COLUMNS).groupby(SEGMENT):
        for month, test in rows.groupby(rows["date"].dt.to_period("M").dt.start_time):
            train = rows[rows["date"] < month]
            if len(train) >= 2:
                b, a = np.polyfit(train["demand"] - train["demand"].mean(), train["requirement"], 1) if train["demand"].nunique() > 1 else (0, train["requirement"].mean())
                predicted = a + b * (test["demand"] - train["demand"].mean())
                expected[(*segment, month.date())] = (len(train), len(test), predicted.mean(), ((test["requirement"] - predicted) ** 2).mean())
    found = {(*(r[c] for c in SEGMENT), r.month): (r.n_train, r.n_test, r.predicted_mean, r.mse) for r in demand_model_backtest(spark, sf).collect()}
    assert set(found) == set(expected)
    for key, values in expected.items():
        assert np.allclose(found[key], values, rtol=1e-6, atol=1e-6), key


def test_tables_of_days_and_cells_are_never_broadcast(spark):
    """Small as these are, the joins must be those that suit large tables."""
    keys = ["date_add(date'2024-01-01', cast(id as int)) date", *(f"concat('{c}', id % 3) {c}" for c in SEGMENT)]
    days = spark.range(90).selectExpr(*keys, "concat('L', id % 3) language_code", "0.5 occupancy", "0.8 occ_assumption", "1.0 * id opi_total",
                                      *(f"1.0 * id {c}" for c in ("abns", "calls", "q2", "aht", "abn_pct", "met", "missed")))
    cells = spark.range(90).selectExpr("concat('f', id % 2) file", "concat('s', id % 2) sheet", "cast(id % 9 as int) row", "cast(id % 10 as int) col", "string(id) value")
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        dm = build_datamart(
            days.select("date", *SEGMENT, "abns", "calls", "q2", "aht", "abn_pct", "met", "missed"), days.select("date", *SEGMENT, "occupancy"),
            days.select("date", "language_code", "media", "location", "level", "occ_assumption"), days.select("date", "language", "location", "level", "opi_total"),
        )
        made = [dm, planner.planner_long(cells), backtest.demand_model_backtest(dm)]
        plans = [d._jdf.queryExecution().executedPlan().toString() for d in made]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    joins = [line for plan in plans for line in plan.splitlines() if "HashJoin" in line or "MergeJoin" in line]
    assert joins and not [j for j in joins if "Broadcast" in j and any(f"{c}#" in j for c in ("date", "file", "month"))]


def test_days_are_predicted_by_similar_earlier_ones(spark, sf, dm):
    days = dm.dropna(subset=["demand", "staffing"])
    rows = []
    for (language, media), own in days.groupby(["language", "media"]):
        for r in own.itertuples():
            like = own[(own["date"] < r.date) & own["demand"].between(0.9 * r.demand, 1.1 * r.demand) & own["staffing"].between(0.9 * r.staffing, 1.1 * r.staffing)]
            both = like.dropna(subset=["q2", "calls"])
            total = like["calls"].sum()
            predicted = ((both["q2"] * both["calls"]).sum() / total if total > 0 else like["q2"].mean()) if len(like) else np.nan
            rows.append((language, media, "Low" if len(like) < 5 else "Moderate" if len(like) <= 10 else "High", len(like), abs(predicted - r.q2)))
    expected = pd.DataFrame(rows, columns=["language", "media", "reliability", "n", "q2"]).groupby(["language", "media", "reliability"]).agg(days=("n", "size"), n=("n", "mean"), q2=("q2", "mean"))
    found = analog_backtest(spark, sf).toPandas().set_index(["language", "media", "reliability"]).loc[expected.index]
    assert (found["days"] == expected["days"]).all()
    assert np.allclose(found["mean_analogs"], expected["n"]) and np.allclose(found["mae_q2"], expected["q2"], equal_nan=True)


def test_stored_forecast_covers_every_day_of_each_period(spark, sf):
    rows = stored_model_daily_forecast(spark, sf)
    assert rows.count() == rows.select(*SEGMENT, "request_id", "date").distinct().count() > 0
    assert rows.where("demand is null or actual_requirement is not null and demand = 0 and actual_requirement <> 0").count() == 0
