"""Holdout-split models against NumPy least squares, and what-if arithmetic from the model rows."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from staffcast.operators import models as M
from staffcast.operators import whatif as W
from staffcast.operators.segments import segment_medians
from staffcast.plans.datamart import datamart_from
from staffcast.sources.tables import Inputs

SEG = ["language", "media", "location", "level"]


@pytest.fixture(scope="module")
def dm(spark, sf):
    return datamart_from(Inputs(spark, sf)).persist()


def _lstsq(df, features, target):
    """Least squares on centred data, so the intercept is not part of the minimised norm."""
    x, y = df[features].to_numpy(float), df[target].to_numpy(float)
    xc, yc = x - x.mean(axis=0), y - y.mean()
    coef = np.linalg.lstsq(xc, yc, rcond=None)[0]
    return np.concatenate([[y.mean() - coef @ x.mean(axis=0)], coef])


def _r2(y, yhat):
    if len(y) < 2:
        return None
    sst = ((y - y.mean()) ** 2).sum()
    sse = ((y - yhat) ** 2).sum()
    return (1.0 if sse == 0 else 0.0) if sst == 0 else 1 - sse / sst


def test_service_level_model(spark, dm):
    rows = W.service_level_rows(dm).toPandas()
    got = {tuple(r[k] for k in SEG): r for r in W.service_level_model(dm).collect()}
    assert len(got) == rows.groupby(SEG).ngroups
    for key, g in rows.groupby(SEG):
        train, test = g[g.split == "train"], g[g.split == "test"]
        sol = _lstsq(train, ["q2", "abn_pct"], "met")
        r = got[key]
        assert (r.n_train, r.n_test) == (len(train), len(test))
        assert [r.intercept, r.coef_q2, r.coef_abn] == pytest.approx(list(sol), rel=1e-6, abs=1e-9)
        pred = sol[0] + sol[1] * test.q2 + sol[2] * test.abn_pct
        assert r.mae_test == pytest.approx(float(np.abs(test.met - pred).mean()), rel=1e-6, abs=1e-12)
        expected_r2 = _r2(test.met.to_numpy(), pred.to_numpy())
        assert (r.r2_test is None) == (expected_r2 is None)
        if expected_r2 is not None:
            assert r.r2_test == pytest.approx(expected_r2, rel=1e-6, abs=1e-9)
        assert r.equation.startswith(f"met = {r.intercept:.4f} + ")


def test_requirement_model_both_forms(spark, dm):
    rows = W.requirement_rows(dm).toPandas()
    fitted = {(*[r[k] for k in SEG], r.form): r for r in W.requirement_model(dm).collect()}
    for key, g in rows.groupby([*SEG, "form"]):
        train = g[g.split == "train"]
        sol = _lstsq(train, W.REQUIREMENT_FEATURES, "requirement")
        r = fitted[key]
        assert r.intercept == pytest.approx(sol[0], rel=1e-5, abs=1e-6)
        assert r.coef == pytest.approx(list(sol[1:]), rel=1e-5, abs=1e-7)


def test_requirement_what_if_arithmetic(spark, dm):
    model = W.requirement_model(dm)
    out = W.requirement_what_if(dm, model, spark.createDataFrame(
        [("R1", 20.0, 2.0, None)], "request_id string, q2 double, abn_pct double, occ_assumption double"))
    med = {tuple(r[k] for k in SEG): r for r in segment_medians(dm).collect()}
    coef = {tuple(r[k] for k in SEG): r for r in model.where("form = 'demand'").collect()}
    rows = out.collect()
    assert len(rows) == len(coef) * 11
    for r in rows:
        key = tuple(r[k] for k in SEG)
        m, c = med[key], coef[key]
        x = [20.0, 2.0, r.occ_assumption, m.staffing, r.volume, m.occupancy]
        pred = c.intercept + sum(a * b for a, b in zip(c.coef, x))
        assert r.predicted_fte == math.trunc(pred)
        if r.kind == "point":
            assert r.occ_assumption == 0.8 and r.volume == m.demand


def test_service_level_what_if_grid(spark, dm):
    model = W.service_level_model(dm)
    reqs = spark.createDataFrame([("P", 20.0, 2.0, 0.8)], "request_id string, q2 double, abn_pct double, occ_assumption double")
    out = W.service_level_what_if(model, reqs).toPandas()
    m = model.toPandas().set_index(SEG)
    assert sorted(out.q2_delta.unique().tolist()) == [-2, -1, 0, 1, 2]
    for _, r in out.iterrows():
        row = m.loc[tuple(r[k] for k in SEG)]
        pred = row.intercept + row.coef_q2 * (20.0 + r.q2_delta) + row.coef_abn * 2.0
        assert r.predicted_met == pytest.approx(round(pred, 4), abs=1e-12)


def test_kpi_models_unsegmented(spark, dm):
    rows = M.holdout_split(dm.fillna(0.0, subset=[c for c in dm.columns if c not in ["date", *SEG]])).toPandas()
    train = rows[rows.split == "train"]
    got = {r.target: r for r in W.kpi_models(dm).collect()}
    for target in ["met", "q2", "abn_pct"]:
        sol = _lstsq(train, W.KPI_FEATURES, target)
        assert got[target].intercept == pytest.approx(sol[0], rel=1e-5, abs=1e-8)
        assert got[target].coef == pytest.approx(list(sol[1:]), rel=1e-5, abs=1e-10)
        assert got[target].n_train == len(train)
    assert pd.notna(got["met"].mae_test)


def test_daily_forecast_is_shared_among_the_cores(spark):
    models = spark.range(40).coalesce(1).selectExpr("concat('L', id) language", "'OPI' media", "'USD' location", "'L3' level", "10.0D mean", "2.0D scale", "5.0D a", "1.0D b")
    requests = spark.sql("SELECT 'r' request_id, 'weekly' period, date'2024-05-15' on_date, 50.0D demand_pct UNION ALL SELECT 'x', 'daily', date'2024-05-15', 0.0D")
    assert W.with_scenarios(models, requests).select(F.spark_partition_id()).distinct().count() > 1
    dm = spark.sql("SELECT date'2024-05-14' date, 'L7' language, 'OPI' media, 'USD' location, 'L3' level, 20.0D demand, 3.0D requirement")
    rows = {(r.language, r.date.day): r for r in W.daily_forecast(dm, models, requests).collect()}
    assert set(rows) == {(f"L{i}", day) for i in range(40) for day in range(13, 20)}
    assert rows["L7", 14][5:] == (dt.date(2024, 5, 14), 20.0, 30.0, 15.0, 3.0)
    assert rows["L7", 15][5:] == (dt.date(2024, 5, 15), 0.0, 0.0, 0.0, None)
