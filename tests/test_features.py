"""The 36-feature matrix against a pandas computation of the same definitions."""

import numpy as np
import pandas as pd
import pytest
from compare import assert_same_rows

from staffcast.operators.features import FEATURES, feature_matrix
from staffcast.plans.datamart import datamart_from
from staffcast.sources.tables import Inputs

SEG = ["language", "media", "location", "level"]


def _div(a, b):
    b = b.where(b != 0)
    return a / b


def reference_features(dm: pd.DataFrame) -> pd.DataFrame:
    out = []
    for _, g in dm[dm["staffing"] > 0].groupby(SEG):
        lo, hi = np.percentile(g["staffing"], [5, 95])
        g = g[(g["staffing"] >= lo) & (g["staffing"] <= hi)].sort_values("date").copy()
        g["calls_lag1"] = g["calls"].shift(1)
        g["demand_lag1"] = g["demand"].shift(1)
        g["aht_lag1"] = g["aht"].shift(1)
        g["occupancy_lag1"] = g["occupancy"].shift(1)
        g["calls_roll7"] = g["calls"].rolling(7, min_periods=7).mean()
        d = pd.to_datetime(g["date"])
        g["weekday"], g["month"], g["quarter"] = d.dt.weekday, d.dt.month, d.dt.quarter
        g["weekday_aht"] = g.groupby("weekday")["aht"].transform("mean")
        g["weekday_calls"] = g.groupby("weekday")["calls"].transform("mean")
        for x in ["calls", "demand", "q2", "abn_pct", "met"]:
            g[f"{x}_per_staff"] = g[x] / g["staffing"]
        g["staffing_per_requirement"] = _div(g["staffing"], g["requirement"])
        g["staffing_per_demand"] = _div(g["staffing"], g["demand"])
        g["projected_fte_demand_110"] = g["staffing_per_demand"] * g["demand"] * 1.10
        m_q2, m_met = g["q2"].median(), g["met"].median()
        g["abandon_demand"] = g["abn_pct"] * g["demand"]
        g["demand_x_aht"] = g["demand"] * g["aht"]
        g["abandon_demand_x_aht"] = g["abandon_demand"] * g["aht"]
        g["met_rel_q2"] = g["met"] * g["q2"] / m_q2 if m_q2 else np.nan
        g["coverage_rel_met"] = (g["staffing_per_requirement"] * g["met"]) / m_met if m_met else np.nan
        for x in ["met", "q2", "abn_pct"]:
            g[f"{x}_per_occ"] = _div(g[x], g["occ_assumption"])
        cpf = _div(g["calls"], g["staffing"])
        for x, name in [("met", "met_per_cpf"), ("q2", "q2_per_cpf"), ("abns", "abns_per_cpf")]:
            g[name] = _div(g[x], cpf)
        feats = g[FEATURES].astype(float).replace([np.inf, -np.inf], np.nan)
        g[FEATURES] = feats.fillna(feats.mean())
        out.append(g[["date", *SEG, "staffing", *FEATURES]])
    return pd.concat(out, ignore_index=True)


@pytest.mark.parametrize("folder_fixture", ["sf", "odd"])
def test_feature_matrix(request, spark, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    dm = datamart_from(Inputs(spark, folder))
    ref = reference_features(dm.toPandas())
    got = feature_matrix(dm)
    assert_same_rows(got, ref, ["date", *SEG], rel=1e-9, abs_=1e-9)
