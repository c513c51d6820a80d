"""Week profiles and feature shocks against a NumPy computation from the model tables."""

import datetime as dt

import numpy as np
import pytest

from staffcast.operators import whatif as W
from staffcast.operators.features import DISPLAY_NAMES, FEATURES
from staffcast.plans.datamart import datamart_from
from staffcast.sources.tables import Inputs

SEG = ["language", "media", "location", "level"]


def test_week_profile_and_shock(spark, sf):
    rows = W.pca_rows(datamart_from(Inputs(spark, sf))).persist()
    pca = W.segment_pca(rows).persist()
    pcr = W.staffing_pcr(W.pca_projection(rows, pca), pca).persist()
    start = rows.agg({"date": "min"}).first()[0] + dt.timedelta(days=30)
    reqs = spark.createDataFrame(
        [("S1", start, "Calls", 20.0), ("S2", start, "Occupancy Rate", 0.0), ("S3", start, "Not a feature", 5.0)],
        "request_id string, start_date date, feature string, pct double",
    )
    frame = rows.toPandas()
    window = frame[(frame.date >= start) & (frame.date <= start + dt.timedelta(days=6))]
    means = window.groupby(SEG)[[*FEATURES, "staffing"]].mean()

    profile = {(*[r[k] for k in SEG], r.request_id, r.feature): r for r in W.week_profile(rows, reqs).collect()}
    for key, m in means.iterrows():
        for f in [*FEATURES, "staffing"]:
            got = profile[(*key, "S1", f)]
            if np.isnan(m[f]):  # a feature missing on every day of the segment
                assert got.value is None
            else:
                assert got.value == pytest.approx(m[f], rel=1e-9, abs=1e-12)

    models = {tuple(r[k] for k in SEG): r for r in pca.collect()}
    fits = {tuple(r[k] for k in SEG): r for r in pcr.collect()}
    shocks = {(*[r[k] for k in SEG], r.request_id): r for r in W.feature_shock(rows, pca, pcr, reqs).collect()}
    assert not any(k[-1] == "S3" for k in shocks)
    for key, m in means.iterrows():
        if key not in fits:
            continue
        for rid, name, pct in [("S1", "Calls", 20.0), ("S2", "Occupancy Rate", 0.0)]:
            x = m[FEATURES].to_numpy(float).copy()
            x[DISPLAY_NAMES.index(name)] *= 1 + pct / 100.0
            model, fit = models[key], fits[key]
            z = (x - np.array(model.means)) / np.array(model.scales)
            scores = np.array(model.loadings) @ z
            expected = fit.intercept + np.array(fit.coef) @ scores
            got = shocks[(*key, rid)]
            if np.isnan(expected):
                assert got.predicted_staffing is None
                continue
            assert got.predicted_staffing == pytest.approx(expected, rel=1e-9, abs=1e-9)
            assert got.actual_staffing == pytest.approx(m["staffing"], rel=1e-12)
