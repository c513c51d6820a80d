"""Grouped least squares and PCA against NumPy on data the test builds."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from staffcast.operators import models

KEYS = ["language", "media", "location", "level"]


def _frame(spark, segments, p, seed=7, n=60):
    rng = np.random.default_rng(seed)
    rows, truth = [], {}
    for s in range(segments):
        x = rng.normal(size=(n, p)) * np.array([1, 100, 0.01, 5, 1, 3][:p])
        beta = rng.normal(size=p)
        y = 3.0 + x @ beta + rng.normal(scale=0.1, size=n)
        truth[f"S{s}"] = (x, y)
        for i in range(n):
            rows.append((dt.date(2024, 1, 1) + dt.timedelta(days=i), f"S{s}", "OPI", "USD", "L3",
                         *[float(v) for v in x[i]], float(y[i])))
    cols = [f"x{j}" for j in range(p)]
    schema = "date date, language string, media string, location string, level string, " + ", ".join(
        f"{c} double" for c in cols) + ", y double"
    return spark.createDataFrame(rows, schema), cols, truth


def test_ols_matches_lstsq(spark):
    df, cols, truth = _frame(spark, 3, 4)
    fit = {r.language: r for r in models.fit_ols(df, cols, "y", KEYS).collect()}
    for seg, (x, y) in truth.items():
        a = np.column_stack([np.ones(len(y)), x])
        sol = np.linalg.lstsq(a, y, rcond=None)[0]
        assert fit[seg].intercept == pytest.approx(sol[0], rel=1e-8, abs=1e-8)
        assert fit[seg].coef == pytest.approx(list(sol[1:]), rel=1e-8, abs=1e-10)


def test_summaries_of_any_parts_merge_to_those_of_all_rows():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(500, 4)) * [1e6, 1, 1e-6, 0] + [1e9, 0, 1e3, 0.1]  # far from zero, badly scaled, one constant
    whole = models.Moments.of(x)
    for cuts in ([1, 2, 250], range(1, 500), [499]):
        parts = [models.Moments.of(part) for part in np.split(x, list(cuts))]
        total = parts[0]
        for part in parts[1:]:
            total = total + part
        centred = x - x.mean(axis=0)
        assert total.n == 500 and total.mean == pytest.approx(whole.mean, rel=1e-14)
        assert total.products[:3, :3] == pytest.approx((centred.T @ centred)[:3, :3], rel=1e-6, abs=1e-6)
        assert (total.products[3] == 0).all() and total.mean[3] == 0.1


def test_ols_constant_feature_gets_zero(spark):
    rows = [(dt.date(2024, 1, 1) + dt.timedelta(days=i), "S", "OPI", "USD", "L3", float(a), float(b), 5.0,
             1.0 + 2.0 * a + 3.0 * b) for i, (a, b) in enumerate([(0, 0), (1, 0), (0, 1), (1, 1), (2, 1), (3, 5)])]
    df = spark.createDataFrame(rows, "date date, language string, media string, location string, level string, "
                                     "a double, b double, c double, y double")
    r = models.fit_ols(df, ["a", "b", "c"], "y", KEYS).first()
    assert r.intercept == pytest.approx(1.0)
    assert r.coef == pytest.approx([2.0, 3.0, 0.0], abs=1e-9)


def test_r_squared_rules(spark):
    scored = spark.createDataFrame(
        [("a", 1.0, 1.0), ("a", 1.0, 1.0), ("b", 1.0, 2.0), ("b", 1.0, 2.0), ("c", 1.0, 1.0)],
        "g string, y double, y_hat double",
    )
    got = {r.g: r.r2 for r in models.evaluate(scored, ["g"]).collect()}
    assert got == {"a": 1.0, "b": 0.0, "c": None}


def test_pca_matches_numpy(spark):
    df, cols, truth = _frame(spark, 2, 6, seed=11)
    fit = {r.language: r for r in models.fit_pca(df, cols, KEYS, variance=0.95).collect()}
    for seg, (x, _) in truth.items():
        z = (x - x.mean(axis=0)) / x.std(axis=0)
        vals, vecs = np.linalg.eigh(np.cov(z, rowvar=False))
        order = np.argsort(vals)[::-1]
        share = vals[order] / vals.sum()
        k = int(np.argmax(np.cumsum(share) > 0.95) + 1)
        r = fit[seg]
        assert r.k == k
        assert r.explained == pytest.approx(list(share[:k]), rel=1e-8)
        for c in range(k):
            v = vecs[:, order[c]]
            v = v if v[np.argmax(np.abs(v))] > 0 else -v
            assert r.loadings[c] == pytest.approx(list(v), abs=1e-8)


def test_min_norm_matches_pinv_on_collinear_features():
    rng = np.random.default_rng(3)
    a = rng.normal(size=50) * 1e4
    x = np.column_stack([a, 2 * a, rng.normal(size=50) * 1e-3, np.full(50, 7.0)])
    y = 1.0 + 3e-4 * a + 50 * x[:, 2] + rng.normal(scale=0.01, size=50)
    xc, yc = x - x.mean(axis=0), y - y.mean()
    got = models.min_norm_solve(xc.T @ xc, xc.T @ yc)
    expected = np.linalg.pinv(xc[:, :3], rcond=1e-10) @ yc
    # Same fitted values as the pseudo-inverse, no weight on the constant column,
    # and no component along the collinear direction (2, -1, 0).
    assert xc @ got == pytest.approx(xc[:, :3] @ expected, rel=1e-6, abs=1e-9)
    assert got[3] == 0.0
    # Features seven orders of magnitude apart limit how exactly that holds.
    assert abs(2 * got[0] - got[1]) <= 1e-3 * abs(got[1])


def test_fits_of_many_segments_are_shared_among_the_cores(spark):
    df, cols, truth = _frame(spark, 40, 2)
    df = df.repartition(5).withColumn("language", F.expr("nullif(language, 'S0')"))
    found = models.comoments(df, cols, "y", KEYS).withColumn("task", F.spark_partition_id()).collect()
    assert len(found) == 40 and len({r.task for r in found}) > 1
    for r in found:
        x, y = truth[r.language or "S0"]
        apart = x - x.mean(axis=0)
        assert r.n == len(x) and np.allclose(r.x_mean, x.mean(axis=0)) and np.allclose(r.sxy, apart.T @ y)
        assert np.allclose(r.sxx, (apart.T @ apart)[np.triu_indices(2)])
