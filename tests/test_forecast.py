"""Demand forecasts against a plain computation, on the sample datamart and on a few made-up segments."""

import datetime as dt
from collections import defaultdict

import pytest

from staffcast.operators.forecast import demand_forecast
from staffcast.plans.datamart import daily_datamart

KEYS = ["language", "media", "location", "level"]


def expected(rows, horizon):
    """Forecasts by segment, kind and date."""
    end, segments = max(r.date for r in rows), defaultdict(dict)
    for r in rows:
        segments[tuple(r[k] for k in KEYS)][r.date] = r.demand
    out = {}
    for segment, demand in segments.items():
        for kind, origin in (("test", end - dt.timedelta(days=horizon)), ("future", end)):
            known = sorted((d for d in demand if d <= origin), reverse=True)
            for ahead in range(1, horizon + 1 if known else 1):
                date = origin + dt.timedelta(days=ahead)
                used = ([d for d in known if d.weekday() == date.weekday()] or known)[:8]
                out[(*segment, kind, date)] = (sum(demand[d] for d in used) / len(used), demand.get(date) if kind == "test" else None)
    return out


def check(dm, horizon):
    found = {tuple(r[k] for k in [*KEYS, "kind", "date"]): r for r in demand_forecast(dm, horizon).collect()}
    reference = expected(dm.where("demand is not null").collect(), horizon)
    assert set(found) == set(reference)
    for key, (demand, actual) in reference.items():
        assert found[key].demand == pytest.approx(demand) and found[key].actual == actual
    return found


def test_sample_datamart(spark, sf):
    dm = daily_datamart(spark, sf)
    occupancy = defaultdict(list)
    for r in dm.collect():
        if r.occ_assumption is not None:
            occupancy[tuple(r[k] for k in KEYS)].append(r.occ_assumption)
    for key, r in check(dm, 91).items():
        if len(set(occupancy[key[:4]])) == 1:
            assert r.required_fte == pytest.approx(r.demand / (2250 / 7 * occupancy[key[:4]][0]))


def test_sparse_segments(spark, sf):
    dm = daily_datamart(spark, sf)
    one = dm.orderBy("date", *KEYS).limit(40).collect()
    check(spark.createDataFrame(one, dm.schema), 5)
    assert demand_forecast(dm.limit(0)).count() == 0
