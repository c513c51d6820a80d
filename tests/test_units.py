"""Hand-computed cases for the building blocks.

All inputs here, including the malformed feed text, are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from staffcast.functions.parse import parse_feed_date, parse_number, parse_share, parse_week_header
from staffcast.operators import analogs, datamart, features, models, planner


def test_parse_number(spark):
    df = spark.createDataFrame([("1,200",), ("2.5%",), ("n/a",), ("-",), ("#DIV/0!",), (" ",), (None,)], "t string")
    got = [r[0] for r in df.select(parse_number("t")).collect()]
    assert got == [1200.0, 2.5, None, None, None, None, None]
    pct = df.limit(2).select(parse_number("t", percent=True)).collect()
    assert [r[0] for r in pct] == [12.0, 0.025]
    assert spark.createDataFrame([("91%",)], "t string").select(parse_number("t", percent=True)).first()[0] == 0.91


def test_parse_share(spark):
    df = spark.createDataFrame([("82.5%",), ("0.825",), ("n/a",), (None,), ("1,082.5%",)], "t string")
    got = [r[0] for r in df.select(parse_share("t", strip_commas=True)).collect()]
    assert got[:4] == [0.825, 0.825, None, None]
    assert got[4] == pytest.approx(10.825)


def test_parse_feed_date(spark):
    texts = ["07/01/2024", "2024-01-07", "junk", "32/13/2024", "07/01/2024 13:45", " 2024-01-07 ", "TBD", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_feed_date("t")).collect()]
    d = dt.date(2024, 1, 7)
    assert got == [d, d, None, None, d, d, None, None]


def test_parse_week_header(spark):
    df = spark.createDataFrame([("2023-01-01 00:00:00",), ("01/08/2023",), ("TBD",)], "t string")
    got = [r[0] for r in df.select(parse_week_header("t")).collect()]
    assert got == [dt.date(2023, 1, 1), dt.date(2023, 1, 8), None]


def _fte(spark, rows):
    return spark.createDataFrame(
        rows, "source_file string, line_no long, date date, language string, location string, level string, "
        "product string, ftes double"
    )


def test_hybrid_allocation(spark):
    day = dt.date(2024, 1, 7)
    fte = _fte(spark, [
        ("f", 1, day, "SPANISH", "USD", "L4", "OPI", 10.0),
        ("f", 2, day, "SPANISH", "USD", "L4", "VIDEO", 4.0),
        ("f", 3, day, "SPANISH", "USD", "L4", "Hybrid", 8.0),
        ("f", 4, day, "SPANISH", "USD", "L4", "Hybrid", 8.0),  # repeated line: counted once
    ])
    hybrid = spark.createDataFrame([("h", 2, "SPANISH", 0.25, 0.5)],
                                   "source_file string, line_no long, language string, l4_share double, l5_share double")
    row = datamart.daily_staffing_totals(fte, hybrid).first()
    assert (row.opi_total, row.vri_total) == (12.0, 6.0)
    off = datamart.daily_staffing_totals(fte, hybrid, apply_hybrid=False).first()
    assert (off.opi_total, off.vri_total) == (10.0, 4.0)


def test_low_staffing_threshold(spark):
    totals = spark.createDataFrame(
        [(dt.date(2024, 1, i), "X", "USD", "L3", float(v)) for i, v in enumerate([10, 20, 30, 40, 50], start=1)],
        "date date, language string, location string, level string, opi_total double",
    )
    row = datamart.low_staffing_threshold(totals).first()
    assert row.threshold == pytest.approx(18.0)
    assert row.rows_kept == 4
    constant = totals.withColumn("opi_total", F.lit(7.0))
    assert datamart.low_staffing_threshold(constant).first().rows_kept == 0


def test_requirement_formula(spark):
    calls = spark.createDataFrame(
        [(dt.date(2024, 1, 7), "SPANISH", "OPI", "USD", "L3", "f", 1, dt.datetime(2024, 2, 1), 1.0, 900.0, 20.0,
          10.0, 2.0, 0.9, 0.1)],
        "date date, language string, media string, location string, level string, source_file string, "
        "line_no long, exported_at timestamp, abns double, calls double, q2 double, aht double, abn_pct double, "
        "met double, missed double",
    )
    occ = spark.createDataFrame(
        [("o", 1, dt.date(2024, 1, 7), "SPANISH", "OPI", "USD", "L3", 0.8)],
        "source_file string, line_no long, date date, language string, media string, location string, "
        "level string, occupancy double",
    )
    assumptions = spark.createDataFrame(
        [(dt.date(2024, 1, 7), "SPA", "OPI", "USD", "L3", 0.8)],
        "date date, language_code string, media string, location string, level string, occ_assumption double",
    )
    totals = spark.createDataFrame(
        [(dt.date(2024, 1, 7), "SPANISH", "USD", "L3", 30.0)],
        "date date, language string, location string, level string, opi_total double",
    )
    row = datamart.build_datamart(calls, occ, assumptions, totals).first()
    assert row.demand == 9000.0
    assert row.requirement == pytest.approx(35.0)
    assert row.staffing is None  # a single day is never strictly above its own 20th percentile


def test_reliability_tiers(spark):
    df = spark.createDataFrame([(4,), (5,), (10,), (11,)], "n long")
    got = [r[0] for r in df.select(analogs.reliability(F.col("n"))).collect()]
    assert got == ["Low", "Moderate", "Moderate", "High"]


def _segment_days(spark, values, name="calls"):
    rows = [Row(date=dt.date(2024, 1, 1) + dt.timedelta(days=i), language="X", media="OPI", location="USD",
                level="L3", **{name: float(v) if v is not None else None}) for i, v in enumerate(values)]
    return spark.createDataFrame(rows)


def test_rolling_mean_needs_seven_rows(spark):
    df = _segment_days(spark, range(1, 9)).withColumns(
        {"demand": F.lit(1.0), "aht": F.lit(1.0), "occupancy": F.lit(1.0)}
    )
    got = [r.calls_roll7 for r in features.lag_rolling_features(df).orderBy("date").collect()]
    assert got == [None] * 6 + [4.0, 5.0]


def test_time_split_positions(spark):
    ten = models.time_split(_segment_days(spark, range(10)))
    assert ten.where("split = 'train'").count() == 8
    ninety = models.time_split(_segment_days(spark, range(90)))
    assert ninety.where("split = 'train'").count() == 63


def test_holdout_split_is_stable(spark):
    df = _segment_days(spark, range(37))
    a = models.holdout_split(df).where("split = 'test'").select("date")
    b = models.holdout_split(df.repartition(5).orderBy(F.rand(3))).where("split = 'test'").select("date")
    assert a.count() == 8  # ceil(0.2 * 37)
    assert sorted(r[0] for r in a.collect()) == sorted(r[0] for r in b.collect())


def test_trim_percentiles_inclusive(spark):
    df = _segment_days(spark, [0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 100], name="staffing")
    kept = sorted(r.staffing for r in features.trim_staffing(df).collect())
    # staffing > 0 leaves 1..10 and 100; p5 = 1.45 and p95 = 55 keep 2..10.
    assert kept == [float(v) for v in range(2, 11)]


def test_planner_rollup_blanks_on_missing_leaf(spark):
    def cell(row, col, value, sheet="1. Weekly Planner OPI"):
        return ("SPA test.xlsm", sheet, row, col, value)

    cells = [cell(3, 6, "2024-01-07 00:00:00")]
    labels = {4: ("USD", "L3"), 5: ("USD", "L4"), 6: ("USD", "L5"), 7: ("Global", "L3"), 8: ("Global", "L4")}
    for r, (loc, lvl) in labels.items():
        cells += [cell(r, 3, loc), cell(r, 4, lvl), cell(r, 5, "Volume (ACTUAL)"), cell(r, 6, "1,000")]
    cells += [cell(9, 3, "USD"), cell(9, 4, "L3"), cell(9, 5, "AHT (ACTUAL)"), cell(9, 6, "10")]
    df = spark.createDataFrame(cells, "file string, sheet string, row int, col int, value string")
    long = planner.planner_long(df)
    vol = {(r.location, r.level): r.volume for r in planner.volume_rollup(long).collect()}
    assert vol[("USD", "Combined")] == 3000.0
    assert vol[("Global", "Combined")] is None  # Global L5 is missing
    assert vol[("Combined", "L3")] == 2000.0
    assert vol[("Combined", "Combined")] is None


def test_classify_level_and_label_parts(spark):
    from staffcast.functions.parse import classify_level, parse_level_location

    df = spark.createDataFrame([("l4 - msi",), ("L5 - All Call",), ("Standard",)], "t string")
    assert [r[0] for r in df.select(classify_level("t")).collect()] == ["L4", "L5", "Other"]
    labels = spark.createDataFrame(
        [("USD OCC Assumptions (L4):",), ("Global OCC Assumptions (Combined):",), ("USD OCC",)], "t string"
    )
    level, location = parse_level_location("t")
    got = [tuple(r) for r in labels.select(level, location).collect()]
    assert got == [("L4", "USD"), (None, "Global"), (None, None)]


def test_pca_round_trip(spark):
    import numpy as np

    from staffcast.operators.models import project, reconstruct, standardise

    rng = np.random.default_rng(1)
    q, _ = np.linalg.qr(rng.normal(size=(4, 4)))
    x = [1.0, 2.0, 3.0, 4.0]
    means, scales = [0.5, 1.0, 1.5, 2.0], [1.0, 2.0, 0.5, 4.0]
    df = spark.createDataFrame([(x, q.T.tolist(), means, scales)],
                               "x array<double>, l array<array<double>>, m array<double>, s array<double>")
    z = standardise(F.col("x"), F.col("m"), F.col("s"))
    back = df.select(reconstruct(project(z, F.col("l")), F.col("l"), F.col("m"), F.col("s"))).first()[0]
    assert back == pytest.approx(x)


def test_approx_daily_active_users_within_five_percent(spark, sf):
    from staffcast.operators.usage import approx_daily_active_users
    from staffcast.sources.tables import Inputs

    events = Inputs(spark, sf).usage_events
    approx = {r.day: r.users_estimate for r in approx_daily_active_users(events).collect()}
    exact = events.groupBy(F.to_date("ts").alias("day")).agg(F.count_distinct("user").alias("n")).collect()
    assert len(approx) == len(exact)
    for r in exact:
        assert abs(approx[r.day] - r.n) <= 0.05 * r.n
