"""Sessions, visits and the streaming sessionizer against a plain-Python reference.

The events are made up for the test: one busy shared login whose activity
crosses many time chunks, exact 195-second gaps, logouts, missing tools,
re-deliveries and late arrivals.
"""

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffcast.operators import usage
from staffcast.plans import streams
from staffcast.plans import usage as plans
from staffcast.streaming import tracking

T0 = dt.datetime(2024, 3, 1, 23, 50, 0)
TOOLS = ["Analog Days", "Daily Datamart", "Planner Extract", "Scenario Models", None]
SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("user", T.StringType()),
    T.StructField("ts", T.TimestampType()), T.StructField("tool", T.StringType()),
    T.StructField("is_end", T.BooleanType()), T.StructField("received_at", T.TimestampType()),
])


def make_events(seed=5):
    rnd = random.Random(seed)
    rows, eid = [], 0
    for user, n in [("team@example.com", 900), ("a@example.com", 60), ("b@example.com", 40)]:
        t = T0
        for _ in range(n):
            t += dt.timedelta(seconds=rnd.choice([1, 30, 120, 194, 195, 196, 400, 5000]) + rnd.random() * 0.5)
            eid += 1
            end = rnd.random() < 0.05
            rows.append((eid, user, t, rnd.choice(TOOLS), end, t + dt.timedelta(seconds=rnd.choice([1, 2, 900]))))
            if rnd.random() < 0.05:  # re-delivered copy
                rows.append((eid, user, t, rows[-1][3], end, t + dt.timedelta(hours=1)))
    # Two events at one instant, ordered by event id.
    rows.append((10_001, "c@example.com", T0, "Analog Days", False, T0))
    rows.append((10_000, "c@example.com", T0, "Planner Extract", False, T0))
    return rows


def reference_sessions(rows, gap=195):
    first = {}
    for r in rows:
        if r[0] not in first or r[5] < first[r[0]][5]:
            first[r[0]] = r
    by_user = {}
    for r in first.values():
        by_user.setdefault(r[1], []).append(r)
    sessions, visits = [], []
    for user, evs in by_user.items():
        evs.sort(key=lambda e: (e[2], e[0]))
        groups, prev = [], None
        for e in evs:
            if prev is None or prev[4] or (e[2] - prev[2]).total_seconds() > gap:
                groups.append([])
            groups[-1].append(e)
            prev = e
        for no, g in enumerate(groups, start=1):
            manual = g[-1][4]
            ended = g[-1][2] if manual else g[-1][2] + dt.timedelta(seconds=gap)
            sessions.append((user, no, g[0][2], ended, int((ended - g[0][2]).total_seconds() // 1),
                             len(g), sorted({e[3] for e in g if e[3]}), "manual" if manual else "timeout"))
            filled, last = [], None
            for e in g:
                last = e[3] if e[3] is not None else last
                filled.append((e, last))
            runs = []
            for e, tool in filled:
                if not runs or runs[-1][1] != tool:
                    runs.append([e[2], tool])
            for i, (start, tool) in enumerate(runs, start=1):
                end = runs[i][0] if i < len(runs) else ended
                reason = "switch" if i < len(runs) else ("manual" if manual else "timeout")
                visits.append((user, no, i, tool, start, end, int((end - start).total_seconds() // 1), reason))
    return sessions, visits


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def made_up(spark):
    rows = make_events()
    return rows, spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("chunk", [60, 3600, 86400])
def test_sessions_and_visits(made_up, chunk):
    rows, df = made_up
    ref_sessions, ref_visits = reference_sessions(rows)
    sess = usage.sessions_from_events(usage.assign_sessions(usage.dedup_events(df), chunk_seconds=chunk))
    got = [(*r[:6], list(r[6]), r[7]) for r in _rows(sess)]
    assert got == sorted((*s[:6], s[6], s[7]) for s in ref_sessions)
    visits = usage.tool_visits(df, chunk_seconds=chunk)
    assert sorted(_rows(visits), key=str) == sorted(ref_visits, key=str)


def test_events_are_shuffled_once_by_time_and_never_sorted_whole(spark, made_up):
    _, df = made_up
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sessioned = usage.assign_sessions(usage.dedup_events(df))
        plans = [d._jdf.queryExecution().executedPlan().toString() for d in (sessioned, usage.sessions_from_events(sessioned))]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    by_time = [line for line in plans[0].splitlines() if "Exchange hashpartitioning(user" in line and "chunk" in line and "Reused" not in line]
    assert len(by_time) <= 2 and "ReusedExchange [event_id" in plans[0]  # the events, and the summary of the chunks
    assert "partial_bool_or" in plans[1] or "partial_max(is_end" in plans[1]  # sums of a fixed size need no sort


def test_exact_gap_continues(spark):
    rows = [(1, "u", T0, "Analog Days", False, T0),
            (2, "u", T0 + dt.timedelta(seconds=195), "Analog Days", False, T0),
            (3, "u", T0 + dt.timedelta(seconds=391), "Analog Days", False, T0)]
    sess = usage.sessions(spark.createDataFrame(rows, SCHEMA)).orderBy("session_no").collect()
    assert [r.events for r in sess] == [2, 1]


def _follow(spark, folder, **options):
    events = spark.readStream.schema(SCHEMA).options(**options).parquet(os.path.join(folder, "events", "*"))
    return tracking.follow_log(events, os.path.join(folder, "out"))


def _arrive(spark, folder, rows, part):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(folder, "events", f"part{part:02}"))


def _same(found, expected):
    return found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


def test_stream_equals_batch_with_stops(spark, made_up, monkeypatch):
    rows, df = made_up
    rows = sorted(rows, key=lambda r: r[5])  # stored in arrival order, as the log is
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    third = len(rows) // 3
    for part in range(4):
        _arrive(spark, folder, rows[part * third // 4 : (part + 1) * third // 4], part)
    sessions, visits = _follow(spark, folder, maxFilesPerTrigger=1)
    so_far = spark.createDataFrame(rows[:third], SCHEMA)
    assert _same(sessions, usage.sessions(so_far)) and _same(visits, usage.tool_visits(so_far))

    _arrive(spark, folder, rows[third : 2 * third], 4)
    _arrive(spark, folder, rows[2 * third :], 5)
    save = tracking.save_table

    def save_visits_only(table, path, **options):
        if path.endswith("sessions") and table.count():
            raise RuntimeError("stopped")
        return save(table, path, **options)

    with monkeypatch.context() as patch:  # a stop between the two writes of a batch
        patch.setattr(tracking, "save_table", save_visits_only)
        with pytest.raises(StreamingQueryException, match="stopped"):
            _follow(spark, folder, maxFilesPerTrigger=1)
    sessions, visits = _follow(spark, folder, maxFilesPerTrigger=1)
    assert _same(sessions, usage.sessions(df)) and _same(visits, usage.tool_visits(df))
    recorded = spark.read.parquet(os.path.join(folder, "out", "sessions"))
    assert 0 < recorded.count() < sessions.count()


def test_a_user_who_returns_after_the_watermark_goes_on_numbering(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    users = [(user, day) for day in range(0, 40, 8) for user in ("weekly", f"once{day}")]
    rows = [(i, user, T0 + dt.timedelta(days=day), "Analog Days", False, T0 + dt.timedelta(days=day)) for i, (user, day) in enumerate(users)]
    for part in range(5):
        _arrive(spark, folder, rows[2 * part : 2 * part + 2], part)
    found, _ = _follow(spark, folder, maxFilesPerTrigger=1)
    assert sorted(r.session_no for r in found.where("user = 'weekly'").collect()) == [1, 2, 3, 4, 5]
    assert _same(found, usage.sessions(spark.createDataFrame(rows, SCHEMA)))


def test_a_session_that_outlasts_the_watermark_keeps_its_visits(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    times = [T0 + dt.timedelta(seconds=190 * i) for i in range(4000)]  # almost nine days without a pause
    rows = [(i, "always", t, TOOLS[i // 100 % 4], False, t) for i, t in enumerate(times)]
    for part in range(4):
        _arrive(spark, folder, rows[part * 1000 : (part + 1) * 1000], part)
    sessions, visits = _follow(spark, folder, maxFilesPerTrigger=1)
    assert [(r.events, r.session_no) for r in sessions.collect()] == [(4000, 1)]
    assert _same(visits, usage.tool_visits(spark.createDataFrame(rows, SCHEMA)))


def test_a_long_session_is_held_as_its_visits(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    times = [T0 + dt.timedelta(seconds=190 * i) for i in range(4000)]
    rows = [(i, "always", t, TOOLS[i // 100 % 4], False, t) for i, t in enumerate(times)]
    tracking.record(spark.createDataFrame(rows, SCHEMA), 0, folder)
    held = tracking.State(spark, folder, 0).events
    assert held.where("session_no IS NOT NULL").count() < 40
    assert held.agg({"stands_for": "sum"}).first()[0] == 4000


@pytest.mark.parametrize("chunk", [60, 3600, 86400])
@pytest.mark.parametrize("single_from", [None, T0 + dt.timedelta(days=2)])
def test_spans_make_the_same_sessions_and_visits(made_up, chunk, single_from):
    _, df = made_up
    events = usage.dedup_events(df).withColumns({"stands_for": F.lit(1).cast("long"), "goes_on": F.lit(False)})
    spans = usage.event_spans(events, F.lit(single_from).cast("timestamp"), chunk_seconds=chunk)
    visits = usage.visits_from_spans(usage.number_spans(spans))
    assert _same(usage.sessions_of_visits(visits).drop("event_id"), usage.sessions(df))
    assert _same(visits.select(*usage.VISIT_COLUMNS), usage.tool_visits(df))


def test_the_stream_never_writes_out_events_behind_the_watermark(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    times = [T0 + dt.timedelta(seconds=190 * i) for i in range(4000)]
    rows = [(i, "always", t, "Analog Days", False, t) for i, t in enumerate(times)]
    recent = sum(t >= times[-1] - dt.timedelta(days=4) for t in times)
    written, store = [], tracking.stored

    def counted(df, name):
        table = store(df, name)
        written.append(table.count())
        return table

    monkeypatch.setattr(tracking, "stored", counted)
    tracking.record(spark.createDataFrame(rows, SCHEMA), 0, folder)
    assert recent <= max(written) < recent + 130  # a row for each earlier hour


def test_visits_carry_the_bounds_of_their_session(made_up):
    _, df = made_up
    sessioned = usage.assign_sessions(usage.dedup_events(df))
    bounds = usage.visits_with_sessions(sessioned).select("user", "session_no", "session_started_at", "session_ended_at").distinct()
    assert _same(bounds, usage.sessions_from_events(sessioned).select("user", "session_no", "started_at", "ended_at"))


def test_streams_over_the_sample_log(spark, sf):
    assert _same(streams.usage_tracking_stream(spark, sf), plans.tool_visits(spark, sf))
    assert _same(streams.usage_sessions_stream(spark, sf), plans.usage_sessions(spark, sf))
