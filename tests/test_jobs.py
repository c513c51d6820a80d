"""Jobs that write tables: reruns, incremental arrival and validation."""

import os
import subprocess
import sys
import tempfile

import pytest
from compare import REPO, assert_same_rows
from pyspark.sql import functions as F

from staffcast.plans import batch, jobs, models
from staffcast.plans.analogs import analog_what_if
from staffcast.plans.datamart import datamart_from
from staffcast.plans.jobs import daily_datamart_build, job_dir
from staffcast.sources.tables import Inputs, MissingColumnsError, conform, file_stamps


KEY = ["date", "language", "media", "location", "level"]


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


class _Subset(Inputs):
    """The sample tables with only some source files received so far."""

    def __init__(self, spark, root, keep):
        super().__init__(spark, root)
        self._keep = keep

    def __getattr__(self, table):
        df = super().__getattr__(table)
        col = "file" if table == "planner_cells" else "source_file"
        if table in ("call_feed", "fte_feed", "occupancy_feed", "hybrid_feed", "planner_cells"):
            return df.where(self._keep(table, F.col(col)))
        return df


def test_upsert_matches_full_build_after_each_arrival(spark, sf):
    table = os.path.join(_scratch(), "datamart")
    early = _Subset(spark, sf, lambda t, c: (c < "calls_spa_2024") if t == "call_feed" else F.lit(True))
    first = jobs.upsert_datamart(spark, early, table)
    # Means over a language may add in another order, so compare with a tolerance.
    assert_same_rows(first, datamart_from(early).toPandas(), KEY, rel=1e-12)
    full = Inputs(spark, sf)
    second = jobs.upsert_datamart(spark, full, table)
    expected = datamart_from(full).toPandas()
    assert_same_rows(second, expected, KEY, rel=1e-12)
    again = jobs.upsert_datamart(spark, full, table)  # nothing new: unchanged
    assert_same_rows(again, expected, KEY, rel=1e-12)


def test_usage_tracking_rerun_writes_nothing(spark, sf):
    out = _scratch()
    events = Inputs(spark, sf).usage_events
    first = batch.track_usage(events, out).first()
    assert first.sessions_written > 0 and first.visits_written >= first.sessions_written
    assert first.manual_sessions + first.timeout_sessions == first.sessions_written
    second = batch.track_usage(events, out).first()
    assert (second.sessions_written, second.visits_written) == (0, 0)
    assert spark.read.parquet(os.path.join(out, "sessions")).count() == first.sessions_written


def test_feed_ingest_counts(spark, sf):
    t = Inputs(spark, sf)
    raws = {name: getattr(t, name) for name in jobs.INGEST_FEEDS.values()}
    out = _scratch()
    report = {r.feed: r for r in jobs.ingest_feeds(raws, out).collect()}
    for feed, table in jobs.INGEST_FEEDS.items():
        assert report[feed].rows_read == raws[table].count()
        assert report[feed].rows_clean == report[feed].rows_read - report[feed].rows_quarantined
    assert spark.read.parquet(os.path.join(out, "clean_calls")).count() == report["calls"].rows_clean
    assert report["hybrid"].rows_quarantined == 0


def test_missing_column_is_named(spark, sf):
    raw = spark.read.parquet(os.path.join(sf, "call_feed.parquet")).drop("loaded_aht")
    with pytest.raises(MissingColumnsError, match="loaded_aht"):
        conform(raw, "call_feed")


def test_duplicate_keys_stop_the_write(spark, sf):
    dm = datamart_from(Inputs(spark, sf))
    doubled = dm.unionByName(dm.limit(1))
    with pytest.raises(jobs.DuplicateKeyError):
        jobs.write_datamart(doubled, os.path.join(_scratch(), "dm"))


def test_visits_lost_by_a_stop_are_written_by_the_next_run(spark, sf, monkeypatch):
    out = _scratch()
    events = Inputs(spark, sf).usage_events.where("user < 'd'")
    expected = batch.track_usage(events, _scratch()).first()
    batch.track_usage(events, out)
    # As after a stop between the two writes: the visits are there, the sessions are not.
    os.rename(os.path.join(out, "sessions"), os.path.join(out, "sessions_never_written"))
    again = batch.track_usage(events, out).first()
    assert (again.sessions_written, again.visits_written) == (expected.sessions_written, 0)
    assert spark.read.parquet(os.path.join(out, "visits")).count() == expected.visits_written


def _copy_of(spark, sf):
    """The feeds in a new folder whose tables can take more files."""
    root = _scratch()
    for name in ("call_feed", "fte_feed", "occupancy_feed", "hybrid_feed", "planner_cells"):
        spark.read.parquet(os.path.join(sf, f"{name}.parquet")).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def _revised(spark, root):
    """A later export that sends one day's calls again with another number."""
    lines = spark.read.parquet(os.path.join(root, "call_feed.parquet"))
    day = daily_datamart_build(spark, root).orderBy("date").first()
    later = lines.where((F.upper(F.trim("language")) == day.language) & (F.col("usd") == day.location) & (F.col("req_media") == day.media) & (F.col("level") == day.level)).limit(1)
    later = later.withColumns({"start_date": F.lit(str(day.date)), "calls": F.lit("4321"), "source_file": F.lit("calls_rev9.csv"), "exported_at": F.lit("2030-01-01").cast(lines.schema["exported_at"].dataType)})
    return day, later


RUN = """
import sys
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.checkpoint.dir", sys.argv[1]).config("spark.sql.session.timeZone", "UTC").getOrCreate()
from staffcast.plans import jobs, models
from staffcast.sources.tables import Inputs, file_stamps
root = sys.argv[2]
table, folder = jobs.job_dir(spark, root, "datamart_live"), jobs.job_dir(spark, root, "forecast")
if sys.argv[3] == "first":
    models.store_forecast_inputs(spark, root, folder)
before = file_stamps(spark, table)
rows = jobs.datamart_incremental_upsert(spark, root).count()
forecast = models.forecast_from_store(spark, folder, Inputs(spark, root).period_requests).count()
print("RESULT", rows, forecast, len(before), before == file_stamps(spark, table))
"""


def test_a_second_application_finds_what_the_first_has_stored(sf):
    shared, found = _scratch(), []
    for turn in ("first", "second"):
        env = os.environ | {"PYTHONPATH": os.pathsep.join([REPO, os.environ.get("PYTHONPATH", "")])}
        run = subprocess.run([sys.executable, "-c", RUN, shared, sf, turn], env=env, capture_output=True, text=True, timeout=600)
        found.append(next((line.split("RESULT ")[1].split() for line in run.stdout.splitlines() if "RESULT" in line), run.stderr[-2000:]))
    (rows, forecast, none, _), (again, forecast_again, files, unchanged) = found
    assert int(rows) == int(again) > 0 and int(forecast) == int(forecast_again) > 0
    assert int(none) == 0 < int(files) and unchanged == "True"


def test_fitted_models_and_answers_are_stored(spark, sf):
    models.service_level_model(spark, sf)
    stored = spark.read.parquet(job_dir(spark, sf, "models", "service_level"))
    assert stored.columns[4:] == ["features", "coefficients", "intercept", "n"] and stored.count() > 0
    for runs in (1, 2):
        fitted = models.demand_requirement_model(spark, sf).count()
        log = spark.read.parquet(job_dir(spark, sf, "accuracy_log"))
        assert log.groupBy("run_ts").count().orderBy("run_ts").collect()[-1]["count"] == fitted and log.select("run_ts").distinct().count() >= runs
    answers = analog_what_if(spark, sf)
    assert spark.read.parquet(job_dir(spark, sf, "analog_answers")).exceptAll(answers).count() == 0
