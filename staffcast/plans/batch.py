"""Batch runs that fit, persist and score every model, and record app usage.

``whatif_batch_run`` answers every model-based what-if for all segments and
requests in one job; ``usage_tracking_job`` appends new sessions and visits to
their tables and skips what an earlier run already wrote.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.operators import usage as usage_ops
from staffcast.operators import whatif as W
from staffcast.operators.windows import SEGMENT_KEYS
from staffcast.plans.datamart import daily_datamart
from staffcast.plans.jobs import job_dir
from staffcast.plans.models import feature_rows
from staffcast.session import stored
from staffcast.sources.store import append_accuracy_log, load_models, read_table_if_exists, save_models, save_table
from staffcast.sources.tables import Inputs


def run_whatifs(spark: SparkSession, root: str, out: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Fit and persist every model, append the accuracy log, and write every what-if.

    Scoring reads the persisted model tables back, so a scoring job can run
    against models fitted in an earlier run.
    """
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    t = Inputs(spark, root)
    dm = daily_datamart(spark, root)
    rows = feature_rows(spark, root)
    models_dir = os.path.join(out, "models")
    written: list[tuple[str, str, str]] = []

    def keep(name: str, kind: str, df: DataFrame, saver=save_table) -> DataFrame:
        path = os.path.join(models_dir if kind == "model" else os.path.join(out, "results"), name)
        stored = saver(df, path)
        written.append((name, kind, path))
        return stored

    keep("service_level_model", "model", W.service_level_model(dm), save_models)
    keep("requirement_model", "model", W.requirement_model(dm), save_models)
    demand = keep("demand_requirement_model", "model", W.demand_requirement_model(dm), save_models)
    keep("kpi_models", "model", W.kpi_models(dm), save_models)
    pca = keep("segment_pca", "model", W.segment_pca(rows), save_models)
    projection = W.pca_projection(rows, pca)
    pcr = keep("staffing_pcr_model", "model", W.staffing_pcr(projection, pca), save_models)

    log = demand.select(*SEGMENT_KEYS, "r2_train", "r2_test", "mse_train", "mse_test")
    append_accuracy_log(log, os.path.join(out, "accuracy_log"), run_ts)
    written.append(("accuracy_log", "log", os.path.join(out, "accuracy_log")))

    service = load_models(spark, os.path.join(models_dir, "service_level_model"))
    requirement = load_models(spark, os.path.join(models_dir, "requirement_model"))
    keep("service_level_what_if", "result", W.service_level_what_if(service, t.point_requests))
    keep("requirement_what_if", "result", W.requirement_what_if(dm, requirement, t.point_requests))
    keep("requirement_model_scoring", "result", W.requirement_scoring(dm, requirement))
    keep("period_forecast", "result", W.period_forecast(dm, demand, t.period_requests))
    keep("calls_per_fte_sweep", "result", W.calls_per_fte_sweep(dm))
    keep("kpi_impact_what_if", "result", W.kpi_impact(dm, requirement))
    keep("week_profile", "result", W.week_profile(rows, t.shock_requests))
    keep("feature_shock_what_if", "result", W.feature_shock(rows, pca, pcr, t.shock_requests))
    keep("adjusted_loadings", "result", W.adjusted_loadings(pca, t.shock_requests))

    counts = [(name, kind, path, spark.read.parquet(path).count()) for name, kind, path in written]
    return spark.createDataFrame(counts, "table string, kind string, path string, rows bigint").withColumn(
        "run_ts", F.lit(run_ts).cast("timestamp")
    )


def whatif_batch_run(spark: SparkSession, root: str) -> DataFrame:
    """Every model-based what-if for all segments and requests, written as tables."""
    return run_whatifs(spark, root, job_dir(spark, root, "whatif"))


def track_usage(events: DataFrame, out: str) -> DataFrame:
    """Append new sessions and their visits; report what was read and written.

    A session already in the sessions table (same user and start time) is not
    written again, and neither are its visits, so rerunning over the same log
    writes nothing. Visits are written first: a run that stops before its
    sessions are written is made up for by the next.
    """
    spark = events.sparkSession
    sessions_path = os.path.join(out, "sessions")
    visits_path = os.path.join(out, "visits")
    sessioned = stored(usage_ops.assign_sessions(usage_ops.dedup_events(events).drop("received_at")), "sessioned_events")
    sess = usage_ops.sessions_from_events(sessioned)
    new_visits = usage_ops.visits_with_sessions(sessioned).select("user", "session_started_at", "tool", "seconds", "ended_at", "end_reason")
    existing = read_table_if_exists(spark, sessions_path)
    fresh = sess
    if existing is not None:
        known = existing.select("user", "started_at")
        fresh = sess.join(known, ["user", "started_at"], "left_anti")
        new_visits = new_visits.join(known.withColumnRenamed("started_at", "session_started_at"), ["user", "session_started_at"], "left_anti")
    fresh = stored(fresh, "fresh_sessions")
    written = read_table_if_exists(spark, visits_path)
    if written is not None:
        new_visits = new_visits.join(written.select("user", "session_started_at"), ["user", "session_started_at"], "left_anti")
    new_visits = stored(new_visits, "fresh_visits")
    new_visits.write.mode("append").parquet(visits_path)
    fresh.select("user", "started_at", "seconds", "ended_at", "tools_used", "end_reason").write.mode(
        "append"
    ).parquet(sessions_path)
    read = events.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("event_id").alias("ids")).first()
    wrote = fresh.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("end_reason") == "manual").alias("manual"),
        F.count_if(F.col("end_reason") == "timeout").alias("timeout"),
    ).first()
    report = [(read["n"], read["n"] - read["ids"], wrote["n"], new_visits.count(), wrote["manual"], wrote["timeout"])]
    return spark.createDataFrame(
        report,
        "events_read bigint, duplicates_dropped bigint, sessions_written bigint, visits_written bigint, "
        "manual_sessions bigint, timeout_sessions bigint",
    )


def usage_tracking_job(spark: SparkSession, root: str) -> DataFrame:
    """A first run of the usage tracking job into new, empty tables."""
    out = job_dir(spark, root, "usage_tracking", uuid.uuid4().hex)
    return track_usage(Inputs(spark, root).usage_events, out)
