"""Following the usage log as a stream: each finished session is recorded once, together with its tool visits.

Every batch of the stream is sessionized by the same rules as a whole log, together with the events that earlier batches held
back: those that an event still to come might join. Events behind the watermark are summed up to spans as soon as they are in
order, and sessions and visits both come from these. A session is given out when the watermark proves that it is over.
Events of an open session that the watermark has passed are final. Only those that begin a visit are held on, and the last one,
so a session that lasts for days costs no more than the list of its visits.

Sessions and visits go to two tables, partitioned by the number of the batch. What is held back goes to one of two folders in
turn, so the one that a batch starts from stays as it was. A batch that is repeated after a stop therefore starts from the same
events and replaces what it wrote before: neither table loses or repeats a row, wherever the stop came.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffcast.operators import usage
from staffcast.operators.usage import EVENT_ORDER, GAP_SECONDS
from staffcast.session import stored
from staffcast.sources.store import read_table_if_exists, save_table

WATERMARK = "4 days"

EVENT_COLUMNS = ["event_id", "user", "ts", "tool", "is_end", "received_at"]
#: ``stands_for``: how many events a row counts for. ``session_no``: set for final events of an open session.
HELD_SCHEMA = "event_id long, user string, ts timestamp, tool string, is_end boolean, stands_for long, session_no long"
CLOSED_SCHEMA = "user string, closed long"
PROGRESS_SCHEMA = "batch long, watermark long"
SESSION_SCHEMA = "user string, session_no long, started_at timestamp, ended_at timestamp, seconds long, events long, tools_used array<string>, end_reason string"
VISIT_SCHEMA = "user string, session_no long, visit_no long, tool string, started_at timestamp, ended_at timestamp, seconds long, end_reason string"


class State:
    """What the stream holds after a batch: events of open sessions, each user's closed sessions, and the watermark in microseconds."""

    def __init__(self, spark: SparkSession, out: str, batch: int):
        folder = os.path.join(out, "state", str(batch % 2))
        progress = read_table_if_exists(spark, os.path.join(folder, "progress"), PROGRESS_SCHEMA) if batch >= 0 else None
        if progress is None:
            self.batch, self.watermark = -1, None
            self.events, self.closed = spark.createDataFrame([], HELD_SCHEMA), spark.createDataFrame([], CLOSED_SCHEMA)
        else:
            self.batch, self.watermark = progress.first()
            self.events = spark.read.schema(HELD_SCHEMA).parquet(os.path.join(folder, "events"))
            self.closed = spark.read.schema(CLOSED_SCHEMA).parquet(os.path.join(folder, "closed"))

    def tracked(self, gap_seconds: int, new: DataFrame | None = None, passed: Column | None = None) -> tuple[DataFrame, DataFrame]:
        """The held events and the new ones, those before ``passed`` summed up to spans, and the visits that they make."""
        waiting = self.events.where("session_no IS NULL").drop("session_no")
        if new is not None:
            on_time = new if self.watermark is None else new.where(F.unix_micros("ts") >= self.watermark)
            on_time = on_time.withColumn("stands_for", F.lit(1).cast("long"))
            # Held events have no time of arrival, which puts them before those that arrive now.
            waiting = usage.dedup_events(waiting.unionByName(on_time, allowMissingColumns=True)).drop("received_at")
        # Final events come first in their user's open session. What lay between them and the last one is no longer there.
        final = self.events.where("session_no IS NOT NULL").drop("session_no").withColumn("goes_on", F.lit(True))
        events = waiting.withColumn("goes_on", F.col("stands_for") == 0).unionByName(final)
        spans = stored(usage.event_spans(events, F.lit(None).cast("timestamp") if passed is None else passed, gap_seconds), "tracking")
        return spans, stored(usage.visits_from_spans(usage.number_spans(spans, gap_seconds, self.closed), gap_seconds), "tracking")


def _condensed(final: DataFrame) -> DataFrame:
    """Final events of open sessions, without those that change nothing: the first of each day counts for them."""
    day = Window.partitionBy("user", "session_no", F.floor(F.unix_seconds("ts") / 86400))
    in_order = day.orderBy(*EVENT_ORDER)
    known = F.last("tool", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    rows = final.drop("until").withColumns({"first": F.row_number().over(in_order) == 1, "known": known, "all": F.sum("stands_for").over(day)})
    rows = rows.where("first OR (tool IS NOT NULL AND NOT tool <=> known)")
    turns = rows.withColumn("stands_for", F.when(F.col("first"), F.col("all")).otherwise(0)).drop("first", "known", "all")
    # The last one is what a later event follows or not; it is already counted.
    tool = F.max(F.when(F.col("tool").isNotNull(), F.struct(*EVENT_ORDER, "tool")))["tool"]
    last = final.groupBy("user", "session_no").agg(F.max(F.struct(F.col("until").alias("ts"), "event_id")).alias("e"), tool.alias("tool"), F.bool_or("is_end").alias("is_end"))
    last = last.select("user", "e.*", "tool", "is_end", F.lit(0).cast("long").alias("stands_for"))
    return turns.unionByName(last, allowMissingColumns=True)


def _hold(before: State, batch: int, watermark: int, spans: DataFrame, sessions: DataFrame, out: str) -> None:
    """Write the events of sessions that are not over, and how many sessions each user has closed."""
    spark, passed = spans.sparkSession, F.timestamp_micros(F.lit(watermark))
    spans = spans.select("event_id", "user", "ts", "until", "tool", "is_end", "stands_for")
    waiting = spans.where(F.col("ts") >= passed).drop("until").withColumn("session_no", F.lit(None).cast("long"))
    # Of a user's sessions that are not over, at most one began before the watermark.
    begun = sessions.where((F.col("ended_at") >= passed) & (F.col("started_at") < passed))
    since = begun.agg(F.unix_micros(F.min("started_at"))).first()[0]
    begun = begun.select("user", "session_no", F.struct(F.col("started_at").alias("ts"), "event_id").alias("first"))
    final = spans.where((F.col("ts") < passed) & (F.unix_micros("ts") >= since)).join(begun, "user")
    final = final.where(F.struct(*EVENT_ORDER) >= F.col("first")).drop("first")
    closed = sessions.where(F.col("ended_at") < passed).groupBy("user").agg(F.max("session_no").alias("closed"))
    folder = os.path.join(out, "state", str(batch % 2))
    save_table(waiting.unionByName(_condensed(final)), os.path.join(folder, "events"))
    save_table(before.closed.unionByName(closed).groupBy("user").agg(F.max("closed").alias("closed")), os.path.join(folder, "closed"))
    save_table(spark.createDataFrame([(batch, watermark)], PROGRESS_SCHEMA), os.path.join(folder, "progress"))


def record(new: DataFrame, batch: int, out: str, gap_seconds: int = GAP_SECONDS, watermark: str = WATERMARK) -> None:
    """Take in one batch of events: write the sessions that are over and their visits, and hold back the rest."""
    spark = new.sparkSession
    # A stream's own session plans without adaptive execution, for the sake of state that this stream does not keep there.
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    before = State(spark, out, batch - 1)
    if before.batch < batch - 1 and read_table_if_exists(spark, os.path.join(out, "sessions"), SESSION_SCHEMA) is not None:
        raise RuntimeError(f"{out}: nothing is held from batch {batch - 1}, so its open sessions are unknown")
    reached = new.where("user IS NOT NULL").agg(F.unix_micros(F.max("ts") - F.expr(f"INTERVAL {watermark}"))).first()[0]
    reached = max((mark for mark in (reached, before.watermark) if mark is not None), default=None)
    if reached is None:
        return
    passed = F.timestamp_micros(F.lit(reached))
    spans, tracked = before.tracked(gap_seconds, new.select(*EVENT_COLUMNS), passed)
    sessions = usage.sessions_of_visits(tracked)
    visits = tracked.where(F.col("session_ended_at") < passed).select(*usage.VISIT_COLUMNS)
    for table, rows in (("visits", visits), ("sessions", sessions.where(F.col("ended_at") < passed).drop("event_id"))):
        save_table(rows.withColumn("batch", F.lit(batch)), os.path.join(out, table), partition_by=["batch"], dynamic=True)
    _hold(before, batch, reached, spans, sessions, out)


def follow_log(events: DataFrame, out: str, gap_seconds: int = GAP_SECONDS, watermark: str = WATERMARK, **trigger) -> tuple[DataFrame, DataFrame]:
    """Follow a streaming usage log and return all sessions and all tool visits.

    By default the stream stops once it has read everything there is; ``trigger`` passes other settings of Spark's trigger.
    Finished sessions lie in the tables ``sessions`` and ``visits`` under ``out``, beside the checkpoint from which a further
    run goes on. Sessions that are open when the stream stops are added to what is returned as if their last event ended
    them; a further run may still extend them.
    """
    spark = events.sparkSession
    writer = events.writeStream.foreachBatch(lambda new, batch: record(new, batch, out, gap_seconds, watermark))
    writer.option("checkpointLocation", os.path.join(out, "checkpoint")).trigger(**(trigger or {"availableNow": True})).start().awaitTermination()
    held = max((State(spark, out, slot) for slot in (0, 1)), key=lambda state: state.batch)
    _, left = held.tracked(gap_seconds)
    found = []
    for table, schema, rows in (
        ("sessions", SESSION_SCHEMA, usage.sessions_of_visits(left).drop("event_id")),
        ("visits", VISIT_SCHEMA, left.select(*usage.VISIT_COLUMNS)),
    ):
        recorded = read_table_if_exists(spark, os.path.join(out, table), schema)
        found.append(rows if recorded is None else recorded.drop("batch").union(rows))
    return found[0], found[1]
