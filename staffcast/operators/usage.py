"""Usage analytics: de-duplicated events, sessions, tool visits and reports.

A session ends after more than ``GAP_SECONDS`` idle seconds or at an explicit
logout. Sessionizing is an ordered scan per user, and a single shared login can
hold a large share of all events, so the scan is done in two levels: events are
ordered within (user, time chunk) partitions, and only one summary row per chunk
is ordered per user to carry state from chunk to chunk. No task ever sorts all
of one user's events, and the per-user work is bounded by the number of chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffcast.functions.parse import utc_date

GAP_SECONDS = 195
WARN_SECONDS = 180
CHUNK_SECONDS = 3600
LATE_SECONDS = 600

EVENT_ORDER = ["ts", "event_id"]


def dedup_events(events: DataFrame) -> DataFrame:
    """One row per event_id: its first arrival (smallest ``received_at``).

    Few events arrive twice, so combining them before the shuffle would sort the
    whole log for little. Events are dealt by id first and sorted once, in parts
    that fit in memory.
    """
    content = [c for c in events.columns if c not in ("event_id", "received_at")]
    first = F.min(F.struct("received_at", *content)).alias("e")
    return events.repartition("event_id").groupBy("event_id").agg(first).select("event_id", *(f"e.{c}" for c in content), "e.received_at")


def _epoch(ts: Column) -> Column:
    return F.unix_micros(ts)


def _chunked(events: DataFrame, chunk_seconds: int) -> DataFrame:
    return events.withColumn("chunk", F.floor(F.unix_seconds("ts") / F.lit(chunk_seconds)).cast("long"))


def _gap_exceeded(later: Column, earlier: Column, gap_seconds: int) -> Column:
    return (_epoch(later) - _epoch(earlier)) > F.lit(gap_seconds * 1_000_000)


def assign_sessions(events: DataFrame, gap_seconds: int = GAP_SECONDS,
                    chunk_seconds: int = CHUNK_SECONDS, closed: DataFrame | None = None) -> DataFrame:
    """Attach ``session_no`` (1, 2, ... per user in time order) to de-duplicated events.

    Numbers go on from those in ``closed`` (``user``, ``closed``: sessions that the user had before), if it is given.

    A session starts at a user's first event, after more than ``gap_seconds``
    of idleness (exactly ``gap_seconds`` continues it) and after a logout.
    """
    # The summary of the chunks and the join with it must ask the same of the events, or these are shuffled twice.
    ev = _chunked(events, chunk_seconds).where("user IS NOT NULL AND chunk IS NOT NULL")
    in_chunk = Window.partitionBy("user", "chunk").orderBy(*EVENT_ORDER)
    ev = ev.withColumns({"_prev_ts": F.lag("ts").over(in_chunk), "_prev_end": F.lag("is_end").over(in_chunk)})
    breaks = F.coalesce(F.col("_prev_end") | _gap_exceeded(F.col("ts"), F.col("_prev_ts"), gap_seconds), F.lit(False))
    running = F.sum(breaks.cast("long")).over(in_chunk.rowsBetween(Window.unboundedPreceding, 0))
    ev = ev.withColumn("_inner", running).drop("_prev_ts", "_prev_end")

    others = [c for c in events.columns if c not in ("user", *EVENT_ORDER, "is_end")]
    chunks = ev.groupBy("user", "chunk").agg(
        F.min(F.struct(*EVENT_ORDER)).alias("_first"),
        F.max(F.struct(*EVENT_ORDER, "is_end", *others)).alias("_last"),
        F.max("_inner").alias("_inner_breaks"),
    )
    chunks = _first_numbers(chunks, gap_seconds, closed)
    return ev.join(chunks, ["user", "chunk"]).withColumn("session_no", F.col("_begins_in") + F.col("_inner")).drop("_begins_in", "_inner")


def _first_numbers(chunks: DataFrame, gap_seconds: int, closed: DataFrame | None, goes_on: Column | None = None) -> DataFrame:
    """The number of the session in which each chunk of a user begins (``_begins_in``).

    ``goes_on`` marks chunks whose first event belongs to the session before it, however long ago that was.
    """
    per_user = Window.partitionBy("user").orderBy("chunk")
    chunks = chunks.withColumn("_prev_last", F.lag("_last").over(per_user))
    parted = F.col("_prev_last.is_end") | _gap_exceeded(F.col("_first.ts"), F.col("_prev_last.ts"), gap_seconds)
    first_break = F.col("_prev_last").isNull() | (parted if goes_on is None else parted & ~goes_on)
    chunks = chunks.withColumn("_first_break", F.coalesce(first_break, F.lit(False)).cast("long"))
    earlier = F.sum(F.col("_inner_breaks") + F.col("_first_break")).over(per_user.rowsBetween(Window.unboundedPreceding, -1))
    chunks = chunks.select("user", "chunk", (F.coalesce(earlier, F.lit(0)) + F.col("_first_break")).alias("_begins_in"))
    if closed is not None:
        chunks = chunks.join(closed, "user", "left").select("user", "chunk", (F.col("_begins_in") + F.coalesce("closed", F.lit(0))).alias("_begins_in"))
    return chunks


def event_spans(events: DataFrame, single_from: Column, gap_seconds: int = GAP_SECONDS, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """De-duplicated events, summed up to one row for each run of events with the same tool in a session and time chunk.

    Sessions and visits follow from these rows as from the events, which are shuffled and sorted once for both. A span has
    the ``event_id``, ``ts`` and ``tool`` of its first event, and the time of its last one in ``until``. ``stands_for``
    counts its events. Those from ``single_from`` on stay single. ``goes_on`` marks events that belong to the session of
    the one before, however long ago that was.
    """
    ev = _chunked(events, chunk_seconds).where("user IS NOT NULL AND chunk IS NOT NULL")
    # Names often begin alike, which makes sorting by them slow; the hash before them tells most rows apart.
    ev = ev.withColumn("hash", F.xxhash64("user", "chunk"))
    here = Window.partitionBy("hash", "user", "chunk").orderBy(*EVENT_ORDER)
    ev = ev.withColumns({f"_prev_{c}": F.lag(c).over(here) for c in ("ts", "is_end", "tool")})
    parted = F.col("_prev_is_end") | _gap_exceeded(F.col("ts"), F.col("_prev_ts"), gap_seconds)
    ev = ev.withColumn("_breaks", F.coalesce(parted & ~F.col("goes_on"), F.lit(False)))
    begins = F.col("_prev_ts").isNull() | F.col("_breaks") | ~F.col("tool").eqNullSafe(F.col("_prev_tool")) | (F.col("ts") >= single_from)
    ev = ev.withColumn("_begins", F.coalesce(begins, F.lit(False)))
    so_far = here.rowsBetween(Window.unboundedPreceding, 0)
    ev = ev.withColumns({"inner": F.sum(F.col("_breaks").cast("long")).over(so_far), "span": F.sum(F.col("_begins").cast("long")).over(so_far)})
    # Values of a fixed size only, so that they are summed up without another sort.
    return ev.groupBy("hash", "user", "chunk", "inner", "span", "tool").agg(
        F.max(F.when(F.col("_begins"), F.col("event_id"))).alias("event_id"), F.min("ts").alias("ts"), F.max("ts").alias("until"),
        F.bool_or("is_end").alias("is_end"), F.sum("stands_for").alias("stands_for"), F.bool_or(F.col("_begins") & F.col("goes_on")).alias("goes_on"),
    )


def number_spans(spans: DataFrame, gap_seconds: int = GAP_SECONDS, closed: DataFrame | None = None) -> DataFrame:
    """Attach ``session_no`` to the rows of ``event_spans``; ``closed`` is that of ``assign_sessions``."""
    chunks = spans.groupBy("user", "chunk").agg(
        F.min("ts").alias("first"), F.max("until").alias("last"), F.max("inner").alias("_inner_breaks"),
        F.max_by("is_end", "span").alias("is_end"), F.min_by("goes_on", "span").alias("goes_on"),
    )
    chunks = chunks.withColumns({"_first": F.struct(F.col("first").alias("ts")), "_last": F.struct(F.col("last").alias("ts"), "is_end")})
    chunks = _first_numbers(chunks, gap_seconds, closed, F.col("goes_on"))
    chunks = chunks.withColumn("hash", F.xxhash64("user", "chunk"))
    numbered = spans.join(chunks, ["hash", "user", "chunk"]).withColumn("session_no", F.col("_begins_in") + F.col("inner"))
    return numbered.select("event_id", "user", "ts", "until", "tool", "is_end", "stands_for", "session_no")


def visits_from_spans(numbered: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Tool visits from the rows of ``number_spans``, each with all that is to know of its session.

    One shuffle brings a session's spans together, so the first visit of each session stands for a row of
    ``sessions_from_events`` too (``sessions_of_visits``).
    """
    session = Window.partitionBy("hash", "user", "session_no")
    in_order = session.orderBy(*EVENT_ORDER)
    before = F.last("tool", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    spans = numbered.withColumn("hash", F.xxhash64("user", "session_no")).withColumns({"place": F.row_number().over(in_order), "before": before})
    spans = spans.withColumns(
        {
            "opened": F.min("ts").over(session), "last": F.max("until").over(session), "manual": F.bool_or("is_end").over(session),
            "events": F.sum("stands_for").over(session), "tools_used": F.array_sort(F.collect_set("tool").over(session)),
        }
    )
    visits = spans.where("place = 1 OR (tool IS NOT NULL AND NOT tool <=> before)")
    visits = visits.withColumns({"visit_no": F.row_number().over(in_order).cast("long"), "next": F.lead("ts").over(in_order)})
    session_end = F.when(F.col("manual"), F.col("last")).otherwise(F.col("last") + F.make_interval(secs=F.lit(gap_seconds)))
    session_reason = F.when(F.col("manual"), F.lit("manual")).otherwise(F.lit("timeout"))
    visits = visits.select(
        "user", "session_no", "visit_no", "tool", "event_id", F.col("ts").alias("started_at"), F.coalesce("next", session_end).alias("ended_at"),
        F.when(F.col("next").isNotNull(), F.lit("switch")).otherwise(session_reason).alias("end_reason"),
        F.col("opened").alias("session_started_at"), session_end.alias("session_ended_at"), session_reason.alias("session_end_reason"), "events", "tools_used",
    )
    return visits.withColumn("seconds", _whole_seconds("started_at", "ended_at"))


def sessions_of_visits(visits: DataFrame) -> DataFrame:
    """The sessions that the rows of ``visits_from_spans`` belong to, each with the ``event_id`` of its first event."""
    return visits.where("visit_no = 1").select(
        "user", "session_no", F.col("session_started_at").alias("started_at"), F.col("session_ended_at").alias("ended_at"),
        _whole_seconds("session_started_at", "session_ended_at").alias("seconds"), "events", "tools_used",
        F.col("session_end_reason").alias("end_reason"), "event_id",
    )


def _whole_seconds(start: str, end: str) -> Column:
    return F.floor((_epoch(F.col(end)) - _epoch(F.col(start))) / F.lit(1_000_000)).cast("long")


def sessions_from_events(sessioned: DataFrame, gap_seconds: int = GAP_SECONDS, events: Column | None = None) -> DataFrame:
    """One row per (user, session_no) with times, event count, tools and end reason.

    Events are first summed up by tool, with sums of a fixed size that combine
    before the shuffle, so a long session is never gathered whole and no task
    sorts events. A logout can only be a session's last event. ``events`` is the
    aggregate that counts them, for rows that stand for several.
    """
    by_tool = sessioned.groupBy("user", "session_no", "tool").agg(
        F.min("ts").alias("started_at"), F.max("ts").alias("last"), F.bool_or("is_end").alias("manual"), (F.count(F.lit(1)) if events is None else events).alias("events")
    )
    agg = by_tool.groupBy("user", "session_no").agg(
        F.min("started_at").alias("started_at"), F.max("last").alias("last"), F.bool_or("manual").alias("manual"),
        F.sum("events").alias("events"), F.array_sort(F.collect_set("tool")).alias("tools_used"),
    )
    ended = F.when(F.col("manual"), F.col("last")).otherwise(F.col("last") + F.make_interval(secs=F.lit(gap_seconds)))
    seconds = F.floor((_epoch(F.col("ended_at")) - _epoch(F.col("started_at"))) / F.lit(1_000_000)).cast("long")
    reason = F.when(F.col("manual"), F.lit("manual")).otherwise(F.lit("timeout"))
    return agg.withColumn("ended_at", ended).select(
        "user", "session_no", "started_at", "ended_at", seconds.alias("seconds"), "events", "tools_used", reason.alias("end_reason")
    )


def sessions(events: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Sessions of the raw usage log (re-deliveries dropped first)."""
    return sessions_from_events(assign_sessions(dedup_events(events), gap_seconds), gap_seconds)


def tool_visits(events: DataFrame, gap_seconds: int = GAP_SECONDS, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """One row per unbroken stay in a tool within a session, from the raw usage log."""
    sessioned = assign_sessions(dedup_events(events), gap_seconds, chunk_seconds)
    return visits_from_sessioned(sessioned, gap_seconds, chunk_seconds)


VISIT_COLUMNS = ["user", "session_no", "visit_no", "tool", "started_at", "ended_at", "seconds", "end_reason"]


def visits_from_sessioned(sessioned: DataFrame, gap_seconds: int = GAP_SECONDS,
                          chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Tool visits from events that already carry ``session_no``."""
    return visits_with_sessions(sessioned, gap_seconds, chunk_seconds).select(*VISIT_COLUMNS)


def visits_with_sessions(sessioned: DataFrame, gap_seconds: int = GAP_SECONDS,
                         chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Tool visits, each with the start and the end of its session.

    An event without a tool inherits the last tool seen in its session. Visits
    are runs of equal (inherited) tools. As in sessionizing, events are ordered
    within (user, time chunk) only. Each chunk of a session becomes one row with
    the events at which its tool changes; what these rows need from other chunks
    (the tool carried in, the visits counted so far, when the next one starts)
    comes from ordering the rows of a session. Events are shuffled once, and
    nothing is joined back to them.
    """
    ev = _chunked(sessioned.select("event_id", "user", "ts", "tool", "is_end", "session_no"), chunk_seconds)
    here = Window.partitionBy("user", "session_no", "chunk").orderBy(*EVENT_ORDER)
    ev = ev.withColumn("known", F.last("tool", ignorenulls=True).over(here.rowsBetween(Window.unboundedPreceding, 0)))
    turns = (F.row_number().over(here) == 1) | ~F.lag("known").over(here).eqNullSafe(F.col("known"))
    parts = ev.withColumn("turns", turns).groupBy("user", "session_no", "chunk").agg(
        F.max(F.struct(*EVENT_ORDER, "is_end")).alias("last"),
        F.sort_array(F.collect_list(F.when(F.col("turns"), F.struct(*EVENT_ORDER, "known")))).alias("turns"),
    )

    session = Window.partitionBy("user", "session_no")
    earlier = session.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    later = session.orderBy(F.desc("chunk")).rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumns(
        {
            "begins": F.row_number().over(session.orderBy("chunk")) == 1,
            "carried": F.last(F.element_at("turns", -1)["known"], ignorenulls=True).over(earlier),
        }
    )
    # At the start of a later chunk, no tool or the one carried in goes on with the visit before.
    goes_on = "(i = 0 AND (t.known IS NULL OR t.known <=> carried)) OR (i = 1 AND turns[0].known IS NULL AND t.known <=> carried)"
    parts = parts.withColumn("starts", F.expr(f"filter(turns, (t, i) -> begins OR NOT ({goes_on}))"))
    parts = parts.withColumns(
        {
            "before": F.coalesce(F.sum(F.size("starts")).over(earlier), F.lit(0)),
            "next": F.last(F.get("starts", F.lit(0))["ts"], ignorenulls=True).over(later),
            "last": F.max("last").over(session),
            "opened": F.min(F.get("turns", F.lit(0))["ts"]).over(session),
        }
    )
    visits = parts.select("user", "session_no", "before", "next", "last", "opened", "starts", F.posexplode("starts").alias("i", "start"))
    next_start = F.coalesce(F.get("starts", F.col("i") + 1)["ts"], "next")
    manual = F.col("last.is_end")
    session_end = F.when(manual, F.col("last.ts")).otherwise(F.col("last.ts") + F.make_interval(secs=F.lit(gap_seconds)))
    session_reason = F.when(manual, F.lit("manual")).otherwise(F.lit("timeout"))
    visits = visits.select(
        "user", "session_no", (F.col("before") + F.col("i") + 1).cast("long").alias("visit_no"), F.col("start.known").alias("tool"),
        F.col("start.ts").alias("started_at"), F.coalesce(next_start, session_end).alias("ended_at"),
        F.when(next_start.isNotNull(), F.lit("switch")).otherwise(session_reason).alias("end_reason"),
        F.col("opened").alias("session_started_at"), session_end.alias("session_ended_at"),
    )
    seconds = F.floor((_epoch(F.col("ended_at")) - _epoch(F.col("started_at"))) / F.lit(1_000_000)).cast("long")
    return visits.withColumn("seconds", seconds)


def idle_status(events: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Each user's state at ``as_of`` (default: the latest event time) from their last event."""
    dedup = dedup_events(events)
    if as_of is None:
        as_of = F.lit(dedup.agg(F.max("ts")).first()[0])
    last = dedup.where(F.col("ts") <= as_of).groupBy("user").agg(
        F.max(F.struct(*EVENT_ORDER, "is_end")).alias("_last")
    )
    idle = F.floor((_epoch(as_of) - _epoch(F.col("_last.ts"))) / F.lit(1_000_000)).cast("long")
    status = (
        F.when(F.col("_last.is_end"), F.lit("ended"))
        .when(F.col("idle_seconds") <= WARN_SECONDS, F.lit("active"))
        .when(F.col("idle_seconds") <= GAP_SECONDS, F.lit("warned"))
        .otherwise(F.lit("expired"))
    )
    return (
        last.select("user", F.col("_last.ts").alias("last_ts"), idle.alias("idle_seconds"), "_last")
        .withColumn("status", status)
        .select("user", "last_ts", "idle_seconds", "status")
    )


def daily_tool_usage(visits: DataFrame) -> DataFrame:
    """Visits, distinct users, time and sessions per UTC day and tool."""
    return (
        visits.where(F.col("tool").isNotNull())
        .withColumn("day", utc_date("started_at"))
        .groupBy("day", "tool")
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.count_distinct("user").alias("users"),
            F.sum("seconds").cast("long").alias("seconds"),
            F.count_distinct("user", "session_no").alias("sessions"),
        )
    )


def user_usage_summary(sess: DataFrame) -> DataFrame:
    """Per user: sessions, time, logouts, first and last activity and tools ever used."""
    totals = sess.groupBy("user").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("seconds").cast("long").alias("total_seconds"),
        F.count_if(F.col("end_reason") == "manual").alias("manual_ends"),
        F.min("started_at").alias("first_seen"),
        F.max("ended_at").alias("last_seen"),
    )
    tools = (
        sess.select("user", F.explode("tools_used").alias("tool"))
        .groupBy("user")
        .agg(F.array_sort(F.collect_set("tool")).alias("tools"))
    )
    return totals.join(tools, "user", "left").select(
        "user", "sessions", "total_seconds",
        (F.col("total_seconds") / F.col("sessions")).alias("mean_seconds"),
        "manual_ends", "first_seen", "last_seen",
        F.coalesce("tools", F.array().cast("array<string>")).alias("tools"),
    )


def late_event_report(events: DataFrame, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Per UTC day of event time: events, re-deliveries, late arrivals and the worst delay."""
    delay_us = _epoch(F.col("received_at")) - _epoch(F.col("ts"))
    raw = events.withColumn("day", utc_date("ts")).groupBy("day").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct("event_id").alias("events"),
        F.floor(F.max(delay_us) / F.lit(1_000_000)).cast("long").alias("max_delay_seconds"),
    )
    late = (
        dedup_events(events)
        .withColumn("day", utc_date("ts"))
        .groupBy("day")
        .agg(F.count_if(delay_us > F.lit(late_seconds * 1_000_000)).alias("late_events"))
    )
    return raw.join(late, "day", "left").select(
        "day", "events", (F.col("_rows") - F.col("events")).alias("redeliveries"),
        F.coalesce("late_events", F.lit(0)).cast("long").alias("late_events"), "max_delay_seconds",
    )


def approx_daily_active_users(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct users per UTC day from a HyperLogLog++ sketch (fixed memory per day)."""
    return (
        events.withColumn("day", utc_date("ts"))
        .groupBy("day")
        .agg(F.approx_count_distinct("user", rsd).cast("long").alias("users_estimate"))
    )
