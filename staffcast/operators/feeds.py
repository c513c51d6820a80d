"""Typing, validation and merging of the four daily CSV feeds.

Each ``clean_*`` function keeps one row per raw line (repeats included) and only
adds typed columns; deciding which lines to use is left to later steps, so the
same cleaned table serves the datamart, the quarantine and the audit reports.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffcast.functions.sql import sql_over
from staffcast.functions.parse import decimal_sql, feed_date_sql, number_sql, share_sql

SEGMENT_KEYS = ["language", "media", "location", "level"]
CALL_KEYS = ["date", *SEGMENT_KEYS]
CALL_MEASURES = ["abns", "calls", "q2", "aht", "abn_pct", "met", "missed"]


def call_feed_columns() -> dict[str, str]:
    """Typed calls-report columns as SQL over one raw line.

    ``met`` and ``missed`` are percents in the export and become fractions;
    ``abn_pct`` stays in percentage points.
    """
    return {
        "source_file": "source_file",
        "line_no": "line_no",
        "exported_at": "exported_at",
        "date": feed_date_sql("start_date"),
        "language": "upper(trim(language))",
        "media": "trim(req_media)",
        "location": "trim(usd)",
        "level": "trim(level)",
        "abns": number_sql("abns"),
        "calls": number_sql("calls"),
        "q2": number_sql("q2"),
        "aht": number_sql("loaded_aht"),
        "abn_pct": number_sql("abn_pct"),
        "met": number_sql("met", percent=True),
        "missed": number_sql("missed", percent=True),
    }


def fte_feed_columns() -> dict[str, str]:
    """Typed staffing-feed columns: level from the agent type, product names, FTEs."""
    return {
        "source_file": "source_file",
        "line_no": "line_no",
        "date": feed_date_sql("start_date"),
        "language": "upper(trim(language))",
        "location": "CASE WHEN trim(location) = 'Non-USD' THEN 'Global' ELSE trim(location) END",
        "level": "upper(substring(trim(agent_type), 1, 2))",
        "product": "CASE WHEN trim(product) = 'Video Dedicated' THEN 'VIDEO' ELSE trim(product) END",
        "ftes": decimal_sql("regexp_replace(weekly_ftes, ',', '')"),
    }


def occupancy_feed_columns() -> dict[str, str]:
    """Typed occupancy columns; percent and fraction styles both become fractions."""
    return {
        "source_file": "source_file",
        "line_no": "line_no",
        "date": feed_date_sql("start_date"),
        "language": "upper(trim(language))",
        "media": "trim(req_media)",
        "location": "trim(usd)",
        "level": "trim(level)",
        "occupancy": share_sql("occ", strip_commas=True),
    }


def hybrid_feed_columns() -> dict[str, str]:
    """Hybrid-agent minute shares for L4 and L5 as fractions."""
    return {
        "source_file": "source_file",
        "line_no": "line_no",
        "language": "upper(trim(language))",
        "l4_share": share_sql("l4_hybrid_minutes_pct"),
        "l5_share": share_sql("l5_hybrid_minutes_pct"),
    }


FEED_COLUMNS = {
    "calls": call_feed_columns,
    "fte": fte_feed_columns,
    "occupancy": occupancy_feed_columns,
    "hybrid": hybrid_feed_columns,
}


def _project(raw: DataFrame, columns: dict[str, str]) -> DataFrame:
    return raw.selectExpr(*[f"{expr} AS {name}" for name, expr in columns.items()])


def clean_call_feed(raw: DataFrame) -> DataFrame:
    """One typed row per calls-report line; repeated lines stay separate."""
    return _project(raw, call_feed_columns())


def clean_fte_feed(raw: DataFrame) -> DataFrame:
    """One typed row per staffing-feed line."""
    return _project(raw, fte_feed_columns())


def clean_occupancy_feed(raw: DataFrame) -> DataFrame:
    """One typed row per occupancy-feed line."""
    return _project(raw, occupancy_feed_columns())


def clean_hybrid_feed(raw: DataFrame) -> DataFrame:
    """One typed row per hybrid-share line; repeated languages stay separate."""
    return _project(raw, hybrid_feed_columns())


CLEANERS = {
    "calls": clean_call_feed,
    "fte": clean_fte_feed,
    "occupancy": clean_occupancy_feed,
    "hybrid": clean_hybrid_feed,
}


def usable_calls(clean_calls: DataFrame) -> DataFrame:
    """Lines that can be placed on a day and a language."""
    return clean_calls.where(F.col("date").isNotNull() & (F.coalesce(F.col("language"), F.lit("")) != ""))


# Order of preference between versions of one calls day: newest export, then the
# greatest file name, then the greatest line.
_VERSION_ORDER = ["exported_at", "source_file", "line_no"]
_CALL_PAYLOAD = [*_VERSION_ORDER, *CALL_MEASURES]


def latest_calls(clean_calls: DataFrame) -> DataFrame:
    """One row per day and segment: the line of the newest export.

    ``max`` over a struct led by the version order picks the winner with a
    partial (map-side) aggregation, so a hot key never gathers its rows in one
    task and the result does not depend on read order.
    """
    packed = F.max(F.struct(*[F.col(c) for c in _CALL_PAYLOAD])).alias("v")
    return (
        usable_calls(clean_calls)
        .groupBy(*CALL_KEYS)
        .agg(packed)
        .select(*CALL_KEYS, *[F.col(f"v.{c}").alias(c) for c in ["source_file", "line_no", "exported_at", *CALL_MEASURES]])
    )


def late_corrections(clean_calls: DataFrame) -> DataFrame:
    """Days and segments that appear in more than one export, first versus latest."""
    first = F.min(F.struct("exported_at", "source_file", "line_no", "calls"))
    latest = F.max(F.struct(*[F.col(c) for c in _VERSION_ORDER], F.col("calls")))
    return (
        usable_calls(clean_calls)
        .groupBy(*CALL_KEYS)
        .agg(
            F.count_distinct("source_file").alias("n_files"),
            first.alias("f"),
            latest.alias("l"),
        )
        .where(F.col("n_files") >= 2)
        .select(
            *CALL_KEYS,
            "n_files",
            F.col("f.source_file").alias("first_file"),
            F.col("f.exported_at").alias("first_exported_at"),
            F.col("l.source_file").alias("latest_file"),
            F.col("l.exported_at").alias("latest_exported_at"),
            F.col("f.calls").alias("calls_first"),
            F.col("l.calls").alias("calls_latest"),
        )
    )


def first_hybrid_line(clean_hybrid: DataFrame) -> DataFrame:
    """Per language key, the hybrid line with the smallest (source_file, line_no)."""
    first = F.min(F.struct("source_file", "line_no", "l4_share", "l5_share")).alias("h")
    return (
        clean_hybrid.where(F.col("language").isNotNull())
        .groupBy("language")
        .agg(first)
        .select("language", "h.source_file", "h.line_no", "h.l4_share", "h.l5_share")
    )


def hybrid_language_match(clean_calls: DataFrame, clean_hybrid: DataFrame) -> DataFrame:
    """Resolve every calls language to its hybrid line by exact key equality.

    The hybrid table holds one line per language, so it is small and bounded by
    the language list; the join stays an equi-join that Catalyst may broadcast.
    """
    languages = clean_calls.select("language").where(F.coalesce(F.col("language"), F.lit("")) != "").distinct()
    return languages.join(first_hybrid_line(clean_hybrid), "language", "left").select(
        "language",
        F.col("source_file").isNotNull().alias("matched"),
        "source_file",
        "line_no",
        "l4_share",
        "l5_share",
    )


QUARANTINE_FEEDS = {
    # feed name: (raw table, measure column, raw measure column)
    "calls": ("call_feed", "calls", "calls"),
    "fte": ("fte_feed", "ftes", "weekly_ftes"),
    "occupancy": ("occupancy_feed", "occupancy", "occ"),
}


def quarantine_lines(feed: str, raw: DataFrame) -> DataFrame:
    """Lines of one feed that fail a check, with the first failing reason.

    Checks, in order: the day does not parse; the language is empty; the feed's
    measure does not parse. ``raw_value`` is the raw text of the failing field.
    The checks reuse the cleaners' column expressions on the raw row, so no join
    back to the raw table is needed.
    """
    _, measure, raw_measure = QUARANTINE_FEEDS[feed]
    cols = {name: F.expr(sql) for name, sql in FEED_COLUMNS[feed]().items() if name in ("date", measure)}
    bad_date = cols["date"].isNull()
    no_language = F.coalesce(F.trim(F.col("language")), F.lit("")) == ""
    bad_measure = cols[measure].isNull()
    reason = (
        F.when(bad_date, F.lit("bad_date"))
        .when(no_language, F.lit("no_language"))
        .when(bad_measure, F.lit("bad_measure"))
    )
    raw_value = (
        F.when(bad_date, F.col("start_date"))
        .when(no_language, F.col("language"))
        .when(bad_measure, F.col(raw_measure))
    )
    return raw.select(
        F.lit(feed).alias("feed"), "source_file", "line_no", reason.alias("reason"), raw_value.alias("raw_value")
    ).where(F.col("reason").isNotNull())


def feed_quarantine(raws: dict[str, DataFrame]) -> DataFrame:
    """Failing lines of the calls, FTE and occupancy feeds, as one table."""
    parts = [quarantine_lines(feed, raws[table]) for feed, (table, _, _) in QUARANTINE_FEEDS.items()]
    return reduce(DataFrame.unionByName, parts)


def passing_lines(feed: str, raw: DataFrame) -> DataFrame:
    """Cleaned lines of a feed that pass every quarantine check."""
    _, measure, _ = QUARANTINE_FEEDS[feed]
    cleaned = CLEANERS[feed](raw)
    return cleaned.where(
        F.col("date").isNotNull()
        & (F.coalesce(F.col("language"), F.lit("")) != "")
        & F.col(measure).isNotNull()
    )


# Raw text columns that the cleaners parse, mapped to the typed column they feed.
PARSED_COLUMNS = {
    "calls": {
        "start_date": "date", "abns": "abns", "calls": "calls", "q2": "q2",
        "loaded_aht": "aht", "abn_pct": "abn_pct", "met": "met", "missed": "missed",
    },
    "fte": {"start_date": "date", "weekly_ftes": "ftes"},
    "occupancy": {"start_date": "date", "occ": "occupancy"},
    "hybrid": {"l4_hybrid_minutes_pct": "l4_share", "l5_hybrid_minutes_pct": "l5_share"},
}


def feed_quality(feed: str, raw: DataFrame) -> DataFrame:
    """Per parsed column: lines, NULL raw values, and non-NULL values that fail to parse.

    One aggregation pass over the feed computes every column's counts.
    """
    specs = PARSED_COLUMNS[feed]
    typed = FEED_COLUMNS[feed]()
    aggs = ["count(1) AS rows"]
    for name, clean_name in specs.items():
        aggs.append(f"count_if({name} IS NULL) AS {name}__null")
        aggs.append(f"count_if({name} IS NOT NULL AND ({typed[clean_name]}) IS NULL) AS {name}__bad")
    wide = sql_over(raw.sparkSession, f"SELECT {', '.join(aggs)} FROM {{raw}}", raw=raw)
    stacked = F.stack(
        F.lit(len(specs)),
        *[x for name in specs for x in (F.lit(name), F.col(f"{name}__null"), F.col(f"{name}__bad"))],
    ).alias("column", "null_count", "bad_count")
    return wide.select(F.lit(feed).alias("feed"), stacked, "rows").select(
        "feed", "column", "rows", "null_count", "bad_count"
    )


def feed_quality_summary(raws: dict[str, DataFrame]) -> DataFrame:
    tables = {"calls": "call_feed", "fte": "fte_feed", "occupancy": "occupancy_feed", "hybrid": "hybrid_feed"}
    return reduce(DataFrame.unionByName, [feed_quality(feed, raws[t]) for feed, t in tables.items()])
