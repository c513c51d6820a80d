"""Jobs that write tables: feed ingest, datamart build and upsert, planner extracts.

Each job writes under ``work_dir(spark, ...)`` in a folder derived from the input
folder, so runs over different inputs never share tables, and a rerun over the
same inputs rewrites identical tables.
"""

from __future__ import annotations

import hashlib
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.functions.parse import language_code, norm_language
from staffcast.operators import datamart as dm_ops
from staffcast.operators import feeds as feed_ops
from staffcast.operators import planner as planner_ops
from staffcast.plans.datamart import daily_datamart, datamart_from
from staffcast.session import stored, work_dir
from staffcast.sources.store import read_table_if_exists, save_table
from staffcast.sources.tables import Inputs


class DuplicateKeyError(ValueError):
    """Raised when the datamart holds a (date, segment) key more than once."""


def input_tag(root: str) -> str:
    """Short stable name of an input folder, used to keep job outputs apart."""
    path = root.rstrip("/") if "://" in root else os.path.abspath(root)
    return hashlib.sha1(path.encode()).hexdigest()[:12]


def job_dir(spark: SparkSession, root: str, *parts: str) -> str:
    return work_dir(spark, input_tag(root), *parts)


# ---------------------------------------------------------------- datamart build


def check_unique_keys(dm: DataFrame) -> None:
    """Fail before writing when a (date, segment) key repeats."""
    dupes = dm_ops.duplicate_keys(dm).limit(5).collect()
    if dupes:
        raise DuplicateKeyError(f"datamart keys repeat, e.g. {[tuple(r)[:5] for r in dupes]}")


def write_datamart(dm: DataFrame, table_path: str, extracts_path: str | None = None) -> DataFrame:
    """Write the datamart partitioned by language, plus one CSV extract per language and media."""
    check_unique_keys(dm)
    written = save_table(dm, table_path, partition_by=["language"])
    if extracts_path:
        save_table(dm, extracts_path, partition_by=["language", "media"], fmt="csv")
    return written.select(*dm_ops.DATAMART_COLUMNS)


def daily_datamart_build(spark: SparkSession, root: str) -> DataFrame:
    """Build the datamart from all feeds, check its keys, and store it with per-dataset extracts."""
    dm = daily_datamart(spark, root)
    return write_datamart(dm, job_dir(spark, root, "datamart"), job_dir(spark, root, "datamart_extracts"))


# ---------------------------------------------------------------- feed ingest

INGEST_FEEDS = {"calls": "call_feed", "fte": "fte_feed", "occupancy": "occupancy_feed", "hybrid": "hybrid_feed"}


def ingest_feeds(raws: dict[str, DataFrame], out: str) -> DataFrame:
    """Type and validate the four feeds; write clean tables and a quarantine table.

    Returns one row per feed with lines read, quarantined and kept.
    """
    spark = next(iter(raws.values())).sparkSession
    quarantine = feed_ops.feed_quarantine(raws)
    stored_q = save_table(quarantine, os.path.join(out, "quarantine"))
    rows = []
    for feed, table in INGEST_FEEDS.items():
        raw = raws[table]
        clean = feed_ops.passing_lines(feed, raw) if feed != "hybrid" else feed_ops.clean_hybrid_feed(raw)
        by = ["language"] if feed == "calls" else None
        save_table(clean, os.path.join(out, f"clean_{feed}"), partition_by=by)
        rows.append((feed, raw.count()))
    read = spark.createDataFrame(rows, "feed string, rows_read bigint")
    counts = stored_q.groupBy("feed").agg(F.count(F.lit(1)).alias("rows_quarantined"))
    return (
        read.join(counts, "feed", "left")
        .withColumn("rows_quarantined", F.coalesce("rows_quarantined", F.lit(0)).cast("long"))
        .withColumn("rows_clean", F.col("rows_read") - F.col("rows_quarantined"))
    )


def feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the raw feeds under ``root`` into typed tables with a quarantine."""
    t = Inputs(spark, root)
    return ingest_feeds({table: getattr(t, table) for table in INGEST_FEEDS.values()}, job_dir(spark, root, "ingest"))


# ---------------------------------------------------------------- incremental upsert

FILE_COLUMNS = {
    "call_feed": "source_file",
    "fte_feed": "source_file",
    "occupancy_feed": "source_file",
    "hybrid_feed": "source_file",
    "planner_cells": "file",
}


class _Filtered:
    """Input tables restricted to a set of languages (and their planner codes)."""

    def __init__(self, t: Inputs, languages: DataFrame):
        self._t = t
        self._languages = languages

    def __getattr__(self, table: str) -> DataFrame:
        df = getattr(self._t, table)
        if table == "planner_cells":
            codes = self._languages.select(F.col("code").alias("_code")).distinct()
            return df.join(codes, F.upper(F.substring(df["file"], 1, 3)) == codes["_code"], "left_semi")
        keyed = df.withColumn("_lang", norm_language("language"))
        langs = self._languages.select(F.col("language").alias("_lang"))
        return keyed.join(langs, "_lang", "left_semi").drop("_lang")


def _received_files(t: Inputs) -> DataFrame:
    """Every file received, with a sum over its lines: a file sent again with other content is a new one."""
    parts = [
        getattr(t, table).groupBy(F.lit(table).alias("feed"), F.col(col).alias("source_file")).agg(F.expr("bit_xor(xxhash64(*)) + count(*)").alias("content"))
        for table, col in FILE_COLUMNS.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def _languages_of(t: Inputs, files: DataFrame) -> DataFrame:
    """Languages whose datamart rows depend on any of ``files``, with their codes."""
    parts = []
    for table in ("call_feed", "fte_feed", "occupancy_feed", "hybrid_feed"):
        mine = files.where(F.col("feed") == table).select("source_file")
        rows = getattr(t, table).join(mine, "source_file", "left_semi")
        parts.append(rows.select(norm_language("language").alias("language")))
    touched = reduce(DataFrame.unionByName, parts).where(F.col("language").isNotNull()).distinct()
    codes = (
        t.planner_cells.join(
            files.where(F.col("feed") == "planner_cells").select(F.col("source_file").alias("file")),
            "file",
            "left_semi",
        )
        .select(F.upper(F.substring("file", 1, 3)).alias("code"))
        .distinct()
    )
    all_langs = t.call_feed.select(norm_language("language").alias("language")).distinct()
    by_code = all_langs.join(codes, language_code("language") == F.col("code"), "left_semi")
    return touched.unionByName(by_code).distinct().withColumn("code", language_code("language"))


def upsert_datamart(spark: SparkSession, t: Inputs, table_path: str) -> DataFrame:
    """Bring the datamart table up to date with every file received so far.

    Files already applied are listed in a log beside the table. Only languages
    touched by new files are recomputed (from all their inputs) and their
    partitions replaced; the log is appended last, so a run interrupted before
    that point is simply redone on restart, rewriting the same partitions.
    """
    log_path = table_path.rstrip("/") + "_applied_files"
    applied = read_table_if_exists(spark, log_path)
    received = _received_files(t)
    new = received if applied is None else received.join(applied, ["feed", "source_file", "content"], "left_anti")
    new = stored(new, "new_files")
    if new.isEmpty():
        current = read_table_if_exists(spark, table_path)
        if current is not None:
            return current.select(*dm_ops.DATAMART_COLUMNS)
    langs = stored(_languages_of(t, new), "touched_languages")
    dm = datamart_from(_Filtered(t, langs))
    check_unique_keys(dm)
    save_table(dm, table_path, partition_by=["language"], dynamic=True)
    new.write.mode("append").parquet(log_path)
    return spark.read.parquet(table_path).select(*dm_ops.DATAMART_COLUMNS)


def datamart_incremental_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Apply every not-yet-applied file under ``root`` to the stored datamart."""
    return upsert_datamart(spark, Inputs(spark, root), job_dir(spark, root, "datamart_live"))


# ---------------------------------------------------------------- planner extract

ROLLUP_SLICES = ["USD Combined", "Global Combined", "Combined L3", "Combined L4", "Combined L5", "Combined Combined"]


def planner_extract_rows(long: DataFrame) -> DataFrame:
    """Long rows of every extractable slice of every workbook, rollups included.

    A slice is a location and level (``USD L3``), a level of a VRI sheet
    (``L4``), a rollup cell (``Combined L3``), or an account of an account
    planner (``OLY``, or ``Combined`` for the accounts together).
    """
    tagged = long.withColumn("language_code", F.upper(F.substring("file", 1, 3))).withColumn(
        "planner_kind", F.trim(F.substring_index("sheet", "Weekly Planner", -1))
    )
    is_csa = planner_ops.is_account_planner(F.col("file"))
    leaf_slice = (
        F.when(is_csa, F.col("account"))
        .when(F.col("sheet").contains("VRI"), F.col("level"))
        .otherwise(F.concat_ws(" ", "location", "level"))
    )
    leaves = tagged.select(
        "file", "language_code", "planner_kind", leaf_slice.alias("slice"), "week_of", "label", "value"
    ).where(F.col("slice").isNotNull() & (F.col("slice") != ""))

    def rollup(df: DataFrame, value: str, metric: str) -> DataFrame:
        return df.select(
            "file", F.upper(F.substring("file", 1, 3)).alias("language_code"), F.lit("OPI").alias("planner_kind"),
            F.concat_ws(" ", "location", "level").alias("slice"), "week_of",
            F.concat_ws(" ", "location", "level", F.lit(metric)).alias("label"), F.col(value).alias("value"),
        )

    staffing = planner_ops.staffing_rollup(long).select(
        "file", F.upper(F.substring("file", 1, 3)).alias("language_code"), F.lit("OPI").alias("planner_kind"),
        F.concat_ws(" ", F.lit("Combined"), "level").alias("slice"), "week_of",
        F.concat_ws(" ", F.lit("Combined"), "level", "metric").alias("label"), "value",
    )
    accounts = planner_ops.account_rollup(long)
    account_rows = accounts.select(
        "file", F.upper(F.substring("file", 1, 3)).alias("language_code"), F.lit("OPI").alias("planner_kind"),
        F.lit("Combined").alias("slice"), "week_of",
        F.explode(
            F.array(*[
                F.struct(F.lit(f"Combined Combined {name}").alias("label"), F.col(col).alias("value"))
                for col, name in (
                    ("volume", "Volume (ACTUAL)"), ("aht", "AHT (ACTUAL)"), ("occ_assumption", "OCC Assumptions"),
                    ("occupancy_rate", "Occupancy Rate"), ("q4_time", "Q4 Time"),
                )
            ])
        ).alias("m"),
    ).select("file", "language_code", "planner_kind", "slice", "week_of", "m.label", "m.value")
    parts = [
        leaves,
        rollup(planner_ops.volume_rollup(long), "volume", "Volume (ACTUAL)"),
        rollup(planner_ops.aht_rollup(long), "aht", "AHT (ACTUAL)"),
        rollup(planner_ops.occ_rollup(long), "occ_assumption", "OCC Assumptions"),
        staffing,
        account_rows,
    ]
    return reduce(DataFrame.unionByName, parts)


def planner_extract(spark: SparkSession, root: str) -> DataFrame:
    """Write every workbook slice, one output folder per language code and planner kind."""
    rows = planner_extract_rows(planner_ops.planner_long(Inputs(spark, root).planner_cells))
    return save_table(rows, job_dir(spark, root, "planner_extract"), partition_by=["language_code", "planner_kind"])
