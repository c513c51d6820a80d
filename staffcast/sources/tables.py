"""Declared schemas of the input tables and readers that enforce them.

Feeds arrive as all-text CSV exports; the same shapes are also stored as Parquet
tables. Either way a job reads them with a declared schema, checks the required
columns up front and fails with a message naming what is missing, before any
Spark work starts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S = T.StringType()

FEED_SCHEMAS: dict[str, T.StructType] = {
    "call_feed": T.StructType(
        [
            T.StructField("source_file", S),
            T.StructField("line_no", T.LongType()),
            T.StructField("exported_at", T.TimestampType()),
            *[
                T.StructField(c, S)
                for c in (
                    "start_date", "language", "usd", "req_media", "level", "abns", "calls",
                    "q2", "loaded_aht", "abn_pct", "met", "missed",
                )
            ],
        ]
    ),
    "fte_feed": T.StructType(
        [
            T.StructField("source_file", S),
            T.StructField("line_no", T.LongType()),
            *[
                T.StructField(c, S)
                for c in ("start_date", "language", "location", "agent_type", "product", "weekly_ftes")
            ],
        ]
    ),
    "occupancy_feed": T.StructType(
        [
            T.StructField("source_file", S),
            T.StructField("line_no", T.LongType()),
            *[T.StructField(c, S) for c in ("start_date", "language", "usd", "level", "req_media", "occ")],
        ]
    ),
    "hybrid_feed": T.StructType(
        [
            T.StructField("source_file", S),
            T.StructField("line_no", T.LongType()),
            *[T.StructField(c, S) for c in ("language", "l4_hybrid_minutes_pct", "l5_hybrid_minutes_pct")],
        ]
    ),
    "planner_cells": T.StructType(
        [
            T.StructField("file", S),
            T.StructField("sheet", S),
            T.StructField("row", T.IntegerType()),
            T.StructField("col", T.IntegerType()),
            T.StructField("value", S),
        ]
    ),
    "usage_events": T.StructType(
        [
            T.StructField("event_id", T.LongType()),
            T.StructField("user", S),
            T.StructField("ts", T.TimestampType()),
            T.StructField("tool", S),
            T.StructField("is_end", T.BooleanType()),
            T.StructField("received_at", T.TimestampType()),
        ]
    ),
    "analog_requests": T.StructType(
        [
            T.StructField("request_id", S),
            T.StructField("language", S),
            T.StructField("req_media", S),
            T.StructField("start_date", T.DateType()),
            T.StructField("location", S),
            T.StructField("level", S),
            T.StructField("demand_pct", T.DoubleType()),
            T.StructField("staffing_method", S),
            T.StructField("staffing_direction", S),
            T.StructField("staffing_amount", T.DoubleType()),
        ]
    ),
    "point_requests": T.StructType(
        [
            T.StructField("request_id", S),
            T.StructField("q2", T.DoubleType()),
            T.StructField("abn_pct", T.DoubleType()),
            T.StructField("occ_assumption", T.DoubleType()),
        ]
    ),
    "period_requests": T.StructType(
        [
            T.StructField("request_id", S),
            T.StructField("period", S),
            T.StructField("on_date", T.DateType()),
            T.StructField("demand_pct", T.DoubleType()),
        ]
    ),
    "shock_requests": T.StructType(
        [
            T.StructField("request_id", S),
            T.StructField("start_date", T.DateType()),
            T.StructField("feature", S),
            T.StructField("pct", T.DoubleType()),
        ]
    ),
}

# Raw CSV exports carry only text; provenance columns are added on read.
CSV_TEXT_COLUMNS: dict[str, list[str]] = {
    name: [f.name for f in schema.fields if f.name not in ("source_file", "line_no", "exported_at")]
    for name, schema in FEED_SCHEMAS.items()
    if name.endswith("_feed")
}


class MissingColumnsError(ValueError):
    """Raised when an input lacks columns a job needs."""


def require_columns(df: DataFrame, table: str, required: list[str]) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{table}: missing required column(s) {', '.join(missing)}")


def _typed(df: DataFrame, field: T.StructField):
    col = df[field.name]
    if isinstance(field.dataType, T.TimestampType) and isinstance(df.schema[field.name].dataType, T.TimestampNTZType):
        # Stored without a zone: the values are UTC wall-clock times.
        col = F.convert_timezone(F.lit("UTC"), F.current_timezone(), col)
    return col.cast(field.dataType).alias(field.name)


def conform(df: DataFrame, table: str) -> DataFrame:
    """Check the required columns and cast to the declared types, in declared order."""
    schema = FEED_SCHEMAS[table]
    require_columns(df, table, [f.name for f in schema.fields])
    return df.select([_typed(df, f) for f in schema.fields])


def table_path(root: str, table: str) -> str:
    return os.path.join(root, f"{table}.parquet")


def file_stamps(spark: SparkSession, path: str) -> tuple[tuple[str, int, int], ...]:
    """Path, size and modification time of the files at or under ``path``, on any store Spark reads; none if it is missing."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = where.getFileSystem(spark._jsc.hadoopConfiguration())
    if not store.exists(where):
        return ()
    files, found = store.listFiles(where, True), []
    while files.hasNext():
        file = files.next()
        found.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return tuple(sorted(found))


_STORED_SCHEMAS: dict[tuple, T.StructType] = {}


def _stored_schema(spark: SparkSession, path: str) -> T.StructType:
    """Schema of a stored table, inferred once for the files it has."""
    key = (path, file_stamps(spark, path))
    if key not in _STORED_SCHEMAS:
        _STORED_SCHEMAS[key] = spark.read.parquet(path).schema
    return _STORED_SCHEMAS[key]


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one Parquet input table under ``root`` and conform it to its schema.

    Tables without a declared schema are read as stored.
    """
    path = table_path(root, table)
    df = spark.read.schema(_stored_schema(spark, path)).parquet(path)
    if table in FEED_SCHEMAS:
        return conform(df, table)
    return df


#: A stream of files skips new ones that are this much older than the newest; copied files keep their old times.
MAX_FILE_AGE = "36500d"


def stream_table(spark: SparkSession, root: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """One Parquet input table under ``root`` as a stream of the files it has and those that are added; zone-less times are UTC."""
    path = table_path(root, table)
    schema = _stored_schema(spark, path)
    # Zone-less times are stored as UTC wall-clock times: read as timestamps, they are those instants without a conversion of each.
    instants = T.StructType([T.StructField(f.name, T.TimestampType() if isinstance(f.dataType, T.TimestampNTZType) else f.dataType) for f in schema.fields])
    reader = spark.readStream.schema(instants).options(maxFileAge=MAX_FILE_AGE, datetimeRebaseMode="CORRECTED")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = file_stamps(spark, path)
    if len(files) == 1 and os.path.basename(files[0][0]) == os.path.basename(path):
        # A table stored as one file: a stream needs a folder, so take that file's, restricted to its name.
        reader, path = reader.option("pathGlobFilter", os.path.basename(path)), os.path.dirname(path)
    return reader.parquet(path)


class Inputs:
    """Lazily opened input tables of one data folder, shared by the jobs of one run."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_"):
            raise AttributeError(table)
        if table not in self._cache:
            self._cache[table] = read_table(self.spark, self.root, table)
        return self._cache[table]
