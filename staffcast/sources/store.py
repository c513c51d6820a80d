"""Writing and reading the library's own tables: models, logs, answers, extracts.

Tables are Parquet folders. Overwrites go through Spark's commit protocol, and
partitioned tables use dynamic partition overwrite so a job replaces only the
partitions it produced.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def save_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite",
               fmt: str = "parquet", dynamic: bool = False) -> DataFrame:
    """Write ``df`` to ``path`` and return the stored table read back.

    ``dynamic=True`` replaces only the partitions present in ``df``.
    """
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
        if dynamic:
            writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.save(path)
    reader = df.sparkSession.read.format(fmt)
    # Parquet files of an empty partitioned table tell no schema.
    reader = reader.option("header", True) if fmt == "csv" else reader.schema(df.schema)
    return reader.load(path)


def read_table_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at ``path``, or ``None`` when nothing has been written there.

    Any other trouble with the table raises, so that a caller never takes a damaged table for a missing one.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # no folder yet, or a first write that was cut off
            return None
        raise


def save_models(models: DataFrame, path: str) -> DataFrame:
    """Persist a model table (one row per segment) and return it as stored."""
    return save_table(models, path)


def load_models(spark: SparkSession, path: str) -> DataFrame:
    """Reload a model table written by ``save_models``."""
    return spark.read.parquet(path)


def append_accuracy_log(metrics: DataFrame, path: str, run_ts) -> DataFrame:
    """Append one row per segment with the run time; the log is created on first use."""
    rows = metrics.withColumn("run_ts", F.lit(run_ts).cast("timestamp"))
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.parquet(path)


# Column names of datamart exports, mapped to the library's names.
DATAMART_EXPORT_NAMES = {
    "startDate per day": "date", "Language": "language", "USD": "location", "Req Media": "media",
    "Level": "level", "ABNs": "abns", "Calls": "calls", "Q2": "q2", "Loaded AHT": "aht", "ABN %": "abn_pct",
    "Met": "met", "Missed": "missed", "Demand": "demand", "Occ Assumption": "occ_assumption",
    "Requirement": "requirement", "Staffing": "staffing", "Occupancy Rate": "occupancy",
    "Staffing Diff": "staffing_diff",
}


def read_datamart(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Load a stored datamart (Parquet, or CSV with a header row), renaming export column names."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).option("inferSchema", False)
    df = reader.load(path)
    renamed = df.withColumnsRenamed({k: v for k, v in DATAMART_EXPORT_NAMES.items() if k in df.columns})
    numeric = [c for c in DATAMART_EXPORT_NAMES.values() if c in renamed.columns
               and c not in ("date", "language", "location", "media", "level")]
    return renamed.withColumns(
        {c: F.col(c).try_cast("double") for c in numeric} | ({"date": F.col("date").cast("date")} if "date" in renamed.columns else {})
    )
