"""Intermediate tables shared by the jobs of one Spark application.

The datamart and the feature rows feed many jobs. Each is computed once per
application and input folder and written as a Parquet table under the session's
shared checkpoint folder, then read back: later jobs start from stored files,
their plans stay small, scans prune columns and push filters down, and a lost
executor re-reads files instead of recomputing the whole chain.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from staffcast.session import stored
from staffcast.sources.tables import FEED_SCHEMAS, file_stamps, table_path

_TABLES: dict[tuple, DataFrame] = {}


def shared_table(spark: SparkSession, root: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """``build()`` stored once per application, table name and state of the input files.

    A file that is added, replaced or taken away makes the next call build anew.
    """
    files = tuple(file_stamps(spark, table_path(root, table)) for table in FEED_SCHEMAS)
    key = (spark.sparkContext.applicationId, root, name, files)
    if key not in _TABLES:
        _TABLES[key] = stored(build(), name)
    return _TABLES[key]
