"""Where jobs keep the tables they write between and across runs.

Jobs write into the shared folder the cluster names in ``spark.checkpoint.dir``
(read from the running session), never into a machine-local temporary folder,
so that lost executors or a restarted driver find the same files.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


class NoCheckpointDir(RuntimeError):
    """Raised when a job needs shared storage and the session names none."""


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a cluster the folder must be named by ``spark.checkpoint.dir``. Only a
    single-machine (``local``) session without one gets a fresh scratch folder,
    since there every executor shares the machine's disk.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if path and not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    if not path:
        if not sc.master.startswith("local"):
            raise NoCheckpointDir("set spark.checkpoint.dir to a folder shared by the cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="staffcast-"))
        path = sc.getCheckpointDir()
    return path


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for tables that later applications find again.

    It lies in the configured shared folder itself. Spark's own checkpoint folder is a
    new one inside it for every application, and holds intermediate tables only.
    """
    return os.path.join(os.path.dirname(checkpoint_dir(spark).rstrip("/")), "staffcast", *parts)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the application's part of the shared folder, and read back.

    This cuts the lineage: whatever uses the result starts from files that outlive any executor.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_dir(spark), "staffcast", name, uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
