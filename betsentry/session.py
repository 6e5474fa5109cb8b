"""Session helpers: table loading and where jobs keep durable state.

Jobs never invent a machine-local folder. Durable state (tables written by a
job, streaming checkpoints, saved models) lives under the shared folder the
cluster names in ``spark.checkpoint.dir``; when that is unset the session's
warehouse directory is used instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of one Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def state_root(spark: SparkSession) -> str:
    """Shared folder for durable job state."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared state root for one run."""
    return f"{state_root(spark)}/betsentry/{purpose}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set under the state root only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    sc.setCheckpointDir(f"{state_root(spark)}/betsentry/checkpoints")
    return sc.getCheckpointDir()


def dealt(rows: DataFrame, *keys: str) -> DataFrame:
    """The rows dealt out by ``keys`` to as many tasks as the session has shuffle partitions.

    Events take little room in a shuffle but many times as much when they are
    grouped or sorted. Adaptive execution merges partitions by the former; it
    leaves those of an explicit number alone, so tasks stay small.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
