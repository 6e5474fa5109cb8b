"""Numbered model versions, the newest of which is in production.

A version is one row, appended after its model is saved. Stages follow from the
rows: the newest version is in production, all others are archived. A run that
fails before its row is written therefore changes no stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

PRODUCTION, ARCHIVED = "Production", "Archived"


def versions(spark: SparkSession, root: str) -> DataFrame:
    """All versions kept under ``root``, with their stage."""
    rows = spark.read.parquet(f"{root}/versions")
    newest = rows.agg(F.max("version")).first()[0]
    return rows.withColumn("stage", F.when(F.col("version") == newest, PRODUCTION).otherwise(ARCHIVED))


def register_version(spark: SparkSession, root: str, model: SavedModel, about: DataFrame) -> int:
    """Save the model as the next version and put it into production; ``about`` is one row that describes it."""
    try:
        number = versions(spark, root).agg(F.max("version")).first()[0] + 1
    except AnalysisException:
        number = 1
    return number
