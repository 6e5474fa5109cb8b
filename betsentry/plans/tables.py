"""Catalog tables written by the jobs.

Tables are Parquet tables registered in a Spark database, stored at an
explicit location under the shared state folder, so a job rerun on a fresh
session (whose catalog may not remember the table) replaces the same files
instead of failing on them. Replacing a table is a plain overwrite; a keyed
table is written as a new version and validated before it takes the table's name,
so a bad input leaves the previous table exactly as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from betsentry.session import state_root

DEFAULT_DATABASE = "betsentry"


class KeyViolation(ValueError):
    """Raised when rows break a table's declared primary key."""


def ensure_database(spark: SparkSession, database: str = DEFAULT_DATABASE) -> str:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    return database


def qualified(database: str, name: str) -> str:
    return f"`{database}`.`{name}`"


def table_location(spark: SparkSession, database: str, name: str) -> str:
    return f"{state_root(spark)}/betsentry/tables/{database}/{name}"


def replace_table(
    df: DataFrame,
    name: str,
    database: str = DEFAULT_DATABASE,
    comment: str | None = None,
    properties: dict[str, str] | None = None,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Write ``df`` as table ``database.name``, replacing any previous contents."""
    spark = df.sparkSession
    ensure_database(spark, database)
    target = qualified(database, name)
    writer = df.write.mode("overwrite").format("parquet").option("path", table_location(spark, database, name))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if comment is not None:
        writer = writer.option("comment", comment)
    writer.saveAsTable(target)
    if comment is not None:
        spark.sql(f"COMMENT ON TABLE {target} IS '{_quote(comment)}'")
    if properties:
        props = ", ".join(f"'{_quote(k)}' = '{_quote(v)}'" for k, v in properties.items())
        spark.sql(f"ALTER TABLE {target} SET TBLPROPERTIES ({props})")
    return spark.table(target)


def _quote(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def drop_table_if_exists(spark: SparkSession, name: str, database: str = DEFAULT_DATABASE) -> None:
    """Drop a table from the catalog; a missing table is not an error."""
    spark.sql(f"DROP TABLE IF EXISTS {qualified(database, name)}")


def key_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values that are NULL in any key column or held by several rows."""
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(null_key | (F.col("rows") > 1))
    )


def _require_key(rows: DataFrame, primary_keys: list[str], table: str) -> None:
    bad = key_violations(rows, primary_keys).limit(5).collect()
    if bad:
        shown = ", ".join(str(tuple(r)) for r in bad)
        raise KeyViolation(f"{table}: key {primary_keys} is NULL or repeated: {shown}")


def replace_keyed_table(
    df: DataFrame,
    name: str,
    primary_keys: list[str],
    description: str,
    database: str = DEFAULT_DATABASE,
    tags: dict[str, str] | None = None,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Validate the declared key, then let the new rows take the table's place.

    The rows are written once, to a new version folder beside the table's
    earlier versions, and the key is checked on the written files. Only when
    the key holds does the new version take over the table's name (with its
    description and key in the table properties); otherwise
    :class:`KeyViolation` is raised and the previous table is left exactly as
    it was. Nothing is computed twice and no extra copy is made.

    The table is bucketed by its key, with as many buckets as the session has
    shuffle partitions: joins on the key read it without a shuffle.

    Pass ``keys`` when cheaper rows decide the key (one for each row of ``df``):
    they are checked first, and a bad key then leaves nothing written.
    """
    spark = df.sparkSession
    if keys is not None:
        _require_key(keys, primary_keys, f"{database}.{name}")
    ensure_database(spark, database)
    version = uuid.uuid4().hex
    staged = qualified(database, f"{name}_{version}")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        df.repartition(buckets, *primary_keys)
        .write.format("parquet")
        .option("path", f"{table_location(spark, database, name)}/version={version}")
        .bucketBy(buckets, *primary_keys)
        .sortBy(*primary_keys)
        .saveAsTable(staged)
    )
    if keys is None:
        try:
            _require_key(spark.table(staged), primary_keys, f"{database}.{name}")
        except KeyViolation:
            spark.sql(f"DROP TABLE {staged}")
            raise
    spark.sql(f"COMMENT ON TABLE {staged} IS '{_quote(description)}'")
    props = {"primary_keys": ",".join(primary_keys)}
    for k, v in (tags or {}).items():
        props[f"tag.{k}"] = v
    listed = ", ".join(f"'{_quote(k)}' = '{_quote(v)}'" for k, v in props.items())
    spark.sql(f"ALTER TABLE {staged} SET TBLPROPERTIES ({listed})")
    # Dropping an external table leaves its files, so rows read from it before can still be computed.
    drop_table_if_exists(spark, name, database)
    spark.sql(f"ALTER TABLE {staged} RENAME TO {qualified(database, name)}")
    return spark.table(qualified(database, name))


def table_properties(spark: SparkSession, name: str, database: str = DEFAULT_DATABASE) -> dict[str, str]:
    rows = spark.sql(f"SHOW TBLPROPERTIES {qualified(database, name)}").collect()
    return {r["key"]: r["value"] for r in rows}


def table_comment(spark: SparkSession, name: str, database: str = DEFAULT_DATABASE) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified(database, name)}").collect()
    for r in rows:
        if r["col_name"] == "Comment":
            return r["data_type"]
    return None
