"""Seeded, repeatable splits of customers by a hash of their key.

``randomSplit`` depends on partitioning and row order. Here a customer's side
depends only on its key and the seed: the first eight hex digits of
``md5('<seed>:' || customer_id)`` read as an unsigned integer, modulo 100.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPLIT_SEED = 55
TEST_BELOW = 33
VALIDATION_BELOW = 50


def bucket_of(key: Column, seed: int = SPLIT_SEED) -> Column:
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100).cast("int")


def with_split(df: DataFrame, key: str = "customer_id", seed: int = SPLIT_SEED, validation: bool = False) -> DataFrame:
    """Add ``bucket`` and ``split`` ('test' below 33; 'validation' below 50 if asked; else 'train')."""
    b = bucket_of(F.col(key), seed)
    out = df.withColumn("bucket", b)
    if validation:
        split = (
            F.when(F.col("bucket") < TEST_BELOW, "test")
            .when(F.col("bucket") < VALIDATION_BELOW, "validation")
            .otherwise("train")
        )
    else:
        split = F.when(F.col("bucket") < TEST_BELOW, "test").otherwise("train")
    return out.withColumn("split", split)
