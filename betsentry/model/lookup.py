"""Feature lookups: which named features a model reads from which keyed table.

A lookup is stored with the model, so scoring needs only the keys: the
features are joined from the feature table by exact key, and a key that
matches nothing keeps its row with NULL features.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class FeatureLookup:
    table_name: str
    feature_names: tuple[str, ...]
    lookup_key: tuple[str, ...] = ("customer_id",)

    def to_json(self) -> str:
        d = asdict(self)
        d["feature_names"] = list(self.feature_names)
        d["lookup_key"] = list(self.lookup_key)
        return json.dumps(d)

    @staticmethod
    def from_json(text: str) -> "FeatureLookup":
        d = json.loads(text)
        return FeatureLookup(d["table_name"], tuple(d["feature_names"]), tuple(d["lookup_key"]))

    def table(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.table_name)


def lookup_features(spine: DataFrame, features: DataFrame, lookup: FeatureLookup) -> DataFrame:
    """Left join the lookup's features onto ``spine`` by exact key.

    The feature side is one row per key (a declared key), so the join never
    multiplies spine rows; Spark's adaptive execution picks a broadcast or a
    sort-merge join from the feature table's measured size.
    """
    keys = list(lookup.lookup_key)
    side = features.select(*keys, *lookup.feature_names)
    return spine.join(side, keys, "left")


def lookup_from_table(spine: DataFrame, lookup: FeatureLookup) -> DataFrame:
    """Look up features from the lookup's own catalog table."""
    return lookup_features(spine, lookup.table(spine.sparkSession), lookup)
