"""Privacy erasure: the event log and every table made from it, without the customers who asked to be forgotten.

The tables are written anew into a database of their own, from the remaining
log alone. No file or earlier version in it ever held an erased customer.
Once readers use the new database, the old one can be dropped with its storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from betsentry.operators import features
from betsentry.plans.refresh import refresh_event_tables
from betsentry.plans.tables import replace_keyed_table, replace_table
from betsentry.session import ensure_checkpoint_dir
from betsentry.sources.event_log import typed_events

#: Up to so many erased customers go to every executor, so that the log is not shuffled. Spark's own
#: estimate comes from the size of the requests, which is many times that of the customers they name.
MOST_BROADCAST = 1_000_000


def without_customers(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """The rows of everyone else, repeated rows included. Keys are compared exactly; rows without a customer stay."""
    return rows.join(customers, "customer_id", "left_anti").select(*rows.columns)


def erase_customers(log: DataFrame, accounts: DataFrame, requests: DataFrame, database: str) -> DataFrame:
    """Writes the log without the customers of ``requests`` (customer_id), and all its tables, to a new database.

    ``accounts`` (customer_id, gender, age_band) are the customers of the feature
    table; the erased ones leave it too. The given rows are only read. Returns
    the remaining log as stored, in ``database``.``event_log``.

    Raises ValueError, writing nothing, if the database exists: its tables could
    have older files that still hold an erased customer.
    """
    spark = log.sparkSession
    if spark.catalog.databaseExists(database):
        raise ValueError(f"{database} exists; erasure writes to a new database")
    ensure_checkpoint_dir(spark)
    erased = requests.where("customer_id IS NOT NULL").select("customer_id").distinct().checkpoint()
    if erased.count() <= MOST_BROADCAST:
        erased = F.broadcast(erased)
    remaining = replace_table(without_customers(log, erased), "event_log", database)
    refresh_event_tables(spark, remaining, database)
    customers = without_customers(accounts, erased)
    rows = features.customer_features(typed_events(remaining), accounts=customers)
    replace_keyed_table(rows, "customer_features", ["customer_id"], features.DESCRIPTION, database, keys=customers.select("customer_id"))
    return remaining
