"""customer_overview over time: one snapshot for each reporting day, as it could have been
published on that day."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.operators.clean import build_silver
from clientele.operators.metrics import build_gold
from clientele.operators.product import resolve_as_of
from clientele.plans.layers import overview_of
from clientele.sources.files import qualified, read_table

HISTORY_TABLE = "customer_overview_history"

#: The day from which a row of each bronze table is known.
KNOWN_FROM = {
    "bronze_customers": "registration_date",
    "bronze_orders": "order_date",
    "bronze_payments": "payment_date",
    "bronze_customer_support": "ticket_date",
    "bronze_web_events": "event_date",
}


def overview_as_of(bronze: Mapping[str, DataFrame], as_of: dt.date | str) -> DataFrame:
    """customer_overview from the bronze rows known on a day: those dated up to it, and
    those without a date. Deduplication and every other rule see only these, so an account
    registered later is absent and an order cancelled later still counts."""
    day = resolve_as_of(as_of)
    known = {name: df.where(F.col(KNOWN_FROM[name]).isNull() | (F.col(KNOWN_FROM[name]) <= F.lit(day))) for name, df in bronze.items()}
    silver = build_silver(known)
    return overview_of(silver | build_gold(silver), day)


def add_snapshots(spark: SparkSession, bronze: Mapping[str, DataFrame], days: Iterable[dt.date | str], database: str | None = None) -> DataFrame:
    """Store the snapshots of some days in the history table and return the whole table.

    The table is partitioned by as_of. A day that it already has is replaced, when its new
    rows are complete; all other days stay as they are. Days may come in any order."""
    if database and not spark.catalog.databaseExists(database):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    name = qualified(HISTORY_TABLE, database)
    for day in days:
        snapshot = overview_as_of(bronze, day)
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in snapshot.schema)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}, as_of date) USING parquet "
            "OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (as_of)"
        )
        snapshot.withColumn("as_of", F.lit(resolve_as_of(day))).write.insertInto(name, overwrite=True)
    return overview_history(spark, database)


def overview_history(spark: SparkSession, database: str | None = None) -> DataFrame:
    """All snapshots: as_of, then the columns of customer_overview."""
    stored = read_table(spark, HISTORY_TABLE, database)
    return stored.select("as_of", *(c for c in stored.columns if c != "as_of"))


def snapshot(spark: SparkSession, as_of: dt.date | str, database: str | None = None) -> DataFrame:
    """The stored snapshot of one day; only its partition is read."""
    return read_table(spark, HISTORY_TABLE, database).where(F.col("as_of") == F.lit(resolve_as_of(as_of))).drop("as_of")
