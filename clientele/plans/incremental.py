"""Stored tables kept current as batches of raw source rows arrive.

Every table is an ordinary catalog table behind a view of its name. An update reads the
view, combines its rows with the batch in one DataFrame job, writes the result as a new
table and then points the view at it, so readers see whole updates only. All rules for
combining rows give the same result when a batch comes again: a batch that was
interrupted is simply repeated before the next one. Replaced tables stay, for readers that
still use them.

Use a database of their own for these views. It is created when the catalog lacks it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clientele.operators import clean, metrics, product
from clientele.plans.gated import point_view, write_version
from clientele.session import materialize, run_concurrently
from clientele.sources.files import qualified, read_table
from clientele.sources.schemas import CUSTOMERS, ORDERS, PRODUCT_TABLE, TICKETS, WEB_EVENTS

ACCOUNTS_VIEW, ORDERS_VIEW, ORDER_METRICS_VIEW = "accounts", "order_versions", "order_metrics"
TICKETS_TABLE, EVENTS_TABLE = "tickets", "web_events"


def create_database(spark: SparkSession, name: str) -> None:
    """Create the database in the session's warehouse when the catalog lacks it."""
    if not spark.catalog.databaseExists(name):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")


def stored(spark: SparkSession, name: str, database: str, schema: T.StructType) -> DataFrame:
    """The rows kept under `name`; none before its first update."""
    if spark.catalog.tableExists(qualified(name, database)):
        return read_table(spark, name, database)
    return spark.createDataFrame([], schema)


def of_customers(df: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows whose customer_id is in `ids`, or with "left_anti" is not. A null id matches
    a null id, as the deduplicated accounts hold one row for all null ids."""
    other = ids.select(F.col("customer_id").alias("_id"))
    return df.join(other, df["customer_id"].eqNullSafe(other["_id"]), how)


def rows_of(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows for the metrics of the customers in `ids`. Metrics leave out rows without a
    customer, so ids are compared plainly; that deals the rows by customer_id, as the
    aggregations and joins after it need them, and they are shuffled once."""
    return df.join(ids.where(F.col("customer_id").isNotNull()), "customer_id", "left_semi").select(df.columns)


def replace_customers(spark: SparkSession, name: str, database: str, ids: DataFrame, rows: DataFrame) -> str:
    """Write the rows kept under `name` with those of the customers in `ids` replaced by
    `rows`; a customer without a new row goes. Returns the table for `point_view`."""
    others = of_customers(stored(spark, name, database, rows.schema), ids, "left_anti")
    return write_version(others.unionByName(rows), name, database)


def append(rows: DataFrame, name: str, database: str) -> None:
    rows.write.mode("append").option("compression", "zstd").format("parquet").saveAsTable(qualified(name, database))


def update_metrics(rows: DataFrame, name: str, view: str, database: str, metrics_of: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Append standardised rows to the table `name`, compute the metrics kept under `view`
    anew for the customers that they name, and return all metrics.

    `metrics_of` must count distinct ids, so that rows that come again change nothing. All
    rows seen are read from storage and nothing of them has to stay in memory."""
    spark = rows.sparkSession
    create_database(spark, database)
    named = rows.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    ids = run_concurrently({"rows": lambda: append(rows, name, database), "ids": lambda: materialize(named)})["ids"]
    new = metrics_of(rows_of(read_table(spark, name, database), ids))
    return point_view(spark, view, replace_customers(spark, view, database, ids, new), database)


def upsert_customers(spark: SparkSession, database: str, raw_batch: DataFrame) -> DataFrame:
    """Merge raw account rows into the deduplicated accounts and return these: a
    standardised row replaces the stored row of its customer id when it wins under the
    deduplication rule, and is inserted when the id is new."""
    create_database(spark, database)
    return point_view(spark, ACCOUNTS_VIEW, _merged_accounts(spark, database, raw_batch), database)


def upsert_orders(spark: SparkSession, database: str, raw_batch: DataFrame) -> DataFrame:
    """Merge raw order rows into the latest order versions and return these: null and
    negative amounts are skipped, then a row replaces the stored version of its order id
    when it wins under the latest-version rule."""
    create_database(spark, database)
    return point_view(spark, ORDERS_VIEW, _merged_orders(spark, database, raw_batch), database)


def _merged_accounts(spark: SparkSession, database: str, raw_batch: DataFrame) -> str:
    rows = stored(spark, ACCOUNTS_VIEW, database, CUSTOMERS).unionByName(clean.standardise_customers(raw_batch))
    return write_version(clean.dedup_customers(rows), ACCOUNTS_VIEW, database)


def _merged_orders(spark: SparkSession, database: str, raw_batch: DataFrame) -> str:
    rows = stored(spark, ORDERS_VIEW, database, ORDERS).unionByName(raw_batch)
    return write_version(clean.latest_orders(rows), ORDERS_VIEW, database)


def _order_owners(spark: SparkSession, database: str, raw_batch: DataFrame) -> DataFrame:
    """Customers whose orders a batch may change: those it names, and those who own the
    stored versions of its orders."""
    valid = clean.valid_orders(raw_batch)
    versions, ids = stored(spark, ORDERS_VIEW, database, ORDERS), valid.select(F.col("order_id").alias("_order"))
    owned = versions.join(ids, versions["order_id"].eqNullSafe(ids["_order"]), "left_semi")
    return valid.select("customer_id").unionByName(owned.select("customer_id"))


def update_order_metrics(spark: SparkSession, database: str, raw_batch: DataFrame) -> DataFrame:
    """Merge raw order rows into the latest versions and bring the per-customer order
    metrics up to date for the customers concerned; one left without an active order has
    no row. Returns all metrics.

    The metrics are published before the order versions, so a repeated batch still finds
    the customers who lost an order to another one."""
    create_database(spark, database)
    ids = materialize(_order_owners(spark, database, raw_batch).distinct())
    versions = _merged_orders(spark, database, raw_batch)
    active = clean.active_orders(rows_of(read_table(spark, versions, database), ids))
    out = point_view(spark, ORDER_METRICS_VIEW, replace_customers(spark, ORDER_METRICS_VIEW, database, ids, metrics.order_metrics(active)), database)
    point_view(spark, ORDERS_VIEW, versions, database)
    return out


def update_overview(
    spark: SparkSession,
    database: str,
    as_of: dt.date | str | None = None,
    customers: DataFrame | None = None,
    orders: DataFrame | None = None,
    tickets: DataFrame | None = None,
    events: DataFrame | None = None,
) -> DataFrame:
    """Merge one batch of raw source rows, of any of the four sources, and return the
    customer_overview of everything merged so far.

    Only customers named in the batch, or who own an order of it, are computed anew, and
    with another reporting day than at the last update all others too. Tickets and events
    are only appended: their metrics count distinct ids, so rows that come again change
    nothing. The product is published first and its accounts and orders after it (see
    `update_order_metrics`)."""
    create_database(spark, database)
    day = product.resolve_as_of(as_of)
    changed, merges, appends = [], {}, {}
    if customers is not None:
        changed.append(clean.standardise_customers(customers))
        merges[ACCOUNTS_VIEW] = lambda: _merged_accounts(spark, database, customers)
    if orders is not None:
        changed.append(_order_owners(spark, database, orders))
        merges[ORDERS_VIEW] = lambda: _merged_orders(spark, database, orders)
    if tickets is not None:
        changed.append(tickets)
        appends[TICKETS_TABLE] = lambda: append(clean.standardise_tickets(tickets), TICKETS_TABLE, database)
    if events is not None:
        changed.append(events)
        appends[EVENTS_TABLE] = lambda: append(clean.standardise_web_events(events), EVENTS_TABLE, database)
    if spark.catalog.tableExists(qualified(PRODUCT_TABLE, database)):
        changed.append(read_table(spark, PRODUCT_TABLE, database).where(F.col("as_of") != F.lit(day)))
    named = spark.createDataFrame([], "customer_id string")
    for df in changed:
        named = named.unionByName(df.select("customer_id"))
    done = run_concurrently({**merges, **appends, "ids": lambda: materialize(named.distinct())})
    ids, versions = done["ids"], {name: done[name] for name in merges}
    rows = _overview_of(spark, database, ids, day, versions)
    new = replace_customers(spark, PRODUCT_TABLE, database, ids, rows.withColumn("as_of", F.lit(day)))
    for name, version in {PRODUCT_TABLE: new, **versions}.items():
        point_view(spark, name, version, database)
    return read_table(spark, PRODUCT_TABLE, database).drop("as_of")


def _overview_of(spark: SparkSession, database: str, ids: DataFrame, day: dt.date, versions: Mapping[str, str]) -> DataFrame:
    """customer_overview of the customers in `ids`, from the stored rows; `versions` names
    the tables that their views don't show yet."""

    def kept(name: str, schema: T.StructType) -> DataFrame:
        return stored(spark, versions.get(name, name), database, schema)

    return product.customer_overview(
        of_customers(kept(ACCOUNTS_VIEW, CUSTOMERS), ids),
        metrics.order_metrics(clean.active_orders(rows_of(kept(ORDERS_VIEW, ORDERS), ids))),
        metrics.support_metrics(rows_of(kept(TICKETS_TABLE, TICKETS), ids)),
        metrics.engagement_metrics(rows_of(kept(EVENTS_TABLE, WEB_EVENTS), ids)),
        as_of=day,
    )
