"""Silver layer: standardise the raw sources and keep one version per key.

Only the account table has its id trimmed; order, ticket and event rows keep their
ids exactly as delivered, so a padded or re-cased id on them stays visible to the
integrity checks instead of being silently repaired.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientele.functions.text import norm, strip_spaces

CANCELLED = "CANCELLED"


def standardise_customers(customers: DataFrame) -> DataFrame:
    """Every raw account row, standardised; nothing is dropped or validated.

    Trims id and names; lower-cases the trimmed e-mail; a missing phone becomes
    'UNKNOWN' (present phones are kept as delivered); state and status are trimmed
    and upper-cased.
    """
    return customers.select(
        strip_spaces("customer_id").alias("customer_id"),
        strip_spaces("first_name").alias("first_name"),
        strip_spaces("last_name").alias("last_name"),
        F.lower(strip_spaces("email")).alias("email"),
        F.coalesce(F.col("phone"), F.lit("UNKNOWN")).alias("phone"),
        norm("state").alias("state"),
        F.col("registration_date"),
        norm("customer_status").alias("customer_status"),
    )


def keep_latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key group under `order_by`.

    `order_by` must be a total order within a group (end it with every remaining
    column) so the survivor does not depend on input order or partitioning. A null
    key forms one group. The `row_number() == 1` filter lets Spark cut each group to
    one row per task before the shuffle, so a key holding a large share of the rows
    is reduced where it is read rather than in a single task.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def dedup_customers(clean_customers: DataFrame) -> DataFrame:
    """One account per (trimmed) customer id: the latest registration date wins, a
    null date losing to any date; ties go to the smallest names, e-mail, phone,
    state and status, in that order, nulls after values. Exact repeats collapse."""
    tiebreak = ["first_name", "last_name", "email", "phone", "state", "customer_status"]
    return keep_latest(
        clean_customers,
        ["customer_id"],
        [F.col("registration_date").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in tiebreak]],
    )


def valid_orders(orders: DataFrame) -> DataFrame:
    """Raw order rows with an amount of zero or more; negative and null amounts go."""
    return orders.where(F.col("order_amount") >= 0)


def latest_orders(orders: DataFrame) -> DataFrame:
    """The silver order table: invalid amounts go first, then the latest version of
    each order id (as delivered, untrimmed) is kept. Null dates lose; ties go to the
    smallest customer id, amount and status. Status is left raw.

    Dropping invalid rows before choosing the version is deliberate: a newer version
    with a negative amount lets the older valid one stand.
    """
    return keep_latest(
        valid_orders(orders),
        ["order_id"],
        [
            F.col("order_date").desc_nulls_last(),
            F.col("customer_id").asc_nulls_last(),
            F.col("order_amount").asc_nulls_last(),
            F.col("order_status").asc_nulls_last(),
        ],
    )


def active_orders(silver_orders: DataFrame) -> DataFrame:
    """Latest order versions whose normalised status is present and not CANCELLED.

    An order whose latest valid version is cancelled has no row, even when an
    older version was not cancelled.
    """
    status = norm("order_status")
    return (
        silver_orders.withColumn("order_status", status)
        .where(F.col("order_status").isNotNull() & (F.col("order_status") != F.lit(CANCELLED)))
        .select("order_id", "customer_id", "order_date", "order_amount", "order_status")
    )


def _normalise(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select([norm(c).alias(c) if c in columns else F.col(c) for c in df.columns])


def standardise_payments(payments: DataFrame) -> DataFrame:
    """Every payment row with its status normalised; nothing is filtered."""
    return _normalise(payments, ["payment_status"])


def standardise_tickets(tickets: DataFrame) -> DataFrame:
    """Every ticket row with category and status normalised; repeats stay."""
    return _normalise(tickets, ["category", "ticket_status"])


def standardise_web_events(events: DataFrame) -> DataFrame:
    """Every web event row with type and channel normalised; repeats stay."""
    return _normalise(events, ["event_type", "channel"])


def build_silver(bronze: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The seven silver tables as lazy DataFrames over the bronze tables."""
    customers = standardise_customers(bronze["bronze_customers"])
    orders = latest_orders(bronze["bronze_orders"])
    return {
        "silver_customers": customers,
        "silver_customers_dedup": dedup_customers(customers),
        "silver_orders": orders,
        "silver_orders_active": active_orders(orders),
        "silver_payments": standardise_payments(bronze["bronze_payments"]),
        "silver_customer_support": standardise_tickets(bronze["bronze_customer_support"]),
        "silver_web_events": standardise_web_events(bronze["bronze_web_events"]),
    }
