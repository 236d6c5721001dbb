"""Gold layer: per-customer order, support and engagement metrics.

All counts are exact distinct counts. Tickets and events are counted in two
aggregation steps: first per (customer, id), which folds repeated rows and spreads
a very active customer over many tasks, then per customer, which Spark combines
partially before the shuffle. That plan has a single scan, no join and no `Expand`,
unlike several `count_distinct` calls in one aggregate.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientele.functions.money import exact_sum
from clientele.functions.text import norm

# Ticket statuses that get a count of their own, with the count's column name.
TICKET_STATUS_COLUMNS = {
    "RESOLVED": "resolved_tickets_count",
    "CLOSED": "closed_tickets_count",
    "OPEN": "open_tickets_count",
}

# Event types and channels that get a count of their own, with the count's column
# name; any other value counts only in the customer's total.
EVENT_TYPE_COLUMNS = {
    "CART": "cart_events",
    "LOGIN": "login_events",
    "PAGE_VIEW": "page_view_events",
    "PRODUCT_VIEW": "product_view_events",
    "SEARCH": "search_events",
}
CHANNEL_COLUMNS = {
    "EMAIL": "email_events",
    "MOBILE": "mobile_events",
    "WEB": "web_channel_events",
}


def order_metrics(active_orders: DataFrame) -> DataFrame:
    """Per customer: active orders, spend, mean order value, first and last order day.

    Expects at most one row per order id, as the silver active-order table holds, so
    counting order ids counts distinct orders. Spend sums every row of the customer
    (a row with a null order id included) and the mean divides by those rows.
    Nothing is rounded. Rows without a customer id are ignored; ids are grouped
    exactly as stored.
    """
    return (
        active_orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count("order_id").alias("total_orders"),
            exact_sum("order_amount").alias("total_spend"),
            F.count(F.lit(1)).alias("_rows"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
        .select(
            "customer_id",
            "total_orders",
            "total_spend",
            (F.col("total_spend") / F.col("_rows")).alias("average_order_value"),
            "first_order_date",
            "last_order_date",
        )
    )


def _flag_place(i: int) -> tuple[str, Column]:
    """The column and the bit that hold the flag of number `i`."""
    return f"_flags{i // 63}", F.lit(1 << i % 63).cast("long")


def id_facts(df: DataFrame, id_col: str, date_col: str, flags: Mapping[str, Column]) -> DataFrame:
    """First aggregation step: one row per (customer_id, id) with the id's first and
    last date and, for each flag, whether any of its rows matched.

    Flags are bits of one number, so that a row stays small: nearly every id has a row of
    its own here, and all of them are shuffled."""
    held: dict[str, Column] = {}
    for i, cond in enumerate(flags.values()):
        name, bit = _flag_place(i)
        found = F.when(cond, bit).otherwise(F.lit(0).cast("long"))
        held[name] = held[name].bitwiseOR(found) if name in held else found
    return (
        df.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", id_col)
        .agg(
            F.min(date_col).alias("_first"),
            F.max(date_col).alias("_last"),
            *[F.bit_or(bits).alias(name) for name, bits in held.items()],
        )
    )


def customer_totals(per_id: DataFrame, id_col: str, total: str, first: str, last: str, flags: Mapping[str, Column]) -> DataFrame:
    """Second aggregation step: distinct ids, date range and flagged ids per customer.
    A null id keeps its dates but is not counted."""
    has_id = F.col(id_col).isNotNull()

    def flagged(i: int) -> Column:
        name, bit = _flag_place(i)
        return F.count_if(has_id & (F.col(name).bitwiseAND(bit) != 0))

    return per_id.groupBy("customer_id").agg(
        F.count(id_col).alias(total),
        F.min("_first").alias(first),
        F.max("_last").alias(last),
        *[flagged(i).alias(name) for i, name in enumerate(flags)],
    )


def support_metrics(tickets: DataFrame) -> DataFrame:
    """Per customer: distinct tickets, first and last ticket day, and tickets seen at
    least once as RESOLVED, CLOSED and OPEN. A ticket seen under two statuses counts
    under both, so the three need not add up to the total; unknown or null statuses
    count only in the total."""
    flags = {name: F.col("ticket_status") == status for status, name in TICKET_STATUS_COLUMNS.items()}
    per_ticket = id_facts(tickets, "ticket_id", "ticket_date", flags)
    return customer_totals(
        per_ticket, "ticket_id", "ticket_counts", "first_ticket_date", "last_ticket_date", flags
    ).select(
        "customer_id",
        "ticket_counts",
        "first_ticket_date",
        "last_ticket_date",
        "resolved_tickets_count",
        "closed_tickets_count",
        "open_tickets_count",
    )


def engagement_metrics(events: DataFrame) -> DataFrame:
    """Per customer: distinct web events, first and last event day, and distinct
    events per known type and channel (0 when absent). Repeated events count once;
    unknown or null types and channels count only in the total. The column set is
    fixed whatever values occur."""
    flags = {name: F.col("event_type") == value for value, name in EVENT_TYPE_COLUMNS.items()}
    flags.update({name: F.col("channel") == value for value, name in CHANNEL_COLUMNS.items()})
    per_event = id_facts(events, "event_id", "event_date", flags)
    return customer_totals(
        per_event, "event_id", "web_events", "first_event_date", "last_event_date", flags
    ).select(
        "customer_id",
        "web_events",
        "first_event_date",
        "last_event_date",
        *EVENT_TYPE_COLUMNS.values(),
        *CHANNEL_COLUMNS.values(),
    )


def discovered_values(events: DataFrame, col: str) -> list[str]:
    """Sorted distinct non-null values of a column, each of which becomes a column."""
    return sorted(r[0] for r in events.where(F.col(col).isNotNull()).select(col).distinct().collect())


def engagement_pivot(events: DataFrame, types: list[str] | None = None, channels: list[str] | None = None) -> DataFrame:
    """Per customer, distinct events for every event type and channel, in columns named
    `type_` or `channel_` and the exact value.

    With `types` or `channels` left out, the values found in the data are used, the
    way a pivot without a value list works. Counts are 0 when absent, and the
    customer's total `web_events` counts every distinct event.
    """
    types = discovered_values(events, "event_type") if types is None else types
    channels = discovered_values(events, "channel") if channels is None else channels
    tests = {f"type_{t}": F.col("event_type") == t for t in types} | {f"channel_{c}": F.col("channel") == c for c in channels}
    flags = {f"_flag{i}": test for i, test in enumerate(tests.values())}  # values may hold dots and the like
    per_event = id_facts(events, "event_id", "event_date", flags)
    totals = customer_totals(per_event, "event_id", "web_events", "first_event_date", "last_event_date", flags)
    return totals.withColumnsRenamed(dict(zip(flags, tests)))


def payment_metrics(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Per customer, through the paid order: how many payments succeeded, failed and were
    refunded, and their amounts.

    Expects the silver tables. Rows with one payment id are copies and count once; a
    cancelled order counts; payments without a known order or customer are left out. A
    payment of another status counts in no column, but its customer has a row."""
    statuses = {"SUCCESS": "successful", "FAILED": "failed", "REFUNDED": "refunded"}
    owners = orders.where(F.col("customer_id").isNotNull()).select("order_id", "customer_id")
    once = payments.where(F.col("order_id").isNotNull()).dropDuplicates(["payment_id"])
    amount = F.coalesce("payment_amount", F.lit(0.0))
    paid = once.join(owners, "order_id").select(
        "customer_id", "payment_status", *(F.when(F.col("payment_status") == s, amount).alias(name) for s, name in statuses.items())
    )
    return paid.groupBy("customer_id").agg(
        *(F.count(name).alias(f"{name}_payments") for name in statuses.values()),
        *(F.coalesce(exact_sum(name), F.lit(0.0)).alias(f"{name}_amount") for name in statuses.values()),
    )


def order_status_mix(orders: DataFrame) -> DataFrame:
    """Per customer, orders and the share of them whose latest valid version is
    cancelled, pending, completed or delivered. Expects the silver orders; rows without
    an order or customer id are ignored."""
    status = norm("order_status")
    known = orders.where(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull())
    share = lambda s: (F.count_if(F.coalesce(status == s, F.lit(False))) / F.count("*")).alias(f"{s.lower()}_share")
    return known.groupBy("customer_id").agg(F.count("*").alias("n_orders"), *map(share, ("CANCELLED", "PENDING", "COMPLETED", "DELIVERED")))


def build_gold(silver: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The three gold tables as lazy DataFrames over the silver tables. Payments feed
    no gold table."""
    return {
        "gold_customer_orders": order_metrics(silver["silver_orders_active"]),
        "gold_customer_support": support_metrics(silver["silver_customer_support"]),
        "gold_customer_engagement": engagement_metrics(silver["silver_web_events"]),
    }
