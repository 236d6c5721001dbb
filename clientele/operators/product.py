"""The published product, `customer_overview`: one row per account.

The three gold tables are keyed by customer and come out of aggregations that
already hash-partition them by `customer_id`, as the deduplicated accounts are;
the left joins therefore line up partitions without further shuffles. No broadcast
is forced, since every input grows with the number of customers; Spark broadcasts
a side only when its measured size is under `spark.sql.autoBroadcastJoinThreshold`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientele.functions.money import round_half_even
from clientele.functions.status import (
    SEGMENT_THRESHOLDS,
    activity_status,
    recency_status,
    spend_segment,
)

IDENTITY_COLUMNS = ("customer_id", "first_name", "last_name", "email", "phone", "customer_status")

OVERVIEW_COLUMNS = (
    *IDENTITY_COLUMNS,
    "total_orders",
    "total_spend",
    "average_order_value",
    "first_order_date",
    "last_order_date",
    "open_tickets_count",
    "resolved_tickets_count",
    "closed_tickets_count",
    "web_events",
    "customer_segment",
    "customer_activity_status",
)

# Status rules: "documented" keeps the account status and adds the four-value
# activity status; "coded" replaces the account status with the 30/90-day recency
# status and has no activity column.
STATUS_RULES = ("documented", "coded")


def resolve_as_of(as_of: dt.date | str | None) -> dt.date:
    """The reporting day, fixed once per run: a date, an ISO string, or today."""
    if as_of is None:
        return dt.date.today()
    if isinstance(as_of, dt.datetime):
        return as_of.date()
    if isinstance(as_of, dt.date):
        return as_of
    return dt.date.fromisoformat(as_of)


def attach_metrics(base: DataFrame, *metrics: DataFrame, key: str = "customer_id") -> DataFrame:
    """Left-join metric tables onto a base table by equal key: every base row stays,
    metric rows of unknown keys go, and a null key matches nothing."""
    out = base
    for m in metrics:
        out = out.join(m, on=key, how="left")
    return out


COUNT_COLUMNS = ("total_orders", "open_tickets_count", "resolved_tickets_count", "closed_tickets_count", "web_events")
MONEY_COLUMNS = ("total_spend", "average_order_value")
ACTIVITY_DATE_COLUMNS = ("last_order_date", "last_ticket_date", "last_event_date")


def last_activity(*date_cols: str) -> Column:
    """The latest of the given dates, skipping nulls; null when all are null."""
    return F.greatest(*[F.col(c) for c in (date_cols or ACTIVITY_DATE_COLUMNS)])


def fill_metrics(
    df: DataFrame, counts: Sequence[str] = COUNT_COLUMNS, money: Sequence[str] = MONEY_COLUMNS, scale: int = 2
) -> DataFrame:
    """Missing counts become 0 (as BIGINT); missing money becomes 0 and all money is
    rounded to `scale` decimals, halves to even. Dates are left as they are."""
    replaced = {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in counts}
    replaced.update({c: round_half_even(F.coalesce(F.col(c), F.lit(0.0)), scale) for c in money})
    return df.withColumns(replaced)


def customer_activity_dates(
    customers: DataFrame,
    order_metrics: DataFrame,
    support_metrics: DataFrame,
    engagement_metrics: DataFrame,
) -> DataFrame:
    """Per account: last active order, last ticket, last web event and the latest of
    the three (nulls skipped; null when all are null)."""
    joined = attach_metrics(
        customers.select("customer_id"),
        order_metrics.select("customer_id", "last_order_date"),
        support_metrics.select("customer_id", "last_ticket_date"),
        engagement_metrics.select("customer_id", "last_event_date"),
    )
    return joined.select(
        "customer_id",
        "last_order_date",
        "last_ticket_date",
        "last_event_date",
        last_activity().alias("last_activity_date"),
    )


def spend_segments(
    customers: DataFrame,
    order_metrics: DataFrame,
    thresholds: Sequence[float] = SEGMENT_THRESHOLDS,
) -> DataFrame:
    """Per account: spend rounded to cents (0 without orders) and its value segment."""
    joined = attach_metrics(customers.select("customer_id"), order_metrics.select("customer_id", "total_spend"))
    spend = round_half_even(F.coalesce(F.col("total_spend"), F.lit(0.0)))
    return joined.select("customer_id", spend.alias("total_spend")).withColumn(
        "customer_segment", spend_segment("total_spend", thresholds)
    )


def customer_overview(
    customers: DataFrame,
    order_metrics: DataFrame,
    support_metrics: DataFrame,
    engagement_metrics: DataFrame,
    as_of: dt.date | str | None = None,
    status_rule: str = "documented",
    thresholds: Sequence[float] = SEGMENT_THRESHOLDS,
) -> DataFrame:
    """Assemble the product from the deduplicated accounts and the gold tables.

    Missing counts become 0; spend and mean order value become 0 when missing and are
    rounded to cents, halves to even; order dates stay null. The segment uses the
    rounded spend. Days since the latest order, ticket or event decide the status
    under `status_rule` (see `STATUS_RULES`), counted to `as_of`.
    """
    if status_rule not in STATUS_RULES:
        raise ValueError(f"status_rule must be one of {STATUS_RULES}, got {status_rule!r}")
    day = resolve_as_of(as_of)
    joined = attach_metrics(
        customers.select(*IDENTITY_COLUMNS),
        order_metrics.select(
            "customer_id", "total_orders", "total_spend", "average_order_value", "first_order_date", "last_order_date"
        ),
        support_metrics.select(
            "customer_id", "open_tickets_count", "resolved_tickets_count", "closed_tickets_count", "last_ticket_date"
        ),
        engagement_metrics.select("customer_id", "web_events", "last_event_date"),
    )
    filled = (
        fill_metrics(joined)
        .withColumn("_days", F.datediff(F.lit(day), last_activity()))
        .withColumn("customer_segment", spend_segment("total_spend", thresholds))
    )
    if status_rule == "documented":
        out = filled.withColumn("customer_activity_status", activity_status(F.col("_days")))
        return out.select(*OVERVIEW_COLUMNS)
    out = filled.withColumn("customer_status", recency_status(F.col("_days")))
    return out.select(*OVERVIEW_COLUMNS[:-1])
