"""Figures for management and finance: what was paid for each order, and months by region."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.functions.money import EXACT_MONEY, exact_sum
from clientele.functions.text import norm


def payment_reconciliation(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """What each order costs (due) and what was successfully paid for it (paid), with the
    result SETTLED, UNPAID, UNDERPAID, OVERPAID, or NO_ORDER for payments whose order is
    unknown. Expects the silver tables.

    A cancelled order is due nothing, so money kept for it shows as OVERPAID. Rows with one
    payment id are copies and count once; less than half a cent of difference is none. All
    payments without an order id share one row."""
    success = F.when(F.col("payment_status") == "SUCCESS", F.col("payment_amount"))
    paid = payments.dropDuplicates(["payment_id"]).groupBy("order_id").agg(exact_sum(F.coalesce(success, F.lit(0.0))).alias("paid"))
    cancelled = F.coalesce(norm("order_status") == "CANCELLED", F.lit(False))
    due = orders.where("order_id IS NOT NULL").select("order_id", "customer_id", F.when(cancelled, 0.0).otherwise(F.col("order_amount")).alias("due"))
    both = due.join(paid, "order_id", "full").withColumn("paid", F.coalesce("paid", F.lit(0.0)))
    result = (
        F.when(F.col("due").isNull(), "NO_ORDER")
        .when(F.abs(F.col("paid") - F.col("due")) < 0.005, "SETTLED")
        .when(F.col("paid") == 0, "UNPAID")
        .when(F.col("paid") < F.col("due"), "UNDERPAID")
        .otherwise("OVERPAID")
    )
    return both.select("order_id", "customer_id", "due", "paid", result.alias("result"))


def regional_monthly_report(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Per month and home region (the account's state): new accounts, active customers,
    active orders and their spend, tickets and web events.

    Each row counts in the month of its own date, so a ticket with rows in two months
    counts in both. Rows without a date have a null month; those of unknown customers a
    null region. Expects the silver tables: an order has one row, and web events with one id
    are copies. So both are counted by customer and month before the region is looked up,
    and a very active customer reaches the join as few rows. Only tickets, which can name
    several customers, keep their ids until then."""
    month = lambda date: F.trunc(date, "month").alias("month")
    one = lambda key: F.col(key).isNotNull().cast("long")
    accounts = silver["silver_customers_dedup"].withColumnRenamed("state", "region")
    orders = silver["silver_orders_active"].select(
        "customer_id", month("order_date"), one("order_id").alias("orders"), F.col("order_amount").cast(EXACT_MONEY).alias("spend")
    )
    tickets = silver["silver_customer_support"].select("customer_id", month("ticket_date"), "ticket_id").distinct()
    events = silver["silver_web_events"].select("customer_id", month("event_date"), "event_id").distinct()
    activity = orders.unionByName(tickets.drop("ticket_id"), allowMissingColumns=True).unionByName(
        events.select("customer_id", "month", one("event_id").alias("web_events")), allowMissingColumns=True
    )
    sums = lambda *names: [F.sum(name).alias(name) for name in names]
    monthly = activity.groupBy("customer_id", "month").agg(*sums("orders", "spend", "web_events")).withColumn("active_customers", one("customer_id"))
    located = monthly.unionByName(tickets, allowMissingColumns=True).join(accounts.select("customer_id", "region"), "customer_id", "left")
    new = accounts.select(month("registration_date"), "region", F.lit(1).cast("long").alias("new_accounts"))
    once = located.drop("customer_id").unionByName(new, allowMissingColumns=True).groupBy("month", "region", "ticket_id")
    once = once.agg(*sums("new_accounts", "active_customers", "orders", "spend", "web_events"))
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
    return once.groupBy("month", "region").agg(
        total("new_accounts"),
        total("active_customers"),
        total("orders"),
        F.coalesce(F.sum("spend").cast("double"), F.lit(0.0)).alias("spend"),
        F.count("ticket_id").alias("tickets"),
        total("web_events"),
    )
