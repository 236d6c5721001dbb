"""What customers did and when: timelines, open tickets, retention, moves between statuses,
and activity under ids that no account has."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientele.functions.status import ACTIVITY_STATUSES
from clientele.functions.text import norm
from clientele.operators.product import resolve_as_of

#: The status that stands for accounts an earlier snapshot lacks.
NEW = "NEW"

CALL_LIST_COLUMNS = (
    "first_name", "last_name", "email", "phone", "total_orders", "last_order_date", "customer_segment", "customer_activity_status",
)


def customer_timeline(silver: Mapping[str, DataFrame]) -> DataFrame:
    """The history of every known account: its orders (cancelled ones too), the payments
    of its orders, its tickets and its web events, as customer_id, activity_date, kind,
    activity_id, status and amount.

    Rows that are equal in all of these appear once, so a ticket seen under two statuses
    has two. Null dates, statuses and amounts stay. Ids must equal an account's exactly;
    payments without an order are left out."""
    orders, payments = silver["silver_orders"], silver["silver_payments"]
    tickets, events = silver["silver_customer_support"], silver["silver_web_events"]

    def of(rows: DataFrame, kind: str, key: str, date: str, status: Column, amount: Column) -> DataFrame:
        return rows.select(
            "customer_id", F.col(date).alias("activity_date"), F.lit(kind).alias("kind"), F.col(key).alias("activity_id"),
            status.alias("status"), amount.cast("double").alias("amount"),
        )

    paid = payments.join(orders.select("order_id", "customer_id"), "order_id")
    parts = [
        of(orders, "ORDER", "order_id", "order_date", norm("order_status"), F.col("order_amount")),
        of(paid, "PAYMENT", "payment_id", "payment_date", F.col("payment_status"), F.col("payment_amount")),
        of(tickets, "TICKET", "ticket_id", "ticket_date", F.col("ticket_status"), F.lit(None)),
        of(events, "EVENT", "event_id", "event_date", F.col("event_type"), F.lit(None)),
    ]
    accounts = silver["silver_customers_dedup"].select("customer_id")
    return reduce(DataFrame.unionByName, parts).distinct().join(accounts, "customer_id", "left_semi")


def support_call_list(tickets: DataFrame, overview: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Every ticket still open, with the customer's contact data and standing from
    `overview`, the stored product.

    A ticket of a customer (a null id is a value of its own) is open if a row of its
    latest date says OPEN; a missing date is before any other. days_open counts from its
    first date to `as_of`: negative for later dates, null without any. Tickets of unknown
    customers stay, without the customer's columns."""
    latest = F.max(F.struct("ticket_date", F.coalesce(F.col("ticket_status") == "OPEN", F.lit(False)).alias("open")))
    found = tickets.groupBy("ticket_id", "customer_id").agg(latest.alias("latest"), F.min("ticket_date").alias("first")).where("latest.open")
    days = F.datediff(F.lit(resolve_as_of(as_of)), "first").cast("long")
    return found.select("ticket_id", "customer_id", days.alias("days_open")).join(overview.select("customer_id", *CALL_LIST_COLUMNS), "customer_id", "left").select(
        "ticket_id", "customer_id", "days_open", *CALL_LIST_COLUMNS
    )


def order_cohort_retention(active_orders: DataFrame) -> DataFrame:
    """Customers by the month of their first order (cohort_month), and how many of them
    ordered, and for how much, in that and each later month (month_number 0, 1, ...).
    retention is their share of the cohort, so it is 1 for month 0. Orders without a
    customer or a date don't count; months without orders have no row."""
    month = F.trunc("order_date", "month")
    monthly = active_orders.where("customer_id IS NOT NULL AND order_date IS NOT NULL").groupBy("customer_id", month.alias("month"))
    monthly = monthly.agg(F.sum(F.col("order_amount").cast("decimal(38,10)")).alias("spend"))
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    number = F.months_between("month", "cohort_month").cast("long")
    found = monthly.withColumn("cohort_month", cohort).groupBy("cohort_month", number.alias("month_number"))
    found = found.agg(F.count("*").alias("customers"), F.sum("spend").cast("double").alias("spend"))
    everyone = F.max("customers").over(Window.partitionBy("cohort_month"))  # all of them ordered in month 0
    return found.withColumn("retention", F.col("customers") / everyone)


def clean_id(col: Column | str) -> Column:
    """An id without white space of any kind around it, in upper case."""
    return F.upper(F.regexp_replace(col, r"(?U)^\s+|\s+$", ""))


def match_orphan_ids(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Customer ids in orders, tickets and web events that equal no account's, with the
    account that each most likely means: the only one whose id is the same but for case and
    surrounding white space. matched_customer_id is null where there is none or more than
    one. order_rows, ticket_rows and event_rows say how many rows carry the id."""
    kinds = {"order_rows": "silver_orders", "ticket_rows": "silver_customer_support", "event_rows": "silver_web_events"}
    rows = [silver[table].where("customer_id IS NOT NULL").select("customer_id", F.lit(name).alias("kind")) for name, table in kinds.items()]
    ids = reduce(DataFrame.unionByName, rows).groupBy("customer_id").agg(*(F.count_if(F.col("kind") == name).alias(name) for name in kinds))
    accounts = silver["silver_customers_dedup"].select("customer_id")
    unknown = ids.join(accounts, "customer_id", "left_anti").withColumn("form", clean_id("customer_id"))
    meant = accounts.groupBy(clean_id("customer_id").alias("form")).agg(F.min("customer_id").alias("matched_customer_id"), F.count("customer_id").alias("n"))
    return unknown.join(meant.where("n = 1").drop("n"), "form", "left").select("customer_id", "matched_customer_id", *kinds)


def status_transitions(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """How many customers moved from each activity status to each other between two
    snapshots of customer_overview: n_customers, and share, their part of all that left
    from_status (0 when there are none). Every pair of statuses has a row; accounts that
    only the later snapshot has come from NEW. Accounts without an id don't count."""
    status = "customer_activity_status"
    before = earlier.select("customer_id", F.col(status).alias("from_status"))
    moves = later.where("customer_id IS NOT NULL").select("customer_id", F.col(status).alias("to_status")).join(before, "customer_id", "left")
    moves = moves.groupBy(F.coalesce("from_status", F.lit(NEW)).alias("from_status"), "to_status").agg(F.count("*").alias("n"))
    names = lambda values, name: F.explode(F.array(*map(F.lit, values))).alias(name)
    pairs = later.sparkSession.range(1).select(names([*ACTIVITY_STATUSES, NEW], "from_status")).select("from_status", names(ACTIVITY_STATUSES, "to_status"))
    counted = pairs.join(moves, ["from_status", "to_status"], "left").withColumn("n_customers", F.coalesce("n", F.lit(0)))
    everyone = F.sum("n_customers").over(Window.partitionBy("from_status"))
    share = F.when(everyone > 0, F.col("n_customers") / everyone).otherwise(0.0)
    return counted.select("from_status", "to_status", "n_customers", share.alias("share"))
