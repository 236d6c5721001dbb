"""Declared schemas of the five raw sources and the names of their bronze tables.

Every column is nullable and ids stay text, so phone numbers keep their leading
zeros and padded ids survive loading unchanged.
"""

from __future__ import annotations

from pyspark.sql import types as T

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("registration_date", T.DateType()),
        T.StructField("customer_status", T.StringType()),
    ]
)

ORDERS = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("order_amount", T.DoubleType()),
        T.StructField("order_status", T.StringType()),
    ]
)

PAYMENTS = T.StructType(
    [
        T.StructField("payment_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("payment_date", T.DateType()),
        T.StructField("payment_amount", T.DoubleType()),
        T.StructField("payment_status", T.StringType()),
    ]
)

TICKETS = T.StructType(
    [
        T.StructField("ticket_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("ticket_date", T.DateType()),
        T.StructField("category", T.StringType()),
        T.StructField("ticket_status", T.StringType()),
    ]
)

WEB_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("channel", T.StringType()),
    ]
)

# Raw source name -> declared schema.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "customers": CUSTOMERS,
    "customer_orders": ORDERS,
    "payments": PAYMENTS,
    "support_tickets": TICKETS,
    "web_events": WEB_EVENTS,
}

# Bronze table name -> the raw source it is loaded from, in load order.
BRONZE_SOURCES: dict[str, str] = {
    "bronze_customers": "customers",
    "bronze_orders": "customer_orders",
    "bronze_payments": "payments",
    "bronze_customer_support": "support_tickets",
    "bronze_web_events": "web_events",
}

SILVER_TABLES = (
    "silver_customers",
    "silver_customers_dedup",
    "silver_orders",
    "silver_orders_active",
    "silver_payments",
    "silver_customer_support",
    "silver_web_events",
)

GOLD_TABLES = ("gold_customer_orders", "gold_customer_support", "gold_customer_engagement")

PRODUCT_TABLE = "customer_overview"

# Every table a refresh writes, in build order.
ALL_TABLES = (*BRONZE_SOURCES, *SILVER_TABLES, *GOLD_TABLES, PRODUCT_TABLE)


def layer_of(table_name: str) -> str:
    """Layer of a table from its name prefix; the product has a layer of its own."""
    for prefix in ("bronze", "silver", "gold"):
        if table_name.startswith(prefix + "_"):
            return prefix
    return table_name
