"""Small hand-made source tables for the edge-case tests. All names, e-mails and
phone numbers are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from clientele.sources.schemas import CUSTOMERS, ORDERS, PAYMENTS, TICKETS, WEB_EVENTS

D = dt.date


def customers(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, CUSTOMERS)


def orders(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, ORDERS)


def payments(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, PAYMENTS)


def tickets(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, TICKETS)


def events(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, WEB_EVENTS)


def account(cid, date=D(2024, 1, 1), first="Ann", last="Lee", email="ann@x.test", phone="0123456789",
            state="Tarsk", status="ACTIVE"):
    return (cid, first, last, email, phone, state, date, status)
