"""Rounding, segments, both status rules and the assembled product."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clientele.functions.money import round_half_even
from clientele.functions.status import activity_status, recency_status, spend_segment
from clientele.operators import clean, metrics, product

from . import rows as R


def test_round_half_even_on_binary_values(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (8.345,), (2.5,), (-0.125,)], "x double")
    got = [r.y for r in df.select(round_half_even("x").alias("y")).collect()]
    assert got == [0.12, 1.01, 8.35, 2.5, -0.12]


def test_segment_thresholds(spark):
    spends = [100000.0, 99999.99, 75000.0, 74999.99, 50000.0, 49999.99, 25000.0, 24999.99, 0.0]
    df = spark.createDataFrame([(s,) for s in spends], "s double")
    got = [r.seg for r in df.select(spend_segment("s").alias("seg")).collect()]
    assert got == ["VIP", "HIGH_VALUE", "HIGH_VALUE", "FREQUENT", "FREQUENT", "REGULAR", "REGULAR",
                   "OCCASIONAL", "OCCASIONAL"]
    with pytest.raises(ValueError):
        spend_segment("s", (1.0, 2.0, 3.0, 4.0))


def test_status_boundaries(spark):
    df = spark.createDataFrame([(d,) for d in (-1, 29, 30, 89, 90, 91, 365, 366, None)], "d int")
    rows = df.select(recency_status(F.col("d")).alias("coded"), activity_status(F.col("d")).alias("doc")).collect()
    assert [r.coded for r in rows] == ["ACTIVE", "ACTIVE", "AT_RISK", "AT_RISK", "INACTIVE", "INACTIVE",
                                       "INACTIVE", "INACTIVE", "INACTIVE"]
    assert [r.doc for r in rows] == ["ACTIVE", "ACTIVE", "ACTIVE", "ACTIVE", "ACTIVE", "DORMANT", "DORMANT",
                                     "CHURNED", "NO_ACTIVITY"]


def _build(spark, as_of, rule="documented"):
    accounts = clean.dedup_customers(clean.standardise_customers(R.customers(spark, [
        R.account("C1"), R.account("C2"), R.account("C3"), R.account(None)])))
    o = clean.active_orders(clean.latest_orders(R.orders(spark, [
        ("O1", "C1", R.D(2026, 6, 1), 100000.004, "DELIVERED"),
        ("O2", "C1", R.D(2026, 6, 10), 0.001, "PENDING"),
        ("O3", "C2", R.D(2026, 6, 1), 500.0, "CANCELLED"),
        ("O4", "C9", R.D(2026, 6, 1), 900.0, "DELIVERED"),
    ])))
    t = clean.standardise_tickets(R.tickets(spark, [("T1", "C3", R.D(2025, 1, 1), "A", "OPEN")]))
    e = clean.standardise_web_events(R.events(spark, [("E1", "C3", R.D(2025, 9, 1), "LOGIN", "WEB")]))
    return product.customer_overview(accounts, metrics.order_metrics(o), metrics.support_metrics(t),
                                     metrics.engagement_metrics(e), as_of=as_of, status_rule=rule)


def test_overview_rows(spark):
    out = {r.customer_id: r for r in _build(spark, dt.date(2026, 7, 1)).collect()}
    assert set(out) == {"C1", "C2", "C3", None}
    c1 = out["C1"]
    assert (c1.total_orders, c1.total_spend, c1.customer_segment, c1.customer_activity_status) == (
        2, 100000.0, "VIP", "ACTIVE")
    assert c1.average_order_value == 50000.0
    c2 = out["C2"]
    assert (c2.total_orders, c2.total_spend, c2.average_order_value, c2.first_order_date) == (0, 0.0, 0.0, None)
    assert (c2.customer_segment, c2.customer_activity_status, c2.customer_status) == (
        "OCCASIONAL", "NO_ACTIVITY", "ACTIVE")
    c3 = out["C3"]
    assert (c3.open_tickets_count, c3.web_events, c3.customer_activity_status) == (1, 1, "DORMANT")


def test_coded_rule_replaces_account_status(spark):
    df = _build(spark, "2026-07-01", rule="coded")
    assert "customer_activity_status" not in df.columns and len(df.columns) == 16
    out = {r.customer_id: r.customer_status for r in df.collect()}
    assert out == {"C1": "ACTIVE", "C2": "INACTIVE", "C3": "INACTIVE", None: "INACTIVE"}


def test_future_activity_is_active(spark):
    out = {r.customer_id: r.customer_activity_status for r in _build(spark, dt.date(2026, 1, 1)).collect()}
    assert out["C1"] == "ACTIVE"


def test_unknown_rule_is_refused(spark):
    with pytest.raises(ValueError):
        _build(spark, "2026-07-01", rule="other")
