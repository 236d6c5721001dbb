"""Payments against orders, and monthly figures by region, on rows with known results."""

from __future__ import annotations

import re

from clientele.operators import clean, management

from . import rows as R


def test_payment_reconciliation(spark):
    day = R.D(2026, 1, 1)
    orders = R.orders(spark, [(f"O{i}", "C1", day, 10.0, s) for i, s in enumerate(["PENDING", "COMPLETED", " cancelled", None, "DELIVERED"])] + [(None, "C1", day, 5.0, "PENDING")])
    payments = R.payments(spark, [
        ("P0", "O0", day, 10.004, "SUCCESS"), ("P0", "O0", day, 10.004, "SUCCESS"),
        ("P1", "O1", day, 10.0, "FAILED"), ("P2", "O2", day, 10.0, "success "),
        ("P3", "O3", day, 4.0, "SUCCESS"), ("P4", "O3", day, None, "SUCCESS"),
        ("P5", "O9", day, 1.0, "SUCCESS"), ("P6", None, day, 2.0, "SUCCESS"), ("P7", None, day, 3.0, "SUCCESS"),
    ])
    got = management.payment_reconciliation(clean.latest_orders(orders), clean.standardise_payments(payments)).collect()
    assert {r.order_id: (r.due, r.paid, r.result) for r in got} == {
        "O0": (10, 10.004, "SETTLED"), "O1": (10, 0, "UNPAID"), "O2": (0, 10, "OVERPAID"), "O3": (10, 4, "UNDERPAID"),
        "O4": (10, 0, "UNPAID"), "O9": (None, 1, "NO_ORDER"), None: (None, 5, "NO_ORDER"),
    }
    assert len(got) == 7


def test_regional_monthly_report(spark):
    jan, feb = R.D(2026, 1, 15), R.D(2026, 2, 1)
    silver = clean.build_silver({
        "bronze_customers": R.customers(spark, [R.account("C1", jan, state="Tarsk"), R.account("C2", None, state="Tarsk")]),
        "bronze_orders": R.orders(spark, [("O1", "C1", jan, 2.5, "PENDING"), ("O2", "C2", jan, 1.5, "PENDING"), ("O3", "C9", None, 4.0, "PENDING")]),
        "bronze_payments": R.payments(spark, []),
        # One ticket under two customers of a region counts once there, and once in each month.
        "bronze_customer_support": R.tickets(spark, [("T1", "C1", jan, "A", "OPEN"), ("T1", "C2", jan, "A", "OPEN"), ("T1", "C1", feb, "A", "CLOSED")]),
        "bronze_web_events": R.events(spark, [("E1", None, feb, "LOGIN", "WEB"), (None, "C1", feb, "LOGIN", "WEB")]),
    })
    got = {(r.month, r.region): tuple(r)[2:] for r in management.regional_monthly_report(silver).collect()}
    assert got == {
        (R.D(2026, 1, 1), "TARSK"): (1, 2, 2, 4.0, 1, 0),
        (None, "TARSK"): (1, 0, 0, 0.0, 0, 0),
        (None, None): (0, 1, 1, 4.0, 0, 0),
        (feb, "TARSK"): (0, 1, 0, 0.0, 1, 0),
        (feb, None): (0, 0, 0, 0.0, 0, 1),
    }


def test_activity_is_counted_by_customer_and_month_before_the_region_is_looked_up(spark, capsys):
    silver = clean.build_silver({
        "bronze_customers": R.customers(spark, []), "bronze_orders": R.orders(spark, []), "bronze_payments": R.payments(spark, []),
        "bronze_customer_support": R.tickets(spark, []), "bronze_web_events": R.events(spark, [("E1", "C1", R.D(2026, 1, 1), "LOGIN", "WEB")]),
    })
    management.regional_monthly_report(silver).explain()
    assert re.search(r"keys=\[customer_id#\d+, month#\d+\]", capsys.readouterr().out)
