"""Timelines, open tickets, retention, orphan ids and status moves on made-up rows."""

from __future__ import annotations

import datetime as dt

from clientele.operators import activity
from clientele.operators.clean import build_silver

from . import rows as R

D = dt.date


def silver(spark, customers=(), orders=(), payments=(), tickets=(), events=()):
    return build_silver({
        "bronze_customers": R.customers(spark, list(customers)),
        "bronze_orders": R.orders(spark, list(orders)),
        "bronze_payments": R.payments(spark, list(payments)),
        "bronze_customer_support": R.tickets(spark, list(tickets)),
        "bronze_web_events": R.events(spark, list(events)),
    })


def found(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_orphan_ids_match_only_one_account(spark):
    tables = silver(
        spark,
        customers=[R.account("C1"), R.account("C2"), R.account("c2"), R.account(None), R.account("Cß3")],
        orders=[("O1", "c1", D(2026, 1, 1), 5.0, "PENDING"), ("O2", "C1", D(2026, 1, 1), 5.0, "PENDING"), ("O3", None, None, 5.0, None)],
        tickets=[("T1", "\tC1 ", None, None, "OPEN")] * 2 + [("T2", " c2", None, None, "OPEN"), ("T3", "C9", None, None, None)],
        events=[("E1", "c1", None, None, None), ("E2", "css3\n", None, None, None), ("E3", " ", None, None, None)],
    )
    assert found(activity.match_orphan_ids(tables)) == sorted([
        ("c1", "C1", 1, 0, 1),
        ("\tC1 ", "C1", 0, 2, 0),
        (" c2", None, 0, 1, 0),  # C2 and c2 are both meant
        ("C9", None, 0, 1, 0),
        ("css3\n", "Cß3", 0, 0, 1),
        (" ", None, 0, 0, 1),
    ], key=repr)


def test_open_tickets(spark):
    day = D(2026, 7, 1)
    rows = {
        "closed later": [(D(2026, 6, 1), "OPEN"), (D(2026, 6, 3), "CLOSED")],
        "reopened": [(D(2026, 6, 1), "OPEN"), (D(2026, 6, 3), "CLOSED"), (D(2026, 6, 9), "OPEN")],
        "both on its last day": [(D(2026, 6, 9), "CLOSED"), (D(2026, 6, 9), "OPEN"), (None, "OPEN")],
        "undated": [(None, "OPEN"), (None, None)],
        "closed on a date, open without": [(None, "OPEN"), (D(2026, 6, 9), "CLOSED")],
        "from tomorrow": [(D(2026, 7, 2), "OPEN"), (D(2026, 7, 2), "OPEN")],
        "without a status": [(D(2026, 7, 2), None)],
    }
    tickets = R.tickets(spark, [(t, "C1", date, "ACCOUNT", status) for t, seen in rows.items() for date, status in seen]
                        + [("T", None, day, None, "OPEN"), ("T", "C7", day, None, "OPEN"), ("T", "C1", day, None, "CLOSED")])
    columns = "customer_id string, first_name string, last_name string, email string, phone string, total_orders long, last_order_date date, customer_segment string, customer_activity_status string"
    overview = spark.createDataFrame([("C1", "Ann", "Lee", "a@x.test", "01", 3, None, "VIP", "ACTIVE"), (None, "No", "Id", "", "", 0, None, "", "")], columns)
    calls = {(r.ticket_id, r.customer_id): (r.days_open, r.first_name, r.total_orders) for r in activity.support_call_list(tickets, overview, day).collect()}
    assert calls == {
        ("reopened", "C1"): (30, "Ann", 3),
        ("both on its last day", "C1"): (22, "Ann", 3),
        ("undated", "C1"): (None, "Ann", 3),
        ("from tomorrow", "C1"): (-1, "Ann", 3),
        ("T", None): (0, None, None),
        ("T", "C7"): (0, None, None),
    }


def test_cohorts(spark):
    orders = [
        ("O1", "C1", D(2025, 11, 30), 10.0), ("O2", "C1", D(2025, 12, 1), 0.1), ("O3", "C1", D(2025, 12, 31), 0.2), ("O4", "C1", D(2026, 12, 1), 1.0),
        ("O5", "C2", D(2025, 11, 1), 1.0), ("O6", "C3", D(2025, 12, 5), 7.0), ("O7", None, D(2020, 1, 1), 1.0), ("O8", "C4", None, 1.0),
    ]
    active = silver(spark, orders=[(*o, "COMPLETED") for o in orders] + [("O9", "C3", D(2025, 1, 1), 9.0, "cancelled ")])["silver_orders_active"]
    assert found(activity.order_cohort_retention(active)) == sorted([
        (D(2025, 11, 1), 0, 2, 11.0, 1.0),
        (D(2025, 11, 1), 1, 1, 0.3, 0.5),
        (D(2025, 11, 1), 13, 1, 1.0, 0.5),
        (D(2025, 12, 1), 0, 1, 7.0, 1.0),
    ], key=repr)


def test_timeline(spark):
    day = D(2026, 1, 1)
    tables = silver(
        spark,
        customers=[R.account("C1"), R.account(None)],
        orders=[("O1", "C1", day, 5.0, " cancelled"), ("O2", "C8", day, 5.0, "PENDING"), (None, "C1", day, 1.0, None)],
        payments=[("P1", "O1", None, 5.0, "success")] * 2 + [("P2", "O2", day, 5.0, "SUCCESS"), ("P3", None, day, 5.0, "SUCCESS"), ("P4", "O9", day, 1.0, None)],
        tickets=[("T1", "C1", day, None, "OPEN"), ("T1", "C1", day, "PAYMENT", "open "), ("T1", "C1", day, None, "CLOSED"), ("T2", None, day, None, "OPEN")],
        events=[("E1", "C1", day, "LOGIN", "WEB"), ("E1", "C1", day, "LOGIN", "EMAIL"), ("E2", " C1", day, "LOGIN", "WEB")],
    )
    assert found(activity.customer_timeline(tables)) == sorted([
        ("C1", day, "ORDER", "O1", "CANCELLED", 5.0),
        ("C1", day, "ORDER", None, None, 1.0),
        ("C1", None, "PAYMENT", "P1", "SUCCESS", 5.0),
        ("C1", day, "TICKET", "T1", "OPEN", None),
        ("C1", day, "TICKET", "T1", "CLOSED", None),
        ("C1", day, "EVENT", "E1", "LOGIN", None),
    ], key=repr)


def test_status_moves(spark):
    of = lambda rows: spark.createDataFrame(rows, "customer_id string, customer_activity_status string")
    earlier = of([("C1", "ACTIVE"), ("C2", "ACTIVE"), ("C3", "NO_ACTIVITY"), (None, "ACTIVE")])
    later = of([("C1", "DORMANT"), ("C2", "ACTIVE"), ("C3", "ACTIVE"), ("C4", "ACTIVE"), (None, "CHURNED")])
    moves = {(r[0], r[1]): (r[2], r[3]) for r in activity.status_transitions(earlier, later).collect()}
    assert len(moves) == 20 and sum(n for n, _ in moves.values()) == 4
    assert {k: v for k, v in moves.items() if v[0]} == {
        ("ACTIVE", "DORMANT"): (1, 0.5), ("ACTIVE", "ACTIVE"): (1, 0.5), ("NO_ACTIVITY", "ACTIVE"): (1, 1.0), ("NEW", "ACTIVE"): (1, 1.0),
    }
    assert all(share == 0 for n, share in moves.values() if n == 0)
