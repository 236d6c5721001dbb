"""Gold metrics on hand-made rows, and the shape of their plans."""

from __future__ import annotations

from clientele.operators import clean, metrics

from . import rows as R


def test_order_metrics_null_ids(spark):
    active = R.orders(
        spark,
        [
            ("O1", "C1", R.D(2025, 1, 1), 10.0, "PENDING"),
            (None, "C1", R.D(2025, 1, 5), 5.0, "PENDING"),
            ("O2", None, R.D(2025, 1, 1), 7.0, "PENDING"),
        ],
    )
    rows = metrics.order_metrics(active).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.customer_id, r.total_orders, r.total_spend, r.average_order_value) == ("C1", 1, 15.0, 7.5)
    assert (r.first_order_date, r.last_order_date) == (R.D(2025, 1, 1), R.D(2025, 1, 5))


def test_spend_is_exact_whatever_the_partitioning(spark):
    amounts = [0.1] * 10 + [1e12, -1e12, 0.0001]
    active = R.orders(spark, [(f"O{i}", "C1", R.D(2025, 1, 1), a, "PENDING") for i, a in enumerate(amounts)])
    for parts in (1, 3, 13):
        r = metrics.order_metrics(active.repartition(parts)).collect()[0]
        assert r.total_spend == 1.0001


def test_ticket_under_two_statuses(spark):
    t = clean.standardise_tickets(
        R.tickets(
            spark,
            [
                ("T1", "C1", R.D(2025, 1, 1), "PAYMENT", "open"),
                ("T1", "C1", R.D(2025, 2, 1), "PAYMENT", "CLOSED"),
                ("T1", "C1", R.D(2025, 2, 1), "PAYMENT", "CLOSED"),
                ("T2", "C1", R.D(2024, 12, 1), "PAYMENT", "ESCALATED"),
                ("T3", "C1", None, "PAYMENT", None),
            ],
        )
    )
    r = metrics.support_metrics(t).collect()[0]
    assert (r.ticket_counts, r.open_tickets_count, r.closed_tickets_count, r.resolved_tickets_count) == (3, 1, 1, 0)
    assert (r.first_ticket_date, r.last_ticket_date) == (R.D(2024, 12, 1), R.D(2025, 2, 1))


def test_engagement_counts(spark):
    e = clean.standardise_web_events(
        R.events(
            spark,
            [
                ("E1", "C1", R.D(2026, 1, 1), "login", "web"),
                ("E1", "C1", R.D(2026, 1, 1), "login", "web"),
                ("E2", "C1", R.D(2026, 1, 2), "CHECKOUT", "KIOSK"),
                ("E3", "C1", R.D(2026, 1, 3), None, " Mobile"),
                ("E4", None, R.D(2026, 1, 3), "LOGIN", "WEB"),
            ],
        )
    )
    r = metrics.engagement_metrics(e).collect()[0].asDict()
    assert r["web_events"] == 3
    assert r["login_events"] == 1 and r["cart_events"] == 0
    assert r["web_channel_events"] == 1 and r["mobile_events"] == 1 and r["email_events"] == 0
    assert (r["first_event_date"], r["last_event_date"]) == (R.D(2026, 1, 1), R.D(2026, 1, 3))


def test_discovered_pivot_matches_brute_force(spark):
    raw = [
        ("E1", "C1", R.D(2026, 1, 1), "LOGIN", "WEB"),
        ("E1", "C1", R.D(2026, 1, 1), "LOGIN", "WEB"),
        ("E2", "C1", R.D(2026, 1, 2), "CHECKOUT", "KIOSK"),
        ("E3", "C2", R.D(2026, 1, 3), None, "MOBILE"),
        ("E4", "C2", R.D(2026, 1, 4), "LOGIN", None),
    ]
    out = {r.customer_id: r.asDict() for r in metrics.engagement_pivot(R.events(spark, raw)).collect()}
    expected = {}
    for eid, cid, _, typ, ch in set(raw):
        d = expected.setdefault(cid, {"web_events": set()})
        d["web_events"].add(eid)
        if typ:
            d.setdefault(f"type_{typ}", set()).add(eid)
        if ch:
            d.setdefault(f"channel_{ch}", set()).add(eid)
    cols = {"type_LOGIN", "type_CHECKOUT", "channel_WEB", "channel_KIOSK", "channel_MOBILE"}
    for cid, d in expected.items():
        for col in cols | {"web_events"}:
            assert out[cid][col] == len(d.get(col, ())), (cid, col)


def test_discovered_pivot_keeps_values_apart(spark):
    raw = [(f"E{i}", "C1", None, typ, "WEB") for i, typ in enumerate(("WEB", "购买", "浏览", "A.B", "A B"))]
    row = metrics.engagement_pivot(R.events(spark, raw)).collect()[0].asDict()
    assert all(row[f"type_{typ}"] == 1 for *_, typ, _ in raw) and row["channel_WEB"] == 5


def test_payments_count_through_the_order(spark):
    orders = R.orders(spark, [("O1", "C1", None, 1.0, "CANCELLED"), ("O2", None, None, 1.0, "X"), ("O3", "C2", None, 1.0, "X")])
    paid = [("P1", "O1", 5.0, "SUCCESS"), ("P1", "O1", 5.0, "SUCCESS"), ("P2", "O1", None, "FAILED"), ("P3", "O2", 1.0, "SUCCESS"),
            ("P4", "O9", 1.0, "SUCCESS"), ("P5", None, 1.0, "SUCCESS"), ("P6", "O3", 2.0, None), ("P7", "O1", 0.1, "SUCCESS")]
    payments = spark.createDataFrame(paid, "payment_id string, order_id string, payment_amount double, payment_status string")
    rows = sorted(map(tuple, metrics.payment_metrics(payments, orders).collect()))
    assert rows == [("C1", 2, 1, 0, 5.1, 0.0, 0.0), ("C2", 0, 0, 0, 0.0, 0.0, 0.0)]


def test_order_status_shares(spark):
    orders = R.orders(spark, [("O1", "C1", None, 1.0, " cancelled"), ("O2", "C1", None, 1.0, None), (None, "C1", None, 1.0, "PENDING"), ("O3", None, None, 1.0, "X")])
    assert list(map(tuple, metrics.order_status_mix(orders).collect())) == [("C1", 2, 0.5, 0.0, 0.0, 0.0)]


def test_gold_plans_have_no_expand_or_join(spark):
    e = clean.standardise_web_events(R.events(spark, [("E1", "C1", R.D(2026, 1, 1), "LOGIN", "WEB")]))
    t = clean.standardise_tickets(R.tickets(spark, [("T1", "C1", R.D(2026, 1, 1), "A", "OPEN")]))
    for df in (metrics.engagement_metrics(e), metrics.support_metrics(t)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Expand" not in plan
        assert "Join" not in plan
        assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_flags_of_an_event_take_one_number(spark):
    e = R.events(spark, [("E1", "C1", R.D(2025, 1, 1), "LOGIN", "WEB"), ("E1", "C1", R.D(2025, 1, 2), "CART", "WEB")])
    flags = {"login": e["event_type"] == "LOGIN", "search": e["event_type"] == "SEARCH", "cart": e["event_type"] == "CART"}
    facts = metrics.id_facts(e, "event_id", "event_date", flags)
    assert len(facts.columns) == 5
    r = metrics.customer_totals(facts, "event_id", "n", "first", "last", flags).first()
    assert (r.n, r.login, r.search, r.cart) == (1, 1, 0, 1)


def test_pivot_of_more_values_than_a_number_has_bits(spark):
    types = [f"T{i:03d}" for i in range(130)]
    e = R.events(spark, [(f"E{i}", "C1", R.D(2025, 1, 1), t, "WEB") for i, t in enumerate(types) for _ in range(2)])
    r = metrics.engagement_pivot(e, types, ["WEB", "EMAIL"]).first()
    assert r.web_events == 130 and all(r[f"type_{t}"] == 1 for t in types)
    assert (r.channel_WEB, r.channel_EMAIL) == (130, 0)
