"""Merges and streams give the batch result whatever the batch split, and repeating
a batch changes nothing."""

from __future__ import annotations

import os
import re
import uuid

import pytest

from clientele.operators import clean, metrics, product
from clientele.plans import incremental
from clientele.sources.files import read_table

from . import rows as R
from .compare import canonical

ACCOUNTS = [
    R.account("C1", date=R.D(2024, 1, 1), email="a@x.test"),
    R.account(" C1", date=R.D(2025, 1, 1), email="b@x.test"),
    R.account("C2", date=None),
    R.account("C2", date=R.D(2023, 1, 1), phone=None),
    R.account(None, email="n@x.test"),
    R.account("C3"),
]
ORDERS = [
    ("O1", "C1", R.D(2026, 1, 1), 10.0, "PENDING"),
    ("O1", "C1", R.D(2026, 1, 3), 10.0, "CANCELLED"),
    ("O2", "C2", R.D(2026, 1, 1), 20.0, "DELIVERED"),
    ("O2", "C3", R.D(2026, 1, 2), -1.0, "DELIVERED"),
    (None, "C3", R.D(2026, 1, 1), 5.0, "PENDING"),
    ("O3", "C1", R.D(2026, 2, 1), 7.5, "completed"),
]
TICKETS = [("T1", "C1", R.D(2026, 1, 1), "A", "OPEN"), ("T1", "C1", R.D(2026, 1, 2), "A", "CLOSED")]
EVENTS = [("E1", "C2", R.D(2026, 3, 1), "LOGIN", "WEB"), ("E1", "C2", R.D(2026, 3, 1), "LOGIN", "WEB")]


def _batch_overview(spark):
    accounts = clean.dedup_customers(clean.standardise_customers(R.customers(spark, ACCOUNTS)))
    o = metrics.order_metrics(clean.active_orders(clean.latest_orders(R.orders(spark, ORDERS))))
    t = metrics.support_metrics(clean.standardise_tickets(R.tickets(spark, TICKETS)))
    e = metrics.engagement_metrics(clean.standardise_web_events(R.events(spark, EVENTS)))
    return product.customer_overview(accounts, o, t, e, as_of="2026-07-01")


@pytest.fixture
def database():
    """The name of a database that doesn't exist yet."""
    return f"kept_{uuid.uuid4().hex}"


def test_upserts_match_batch_dedup_in_any_split(spark, database):
    expected_c = canonical(clean.dedup_customers(clean.standardise_customers(R.customers(spark, ACCOUNTS))).collect())
    expected_o = canonical(clean.latest_orders(R.orders(spark, ORDERS)).collect())
    for split in (2, 4):
        db = f"{database}_{split}"
        for i in range(0, len(ACCOUNTS), split):
            accounts = incremental.upsert_customers(spark, db, R.customers(spark, ACCOUNTS[i:i + split]))
        for i in reversed(range(0, len(ORDERS), split)):
            incremental.upsert_orders(spark, db, R.orders(spark, ORDERS[i:i + split]))
        orders = incremental.upsert_orders(spark, db, R.orders(spark, ORDERS[:2]))
        assert canonical(accounts.collect()) == expected_c
        assert canonical(orders.collect()) == expected_o


def test_overview_in_batches_matches_rebuild_and_repeats_change_nothing(spark, database):
    first = dict(customers=R.customers(spark, ACCOUNTS[:3]), orders=R.orders(spark, ORDERS[:1]), tickets=R.tickets(spark, TICKETS[:1]))
    second = dict(customers=R.customers(spark, ACCOUNTS[3:]), orders=R.orders(spark, ORDERS[1:]),
                  tickets=R.tickets(spark, TICKETS[1:]), events=R.events(spark, EVENTS))
    for batch in (first, first, second, second, dict(events=R.events(spark, EVENTS))):
        got = incremental.update_overview(spark, database, "2026-07-01", **batch)
    assert canonical(got.collect()) == canonical(_batch_overview(spark).collect())


def test_another_day_refreshes_every_status(spark, database):
    incremental.update_overview(spark, database, "2020-01-01", R.customers(spark, ACCOUNTS), R.orders(spark, ORDERS),
                                R.tickets(spark, TICKETS), R.events(spark, EVENTS))
    got = incremental.update_overview(spark, database, "2026-07-01", customers=R.customers(spark, ACCOUNTS[-1:]))
    assert canonical(got.collect()) == canonical(_batch_overview(spark).collect())


class Stop(Exception):
    """Stands for a job that is ended from outside."""


@pytest.mark.parametrize("published", [0, 1, 2])
def test_update_stopped_at_any_point_can_be_repeated(spark, database, monkeypatch, published):
    """An order moves from C1 to C2 in the batch that is stopped, so both must change."""
    moved = ("O3", "C2", R.D(2026, 3, 1), 9.0, "COMPLETED")
    accounts, orders = R.customers(spark, ACCOUNTS), R.orders(spark, [moved])
    before = incremental.update_overview(spark, database, "2026-07-01", accounts, R.orders(spark, ORDERS)).collect()
    point_view = incremental.point_view
    done = []

    def stop_after(*args):
        if len(done) == published:
            raise Stop
        done.append(point_view(*args))

    with monkeypatch.context() as patched:
        patched.setattr(incremental, "point_view", stop_after)
        with pytest.raises(Stop):
            incremental.update_overview(spark, database, "2026-07-01", accounts, orders)
    seen = read_table(spark, "customer_overview", database).drop("as_of").collect()
    after = incremental.update_overview(spark, database, "2026-07-01", accounts, orders).collect()
    whole = incremental.update_overview(spark, f"{database}_whole", "2026-07-01", accounts, R.orders(spark, [*ORDERS, moved])).collect()
    assert canonical(after) == canonical(whole) != canonical(before)
    assert canonical(seen) == canonical(after if published else before)


def test_update_shuffles_events_and_tickets_once(spark, database, monkeypatch):
    plans, replace = [], incremental.replace_customers

    def planned(spark, name, database, ids, rows):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return replace(spark, name, database, ids, rows)

    monkeypatch.setattr(incremental, "replace_customers", planned)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        made = (R.customers(spark, ACCOUNTS), R.orders(spark, ORDERS), R.tickets(spark, TICKETS), R.events(spark, EVENTS))
        out = incremental.update_overview(spark, database, "2026-07-01", *made)
        assert canonical(out.collect()) == canonical(_batch_overview(spark).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    dealt = re.findall(r"hashpartitioning\(([^)]*)\)", plans[0])
    assert any("customer_id" in keys for keys in dealt)
    assert not any("event_id" in keys or "ticket_id" in keys for keys in dealt)


def _arrive(rows_of, spark, waves, incoming, run):
    for wave in waves:
        if wave:
            rows_of(spark, wave).coalesce(1).write.mode("append").parquet(incoming)
        run()


def _held_in_memory(checkpoint: str) -> bool:
    """Whether a stream keeps a state store, whose rows stay in memory by default."""
    return any(os.scandir(os.path.join(checkpoint, "state"))) if os.path.isdir(os.path.join(checkpoint, "state")) else False
