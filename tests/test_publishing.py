"""Gated publication, quarantine and the history of customer_overview."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from clientele.plans import history, ingest, refresh
from clientele.sources.files import read_source, write_csv
from clientele.sources.schemas import BRONZE_SOURCES, SOURCE_SCHEMAS
from clientele.sql import reference_sql

from . import rows as R
from .compare import canonical
from .conftest import data_dir

APRIL, JULY = dt.date(2026, 4, 1), dt.date(2026, 7, 1)


def expected_overview(folder, day, known_only=False):
    """customer_overview of a day by the reference SQL, if `known_only` over the rows dated
    up to that day."""
    con = duckdb.connect()
    for table, source in BRONZE_SOURCES.items():
        date = history.KNOWN_FROM[table]
        limit = f"WHERE {date} IS NULL OR {date} <= DATE '{day}'" if known_only else ""
        con.execute(f"CREATE VIEW {source} AS SELECT * FROM read_parquet('{folder}/{source}.parquet') {limit}")
    return canonical(con.execute(reference_sql("customer_overview").replace("2026-07-01", str(day))).fetchall())


@pytest.fixture
def databases(spark, scratch_dir):
    names = [f"{kind}_{os.path.basename(scratch_dir).replace('-', '_')}".lower() for kind in ("build", "readers")]
    for name in names:
        spark.sql(f"CREATE DATABASE {name} LOCATION '{scratch_dir}/{name}'")
    return names


def test_unreadable_rows_go_to_quarantine(spark, scratch_dir, databases):
    # Made-up deliveries: columns in another order, one unknown, one missing, and faults.
    files = {
        "customers": 'registration_date,extra,customer_id,first_name\n2026-01-02,x,C1,"Ann, ""A"""\n2026-13-01,y, C2 ,Bo\n,z,C3,NA\n01/02/2026,,,\n',
        "customer_orders": "order_id,customer_id,order_date,order_amount,order_status\nO1,C1,2026-01-01,12.50,PENDING\nO2,C1,2026-01-01x,\"1,5\",PENDING\nO3,C1,2026-01-01,,\nO4,C1\nO5,C1,2026-01-01,1,PENDING,more\n",
        "payments": "payment_id,order_id,payment_date,payment_amount,payment_status\n",
        "support_tickets": "ticket_id,customer_id,ticket_date,category,ticket_status\nT1,C1,2026-02-29,,OPEN\nT1,C1,2026-02-29,,OPEN\n",
        "web_events": "event_id,customer_id,event_date,event_type,channel\nE1,C1,2026-02-28,LOGIN,WEB\n",
    }
    for name, text in files.items():
        os.makedirs(f"{scratch_dir}/in", exist_ok=True)
        with open(f"{scratch_dir}/in/{name}", "w") as f:
            f.write(text)
    for _ in range(2):  # a repeated load changes nothing
        faults = sorted(map(tuple, ingest.ingest_source_files(spark, f"{scratch_dir}/in", databases[0]).collect()), key=repr)
    assert faults == sorted([
        ("customers", " C2 ", "registration_date", "2026-13-01"),
        ("customers", None, "registration_date", "01/02/2026"),
        ("customer_orders", "O2", "order_date", "2026-01-01x"),
        ("customer_orders", "O2", "order_amount", "1,5"),
        ("customer_orders", "O4", "", "O4,C1"),
        ("customer_orders", "O5", "", "O5,C1,2026-01-01,1,PENDING,more"),
        ("support_tickets", "T1", "ticket_date", "2026-02-29"),
        ("support_tickets", "T1", "ticket_date", "2026-02-29"),
    ], key=repr)
    table = lambda name: spark.table(f"{databases[0]}.{name}")
    assert sorted(map(tuple, table("bronze_customers").collect())) == [
        ("C1", 'Ann, "A"', None, None, None, None, dt.date(2026, 1, 2), None), ("C3", "NA", None, None, None, None, None, None),
    ]
    assert sorted(r.order_id for r in table("bronze_orders").collect()) == ["O1", "O3"]
    assert table("bronze_payments").count() == 0 and table("bronze_web_events").count() == 1
    held = table("quarantine").where("row_id = ' C2 '").first()
    assert held.fields == {"registration_date": "2026-13-01", "extra": "y", "customer_id": " C2 ", "first_name": "Bo"}


def test_clean_files_load_as_without_quarantine(spark, scratch_dir, databases):
    folder = data_dir("odd")
    for name in SOURCE_SCHEMAS:
        write_csv(read_source(spark, folder, name), f"{scratch_dir}/csv/{name}")
    assert ingest.ingest_source_files(spark, f"{scratch_dir}/csv", databases[0]).collect() == []
    refresh.load_bronze(spark, f"{scratch_dir}/csv", databases[1]).collect()
    for name in BRONZE_SOURCES:
        a, b = (canonical(spark.table(f"{d}.{name}").collect()) for d in databases)
        assert a == b, name


def test_history_sees_later_changes_later(spark):
    day = dt.date(2026, 3, 1)
    bronze = {
        "bronze_customers": R.customers(spark, [R.account("C1"), R.account("C1", date=dt.date(2026, 3, 2), email="new@x.test"), R.account("C2", date=dt.date(2026, 3, 2)), R.account("C3", date=None)]),
        "bronze_orders": R.orders(spark, [("O1", "C1", day, 9.0, "PENDING"), ("O1", "C1", dt.date(2026, 3, 3), 9.0, "CANCELLED")]),
        "bronze_payments": R.payments(spark, []), "bronze_customer_support": R.tickets(spark, []), "bronze_web_events": R.events(spark, []),
    }
    of = lambda day: {r.customer_id: (r.email, r.total_orders) for r in history.overview_as_of(bronze, day).collect()}
    assert of(day) == {"C1": ("ann@x.test", 1), "C3": ("ann@x.test", 0)}
    assert of("2026-03-03") == {"C1": ("new@x.test", 0), "C2": ("ann@x.test", 0), "C3": ("ann@x.test", 0)}
