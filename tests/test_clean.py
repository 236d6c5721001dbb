"""Silver layer rules on hand-made rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from clientele.functions.text import strip_spaces
from clientele.operators import clean

from . import rows as R


def test_standardise_customers_trims_spaces_not_tabs(spark):
    df = R.customers(
        spark,
        [
            R.account(" C1 ", first=" Ann ", email=" Ann@X.Test ", phone=None, state=" tarsk ", status=" active"),
            R.account("\tC2", first="Straße", state="straße", status="inactive\t"),
        ],
    )
    out = {r.first_name: r for r in clean.standardise_customers(df).collect()}
    a = out["Ann"]
    assert (a.customer_id, a.email, a.phone, a.state, a.customer_status) == (
        "C1", "ann@x.test", "UNKNOWN", "TARSK", "ACTIVE")
    b = out["Straße"]
    assert b.customer_id == "\tC2"
    assert b.state == "STRASSE"
    assert b.customer_status == "INACTIVE\t"
    assert b.phone == "0123456789"


def test_dedup_merges_padded_ids_and_keeps_latest(spark):
    df = R.customers(
        spark,
        [
            R.account(" C1", date=R.D(2024, 1, 1), email="old@x.test"),
            R.account("C1", date=R.D(2025, 1, 1), email="new@x.test"),
            R.account("C2", date=None, email="nodate@x.test"),
            R.account("C2", date=R.D(2020, 1, 1), email="dated@x.test"),
            R.account("C3", email="b@x.test"),
            R.account("C3", email="a@x.test"),
            R.account("C3", email=None),
            R.account(None, email="n1@x.test"),
            R.account(None, email="n2@x.test"),
            R.account("c1", email="lower@x.test"),
        ],
    )
    silver = clean.dedup_customers(clean.standardise_customers(df))
    got = {r.customer_id: r.email for r in silver.collect()}
    assert got == {"C1": "new@x.test", "C2": "dated@x.test", "C3": "a@x.test", None: "n1@x.test",
                   "c1": "lower@x.test"}
    again = clean.dedup_customers(clean.standardise_customers(df.repartition(7).orderBy(F.rand(3))))
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, silver.collect()), key=str)


def test_valid_orders_keeps_zero_only(spark):
    df = R.orders(spark, [("O1", "C1", R.D(2025, 1, 1), -0.01, "PENDING"),
                          ("O2", "C1", R.D(2025, 1, 1), 0.0, "PENDING"),
                          ("O3", "C1", R.D(2025, 1, 1), None, "PENDING")])
    assert [r.order_id for r in clean.valid_orders(df).collect()] == ["O2"]


def test_order_versions(spark):
    df = R.orders(
        spark,
        [
            ("O1", "C1", R.D(2025, 1, 1), 10.0, "delivered"),
            ("O1", "C1", R.D(2025, 1, 3), -5.0, "DELIVERED"),
            ("O2", "C1", R.D(2025, 1, 1), 20.0, "pending"),
            ("O2", "C1", R.D(2025, 1, 2), 20.0, " cancelled "),
            ("O3", "C1", R.D(2025, 1, 1), 30.0, " cancelled "),
            ("O4", "C1", R.D(2025, 1, 1), 40.0, None),
            ("O5", "C1", R.D(2025, 1, 1), 50.0, "pending"),
            ("O6", "C1", None, 60.0, "odd"),
            ("O6", "C1", R.D(2025, 1, 1), 61.0, "odd"),
        ],
    )
    latest = clean.latest_orders(df)
    got = {r.order_id: (r.order_amount, r.order_status) for r in latest.collect()}
    assert got["O1"] == (10.0, "delivered")
    assert got["O2"][1] == " cancelled "
    assert got["O6"] == (61.0, "odd")
    active = {r.order_id: r.order_status for r in clean.active_orders(latest).collect()}
    assert active == {"O1": "DELIVERED", "O5": "PENDING", "O6": "ODD"}


def test_other_sources_keep_every_row(spark):
    t = R.tickets(spark, [("T1", " C1", R.D(2025, 1, 1), "payment ", " open"),
                          ("T1", " C1", R.D(2025, 1, 1), "payment ", " open")])
    out = clean.standardise_tickets(t).collect()
    assert len(out) == 2
    assert (out[0].customer_id, out[0].category, out[0].ticket_status) == (" C1", "PAYMENT", "OPEN")


def test_dedup_does_not_depend_on_partitioning(spark):
    from clientele.sources.files import read_sources

    from .compare import canonical
    from .conftest import data_dir

    sources = read_sources(spark, data_dir("sf0.01"))
    shuffled = {n: df.repartition(13).orderBy(F.rand(7)) for n, df in sources.items()}
    for build in (
        lambda s: clean.dedup_customers(clean.standardise_customers(s["customers"])),
        lambda s: clean.latest_orders(s["customer_orders"]),
    ):
        assert canonical(build(sources).collect()) == canonical(build(shuffled).collect())


def test_strip_spaces_of_plain_and_other_text(spark):
    values = [" a b ", " a　 ", " é ", "\ta ", "  ", " ", "", None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = [r.v for r in df.select("i", strip_spaces("v").alias("v")).orderBy("i").collect()]
    assert got == ["a b", "a", "é", "\ta", "", "", "", None]
