"""Profiles and checks: known counts, failing inputs, empty tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from clientele.operators import profile, quality
from clientele.plans.layers import all_layers, overview_of
from clientele.sources.files import read_sources

from . import rows as R
from .conftest import data_dir


def test_duplicates_with_nulls(spark):
    df = R.events(spark, [("E1", None, None, "A", "B")] * 3 + [("E2", "C1", None, "A", "B")])
    assert profile.duplicate_count(df).collect()[0].n_duplicates == 2


def test_nulls_count_nan_and_not_text(spark):
    df = R.orders(spark, [("NA", "", None, float("nan"), " "), (None, "C1", None, 1.0, None)])
    got = {r.column_name: r.n_nulls for r in profile.profile_nulls({"customer_orders": df}).collect()}
    assert got == {"order_id": 1, "customer_id": 0, "order_date": 2, "order_amount": 1, "order_status": 1}


def test_empty_table_profiles(spark):
    empty = R.orders(spark, [])
    t = {"customer_orders": empty}
    assert [tuple(r)[1:] for r in profile.profile_shape(t).collect()] == [(0, 5)]
    assert {r.n_nulls for r in profile.profile_nulls(t).collect()} == {0}
    assert profile.profile_duplicates(t).collect()[0].n_duplicates == 0
    checks = quality.check_non_empty(empty, "bronze_orders").collect()[0]
    assert (checks.violations, checks.passed) == (1, False)


def test_invalid_values(spark):
    df = R.orders(spark, [("O1", "C1", None, -1.0, " pending "), ("O2", "C1", None, 2.0, "shipped"),
                          ("O3", "C1", None, None, "\tPENDING")])
    got = {r.column_name: (r.n_values, r.n_invalid) for r in profile.profile_invalid_values({"customer_orders": df}).collect()}
    assert got == {"order_status": (3, 2), "order_amount": (2, 1)}


def test_relationships(spark):
    parent = R.customers(spark, [R.account("C1"), R.account("C2")])
    child = R.orders(spark, [("O1", "C1", None, 1.0, "X")] * 5 + [("O2", None, None, 1.0, "X"), ("O3", "C1 ", None, 1.0, "X")])
    r = profile.relationship_profile(child, "customer_id", parent, "customer_id", "x").collect()[0]
    assert (r.child_rows, r.null_keys, r.orphan_rows, r.distinct_keys) == (7, 1, 1, 2)


def test_approx_distinct_within_five_percent(spark):
    source = data_dir("sf0.01")
    sources = read_sources(spark, source)
    got = {(r.table_name, r.column_name): (r.approx_distinct, r.n_rows)
           for r in profile.approx_distinct_profile(sources).collect()}
    for name, df in sources.items():
        exact = df.agg(*[F.count_distinct(c).alias(c) for c in df.columns]).collect()[0].asDict()
        n = df.count()
        for col, e in exact.items():
            approx, rows = got[(name, col)]
            assert rows == n
            assert abs(approx - e) <= 0.05 * e, (name, col, approx, e)


def test_checks_fail_with_known_counts(spark):
    t = {
        "silver_orders": R.orders(spark, [("O1", "C1", None, -1.0, "X"), ("O1", None, None, 2.0, "X"),
                                          ("O2", "C9", None, 2.0, "X")]),
        "silver_customers_dedup": R.customers(spark, [R.account("C1", email="A@x"), R.account(None, phone=None)]),
    }
    fk = quality.check_foreign_key(t["silver_orders"], t["silver_customers_dedup"], "silver_orders", "customer_id")
    assert fk.collect()[0].violations == 2
    uq = quality.check_unique(t["silver_orders"], "silver_orders", ["order_id"]).collect()[0]
    assert (uq.violations, uq.passed) == (1, False)
    rows = quality.run_row_checks(t, [
        quality.non_negative("silver_orders", ["order_amount"]),
        quality.lowercase("silver_customers_dedup", "email"),
        quality.not_null("silver_customers_dedup", "phone"),
        quality.accepted_values("silver_customers_dedup", "state", ["X"], allow_null=True),
    ]).collect()
    assert [r.violations for r in rows] == [1, 1, 1, 2]


def test_accepted_values_null_rule(spark):
    t = {"x": spark.createDataFrame([("A",), (None,)], "v string")}
    rows = quality.run_row_checks(t, [quality.accepted_values("x", "v", ["A"], allow_null=True),
                                      quality.accepted_values("x", "v", ["A"], allow_null=False)]).collect()
    assert [r.violations for r in rows] == [0, 1]


def test_suite_has_41_rows_and_layers(spark):
    source = data_dir("sf0.001")
    tables = all_layers(spark, source)
    tables["customer_overview"] = overview_of(tables, "2026-07-01")
    report = quality.quality_suite(tables, read_sources(spark, source)).collect()
    assert len(report) == 41
    assert {r.layer for r in report} == {"bronze", "silver", "gold", "customer_overview"}
    assert len({(r.check, r.table_name, r.column_name) for r in report}) == 41
    failing = {(r.check, r.table_name) for r in report if not r.passed}
    assert ("foreign_key", "silver_orders") in failing


def test_orphans_are_rows_without_an_equal_key(spark):
    parent = R.customers(spark, [R.account("C1"), R.account("C2")])
    child = R.orders(spark, [("O1", "C1", None, 1.0, "X")] * 3 + [("O2", None, None, 1.0, "X"),
                                                                  ("O3", "C1 ", None, 1.0, "X"), ("O4", "C9", None, 2.0, "X")])
    rows = quality.orphans(child, parent, "customer_id").collect()
    assert sorted(r[0] for r in rows) == ["O2", "O3", "O4"]


def test_profile_sources_agrees_with_the_single_profiles(spark):
    sources = read_sources(spark, data_dir("odd"))
    combined = {(r.table_name, r.column_name): r for r in profile.profile_sources(sources).collect()}
    shape = {r.table_name: r for r in profile.profile_shape(sources).collect()}
    dups = {r.table_name: r.n_duplicates for r in profile.profile_duplicates(sources).collect()}
    nulls = {(r.table_name, r.column_name): r.n_nulls for r in profile.profile_nulls(sources).collect()}
    types = {(r.table_name, r.column_name): (r.position, r.data_type) for r in profile.profile_types(sources).collect()}
    assert set(combined) == set(nulls) == set(types) and len(combined) == 28
    for key, r in combined.items():
        assert (r.position, r.data_type) == types[key]
        assert r.n_nulls == nulls[key]
        assert r.n_rows == shape[key[0]].n_rows
        assert r.n_duplicates == dups[key[0]]


def test_row_count_check_counts_the_difference(spark):
    three = R.orders(spark, [("O1", "C1", None, 1.0, "X")] * 3)
    one = R.orders(spark, [("O1", "C1", None, 1.0, "X")])
    diff = quality.check_row_count(one, three, "bronze_orders").collect()[0]
    assert (diff.violations, diff.passed) == (2, False)
    fewer = quality.check_row_count(one, three, "silver_customers_dedup", at_most=True).collect()[0]
    assert (fewer.violations, fewer.passed) == (0, True)
    more = quality.check_row_count(three, one, "silver_customers_dedup", at_most=True).collect()[0]
    assert (more.violations, more.passed) == (2, False)
    empty = quality.check_row_count(R.orders(spark, []), R.orders(spark, []), "x").collect()[0]
    assert (empty.violations, empty.passed) == (0, True)


def test_every_row_check_can_fail(spark):
    rows = [(5.0, 10.0, 2, 3, 1, 1), (9.0, 10.0, 2, 2, 1, 1), (None, 3.0, 0, 2, 2, 0)]
    t = {"x": spark.createDataFrame(rows, "mean double, spend double, orders int, total int, a int, b int")}
    checks = [
        quality.excluded_values("x", "total", [2]),
        quality.ratio("x", "mean", "spend", "orders"),
        quality.total_of("x", "total", ["a", "b"]),
        quality.ordered("x", "total", "orders"),
        quality.implies("x", F.col("orders") == 0, F.col("spend") == 0, ["spend"]),
    ]
    assert [r.violations for r in quality.run_row_checks(t, checks).collect()] == [2, 1, 1, 2, 1]


def test_orphans_are_counted_without_a_join(spark):
    parent = R.customers(spark, [R.account("C1"), R.account("C1"), R.account(None)])
    child = R.orders(spark, [("O1", "C1", None, 1.0, "X")] * 3 + [("O2", None, None, 1.0, "X")] * 2 + [("O3", "C1 ", None, 1.0, "X")])
    counted = quality.orphan_count(child, parent, "customer_id")
    assert counted.first().n == 3
    assert quality.orphan_count(child.limit(0), parent, "customer_id").first().n == 0
    assert "Join" not in counted._jdf.queryExecution().optimizedPlan().toString()
