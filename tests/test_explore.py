"""Search, filters, rankings and distributions on a hand-made product table."""

from __future__ import annotations

import pytest

from clientele.operators import explore

COLUMNS = ("customer_id string, first_name string, last_name string, email string, customer_segment string, "
           "customer_activity_status string, total_orders long, total_spend double")


@pytest.fixture
def table(spark):
    # Made-up customers and e-mail addresses for the test.
    rows = [
        ("C1", "Ann", "Lee", "ann@inbox.test", "VIP", "ACTIVE", 3, 120000.0),
        ("C2", "Bo", "a+b", None, "REGULAR", "DORMANT", 1, 30000.0),
        ("C3", None, "Axb", "c3@x.test", "REGULAR", None, 1, 30000.0),
        (None, "Dee", "Zed", "d@x.test", None, "ACTIVE", 0, 0.0),
        ("C5", "Eve", "Moe", "E@X.TEST", "OCCASIONAL", "CHURNED", 2, 30000.0),
    ]
    return spark.createDataFrame(rows, COLUMNS)


def ids(df):
    return sorted((r.customer_id for r in df.collect()), key=str)


def test_literal_search(table):
    assert ids(explore.search_customers(table, " ann LEE ")) == ["C1"]
    assert ids(explore.search_customers(table, "ann lee")) == ["C1"]
    assert ids(explore.search_customers(table, "A+B")) == ["C2"]
    assert ids(explore.search_customers(table, "a.b")) == []
    assert ids(explore.search_customers(table, "   ")) == ids(table)
    assert ids(explore.search_customers(table, "none")) == []
    assert ids(explore.search_customers(table, "e@x.test")) == ["C5"]


def test_regex_search(table):
    assert ids(explore.search_customers(table, "a.b", regex=True)) == ["C2", "C3"]
    assert ids(explore.search_customers(table, "a+b", regex=True)) == []
    assert ids(explore.search_customers(table, "", regex=True)) == ids(table)


def test_filters(table):
    assert ids(explore.filter_customers(table, ["REGULAR"], [])) == ["C2", "C3"]
    assert ids(explore.filter_customers(table, ["REGULAR"], ["DORMANT", "ACTIVE"])) == ["C2"]
    assert ids(explore.filter_customers(table, [], ["ACTIVE"])) == ["C1", None]
    assert len(ids(explore.filter_customers(table))) == 5


def test_profile_label(table):
    rows = explore.customer_profile(table, "C3").collect()
    assert [r.label for r in rows] == ["C3 —  Axb"]
    assert explore.customer_profile(table, "c3").count() == 0


def test_full_ranking_matches_sorting(table):
    ranked = explore.rank_by_spend(table.repartition(3)).collect()
    by_rank = sorted(ranked, key=lambda r: r["rank"])
    assert [r.customer_id for r in by_rank] == ["C1", "C2", "C3", "C5", None]
    assert [r["rank"] for r in by_rank] == [1, 2, 3, 4, 5]
    top = explore.rank_by_spend(table, k=2).collect()
    assert [(r["rank"], r.customer_id) for r in top] == [(1, "C1"), (2, "C2")]
    with pytest.raises(ValueError):
        explore.rank_by_spend(table, k=0)


def test_full_ranking_on_many_partitions(spark):
    df = spark.range(0, 2000).selectExpr(
        "format_string('C%05d', id) AS customer_id", "cast(id % 37 AS double) AS total_spend"
    ).repartition(16)
    got = explore.number_rows(df, explore._spend_order()).collect()
    expected = sorted(((-r.total_spend, r.customer_id) for r in got))
    assert [(-r.total_spend, r.customer_id) for r in sorted(got, key=lambda r: r["rank"])] == expected
    assert sorted(r["rank"] for r in got) == list(range(1, 2001))


def test_preview_and_facets(table):
    assert [r.customer_id for r in explore.preview(table, 2).collect()] == ["C1", "C2"]
    facets = {(r.facet, r.value) for r in explore.facet_values(table).collect()}
    assert ("customer_segment", "VIP") in facets and ("customer_activity_status", "CHURNED") in facets
    assert all(v is not None for _, v in facets) and len(facets) == 6


def test_distributions(table):
    seg = {r.customer_segment: r.n_customers for r in explore.segment_distribution(table).collect()}
    assert seg == {"VIP": 1, "HIGH_VALUE": 0, "FREQUENT": 0, "REGULAR": 2, "OCCASIONAL": 1}
    matrix = explore.segment_activity_matrix(table).collect()
    assert len(matrix) == 20
    cell = {(r.customer_segment, r.customer_activity_status): (r.n_customers, r.share) for r in matrix}
    assert cell[("REGULAR", "DORMANT")] == (1, 0.2)
    assert cell[("VIP", "CHURNED")] == (0, 0.0)


def test_empty_table(spark):
    empty = spark.createDataFrame([], COLUMNS)
    assert [tuple(r) for r in explore.match_summary(empty, "x").collect()] == [(0, 0)]
    assert {r.share for r in explore.segment_activity_matrix(empty).collect()} == {0.0}
    assert {r.n_customers for r in explore.segment_distribution(empty).collect()} == {0}


def test_match_summary(table):
    assert tuple(explore.match_summary(table, "x.test", ["REGULAR", "OCCASIONAL"], []).collect()[0]) == (2, 5)
