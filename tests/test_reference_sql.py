"""Every report with reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from clientele import jobs
from clientele.sql import reference_sql, reference_sql_names

from .compare import assert_same_rows
from .conftest import data_dir

# Reports that write files take a folder argument; the rest read the sources only.
WRITES_FILES = {"export_customer_overview_csv", "csv_round_trip_customers"}

# Arguments that the reference SQL has fixed.
ARGUMENTS = {"customer_search_list": {"k": 20}}

CORE = [
    "silver_customers_dedup",
    "silver_orders",
    "silver_orders_active",
    "gold_customer_orders",
    "gold_customer_support",
    "gold_customer_engagement",
    "customer_overview",
    "customer_overview_coded",
    "profile_nulls",
    "profile_duplicates",
    "profile_relationships",
    "check_foreign_keys",
    "check_unique_keys",
    "orphan_orders",
    "orphan_payments",
    "payment_reconciliation",
    "regional_monthly_report",
]


@pytest.mark.parametrize("name", reference_sql_names())
def test_smallest_tables(spark, scratch_dir, name):
    source = data_dir("sf0.001")
    fn = getattr(jobs, name)
    df = fn(spark, source, scratch_dir + "/out") if name in WRITES_FILES else fn(spark, source, **ARGUMENTS.get(name, {}))
    assert_same_rows(df, source, reference_sql(name))
