"""Reports over a folder of raw source extracts, one function per report.

Every function takes a `SparkSession` and the folder holding the five raw sources
(`customers`, `customer_orders`, `payments`, `support_tickets`, `web_events`, as
Parquet extracts by default) and returns a lazy DataFrame. The layers are built on
the fly from the sources (see `plans.layers`), so each report reads only the
columns and rows it needs. Jobs that write tables live in `plans.refresh`,
`plans.incremental` and `streaming`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from clientele.functions.status import RECENCY_STATUSES
from clientele.operators import activity as activity_ops
from clientele.operators import explore as explore_ops
from clientele.operators import management
from clientele.operators import metrics as metrics_ops
from clientele.operators import product as product_ops
from clientele.operators import profile as profile_ops
from clientele.operators import quality as quality_ops
from clientele.operators.clean import build_silver
from clientele.operators.clean import valid_orders as keep_valid_orders
from clientele.operators.metrics import build_gold
from clientele.plans.layers import all_layers, overview_of
from clientele.plans.refresh import export_csv
from clientele.session import work_path
from clientele.sources.files import bronze_from_sources, read_sources, stored_sources

# Reporting day of the bundled source extracts: their calendar ends mid-2026, so
# statuses are counted to 2026-07-01. Pass `as_of` to report on another day.
DEFAULT_AS_OF = dt.date(2026, 7, 1)


def _layers(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return all_layers(spark, source_dir)


def _overview(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return overview_of(_layers(spark, source_dir), as_of)


# Silver layer ---------------------------------------------------------------


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw account row, standardised."""
    return _layers(spark, source_dir)["silver_customers"]


def silver_customers_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """One account per trimmed customer id, latest registration winning."""
    return _layers(spark, source_dir)["silver_customers_dedup"]


def valid_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order rows with an amount of zero or more."""
    return keep_valid_orders(_layers(spark, source_dir)["bronze_orders"])


def silver_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest valid version of each order id."""
    return _layers(spark, source_dir)["silver_orders"]


def silver_orders_active(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest valid order versions that are not cancelled."""
    return _layers(spark, source_dir)["silver_orders_active"]


def silver_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every payment row with its status standardised."""
    return _layers(spark, source_dir)["silver_payments"]


def silver_customer_support(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every ticket row with category and status standardised."""
    return _layers(spark, source_dir)["silver_customer_support"]


def silver_web_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every web event row with type and channel standardised."""
    return _layers(spark, source_dir)["silver_web_events"]


# Gold layer -----------------------------------------------------------------


def gold_customer_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: active orders, spend, mean order value, first and last order."""
    return _layers(spark, source_dir)["gold_customer_orders"]


def gold_customer_support(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: distinct tickets, date range and tickets per status."""
    return _layers(spark, source_dir)["gold_customer_support"]


def gold_customer_engagement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: distinct web events, date range, counts per type and channel."""
    return _layers(spark, source_dir)["gold_customer_engagement"]


def engagement_discovered_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer, distinct events for every event type and channel in the data."""
    return metrics_ops.engagement_pivot(_layers(spark, source_dir)["silver_web_events"])


def order_status_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: orders, and the shares cancelled, pending, completed and delivered."""
    return metrics_ops.order_status_mix(_layers(spark, source_dir)["silver_orders"])


# Product --------------------------------------------------------------------


def customer_overview(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The product: one row per account, documented activity status."""
    return _overview(spark, source_dir, as_of)


def customer_overview_coded(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The product under the 30/90-day recency rule, 16 columns."""
    return overview_of(_layers(spark, source_dir), as_of, status_rule="coded")


def customer_activity_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per account: last order, ticket and web event, and the latest of the three."""
    t = _layers(spark, source_dir)
    return product_ops.customer_activity_dates(
        t["silver_customers_dedup"], t["gold_customer_orders"], t["gold_customer_support"], t["gold_customer_engagement"]
    )


def spend_segments(spark: SparkSession, source_dir: str, thresholds=None) -> DataFrame:
    """Per account: rounded spend and value segment under the given thresholds."""
    t = _layers(spark, source_dir)
    kwargs = {} if thresholds is None else {"thresholds": thresholds}
    return product_ops.spend_segments(t["silver_customers_dedup"], t["gold_customer_orders"], **kwargs)


# Search and browse ------------------------------------------------------------

# Example inputs of the search page, used when a report is run without arguments.
EXAMPLE_TERM = "inbox"
EXAMPLE_PATTERN = r"@(inbox|postbox)\."
EXAMPLE_SEGMENTS = ("VIP", "HIGH_VALUE")
EXAMPLE_STATUSES = ("ACTIVE", "DORMANT")
EXAMPLE_CUSTOMER = "C0000000008"


def search_customers(spark: SparkSession, source_dir: str, term: str = EXAMPLE_TERM, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customers whose id, names or e-mail contain the term, case-insensitively."""
    return explore_ops.search_customers(_overview(spark, source_dir, as_of), term)


def search_customers_regex(spark: SparkSession, source_dir: str, pattern: str = EXAMPLE_PATTERN, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customers whose id, names or e-mail match a regular expression."""
    return explore_ops.search_customers(_overview(spark, source_dir, as_of), pattern, regex=True)


def filter_customers(
    spark: SparkSession,
    source_dir: str,
    segments=EXAMPLE_SEGMENTS,
    statuses=EXAMPLE_STATUSES,
    status_col: str = "customer_activity_status",
    as_of=DEFAULT_AS_OF,
) -> DataFrame:
    """Customers in the given segments and activity statuses."""
    return explore_ops.filter_customers(_overview(spark, source_dir, as_of), segments, statuses, status_col)


def customer_profile(spark: SparkSession, source_dir: str, customer_id: str = EXAMPLE_CUSTOMER, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One customer's product row with a display label."""
    return explore_ops.customer_profile(_overview(spark, source_dir, as_of), customer_id)


def rank_by_spend(spark: SparkSession, source_dir: str, k: int | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customers ranked by total spend, highest first; all of them unless k is given."""
    return explore_ops.rank_by_spend(_overview(spark, source_dir, as_of), k)


def preview_customer_overview(spark: SparkSession, source_dir: str, n: int = 5, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The first n product rows by customer id."""
    return explore_ops.preview(_overview(spark, source_dir, as_of), n)


def facet_values(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct segments and activity statuses offered as filter choices."""
    return explore_ops.facet_values(_overview(spark, source_dir, as_of))


def segment_distribution(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customers per value segment, every segment listed."""
    return explore_ops.segment_distribution(_overview(spark, source_dir, as_of))


def activity_distribution(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customers per documented activity status, every status listed."""
    return explore_ops.activity_distribution(_overview(spark, source_dir, as_of))


def coded_status_distribution(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customers per 30/90-day recency status, every status listed."""
    coded = overview_of(_layers(spark, source_dir), as_of, status_rule="coded")
    return explore_ops.label_distribution(coded, "customer_status", RECENCY_STATUSES)


def segment_activity_matrix(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customers and their share for every segment and activity status pair."""
    return explore_ops.segment_activity_matrix(_overview(spark, source_dir, as_of))


def match_summary(
    spark: SparkSession,
    source_dir: str,
    term: str = EXAMPLE_TERM,
    segments=EXAMPLE_SEGMENTS,
    statuses=(),
    as_of=DEFAULT_AS_OF,
) -> DataFrame:
    """How many customers match a search and filters, out of how many."""
    return explore_ops.match_summary(_overview(spark, source_dir, as_of), term, segments, statuses)


def customer_search_list(
    spark: SparkSession,
    source_dir: str,
    term: str = "mail",
    segments=(),
    statuses=("ACTIVE",),
    k: int | None = None,
    as_of=DEFAULT_AS_OF,
) -> DataFrame:
    """The search page's list: matching customers ranked by spend, the top k or all."""
    return explore_ops.customer_search_list(_overview(spark, source_dir, as_of), term, segments, statuses, k)


# Profiling of the raw sources -------------------------------------------------


def _sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return read_sources(spark, source_dir)


def profile_shape(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and columns of each raw source."""
    return profile_ops.profile_shape(stored_sources(spark, source_dir))


def profile_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing values per column of each raw source."""
    return profile_ops.profile_nulls(stored_sources(spark, source_dir))


def profile_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full-row repeats per raw source."""
    return profile_ops.profile_duplicates(stored_sources(spark, source_dir))


def profile_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column types of each raw source as stored."""
    return profile_ops.profile_types(stored_sources(spark, source_dir))


def profile_invalid_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unknown enumeration values and negative amounts per raw source column."""
    return profile_ops.profile_invalid_values(_sources(spark, source_dir))


def profile_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child rows with and without a parent, per reference between raw sources."""
    return profile_ops.profile_relationships(_sources(spark, source_dir))


def approx_distinct_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct values per column of each raw source."""
    return profile_ops.approx_distinct_profile(stored_sources(spark, source_dir))


def profile_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shape, types, missing values and repeats of every raw source in one report."""
    return profile_ops.profile_sources(stored_sources(spark, source_dir))


# Integrity and quality ----------------------------------------------------------


def duplicate_customer_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw account ids held by more than one row, with their row counts."""
    return quality_ops.duplicate_keys(_sources(spark, source_dir)["customers"], ["customer_id"])


def duplicate_order_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order ids held by more than one row, with their row counts."""
    return quality_ops.duplicate_keys(_sources(spark, source_dir)["customer_orders"], ["order_id"])


def orphan_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest valid order versions whose customer id matches no account."""
    t = _layers(spark, source_dir)
    return quality_ops.orphans(t["silver_orders"], t["silver_customers_dedup"], "customer_id").select(
        *t["silver_orders"].columns
    )


def orphan_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ticket rows whose customer id matches no account."""
    t = _layers(spark, source_dir)
    return quality_ops.orphans(t["silver_customer_support"], t["silver_customers_dedup"], "customer_id").select(
        *t["silver_customer_support"].columns
    )


def orphan_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Web event rows whose customer id matches no account."""
    t = _layers(spark, source_dir)
    return quality_ops.orphans(t["silver_web_events"], t["silver_customers_dedup"], "customer_id").select(
        *t["silver_web_events"].columns
    )


def orphan_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment rows whose order id matches no order kept in silver orders."""
    t = _layers(spark, source_dir)
    return quality_ops.orphans(t["silver_payments"], t["silver_orders"], "order_id").select(
        *t["silver_payments"].columns
    )


def match_orphan_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids of orders, tickets and web events that no account has, with the
    account that each most likely means."""
    return activity_ops.match_orphan_ids(_layers(spark, source_dir))


def integrity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five integrity counts over the silver tables."""
    return quality_ops.integrity_summary(_layers(spark, source_dir))


def _check(family: str, spark: SparkSession, source_dir: str) -> DataFrame:
    sources = _sources(spark, source_dir)
    tables = bronze_from_sources(sources)
    tables.update(build_silver(tables))
    tables.update(build_gold(tables))
    tables["customer_overview"] = overview_of(tables, DEFAULT_AS_OF)
    return quality_ops.check_family(family, tables, sources)


def check_non_empty(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each bronze table has rows."""
    return _check("non_empty", spark, source_dir)


def check_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze equals source; deduplicated accounts within bronze; product equals accounts."""
    return _check("row_count", spark, source_dir)


def check_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Required columns exist on the accounts as stored and on the product."""
    tables = {"bronze_customers": stored_sources(spark, source_dir)["customers"], "customer_overview": _overview(spark, source_dir)}
    return quality_ops.check_family("columns", tables, {})


def check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grain keys of five tables have no repeated value."""
    return _check("unique", spark, source_dir)


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account id and phone, product id and activity status are never null."""
    return _check("not_null", spark, source_dir)


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enumerations take only allowed values."""
    return _check("accepted_values", spark, source_dir)


def check_no_cancelled(spark: SparkSession, source_dir: str) -> DataFrame:
    """No active order is CANCELLED."""
    return _check("excluded_values", spark, source_dir)


def check_non_negative(spark: SparkSession, source_dir: str) -> DataFrame:
    """Amounts and counts are not negative."""
    return _check("non_negative", spark, source_dir)


def check_lowercase_email(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every non-null account e-mail is lower case."""
    return _check("lowercase", spark, source_dir)


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, tickets and web events name a known account."""
    return _check("foreign_key", spark, source_dir)


def check_average_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean order value agrees with spend / orders within 0.01."""
    return _check("ratio", spark, source_dir)


def check_total_sums(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ticket and event totals equal the sums of their parts."""
    return _check("sum", spark, source_dir)


def check_order_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """No first order date is after the last."""
    return _check("ordered", spark, source_dir)


def check_no_orders_zero_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers without orders have zero spend and zero average."""
    return _check("implies", spark, source_dir)


# Activity ---------------------------------------------------------------------


def customer_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every known customer's orders, payments, tickets and web events in one history."""
    return activity_ops.customer_timeline(_layers(spark, source_dir))


def order_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers by the month of their first order, and how many order again later."""
    return activity_ops.order_cohort_retention(_layers(spark, source_dir)["silver_orders_active"])


# Management and finance ---------------------------------------------------------


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each order costs against what was paid for it."""
    tables = _layers(spark, source_dir)
    return management.payment_reconciliation(tables["silver_orders"], tables["silver_payments"])


def regional_monthly_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts, active customers, orders, spend, tickets and events by month and region."""
    return management.regional_monthly_report(_layers(spark, source_dir))


# Exports ----------------------------------------------------------------------


def export_customer_overview_csv(spark: SparkSession, source_dir: str, out_dir: str | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write the product as a headed CSV folder and return it read back with the
    product's column types. Without `out_dir`, a new folder under the run's work
    folder is used."""
    return export_csv(_overview(spark, source_dir, as_of), out_dir or work_path(spark, "customer_overview_csv"))


def csv_round_trip_customers(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the raw account table as headed CSV and read it back with its declared
    schema; every value, padding and leading zero survives."""
    return export_csv(_sources(spark, source_dir)["customers"], out_dir or work_path(spark, "customers_csv"))
