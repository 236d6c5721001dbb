"""Data-quality checks, integrity counts and orphan listings.

Every check reports `check, table_name, column_name, violations, passed`; a failing
check is a row with `passed = false`, never an exception. Row-level checks on the
same table are fused into one aggregate, so the suite scans each table once for
them; key and reference checks pre-aggregate by key before any join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientele.functions.status import ACTIVITY_STATUSES, SEGMENTS
from clientele.session import run_concurrently
from clientele.sources.schemas import BRONZE_SOURCES

@dataclass(frozen=True)
class RowCheck:
    """A check counting the rows of one table that satisfy `violation` (a predicate
    evaluating to null is not a violation)."""

    check: str
    table: str
    columns: tuple[str, ...]
    violation: Column


def _result(df: DataFrame, check: str, table: str, columns: Sequence[str], violations: Column) -> DataFrame:
    v = F.coalesce(violations, F.lit(0)).cast("long")
    return df.select(
        F.lit(check).alias("check"),
        F.lit(table).alias("table_name"),
        F.lit(",".join(columns)).alias("column_name"),
        v.alias("violations"),
        (v == 0).alias("passed"),
    )


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_row_checks(tables: Mapping[str, DataFrame], checks: Sequence[RowCheck]) -> DataFrame:
    """Evaluate row checks with one aggregate per table."""
    parts = []
    by_table: dict[str, list[RowCheck]] = {}
    for c in checks:
        by_table.setdefault(c.table, []).append(c)
    for table, group in by_table.items():
        agg = tables[table].agg(*[F.count_if(c.violation).alias(f"_v{i}") for i, c in enumerate(group)])
        rows = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c.check).alias("check"),
                        F.lit(c.table).alias("table_name"),
                        F.lit(",".join(c.columns)).alias("column_name"),
                        F.coalesce(F.col(f"_v{i}"), F.lit(0)).cast("long").alias("violations"),
                    )
                    for i, c in enumerate(group)
                ]
            )
        ).alias("r")
        parts.append(agg.select(rows).select("r.*").withColumn("passed", F.col("violations") == 0))
    return _union(parts)


# Row checks -----------------------------------------------------------------


def not_null(table: str, col: str) -> RowCheck:
    return RowCheck("not_null", table, (col,), F.col(col).isNull())


def accepted_values(table: str, col: str, values: Sequence[str], allow_null: bool) -> RowCheck:
    """Values outside the list; a null passes only with `allow_null`."""
    outside = ~F.col(col).isin(list(values))
    return RowCheck("accepted_values", table, (col,), outside if allow_null else (F.col(col).isNull() | outside))


def excluded_values(table: str, col: str, values: Sequence[str]) -> RowCheck:
    return RowCheck("excluded_values", table, (col,), F.col(col).isin(list(values)))


def non_negative(table: str, cols: Sequence[str]) -> RowCheck:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.coalesce(F.col(c) < 0, F.lit(False))
    return RowCheck("non_negative", table, tuple(cols), cond)


def lowercase(table: str, col: str) -> RowCheck:
    return RowCheck("lowercase", table, (col,), F.col(col).isNotNull() & (F.col(col) != F.lower(F.col(col))))


def ratio(table: str, value: str, num: str, den: str, tol: float = 0.01) -> RowCheck:
    """Where `den` > 0, `value` must be within `tol` of num / den."""
    gap = F.abs(F.col(value) - F.try_divide(F.col(num), F.col(den)))
    return RowCheck("ratio", table, (value,), (F.col(den) > 0) & (gap > tol))


def total_of(table: str, total: str, parts: Sequence[str]) -> RowCheck:
    s = F.lit(0)
    for p in parts:
        s = s + F.col(p)
    return RowCheck("sum", table, (total,), F.col(total) != s)


def ordered(table: str, lo: str, hi: str) -> RowCheck:
    return RowCheck("ordered", table, (lo, hi), F.col(lo) > F.col(hi))


def implies(table: str, when: Column, then: Column, cols: Sequence[str]) -> RowCheck:
    return RowCheck("implies", table, tuple(cols), when & ~then)


# Table-level checks -----------------------------------------------------------


def check_non_empty(df: DataFrame, table: str) -> DataFrame:
    counted = df.agg(F.count(F.lit(1)).alias("n"))
    return _result(counted, "non_empty", table, [], F.when(F.col("n") == 0, 1).otherwise(0))


def check_row_count(df: DataFrame, other: DataFrame, table: str, at_most: bool = False) -> DataFrame:
    """|rows(df) - rows(other)|, or with `at_most` how many rows df has beyond other.
    The two counts are combined by a signed sum, not a join."""
    signed = df.select(F.lit(1).alias("_s")).unionByName(other.select(F.lit(-1).alias("_s")))
    diff = signed.agg(F.coalesce(F.sum("_s"), F.lit(0)).alias("d"))
    violations = F.greatest(F.col("d"), F.lit(0)) if at_most else F.abs(F.col("d"))
    return _result(diff, "row_count", table, [], violations)


def check_columns(df: DataFrame, table: str, required: Sequence[str]) -> DataFrame:
    """Required columns missing from the table, matched by exact name."""
    missing = sum(1 for c in required if c not in df.columns)
    one = df.sparkSession.range(1)
    return _result(one, "columns", table, list(required), F.lit(missing))


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values (null counted as one value) held by more than one row, with n."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def check_unique(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """Distinct key values that occur more than once."""
    counted = duplicate_keys(df, keys).agg(F.count(F.lit(1)).alias("n"))
    return _result(counted, "unique", table, list(keys), F.col("n"))


def _parent_keys(parent: DataFrame, key: str, parent_key: str | None) -> DataFrame:
    return parent.select(F.col(parent_key or key).alias(key)).where(F.col(key).isNotNull()).distinct()


def orphans(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Child rows whose key equals no parent key; a null key is always an orphan. One
    anti join at every size; adaptive execution picks its kind and splits a partition
    that a frequent key fills."""
    return child.join(_parent_keys(parent, key, parent_key), on=key, how="left_anti").select(*child.columns)


def orphan_count(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """One row, n = orphan child rows. Child rows and parent keys are folded to one row per
    key in the same aggregation, so only distinct keys are shuffled and no join sorts them."""
    rows = child.select(key, F.lit(1).alias("_rows"), F.lit(False).alias("_known"))
    parents = parent.where(F.col(key).isNotNull()).select(key, F.lit(0).alias("_rows"), F.lit(True).alias("_known"))
    keys = rows.unionByName(parents).groupBy(key).agg(F.sum("_rows").alias("_rows"), F.bool_or("_known").alias("_known"))
    return keys.where(~F.col("_known")).agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("n"))


def check_foreign_key(child: DataFrame, parent: DataFrame, table: str, key: str) -> DataFrame:
    return _result(orphan_count(child, parent, key), "foreign_key", table, [key], F.col("n"))


# The suite --------------------------------------------------------------------

BRONZE_CUSTOMER_COLUMNS = (
    "customer_id",
    "first_name",
    "last_name",
    "email",
    "phone",
    "state",
    "registration_date",
    "customer_status",
)
PRODUCT_REQUIRED_COLUMNS = (
    "customer_id",
    "total_orders",
    "total_spend",
    "average_order_value",
    "first_order_date",
    "last_order_date",
    "open_tickets_count",
    "resolved_tickets_count",
    "web_events",
    "customer_segment",
    "customer_activity_status",
)

CHECK_FAMILIES = (
    "non_empty",
    "row_count",
    "columns",
    "unique",
    "not_null",
    "accepted_values",
    "excluded_values",
    "non_negative",
    "lowercase",
    "foreign_key",
    "ratio",
    "sum",
    "ordered",
    "implies",
)


def _row_checks(family: str) -> list[RowCheck]:
    dedup, product = "silver_customers_dedup", "customer_overview"
    checks = {
        "not_null": [
            not_null(dedup, "customer_id"),
            not_null(dedup, "phone"),
            not_null(product, "customer_id"),
            not_null(product, "customer_activity_status"),
        ],
        "accepted_values": [
            accepted_values(dedup, "customer_status", ["ACTIVE", "INACTIVE"], allow_null=True),
            accepted_values("silver_customer_support", "ticket_status", ["OPEN", "RESOLVED", "CLOSED"], allow_null=True),
            accepted_values(product, "customer_segment", SEGMENTS, allow_null=False),
            accepted_values(product, "customer_activity_status", ACTIVITY_STATUSES, allow_null=False),
        ],
        "excluded_values": [excluded_values("silver_orders_active", "order_status", ["CANCELLED"])],
        "non_negative": [
            non_negative("silver_orders", ["order_amount"]),
            non_negative("gold_customer_orders", ["total_spend"]),
            non_negative(
                "gold_customer_support", ["open_tickets_count", "resolved_tickets_count", "closed_tickets_count"]
            ),
            non_negative(product, ["total_spend", "total_orders", "average_order_value"]),
        ],
        "lowercase": [lowercase(dedup, "email")],
        "ratio": [ratio("gold_customer_orders", "average_order_value", "total_spend", "total_orders")],
        "sum": [
            total_of(
                "gold_customer_support",
                "ticket_counts",
                ["open_tickets_count", "resolved_tickets_count", "closed_tickets_count"],
            ),
            total_of(
                "gold_customer_engagement",
                "web_events",
                ["cart_events", "login_events", "page_view_events", "product_view_events", "search_events"],
            ),
        ],
        "ordered": [ordered(product, "first_order_date", "last_order_date")],
        "implies": [
            implies(
                product,
                F.col("total_orders") == 0,
                (F.col("total_spend") == 0) & (F.col("average_order_value") == 0),
                ["total_orders", "total_spend", "average_order_value"],
            )
        ],
    }
    return checks.get(family, [])


def check_family(family: str, tables: Mapping[str, DataFrame], sources: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """The rows of one kind of check over the layer tables. `sources` (raw sources by
    name) is needed for the bronze row counts; without it bronze tables are compared
    with themselves."""
    if family not in CHECK_FAMILIES:
        raise ValueError(f"unknown check {family!r}")
    t = tables
    if family == "non_empty":
        return _union([check_non_empty(t[b], b) for b in BRONZE_SOURCES])
    if family == "row_count":
        src = sources or {}
        parts = [check_row_count(t[b], src.get(s, t[b]), b) for b, s in BRONZE_SOURCES.items()]
        parts.append(
            check_row_count(t["silver_customers_dedup"], t["bronze_customers"], "silver_customers_dedup", at_most=True)
        )
        parts.append(check_row_count(t["customer_overview"], t["silver_customers_dedup"], "customer_overview"))
        return _union(parts)
    if family == "columns":
        return _union(
            [
                check_columns(t["bronze_customers"], "bronze_customers", BRONZE_CUSTOMER_COLUMNS),
                check_columns(t["customer_overview"], "customer_overview", PRODUCT_REQUIRED_COLUMNS),
            ]
        )
    if family == "unique":
        return _union(
            [
                check_unique(t[name], name, [key])
                for name, key in (
                    ("silver_customers_dedup", "customer_id"),
                    ("silver_orders", "order_id"),
                    ("gold_customer_orders", "customer_id"),
                    ("gold_customer_engagement", "customer_id"),
                    ("customer_overview", "customer_id"),
                )
            ]
        )
    if family == "foreign_key":
        parent = t["silver_customers_dedup"]
        return _union(
            [
                check_foreign_key(t[name], parent, name, "customer_id")
                for name in ("silver_orders", "silver_customer_support", "silver_web_events")
            ]
        )
    return run_row_checks(t, _row_checks(family))


def quality_suite(
    tables: Mapping[str, DataFrame],
    sources: Mapping[str, DataFrame] | None = None,
    families: Sequence[str] = CHECK_FAMILIES,
) -> DataFrame:
    """Run the checks (all 41 by default) and report one row per check with its
    layer: bronze, silver, gold, or customer_overview for the product."""
    table_checks = [f for f in families if not _row_checks(f)]
    row_checks = [c for f in families for c in _row_checks(f)]
    parts = [check_family(f, tables, sources) for f in table_checks]
    if row_checks:
        parts.append(run_row_checks(tables, row_checks))
    report = _union(parts)
    layer = F.col("table_name")
    for prefix in ("bronze", "silver", "gold"):
        layer = F.when(F.col("table_name").startswith(prefix + "_"), F.lit(prefix)).otherwise(layer)
    return report.select("check", layer.alias("layer"), "table_name", "column_name", "violations", "passed")


def run_quality_suite(
    tables: Mapping[str, DataFrame],
    sources: Mapping[str, DataFrame] | None = None,
    families: Sequence[str] = CHECK_FAMILIES,
    max_workers: int = 8,
) -> DataFrame:
    """Evaluate `quality_suite` now and return the report (one row per check) as a small
    DataFrame. All checks of single rows are one job that scans each table once; each other
    kind of check is a job beside it."""
    by_row = [f for f in families if _row_checks(f)]
    kinds = {f: [f] for f in families if f not in by_row} | ({"rows": by_row} if by_row else {})
    jobs = {name: (lambda fs=fs: quality_suite(tables, sources, fs).collect()) for name, fs in kinds.items()}
    rows = [tuple(r) for found in run_concurrently(jobs, max_workers).values() for r in found]
    spark = next(iter(tables.values())).sparkSession
    schema = "check string, layer string, table_name string, column_name string, violations bigint, passed boolean"
    return spark.createDataFrame(rows, schema)


def integrity_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Five integrity counts over silver tables, reported as counts with no pass or fail."""
    dedup = tables["silver_customers_dedup"]
    orders = tables["silver_orders"]
    parts = [
        orphan_count(orders, dedup, "customer_id").select(
            F.lit("orders_with_unknown_customer").alias("measure"), F.col("n").alias("value")
        ),
        orphan_count(tables["silver_customer_support"], dedup, "customer_id").select(
            F.lit("tickets_with_unknown_customer").alias("measure"), F.col("n").alias("value")
        ),
        dedup.agg(F.count_if(F.col("customer_id").isNull()).cast("long").alias("value")).select(
            F.lit("null_customer_ids").alias("measure"), "value"
        ),
        duplicate_keys(dedup, ["customer_id"]).agg(F.count(F.lit(1)).cast("long").alias("value")).select(
            F.lit("repeated_customer_ids").alias("measure"), "value"
        ),
        orders.agg(F.count_if(F.col("order_amount") < 0).cast("long").alias("value")).select(
            F.lit("negative_order_amounts").alias("measure"), "value"
        ),
    ]
    return _union(parts)

