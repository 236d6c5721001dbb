"""Search and browse the product: search, filters, rankings, facets, distributions.

These run on the product table. A ranking with a limit plans as a top-k
(`TakeOrderedAndProject`), which keeps the best k rows per task and needs no
shuffle of the table. A full ranking sorts by range partitioning and numbers the
rows from per-partition offsets, so it never gathers the table into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientele.functions.status import ACTIVITY_STATUSES, SEGMENTS
from clientele.functions.text import search_text
from clientele.session import materialize

SEARCH_FIELDS = ("customer_id", "first_name", "last_name", "email")
LIST_COLUMNS = (
    "customer_id",
    "first_name",
    "last_name",
    "email",
    "customer_segment",
    "customer_activity_status",
    "total_orders",
    "total_spend",
)


def search_predicate(term: str | None, regex: bool = False) -> Column:
    """Whether a row's id, names and e-mail (joined by spaces, null fields skipped,
    lower-cased) contain the term. The term is stripped of surrounding white space
    and lower-cased; it matches literally unless `regex`, in which case it is a
    Java regular expression that must match some substring. An empty term matches
    every row."""
    t = (term or "").strip().lower()
    if not t:
        return F.lit(True)
    text = search_text(*SEARCH_FIELDS)
    return text.rlike(t) if regex else text.contains(F.lit(t))


def search_customers(df: DataFrame, term: str | None, regex: bool = False) -> DataFrame:
    """Rows whose search text contains `term` (see `search_predicate`)."""
    return df.where(search_predicate(term, regex))


def filter_predicate(
    segments: Sequence[str] | None,
    statuses: Sequence[str] | None,
    status_col: str = "customer_activity_status",
) -> Column:
    """OR within a list, AND between lists; an empty list imposes nothing, and a
    null value never matches a non-empty list."""
    cond = F.lit(True)
    if segments:
        cond = cond & F.coalesce(F.col("customer_segment").isin(list(segments)), F.lit(False))
    if statuses:
        cond = cond & F.coalesce(F.col(status_col).isin(list(statuses)), F.lit(False))
    return cond


def filter_customers(
    df: DataFrame,
    segments: Sequence[str] | None = None,
    statuses: Sequence[str] | None = None,
    status_col: str = "customer_activity_status",
) -> DataFrame:
    """Rows whose segment and status are in the given lists."""
    return df.where(filter_predicate(segments, statuses, status_col))


def customer_profile(df: DataFrame, customer_id: str) -> DataFrame:
    """One customer's row, compared exactly, with a display label
    'id — first last' (null name parts as empty text). No row when none matches."""
    label = F.concat(
        F.coalesce(F.col("customer_id"), F.lit("")),
        F.lit(" — "),
        F.coalesce(F.col("first_name"), F.lit("")),
        F.lit(" "),
        F.coalesce(F.col("last_name"), F.lit("")),
    )
    return df.where(F.col("customer_id") == F.lit(customer_id)).withColumn("label", label)


def _spend_order() -> list[Column]:
    return [F.col("total_spend").desc_nulls_last(), F.col("customer_id").asc_nulls_last()]


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based position under a total `order`, without a single-task window.

    The rows are range-partitioned and sorted, each row gets its index inside its
    partition, and a small table of per-partition row counts (one row per partition)
    gives each partition its starting offset. The sorted rows are materialized first
    (see `session.materialize`) so the counts and the numbering read the same
    partitions.
    """
    part = "_part"
    idx = "_idx"
    sorted_rows = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    # monotonically_increasing_id puts the partition index in the upper 31 bits and
    # the row's index within the partition in the lower 33.
    sorted_rows = sorted_rows.select(
        "*",
        F.shiftright(F.col("_mid"), 33).alias(part),
        F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)).alias(idx),
    ).drop("_mid")
    sorted_rows = materialize(sorted_rows)
    counts = sorted_rows.groupBy(part).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        part,
        (F.sum("_n").over(Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    # One row per partition of the sorted table: small, bounded by the partition count.
    numbered = sorted_rows.join(F.broadcast(offsets), on=part, how="inner")
    return numbered.withColumn(name, (F.col("_offset") + F.col(idx) + 1).cast("long")).drop(part, idx, "_offset")


def rank_by_spend(df: DataFrame, k: int | None = None, columns: Sequence[str] = LIST_COLUMNS) -> DataFrame:
    """Rows by total spend, highest first, then customer id (nulls last), with their
    1-based rank; only ranks up to k when k is given."""
    if k is not None and k < 1:
        raise ValueError("k must be a positive integer")
    cols = list(columns)
    if k is not None:
        top = df.orderBy(*_spend_order()).limit(k).select(*cols)
        # At most k rows: numbering them in one window is cheap.
        ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*_spend_order())).cast("long"))
    else:
        ranked = number_rows(df.select(*cols), _spend_order())
    return ranked.select("rank", *cols)


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] = ("customer_id",)) -> DataFrame:
    """The first n rows in a repeatable order (ascending, nulls last)."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in order_by]).limit(n)


def facet_values(df: DataFrame, columns: Sequence[str] = ("customer_segment", "customer_activity_status")) -> DataFrame:
    """Distinct non-null values of each column, as (facet, value) rows."""
    parts = [
        df.where(F.col(c).isNotNull()).select(F.lit(c).alias("facet"), F.col(c).cast("string").alias("value")).distinct()
        for c in columns
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def label_distribution(df: DataFrame, col: str, labels: Sequence[str]) -> DataFrame:
    """Rows per label, every label listed (0 when absent); other values are not
    reported."""
    spark = df.sparkSession
    wanted = spark.createDataFrame([(v,) for v in labels], f"{col} string")
    counts = df.where(F.col(col).isin(list(labels))).groupBy(col).agg(F.count(F.lit(1)).alias("n_customers"))
    # The counts hold at most one row per label, so broadcasting them is safe.
    return (
        wanted.join(F.broadcast(counts), on=col, how="left")
        .select(col, F.coalesce(F.col("n_customers"), F.lit(0)).cast("long").alias("n_customers"))
    )


def segment_distribution(df: DataFrame) -> DataFrame:
    return label_distribution(df, "customer_segment", SEGMENTS)


def activity_distribution(df: DataFrame, statuses: Sequence[str] = ACTIVITY_STATUSES) -> DataFrame:
    return label_distribution(df, "customer_activity_status", statuses)


def segment_activity_matrix(
    df: DataFrame, segments: Sequence[str] = SEGMENTS, statuses: Sequence[str] = ACTIVITY_STATUSES
) -> DataFrame:
    """Customers for every (segment, activity status) pair, with their share of all
    rows (0 on an empty table)."""
    spark = df.sparkSession
    pairs = spark.createDataFrame(
        [(s, a) for s in segments for a in statuses], "customer_segment string, customer_activity_status string"
    )
    keys = ["customer_segment", "customer_activity_status"]
    # Grouping by both columns leaves at most a few dozen rows; the grand total is
    # summed over that small table.
    everything = Window.partitionBy()
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    groups = groups.withColumn("total", F.sum("n").over(everything))
    # At most one row per (segment, status) value pair found: safe to broadcast.
    counts = pairs.join(F.broadcast(groups), on=keys, how="left")
    total = F.coalesce(F.max("total").over(everything), F.lit(0))
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return counts.select(
        *keys,
        n.alias("n_customers"),
        F.when(total > 0, n / total).otherwise(F.lit(0.0)).alias("share"),
    )


def match_summary(
    df: DataFrame,
    term: str | None = None,
    segments: Sequence[str] | None = None,
    statuses: Sequence[str] | None = None,
    status_col: str = "customer_activity_status",
) -> DataFrame:
    """How many rows pass the literal search and the filters, out of all rows."""
    cond = search_predicate(term) & filter_predicate(segments, statuses, status_col)
    return df.agg(F.count_if(cond).cast("long").alias("matched"), F.count(F.lit(1)).cast("long").alias("total"))


def customer_search_list(
    df: DataFrame,
    term: str | None = None,
    segments: Sequence[str] | None = None,
    statuses: Sequence[str] | None = None,
    k: int | None = None,
    status_col: str = "customer_activity_status",
) -> DataFrame:
    """The search page's list: searched and filtered rows ranked by spend, top k. Pass
    `status_col="customer_status"` for the product with the recency status."""
    columns = [status_col if c == "customer_activity_status" else c for c in LIST_COLUMNS]
    found = filter_customers(search_customers(df, term), segments, statuses, status_col)
    return rank_by_spend(found, k, list(dict.fromkeys(columns)))
