"""Profiling of raw sources: shape, types, missing values, repeats, invalid values,
relationships and approximate distinct counts.

Each profile takes a mapping of table name -> DataFrame and returns one DataFrame
for all tables. Per table, every per-column measure is computed in a single
aggregate and then unpivoted, so a table is scanned once per profile.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clientele.functions.text import norm

# Allowed values of the enumerated source columns, per (source, column).
ENUMERATIONS: dict[tuple[str, str], tuple[str, ...]] = {
    ("customers", "customer_status"): ("ACTIVE", "INACTIVE"),
    ("customer_orders", "order_status"): ("COMPLETED", "DELIVERED", "CANCELLED", "PENDING"),
    ("payments", "payment_status"): ("SUCCESS", "FAILED", "REFUNDED"),
    ("support_tickets", "category"): ("ACCOUNT", "PAYMENT", "PRODUCT", "DELIVERY"),
    ("support_tickets", "ticket_status"): ("OPEN", "RESOLVED", "CLOSED"),
    ("web_events", "event_type"): ("PAGE_VIEW", "PRODUCT_VIEW", "LOGIN", "CART", "SEARCH"),
    ("web_events", "channel"): ("WEB", "MOBILE", "EMAIL"),
}

# Money columns, which must not be negative.
AMOUNTS: tuple[tuple[str, str], ...] = (
    ("customer_orders", "order_amount"),
    ("payments", "payment_amount"),
)

# References between sources: (child, child key, parent, parent key).
RELATIONSHIPS: tuple[tuple[str, str, str, str], ...] = (
    ("customer_orders", "customer_id", "customers", "customer_id"),
    ("support_tickets", "customer_id", "customers", "customer_id"),
    ("web_events", "customer_id", "customers", "customer_id"),
    ("payments", "order_id", "customer_orders", "order_id"),
)


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _per_column(df: DataFrame, table: str, measures: dict[str, Column], value_name: str) -> DataFrame:
    """One aggregate over `df` computing a BIGINT per column, unpivoted to
    (table_name, column_name, value_name) rows."""
    agg = df.agg(*[m.cast("long").alias(c) for c, m in measures.items()])
    return agg.unpivot([], list(measures), "column_name", value_name).select(
        F.lit(table).alias("table_name"), "column_name", value_name
    )


def _is_missing(df: DataFrame, col: str) -> Column:
    c = F.col(col)
    if isinstance(df.schema[col].dataType, T.FloatType | T.DoubleType):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def profile_shape(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows (repeats included) and columns of each table."""
    return _union(
        [
            df.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).cast("long").alias("n_columns")
            )
            for name, df in tables.items()
        ]
    )


def profile_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Missing values per column: null, or NaN in floating-point columns. Empty text,
    blanks and the text NA are values."""
    return _union(
        [
            _per_column(df, name, {c: F.count_if(_is_missing(df, c)) for c in df.columns}, "n_nulls")
            for name, df in tables.items()
        ]
    )


def duplicate_count(df: DataFrame) -> DataFrame:
    """One row, n_duplicates = rows minus distinct rows, null equal to null.

    Grouping by every column combines repeats before the shuffle, so a row repeated
    very many times is folded where it is read."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("n_duplicates"))


def profile_duplicates(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows that repeat an earlier row in full, per table."""
    return _union(
        [duplicate_count(df).select(F.lit(name).alias("table_name"), "n_duplicates") for name, df in tables.items()]
    )


def profile_types(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Column types in column order: 1-based position and Spark SQL type name."""
    spark = next(iter(tables.values())).sparkSession
    rows = [
        (name, i + 1, f.name, f.dataType.simpleString().lower())
        for name, df in tables.items()
        for i, f in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")


def profile_invalid_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per checked column: non-null values and those breaking the column's rule (an
    enumeration value outside its list after trimming and upper-casing, or a
    negative amount)."""
    parts = []
    for name, df in tables.items():
        rules: dict[str, Column] = {}
        for (table, col), allowed in ENUMERATIONS.items():
            if table == name:
                rules[col] = ~norm(col).isin(list(allowed))
        for table, col in AMOUNTS:
            if table == name:
                rules[col] = F.col(col) < 0
        if not rules:
            continue
        measures = {}
        for col, bad in rules.items():
            measures[f"{col}__values"] = F.count(col)
            measures[f"{col}__invalid"] = F.count_if(F.col(col).isNotNull() & bad)
        agg = df.agg(*[m.cast("long").alias(k) for k, m in measures.items()])
        stacked = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(col).alias("column_name"),
                        F.col(f"{col}__values").alias("n_values"),
                        F.col(f"{col}__invalid").alias("n_invalid"),
                    )
                    for col in rules
                ]
            )
        ).alias("r")
        parts.append(agg.select(stacked).select(F.lit(name).alias("table_name"), "r.*"))
    return _union(parts)


def relationship_profile(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str, label: str) -> DataFrame:
    """How many child rows find a parent, for one reference.

    The child side is first folded to one row per key with its row count (combined
    before the shuffle, so a hot key costs nothing extra); only distinct keys are
    then joined with the distinct parent keys.
    """
    keys = child.groupBy(F.col(child_key).alias("_key")).agg(F.count(F.lit(1)).alias("_rows"))
    parents = parent.select(F.col(parent_key).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    found = keys.join(parents.withColumn("_found", F.lit(True)), on="_key", how="left")
    return found.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("child_rows"),
        F.coalesce(F.sum(F.when(F.col("_key").isNull(), F.col("_rows"))), F.lit(0)).cast("long").alias("null_keys"),
        F.coalesce(F.sum(F.when(F.col("_key").isNotNull() & F.col("_found").isNull(), F.col("_rows"))), F.lit(0))
        .cast("long")
        .alias("orphan_rows"),
        F.count("_key").cast("long").alias("distinct_keys"),
    ).select(F.lit(label).alias("relationship"), "*")


def profile_relationships(tables: Mapping[str, DataFrame]) -> DataFrame:
    """For each reference between sources: child rows, null keys, orphan rows (a
    non-null key equal to no parent key, compared exactly) and distinct keys."""
    return _union(
        [
            relationship_profile(tables[c], ck, tables[p], pk, f"{c}.{ck}->{p}.{pk}")
            for c, ck, p, pk in RELATIONSHIPS
            if c in tables and p in tables
        ]
    )


def approx_distinct_profile(tables: Mapping[str, DataFrame], lg_k: int = 14) -> DataFrame:
    """Approximate distinct non-null values per column, compared as text, with the
    table's exact row count. One scan and one aggregate per table, holding a HyperLogLog
    sketch of 2 ** `lg_k` registers for each column."""
    parts = []
    for name, df in tables.items():
        # Sketches skip empty text, so every value gets a prefix.
        sketches = [F.hll_sketch_agg(F.concat(F.lit("="), F.col(c).cast("string")), lg_k).alias(c) for c in df.columns]
        found = df.agg(F.count(F.lit(1)).alias("_rows"), *sketches)
        rows = [
            F.struct(F.lit(c).alias("column_name"), F.coalesce(F.hll_sketch_estimate(c), F.lit(0)).cast("long").alias("approx_distinct"))
            for c in df.columns
        ]
        listed = found.select("_rows", F.explode(F.array(*rows)).alias("r"))
        parts.append(listed.select(F.lit(name).alias("table_name"), "r.*", F.col("_rows").alias("n_rows")))
    return _union(parts)


def profile_sources(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The source profiling report: per column its position, type and missing values,
    with the table's rows and full-row repeats on each of its rows. Each table is
    scanned once: repeated rows are folded, and all figures come from the distinct
    rows and their counts."""
    parts = []
    for name, df in tables.items():
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("long")
        missing = {f"_null{i}": total(F.when(_is_missing(df, c), F.col("_n"))) for i, c in enumerate(df.columns)}
        found = groups.agg(
            total(F.col("_n")).alias("n_rows"), total(F.col("_n") - 1).alias("n_duplicates"), *(m.alias(c) for c, m in missing.items())
        )
        rows = [
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString().lower()).alias("data_type"),
                F.col(f"_null{i}").alias("n_nulls"),
            )
            for i, f in enumerate(df.schema)
        ]
        listed = found.select("n_rows", "n_duplicates", F.explode(F.array(*rows)).alias("r"))
        parts.append(listed.select(F.lit(name).alias("table_name"), "r.*", "n_rows", "n_duplicates"))
    return _union(parts)
