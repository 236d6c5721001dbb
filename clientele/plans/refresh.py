"""The batch refresh: source files -> bronze -> silver -> gold -> customer_overview,
stored as catalog tables, then the quality suite over what was stored.

Every step replaces its tables whole and reads only tables written before it, so a
refresh stopped at any point and started again, or simply run twice, leaves the
same tables and the same report as one clean run. Each stored table is read back
before the next step uses it: the plan of a later layer starts at storage instead
of re-running the earlier layers, and no step reads the table it overwrites.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.operators import activity, clean, metrics, product, quality
from clientele.operators.product import resolve_as_of
from clientele.session import run_concurrently
from clientele.sources.files import (
    read_csv,
    read_source,
    read_table,
    save_table,
    write_csv,
)
from clientele.sources.schemas import (
    ALL_TABLES,
    BRONZE_SOURCES,
    GOLD_TABLES,
    PRODUCT_TABLE,
    SILVER_TABLES,
    SOURCE_SCHEMAS,
    layer_of,
)


def _report(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) of stored tables. Counting Parquet files needs only
    their footers."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
             for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_bronze(spark: SparkSession, source_dir: str, database: str | None = None, fmt: str = "csv") -> DataFrame:
    """Load the five sources unchanged into the bronze tables; report their row counts.

    Each source is read with its declared schema (ids, phones and enumerations as
    text, dates as DATE, amounts as DOUBLE; only an empty CSV field is null).
    Repeats, padding and bad values are kept. The five loads run as concurrent jobs.
    The database is created in the warehouse when the catalog lacks it.
    """
    if database and not spark.catalog.databaseExists(database):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    tasks = {
        table: (lambda table=table, source=source: save_table(read_source(spark, source_dir, source, fmt), table, database))
        for table, source in BRONZE_SOURCES.items()
    }
    return _report(spark, run_concurrently(tasks))


def build_silver(spark: SparkSession, database: str | None = None) -> DataFrame:
    """Write the seven silver tables from the bronze tables; report row counts.

    Tables that depend on each other are written in order (accounts before their
    deduplication, latest orders before active orders); the independent chains run
    as concurrent jobs."""
    bronze = {t: read_table(spark, t, database) for t in BRONZE_SOURCES}

    def accounts():
        stored = save_table(clean.standardise_customers(bronze["bronze_customers"]), "silver_customers", database)
        dedup = save_table(clean.dedup_customers(stored), "silver_customers_dedup", database)
        return {"silver_customers": stored, "silver_customers_dedup": dedup}

    def orders():
        stored = save_table(clean.latest_orders(bronze["bronze_orders"]), "silver_orders", database)
        active = save_table(clean.active_orders(stored), "silver_orders_active", database)
        return {"silver_orders": stored, "silver_orders_active": active}

    def single(name, df):
        return lambda: {name: save_table(df, name, database)}

    chains = {
        "accounts": accounts,
        "orders": orders,
        "payments": single("silver_payments", clean.standardise_payments(bronze["bronze_payments"])),
        "tickets": single("silver_customer_support", clean.standardise_tickets(bronze["bronze_customer_support"])),
        "events": single("silver_web_events", clean.standardise_web_events(bronze["bronze_web_events"])),
    }
    written: dict[str, DataFrame] = {}
    for result in run_concurrently(chains).values():
        written.update(result)
    return _report(spark, {t: written[t] for t in SILVER_TABLES})


def build_gold(spark: SparkSession, database: str | None = None) -> DataFrame:
    """Write the three gold tables from the silver tables, as concurrent jobs; report
    row counts."""
    silver = {t: read_table(spark, t, database) for t in SILVER_TABLES}
    plans = metrics.build_gold(silver)
    tasks = {name: (lambda name=name, df=df: save_table(df, name, database)) for name, df in plans.items()}
    gold = run_concurrently(tasks)
    return _report(spark, {t: gold[t] for t in GOLD_TABLES})


def build_payment_metrics(spark: SparkSession, database: str | None = None) -> DataFrame:
    """Write gold_customer_payments from the silver payments and orders and return it as
    stored."""
    found = metrics.payment_metrics(read_table(spark, "silver_payments", database), read_table(spark, "silver_orders", database))
    return save_table(found, "gold_customer_payments", database)


def build_customer_overview(
    spark: SparkSession,
    database: str | None = None,
    as_of: dt.date | str | None = None,
    status_rule: str = "documented",
) -> DataFrame:
    """Write customer_overview from the stored deduplicated accounts and gold tables
    and return it as stored. `as_of` is resolved once, here."""
    day = resolve_as_of(as_of)
    overview = product.customer_overview(
        read_table(spark, "silver_customers_dedup", database),
        read_table(spark, "gold_customer_orders", database),
        read_table(spark, "gold_customer_support", database),
        read_table(spark, "gold_customer_engagement", database),
        as_of=day,
        status_rule=status_rule,
    )
    return save_table(overview, PRODUCT_TABLE, database)


def support_call_list(
    spark: SparkSession, database: str | None = None, as_of: dt.date | str | None = None, reader_database: str | None = None
) -> DataFrame:
    """Every ticket still open with its customer's columns from the stored
    customer_overview, that of `reader_database` where the product is published apart."""
    overview = read_table(spark, PRODUCT_TABLE, reader_database or database)
    return activity.support_call_list(read_table(spark, "silver_customer_support", database), overview, as_of)


def check_row_counts(spark: SparkSession, source_dir: str, database: str | None = None, fmt: str = "csv") -> DataFrame:
    """Whether the stored bronze tables have the rows of their source files, the
    deduplicated accounts no more than bronze, and the product those of the accounts."""
    sources = {name: read_source(spark, source_dir, name, fmt) for name in SOURCE_SCHEMAS}
    return quality.check_family("row_count", stored_tables(spark, database), sources)


def stored_tables(spark: SparkSession, database: str | None = None) -> dict[str, DataFrame]:
    """The 16 tables of a refresh, read from the catalog."""
    return {t: read_table(spark, t, database) for t in ALL_TABLES}


def quality_suite(
    spark: SparkSession,
    database: str | None = None,
    source_dir: str | None = None,
    fmt: str = "csv",
) -> DataFrame:
    """The 41 checks over the stored tables, evaluated now (one concurrent job per
    kind of check). With `source_dir`, bronze row counts are compared with the
    source files; without, with themselves."""
    sources = None
    if source_dir is not None:
        sources = {name: read_source(spark, source_dir, name, fmt) for name in SOURCE_SCHEMAS}
    return quality.run_quality_suite(stored_tables(spark, database), sources)


def table_inventory(spark: SparkSession, database: str | None = None) -> DataFrame:
    """The tables of a refresh with their layer and row count."""
    report = _report(spark, stored_tables(spark, database))
    layer = F.col("table_name")
    for t in ALL_TABLES:
        layer = F.when(F.col("table_name") == t, F.lit(layer_of(t))).otherwise(layer)
    return report.select("table_name", layer.alias("layer"), "row_count")


def refresh(
    spark: SparkSession,
    source_dir: str,
    database: str | None = None,
    as_of: dt.date | str | None = None,
    fmt: str = "csv",
) -> DataFrame:
    """Whole refresh: rebuild bronze, silver, gold and customer_overview in order, then
    run the quality suite over the stored tables and return its report.

    `as_of` is resolved once at the start. The report is computed before returning,
    so it describes the tables this run wrote.
    """
    day = resolve_as_of(as_of)
    load_bronze(spark, source_dir, database, fmt).collect()
    build_silver(spark, database).collect()
    build_gold(spark, database).collect()
    build_customer_overview(spark, database, day)
    return quality_suite(spark, database, source_dir, fmt)


def export_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write `df` as a headed CSV folder and return the files read back with the
    same column types: values with commas, quotes, line breaks or surrounding blanks survive,
    nulls return as nulls and dates are written as ISO yyyy-mm-dd. An existing
    `path` is an error unless `mode="overwrite"`."""
    write_csv(df, path, mode)
    return read_csv(df.sparkSession, path, df.schema, multiline=True, keep_empty=True)
