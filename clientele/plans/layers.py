"""Lazy bronze -> silver -> gold -> product plans over a folder of raw sources.

Nothing here writes or collects: each function returns DataFrames whose plans start
at the source scans, so Catalyst prunes columns and pushes filters all the way down
and a report reads only what it needs. `plans.refresh` stores the same layers as
tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from clientele.operators.clean import build_silver
from clientele.operators.metrics import build_gold
from clientele.operators.product import customer_overview
from clientele.sources.files import bronze_from_sources, read_sources


def bronze_layer(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    return bronze_from_sources(read_sources(spark, source_dir, fmt))


def all_layers(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Bronze, silver and gold tables by name."""
    tables = bronze_layer(spark, source_dir, fmt)
    tables.update(build_silver(tables))
    tables.update(build_gold(tables))
    return tables


def overview_of(tables: dict[str, DataFrame], as_of: dt.date | str | None, status_rule: str = "documented") -> DataFrame:
    """`customer_overview` over a dict of silver and gold tables."""
    return customer_overview(
        tables["silver_customers_dedup"],
        tables["gold_customer_orders"],
        tables["gold_customer_support"],
        tables["gold_customer_engagement"],
        as_of=as_of,
        status_rule=status_rule,
    )
