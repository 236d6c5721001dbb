"""Publishing customer_overview only after it passed its checks.

Readers query a view in a database of their own. A run rebuilds every layer in another
database, checks it there, writes a new version of the product beside the one in use and
then points the view at it. Until that last step readers see the version before; a run that
is blocked, fails or is interrupted changes nothing for them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.operators.product import resolve_as_of
from clientele.plans.refresh import refresh
from clientele.sources.files import qualified, read_table, save_table
from clientele.sources.schemas import PRODUCT_TABLE

#: The table that keeps the check reports of all runs.
RUNS_TABLE = "refresh_runs"

PUBLISHED, BLOCKED = "PUBLISHED", "BLOCKED"


def write_version(df: DataFrame, name: str, database: str) -> str:
    """Write `df` as a new table for the view `name` and return the table's name. Nobody
    reads it before `point_view`."""
    version = f"{name}_{uuid.uuid4().hex}"
    save_table(df, version, database)
    return version


def point_view(spark: SparkSession, name: str, version: str, database: str) -> DataFrame:
    """Let the view `name` show the table `version`, in one step of the catalog."""
    spark.sql(f"CREATE OR REPLACE VIEW {qualified(name, database)} AS SELECT * FROM {qualified(version, database)}")
    return read_table(spark, name, database)


def gated_refresh(
    spark: SparkSession,
    source_dir: str,
    build_database: str,
    reader_database: str,
    as_of: dt.date | str | None = None,
    blocking: str = "true",
    fmt: str = "csv",
) -> DataFrame:
    """Rebuild every layer in `build_database`, run the quality checks on it, and publish
    the new customer_overview to `reader_database` unless a blocking check fails.

    `blocking` is a condition over the columns of the check report that says which checks
    may block: by default all, "false" for none, or for example
    "layer = 'customer_overview' OR check = 'unique'". A failing check never raises.

    Returns this run's report: the checks with run_id, as_of, finished_at, whether each was
    blocking, and the verdict, PUBLISHED or BLOCKED. The reports of all runs stay in the
    table refresh_runs. The report is kept before the view changes, so a run interrupted
    between the two leaves the version before; running again publishes. Versions that were
    replaced stay as tables, for readers that still use them."""
    day = resolve_as_of(as_of)
    for database in (build_database, reader_database):
        if not spark.catalog.databaseExists(database):
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    report = refresh(spark, source_dir, build_database, day, fmt).withColumn("blocking", F.coalesce(F.expr(blocking), F.lit(False)))
    passed = report.where("blocking AND NOT passed").isEmpty()
    if passed:
        version = write_version(read_table(spark, PRODUCT_TABLE, build_database), PRODUCT_TABLE, reader_database)
    run = {
        "run_id": F.lit(uuid.uuid4().hex),
        "as_of": F.lit(day),
        "finished_at": F.lit(dt.datetime.now(dt.timezone.utc)),
        "verdict": F.lit(PUBLISHED if passed else BLOCKED),
    }
    report = report.select(*(value.alias(name) for name, value in run.items()), *report.columns)
    report.coalesce(1).write.mode("append").format("parquet").saveAsTable(qualified(RUNS_TABLE, reader_database))
    if passed:
        point_view(spark, PRODUCT_TABLE, version, reader_database)
    return report
