"""Where jobs keep intermediate results: the cluster's checkpoint folder.

Jobs never pick a machine-local folder themselves. They read `spark.checkpoint.dir`
from the session (a shared file system path on a cluster), falling back to the
session's table warehouse for files they write; only tests and local runs set a
checkpoint folder of their own when it is unset.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint folder, or None when none is configured."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None) or None


def require_checkpoint_dir(spark: SparkSession) -> str:
    found = checkpoint_dir(spark)
    if not found:
        raise RuntimeError(
            "this job keeps intermediate files in the checkpoint folder; set "
            "spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared path"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(found)
    return found


def work_root(spark: SparkSession) -> str:
    """Shared folder for a run's own files: the checkpoint folder when configured,
    else a folder inside the session's table warehouse."""
    found = checkpoint_dir(spark)
    if found:
        return found
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_clientele_work")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run's files (see `work_root`)."""
    return os.path.join(work_root(spark), "clientele", f"{name}-{uuid.uuid4().hex}")


def ensure_database(spark: SparkSession, name: str) -> str:
    """Create the database `name` when the catalog lacks it, with its tables stored
    in a new folder under `work_root`; an existing database is used as it is."""
    if not spark.catalog.databaseExists(name):
        location = work_path(spark, f"db-{name}")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and cut its lineage, so later actions read the same rows.

    Uses a reliable checkpoint in the configured checkpoint folder. Without one,
    falls back to caching in memory and on disk; a lost cached block is then rebuilt
    from its lineage, which gives the same rows for deterministic plans.
    """
    if checkpoint_dir(df.sparkSession):
        require_checkpoint_dir(df.sparkSession)
        return df.checkpoint(eager=True)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    cached.count()
    return cached


def run_concurrently(tasks: dict[str, Callable[[], T]], max_workers: int = 8) -> dict[str, T]:
    """Run independent Spark actions from several threads at once and return their
    results by name. Spark schedules the jobs side by side, which keeps a cluster
    busy when each job alone is small; an exception in any task is raised."""
    if len(tasks) <= 1 or max_workers <= 1:
        return {name: fn() for name, fn in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}
