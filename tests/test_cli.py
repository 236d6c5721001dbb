"""The command-line entry point writes a report and refuses an unknown one."""

from __future__ import annotations

import os

import pytest

from clientele import jobs
from clientele.__main__ import main
from clientele.sources.files import save_table

from .conftest import data_dir


def test_report_command_writes_parquet(spark, scratch_dir):
    out = os.path.join(scratch_dir, "segments")
    assert main(["report", "segment_distribution", "--source", data_dir("sf0.001"), "--output", out]) == 0
    rows = {r.customer_segment: r.n_customers for r in spark.read.parquet(out).collect()}
    assert set(rows) == {"VIP", "HIGH_VALUE", "FREQUENT", "REGULAR", "OCCASIONAL"}
    assert sum(rows.values()) == jobs.customer_overview(spark, data_dir("sf0.001")).count()


def test_unknown_report_is_refused(spark, scratch_dir):
    with pytest.raises(SystemExit):
        main(["report", "no_such_report", "--source", data_dir("sf0.001"), "--output", scratch_dir + "/x"])


def test_search_reads_only_the_stored_product(spark, capsys):
    """The sources are not given, so the rows can only come from the stored table."""
    spark.sql("CREATE DATABASE stored_product")
    save_table(jobs.customer_overview(spark, data_dir("sf0.001")), "customer_overview", "stored_product")
    best = jobs.rank_by_spend(spark, data_dir("sf0.001"), k=1).first()
    assert main(["search", best.customer_id.lower(), "--database", "stored_product", "--top", "3"]) == 0
    assert best.customer_id in capsys.readouterr().out
    assert main(["search", "--database", "stored_product", "--segment", "no such segment"]) == 0
