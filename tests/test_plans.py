"""Physical plans: no Python evaluation, pruned scans, pushed filters, no single-task
windows over whole tables."""

from __future__ import annotations

import re

from clientele import jobs

from .conftest import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


def test_reports_run_in_the_jvm(spark):
    source = data_dir("sf0.001")
    for name in ("customer_overview", "search_customers", "profile_sources", "check_total_sums", "rank_by_spend"):
        plan = plan_of(getattr(jobs, name)(spark, source))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_overview_scans_only_needed_columns_and_pushes_filters(spark):
    plan = plan_of(jobs.customer_overview(spark, data_dir("sf0.001")))
    schemas = read_schemas(plan)
    events = [s for s in schemas if "event_id" in s]
    assert events and all("channel" not in s and "event_type" not in s for s in events)
    assert "GreaterThanOrEqual(order_amount,0.0)" in plan
    assert "WindowGroupLimit" in plan


def test_top_k_needs_no_global_sort(spark):
    plan = plan_of(jobs.customer_search_list(spark, data_dir("sf0.001"), k=20))
    assert "TakeOrderedAndProject" in plan


def test_orphans_are_one_anti_join(spark):
    plan = plan_of(jobs.orphan_events(spark, data_dir("sf0.001")))
    assert plan.count("LeftAnti") == 1 and plan.count("ReadSchema") == 2


def test_source_profiles_scan_each_table_once(spark):
    for report in (jobs.profile_sources, jobs.approx_distinct_profile):
        assert plan_of(report(spark, data_dir("sf0.001"))).count("ReadSchema") == 5
