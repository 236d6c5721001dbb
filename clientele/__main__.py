"""Command line: run the refresh, or one report, with spark-submit.

    spark-submit -m clientele refresh --source /data/sources_csv --database customer_analytics --as-of 2026-07-01
    spark-submit -m clientele report customer_overview --source /data/extracts --output /data/out/overview
    spark-submit -m clientele search smith --database customer_analytics --status ACTIVE --top 20

`refresh` rebuilds the 16 tables and prints the quality report; it exits with
status 1 when a check fails. `report` writes one report as Parquet. `search` lists customers
of the stored product, which a refresh has built, without reading the sources.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from clientele import jobs
from clientele.operators.explore import customer_search_list
from clientele.operators.product import resolve_as_of
from clientele.plans import refresh
from clientele.sources.files import read_table
from clientele.sources.schemas import PRODUCT_TABLE


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="clientele")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="rebuild bronze, silver, gold and customer_overview, then check them")
    r.add_argument("--source", required=True, help="folder with the five sources")
    r.add_argument("--database", default=None, help="catalog database for the tables")
    r.add_argument("--as-of", default=None, help="reporting day (ISO date); today when left out")
    r.add_argument("--format", default="csv", choices=["csv", "parquet"], help="format of the sources")
    q = sub.add_parser("report", help="write one report as Parquet")
    q.add_argument("name", help="report name, a function of clientele.jobs")
    q.add_argument("--source", required=True, help="folder with the five sources as Parquet extracts")
    q.add_argument("--output", required=True, help="folder to write; must not exist")
    q.add_argument("--as-of", default=None, help="reporting day (ISO date); today when left out")
    c = sub.add_parser("search", help="list customers of the stored customer_overview by spend")
    c.add_argument("term", nargs="?", default="", help="part of an id, name or e-mail; all customers when left out")
    c.add_argument("--database", default=None, help="catalog database of the product")
    c.add_argument("--segment", action="append", help="only this customer segment; may be repeated")
    c.add_argument("--status", action="append", help="only this activity status; may be repeated")
    c.add_argument("--top", type=int, default=20, help="how many customers to list")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"clientele-{args.command}").getOrCreate()
    if args.command == "refresh":
        report = refresh.refresh(spark, args.source, args.database, args.as_of, args.format)
        report.orderBy("layer", "table_name", "check").show(100, truncate=False)
        return 0 if report.where("NOT passed").count() == 0 else 1
    if args.command == "search":
        product = read_table(spark, PRODUCT_TABLE, args.database)
        customer_search_list(product, args.term, args.segment, args.status, args.top).orderBy("rank").show(args.top, truncate=False)
        return 0
    report_fn = getattr(jobs, args.name, None)
    if report_fn is None or args.name.startswith("_"):
        parser.error(f"unknown report {args.name!r}")
    day = {"as_of": resolve_as_of(args.as_of)} if "as_of" in inspect.signature(report_fn).parameters else {}
    report_fn(spark, args.source, **day).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
