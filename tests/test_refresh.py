"""Files and tables: CSV round trips, the refresh job and its idempotence."""

from __future__ import annotations

import os

from pyspark.sql import types as T

from clientele.plans import refresh
from clientele.sources import files
from clientele.sources.files import read_csv, read_source, write_csv
from clientele.sources.schemas import CUSTOMERS, SOURCE_SCHEMAS

from . import rows as R
from .compare import canonical
from .conftest import data_dir


def test_csv_round_trip_keeps_awkward_values(spark, scratch_dir):
    # Made-up account rows with values that CSV handling often damages.
    rows = [
        R.account("C1", first=' "Quoted", name ', last="NA", email="\ta@x.test\t", phone="0012345678"),
        R.account(" C2\u00a0", first="Zoë", last="O'Neil-Łukasz", email=None, phone=None, state=None),
        R.account("C3", date=None, first="comma,inside", last=" ", status="  "),
    ]
    df = R.customers(spark, rows)
    back = refresh.export_csv(df, os.path.join(scratch_dir, "c"))
    assert canonical(back.collect()) == canonical(df.collect())


def test_refresh_twice_gives_same_tables(spark, scratch_dir):
    source = data_dir("sf0.001")
    csv_dir = os.path.join(scratch_dir, "sources")
    for name in SOURCE_SCHEMAS:
        write_csv(read_source(spark, source, name), os.path.join(csv_dir, name))
    bronze = read_csv(spark, os.path.join(csv_dir, "customers"), CUSTOMERS)
    assert canonical(bronze.collect()) == canonical(read_source(spark, source, "customers").collect())

    spark.sql(f"CREATE DATABASE IF NOT EXISTS refresh_test LOCATION '{scratch_dir}/db'")
    first = refresh.refresh(spark, csv_dir, "refresh_test", "2026-07-01").collect()
    tables1 = {t: canonical(df.collect()) for t, df in refresh.stored_tables(spark, "refresh_test").items()}
    second = refresh.refresh(spark, csv_dir, "refresh_test", "2026-07-01").collect()
    tables2 = {t: canonical(df.collect()) for t, df in refresh.stored_tables(spark, "refresh_test").items()}
    assert len(first) == 41 and canonical(first) == canonical(second)
    assert tables1 == tables2 and len(tables1) == 16
    inventory = {r.table_name: (r.layer, r.row_count) for r in refresh.table_inventory(spark, "refresh_test").collect()}
    assert inventory["customer_overview"][0] == "customer_overview"
    assert inventory["bronze_web_events"] == ("bronze", read_source(spark, source, "web_events").count())


def test_refresh_restarted_after_a_stop(spark, scratch_dir):
    source = data_dir("sf0.001")
    csv_dir = os.path.join(scratch_dir, "sources")
    for name in SOURCE_SCHEMAS:
        write_csv(read_source(spark, source, name), os.path.join(csv_dir, name))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS restart_clean LOCATION '{scratch_dir}/clean'")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS restart_stopped LOCATION '{scratch_dir}/stopped'")
    clean_report = refresh.refresh(spark, csv_dir, "restart_clean", "2026-07-01").collect()
    # A run that stopped after the silver layer, then a full run.
    refresh.load_bronze(spark, csv_dir, "restart_stopped").collect()
    refresh.build_silver(spark, "restart_stopped").collect()
    restarted_report = refresh.refresh(spark, csv_dir, "restart_stopped", "2026-07-01").collect()
    assert canonical(clean_report) == canonical(restarted_report)
    clean_tables = refresh.stored_tables(spark, "restart_clean")
    restarted_tables = refresh.stored_tables(spark, "restart_stopped")
    for name, df in clean_tables.items():
        assert canonical(df.collect()) == canonical(restarted_tables[name].collect()), name


def test_csv_columns_are_found_by_name(spark, scratch_dir):
    schema = T.StructType([T.StructField(n, T.StringType()) for n in ("category", "ticket_status", "missing")])
    spark.createDataFrame([("OPEN", "x", "PAYMENT")], "ticket_status string, extra string, category string").write.csv(f"{scratch_dir}/t", header=True)
    assert list(map(tuple, files.read_csv(spark, f"{scratch_dir}/t", schema).collect())) == [("PAYMENT", "OPEN", None)]


def test_export_keeps_empty_text_apart_from_null(spark, scratch_dir):
    df = spark.createDataFrame([("a", "", None), ("b", " x ", "NA")], "id string, first string, last string")
    back = refresh.export_csv(df, f"{scratch_dir}/out")
    assert sorted(map(tuple, back.collect())) == [("a", "", None), ("b", " x ", "NA")]


def test_compressed_csv_is_split_into_files_and_reads_back(spark, scratch_dir):
    rows = R.orders(spark, [(f"O{i}", "C1", R.D(2026, 1, 1), 1.5, "PENDING") for i in range(10)]).coalesce(1)
    files.write_csv(rows, f"{scratch_dir}/orders", compression="lz4", rows_per_file=4)
    assert len([f for f in os.listdir(f"{scratch_dir}/orders") if f.endswith(".csv.lz4")]) == 3
    assert canonical(files.read_csv(spark, f"{scratch_dir}/orders", rows.schema).collect()) == canonical(rows.collect())


def test_stored_tables_are_compressed_small(spark, scratch_dir):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS small_files LOCATION '{scratch_dir}/small'")
    rows = R.orders(spark, [("O1", "C1", R.D(2026, 1, 1), 1.5, "PENDING")])
    stored = files.save_table(rows, "orders", "small_files")
    assert canonical(stored.collect()) == canonical(rows.collect())
    assert all(name.endswith(".zstd.parquet") for name in stored.inputFiles())
