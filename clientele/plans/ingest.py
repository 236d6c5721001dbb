"""Loading delivered CSV files whose values may be unreadable.

`plans.refresh.load_bronze` stops at the first value that its column's type can't hold.
Here such rows go to a quarantine table with all their fields as found, each fault beside
its text, and every other row goes to its bronze table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clientele.session import run_concurrently
from clientele.sources.files import CSV_READ_OPTIONS, read_table, save_table, source_path
from clientele.sources.schemas import BRONZE_SOURCES, SOURCE_SCHEMAS

QUARANTINE_TABLE = "quarantine"

_FAULT = "struct<column_name:string,raw_value:string>"
_LINE = "_malformed_line"


def read_fields(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Headed CSV with every column as text, and `_malformed_line`: the whole line where
    it has more or fewer fields than the header, else null."""
    reader = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", str(multiline).lower())
    header = reader.csv(path).columns
    schema = T.StructType([T.StructField(name, T.StringType()) for name in [*header, _LINE]])
    return reader.options(mode="PERMISSIVE", columnNameOfCorruptRecord=_LINE, enforceSchema="false").schema(schema).csv(path)


def typed(field: T.StructField) -> Column:
    """A text column as its declared type; null where the type can't hold the text."""
    if isinstance(field.dataType, T.DateType):
        return F.try_to_date(field.name, "yyyy-MM-dd")
    return F.col(field.name).try_cast(field.dataType)


def with_faults(fields: DataFrame, schema: T.StructType) -> DataFrame:
    """`fields` with `faults`: for each unreadable value its column and text, and for a
    malformed line the empty column name and the line. An empty field is no fault."""
    found = [(F.lit(""), F.col(_LINE), F.col(_LINE).isNotNull())]
    for field in schema:
        if field.name in fields.columns:
            found.append((F.lit(field.name), F.col(field.name), F.col(field.name).isNotNull() & typed(field).isNull()))
    faults = F.array(*(F.when(bad, F.struct(name.alias("column_name"), text.alias("raw_value"))) for name, text, bad in found))
    return fields.withColumn("faults", F.array_compact(faults).cast(f"array<{_FAULT}>"))


def ingest_source_files(spark: SparkSession, source_dir: str, database: str | None = None, multiline: bool = False) -> DataFrame:
    """Load the five sources, headed CSV files or folders of them, into the bronze tables
    and put rows with unreadable values into the table `quarantine`. Returns the faults as
    stored: table_name (the source), row_id, column_name, raw_value, a row for each.

    Columns are found by their names in the header, in any order. A declared column that a
    file lacks is null; one that only the file has is kept in quarantine alone. The
    quarantine holds table_name, row_id (the row's first declared column), the faults, and
    `fields`, every field by its name in the header. Every row is in exactly one place as
    long as the files stay the same during the load. All tables are replaced whole, so a
    load that was stopped can be repeated. `multiline` allows line breaks inside quoted
    values, at the price of reading each file in one task."""
    if database and not spark.catalog.databaseExists(database):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    tasks, held = {}, []
    for table, source in BRONZE_SOURCES.items():
        schema = SOURCE_SCHEMAS[source]
        rows = with_faults(read_fields(spark, source_path(source_dir, source, "csv"), multiline), schema)
        value = lambda f, rows=rows: typed(f) if f.name in rows.columns else F.lit(None).cast(f.dataType)
        good = rows.where(F.size("faults") == 0).select([value(f).alias(f.name) for f in schema])
        tasks[table] = lambda good=good, table=table: save_table(good, table, database)
        names = [c for c in rows.columns if c not in (_LINE, "faults")]
        key = schema[0].name
        held.append(rows.where(F.size("faults") > 0).select(
            F.lit(source).alias("table_name"),
            (F.col(key) if key in names else F.lit(None).cast("string")).alias("row_id"),
            "faults",
            F.create_map(*(x for n in names for x in (F.lit(n), F.col(n)))).alias("fields"),
        ))
    tasks[QUARANTINE_TABLE] = lambda: save_table(reduce(DataFrame.unionByName, held), QUARANTINE_TABLE, database)
    run_concurrently(tasks)
    return quarantined_values(spark, database)


def quarantined_values(spark: SparkSession, database: str | None = None) -> DataFrame:
    """The unreadable values of the last load."""
    stored = read_table(spark, QUARANTINE_TABLE, database)
    return stored.select("table_name", "row_id", F.explode("faults").alias("fault")).select("table_name", "row_id", "fault.*")
