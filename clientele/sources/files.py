"""Reading and writing sources, exports and catalog tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clientele.sources.schemas import BRONZE_SOURCES, SOURCE_SCHEMAS

# CSV dialect shared by every reader and writer here: a header row, double quotes
# doubled inside quoted values, blanks kept as they are, and only an empty field
# meaning null (so the text NA, or a quoted empty string, is a value).
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "mode": "FAILFAST",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    multiline: bool = False,
    keep_empty: bool = False,
) -> DataFrame:
    """Read headed CSV. With a schema, types are declared; without, they are inferred.

    Declaring the schema is what keeps phone numbers with a leading zero as text. Its
    columns are found by the names in the header, in any order; columns that only the
    file has are left out, and those that it lacks are null. All files of a folder must
    have the same header.
    `multiline=True` allows line breaks inside quoted values, at the price of reading
    each file in a single task, so it is off by default. `keep_empty=True` reads a
    quoted empty value as empty text instead of null.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", str(multiline).lower())
    if keep_empty:
        reader = reader.option("nullValue", "\u0000")  # never in a file, so only missing values are null
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    header = reader.csv(path).columns
    declared = {f.name: f for f in schema}
    held = T.StructType([declared.get(name, T.StructField(name, T.StringType())) for name in header])
    return with_declared_columns(reader.option("enforceSchema", "false").schema(held).csv(path), schema)


def with_declared_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """The declared columns in their order and types; one that `df` lacks is null."""
    return df.select([(df[f.name] if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema])


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", compression: str = "none", rows_per_file: int = 0) -> None:
    """Write headed CSV (a folder of part files) that `read_csv` reads back unchanged.

    Empty text is written in quotes; it reads back as null unless `keep_empty` is set. By default an existing `path` is an error;
    pass `mode="overwrite"` to replace it. With a `compression` such as gzip or lz4 a file is
    read by a single task, so limit `rows_per_file` then; 0 is no limit.
    """
    options = CSV_WRITE_OPTIONS | {"compression": compression, "maxRecordsPerFile": str(rows_per_file)}
    df.write.mode(mode).options(**options).csv(path)


def source_path(source_dir: str, name: str, fmt: str) -> str:
    """Location of one raw source inside a source folder."""
    if fmt == "parquet":
        return os.path.join(source_dir, f"{name}.parquet")
    return os.path.join(source_dir, name)


def read_source(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One raw source with its declared columns and types.

    `fmt="parquet"` reads the extract `<name>.parquet`; `fmt="csv"` reads the headed
    CSV file or folder `<name>`.
    """
    schema = SOURCE_SCHEMAS[name]
    path = source_path(source_dir, name, fmt)
    if fmt == "csv":
        return read_csv(spark, path, schema)
    if fmt == "parquet":
        return with_declared_columns(spark.read.parquet(path), schema)
    raise ValueError(f"unknown source format {fmt!r}")


def stored_sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The five Parquet extracts with the columns and types that they are stored with."""
    return {name: spark.read.parquet(source_path(source_dir, name, "parquet")) for name in SOURCE_SCHEMAS}


def read_sources(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """The five raw sources, keyed by source name."""
    return {name: read_source(spark, source_dir, name, fmt) for name in SOURCE_SCHEMAS}


def bronze_from_sources(sources: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Bronze tables are the sources unchanged: repeats, padding and bad values kept."""
    return {table: sources[name] for table, name in BRONZE_SOURCES.items()}


def qualified(name: str, database: str | None) -> str:
    return f"`{database}`.`{name}`" if database else f"`{name}`"


def read_table(spark: SparkSession, name: str, database: str | None = None) -> DataFrame:
    """Full scan of a catalog table."""
    return spark.table(qualified(name, database))


def save_table(df: DataFrame, name: str, database: str | None = None) -> DataFrame:
    """Create or replace a catalog table with `df`, then return the stored table.

    Reruns are idempotent: the table is replaced whole. The returned DataFrame reads
    the written files, so later steps start from storage rather than recomputing. Files
    are compressed with Zstandard, as a refresh mostly writes and reads tables.
    """
    df.write.mode("overwrite").option("compression", "zstd").format("parquet").saveAsTable(qualified(name, database))
    return read_table(df.sparkSession, name, database)
