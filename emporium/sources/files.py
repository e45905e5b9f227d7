"""Readers for landed drops and partitioned tables, loads and load-error reports.

Drops are folders ``<root>/dt=YYYY-MM-DD`` (Hive-style) of CSV or NDJSON files;
``dt`` is the landing date and is exposed through partition discovery.
Locating partitions uses the file listing only, never a scan of the rows.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.functions.parsing import parse_decimal, parse_flag, parse_iso_timestamp
from emporium.operators.clean import reconcile_schema
from emporium.sources.storage import exists, read_text

# Options that make CSV drops round-trip: RFC 4180 quoting, white space kept,
# multi-line values allowed.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Times in JSON drops keep their microseconds.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def partition_values(df: DataFrame, partition_col: str = "dt") -> list[str]:
    """Distinct values of a path partition column, from the file listing alone."""
    pattern = re.compile(rf"/{re.escape(partition_col)}=([^/]+)/")
    values = set()
    for f in df.inputFiles():
        m = pattern.search(f)
        if m:
            values.add(m.group(1))
    return sorted(values)


def read_evolving(spark: SparkSession, root: str, fmt: str, schema: T.StructType | None = None) -> DataFrame:
    """Read drops whose columns differ as one table, matching columns by name.

    JSON inference already unions fields across files and Parquet merges
    schemas on request.  CSV drops are read one by one with their own header
    and unioned by name; a drop lacking a column gives NULL there.

    ``schema`` names columns that the table has in any case: they take its types and come first, also
    if no drop holds them or nothing has landed yet.
    """
    if fmt not in ("json", "parquet", "csv"):
        raise ValueError(f"unknown format {fmt!r}")
    if schema is not None and not landed_files(spark, root):
        return spark.createDataFrame([], schema)
    if fmt == "json":
        out = spark.read.json(root)
    elif fmt == "parquet":
        out = spark.read.option("mergeSchema", True).parquet(root)
    else:
        out = None
        for v in partition_values(spark.read.text(root)):
            part = spark.read.options(**CSV_OPTIONS).csv(f"{root.rstrip('/')}/dt={v}").withColumn("dt", F.lit(v).cast("date"))
            out = part if out is None else out.unionByName(part, allowMissingColumns=True)
        if out is None:
            out = spark.read.options(**CSV_OPTIONS).csv(root)
    return out if schema is None else reconcile_schema(out, schema)


def landed_files(spark: SparkSession, root: str) -> bool:
    """Whether any file has landed below ``root``."""
    return exists(spark, root) and bool(spark.read.format("binaryFile").load(root).select("path").head(1))


def list_partitions(df: DataFrame, partition_col: str = "dt") -> DataFrame:
    """Distinct partition values of a table (an aggregate the planner answers per file group)."""
    return df.select(partition_col).distinct()


def latest_partition(df: DataFrame, partition_col: str = "dt"):
    """The greatest partition value compared as a date (not as text), or None when empty.

    For a path-partitioned table the value comes from the file listing; for
    any other frame it is a one-row aggregate.
    """
    values = partition_values(df, partition_col)
    if values:
        return max(dt.date.fromisoformat(v) for v in values)
    row = df.agg(F.max(F.col(partition_col).cast("date"))).first()
    return row[0] if row else None


def read_latest_partition(df: DataFrame, partition_col: str = "dt") -> tuple[DataFrame, object]:
    """Rows of the newest partition only, keeping the partition column, and its value.

    The filter is on the partition column, so the scan lists only that
    partition's files (``PartitionFilters``).  An empty table gives an empty
    frame and None.
    """
    value = latest_partition(df, partition_col)
    if value is None:
        return df.limit(0), None
    return df.where(F.col(partition_col) == F.lit(value).cast("date")), value


def scan_partition(df: DataFrame, value, partition_col: str = "dt") -> DataFrame:
    """Rows of one partition; on a partitioned table only its files are read."""
    return df.where(F.col(partition_col) == F.lit(value).cast("date"))


def read_manifest(spark: SparkSession, path: str) -> list[str]:
    """File URLs listed in a manifest ``{"entries": [{"url": ..., "mandatory": bool}]}``."""
    return [e["url"] for e in json.loads(read_text(spark, path))["entries"]]


def load_manifest(spark: SparkSession, manifest_path: str, schema: T.StructType | str) -> DataFrame:
    """Read exactly the CSV files a manifest lists, each with one header line.

    A listed file that does not exist is an error; unlisted files are never
    read.  The file's folder supplies ``dt`` when it is a ``dt=`` folder.
    """
    urls = read_manifest(spark, manifest_path)
    missing = [u for u in urls if not exists(spark, u)]
    if missing:
        raise FileNotFoundError(f"manifest lists missing files: {missing}")
    if not urls:
        return spark.createDataFrame([], schema).withColumn("dt", F.lit(None).cast("date"))
    df = spark.read.schema(schema).options(**CSV_OPTIONS).csv(urls)
    folder_dt = F.regexp_extract(F.col("_metadata.file_path"), r"/dt=(\d{4}-\d{2}-\d{2})/", 1)
    return df.withColumn("dt", F.nullif(folder_dt, F.lit("")).try_cast("date"))


def conform_strict(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns with their types; a value that cannot take its type fails the job."""
    cols = []
    for f in schema.fields:
        if f.name not in df.columns:
            raise ValueError(f"column {f.name!r} is missing")
        c = F.col(f.name)
        cast = c.try_cast(f.dataType)
        checked = F.when(
            c.isNotNull() & cast.isNull(),
            F.raise_error(F.concat(F.lit(f"value does not fit {f.name} {f.dataType.simpleString()}: "), c.cast("string"))),
        ).otherwise(cast)
        cols.append(checked.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def load_parquet(spark: SparkSession, root: str, schema: T.StructType, target: str, partition_col: str | None = "dt") -> None:
    """Append a folder of Parquet files to a table after conforming it to ``schema``."""
    df = conform_strict(spark.read.parquet(root), schema)
    writer = df.write.mode("append")
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.parquet(target)


def register_external(spark: SparkSession, name: str, root: str, fmt: str = "parquet", schema: T.StructType | None = None) -> DataFrame:
    """Register a folder as a named table, inferring columns and discovering its partitions.

    ``schema`` stands in for what can't be inferred while the folder holds no file.
    """
    if schema is not None and not landed_files(spark, root):
        return spark.catalog.createTable(name, path=root, source=fmt, schema=schema)
    spark.catalog.createTable(name, path=root, source=fmt)
    try:
        spark.catalog.recoverPartitions(name)
    except Exception as err:  # tables without partition columns have nothing to recover
        if "partition" not in str(err).lower():
            raise
    return spark.table(name)


# Column checks of the load-error report: (column, expected type, parser).
def _parser(expected: str):
    return {"double": parse_decimal, "boolean": parse_flag, "timestamp": parse_iso_timestamp}[expected]


def load_errors(df: DataFrame, source_table: str, key: str, checks: Mapping[str, str]) -> DataFrame:
    """Rows whose raw text fails its declared type, one per (row, column).

    NULL and empty text are not errors.  Output: source_table, dt, row_key,
    column_name, raw_value, expected_type.
    """
    parts = []
    for column, expected in checks.items():
        raw = F.col(column)
        bad = raw.isNotNull() & (raw != "") & _parser(expected)(raw).isNull()
        parts.append(
            df.where(bad).select(
                F.lit(source_table).alias("source_table"),
                F.col("dt").cast("date").alias("dt"),
                F.col(key).alias("row_key"),
                F.lit(column).alias("column_name"),
                raw.cast("string").alias("raw_value"),
                F.lit(expected).alias("expected_type"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
