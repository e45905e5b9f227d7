"""Jobs about drops and tables on storage: landing, partitions, loads and load errors."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.config import new_run_dir
from emporium.functions.paths import landing_date_from_path
from emporium.operators.clean import handle_nulls
from emporium.schemas import (
    CLICKSTREAM_JSON,
    ENTITY_FORMAT,
    ENTITY_SOURCE_SCHEMA,
    ORDERS_JSON,
    RAW_TABLE,
    SHOP_CLICKSTREAM,
    SHOP_ORDERS,
    SHOP_PRODUCTS,
)
from emporium.sources.files import (
    CSV_OPTIONS,
    JSON_OPTIONS,
    list_partitions,
    load_errors,
    read_evolving,
    read_latest_partition,
    scan_partition,
)
from emporium.sources.tables import read_table

# Clickstream as landed, audit columns included.
CLICKSTREAM_LANDED = T.StructType(
    list(CLICKSTREAM_JSON.fields)
    + [T.StructField("source_file", T.StringType()), T.StructField("ingestion_timestamp", T.TimestampType())]
)


# Readers of CSV and JSON unpack gzip by themselves. Higher levels take several times as long for little less space.
PACKED = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


# A value may hold line breaks, so each CSV file is read by one task; bounded files are read side by side.
CSV_FILE_ROWS = 100_000


def write_drops(df: DataFrame, root: str, fmt: str, partition_col: str = "dt", packed: bool = False) -> None:
    """Write one folder per landing date, ``<root>/<partition_col>=YYYY-MM-DD``, in the source format.

    ``packed`` files take a fraction of the space, but each is read by one task.
    """
    writer = df.hint("rebalance", partition_col).write.mode("overwrite").partitionBy(partition_col).options(**(PACKED if packed else {}))
    if fmt == "csv":
        writer.options(**CSV_OPTIONS, maxRecordsPerFile=CSV_FILE_ROWS).csv(root)
    elif fmt == "json":
        writer.options(**JSON_OPTIONS).json(root)
    else:
        raise ValueError(f"unknown drop format {fmt!r}")


def read_drops(spark: SparkSession, root: str, fmt: str, schema: T.StructType) -> DataFrame:
    """Read drops written by ``write_drops`` with an explicit schema; ``dt`` comes from the folders."""
    full = T.StructType(list(schema.fields) + [T.StructField("dt", T.DateType())])
    if fmt == "csv":
        return spark.read.schema(full).options(**CSV_OPTIONS).option("enforceSchema", "false").csv(root)
    return spark.read.schema(full).json(root)


def land_raw(spark: SparkSession, tables: Mapping[str, DataFrame], root: str) -> dict[str, str]:
    """Land each entity as packed ``<root>/<entity>/dt=...`` drops in its source format; returns the folders."""
    folders = {}
    for entity, df in tables.items():
        path = f"{root.rstrip('/')}/{entity}"
        if entity == "clickstream":
            out = df.withColumn("dt", landing_date_from_path("source_file"))
            write_drops(out, path, "json", packed=True)
        else:
            write_drops(df, path, ENTITY_FORMAT[entity], packed=True)
        folders[entity] = path
    return folders


def land_raw_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every raw table as daily drop folders and count what reads back per entity and drop."""
    tables = {e: read_table(spark, data_dir, t) for e, t in RAW_TABLE.items()}
    tables["clickstream"] = read_table(spark, data_dir, SHOP_CLICKSTREAM)
    root = f"{new_run_dir(spark, 'landing')}/raw"
    folders = land_raw(spark, tables, root)
    parts = []
    for entity, path in folders.items():
        if entity == "clickstream":
            back = read_drops(spark, path, "json", CLICKSTREAM_LANDED)
        else:
            back = read_drops(spark, path, ENTITY_FORMAT[entity], ENTITY_SOURCE_SCHEMA[entity])
        parts.append(
            handle_nulls(back).groupBy("dt").agg(F.count(F.lit(1)).alias("total_records")).select(
                F.lit(entity).alias("entity"), "dt", "total_records"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def list_drop_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing dates present in each raw batch table."""
    parts = [
        list_partitions(read_table(spark, data_dir, t)).select(F.lit(t).alias("table_name"), "dt")
        for t in RAW_TABLE.values()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw values failing their declared type: product price and flag, order time."""
    products = load_errors(
        read_table(spark, data_dir, SHOP_PRODUCTS), SHOP_PRODUCTS, "product_id", {"unit_price": "double", "active_flag": "boolean"}
    )
    orders = load_errors(read_table(spark, data_dir, SHOP_ORDERS), SHOP_ORDERS, "order_id", {"order_ts": "timestamp"})
    return products.unionByName(orders)


def count_in_drop(df: DataFrame, day) -> DataFrame:
    """Rows of one landing date; on a ``dt``-partitioned table only that folder is scanned."""
    return scan_partition(df, day).agg(F.count(F.lit(1)).cast("long").alias("total_records")).select(
        F.lit(day).cast("date").alias("dt"), "total_records"
    )


def latest_drop_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: its newest landing date (by date, not text) and that drop's row count."""
    parts = []
    for name, df in tables.items():
        latest, value = read_latest_partition(df)
        parts.append(
            latest.agg(F.count(F.lit(1)).cast("long").alias("total_records")).select(
                F.lit(name).alias("table_name"), F.lit(value).cast("date").alias("dt"), "total_records"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def evolving_drop_counts(spark: SparkSession, root: str, fmt: str) -> DataFrame:
    """Per drop of an evolving table: rows and rows with a discount code."""
    df = read_evolving(spark, root, fmt, T.StructType([*ORDERS_JSON.fields, T.StructField("dt", T.DateType())]))
    code = F.col("discount_code")
    return df.groupBy("dt").agg(
        F.count(F.lit(1)).cast("long").alias("total_records"),
        F.count_if(code.isNotNull() & (code != "")).cast("long").alias("discount_records"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named like the raw tables)
# ---------------------------------------------------------------------------

LIST_DROP_PARTITIONS_SQL = " UNION ALL ".join(f"SELECT DISTINCT '{t}' AS table_name, dt FROM {t}" for t in RAW_TABLE.values())

LOAD_ERROR_REPORT_SQL = r"""
WITH fields AS (
    SELECT 'shop_products' AS source_table, dt, product_id AS row_key, 'unit_price' AS column_name, unit_price AS raw_value, 'double' AS expected_type,
           regexp_full_match(trim(unit_price), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AS fits FROM shop_products
    UNION ALL
    SELECT 'shop_products', dt, product_id, 'active_flag', active_flag, 'boolean', lower(active_flag) IN ('true', 't', 'yes', 'y', '1', 'false', 'f', 'no', 'n', '0') FROM shop_products
    UNION ALL
    SELECT 'shop_orders', dt, order_id, 'order_ts', order_ts, 'timestamp',
           regexp_full_match(order_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,6})?)?)?') AND TRY_CAST(order_ts AS TIMESTAMP) IS NOT NULL FROM shop_orders
)
SELECT * EXCLUDE (fits) FROM fields WHERE raw_value <> '' AND NOT fits
"""
