"""Profiling jobs over the raw drops: counts, NULLs, duplicates, ranges and planted defects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.parsing import DECIMAL_TEXT, parse_decimal, parse_iso_timestamp
from emporium.functions.paths import landing_date_from_path
from emporium.operators import profiling as pf
from emporium.schemas import (
    RAW_TABLES,
    SHOP_CLICKSTREAM,
    SHOP_CUSTOMERS,
    SHOP_ORDER_ITEMS,
    SHOP_ORDERS,
    SHOP_PRODUCTS,
)
from emporium.sources.tables import read_table

# Marker the order sources use for an unknown product.
INVALID_PRODUCT = "INVALID_PROD"


def _raw(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, data_dir, t) for t in RAW_TABLES}


def _per_table(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total rows of each raw table."""
    return pf.row_counts(_raw(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count of every column of every raw table."""
    return _per_table(
        [pf.null_counts(df).select(F.lit(t).alias("table_name"), "column_name", "null_count") for t, df in _raw(spark, data_dir).items()]
    )


def null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraction of NULL values in every column of every raw table."""
    return _per_table(
        [pf.null_rates(df).select(F.lit(t).alias("table_name"), "column_name", "null_rate") for t, df in _raw(spark, data_dir).items()]
    )


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-row copies beyond the first, and total rows, per raw table."""
    return _per_table(
        [pf.duplicate_count(df).select(F.lit(t).alias("table_name"), "duplicate_rows", "total_records") for t, df in _raw(spark, data_dir).items()]
    )


def product_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum and maximum parsed product price."""
    products = read_table(spark, data_dir, SHOP_PRODUCTS)
    return pf.value_range(products, parse_decimal("unit_price"), "min_price", "max_price")


def describe_line_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, minimum, quartiles and maximum of order line totals."""
    return pf.describe_numeric(read_table(spark, data_dir, SHOP_ORDER_ITEMS), "line_total")


def invalid_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with the invalid product marker, and lines with non-positive quantity."""
    items = read_table(spark, data_dir, SHOP_ORDER_ITEMS)
    return pf.invalid_counts(
        items,
        {
            "invalid_product": F.col("product_id") == F.lit(INVALID_PRODUCT),
            "nonpositive_quantity": F.col("quantity") <= 0,
        },
    )


def line_total_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of order line totals."""
    return pf.histogram(read_table(spark, data_dir, SHOP_ORDER_ITEMS), "line_total", bins)


def null_map_by_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL fraction of each clickstream column per landing date of its file."""
    events = read_table(spark, data_dir, SHOP_CLICKSTREAM)
    return pf.null_map(events, landing_date_from_path("source_file"), "landing_date")


# What counts as a planted defect in each raw table (empty text is not NULL here).
def _bad_values(table: str) -> Column:
    if table == SHOP_CUSTOMERS:
        e = F.col("email")
        return e.isNull() | (e == "") | (F.locate("@", e) == 0)
    if table == SHOP_PRODUCTS:
        p = F.col("unit_price")
        return p.isNotNull() & (p != "") & ~p.rlike(DECIMAL_TEXT)
    if table == SHOP_ORDERS:
        t = F.col("order_ts")
        return t.isNotNull() & parse_iso_timestamp(t).isNull()
    if table == SHOP_ORDER_ITEMS:
        return (F.col("product_id") == F.lit(INVALID_PRODUCT)) | (F.col("quantity") <= 0)
    if table == SHOP_CLICKSTREAM:
        t = F.col("event_ts")
        return t.isNotNull() & parse_iso_timestamp(t, require_time=True).isNull()
    raise ValueError(f"no defect rule for {table!r}")


def profile_table(df: DataFrame, table: str, drop: Column, bad: Column) -> DataFrame:
    """Rows, copies, key coverage, drops and defects of one table.

    The table is first grouped on all of its columns (copies collapse on the
    map side); every figure is then computed from those groups and their
    sizes, so one shuffle serves the whole profile.
    """
    key = df.columns[0]
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    groups = groups.select(F.col(key).alias("_key"), drop.alias("_drop"), F.coalesce(bad, F.lit(False)).alias("_bad"), "_n")
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total_records"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("duplicate_rows"),
        F.coalesce(F.sum(F.when(F.col("_key").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_keys"),
        F.countDistinct("_key").cast("long").alias("distinct_keys"),
        F.countDistinct("_drop").cast("long").alias("drops"),
        F.coalesce(F.sum(F.when(F.col("_bad"), F.col("_n"))), F.lit(0)).cast("long").alias("bad_values"),
    ).select(F.lit(table).alias("table_name"), "*")


def raw_data_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile report of every raw table."""
    parts = []
    for t, df in _raw(spark, data_dir).items():
        drop = landing_date_from_path("source_file") if t == SHOP_CLICKSTREAM else F.col("dt")
        parts.append(profile_table(df, t, drop, _bad_values(t)))
    return _per_table(parts)


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct customer ids in orders and in customers (HyperLogLog++)."""
    parts = [
        pf.approx_distinct(read_table(spark, data_dir, t), "customer_id").select(
            F.lit(t).alias("table_name"), F.col("approx_distinct").alias("approx_customers")
        )
        for t in (SHOP_ORDERS, SHOP_CUSTOMERS)
    ]
    return _per_table(parts)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named like the raw tables)
# ---------------------------------------------------------------------------

TABLE_ROW_COUNTS_SQL = """
SELECT 'shop_customers' AS table_name, CAST(count(*) AS BIGINT) AS total_records FROM shop_customers
UNION ALL SELECT 'shop_products', CAST(count(*) AS BIGINT) FROM shop_products
UNION ALL SELECT 'shop_orders', CAST(count(*) AS BIGINT) FROM shop_orders
UNION ALL SELECT 'shop_order_items', CAST(count(*) AS BIGINT) FROM shop_order_items
UNION ALL SELECT 'shop_clickstream', CAST(count(*) AS BIGINT) FROM shop_clickstream
"""

DUPLICATE_ROW_COUNT_SQL = """
SELECT 'shop_customers' AS table_name, CAST((SELECT count(*) FROM shop_customers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_customers)) AS BIGINT) AS duplicate_rows, CAST((SELECT count(*) FROM shop_customers) AS BIGINT) AS total_records
UNION ALL SELECT 'shop_products', CAST((SELECT count(*) FROM shop_products) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_products)) AS BIGINT), CAST((SELECT count(*) FROM shop_products) AS BIGINT)
UNION ALL SELECT 'shop_orders', CAST((SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS BIGINT), CAST((SELECT count(*) FROM shop_orders) AS BIGINT)
UNION ALL SELECT 'shop_order_items', CAST((SELECT count(*) FROM shop_order_items) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_order_items)) AS BIGINT), CAST((SELECT count(*) FROM shop_order_items) AS BIGINT)
UNION ALL SELECT 'shop_clickstream', CAST((SELECT count(*) FROM shop_clickstream) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_clickstream)) AS BIGINT), CAST((SELECT count(*) FROM shop_clickstream) AS BIGINT)
"""

INVALID_ITEM_COUNTS_SQL = """
SELECT CAST(count(*) FILTER (WHERE product_id = 'INVALID_PROD') AS BIGINT) AS invalid_product,
       CAST(count(*) FILTER (WHERE quantity <= 0) AS BIGINT) AS nonpositive_quantity
FROM shop_order_items
"""

PRODUCT_PRICE_RANGE_SQL = r"""
SELECT min(p) AS min_price, max(p) AS max_price
FROM (SELECT CASE WHEN regexp_full_match(unit_price, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')
                  THEN TRY_CAST(trim(unit_price) AS DOUBLE) END AS p FROM shop_products) t
"""

DESCRIBE_LINE_TOTAL_SQL = """
SELECT CAST(count(line_total) AS BIGINT) AS count, avg(line_total) AS mean, stddev_samp(line_total) AS std,
       min(line_total) AS min, quantile_cont(line_total, 0.25) AS p25, quantile_cont(line_total, 0.5) AS p50,
       quantile_cont(line_total, 0.75) AS p75, max(line_total) AS max
FROM shop_order_items
"""

NULL_RATES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, column_name, null_rate FROM (UNPIVOT (SELECT avg(CAST(COLUMNS(*) IS NULL AS INTEGER)) FROM {t}) ON COLUMNS(*) INTO NAME column_name VALUE null_rate)"
    for t in RAW_TABLES
)

NULL_MAP_BY_DROP_SQL = r"""
WITH marks AS (
    SELECT CAST(regexp_extract(source_file, '(?:^|/)(\d{4}-\d{2}-\d{2})(?:/|$)', 1) AS DATE) AS landing_date, CAST(COLUMNS(*) IS NULL AS INTEGER) FROM shop_clickstream
), cells AS (UNPIVOT marks ON COLUMNS(* EXCLUDE landing_date) INTO NAME column_name VALUE missing)
SELECT landing_date, column_name, avg(missing) AS null_rate FROM cells GROUP BY ALL
"""

# Exact counts, which the estimates of approx_distinct_customers come near.
DISTINCT_CUSTOMERS_SQL = """
SELECT 'shop_orders' AS table_name, count(DISTINCT customer_id) AS approx_customers FROM shop_orders
UNION ALL SELECT 'shop_customers', count(DISTINCT customer_id) FROM shop_customers
"""
