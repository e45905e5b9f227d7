"""Star-schema jobs: the fact, the dimensions and the revenue reports.

The fact is built from curated order lines and curated orders; every report
here starts from the raw tables, so it always reflects the current drops.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.config import new_run_dir, work_root
from emporium.operators import warehouse as wh
from emporium.plans.curation import curate, curated_frames, prepare
from emporium.operators.quality import ROW_ID
from emporium.schemas import ENTITIES, MONEY, RAW_TABLE, SHOP_ORDERS, SHOP_ORDER_ITEMS, SHOP_PRODUCTS
from emporium.functions.parsing import parse_iso_timestamp
from emporium.sources.sinks import save_table, write_partitioned
from emporium.sources.storage import exists, version_of
from emporium.sources.tables import read_entities, read_table, table_path

# Default reporting window of the revenue report: the second quarter of 2026.
REPORT_START = dt.date(2026, 4, 1)
REPORT_END = dt.date(2026, 6, 30)
# Default day of the single-day revenue report.
REPORT_DAY = dt.date(2026, 6, 15)


def star_schema(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Fact, product dimension and customer dimension, as lazy plans over the raw tables."""
    cur = curated_frames(read_entities(spark, data_dir))
    fact = wh.build_fact(cur["order_items"], cur["orders"])
    return fact, wh.build_dim_product(cur["products"]), wh.build_dim_customer(cur["customers"])


def build_fact_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order-line fact partitioned by landing date and return it."""
    fact, _, _ = star_schema(spark, data_dir)
    path = f"{new_run_dir(spark, 'fact')}/fact_order_items"
    write_partitioned(fact, path, ("dt",))
    return spark.read.schema(fact.schema).parquet(path).select(*fact.columns)


def build_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the product dimension and return it."""
    _, dim, _ = star_schema(spark, data_dir)
    path = f"{new_run_dir(spark, 'dim')}/dim_product"
    save_table(dim, path)
    return spark.read.parquet(path)


def build_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer dimension and return it."""
    _, _, dim = star_schema(spark, data_dir)
    path = f"{new_run_dir(spark, 'dim')}/dim_customer"
    save_table(dim, path)
    return spark.read.parquet(path)


def revenue_by_category(spark: SparkSession, data_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Revenue per product category over an order-date range, largest first."""
    fact, dim, _ = star_schema(spark, data_dir)
    return wh.revenue_by_category(fact, dim, start, end)


def revenue_by_category_on_day(spark: SparkSession, data_dir: str, day=REPORT_DAY) -> DataFrame:
    """Revenue per product category for one order date."""
    fact, dim, _ = star_schema(spark, data_dir)
    return wh.revenue_by_category(fact, dim, day)


def daily_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily revenue summary by order date and category and return it."""
    fact, dim, _ = star_schema(spark, data_dir)
    path = f"{new_run_dir(spark, 'summary')}/daily_revenue_by_category"
    save_table(wh.daily_revenue_by_category(fact, dim), path)
    return spark.read.parquet(path)


def stored_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored daily summary of these tables; it is built if there is none for their present files."""
    version = " ".join(version_of(spark, table_path(data_dir, table)) for table in RAW_TABLE.values())
    path = f"{work_root(spark)}/emporium-summaries/{hashlib.sha256(version.encode()).hexdigest()}/daily_revenue_by_category"
    if not exists(spark, f"{path}/_SUCCESS"):
        fact, dim, _ = star_schema(spark, data_dir)
        save_table(wh.daily_revenue_by_category(fact, dim), path)
    return spark.read.parquet(path)


def revenue_by_category_from_summary(spark: SparkSession, data_dir: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """The range revenue report answered from the stored daily summary instead of the fact.

    Only the summary's rows in the date range are read, which stay few however many order lines there are.
    """
    return wh.summary_revenue_by_category(stored_daily_revenue(spark, data_dir), start, end)


def order_volume_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw orders per calendar day of the parsed order time."""
    orders = read_table(spark, data_dir, SHOP_ORDERS).select(
        parse_iso_timestamp(F.col("order_ts"), require_time=True).alias("order_ts")
    )
    return wh.order_volume_by_day(orders)


def top_categories_by_line_total(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` categories with the largest summed line totals over raw order lines."""
    items = read_table(spark, data_dir, SHOP_ORDER_ITEMS)
    products = read_table(spark, data_dir, SHOP_PRODUCTS)
    return wh.top_categories(items, products, k)


def items_with_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw order line with its product's category, NULL when the product is unknown."""
    items = read_table(spark, data_dir, SHOP_ORDER_ITEMS)
    products = read_table(spark, data_dir, SHOP_PRODUCTS)
    return wh.enrich(items, products, "product_id", ["category"])


def products_bought_together(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` products most often bought in the same orders as each product."""
    items = curated_frames(read_entities(spark, data_dir), entities=("products", "order_items"))["order_items"]
    return wh.bought_together(items, k)


class RevenueMismatch(RuntimeError):
    """The daily summary and the fact of one run disagree on revenue."""


def run_retail_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nightly batch: curate all drops, build the star schema and the daily summary, publish.

    Each step reads what the step before has stored, so all tables rest on the same curated rows. The
    run's ``published`` table lists its tables with their rows and revenue; readers take a run
    without it as unfinished. It is written last, and only if fact and summary have the same revenue.
    """
    out, raw = new_run_dir(spark, "retail-warehouse"), read_entities(spark, data_dir)
    curate(spark, raw, out)
    tables = {e: spark.read.schema(prepare(raw[e], e).drop(ROW_ID).schema).parquet(f"{out}/curated/{e}") for e in ENTITIES}

    def stored(name: str, df: DataFrame) -> DataFrame:
        save_table(df, f"{out}/{name}")
        tables[name] = spark.read.schema(df.schema).parquet(f"{out}/{name}")
        return tables[name]

    stored("dim_customer", wh.build_dim_customer(tables["customers"]))
    products = stored("dim_product", wh.build_dim_product(tables["products"]))
    fact = stored("fact_orders_items", wh.build_fact(tables["order_items"], tables["orders"]))
    stored("daily_revenue_by_category", wh.daily_revenue_by_category(fact, products))
    amounts = {"order_items": "line_total", "fact_orders_items": "amount", "daily_revenue_by_category": "total_revenue"}
    report = []
    for name, df in tables.items():
        revenue = F.coalesce(F.sum(wh.money(amounts[name])), F.lit(0)) if name in amounts else F.lit(None)
        report.append((name, *df.agg(F.count(F.lit(1)), revenue.cast(MONEY)).first()))
    totals = {name: revenue for name, _, revenue in report}
    if totals["fact_orders_items"] != totals["daily_revenue_by_category"]:
        raise RevenueMismatch(f"not published: {totals}")
    save_table(spark.createDataFrame(report, "table_name string, total_records bigint, total_revenue decimal(18,2)"), f"{out}/published")
    return spark.read.parquet(f"{out}/published")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named like the raw tables)
# ---------------------------------------------------------------------------

# The star schema from the raw tables: curated customers and products (one
# row per non-NULL key), curated orders (one per order id, known customer),
# curated lines (known product) joined to their order.
STAR_SCHEMA_SQL = r"""
WITH c AS (
    SELECT DISTINCT NULLIF(customer_id, '') AS customer_id FROM shop_customers WHERE NULLIF(customer_id, '') IS NOT NULL
), p AS (
    SELECT NULLIF(product_id, '') AS product_id, NULLIF(category, '') AS category FROM shop_products
    WHERE NULLIF(product_id, '') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY NULLIF(product_id, '') ORDER BY dt, category) = 1
), o AS (
    SELECT NULLIF(order_id, '') AS order_id, NULLIF(customer_id, '') AS customer_id,
           CAST(CASE WHEN regexp_full_match(order_ts, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?')
                     THEN TRY_CAST(order_ts AS TIMESTAMP) END AS DATE) AS order_date
    FROM shop_orders WHERE NULLIF(order_id, '') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY NULLIF(order_id, '') ORDER BY dt, customer_id, order_ts) = 1
), o_ok AS (
    SELECT * FROM o WHERE customer_id IN (SELECT customer_id FROM c)
), i AS (
    SELECT NULLIF(order_id, '') AS order_id, NULLIF(product_id, '') AS product_id, quantity, line_total, dt
    FROM shop_order_items WHERE NULLIF(product_id, '') IN (SELECT product_id FROM p)
), fact AS (
    SELECT i.order_id, o_ok.order_date, o_ok.customer_id, i.product_id, i.quantity, i.line_total AS amount, i.dt
    FROM i JOIN o_ok USING (order_id)
)
"""

BUILD_FACT_ORDER_ITEMS_SQL = STAR_SCHEMA_SQL + """
SELECT order_id, order_date, customer_id, product_id, quantity, amount, dt FROM fact
"""

REVENUE_BY_CATEGORY_SQL = STAR_SCHEMA_SQL + """
SELECT p.category, CAST(SUM(CAST(fact.amount AS DECIMAL(18, 2))) AS DECIMAL(18, 2)) AS total_revenue
FROM fact JOIN p USING (product_id)
WHERE fact.order_date BETWEEN DATE '2026-04-01' AND DATE '2026-06-30'
GROUP BY p.category ORDER BY total_revenue DESC, p.category NULLS LAST
"""

REVENUE_BY_CATEGORY_ON_DAY_SQL = STAR_SCHEMA_SQL + """
SELECT p.category, CAST(SUM(CAST(fact.amount AS DECIMAL(18, 2))) AS DECIMAL(18, 2)) AS total_revenue
FROM fact JOIN p USING (product_id)
WHERE fact.order_date = DATE '2026-06-15'
GROUP BY p.category ORDER BY total_revenue DESC, p.category NULLS LAST
"""

DAILY_REVENUE_BY_CATEGORY_SQL = STAR_SCHEMA_SQL + """
SELECT fact.order_date, p.category,
       CAST(SUM(CAST(fact.amount AS DECIMAL(18, 2))) AS DECIMAL(18, 2)) AS total_revenue,
       CAST(count(*) AS BIGINT) AS line_count
FROM fact JOIN p USING (product_id)
GROUP BY fact.order_date, p.category
"""

REVENUE_BY_CATEGORY_FROM_SUMMARY_SQL = REVENUE_BY_CATEGORY_SQL

ORDER_VOLUME_BY_DAY_SQL = r"""
SELECT CAST(ts AS DATE) AS order_date, CAST(count(*) AS BIGINT) AS total_orders
FROM (SELECT CASE WHEN regexp_full_match(order_ts, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                  THEN TRY_CAST(order_ts AS TIMESTAMP) END AS ts FROM shop_orders) t
WHERE ts IS NOT NULL GROUP BY 1
"""

TOP_CATEGORIES_BY_LINE_TOTAL_SQL = """
WITH p AS (SELECT product_id, any_value(category) AS category FROM shop_products WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT p.category, CAST(SUM(CAST(i.line_total AS DECIMAL(18, 2))) AS DECIMAL(18, 2)) AS total_line_total
FROM shop_order_items i JOIN p ON i.product_id = p.product_id
WHERE p.category IS NOT NULL
GROUP BY p.category ORDER BY total_line_total DESC NULLS LAST, p.category LIMIT 10
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = STAR_SCHEMA_SQL + """, b AS (SELECT DISTINCT order_id, product_id FROM i WHERE order_id IS NOT NULL)
SELECT x.product_id, CAST(row_number() OVER (PARTITION BY x.product_id ORDER BY count(*) DESC, y.product_id) AS INT) AS rank,
       y.product_id AS companion_id, count(*) AS orders_together
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id
GROUP BY x.product_id, y.product_id QUALIFY rank <= 10
"""

ITEMS_WITH_CATEGORY_SQL = """
SELECT i.*, category FROM shop_order_items i
LEFT JOIN (SELECT product_id, min(category) AS category FROM shop_products GROUP BY product_id) p ON i.product_id = p.product_id
"""

BUILD_DIM_PRODUCT_SQL = f"{STAR_SCHEMA_SQL} SELECT product_id, NULL AS product_name, category, NULL AS sub_category, NULL AS brand FROM p"

BUILD_DIM_CUSTOMER_SQL = """
SELECT customer_id, NULLIF(name, '') AS customer_name, NULLIF(city, '') AS city, NULL AS state, NULL AS country, NULL AS customer_segment
FROM shop_customers WHERE NULLIF(customer_id, '') IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY dt) = 1
"""
