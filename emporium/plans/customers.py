"""Customer jobs: history of details, order segments, and the website session before each order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.config import new_run_dir
from emporium.functions.parsing import parse_iso_timestamp
from emporium.operators import prediction
from emporium.operators.clean import handle_nulls
from emporium.operators.customers import fifth_of, last_event_before, retention, versions
from emporium.operators.warehouse import build_dim_customer, money
from emporium.plans.curation import curated_frames
from emporium.plans.warehouse import STAR_SCHEMA_SQL, star_schema
from emporium.schemas import MONEY, SHOP_CLICKSTREAM, SHOP_CUSTOMERS, SHOP_ORDERS
from emporium.sources.sinks import save_table
from emporium.sources.tables import read_entities, read_table

# Orders from this date on test the recommendations learned from earlier ones.
HELD_OUT_FROM = dt.date(2026, 7, 1)
REPEAT_AS_OF = dt.date(2026, 6, 10)


def build_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each customer's details with its validity dates, and return the table."""
    customers = handle_nulls(read_table(spark, data_dir, SHOP_CUSTOMERS))
    history = versions(customers, "customer_id", ["name", "email", "phone", "city"], "dt")
    path = f"{new_run_dir(spark, 'customer-history')}/customer_history"
    save_table(history, path)
    return spark.read.schema(history.schema).parquet(path)


def link_orders_to_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct order with the customer's last website session at or before it."""
    orders = handle_nulls(read_table(spark, data_dir, SHOP_ORDERS)).where("order_id is not null")
    orders = orders.select("order_id", "customer_id", parse_iso_timestamp("order_ts", require_time=True).alias("order_ts")).distinct()
    events = handle_nulls(read_table(spark, data_dir, SHOP_CLICKSTREAM))
    events = events.select("session_id", "customer_id", parse_iso_timestamp("event_ts", require_time=True).alias("event_ts"))
    return last_event_before(orders, events)


def latest_orders(raw: DataFrame) -> DataFrame:
    """One row per order, ``order_ts`` still as text: the newest drop's, then the smallest customer and time, NULL last."""
    pick = F.struct(-F.unix_date("dt"), F.col("customer_id").isNull(), "customer_id", F.col("order_ts").isNull(), "order_ts")
    orders = handle_nulls(raw.select("order_id", "customer_id", "order_ts", "dt")).where("order_id is not null")
    return orders.groupBy("order_id").agg(F.min(pick).alias("_row")).select("order_id", "_row.customer_id", "_row.order_ts")


def dated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """``customer_id`` and ``order_date`` of every order that has both; cancelled ones count."""
    orders = latest_orders(read_table(spark, data_dir, SHOP_ORDERS))
    return orders.select("customer_id", F.to_date(parse_iso_timestamp("order_ts", require_time=True)).alias("order_date")).dropna()


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the customers who first ordered in a month, how many order in each month from then on."""
    return retention(dated_orders(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer dimension with ``customer_segment`` filled and return the segments.

    A segment is three digits from 1 to 5: how recent a buyer's last order is, how many orders
    there are, and what they brought in. Customers without an order have none.
    """
    raw = read_entities(spark, data_dir)
    curated = curated_frames(raw, entities=("customers", "products", "order_items"))
    orders = latest_orders(raw["orders"])
    revenue = curated["order_items"].groupBy("order_id").agg(F.sum(money("line_total")).alias("_revenue"))
    totals = (
        orders.where("customer_id is not null")
        .join(revenue, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.max(F.to_date(parse_iso_timestamp("order_ts", require_time=True))).alias("last_order_date"),
            F.count(F.lit(1)).alias("total_orders"),
            F.coalesce(F.sum("_revenue"), F.lit(0)).cast(MONEY).alias("total_revenue"),
        )
    )
    run = new_run_dir(spark, "customer-segments")
    dim = build_dim_customer(curated["customers"]).drop("customer_segment").join(totals, "customer_id", "left")
    # The day number puts buyers without a valid order time before all others.
    dim = dim.withColumn("_day", F.coalesce(F.unix_date("last_order_date"), F.lit(-(1 << 31))))
    save_table(dim, f"{run}/totals")
    dim = spark.read.schema(dim.schema).parquet(f"{run}/totals")
    buyers = dim.where("total_orders is not null")
    n = buyers.count()
    segment = F.lit(None).cast("string")
    if n:
        segment = F.when(F.col("total_orders").isNotNull(), F.concat(*(fifth_of(buyers, c, "customer_id", n).cast("string") for c in ("_day", "total_orders", "total_revenue"))))
    dim = dim.withColumn("customer_segment", segment).drop("_day").fillna(0, ["total_orders"])
    dim = dim.withColumn("total_revenue", F.coalesce("total_revenue", F.lit(0)).cast(MONEY))
    save_table(dim, f"{run}/dim_customer")
    stored = spark.read.schema(dim.schema).parquet(f"{run}/dim_customer")
    return stored.select("customer_id", "last_order_date", "total_orders", "total_revenue", "customer_segment")


def recommend_products(spark: SparkSession, data_dir: str, k: int = 10, held_out_from=HELD_OUT_FROM) -> DataFrame:
    """Write and return ten products for every customer, learned from what all customers bought.

    A report beside the table says how many customers the same method, and the most bought products, would
    have hit if only the orders before ``held_out_from`` had been known.
    """
    run = new_run_dir(spark, "recommendations")
    fact, _, _ = star_schema(spark, data_dir)
    # Kept together by customer, so that listing the customers exchanges each of them once.
    pairs = fact.where("customer_id is not null and product_id is not null").repartition("customer_id").groupBy("customer_id", "product_id").agg(F.min("order_date").alias("first_date"))
    save_table(pairs, f"{run}/purchases")
    numbered, customers, products = prediction.numbered_purchases(spark.read.schema(pairs.schema).parquet(f"{run}/purchases"))
    # Stored as numbers, since every step below reads the purchases again and ids take most of their space.
    save_table(numbered.select("customer", "product", "first_date"), f"{run}/numbered")
    purchases = spark.read.schema("customer int, product int, first_date date").parquet(f"{run}/numbered")

    later = F.coalesce(F.col("first_date") >= F.lit(held_out_from), F.lit(True))
    before, after = purchases.where(~later), purchases.where(later).join(purchases.where(~later).select("customer"), "customer", "left_semi")
    hits = [prediction.customers_hit(method(before, k), after) if before.head(1) else 0 for method in (prediction.recommend, prediction.most_bought)]
    report = [(after.select("customer").distinct().count(), *hits)]
    spark.createDataFrame(report, "customers bigint, recommended_hits bigint, most_bought_hits bigint").write.parquet(f"{run}/quality")

    if not purchases.head(1):
        return spark.createDataFrame([], "customer_id string, rank int, product_id string")
    named = prediction.recommend(purchases, k).join(customers, "customer").join(products, "product").select("customer_id", "rank", "product_id")
    save_table(named, f"{run}/recommendations")
    return spark.read.schema(named.schema).parquet(f"{run}/recommendations")


def predict_repeat_buyers(spark: SparkSession, data_dir: str, as_of=REPEAT_AS_OF, horizon: int = 30) -> DataFrame:
    """The chance of each customer to order again within ``horizon`` days, from the orders up to ``as_of``.

    The scores are written with a report of how they compare with the orders that followed.
    """
    run = new_run_dir(spark, "repeat-buyers")
    save_table(dated_orders(spark, data_dir), f"{run}/orders")
    orders = spark.read.schema("customer_id string, order_date date").parquet(f"{run}/orders")
    save_table(prediction.repeat_probability(orders, as_of, horizon), f"{run}/scores")
    scores = spark.read.schema("customer_id string, buy_probability double").parquet(f"{run}/scores")
    save_table(prediction.forecast_quality(scores, orders, as_of, horizon), f"{run}/quality")
    return scores


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named like the raw tables)
# ---------------------------------------------------------------------------

CUSTOMER_HISTORY_SQL = """
WITH s AS (
    SELECT NULLIF(customer_id, '') AS customer_id, dt, NULLIF(name, '') AS name, NULLIF(email, '') AS email,
           NULLIF(phone, '') AS phone, NULLIF(city, '') AS city
    FROM shop_customers WHERE NULLIF(customer_id, '') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY NULLIF(customer_id, ''), dt ORDER BY NULLIF(name, '') NULLS FIRST,
        NULLIF(email, '') NULLS FIRST, NULLIF(phone, '') NULLS FIRST, NULLIF(city, '') NULLS FIRST) = 1
), v AS (
    SELECT * FROM s
    WINDOW w AS (PARTITION BY customer_id ORDER BY dt)
    QUALIFY row_number() OVER w = 1 OR name IS DISTINCT FROM lag(name) OVER w OR email IS DISTINCT FROM lag(email) OVER w
         OR phone IS DISTINCT FROM lag(phone) OVER w OR city IS DISTINCT FROM lag(city) OVER w
)
SELECT customer_id, name, email, phone, city, dt AS valid_from, lead(dt) OVER (PARTITION BY customer_id ORDER BY dt) AS valid_to FROM v
"""

ISO_TIME_SQL = r"CASE WHEN regexp_full_match({0}, '\d{{4}}-\d{{2}}-\d{{2}}[T ]\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,6}})?') THEN TRY_CAST({0} AS TIMESTAMP) END"

ORDERS_WITH_SESSIONS_SQL = f"""
WITH o AS (
    SELECT DISTINCT NULLIF(order_id, '') AS order_id, NULLIF(customer_id, '') AS customer_id, {ISO_TIME_SQL.format("order_ts")} AS order_ts
    FROM shop_orders WHERE NULLIF(order_id, '') IS NOT NULL
), e AS (
    SELECT NULLIF(customer_id, '') AS customer_id, {ISO_TIME_SQL.format("event_ts")} AS event_ts, min(NULLIF(session_id, '')) AS session_id
    FROM shop_clickstream GROUP BY ALL
)
SELECT o.order_id, o.customer_id, o.order_ts, e.session_id, e.event_ts AS last_event_ts
FROM o ASOF LEFT JOIN e ON o.customer_id = e.customer_id AND o.order_ts >= e.event_ts
"""

CUSTOMER_SEGMENTS_SQL = STAR_SCHEMA_SQL + f""", last AS (
    SELECT NULLIF(order_id, '') AS order_id, NULLIF(customer_id, '') AS customer_id, {ISO_TIME_SQL.format("order_ts")} AS ts
    FROM shop_orders WHERE NULLIF(order_id, '') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY NULLIF(order_id, '')
        ORDER BY dt DESC, NULLIF(customer_id, '') NULLS LAST, NULLIF(order_ts, '') NULLS LAST) = 1
), r AS (SELECT order_id, SUM(CAST(line_total AS DECIMAL(18, 2))) AS revenue FROM i GROUP BY order_id
), b AS (
    SELECT customer_id, CAST(max(ts) AS DATE) AS last_order_date, count(*) AS total_orders,
           CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(18, 2)) AS total_revenue
    FROM last LEFT JOIN r USING (order_id) JOIN c USING (customer_id) GROUP BY customer_id
), s AS (
    SELECT *, 1 + 5 * (rank() OVER (ORDER BY last_order_date NULLS FIRST) - 1) // count(*) OVER () AS x,
           1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER () AS y,
           1 + 5 * (rank() OVER (ORDER BY total_revenue) - 1) // count(*) OVER () AS z
    FROM b
)
SELECT c.customer_id, last_order_date, COALESCE(total_orders, 0) AS total_orders, COALESCE(total_revenue, 0) AS total_revenue,
       CASE WHEN x IS NOT NULL THEN concat(x, y, z) END AS customer_segment
FROM c LEFT JOIN s USING (customer_id)
"""

COHORT_RETENTION_SQL = f"""
WITH last AS (
    SELECT NULLIF(customer_id, '') AS customer_id, {ISO_TIME_SQL.format("order_ts")} AS ts
    FROM shop_orders WHERE NULLIF(order_id, '') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY NULLIF(order_id, '')
        ORDER BY dt DESC, NULLIF(customer_id, '') NULLS LAST, NULLIF(order_ts, '') NULLS LAST) = 1
), o AS (SELECT customer_id, CAST(date_trunc('month', ts) AS DATE) AS m, CAST(date_trunc('month', min(ts) OVER (PARTITION BY customer_id)) AS DATE) AS cohort_month
         FROM last WHERE customer_id IS NOT NULL AND ts IS NOT NULL),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_customers FROM o GROUP BY ALL)
SELECT cohort_month, CAST(date_diff('month', cohort_month, m) AS INTEGER) AS months_since, cohort_customers, count(DISTINCT customer_id) AS active_customers
FROM o JOIN sizes USING (cohort_month) GROUP BY ALL
"""
