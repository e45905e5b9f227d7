"""Synthetic retail data as Spark jobs, reproducible from a seed at any size.

Every value is a function of the row's sequence number and the seed (through
``xxhash64``), so the output is the same under any partitioning and never
passes through the driver.  Foreign keys are drawn uniformly from a densely
numbered copy of the parent keys, joined on the drawn number.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Invented name parts, cities and mail domains for synthetic customers.
FIRST_NAMES = ("Alex", "Bea", "Chen", "Dara", "Eli", "Femi", "Gia", "Hugo", "Ines", "Jonas", "Kira", "Liam")
LAST_NAMES = ("Abbott", "Baker", "Costa", "Dube", "Evans", "Fischer", "Garcia", "Hale", "Ito", "Jensen", "Khan", "Lopez")
CITIES = ("Ashford", "Brookvale", "Cedarton", "Dunmore", "Elmstead", "Fairhaven", "Glenrock", "Harbor City")
MAIL_DOMAINS = ("example.com", "example.net", "example.org")
# Product categories, order regions, statuses and discount codes.
CATEGORIES = ("Electronics", "Clothing", "Books", "Home", "Sports")
REGIONS = ("North", "South", "East", "West")
STATUSES = ("PLACED", "SHIPPED", "DELIVERED", "CANCELLED")
DISCOUNT_CODES = ("DISC10", "DISC20", "FREESHIP")
# Clickstream event types and pages.
EVENT_TYPES = ("page_view", "add_to_cart", "checkout", "search")
PAGES = ("home", "product", "cart", "checkout", "search")
INVALID_EMAIL = "invalid_email"
INVALID_PRODUCT = "INVALID_PROD"
HISTORY_START = dt.date(2026, 1, 1)


def _h(seed: int, salt: str, *cols: Column) -> Column:
    """A 64-bit hash of the seed, a salt naming the draw, and the row's columns."""
    return F.xxhash64(F.lit(seed), F.lit(salt), *cols)


def uniform(seed: int, salt: str, *cols: Column) -> Column:
    """A uniform double in [0, 1) derived from the hash."""
    return F.pmod(_h(seed, salt, *cols), F.lit(1 << 52)).cast("double") / float(1 << 52)


def pick(values: Sequence[str], seed: int, salt: str, *cols: Column) -> Column:
    """One of ``values`` chosen uniformly."""
    idx = F.pmod(_h(seed, salt, *cols), F.lit(len(values))).cast("int") + 1
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx)


def uuid_text(seed: int, salt: str, *cols: Column) -> Column:
    """UUID-shaped text from a hash, marked as version 8 (custom) so it never equals a random v4 id."""
    hex32 = F.md5(F.concat_ws("|", F.lit(str(seed)), F.lit(salt), *[c.cast("string") for c in cols]))
    return F.concat_ws(
        "-",
        F.substring(hex32, 1, 8),
        F.substring(hex32, 9, 4),
        F.concat(F.lit("8"), F.substring(hex32, 14, 3)),
        F.concat(F.lit("a"), F.substring(hex32, 18, 3)),
        F.substring(hex32, 21, 12),
    )


def _time_between(seed: int, salt: str, start: dt.date, end: dt.date, *cols: Column) -> Column:
    """A uniform ``timestamp_ntz`` with microseconds between two dates."""
    span = max(1, (end - start).days * 86_400_000_000)
    offset = F.pmod(_h(seed, salt, *cols), F.lit(span))
    return F.timestamp_add("MICROSECOND", offset, F.lit(start).cast("timestamp_ntz"))


def iso_text(ts: Column) -> Column:
    """ISO text with microseconds, ``YYYY-MM-DDTHH:MM:SS.ffffff``."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def dense_index(df: DataFrame, col: str) -> DataFrame:
    """Number the distinct non-NULL values of ``col`` 0..m-1 without a single-partition window.

    Values are range-partitioned and sorted; each partition numbers its rows
    locally and adds the count of all earlier partitions (a table with one
    row per partition).  The sorted copy is checkpointed so partition ids
    stay stable between the two passes.
    """
    values = df.select(col).where(F.col(col).isNotNull()).distinct()
    ordered = values.repartitionByRange(col).sortWithinPartitions(col).withColumn("_part", F.spark_partition_id())
    ordered = ordered.checkpoint()
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n")).alias("_offset")
    )
    local = ordered.withColumn("_pos", F.row_number().over(Window.partitionBy("_part").orderBy(col)) - 1)
    return local.join(F.broadcast(offsets), "_part").select(col, (F.col("_offset") + F.col("_pos")).alias("idx"))


def _draw(rows: DataFrame, keys: DataFrame, key: str, seed: int, salt: str, id_col: str) -> DataFrame:
    """Attach a uniformly drawn key to each row (equi-join on the drawn number)."""
    m = keys.count()
    if m == 0:
        raise ValueError(f"no {key} values to draw from")
    drawn = rows.withColumn("_k", F.pmod(_h(seed, salt, F.col(id_col)), F.lit(m)))
    return drawn.join(keys.withColumnRenamed("idx", "_k"), "_k").drop("_k")


def gen_customers(spark: SparkSession, n: int, seed: int, existing: DataFrame | None = None) -> DataFrame:
    """``n`` customers plus ``n // 100`` exact copies of drawn ones.

    About 1% of emails are NULL and 1% ``invalid_email``; the rest hold one
    ``@``.  Ids never equal an id of ``existing`` (checked; the job fails
    otherwise).
    """

    def row(i: Column) -> list[Column]:
        first = pick(FIRST_NAMES, seed, "first", i)
        last = pick(LAST_NAMES, seed, "last", i)
        u = uniform(seed, "email", i)
        email = (
            F.when(u < 0.01, F.lit(None).cast("string"))
            .when(u < 0.02, F.lit(INVALID_EMAIL))
            .otherwise(F.concat(F.lower(first), F.lit("."), F.lower(last), i.cast("string"), F.lit("@"), pick(MAIL_DOMAINS, seed, "domain", i)))
        )
        phone = F.concat(F.lit("555-"), F.lpad(F.pmod(_h(seed, "phone", i), F.lit(10000)).cast("string"), 4, "0"))
        return [
            uuid_text(seed, "customer", i).alias("customer_id"),
            F.concat_ws(" ", first, last).alias("name"),
            email.alias("email"),
            phone.alias("phone"),
            pick(CITIES, seed, "city", i).alias("city"),
        ]

    base = spark.range(n).select(*row(F.col("id")))
    copies = spark.range(n // 100).select(F.pmod(_h(seed, "copy", F.col("id")), F.lit(max(n, 1))).alias("src")).select(*row(F.col("src")))
    out = base.unionByName(copies)
    if existing is not None:
        clash = out.join(existing.select("customer_id").where(F.col("customer_id").isNotNull()), "customer_id", "left_semi")
        if clash.limit(1).count():
            raise ValueError("generated customer ids collide with existing ones; choose another seed")
    return out


def gen_products(spark: SparkSession, n: int, seed: int, existing: DataFrame | None = None) -> DataFrame:
    """``n`` products ``P0001``... with a category, a price in [5, 500] and an active flag."""
    i = F.col("id")
    out = spark.range(n).select(
        F.format_string("P%04d", i + 1).alias("product_id"),
        pick(CATEGORIES, seed, "category", i).alias("category"),
        F.round(F.lit(5.0) + uniform(seed, "price", i) * 495.0, 2).alias("unit_price"),
        (uniform(seed, "active", i) < 0.5).alias("active_flag"),
    )
    if existing is not None:
        clash = out.join(existing.select("product_id").where(F.col("product_id").isNotNull()), "product_id", "left_semi")
        if clash.limit(1).count():
            raise ValueError("generated product ids already exist; nothing was generated")
    return out


def gen_orders(spark: SparkSession, customer_ids: DataFrame, n: int, day: int, seed: int, run_date: dt.date) -> DataFrame:
    """One day's ``n`` orders of customers drawn uniformly from ``customer_ids``."""
    keys = dense_index(customer_ids, "customer_id")
    i = F.col("id")
    rows = spark.range(n).select(
        "id",
        F.format_string(f"D{day}O%06d", i + 1).alias("order_id"),
        iso_text(_time_between(seed, f"ts{day}", HISTORY_START, run_date, i)).alias("order_ts"),
        pick(REGIONS, seed, f"region{day}", i).alias("store_region"),
        pick(STATUSES, seed, f"status{day}", i).alias("status"),
        (
            pick(DISCOUNT_CODES + ("",), seed, f"discount{day}", i) if day >= 2 else F.lit(None).cast("string")
        ).alias("discount_code"),
    )
    out = _draw(rows, keys, "customer_id", seed, f"customer{day}", "id")
    return out.select(
        "order_id", "customer_id", "order_ts", "store_region", "status", F.nullif("discount_code", F.lit("")).alias("discount_code")
    )


def gen_order_items(spark: SparkSession, orders: DataFrame, products: DataFrame, day: int, seed: int) -> DataFrame:
    """Two or three lines per order with drawn products, quantities 1-5 and day-1 defects."""
    keys = dense_index(products, "product_id")
    prices = products.select("product_id", "unit_price")
    lines = orders.select(
        "order_id",
        F.explode(F.sequence(F.lit(1), F.lit(2) + F.pmod(_h(seed, f"lines{day}", F.col("order_id")), F.lit(2)).cast("int"))).alias("line"),
    )
    lid = [F.col("order_id"), F.col("line")]
    lines = lines.withColumn("_lid", F.concat_ws("#", *lid))
    drawn = _draw(lines, keys, "product_id", seed, f"product{day}", "_lid").join(prices, "product_id")
    qty = (F.pmod(_h(seed, f"qty{day}", F.col("_lid")), F.lit(5)) + 1).cast("int")
    if day == 1:
        u = uniform(seed, f"defect{day}", F.col("_lid"))
        qty = F.when(u < 0.0005, F.lit(0)).when(u < 0.001, F.lit(-1)).otherwise(qty)
        product = F.when(uniform(seed, f"badprod{day}", F.col("_lid")) < 0.001, F.lit(INVALID_PRODUCT)).otherwise(F.col("product_id"))
        code = F.lit(None).cast("string")
    else:
        product = F.col("product_id")
        code = F.nullif(pick(DISCOUNT_CODES + ("",), seed, f"linecode{day}", F.col("_lid")), F.lit(""))
    return drawn.select(
        "order_id",
        product.alias("product_id"),
        qty.alias("quantity"),
        F.col("unit_price").cast("double").alias("unit_price"),
        F.round(qty * F.col("unit_price"), 2).cast("double").alias("line_total"),
        code.alias("discount_code"),
    )


def gen_clickstream(spark: SparkSession, customer_ids: DataFrame, n: int, day: int, seed: int, run_date: dt.date) -> DataFrame:
    """One day's ``n`` events of drawn customers: four event types on five pages."""
    keys = dense_index(customer_ids, "customer_id")
    i = F.col("id")
    rows = spark.range(n).select(
        "id",
        uuid_text(seed, f"session{day}", i).alias("session_id"),
        pick(EVENT_TYPES, seed, f"type{day}", i).alias("event_type"),
        iso_text(_time_between(seed, f"ets{day}", HISTORY_START, run_date, i)).alias("event_ts"),
        pick(PAGES, seed, f"page{day}", i).alias("page"),
    )
    out = _draw(rows, keys, "customer_id", seed, f"ccustomer{day}", "id")
    return out.select("session_id", "customer_id", "event_type", "event_ts", "page")
