"""Table names, entity names and the fixed schemas of the retail model."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw tables as landed, one per entity.
SHOP_CUSTOMERS = "shop_customers"
SHOP_PRODUCTS = "shop_products"
SHOP_ORDERS = "shop_orders"
SHOP_ORDER_ITEMS = "shop_order_items"
SHOP_CLICKSTREAM = "shop_clickstream"

# Batch entities in the order curation processes them: parents before children.
ENTITIES = ("customers", "products", "orders", "order_items")
RAW_TABLE = {
    "customers": SHOP_CUSTOMERS,
    "products": SHOP_PRODUCTS,
    "orders": SHOP_ORDERS,
    "order_items": SHOP_ORDER_ITEMS,
}
RAW_TABLES = (SHOP_CUSTOMERS, SHOP_PRODUCTS, SHOP_ORDERS, SHOP_ORDER_ITEMS, SHOP_CLICKSTREAM)

# Typed columns of each entity after curation; text that does not parse becomes NULL.
ENTITY_CASTS = {
    "customers": {},
    "products": {"unit_price": "decimal_text", "active_flag": "flag"},
    "orders": {"order_ts": "timestamp"},
    "order_items": {},
}

# Keys and required columns of the basic cleaning job.
CLEANING_SPEC = {
    "customers": (["customer_id"], ["customer_id", "name", "email"]),
    "products": (["product_id"], ["product_id", "category"]),
    "orders": (["order_id"], ["order_id", "customer_id"]),
    "order_items": (
        ["order_id", "product_id"],
        ["order_id", "product_id", "quantity", "unit_price", "line_total"],
    ),
}

CUSTOMERS_CSV = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("customer_id", "name", "email", "phone", "city")]
)
PRODUCTS_CSV = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("product_id", "category", "unit_price", "active_flag")]
)
ORDERS_JSON = T.StructType(
    [
        T.StructField(c, T.StringType())
        for c in ("order_id", "customer_id", "order_ts", "store_region", "status", "discount_code")
    ]
)
ORDER_ITEMS_JSON = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("line_total", T.DoubleType()),
        T.StructField("discount_code", T.StringType()),
    ]
)
CLICKSTREAM_JSON = T.StructType(
    [
        T.StructField(c, T.StringType())
        for c in ("session_id", "customer_id", "event_type", "event_ts", "page", "device")
    ]
)
ENTITY_SOURCE_SCHEMA = {
    "customers": CUSTOMERS_CSV,
    "products": PRODUCTS_CSV,
    "orders": ORDERS_JSON,
    "order_items": ORDER_ITEMS_JSON,
}
ENTITY_FORMAT = {"customers": "csv", "products": "csv", "orders": "json", "order_items": "json"}

# Silver clickstream, in published column order.
SILVER_COLUMNS = (
    "session_id",
    "customer_id",
    "event_type",
    "event_ts",
    "event_date",
    "event_hour",
    "page",
    "processing_timestamp",
    "source_file",
)
BRONZE_COLUMNS = (
    "session_id",
    "customer_id",
    "event_type",
    "event_ts",
    "page",
    "device",
    "source_file",
    "ingestion_timestamp",
)

# Event types silver keeps by default.
ALLOWED_EVENT_TYPES = ("search", "click", "cart", "checkout")

# Star schema.
FACT_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("dt", T.DateType()),
    ]
)
FACT_COLUMNS = tuple(FACT_SCHEMA.fieldNames())
DIM_PRODUCT_COLUMNS = ("product_id", "product_name", "category", "sub_category", "brand")
DIM_CUSTOMER_COLUMNS = ("customer_id", "customer_name", "city", "state", "country", "customer_segment")

# Money is summed exactly at cents.
MONEY = T.DecimalType(18, 2)
