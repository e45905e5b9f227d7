"""Star schema and revenue reports.

The fact is at order-line grain; the product and customer dimensions hold one
row per curated key.  Revenue reports pre-aggregate the fact by product (and
date) before joining the product dimension, so the join moves at most one
row per product and partition instead of every line, and no broadcast is
needed whatever the dimension's size.  Money is summed as
``decimal(18,2)``, so totals are exact and do not depend on row order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.config import sized_broadcast
from emporium.operators.clean import filter_dates
from emporium.schemas import DIM_CUSTOMER_COLUMNS, DIM_PRODUCT_COLUMNS, FACT_COLUMNS, MONEY


def money(c: str):
    """An amount taken at cents, as an exact decimal."""
    return F.col(c).cast(MONEY)


def build_fact(items: DataFrame, orders: DataFrame) -> DataFrame:
    """One fact row per order line whose order exists (inner join on ``order_id``).

    ``orders`` holds one row per ``order_id`` with ``order_ts`` already a
    timestamp.  ``order_date`` is its calendar date, ``amount`` the line
    total and ``dt`` the line's landing date.  Repeated lines stay repeated.
    """
    o = orders.select(
        "order_id",
        F.to_date(F.col("order_ts")).alias("order_date"),
        "customer_id",
    )
    i = items.select(
        "order_id",
        "product_id",
        F.col("quantity").cast("long").alias("quantity"),
        F.col("line_total").cast("double").alias("amount"),
        "dt",
    )
    return i.join(o, "order_id", "inner").select(*FACT_COLUMNS)


def build_dimension(df: DataFrame, columns: Sequence[str], mapping: Mapping[str, str | None]) -> DataFrame:
    """Select a conformed dimension: each output column from its source column, or a typed NULL."""
    out = []
    for c in columns:
        src = mapping.get(c, c)
        out.append((F.col(src) if src is not None else F.lit(None).cast("string")).alias(c))
    return df.select(*out)


def build_dim_product(products: DataFrame) -> DataFrame:
    """Product dimension from curated products; attributes the source lacks are NULL."""
    return build_dimension(
        products,
        DIM_PRODUCT_COLUMNS,
        {"product_id": "product_id", "product_name": None, "category": "category", "sub_category": None, "brand": None},
    )


def build_dim_customer(customers: DataFrame) -> DataFrame:
    """Customer dimension from curated customers; attributes the source lacks are NULL."""
    return build_dimension(
        customers,
        DIM_CUSTOMER_COLUMNS,
        {
            "customer_id": "customer_id",
            "customer_name": "name",
            "city": "city",
            "state": None,
            "country": None,
            "customer_segment": None,
        },
    )


def join_dimension(fact: DataFrame, dim: DataFrame, key: str, max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Inner equi-join of the fact to a dimension, broadcasting it only when its size is proven small."""
    return fact.join(sized_broadcast(dim, max_broadcast_rows), key, "inner")


def _category_of(dim_product: DataFrame) -> DataFrame:
    return dim_product.select("product_id", "category")


def revenue_by_category(fact: DataFrame, dim_product: DataFrame, start, end=None) -> DataFrame:
    """Revenue per category over an inclusive order-date range (one day if ``end`` is None).

    NULL category is a group of its own.  Largest first, ties by category.
    """
    f = filter_dates(fact, "order_date", start, end)
    per_product = f.groupBy("product_id").agg(F.sum(money("amount")).alias("_rev"))
    per_category = (
        per_product.join(_category_of(dim_product), "product_id", "inner")
        .groupBy("category")
        .agg(F.sum("_rev").cast(MONEY).alias("total_revenue"))
    )
    return per_category.orderBy(F.desc("total_revenue"), F.asc_nulls_last("category"))


def daily_revenue_by_category(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Summary by ``(order_date, category)`` with exact revenue and line count.

    Summing ``total_revenue`` over a date range answers ``revenue_by_category``.
    """
    per_product = fact.groupBy("order_date", "product_id").agg(
        F.sum(money("amount")).alias("_rev"), F.count(F.lit(1)).alias("_lines")
    )
    return (
        per_product.join(_category_of(dim_product), "product_id", "inner")
        .groupBy("order_date", "category")
        .agg(F.sum("_rev").cast(MONEY).alias("total_revenue"), F.sum("_lines").cast("long").alias("line_count"))
    )


def summary_revenue_by_category(summary: DataFrame, start, end=None) -> DataFrame:
    """Answer the range report from the stored daily summary instead of the fact."""
    s = filter_dates(summary, "order_date", start, end)
    return (
        s.groupBy("category")
        .agg(F.sum("total_revenue").cast(MONEY).alias("total_revenue"))
        .orderBy(F.desc("total_revenue"), F.asc_nulls_last("category"))
    )


def changed_order_dates(old_fact: DataFrame, new_fact: DataFrame, old_products: DataFrame, new_products: DataFrame) -> DataFrame:
    """Order dates whose revenue by category may differ between two loads.

    These are the dates whose fact rows changed, and those on which a product was sold that has moved to another
    category. Rows are compared by their number and the sum of their hashes, so each fact gives one row a date.
    """

    def digests(fact: DataFrame, suffix: str) -> DataFrame:
        digest = F.sum(F.xxhash64(*FACT_COLUMNS).cast("decimal(20,0)"))
        return fact.groupBy(F.col("order_date").alias(f"date_{suffix}")).agg(F.struct(F.count(F.lit(1)), digest).alias(suffix))

    old, new = digests(old_fact, "old"), digests(new_fact, "new")
    pairs = old.join(new, F.col("date_old").eqNullSafe(F.col("date_new")), "full_outer")
    changed = pairs.where(~F.col("old").eqNullSafe(F.col("new"))).select(F.coalesce("date_old", "date_new").alias("order_date"))

    before, after = (_category_of(p).select("product_id", F.struct("category").alias(name)) for p, name in ((old_products, "before"), (new_products, "after")))
    moved = before.join(after, "product_id", "full_outer").where(~F.col("before").eqNullSafe(F.col("after"))).select("product_id")
    # Few products move as a rule; they are then sent to the fact, whose rows stay where they are.
    sold = new_fact.join(sized_broadcast(moved), "product_id", "left_semi").select("order_date")
    return changed.unionByName(sold).distinct()


def refresh_summary(summary: DataFrame, new_fact: DataFrame, dim_product: DataFrame, dates: DataFrame) -> DataFrame:
    """Recompute the summary rows of ``dates`` from the new fact; keep every other date's rows.

    NULL order dates are matched null-safely.  The caller writes the result
    to a new location, never over the summary it reads.  ``dates`` is read
    several times, so it is best stored; few dates are sent to the fact.
    """
    d = sized_broadcast(dates.select(F.col("order_date").alias("_d")))
    keep = summary.join(d, summary["order_date"].eqNullSafe(d["_d"]), "left_anti")
    touched = new_fact.join(d, new_fact["order_date"].eqNullSafe(d["_d"]), "left_semi")
    fresh = daily_revenue_by_category(touched, dim_product)
    return keep.unionByName(fresh)


def order_volume_by_day(orders: DataFrame, ts_col: str = "order_ts") -> DataFrame:
    """Orders per calendar day of an already parsed order time; unparsed times are left out."""
    return (
        orders.where(F.col(ts_col).isNotNull())
        .groupBy(F.to_date(F.col(ts_col)).alias("order_date"))
        .agg(F.count(F.lit(1)).alias("total_orders"))
    )


def one_per_key(df: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """One row per non-NULL key with any copy's ``cols`` (partial aggregation, skew-safe)."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(*[F.first(c).alias(c) for c in cols])


def enrich(items: DataFrame, products: DataFrame, key: str = "product_id", cols: Sequence[str] = ("category",)) -> DataFrame:
    """Left join lines to one product row per key; unknown or NULL products get NULL attributes."""
    prod = one_per_key(products, key, cols)
    return items.join(prod, key, "left").select(*items.columns, *cols)


def top_categories(items: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """Categories ranked by summed line total at cents; unknown products and NULL category left out.

    Lines are pre-aggregated per product before the join.
    """
    per_product = items.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum(money("line_total")).alias("_total")
    )
    prod = one_per_key(products, "product_id", ["category"])
    return (
        per_product.join(prod, "product_id", "inner")
        .where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.sum("_total").cast(MONEY).alias("total_line_total"))
        .orderBy(F.desc_nulls_last("total_line_total"), F.asc("category"))
        .limit(k)
    )


def bought_together(items: DataFrame, k: int = 10) -> DataFrame:
    """For each product, the ``k`` products found in most of its orders; ties go to the smaller id.

    An order is first reduced to its distinct products, so its size is bounded by the catalogue,
    and its pairs are made one at a time and counted before they are exchanged.
    """
    orders = items.where("order_id is not null and product_id is not null").groupBy("order_id").agg(F.sort_array(F.collect_set("product_id")).alias("_all"))
    firsts = orders.select("_all", F.posexplode("_all").alias("_at", "_first"))
    pairs = firsts.select("_first", F.explode(F.slice("_all", F.col("_at") + 2, F.size("_all"))).alias("_second"))
    counts = pairs.groupBy("_first", "_second").agg(F.count(F.lit(1)).alias("orders_together"))
    both = F.array(*(F.struct(F.col(a).alias("product_id"), F.col(b).alias("companion_id")) for a, b in (("_first", "_second"), ("_second", "_first"))))
    best = Window.partitionBy("product_id").orderBy(F.desc("orders_together"), "companion_id")
    ranked = counts.select(F.inline(both), "orders_together").withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("product_id", "rank", "companion_id", "orders_together")
