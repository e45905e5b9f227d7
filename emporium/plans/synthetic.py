"""Synthetic data jobs: stand-in customers, products, orders, lines and events.

The generators draw their foreign keys from the real tables (customer ids of
``shop_customers``) and check their own keys against them, so stand-ins can
be appended to the real drops.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from emporium.config import work_root
from emporium.operators import generate as gen
from emporium.operators.clean import handle_nulls
from emporium.schemas import SHOP_CUSTOMERS, SHOP_PRODUCTS
from emporium.sources.tables import read_table

DEFAULT_SEED = 7


def _customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SHOP_CUSTOMERS).select("customer_id")


def gen_customers(spark: SparkSession, data_dir: str, n: int = 5000, seed: int = DEFAULT_SEED) -> DataFrame:
    """``n`` synthetic customers plus 1% exact copies, ids disjoint from the real customers."""
    return gen.gen_customers(spark, n, seed, existing=handle_nulls(read_table(spark, data_dir, SHOP_CUSTOMERS)))


def gen_products(spark: SparkSession, data_dir: str, n: int = 800, seed: int = DEFAULT_SEED) -> DataFrame:
    """``n`` synthetic products; fails when an id already exists in the real catalogue."""
    return gen.gen_products(spark, n, seed, existing=read_table(spark, data_dir, SHOP_PRODUCTS))


def gen_orders(
    spark: SparkSession, data_dir: str, n: int = 20000, day: int = 1, seed: int = DEFAULT_SEED, run_date: dt.date | None = None
) -> DataFrame:
    """One day's synthetic orders of real customers."""
    work_root(spark)
    return gen.gen_orders(spark, _customer_ids(spark, data_dir), n, day, seed, run_date or dt.date.today())


def gen_order_items(spark: SparkSession, data_dir: str, day: int = 1, seed: int = DEFAULT_SEED) -> DataFrame:
    """Two or three synthetic lines per synthetic order, with day-1 defects."""
    orders = gen_orders(spark, data_dir, 20000 if day == 1 else 4000, day, seed)
    products = gen_products(spark, data_dir, 800, seed)
    return gen.gen_order_items(spark, orders, products, day, seed)


def gen_clickstream(
    spark: SparkSession, data_dir: str, n: int = 15000, day: int = 1, seed: int = DEFAULT_SEED, run_date: dt.date | None = None
) -> DataFrame:
    """One day's synthetic clickstream of real customers."""
    work_root(spark)
    return gen.gen_clickstream(spark, _customer_ids(spark, data_dir), n, day, seed, run_date or dt.date.today())
