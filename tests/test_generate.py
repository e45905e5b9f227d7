"""Synthetic generators: reproducible under any partitioning, planted rates, disjoint ids."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from emporium.operators import generate as gen


def test_customers_reproducible_and_planted(spark):
    a = gen.gen_customers(spark, 5000, 3)
    b = gen.gen_customers(spark, 5000, 3).repartition(7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    stats = a.agg(
        F.count("*").alias("n"),
        F.countDistinct("customer_id").alias("ids"),
        F.avg(F.col("email").isNull().cast("double")).alias("null_rate"),
        F.avg((F.col("email") == "invalid_email").cast("double")).alias("bad_rate"),
    ).first()
    assert (stats.n, stats.ids) == (5050, 5000)
    assert 0.005 <= stats.null_rate <= 0.015 and 0.005 <= stats.bad_rate <= 0.015
    other = gen.gen_customers(spark, 50, 4).select("customer_id").collect()
    assert set(r[0] for r in other).isdisjoint(r[0] for r in a.select("customer_id").collect())


def test_products_fail_on_existing_id(spark):
    existing = spark.createDataFrame([("P0003",)], "product_id string")
    with pytest.raises(ValueError):
        gen.gen_products(spark, 10, 1, existing).collect()
    assert gen.gen_products(spark, 800, 1).agg(F.countDistinct("product_id")).first()[0] == 800


def test_orders_and_lines(spark):
    customers = spark.createDataFrame([(f"c{i}",) for i in range(50)] + [(None,)], "customer_id string")
    orders = gen.gen_orders(spark, customers, 4000, 2, 9, dt.date(2026, 7, 12))
    assert orders.where(F.col("customer_id").isNull()).count() == 0
    assert orders.agg(F.countDistinct("order_id")).first()[0] == 4000
    assert orders.where("discount_code IS NOT NULL").count() > 2000
    products = gen.gen_products(spark, 100, 9)
    lines = gen.gen_order_items(spark, orders, products, 1, 9)
    per_order = lines.groupBy("order_id").count().agg(F.min("count"), F.max("count")).first()
    assert tuple(per_order) == (2, 3)
    mismatched = lines.where(F.round(F.col("quantity") * F.col("unit_price"), 2) != F.col("line_total")).count()
    assert mismatched == 0
    with pytest.raises(ValueError):
        gen.gen_orders(spark, customers.where("customer_id IS NULL"), 10, 1, 9, dt.date(2026, 7, 12)).collect()
