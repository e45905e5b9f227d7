"""Layout jobs: Z-ordered silver and the product-bucketed fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium.config import new_run_dir
from emporium.operators.maintenance import distribute_sorted, files_for, zorder
from emporium.plans.clickstream import silver
from emporium.plans.warehouse import star_schema
from emporium.schemas import FACT_COLUMNS, FACT_SCHEMA, SILVER_COLUMNS
from emporium.sources.sinks import save_table

SILVER_LAYOUT_COLUMNS = [c for c in SILVER_COLUMNS if c != "processing_timestamp"]


def zorder_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite stored silver clustered by a Z-order of ``(event_date, customer_id)``, in as many files as its size asks for."""
    run = new_run_dir(spark, "zorder")
    save_table(silver(spark, data_dir), f"{run}/silver_clickstream")
    stored = spark.read.parquet(f"{run}/silver_clickstream")
    zorder(stored, ["event_date", "customer_id"], f"{run}/silver_clickstream_clustered", files_for(stored))
    return spark.read.parquet(f"{run}/silver_clickstream_clustered").select(*SILVER_LAYOUT_COLUMNS)


def distribute_fact_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fact bucketed by product and sorted by ``(order_id, dt)`` inside each bucket; its size sets their number."""
    run = new_run_dir(spark, "bucketed")
    save_table(star_schema(spark, data_dir)[0], f"{run}/fact")
    fact = spark.read.schema(FACT_SCHEMA).parquet(f"{run}/fact")
    name = "fact_order_items_by_product_" + run.rsplit("-", 1)[-1]
    stored = distribute_sorted(fact, name, f"{run}/fact_order_items", "product_id", ["order_id", "dt"], files_for(fact))
    return stored.select(*FACT_COLUMNS)
