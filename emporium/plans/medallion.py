"""The clickstream flow end to end: bronze ingestion, silver, then the four gold tables.

Each step starts only after the previous one succeeded (an exception stops
the flow).  Bronze is appended incrementally from landed files; silver is
rebuilt from all of bronze; gold tables are rebuilt from silver.  Every
step reads a different location from the one it writes, so no table is read
and overwritten in one step.  A rerun without new files gives the same
tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators import clickstream as ck
from emporium.plans.clickstream import publish_silver
from emporium.sources.sinks import save_table
from emporium.streaming.bronze import ingest_bronze, read_bronze

GOLD_TABLES = ("daily_events", "event_summary", "page_summary", "daily_active_customers")


def run_medallion(spark: SparkSession, landing: str, out: str) -> DataFrame:
    """Run bronze, silver and gold in order under ``out``; returns ``(table_name, total_records)``."""
    bronze_path = f"{out}/bronze_clickstream"
    ingest_bronze(spark, landing, bronze_path, f"{out}/_checkpoints/bronze_clickstream")
    silver_path = f"{out}/silver_clickstream"
    publish_silver(read_bronze(spark, bronze_path), silver_path)
    silver = spark.read.parquet(silver_path)
    builders = {
        "daily_events": ck.daily_events,
        "event_summary": ck.event_summary,
        "page_summary": ck.page_summary,
        "daily_active_customers": ck.daily_active_customers,
    }
    for name in GOLD_TABLES:
        save_table(builders[name](silver), f"{out}/gold/{name}")
    tables = {"bronze_clickstream": read_bronze(spark, bronze_path), "silver_clickstream": silver}
    tables |= {name: spark.read.parquet(f"{out}/gold/{name}") for name in GOLD_TABLES}
    counts = [df.agg(F.count(F.lit(1)).alias("total_records")).select(F.lit(name).alias("table_name"), "total_records") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, counts)
