"""Helpers shared by the operators: stored intermediate tables, exact row numbers, Arrow slices."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.config import work_root


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint directory and read it back.

    This cuts the lineage: a lost executor costs a reread of Parquet files, and ids made
    while writing stay as they are.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/llm-{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_documents(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet").select(*columns or "*")


def number_rows(df: DataFrame, order: list[Column | str], name: str) -> DataFrame:
    """Store ``df`` with ``number``: its gapless position, from 0, in the given order.

    Two passes: rows are dealt out by range and numbered within their partition, then each
    partition adds the rows before it. ``order`` has to end in a unique column, so that a
    value held by many rows is spread over several partitions.
    """
    numbered = store(
        df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_id", F.monotonically_increasing_id()),
        name,
    )
    part = F.shiftright("_id", 33)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = numbered.groupBy(part.alias("_part")).count()
    starts = totals.select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    # One row for each partition written, so the broadcast side is bounded by the task count.
    return (
        numbered.withColumn("_part", part)
        .join(F.broadcast(starts), "_part")
        .withColumn("number", F.col("_start") + F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)))
        .drop("_part", "_start", "_id")
    )


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``max_bytes`` of text, or one longer row."""
    for batch in batches:
        start = size = 0
        lengths = pc.binary_length(batch.column(column)).to_pylist()
        for i, length in enumerate(lengths):
            if size and size + (length or 0) > max_bytes:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += length or 0
        if start < batch.num_rows:
            yield batch.slice(start)
