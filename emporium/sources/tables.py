"""Read the raw retail tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators.quality import ROW_ID
from emporium.schemas import ENTITIES, RAW_TABLE


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, with_row_id: bool = False) -> DataFrame:
    """Scan ``<root>/<name>.parquet``.

    ``with_row_id`` adds ``_row_id``, a struct of the file path's hash and the
    row's position in the file.  It identifies a row the same way under any
    partitioning and on recomputation after a lost executor, which lets
    uniqueness checks pick a survivor by aggregation instead of a window.
    """
    df = spark.read.parquet(table_path(root, name))
    if with_row_id:
        df = df.withColumn(
            ROW_ID,
            F.struct(
                F.xxhash64(F.col("_metadata.file_path")).alias("file"),
                F.col("_metadata.row_index").alias("row"),
            ),
        )
    return df


def read_entities(spark: SparkSession, root: str, with_row_id: bool = True) -> dict[str, DataFrame]:
    """The four batch entities as raw frames, keyed by entity name."""
    return {e: read_table(spark, root, RAW_TABLE[e], with_row_id) for e in ENTITIES}
