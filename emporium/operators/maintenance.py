"""Table maintenance as ordinary Spark jobs: compaction, Z-order, bucketing, change feeds, file detail.

Every rewrite goes to a new location; the caller switches readers to it only
after the write succeeded, so a failed run never leaves a half-written table
and a streaming sink is never rewritten in place.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TARGET_FILE_BYTES = 128 * 1024 * 1024


def table_detail(df: DataFrame, partition_col: str = "dt") -> DataFrame:
    """Files, bytes and rows per partition of a file-based table, from the scan's file metadata."""
    files = df.select(
        F.col(partition_col),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_size").alias("_size"),
    ).groupBy(partition_col, "_file", "_size").agg(F.count(F.lit(1)).alias("_rows"))
    return files.groupBy(partition_col).agg(
        F.count(F.lit(1)).cast("long").alias("num_files"),
        F.sum("_size").cast("long").alias("size_in_bytes"),
        F.sum("_rows").cast("long").alias("total_records"),
    )


def stored_bytes(df: DataFrame) -> int:
    """Size of the files that ``df`` is read from, by their metadata."""
    files = df.select(F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_size").alias("s")).groupBy("f").agg(F.first("s").alias("s"))
    return int(files.agg(F.sum("s")).first()[0] or 0)


def files_for(df: DataFrame, target_file_bytes: int = TARGET_FILE_BYTES) -> int:
    """How many files of about ``target_file_bytes`` the rows of a stored table make."""
    return max(1, math.ceil(stored_bytes(df) / target_file_bytes))


def compact(df: DataFrame, dst: str, target_file_bytes: int = TARGET_FILE_BYTES) -> None:
    """Rewrite a file table into files of up to ``target_file_bytes``; rows are unchanged.

    Nothing is shuffled: each task reads as many small files as fit into one large file, and writes that.
    """
    conf = df.sparkSession.conf
    packing = {"spark.sql.files.maxPartitionBytes": target_file_bytes, "spark.sql.files.openCostInBytes": 0, "spark.sql.files.minPartitionNum": 1}
    before = {key: conf.get(key, None) for key in packing}
    try:
        for key, value in packing.items():
            conf.set(key, str(value))
        # Planned anew, since a frame that has run before keeps its old partitions.
        df.select("*").write.mode("overwrite").parquet(dst)
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)


def rank_cuts(df: DataFrame, col: str, bits: int, sample_rows: int = 20_000) -> list:
    """Values that part a column into ``2**bits`` ranges of about equal row counts.

    They are taken from at most ``sample_rows`` rows; only the layout depends on them.
    """
    some = df.where(F.col(col).isNotNull()).select(col).orderBy(F.xxhash64(*df.columns)).limit(sample_rows)
    values = sorted(r[0] for r in some.collect())
    return sorted({values[len(values) * i // (1 << bits)] for i in range(1, 1 << bits)}) if values else []


def z_value(df: DataFrame, cols: Sequence[str], bits: int = 5) -> Column:
    """Interleave the bits of each column's rank among its own values (Morton order, NULL first).

    Ranks give every column the same say, whatever its type and spread.
    """
    z = F.lit(0).cast("long")
    for j, col in enumerate(cols):
        cuts = rank_cuts(df, col, bits)
        rank = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= F.col(col))) if cuts else F.lit(0)
        rank = F.when(F.col(col).isNull(), 0).otherwise(rank).cast("long")
        for bit in range(bits):
            z = z.bitwiseOR(F.shiftleft(F.shiftright(rank, bit).bitwiseAND(F.lit(1)), bit * len(cols) + len(cols) - 1 - j))
    return z


def zorder(df: DataFrame, cols: Sequence[str], dst: str, num_files: int) -> None:
    """Write ``df`` clustered by a Z-order of ``cols``, so each file covers narrow ranges of every column.

    Files are range-partitioned on the Z-value and sorted inside, which gives
    Parquet min/max statistics that let filters on any of the columns skip
    files.
    """
    z = z_value(df, cols)
    (
        df.withColumn("_z", z)
        .repartitionByRange(num_files, "_z")
        .sortWithinPartitions("_z", *cols)
        .drop("_z")
        .write.mode("overwrite")
        .parquet(dst)
    )


def distribute_sorted(
    df: DataFrame,
    table_name: str,
    path: str,
    dist_key: str,
    sort_keys: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Store ``df`` bucketed by ``dist_key`` and sorted by ``sort_keys`` inside each bucket.

    Joins and aggregations on ``dist_key`` against another table bucketed the
    same way need no shuffle.  Returns the stored table.
    """
    # One task for each bucket writes one file, so a bucket is sorted as a whole.
    (
        df.repartition(num_buckets, dist_key)
        .write.mode("overwrite")
        .bucketBy(num_buckets, dist_key)
        .sortBy(*sort_keys)
        .option("path", path)
        .saveAsTable(table_name)
    )
    return df.sparkSession.table(table_name)


def table_changes(old: DataFrame, new: DataFrame, keys: Sequence[str], compared: Sequence[str], out_cols: Sequence[str]) -> DataFrame:
    """Row changes between two versions of a table keyed by ``keys``.

    Inserts (key only in ``new``), deletes (only in ``old``), and for keys in
    both whose ``compared`` columns differ (NULL equal to NULL) a
    pre-image and a post-image.  Unchanged keys give nothing.
    """
    keys = list(keys)
    value_cols = [c for c in out_cols if c not in keys]
    carried = sorted(set(compared) | set(value_cols))
    o = old.select(*[F.col(k).alias(f"_ok{i}") for i, k in enumerate(keys)], F.struct(*carried).alias("_o"))
    n = new.select(*[F.col(k).alias(f"_nk{i}") for i, k in enumerate(keys)], F.struct(*carried).alias("_n"))
    cond = None
    for i in range(len(keys)):
        c = F.col(f"_ok{i}").eqNullSafe(F.col(f"_nk{i}"))
        cond = c if cond is None else cond & c
    j = o.join(n, cond, "full_outer").select(
        *[F.coalesce(F.col(f"_ok{i}"), F.col(f"_nk{i}")).alias(k) for i, k in enumerate(keys)], "_o", "_n"
    )
    same = F.lit(True)
    for c in compared:
        same = same & F.col(f"_o.{c}").eqNullSafe(F.col(f"_n.{c}"))

    def image(kind: str, side: str) -> Column:
        return F.struct(F.lit(kind).alias("change_type"), *[F.col(f"{side}.{c}").alias(c) for c in value_cols])

    changes = (
        F.when(F.col("_o").isNull(), F.array(image("insert", "_n")))
        .when(F.col("_n").isNull(), F.array(image("delete", "_o")))
        .when(~same, F.array(image("update_preimage", "_o"), image("update_postimage", "_n")))
    )
    exploded = j.select(*keys, F.explode(changes).alias("_c"))
    return exploded.select(
        F.col("_c.change_type").alias("change_type"),
        *[F.col(c) if c in keys else F.col(f"_c.{c}").alias(c) for c in out_cols],
    )
