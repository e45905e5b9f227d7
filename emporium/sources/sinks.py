"""Writers: partitioned tables, partial overwrites, valid/quarantine pairs and raw drops."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.config import sized_broadcast
from emporium.operators.quality import FAILED_RULE, ROW_ID

# Long text ids fill most of a table; this codec stores them in less space than Spark's default.
TABLE_CODEC = "zstd"


def write_partitioned(df: DataFrame, root: str, partition_cols: Sequence[str] = ("dt",), mode: str = "overwrite") -> None:
    """Replace (or append to) a Parquet table partitioned by ``partition_cols``.

    No shuffle is added: each task sorts its rows by the partition columns
    and writes one file per partition value it holds, so a partition value
    holding a large share of rows is still spread over every task.  Small
    files can be merged later with ``operators.maintenance.compact``.
    """
    cols = list(partition_cols)
    out = df.sortWithinPartitions(*cols) if cols else df
    writer = out.write.mode(mode)
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(root)


def overwrite_partitions(
    df: DataFrame,
    root: str,
    partition_col: str = "dt",
    target_values: Sequence | None = None,
) -> None:
    """Replace only the partitions present in ``df`` (dynamic overwrite).

    Partitions named in ``target_values`` that get no rows are emptied by
    overwriting that partition folder with an empty frame, so stale rows do
    not outlive a clean rerun.  Other partitions are not touched.
    """
    (
        df.sortWithinPartitions(partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(root)
    )
    if target_values:
        # Targets are text as in folder names, while the column may be a date.
        present = {str(r[0]) for r in df.select(partition_col).distinct().collect()}
        empty = df.limit(0).drop(partition_col)
        for v in target_values:
            if str(v) not in present:
                empty.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{partition_col}={v}")


def write_split(
    tagged: DataFrame,
    curated_root: str,
    quarantine_root: str,
    partition_col: str = "dt",
    dynamic: bool = False,
    target_values: Sequence | None = None,
) -> tuple[int, int]:
    """Write valid rows to the curated table and rejected rows, with their rule, to quarantine.

    The tagged frame is persisted once, so the rules run a single time for
    the count and both writes.  Returns ``(valid_rows, quarantined_rows)``.
    """
    tagged = tagged.drop(ROW_ID).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = tagged.agg(
            F.count_if(F.col(FAILED_RULE).isNull()).alias("valid"),
            F.count_if(F.col(FAILED_RULE).isNotNull()).alias("bad"),
        ).first()
        valid = tagged.where(F.col(FAILED_RULE).isNull()).drop(FAILED_RULE)
        bad = tagged.where(F.col(FAILED_RULE).isNotNull())
        for frame, root in ((valid, curated_root), (bad, quarantine_root)):
            if dynamic:
                overwrite_partitions(frame, root, partition_col, target_values)
            else:
                write_partitioned(frame, root, (partition_col,))
        return int(counts["valid"]), int(counts["bad"])
    finally:
        tagged.unpersist()


def write_judged(rows: DataFrame, failed: DataFrame, curated_root: str, quarantine_root: str) -> None:
    """Write persisted ``rows`` to the curated table, and those whose row id ``failed`` lists to quarantine, with their rule.

    Rows that fail are few as a rule; their ids are then sent to the rows, which stay where they are.
    """
    listed = sized_broadcast(failed)
    write_partitioned(rows.join(listed, ROW_ID, "left_anti").drop(ROW_ID), curated_root)
    write_partitioned(rows.join(listed, ROW_ID).drop(ROW_ID), quarantine_root)


def save_table(df: DataFrame, path: str, partition_cols: Sequence[str] = ()) -> None:
    """Create or replace a Parquet table, schema included."""
    writer = df.write.mode("overwrite").option("compression", TABLE_CODEC)
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)
