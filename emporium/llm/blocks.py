"""Documents gathered into blocks: rows of a few megabytes that array code works on as a whole.

The blocks are stored bucketed by their number. What other tasks find out about a block can
then be joined to it without moving the texts again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.config import work_root
from emporium.llm.tables import text_slices

BLOCK_BYTES = 4 << 20


def gather_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id`` and ``text`` of all documents as blocks of about ``block_bytes``.

    Returns ``block``, ``ids`` (64-bit integers), ``ends`` (where each document's bytes end, 64-bit)
    and ``data`` (UTF-8). A longer document has a block to itself; NULL texts count as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0

        def made() -> pa.RecordBatch:
            ends = np.cumsum([len(t) for t in texts], dtype="i8")
            values = [[block], [np.array(ids, "i8").tobytes()], [ends.tobytes()], [b"".join(texts)]]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, [pa.int64()] + [pa.binary()] * 3, strict=True)], ["block", "ids", "ends", "data"])

        for batch in text_slices(batches, max_bytes=block_bytes):
            for i, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                data = (text or "").encode()
                if texts and size + len(data) > block_bytes:
                    yield made()
                    block, ids, texts, size = block + 1, [], [], 0
                ids.append(i)
                texts.append(data)
                size += len(data)
        if texts:
            yield made()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "block long, ids binary, ends binary, data binary")


def store_blocks(blocks: DataFrame) -> DataFrame:
    """Store ``blocks`` bucketed by their number."""
    spark, name = blocks.sparkSession, f"text_blocks_{uuid.uuid4().hex}"
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks.write.bucketBy(tasks, "block").option("compression", "zstd").option("path", f"{work_root(spark)}/{name}").saveAsTable(name)
    stored = spark.table(name)
    # The frame keeps the files' place; the name would only fill the catalog. The files stay.
    spark.sql(f"DROP TABLE {name}")
    return stored


def text_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents' texts as stored blocks."""
    return store_blocks(gather_blocks(docs, block_bytes))


def join_blocks(blocks: DataFrame, *found: DataFrame) -> DataFrame:
    """``blocks`` with what was found for each: frames of ``block`` and one more column, one row a block."""
    for each in found:
        blocks = blocks.join(each.hint("shuffle_hash"), "block", "left")
    return blocks
