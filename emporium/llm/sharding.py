"""Divide documents into shards of equal row counts that keep linked documents together.

Balanced label propagation: documents with equal texts are linked. They start in shards along
an order that keeps most groups whole. In each round, joins count where a group's documents
lie, and those outside the shard that holds most of them move there, as far as its quota
allows. Documents without links then fill the free places, which makes the counts exact.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.tables import number_rows, store


def quotas(rows: int, shards: int) -> list[int]:
    """Rows for each shard, at most one apart."""
    return [rows // shards + (s < rows % shards) for s in range(shards)]


def shard_at(number: Column, sizes: list[int]) -> Column:
    """The shard of a position if shards take ``sizes`` positions each, in order."""
    ends = F.array(*(F.lit(x).cast("long") for x in accumulate(sizes)))
    return F.size(F.filter(ends, lambda end: end <= number))


def propagate(linked: DataFrame, limits: list[int], rounds: int) -> DataFrame:
    """Move documents of split groups to the shard with most of their group, within ``limits``."""
    for _ in range(rounds):
        parts = linked.groupBy("link", "shard").count()
        wanted = parts.groupBy("link").agg(F.count("*").alias("parts"), F.max_by("shard", F.struct("count", -F.col("shard"))).alias("to"))
        held = {r["shard"]: r["n"] for r in parts.groupBy("shard").agg(F.sum("count").alias("n")).collect()}
        room = F.array(*(F.lit(limit - held.get(s, 0)).cast("long") for s, limit in enumerate(limits)))
        # The starting order splits at most one group at each shard's end, so this table has fewer than two rows a shard.
        moves = parts.join(wanted.where("parts > 1"), "link").where("shard != to")
        taken = F.sum("count").over(Window.partitionBy("to").orderBy(F.desc("count"), "link", "shard"))
        moves = store(moves.withColumn("taken", taken).where(F.col("taken") <= F.get(room, F.col("to"))).select("link", "shard", "to"), "moves")
        if moves.isEmpty():
            break
        linked = store(linked.join(F.broadcast(moves), ["link", "shard"], "left").withColumn("shard", F.coalesce("to", "shard")).drop("to"), "labels")
    return linked


def assign_shards(docs: DataFrame, shards: int = 24, rounds: int = 4) -> DataFrame:
    """Give every document a shard from 0 to ``shards - 1`` and a gapless slot in it.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text and 8 for the id), ``text_crc32``,
    ``shard`` and ``slot``. Shards' row counts are at most one apart. A group too large for a
    shard's free places stays in several. NULL texts count as empty and are linked with each
    other; repeated rows are placed each; an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    nodes = store(
        docs.select(
            F.col("doc_id").cast("long"),
            (F.octet_length(text) + 8).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("link"),
        ),
        "nodes",
    )
    groups = nodes.groupBy("link").count().where("count > 1").select("link")
    linked = number_rows(nodes.join(groups, "link", "left_semi"), ["link", "doc_id"], "linked")
    single = number_rows(nodes.join(groups, "link", "left_anti"), ["doc_id"], "single")
    n_linked, limits = linked.count(), quotas(nodes.count(), shards)
    # A little room in each shard, if there can be any, lets parts of a group move together.
    roomy = [limit * 19 // 20 for limit in limits]
    linked = linked.withColumn("shard", shard_at(F.col("number"), roomy if sum(roomy) >= n_linked else limits)).drop("number")
    linked = propagate(linked, limits, rounds)
    held = {r["shard"]: r["count"] for r in linked.groupBy("shard").count().collect()}
    free = [limit - held.get(s, 0) for s, limit in enumerate(limits)]
    single = single.withColumn("shard", shard_at(F.col("number"), free)).drop("number")
    placed = number_rows(linked.unionByName(single), ["shard", "doc_id"], "slots")
    starts = F.array(*(F.lit(x).cast("long") for x in accumulate([0, *limits[:-1]])))
    return placed.select("doc_id", "size", "text_crc32", "shard", (F.col("number") - F.get(starts, F.col("shard"))).alias("slot"))
