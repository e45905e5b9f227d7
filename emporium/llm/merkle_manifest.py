"""Prove which documents a dataset holds: a Merkle tree for each source, and one over the sources' roots.

Leaves are appended in order. An open subtree shares one partial witness with all leaves below it:
the siblings known so far. Each sibling that completes later extends it. Executors append aligned
blocks of leaves, each to a tree of its own; the blocks' roots are then appended to the next tree
in the same way, until one root is left. So no task holds more than a block, however large a
source is, and a block's witness has to be extended only once for all its leaves.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from emporium.llm.tables import number_rows, store

FAN_OUT = 16
# Leaves of a block: a whole number of levels, so that blocks end where subtrees do.
BLOCK_LEVELS = 3
BLOCK = FAN_OUT**BLOCK_LEVELS
HEX = 64

Witness = list[tuple[str, str]]
WITNESS = T.ArrayType(T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())]))
PROOF = T.StructType([T.StructField("proof_sha256", T.StringType()), T.StructField("folded_root", T.StringType())])


def digest_of(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row: for each value its UTF-8 length, a colon and the value; ``-`` if NULL."""
    values = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def levels_in_block(size: Column) -> Column:
    """Levels to climb within a block of a tree of ``size`` nodes; small trees end at a single node."""
    return sum(((size > FAN_OUT**k).cast("int") for k in range(BLOCK_LEVELS)), F.lit(0))


def append_all(digests: list[str], levels: int) -> tuple[str, list[Witness]]:
    """Append ``digests`` to an empty tree; its root and each digest's siblings, ``levels`` levels up.

    A level's open run holds nodes without a parent, each with the leaves below it. A full run is
    closed at once and its parent appended one level higher; what is open at the end closes short.
    """
    witnesses: list[Witness] = [[] for _ in digests]
    runs: list[list[tuple[str, range]]] = [[] for _ in range(levels + 1)]

    def append(level: int, digest: str, leaves: range) -> None:
        runs[level].append((digest, leaves))
        if level < levels and len(runs[level]) == FAN_OUT:
            close(level)

    def close(level: int) -> None:
        run, runs[level] = runs[level], []
        text = "".join(digest for digest, _ in run)
        for at, (_, leaves) in enumerate(run):
            siblings = (text[: at * HEX], text[(at + 1) * HEX :])
            for leaf in leaves:
                witnesses[leaf].append(siblings)
        append(level + 1, digest_of(text), range(run[0][1].start, run[-1][1].stop))

    for i, digest in enumerate(digests):
        append(0, digest, range(i, i + 1))
    for level in range(levels):
        if runs[level]:
            close(level)
    return runs[levels][0][0], witnesses


def fold(digest: str, witness: Witness) -> str:
    """The root that a leaf and its siblings lead to."""
    for before, after in witness:
        digest = digest_of(before + digest + after)
    return digest


def siblings_digest(witness: Witness) -> str:
    return digest_of("".join(before + after for before, after in witness))


@F.arrow_udf(T.StringType())
def block_root(levels: pa.Array, digests: pa.Array) -> pa.Array:
    return pa.array([append_all(d, n)[0] for n, d in zip(levels.to_pylist(), digests.to_pylist(), strict=True)], pa.string())


def witnesses_of(levels: pa.Array, digests: pa.Array, above: pa.Array) -> Iterator[list[Witness]]:
    """For each block its nodes' witnesses, extended by that of the block's root."""
    for n, found, path in zip(levels.to_pylist(), digests.to_pylist(), above.to_pylist(), strict=True):
        upper = [(p["before"], p["after"]) for p in path]
        yield [w + upper for w in append_all(found, n)[1]]


@F.arrow_udf(T.ArrayType(WITNESS))
def extended_witnesses(levels: pa.Array, digests: pa.Array, above: pa.Array) -> pa.Array:
    steps = [[[{"before": b, "after": a} for b, a in w] for w in block] for block in witnesses_of(levels, digests, above)]
    return pa.array(steps, to_arrow_type(T.ArrayType(WITNESS)))


@F.arrow_udf(T.ArrayType(PROOF))
def proofs(levels: pa.Array, digests: pa.Array, presented: pa.Array, above: pa.Array) -> pa.Array:
    """For each leaf of a block: the digest of its witness, and the root that the presented leaf leads to."""
    blocks = zip(digests.to_pylist(), presented.to_pylist(), witnesses_of(levels, digests, above), strict=True)
    out = [[{"proof_sha256": siblings_digest(w), "folded_root": fold(s or d, w)} for d, s, w in zip(*block, strict=True)] for block in blocks]
    return pa.array(out, to_arrow_type(T.ArrayType(PROOF)))


def close_blocks(nodes: DataFrame, *carried: str) -> DataFrame:
    """Gather ``nodes`` (``tree``, ``size``, ``position``, ``digest``) into aligned blocks with their roots."""
    block = F.floor(F.col("position") / BLOCK).alias("block")
    gathered = nodes.groupBy("tree", "size", block).agg(F.sort_array(F.collect_list(F.struct("position", "digest", *carried))).alias("nodes"))
    gathered = gathered.withColumn("levels", levels_in_block(F.col("size")))
    return store(gathered.withColumn("root", block_root("levels", "nodes.digest")), "merkle-blocks")


def roots_above(blocks: DataFrame) -> DataFrame:
    """``tree``, ``block``, the ``root`` of its tree and the ``path`` of siblings from the block's root to it."""
    if blocks.where(F.col("size") > BLOCK).isEmpty():
        return blocks.select("tree", "block", "root", F.array().cast(WITNESS).alias("path"))
    nodes = blocks.select("tree", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("position"), F.col("root").alias("digest"))
    return witnessed(nodes).withColumnRenamed("position", "block")


def witnessed(nodes: DataFrame) -> DataFrame:
    """``tree``, ``position``, the ``root`` of its tree and the ``path`` to it, for nodes that are few enough to carry it."""
    blocks = close_blocks(nodes)
    joined = blocks.drop("root").join(roots_above(blocks), ["tree", "block"])
    each = F.explode(F.arrays_zip(F.col("nodes.position").alias("position"), extended_witnesses("levels", "nodes.digest", "path").alias("path")))
    return joined.select("tree", "root", each.alias("node")).select("tree", "node.position", "root", "node.path")


def with_proofs(leaves: DataFrame) -> DataFrame:
    """Build the manifest of ``leaves`` and check each presented leaf against it.

    ``leaves`` has ``doc_id``, ``source``, ``leaf`` (a digest in lowercase hex) and ``presented``:
    the digest of the row as someone else shows it, NULL for the original. Sources and, within
    them, ids are ordered, NULL first; repeated rows are leaves of their own. Returns ``doc_id``,
    ``leaf``, ``subroot`` (of its source), ``root`` (of all), ``proof_sha256`` (of the siblings on the
    way up), ``folded_root`` (what the presented leaf and these siblings lead to) and
    ``verified``. Other columns are ignored; an empty table gives no rows.
    """
    # Stored first: dealing rows out by range evaluates them twice, and their digests read whole texts.
    rows = store(leaves.select("doc_id", "source", "leaf", "presented", F.monotonically_increasing_id().alias("_made")), "merkle-digests")
    placed = number_rows(rows, ["source", "doc_id", "leaf", "_made"], "merkle-leaves")
    trees = placed.groupBy(F.col("source").alias("_source")).agg(F.min("number").alias("tree"), F.count("*").alias("size"))
    nodes = placed.join(trees, F.col("source").eqNullSafe(F.col("_source"))).select(
        "tree", "size", (F.col("number") - F.col("tree")).alias("position"), F.col("leaf").alias("digest"), "doc_id", "presented"
    )
    blocks = close_blocks(nodes, "doc_id", "presented")
    above = store(roots_above(blocks), "merkle-witnesses")
    subroots = number_rows(above.where("block = 0").select("tree", F.col("root").alias("digest")), ["tree"], "merkle-subroots")
    # The sources' trees are numbered from 0 up, so this one can't be taken for one of them.
    top = witnessed(subroots.select(F.lit(-1).cast("long").alias("tree"), F.lit(subroots.count()).cast("long").alias("size"), F.col("number").alias("position"), "digest"))
    tops = subroots.select("tree", F.col("number").alias("position")).join(top.select("position", F.col("root").alias("top"), F.col("path").alias("rest")), "position")
    full = above.join(tops, "tree").select("tree", "block", F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("path", "rest").alias("path"))
    found = blocks.drop("root").join(full, ["tree", "block"])
    each = F.explode(F.arrays_zip("nodes", proofs("levels", "nodes.digest", "nodes.presented", "path").alias("proof")))
    proven = found.select("subroot", "root", each.alias("leaf")).select(
        "leaf.nodes.doc_id", F.col("leaf.nodes.digest").alias("leaf"), "subroot", "root", "leaf.proof.proof_sha256", "leaf.proof.folded_root"
    )
    return proven.withColumn("verified", F.col("folded_root") == F.col("root"))
