"""Find near-duplicate documents by SimHash fingerprints and multi-index hashing.

Two fingerprints within ``d`` bits of each other (``d`` even) have a value between them that
is at most ``d/2`` bits from either. So each distinct fingerprint enters the index under every
value of its Hamming ball of radius ``d/2``, enumerated over its two 32-bit segments; rows that
meet under a key are linked once their complete distance is checked. A key can only hold
fingerprints of its own ball, 65 for two bits, so no group grows with the corpus, however
many copies a document has.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from emporium.llm.tables import store

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
HASH_SEED = 42


def shingle_hashes(text: str, shingle_words: int) -> np.ndarray:
    """XXH64 of each run of ``shingle_words`` words; of the whole sequence if it is shorter."""
    words = text.encode().translate(LOWER).split()
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    count = len(words) - shingle_words + 1
    if words and count < 1:
        runs, count = iter([b" ".join(words)]), 1
    return np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(HASH_SEED)), "<u8", max(count, 0))


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """64-bit fingerprint of ``text``: a bit is set if more than half of the shingles' hashes set it.

    Only A-Z are lower-cased, and words are parted by ASCII white space. A text without words,
    or NULL, has fingerprint 0.
    """

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        out = np.zeros(len(texts), "<u8")
        for i, text in enumerate(texts):
            hashes = shingle_hashes(text.as_py() or "", shingle_words)
            if len(hashes):
                bits = np.zeros(64, "i8")
                for part in np.array_split(hashes, len(hashes) // 100_000 + 1):
                    bits += np.unpackbits(part.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype="i8")
                out[i] = np.packbits(2 * bits > len(hashes), bitorder="little").view("<u8")[0]
        return pa.array(out.view("<i8"))

    return fingerprints(text)


def ball_masks(radius: int) -> list[int]:
    """Signed 64-bit masks that flip up to ``radius`` bits, spread in any way over the two segments."""
    segments = [[sum(1 << b for b in bits) << shift for n in range(radius + 1) for bits in combinations(range(32), n)] for shift in (0, 32)]
    masks = [low | high for low in segments[0] for high in segments[1] if (low | high).bit_count() <= radius]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_pairs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Links (``a`` > ``b``) that connect all distinct ``fingerprint`` values within ``max_distance`` bits."""
    if max_distance % 2:
        raise ValueError("max_distance must be even")
    masks = F.array(*map(F.lit, ball_masks(max_distance // 2)))
    table = fingerprints.select("fingerprint", F.explode(F.transform(masks, lambda m: F.col("fingerprint").bitwiseXOR(m))).alias("key"))
    matches = table.withColumn("least", F.min("fingerprint").over(Window.partitionBy("key")))
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("least")))
    return (
        matches.where((F.col("fingerprint") > F.col("least")) & (distance <= max_distance))
        .select(F.col("fingerprint").alias("a"), F.col("least").alias("b"))
        .distinct()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every linked node but the roots, a root being its component's least node.

    ``links`` has a row (``a``, ``b``) with ``a`` > ``b`` for each link. Each round hangs a
    node's larger neighbours, then its smaller ones, below its least neighbour, until
    nothing changes; rounds grow with the logarithm of the longest chain.
    """
    links, before = store(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        larger = store(larger, "links")
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = store(smaller.union(least.select("a", F.col("least").alias("b"))).distinct(), "links")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_distance`` bits.

    Returns ``doc_id``, ``fingerprint`` (signed 64-bit) and ``component_id``, the least
    ``doc_id`` that can be reached. Documents without words, NULL texts included, share
    fingerprint 0. Repeated rows come out as often as they come in; other columns are ignored.
    """
    prints = store(docs.select(F.col("doc_id").cast("long"), simhash("text", shingle_words).alias("fingerprint")), "fingerprints")
    distinct = store(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-groups")
    roots = connected_components(near_pairs(distinct, max_distance)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = store(rooted.join(least, "root").select("fingerprint", "component_id"), "components")
    return prints.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")
