"""The operators applied to whole tables: each job takes ``(spark, data_dir)``.

Jobs keep ids and digests rather than texts, so that results can be stored and compared cheaply.
Tokenizer files are read from the folder in the environment variable ``TOKENIZER_DIR``, which
every executor needs to reach.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm import (
    class_language_model,
    embedding_whitening,
    html_extraction,
    packing,
    piece_coding,
    quality_rules,
    sharding,
    simhash,
    source_mixing,
    suffix_dedup,
    url_filters,
)
from emporium.llm.tables import read_documents

URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, with a checksum for each piece."""
    pieces = packing.pack(read_documents(spark, root), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics and verdict of the learned quality rules for every document."""
    labels = spark.read.parquet(f"{root.rstrip('/')}/labels.parquet")
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality_rules.judge(read_documents(spark, root, "doc_id", "text"), labels).select("doc_id", *counts, "base_failed", "kept")


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, listed rule and verdict for the URL of every page."""
    return url_filters.filter_urls(spark.read.parquet(f"{root.rstrip('/')}/pages.parquet"), URL_RULES)


def piece_encoded(spark: SparkSession, root: str) -> DataFrame:
    """Every document as SentencePiece ids, and whether they decode to the same text."""
    model = tokenizer_file("piece_bpe_32k.model")
    coded = read_documents(spark, root, "doc_id", "text").withColumn("piece_ids", piece_coding.encode_pieces("text", model))
    same = piece_coding.decode_pieces("piece_ids", model).eqNullSafe(F.col("text"))
    return coded.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", same.alias("decodes_to_text"))


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every page."""
    return html_extraction.extract_text(spark.read.parquet(f"{root.rstrip('/')}/pages.parquet"))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document, for 24 shards of equal row counts."""
    placed = sharding.assign_shards(read_documents(spark, root, "doc_id", "text"), 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document: 3-word shingles, 2 bits."""
    groups = simhash.near_duplicates(read_documents(spark, root, "doc_id", "text"), shingle_words=3, max_distance=2)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document once 50-byte strings of earlier documents are removed."""
    kept = suffix_dedup.remove_repeats(read_documents(spark, root, "doc_id", "text"), 50)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document under the class bigram model and the word frequencies."""
    return class_language_model.score_texts(read_documents(spark, root, "doc_id", "text"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every vector on the four axes of greatest variance; deviations too large for a bigint are NULL."""
    found = embedding_whitening.whiten(spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet"), components=4)
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the words that the mix takes of it, in the order in which training first reads them."""
    readings = source_mixing.in_training_order(source_mixing.plan_mix(read_documents(spark, root, "doc_id", "source", "text")))
    first = readings.where("reading = 0 or reading is null")
    return first.select("doc_id", "size", "source_size", "target", "taken", "position")
