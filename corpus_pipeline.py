"""Turn a corpus of documents into packed training sequences.

Four stages follow each other: learned quality rules drop bad documents, SimHash keeps one
document of each group of near duplicates, passages that earlier documents have too are cut
out, and the remaining texts are packed into token sequences. Each stage is written as
Parquet and read again as the next one's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm import packing, quality_rules, simhash, suffix_dedup
from emporium.llm.jobs import tokenizer_file
from emporium.llm.tables import number_rows, read_documents, store


def numbered(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``whole``, with a stored ``number`` that follows ``doc_id``; rows without one come last.

    Repeated rows share their ``doc_id``, and some have none, so only the number tells rows apart. The
    document's own columns stay inside ``whole``, where none can be taken for another.
    """
    rows = docs.select(F.struct("*").alias("whole"), F.monotonically_increasing_id().alias("made"))
    return number_rows(rows, [F.col("whole.doc_id").asc_nulls_last(), F.col("made")], "numbered").select("number", "whole")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the rules learned from ``labels`` keep."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")
    return quality_rules.keep_good(docs, labels)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each near-duplicate group: the first by ``doc_id``."""
    rows = numbered(docs)
    groups = simhash.near_duplicates(rows.select(F.col("number").alias("doc_id"), "whole.text"), shingle_words=3, max_distance=2)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("number"))
    return rows.join(first, "number", "left_semi").select("whole.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the 50-byte strings that an earlier one has; those left empty go.

    Rows are told apart by their number, so a repeated row loses its text to the first.
    A character that a cut splits goes with the removed passage.
    """
    rows = numbered(docs)
    cut = suffix_dedup.remove_repeats(rows.select(F.col("number").alias("doc_id"), "whole.text"), 50)
    kept = cut.select(F.col("doc_id").alias("number"), F.try_validate_utf8(F.col("kept").cast("string")).alias("whole"), F.col("kept").cast("string").alias("loose"))
    text = F.coalesce("whole", F.replace(F.make_valid_utf8("loose"), F.lit("�"), F.lit("")))
    cleaned = kept.select("number", text.alias("text")).where(F.col("text").rlike("\\S"))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cleaned.join(rows, "number").select(*[changed.get(c, F.col("whole")[c]).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of token sequences with their ids."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("suffix-array dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the table ``documents``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
