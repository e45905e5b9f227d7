"""Stages of the corpus pipeline on repeated rows and rows without an id."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_rows(*docs: tuple[int | None, str]) -> list[tuple]:
    return [(i, text, "en", "web", len(text)) for i, text in docs]


def test_one_row_of_each_group_stays(spark):
    first, second, third = (" ".join(f"{w}{i}" for i in range(30)) for w in ("river", "stone", "cloud"))
    rows = made_rows((5, first), (5, first), (5, first), (3, first), (None, second), (None, third), (9, third))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert Counter(map(tuple, kept.collect())) == Counter(made_rows((3, first), (None, second), (9, third)))


def test_cutting_passages_keeps_rows_apart(spark):
    first, second, third = (" ".join(f"{w}{i}" for i in range(30)) for w in ("river", "stone", "cloud"))
    rows = made_rows((5, first), (5, first), (5, second), (None, third), (None, f"{first} end"))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert Counter(map(tuple, cut.collect())) == Counter(made_rows((5, first), (5, second), (None, third), (None, " end")))


OWN = ["number", "whole", "made", "_id", "_part", "_start", "_row", "_whole", "component_id", "kept"]


@pytest.mark.parametrize("stage", [corpus_pipeline.keep_one_of_near_duplicates, corpus_pipeline.cut_repeated_passages])
def test_own_columns_pass_through(spark, stage):
    text = " ".join(f"river{i}" for i in range(30))
    docs = spark.createDataFrame(made_rows((1, text), (2, "short and new")), SCHEMA).select("*", *[F.col("doc_id").cast("string").alias(c) for c in OWN])
    kept = stage(spark, docs, "")
    assert kept.columns == docs.columns and Counter(map(tuple, kept.collect())) == Counter(map(tuple, docs.collect()))
    assert stage(spark, docs.limit(0), "").count() == 0


@pytest.mark.parametrize("rows", [0, 10_000])
def test_whole_run(spark, data_root, tmp_path, rows):
    """Packed pieces follow each other without a gap, and hold each kept document once as a whole."""
    source = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{source}/documents.parquet").limit(rows)
    docs.select("*", *[F.lit(7).alias(c) for c in OWN]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{source}/labels.parquet").write.parquet(f"{tmp_path}/labels.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert bool(pieces) == bool(rows)
    held = Counter()
    for p in pieces:
        held[p["doc_id"]] += p["length"]
    assert all(held[p["doc_id"]] == p["doc_tokens"] for p in pieces)
    places = sorted((p["sequence_id"], p["offset"], p["length"]) for p in pieces)
    assert all(b[:2] in ((a[0], a[1] + a[2]), (a[0] + 1, 0)) for a, b in zip(places, places[1:], strict=False))
