"""Packing and piece coding: exact ids, gapless sequences, lossless round trips."""

from __future__ import annotations

import os
from zlib import crc32

import pytest

from emporium.llm.packing import WordTokenizer, pack
from emporium.llm.piece_coding import PieceCoder, decode_pieces, encode_pieces

# Made-up texts: accents, runs of spaces, control characters, marks, letters that change with case or normalization, and a long word.
TEXTS = ["Don't stop, it's 42 o'clock.\n\nÉtude  naïve ΣΑΣ", "", None, " a \x01b\x01 \t ▁x▁  ", "x" * 5_000, "中文 🙂 e\u0301", "same", "same", "ǅ., İ. É. J\u030c. \ufb1d. ... *., x'S. 2². ŉ., ß, a\x01, Q;\u0301 \u212a."]


@pytest.fixture(scope="module")
def folder() -> str:
    return os.environ["TOKENIZER_DIR"]


def test_words_have_the_ids_of_the_whole_text(folder):
    from tokenizers import Tokenizer

    path = f"{folder}/word_bpe_49k.json"
    plain = Tokenizer.from_file(path)
    texts = [t or "" for t in TEXTS]
    for text, coded in zip(texts, WordTokenizer(path).encode(texts), strict=True):
        ids = [int.from_bytes(coded[i : i + 4], "little") for i in range(0, len(coded), 4)]
        assert ids == plain.encode(text, add_special_tokens=False).ids


def test_pieces_cover_every_token_once(spark, folder):
    path = f"{folder}/word_bpe_49k.json"
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    pieces = pack(docs, path, sequence_length=16).collect()
    whole = {i: b"".join(p["tokens"] for p in sorted(pieces, key=lambda p: p["start"]) if p["doc_id"] == i) for i in range(len(TEXTS))}
    for i, coded in enumerate(WordTokenizer(path).encode([t or "" for t in TEXTS])):
        assert crc32(whole[i]) == crc32(coded + (2).to_bytes(4, "little"))
    placed = sorted((p["sequence_id"] * 16 + p["offset"], p["length"]) for p in pieces)
    assert all(a + n == b for (a, n), (b, _) in zip(placed, placed[1:], strict=False))
    assert all(p["offset"] + p["length"] <= 16 for p in pieces)


def test_pack_empty_table(spark, folder):
    assert pack(spark.createDataFrame([], "doc_id long, text string, part long"), f"{folder}/word_bpe_49k.json").count() == 0


def test_pieces_decode_to_the_text(spark, folder):
    model = f"{folder}/piece_bpe_32k.model"
    docs = spark.createDataFrame([(t,) for t in TEXTS], "text string").withColumn("ids", encode_pieces("text", model))
    assert [r["text"] for r in docs.select(decode_pieces("ids", model).alias("text")).collect()] == TEXTS


def test_best_pieces_by_brute_force(folder):
    coder = PieceCoder(f"{folder}/piece_bpe_32k.model")

    def best(text: str) -> float:
        found = [0.0]
        for end in range(1, len(text) + 1):
            found.append(max(found[start] + coder.pieces.get(text[start:end])[1] for start in range(end) if coder.pieces.exists(text[start:end])))
        return found[-1]

    score = {i: value for _, value, i in coder.pieces.values()}
    for word in ("▁international", "▁unbelievably", "xyzzy", "▁"):
        assert sum(score[i] for i in coder.best(word)) == pytest.approx(best(word))
