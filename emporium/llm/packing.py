"""Pack documents into fixed-length token sequences by concatenating and cutting.

The corpus is treated as one stream of token ids. A first pass tokenizes every document and
numbers its tokens within its task; prefix sums over the tasks' totals then give each
document its place in the whole stream. Sequences are fixed windows of that stream. A
document that crosses a window's end becomes several pieces, one for each window, so only
the last sequence of the corpus has room left.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.tables import store, text_slices

MAX_CACHED_WORDS, BREAK = 700_000, "\x01"
MARKS = ".,!?;:"
LATIN_END = "\u0250"
"""Marks that may follow a word, and the end of the letters that Unicode normalization leaves alone."""


class WordTokenizer:
    """Token ids of texts, by way of their words.

    The tokenizer must lower-case, never join what white space parts, tokenize each run of
    letters by itself and mark its last token with a suffix. Words then keep their ids wherever
    they stand, so each distinct word is tokenized once. A Latin word with marks behind it is
    put together from both; its letters need the tokenizer's model, but not its text rules.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        (self.break_id,) = self.tokenizer.encode(BREAK, add_special_tokens=False).ids
        self.letters = Tokenizer(self.tokenizer.model)
        self.letters.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        suffix = self.tokenizer.model.end_of_word_suffix
        self.is_last = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.is_last[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        self.known: dict[str, bytes] = {"": b""}

    def encode(self, texts: list[str]) -> list[bytes]:
        """For each text, its ids as little-endian unsigned 32-bit integers."""
        words = [text.replace("\n", " ").split(" ") for text in texts]
        distinct = set().union(*words)
        if len(self.known) > MAX_CACHED_WORDS:
            self.known = {"": b""} | {word: self.known[word] for word in distinct.intersection(self.known)}
        self.learn(distinct.difference(self.known))
        return [b"".join(map(self.known.__getitem__, each)) for each in words]

    def learn(self, new: set[str]) -> None:
        """Tokenize words: Latin ones by their letters and marks, the others as they are."""
        parts, other = [], set()
        for word in new:
            letters = word.rstrip(MARKS)
            if letters.isalpha() and (letters.isascii() or max(letters) < LATIN_END) and (lower := letters.lower()).isalpha():
                parts.append((word, lower, word[len(letters) :]))
            else:
                other.add(word)
        self.learn_letters(list({lower for _, lower, _ in parts}.difference(self.known)))
        self.learn_others(other.union(marks for _, _, marks in parts).difference(self.known))
        for word, lower, marks in parts:
            self.known[word] = self.known[lower] + self.known[marks]

    def learn_letters(self, words: list[str]) -> None:
        """Tokenize lower-case words of letters, all in one call: their last tokens part them."""
        ids = np.array(self.letters.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, "<u4")
        cuts, data = (4 * np.flatnonzero(self.is_last[ids]) + 4).tolist(), ids.tobytes()
        self.known.update((word, data[a:b]) for word, a, b in zip(words, [0, *cuts], cuts, strict=False))

    def learn_others(self, words: set[str]) -> None:
        """Tokenize any words, all in one call: a word of a single token parts them."""
        plain = [word for word in words if BREAK not in word]
        text = f" {BREAK} ".join(["", *plain, ""])
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        cuts, data = np.flatnonzero(ids == self.break_id).tolist(), ids.tobytes()
        for word, a, b in zip(plain, cuts, cuts[1:], strict=False):
            self.known[word] = data[4 * a + 4 : 4 * b]
        for word in words.difference(plain):
            self.known[word] = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this Python process, which keeps its words between tasks."""
    return WordTokenizer(path)


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Each document's token ids with ``end_id`` appended, and its place within its task.

    Returns ``doc_id``, ``part`` (the task), ``part_start`` (tokens before it in the task),
    ``doc_tokens`` and ``tokens`` (little-endian unsigned 32-bit ids).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = word_tokenizer(tokenizer_file), np.array([end_id], "<u4").tobytes()
        part, at = TaskContext.get().partitionId(), 0
        for batch in text_slices(batches, max_bytes=2 << 20):
            coded = [x + end for x in tokenizer.encode([t or "" for t in batch.column("text").to_pylist()])]
            counts = np.array([len(x) // 4 for x in coded], "i8")
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.full(len(coded), part, "i8")), pa.array(at + np.cumsum(counts) - counts), pa.array(counts), pa.array(coded, pa.binary())],
                ["doc_id", "part", "part_start", "doc_tokens", "tokens"],
            )
            at += int(counts.sum())

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, part long, part_start long, doc_tokens long, tokens binary"
    )


def pack(docs: DataFrame, tokenizer_file: str, sequence_length: int = 4096, end_id: int = 2) -> DataFrame:
    """Pack all documents into sequences of ``sequence_length`` tokens.

    Returns a row for each piece: ``doc_id``, ``start`` (tokens of its document before it),
    ``length``, ``tokens`` (little-endian unsigned 32-bit ids), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (its place in the sequence). Each token lies in exactly
    one piece. A NULL text counts as empty; an empty text is its end token alone. Repeated
    rows are packed each. Other columns are ignored, and an empty table gives no rows.
    """
    coded = store(tokenize(docs, tokenizer_file, end_id), "tokens")
    totals = coded.groupBy("part").agg(F.max(F.col("part_start") + F.col("doc_tokens")).alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    # One row for each task that tokenized, so the broadcast side is bounded by the task count.
    placed = coded.join(F.broadcast(starts), "part").withColumn("first", F.col("base") + F.col("part_start"))

    def piece(sequence):
        begin = F.greatest(F.col("first"), sequence * sequence_length)
        end = F.least(F.col("first") + F.col("doc_tokens"), (sequence + 1) * sequence_length)
        start, length = begin - F.col("first"), end - begin
        return F.struct(
            start.alias("start"),
            length.alias("length"),
            F.substring("tokens", (start * 4 + 1).cast("int"), (length * 4).cast("int")).alias("tokens"),
            sequence.alias("sequence_id"),
            (begin - sequence * sequence_length).alias("offset"),
        )

    def window_of(position):
        return F.floor(position / sequence_length).cast("long")

    windows = F.sequence(window_of(F.col("first")), window_of(F.col("first") + F.col("doc_tokens") - 1))
    return (
        placed.select("doc_id", "doc_tokens", F.transform(windows, piece).alias("pieces"))
        .select("doc_id", "doc_tokens", F.explode("pieces").alias("piece"))
        .select("doc_id", "piece.start", "piece.length", "piece.tokens", "doc_tokens", "piece.sequence_id", "piece.offset")
    )
