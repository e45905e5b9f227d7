"""Encode texts as SentencePiece ids and decode them again, without loss.

All pieces of the model form one Aho-Corasick automaton. A single pass over a word visits,
at each position, every piece that ends there by following output links, and keeps the
best-scoring way to reach the position (Viterbi). Pieces hold the word mark only in front,
so words are independent and each distinct word is encoded once per worker.
"""

from __future__ import annotations

import math
import re
from array import array
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MARK = "▁"
MAX_CACHED_WORDS = 600_000


class PieceCoder:
    """Best segmentation into the pieces of a SentencePiece model.

    Characters without a piece become UTF-8 byte pieces. Scores below -1000 are merge ranks
    of a BPE model, not log probabilities; a rank r then counts as -log(1 + r), after Zipf's law.
    """

    def __init__(self, model_file: str) -> None:
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        spelled, plain = [], []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                spelled.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                spelled.append(b"")
            else:
                spelled.append(piece.replace(MARK, " ").encode())
                plain.append((piece, i, model.get_score(i)))
        self.spelled = pa.array(spelled, pa.large_binary())
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        ranks = min(score for _, _, score in plain) < -1000
        self.pieces = ahocorasick.Automaton()
        for piece, i, score in plain:
            self.pieces.add_word(piece, (len(piece), -math.log1p(-score) if ranks else score, i))
        self.pieces.make_automaton()
        self.letters = {piece for piece, _, _ in plain if len(piece) == 1} - {MARK, " "}
        self.known: dict[str, bytes] = {}

    def best(self, run: str) -> array:
        """Ids of the best segmentation of ``run``, whose characters all are pieces."""
        at = len(run)
        score, last = [0.0] + [-math.inf] * at, [None] * (at + 1)
        for end, piece in self.pieces.iter(run):
            end += 1
            total = score[end - piece[0]] + piece[1]
            if total > score[end]:
                score[end], last[end] = total, piece
        ids = array("i")
        while at:
            length, _, i = last[at]
            ids.append(i)
            at -= length
        ids.reverse()
        return ids

    def word(self, word: str) -> bytes:
        """Ids of a word and the space before it; further spaces may lead the word."""
        if self.letters.issuperset(word):
            return self.best(MARK + word).tobytes()
        body = word.lstrip(" ")
        marked = [(MARK, True)] * (len(word) - len(body) + 1)
        ids: list[int] = []
        for known, run in groupby(marked + [(c, c in self.letters) for c in body], key=lambda x: x[1]):
            text = "".join(c for c, _ in run)
            ids += self.best(text) if known else [self.byte_ids[b] for b in text.encode()]
        return np.array(ids, "<i4").tobytes()

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        words = text.split(" ") if "  " not in text else [w[1:] for w in re.findall(" +[^ ]*", f" {text}")]
        if len(self.known) > MAX_CACHED_WORDS:
            self.known.clear()
        for word in set(words).difference(self.known):
            self.known[word] = self.word(word)
        return b"".join(map(self.known.__getitem__, words))

    def decode(self, coded: pa.ListArray) -> list[str | None]:
        """The text of each list of ids. The pieces of all texts are put in a row, and cut where a text ends."""
        pieces = self.spelled.take(coded.flatten())
        _, ends, data = pieces.buffers()
        ends = np.frombuffer(ends, "i8", len(pieces) + 1)[np.cumsum([0, *coded.value_lengths().fill_null(0).to_pylist()])].tolist()
        whole = memoryview(data or b"")
        texts = [str(whole[a:b], "utf-8", "replace")[1:] for a, b in zip(ends, ends[1:], strict=False)]
        return [text if known else None for text, known in zip(texts, coded.is_valid().to_pylist(), strict=True)]


@lru_cache(maxsize=2)
def piece_coder(model_file: str) -> PieceCoder:
    """The coder of this Python process, which keeps its words between tasks."""
    return PieceCoder(model_file)


def encode_pieces(text: Column | str, model_file: str) -> Column:
    """``text`` as an array of piece ids. NULL stays NULL; an empty text has no ids."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        coder = piece_coder(model_file)
        coded = [None if t is None else coder.encode(t) for t in texts.to_pylist()]
        ends = np.cumsum([0, *(len(x or b"") // 4 for x in coded)])
        flat = pa.array(np.frombuffer(b"".join(x or b"" for x in coded), "<i4"))
        missing = pa.array([x is None for x in coded], pa.bool_())
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat, mask=missing)

    return encode(text)


def decode_pieces(ids: Column | str, model_file: str) -> Column:
    """The text that ``ids`` stand for. NULL stays NULL; no ids give an empty text."""

    @F.arrow_udf("string")
    def decode(coded: pa.Array) -> pa.Array:
        coder = piece_coder(model_file)
        return pa.array(coder.decode(coded), pa.string())

    return decode(ids)
