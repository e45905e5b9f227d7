"""Score texts by a class-based bigram language model, trained on part of the same corpus.

Brown clustering by exchange: words move between classes as long as that raises the likelihood of
the corpus's word pairs. The most frequent words go first and found the classes. Then sweeps over
the whole corpus move every word to the class that fits its neighbours best, and count the class
pairs anew, until the likelihood no longer rises. The number of classes grows with the vocabulary.
The model is

    P(word | previous) = P(class of word | class of previous) * P(word | class of word),

smoothed by the classes' own frequencies. What words seen once make up after each class is left
to words never seen.

Texts are split into words once. Blocks of documents keep them as numbers, and exchange what they
know of a word with the task that sums it up. Words are dealt to these tasks by ranges of their
hashes, and blocks list their words in the same order, so answers fit together without keys.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.blocks import gather_blocks, join_blocks, store_blocks
from emporium.llm.suffix_dedup import rows_of
from emporium.llm.tables import store

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
END, OTHER, FIRST = 0, 1, 2
"""Class of a text's end, of words not yet clustered, and the first of the word classes."""
BUCKET_BYTES = 1 << 20
"""Words that one task sums up, counted once for each block that has them."""


def is_held_out(doc_id: int, folds: int, fold: int) -> bool:
    return crc32(str(doc_id).encode()) % folds == fold


def index_words(blocks: DataFrame) -> DataFrame:
    """For each block its distinct ``words`` in order of their ``hashes``, and each token's place among them.

    The place after the last word stands for the end of a text, which follows each document;
    ``stops`` are the tokens' ends by document.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            ends = np.frombuffer(row["ends"], "i8").tolist()
            data = row["data"].translate(LOWER)
            docs = [data[a:b].split() for a, b in zip([0, *ends], ends, strict=False)]
            flat = list(chain.from_iterable(docs))
            place: dict[bytes, int] = defaultdict(count().__next__)
            found = np.fromiter(map(place.__getitem__, flat), "i4", len(flat))
            hashes = np.fromiter(map(crc32, place), "u4", len(place))
            order = np.argsort(hashes, kind="stable")
            rank = np.empty(len(order), "i4")
            rank[order] = np.arange(len(order))
            words = list(place)
            stops = np.cumsum([len(d) + 1 for d in docs])
            tokens = np.full(stops[-1], len(words), "i4")
            inner = np.ones(len(tokens), bool)
            inner[stops - 1] = False
            tokens[inner] = rank[found]
            yield pa.RecordBatch.from_pydict({"block": pa.array([row["block"]], pa.int64()), "ids": [row["ids"]], "stops": [stops.tobytes()], "tokens": [tokens.tobytes()], "hashes": [hashes[order].tobytes()], "words": [b" ".join([words[i] for i in order.tolist()])]})

    return blocks.mapInArrow(run, "block long, ids binary, stops binary, tokens binary, hashes binary, words binary")


class Tokens:
    """The tokens of a block, and which of them the model learns from."""

    def __init__(self, row: dict, folds: int, fold: int) -> None:
        self.ids, self.stops, self.tokens = np.frombuffer(row["ids"], "i8"), np.frombuffer(row["stops"], "i8"), np.frombuffer(row["tokens"], "i4")
        self.starts = np.append(0, self.stops[:-1])
        self.held_out = np.array([is_held_out(i, folds, fold) for i in self.ids.tolist()])
        self.training = np.repeat(~self.held_out, self.stops - self.starts)

    def previous(self, values: np.ndarray) -> np.ndarray:
        """For each token's value, the one before it; that of an end at the start of a text."""
        out = np.append(END, values[:-1])
        out[self.starts] = END
        return out


def by_bucket(hashes: np.ndarray, buckets: int) -> Iterator[tuple[int, slice]]:
    """Ranges of a block's words that one task sums up."""
    values, at = np.unique(hashes.astype("u8") * np.uint64(buckets) >> np.uint64(32), return_index=True)
    for value, a, b in zip(values.tolist(), at.tolist(), [*at[1:].tolist(), len(hashes)], strict=True):
        yield value, slice(a, b)


def joined(answers: list[dict] | None, column: str, kind: str) -> np.ndarray:
    """What all buckets answered, in the order of the block's words."""
    return np.frombuffer(b"".join(a[column] for a in sorted(answers or (), key=lambda a: a["bucket"])), kind)


def exchange(pairs: np.ndarray, classes: int, sweeps: int = 12) -> np.ndarray:
    """Classes of words, given counts of (word, next word); the first two words keep classes 0 and 1.

    Each sweep takes every word out of its class and puts it where the sum of n log n over class
    pairs, less that over classes, is greatest. It ends when no word moves.
    """
    size, total = len(pairs), classes + FIRST
    own = np.array([END, OTHER, *(FIRST + i % classes for i in range(size - 2))])
    member = np.eye(total)[own]
    table = member.T @ pairs @ member

    def n_log_n(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    spots = np.arange(total)
    for _ in range(sweeps):
        moved = False
        for word in range(FIRST, size):
            after, before, same = pairs[word] @ member, pairs[:, word] @ member, pairs[word, word]
            now = own[word]
            after[now] -= same
            before[now] -= same
            table[now] -= after
            table[:, now] -= before
            table[now, now] -= same
            tried = np.repeat(table[None], total, axis=0)
            tried[spots, spots] += after
            tried[spots, :, spots] += before
            tried[spots, spots, spots] += same
            value = n_log_n(tried).sum(axis=(1, 2)) - n_log_n(tried.sum(axis=1)).sum(axis=1) - n_log_n(tried.sum(axis=2)).sum(axis=1)
            best = FIRST + int(np.argmax(value[FIRST:]))
            if value[best] <= value[now] + 1e-6:
                best = now
            moved |= best != now
            own[word], member[word] = best, np.eye(total)[best]
            table = tried[best]
        if not moved:
            break
    return own


def count_words(blocks: DataFrame, buckets: int, folds: int, fold: int, top: int) -> DataFrame:
    """For each block and bucket, the words' ``numbers`` within the bucket and ``totals`` in training.

    Rows with a NULL ``block`` hold how many words a bucket has in training, and its ``top`` ones.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            own, words = Tokens(row, folds, fold), row["words"].split()
            counts = np.bincount(own.tokens[own.training], minlength=len(words) + 1)
            asked = [(b, b" ".join(words[some]), counts[some].tobytes()) for b, some in by_bucket(np.frombuffer(row["hashes"], "u4"), buckets)]
            if asked:
                columns = [[row["block"]] * len(asked), *zip(*asked, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 2 + [pa.binary()] * 2, strict=True)], ["block", "bucket", "words", "counts"])

    def answer(table: pa.Table) -> pa.Table:
        asked = [w.split() for w in table.column("words").to_pylist()]
        words = sorted(set(chain.from_iterable(asked)))
        place = dict(zip(words, range(len(words)), strict=True))
        numbers = [np.fromiter(map(place.__getitem__, own), "i4", len(own)) for own in asked]
        totals = np.zeros(len(words), "i8")
        for own, counts in zip(numbers, table.column("counts").to_pylist(), strict=True):
            totals[own] += np.frombuffer(counts, "i8")
        best = [{"number": i, "total": int(totals[i])} for i in np.argsort(-totals, kind="stable")[:top].tolist() if totals[i]]
        return pa.table(
            {
                "block": pa.array([*table.column("block").to_pylist(), None], pa.int64()),
                "bucket": pa.array([table.column("bucket")[0].as_py()] * (len(asked) + 1), pa.int64()),
                "numbers": pa.array([*(n.tobytes() for n in numbers), None], pa.binary()),
                "totals": pa.array([*(totals[n].tobytes() for n in numbers), None], pa.binary()),
                "types": pa.array([None] * len(asked) + [int((totals > 0).sum())], pa.int64()),
                "top": pa.array([None] * len(asked) + [best], pa.list_(pa.struct({"number": pa.int64(), "total": pa.int64()}))),
            }
        )

    asked = blocks.mapInArrow(ask, "block long, bucket long, words binary, counts binary")
    return asked.groupBy("bucket").applyInArrow(answer, "block long, bucket long, numbers binary, totals binary, types long, top array<struct<number: long, total: long>>")


def number_words(blocks: DataFrame, answers: DataFrame) -> DataFrame:
    """Blocks with their words' numbers and totals in place of the words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            found = {"numbers": joined(row["answers"], "numbers", "i4").tobytes(), "totals": joined(row["answers"], "totals", "i8").tobytes()}
            kept = {c: [row[c]] for c in ("ids", "stops", "tokens", "hashes")}
            yield pa.RecordBatch.from_pydict({"block": pa.array([row["block"]], pa.int64()), **kept, **{c: [x] for c, x in found.items()}})

    replies = answers.where("block is not null").groupBy("block").agg(F.collect_list(F.struct("bucket", "numbers", "totals")).alias("answers"))
    return join_blocks(blocks, replies).mapInArrow(run, "block long, ids binary, stops binary, tokens binary, hashes binary, numbers binary, totals binary")


class Classes:
    """Classes of all words: those of ``frequent`` words by key, or ``answers`` stored for each block and bucket."""

    def __init__(self, buckets: int, frequent: list[tuple[int, int]], own: np.ndarray, answers: DataFrame | None = None) -> None:
        keys = np.array([b << 32 | n for b, n in frequent], "i8")
        order = np.argsort(keys)
        self.buckets, self.keys, self.own, self.answers = buckets, keys[order], own[FIRST:][order], answers

    def beside(self, blocks: DataFrame) -> DataFrame:
        """``blocks`` with the answers for their words."""
        if self.answers is None:
            return blocks
        return join_blocks(blocks, self.answers.groupBy("block").agg(F.collect_list(F.struct("bucket", "kinds")).alias("answers")))

    def reader(self):
        """A function that gives the classes of a block's words, and then that of an end."""
        buckets, keys, own, stored = self.buckets, self.keys, self.own, self.answers is not None

        def kinds(row: dict) -> np.ndarray:
            if stored:
                return np.append(joined(row["answers"], "kinds", "u2").astype("i8"), END)
            key = (np.frombuffer(row["hashes"], "u4").astype("u8") * np.uint64(buckets) >> np.uint64(32)).astype("i8") << 32 | np.frombuffer(row["numbers"], "i4")
            out = np.full(len(key) + 1, OTHER)
            if len(keys):
                at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
                out[:-1] = np.where(keys[at] == key, own[at], OTHER)
            out[-1] = END
            return out

        return kinds


def count_pairs(blocks: DataFrame, classes: Classes, size: int, folds: int, fold: int) -> np.ndarray:
    """How often each class follows each in training: in all, and by words seen only once."""
    kinds = classes.reader()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 * size * size, "i8")
        for row in rows_of(batches):
            own = Tokens(row, folds, fold)
            now, once = kinds(row)[own.tokens], np.append(np.frombuffer(row["totals"], "i8") == 1, False)[own.tokens]
            steps = own.previous(now) * size + now
            total[: size * size] += np.bincount(steps[own.training], minlength=size * size)
            total[size * size :] += np.bincount(steps[own.training & once], minlength=size * size)
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"place": place, "n": total[place]})

    out = np.zeros(2 * size * size)
    for r in classes.beside(blocks).mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect():
        out[r["place"]] = r["n"]
    return out.reshape(2, size, size)


def likelihood(pairs: np.ndarray) -> float:
    """What the classes add to the log likelihood of the corpus, given counts of class pairs."""
    return sum(sign * float((x * np.log(np.maximum(x, 1))).sum()) for sign, x in ((1, pairs), (-1, pairs.sum(axis=0)), (-1, pairs.sum(axis=1))))


def move_words(blocks: DataFrame, classes: Classes, pairs: np.ndarray, folds: int, fold: int) -> DataFrame:
    """One exchange step for every word: for each block and bucket, the classes that raise the likelihood most.

    Neighbours' classes are counted within a block before they are sent, so a frequent word takes
    no more room than it has different neighbours' classes.
    """
    size, buckets, kinds = len(pairs), classes.buckets, classes.reader()
    smooth = pairs + 0.5
    own_share = 0.5 * np.log(smooth.sum(axis=0) * smooth.sum(axis=1))
    gain = np.concatenate([np.log(smooth) - own_share, np.log(smooth).T - own_share])[:, FIRST:]

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            own, numbers = Tokens(row, folds, fold), np.frombuffer(row["numbers"], "i4")
            now, used = kinds(row)[own.tokens], own.training & (own.tokens < len(numbers))
            near = np.zeros((len(numbers), 2 * size), "i4")
            for side, x in enumerate((own.previous(now), np.append(now[1:], END))):
                near[:, side * size : (side + 1) * size] = np.bincount(own.tokens[used] * size + x[used], minlength=len(numbers) * size).reshape(-1, size)
            word, code = np.nonzero(near)
            times, ends = near[word, code], np.searchsorted(word, np.arange(len(numbers) + 1))
            asked = []
            for bucket, some in by_bucket(np.frombuffer(row["hashes"], "u4"), buckets):
                part = slice(ends[some.start], ends[some.stop])
                asked.append((bucket, numbers[some].tobytes(), numbers[word[part]].tobytes(), code[part].astype("u2").tobytes(), times[part].tobytes()))
            if asked:
                columns = [[row["block"]] * len(asked), *zip(*asked, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 2 + [pa.binary()] * 4, strict=True)], ["block", "bucket", "numbers", "word", "code", "n"])

    def answer(table: pa.Table) -> pa.Table:
        asked = [np.frombuffer(x, "i4") for x in table.column("numbers").to_pylist()]
        word, code, n = (np.frombuffer(b"".join(table.column(c).to_pylist()), t) for c, t in (("word", "i4"), ("code", "u2"), ("n", "i4")))
        words = max(int(x.max()) for x in asked) + 1
        near = np.bincount(word.astype("i8") * 2 * size + code, n, words * 2 * size).reshape(words, 2 * size)
        best = (FIRST + np.argmax(near @ gain, axis=1)).astype("u2")
        return pa.table({"block": table.column("block"), "bucket": table.column("bucket"), "kinds": pa.array([best[x].tobytes() for x in asked], pa.binary())})

    asked = classes.beside(blocks).mapInArrow(ask, "block long, bucket long, numbers binary, word binary, code binary, n binary")
    return asked.groupBy("bucket").applyInArrow(answer, "block long, bucket long, kinds binary")


def step_chances(pairs: np.ndarray, once: np.ndarray, prior: float) -> np.ndarray:
    """Log10 probability of each class after each; the last class is that of words never seen."""
    steps = np.pad(pairs, (0, 1))
    once = np.append(once.sum(axis=1), 0)
    share, before, total = steps.sum(axis=0) / max(1.0, steps.sum()), steps.sum(axis=1), max(1.0, steps.sum())
    new = (once + prior * once.sum() / total + 0.5) / (before + prior + 1)
    chance = (steps + prior * share) / (before[:, None] + prior) * (1 - new[:, None])
    chance[:, -1] = new
    return np.log10(np.maximum(chance, 1e-300))


def score_texts(docs: DataFrame, folds: int = 5, fold: int = 1, classes: int | None = None, seeds: int = 400, sweeps: int = 3, prior: float = 20.0) -> DataFrame:
    """Log10 probability of every text under a class bigram model, and under word frequencies.

    The model learns from all documents but those with crc32(``doc_id`` as text) mod ``folds`` equal
    to ``fold``. Only A-Z are lower-cased; tokens are words, parted by ASCII white space, and one end
    for each text. The ``seeds`` most frequent words found the ``classes`` (by default the fifth root
    of the number of different words, and two); up to ``sweeps`` exchange steps then move all words.
    ``prior`` weighs the classes' own frequencies against those after the previous class.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (word frequencies with half a count added) and ``score``.
    An empty or NULL text is its end alone. Repeated rows are scored each and counted each in
    training. Other columns are ignored. An empty table gives no rows.
    """
    blocks = store_blocks(index_words(gather_blocks(docs)))
    buckets = int((blocks.agg(F.sum(F.octet_length("words"))).first()[0] or 0) // BUCKET_BYTES) + 1
    answers = store(count_words(blocks, buckets, folds, fold, seeds), "word-counts")
    blocks = store_blocks(number_words(blocks, answers))
    n_types = answers.agg(F.sum("types")).first()[0] or 0
    classes = classes or int(n_types**0.2) + 2
    top = answers.where("block is null").select("bucket", F.inline("top")).orderBy(F.desc("total"), "bucket", "number").limit(seeds)
    frequent = [(r["bucket"], r["number"]) for r in top.collect()]

    alone = Classes(buckets, frequent, np.arange(len(frequent) + FIRST))
    pairs = count_pairs(blocks, alone, len(frequent) + FIRST, folds, fold)
    own = exchange(pairs[0], classes)
    size = classes + FIRST
    member = np.eye(size)[own]
    kept, counts = Classes(buckets, frequent, own), member.T @ pairs @ member
    for _ in range(sweeps):
        moved = Classes(buckets, frequent, own, store(move_words(blocks, kept, counts[0], folds, fold), "word-classes"))
        recounted = count_pairs(blocks, moved, size, folds, fold)
        # The first sweep gives all words a class; later ones have to gain.
        if kept.answers is not None and likelihood(recounted[0]) <= likelihood(counts[0]):
            break
        kept, counts = moved, recounted

    tokens, n_ends, n_tokens = counts[0].sum(axis=0), counts[0][:, END].sum(), int(counts[0].sum())
    base = np.log10(n_tokens + 0.5 * (n_types + (n_ends > 0) + 1))
    chance, kinds = step_chances(*counts, prior), kept.reader()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            own, kind, total = Tokens(row, folds, fold), kinds(row), np.append(np.frombuffer(row["totals"], "i8"), n_ends)
            within = np.where(total > 0, np.log10(np.maximum(total, 1) / np.maximum(tokens[kind], 1)), 0.0)
            now = np.where(total > 0, kind, size)[own.tokens]
            values = ((total > 0).astype("i8")[own.tokens], (np.log10(total + 0.5) - base)[own.tokens], within[own.tokens] + chance[own.previous(now), now])
            sums = [np.add.reduceat(x, own.starts) for x in values]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (own.ids, own.held_out, own.stops - own.starts, *sums)], ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    scored = kept.beside(blocks).mapInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(n_tokens).cast("long").alias("train_tokens"), "base_score", "score")
