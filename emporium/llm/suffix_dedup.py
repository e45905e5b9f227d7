"""Remove passages that an earlier document has too, by sorting suffixes.

Every 50-byte string is filed under its minimizer: the least hash of the shorter strings in it.
Equal strings have equal minimizers, so neighbouring strings that share one travel together as
one stretch of text. A first exchange of hashes finds the minimizers that occur more than once;
only their stretches are sent on, each block of documents sending equal stretches once. Where
stretches with the same minimizers meet, a suffix array brings equal strings side by side. Many
different stretches may share one minimizer, as those around a common phrase do. They are taken
apart into their strings, which are dealt out by their own hashes:

1. Suffixes smaller than their successors are sorted directly.
2. The rest are induced: buckets of first bytes are scanned in order, and each suffix puts the
   one before it, if that is larger, next in its own bucket.
3. Neighbours with a common prefix of 50 bytes are equal; each learns the least document
   that has it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.blocks import join_blocks, text_blocks
from emporium.llm.tables import store

GRAM = 24
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F, 0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53)
"""Bytes hashed for a minimizer, and odd numbers that spread the hashes."""
BUCKET_BYTES, CROWDED_BYTES = 2 << 20, 12 << 20
"""Text that a bucket is meant for, and the size of its distinct stretches from which it is split."""
BATCH_BYTES = 4 << 20
"""Text after which a block's rows are passed on."""


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``GRAM`` bytes from each place; the last places have none."""
    parts, width = [data.astype("u8") + np.uint64(1)], 1
    for multiplier in MULTIPLIERS[:4]:
        last = parts[-1]
        parts.append(last[:-width] * np.uint64(multiplier) + last[width:])
        parts[-1] ^= parts[-1] >> np.uint64(29)
        width *= 2
    eight, sixteen = parts[3], parts[4]
    out = sixteen[: len(data) - GRAM + 1] * np.uint64(MULTIPLIERS[4]) + eight[16 : 16 + len(data) - GRAM + 1]
    return (out ^ (out >> np.uint64(32))) * np.uint64(MULTIPLIERS[0])


def hashes_at(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The hashes of the ``GRAM`` bytes from some places."""
    return gram_hashes(sliding_window_view(data, GRAM)[starts].reshape(-1))[::GRAM] if len(starts) else np.zeros(0, "u8")


def stretches(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring ``length``-byte strings with one minimizer: first start, count, minimizer."""
    if len(data) < length:
        return np.zeros(0, "i8"), np.zeros(0, "i8"), np.zeros(0, "u8")
    least, width, span = gram_hashes(data), 1, length - GRAM + 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if span > width:
        least = np.minimum(least[: width - span], least[span - width :])
    inside = np.zeros(len(least) + 1, "i1")
    starts = np.append(0, ends[:-1])
    long = ends - starts >= length
    np.add.at(inside, starts[long], 1)
    np.add.at(inside, ends[long] - length + 1, -1)
    inside = np.cumsum(inside[:-1], dtype="i1").astype(bool)
    fresh = np.append(True, least[1:] != least[:-1])
    fresh[1:] |= inside[1:] & ~inside[:-1]
    fresh[starts[long]] = True
    begin = np.flatnonzero(fresh | ~inside)
    count = np.diff(np.append(begin, len(least)))
    kept = inside[begin]
    return begin[kept], count[kept], least[begin[kept]]


def suffix_order(data: np.ndarray, starts: np.ndarray, counts: np.ndarray, length: int) -> np.ndarray:
    """Places of all ``length``-byte strings in order of their suffixes, for texts side by side.

    Text ``i`` starts at ``starts[i]`` and has ``counts[i]`` such strings. Suffixes are compared
    by ``length`` bytes at least.
    """
    size, place = len(data), np.arange(len(data))
    first = np.zeros(size, bool)
    first[starts] = True
    last = np.append(starts[1:], size) - 1
    rises, equal = np.zeros(size, bool), np.zeros(size, bool)
    rises[:-1], equal[:-1] = data[:-1] < data[1:], data[:-1] == data[1:]
    rises[last] = equal[last] = False
    # A run of one byte compares as its last place does.
    smaller = rises[np.minimum.accumulate(np.where(equal, size, place)[::-1])[::-1]]
    # Inducing a string needs the suffixes after it, up to the next that is sorted directly.
    sorted_next = np.minimum.accumulate(np.where(smaller, place, size)[::-1])[::-1]
    until = np.minimum(sorted_next[starts + counts - 1], last)
    edge = np.zeros(size + 1, "i4")
    edge[starts] += 1
    np.add.at(edge, until + 1, -1)
    needed = np.cumsum(edge[:-1]) > 0

    direct = np.flatnonzero(smaller & needed)
    padded = np.append(data, np.zeros(length, "u1"))
    keys = sliding_window_view(padded, length)[direct].reshape(-1).view(f"S{length}") if len(direct) else np.zeros(0, "S1")
    direct = direct[np.argsort(keys, kind="stable")]
    direct_ends = np.cumsum(np.bincount(data[direct], minlength=256))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]

    def put_before(places: np.ndarray, byte: int) -> None:
        """File the suffixes one place earlier that start with a larger byte."""
        before = places[~first[places]] - 1
        before = before[needed[before] & (data[before] > byte)]
        file(before)

    def file(places: np.ndarray) -> None:
        places = places[np.argsort(data[places], kind="stable")]
        values, at = np.unique(data[places], return_index=True)
        for value, some in zip(values, np.split(places, at[1:]), strict=True) if len(places) else ():
            induced[value].append(some)

    file(last[needed[last] & ~smaller[last]])
    order = []
    for byte in range(256):
        found = induced[byte]
        step = np.concatenate(found) if found else np.zeros(0, "i8")
        while len(step):
            step = step[~first[step]] - 1
            step = step[needed[step] & (data[step] == byte)]
            found.append(step)
        bucket = np.concatenate([*found, direct[direct_ends[byte - 1] if byte else 0 : direct_ends[byte]]])
        induced[byte] = []
        if len(bucket):
            put_before(bucket, byte)
            order.append(bucket)
    order = np.concatenate(order)
    string = np.zeros(size + 1, "i4")
    string[starts] += 1
    np.add.at(string, starts + counts, -1)
    return order[np.cumsum(string[:-1])[order] > 0]


def least_owners(data: np.ndarray, starts: np.ndarray, counts: np.ndarray, owners: np.ndarray, length: int) -> np.ndarray:
    """For each string, text by text, the least owner of any text that has the same string."""
    order = suffix_order(data, starts, counts, length)
    strings = sliding_window_view(data, length)
    new = np.ones(len(order), bool)
    for at in range(1, len(order), 200_000):
        some = strings[order[at - 1 : at + 200_000]]
        new[at : at + 200_000] = (some[1:] != some[:-1]).any(axis=1)
    offset = np.cumsum(counts) - counts
    first = np.zeros(len(data), "i4")
    first[starts] = 1
    text = (np.cumsum(first, dtype="i4") - 1)[order]
    number = order - (starts - offset)[text]
    group = np.flatnonzero(new)
    least = np.minimum.reduceat(owners[text], group)
    out = np.empty(len(order), "i8")
    out[number] = np.repeat(least, np.diff(np.append(group, len(order))))
    return out


class Block:
    """The stretches of a block of documents, sorted by bucket, and which of them are equal."""

    def __init__(self, row: dict, length: int) -> None:
        self.ids, self.ends, self.raw, self.length = np.frombuffer(row["ids"], "i8"), np.frombuffer(row["ends"], "i8"), row["data"], length
        self.data = np.frombuffer(self.raw, "u1")

    def find(self, buckets: int) -> None:
        """Find all stretches."""
        start, count, minimizer = stretches(self.data, self.ends, self.length)
        bucket = (minimizer % np.uint64(buckets)).astype("i8")
        order = np.lexsort((minimizer, bucket))
        self.start, self.count, self.bucket = start[order], count[order], bucket[order]
        self.short = (minimizer[order] >> np.uint64(32)).astype("u4")

    def by_bucket(self, bucket: np.ndarray) -> Iterator[tuple[int, slice]]:
        values, at = np.unique(bucket, return_index=True)
        for value, a, b in zip(values.tolist(), at, np.append(at[1:], len(bucket)), strict=True):
            yield value, slice(a, b)

    def hashes(self) -> Iterator[tuple[int, bytes]]:
        """For each bucket, the distinct minimizers."""
        for bucket, some in self.by_bucket(self.bucket):
            yield bucket, np.unique(self.short[some]).tobytes()

    def choose(self, shared: dict[int, bytes]) -> tuple[bytes, list[dict[str, int]]]:
        """The stretches whose minimizer another block has too, or that repeats in this one.

        With them comes the size of each bucket's distinct stretches.
        """
        same = (self.short[1:] == self.short[:-1]) & (self.bucket[1:] == self.bucket[:-1])
        kept = np.append(False, same) | np.append(same, False) if len(self.short) else np.zeros(0, bool)
        for bucket, some in self.by_bucket(self.bucket):
            if bucket in shared:
                kept[some] |= np.isin(self.short[some], np.frombuffer(shared[bucket], "u4"))
        start, count, bucket = self.start[kept], self.count[kept], self.bucket[kept]
        size = count + self.length - 1
        # The minimizer and both ends make up nearly all of a stretch.
        text = hashes_at(self.data, start) * np.uint64(MULTIPLIERS[1]) + hashes_at(self.data, start + size - GRAM) + self.short[kept]
        first = np.unique(text, return_index=True)[1]
        values, at = np.unique(bucket[first], return_inverse=True)
        sizes = np.bincount(at, size[first], len(values)).astype("i8")
        return np.stack([start, count, bucket]).astype("i4").tobytes(), [{"bucket": b, "size": n} for b, n in zip(values.tolist(), sizes.tolist(), strict=True)]

    def split(self, buckets: int, parts: dict[int, int]) -> None:
        """Take the stretches of crowded buckets apart into strings, dealt to so many parts by their hashes."""
        crowded = np.isin(self.bucket, list(parts))
        if not crowded.any():
            return
        count = self.count[crowded]
        start = np.repeat(self.start[crowded] - (np.cumsum(count) - count), count) + np.arange(count.sum())
        bucket = np.repeat(self.bucket[crowded], count)
        values, at = np.unique(bucket, return_inverse=True)
        text = hashes_at(self.data, start) * np.uint64(MULTIPLIERS[1]) + hashes_at(self.data, start + self.length - GRAM)
        part = (text >> np.uint64(20)) % np.array([parts[b] for b in values.tolist()], "u8")[at]
        bucket = bucket + buckets * (1 + part.astype("i8"))
        self.start, self.count, self.bucket = (np.append(own[~crowded], new) for own, new in ((self.start, start), (self.count, np.ones_like(start)), (self.bucket, bucket)))
        order = np.argsort(self.bucket, kind="stable")
        self.start, self.count, self.bucket = self.start[order], self.count[order], self.bucket[order]

    def take(self, chosen: bytes, buckets: int, parts: dict[int, int]) -> None:
        """Keep the chosen stretches, those of crowded buckets as strings, and number their distinct texts."""
        self.start, self.count, self.bucket = np.frombuffer(chosen, "i4").reshape(3, -1).astype("i8")
        self.split(buckets, parts)
        self.doc = self.ids[np.searchsorted(self.ends, self.start, "right")]
        stop = (self.start + self.count + self.length - 1).tolist()
        seen: dict[tuple[int, bytes], int] = {}
        keys = zip(self.bucket.tolist(), (self.raw[a:b] for a, b in zip(self.start.tolist(), stop, strict=True)), strict=True)
        self.text = np.fromiter((seen.setdefault(key, len(seen)) for key in keys), "i8", len(stop))
        self.texts = list(seen)

    def sent(self) -> Iterator[tuple[int, int, bytes, bytes, bytes]]:
        """For each bucket: the number of its first text, then lengths, least and greatest owners, and texts."""
        if not self.texts:
            return
        least, most = np.full(len(self.texts), np.iinfo("i8").max), np.full(len(self.texts), np.iinfo("i8").min)
        np.minimum.at(least, self.text, self.doc)
        np.maximum.at(most, self.text, self.doc)
        for bucket, some in self.by_bucket(np.array([b for b, _ in self.texts], "i8")):
            texts = [t for _, t in self.texts[some]]
            yield bucket, int(some.start), np.array([len(t) for t in texts], "i4").tobytes(), np.stack([least[some], most[some]]).tobytes(), b"".join(texts)

    def covered(self, found: list[bytes]) -> np.ndarray:
        """Which bytes to remove, given runs of strings (text, first, end, least owner)."""
        edge = np.zeros(len(self.data) + 1, "i4")
        runs = np.concatenate([np.frombuffer(f, "i8").reshape(-1, 4) for f in found]) if found else np.zeros((0, 4), "i8")
        if len(runs):
            runs = runs[np.argsort(runs[:, 0], kind="stable")]
            a, b = np.searchsorted(runs[:, 0], self.text), np.searchsorted(runs[:, 0], self.text, "right")
            each = np.repeat(np.arange(len(a)), b - a)
            run = runs[np.arange(len(each)) - np.repeat(np.cumsum(b - a) - (b - a), b - a) + a[each]]
            later = self.doc[each] > run[:, 3]
            start, run = self.start[each[later]], run[later]
            np.add.at(edge, start + run[:, 1], 1)
            np.add.at(edge, start + run[:, 2] - 1 + self.length, -1)
        return np.cumsum(edge[:-1]) > 0


def shared_hashes(hashes: DataFrame) -> DataFrame:
    """For each block and bucket, the minimizers that other blocks have too."""

    def run(table: pa.Table) -> pa.Table:
        own = [np.frombuffer(x, "u4") for x in table.column("hashes").to_pylist()]
        values, blocks = np.unique(np.concatenate(own), return_counts=True)
        often = values[blocks > 1]
        shared = [x[np.isin(x, often, assume_unique=True)].tobytes() for x in own]
        return pa.table({"block": table.column("block"), "bucket": table.column("bucket"), "hashes": pa.array(shared, pa.binary())})

    return hashes.groupBy("bucket").applyInArrow(run, "block long, bucket long, hashes binary").where("octet_length(hashes) > 0")


def earlier_owners(texts: DataFrame, length: int) -> DataFrame:
    """For each block, runs of strings with a least owner before some document that has them."""

    def run(table: pa.Table) -> pa.Table:
        sizes = [np.frombuffer(x, "i4") for x in table.column("lengths").to_pylist()]
        owners = np.concatenate([np.frombuffer(x, "i8").reshape(2, -1) for x in table.column("owners").to_pylist()], axis=1)
        size = np.concatenate(sizes).astype("i8")
        counts, data = size - length + 1, np.frombuffer(b"".join(table.column("data").to_pylist()), "u1")
        least = least_owners(data, np.cumsum(size) - size, counts, owners[0], length)
        text = np.repeat(np.arange(len(size)), counts)
        place = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
        begin = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (least[1:] != least[:-1])))
        end = place[np.append(begin[1:], len(text)) - 1] + 1
        runs = np.stack([text[begin], place[begin], end, least[begin]], axis=1)
        runs = runs[least[begin] < owners[1][text[begin]]]
        out, at = [], 0
        for base, own in zip(table.column("base").to_pylist(), sizes, strict=True):
            some = runs[np.searchsorted(runs[:, 0], at) : np.searchsorted(runs[:, 0], at + len(own))]
            out.append((some + np.array([base - at, 0, 0, 0])).tobytes())
            at += len(own)
        return pa.table({"block": table.column("block"), "runs": pa.array(out, pa.binary())})

    return texts.groupBy("bucket").applyInArrow(run, "block long, runs binary").where("octet_length(runs) > 0")


def sent_batch(rows: list[tuple]) -> pa.RecordBatch:
    """Texts that a block sends to several buckets, as one batch."""
    kinds = [pa.int64()] * 3 + [pa.binary()] * 3
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], ["block", "bucket", "base", "lengths", "owners", "data"])


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts in an earlier document.

    Earlier means a smaller ``doc_id``. Strings are judged on the input texts as UTF-8 and never
    cross documents; repeats within one document stay. Returns ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (separate removed stretches) and ``kept`` (the remaining bytes, which may start or
    end within a character). A NULL text counts as empty. Repeated rows with one ``doc_id``
    do not remove each other's text. An empty table gives no rows.
    """
    blocks = text_blocks(docs)
    # Each bucket gets the stretches of about two megabytes of text.
    buckets = int((blocks.agg(F.sum(F.octet_length("data"))).first()[0] or 0) // BUCKET_BYTES) + 1

    def searched(row: dict) -> Block:
        block = Block(row, length)
        block.find(buckets)
        return block

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            found = list(searched(row).hashes())
            yield pa.RecordBatch.from_pydict({"block": pa.array([row["block"]] * len(found), pa.int64()), "bucket": pa.array([b for b, _ in found], pa.int64()), "hashes": pa.array([h for _, h in found], pa.binary())})

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            chosen, sizes = searched(row).choose({x["bucket"]: x["hashes"] for x in row["shared"] or ()})
            yield pa.RecordBatch.from_pydict({"block": pa.array([row["block"]], pa.int64()), "chosen": [chosen], "sizes": pa.array([sizes], pa.list_(pa.struct({"bucket": pa.int64(), "size": pa.int64()})))})

    def reopened(row: dict) -> Block:
        block = Block(row, length)
        block.take(row["chosen"], buckets, parts)
        return block

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            held, size = [], 0
            for sent in reopened(row).sent():
                held.append((row["block"], *sent))
                size += len(sent[-1])
                if size > BATCH_BYTES:
                    yield sent_batch(held)
                    held, size = [], 0
            if held:
                yield sent_batch(held)

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            block = reopened(row)
            gone = block.covered(row["runs"] or [])
            starts = np.append(0, block.ends[:-1])
            total = np.append(0, np.cumsum(gone))
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            begins[starts[starts < len(gone)]] = gone[starts[starts < len(gone)]]
            spans = np.append(0, np.cumsum(begins))
            kept = [block.data[a:b][~gone[a:b]].tobytes() for a, b in zip(starts.tolist(), block.ends.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (block.ids, block.ends - starts, total[block.ends] - total[starts], spans[block.ends] - spans[starts])] + [pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    shared = store(shared_hashes(blocks.mapInArrow(hashes, "block long, bucket long, hashes binary")), "shared-hashes")
    shared = shared.groupBy("block").agg(F.collect_list(F.struct("bucket", "hashes")).alias("shared"))
    chosen = store(join_blocks(blocks, shared).mapInArrow(choose, "block long, chosen binary, sizes array<struct<bucket: long, size: long>>"), "repeated-stretches")
    sizes = chosen.select(F.inline("sizes")).groupBy("bucket").agg(F.sum("size").alias("size")).where(F.col("size") > CROWDED_BYTES)
    # Strings one by one take about twelve times the room of their stretches.
    parts = {r["bucket"]: 12 * r["size"] // BUCKET_BYTES + 1 for r in sizes.collect()}
    chosen = chosen.select("block", "chosen")
    sent = join_blocks(blocks, chosen).mapInArrow(texts, "block long, bucket long, base long, lengths binary, owners binary, data binary")
    runs = store(earlier_owners(sent, length), "repeats").groupBy("block").agg(F.collect_list("runs").alias("runs"))
    return join_blocks(blocks, chosen, runs).mapInArrow(cleaned, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(name)[i].as_py() for name in batch.schema.names}
