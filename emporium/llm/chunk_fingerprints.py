"""Fingerprint documents by content-defined chunks.

A gear hash of the last 32 bytes decides where a text may be cut. Cutting is normalised: up to
the usual chunk size a rarer pattern is asked for, beyond it a more common one, so sizes lie
close together. As cuts depend on nearby bytes only, an insertion changes the chunks around it
and no others. A fingerprint is the set of chunk digests with their lengths, and the likeness
of two texts is the share of the text's length that lies in chunks both have.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW, LEAST, USUAL, MOST = 32, 16, 48, 192
STRICT, LOOSE = np.uint32(0xFC000000), np.uint32(0xF0000000)
"""Bytes that a gear hash covers, chunk sizes in bytes, and the gear hash bits that must be zero before and after the usual size."""


@lru_cache(maxsize=1)
def tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random values of each byte for cutting and for digests, and the weights of places in a chunk."""
    random = np.random.Generator(np.random.PCG64(20_240_229))
    gear, value = random.integers(0, 1 << 32, 256, "u4"), random.integers(0, 1 << 63, 256, "u8")
    return gear, value, np.cumprod(np.full(MOST, 0x9E3779B97F4A7C15, "u8"), dtype="u8")


def cuts(texts: list[bytes]) -> np.ndarray:
    """Ends of all chunks, as places in the joined texts; all texts are cut side by side."""
    # Zeros before each text keep its first hashes free of the text before it.
    padded = np.frombuffer(b"".join(bytes(WINDOW) + t for t in texts), "u1")
    gear = tables()[0][padded]
    for step in (1, 2, 4, 8, 16):
        gear[step:] += gear[:-step] << np.uint32(step)
    beyond = len(padded) + MOST
    strict = np.append(np.flatnonzero((gear & STRICT) == 0) + 1, beyond)
    loose = np.append(np.flatnonzero((gear & LOOSE) == 0) + 1, beyond)
    sizes = np.array([len(t) for t in texts], "i8")
    shift = WINDOW * np.arange(1, len(texts) + 1)
    end = np.cumsum(sizes) + shift
    at, found = end - sizes, []
    while (open_ := at < end).any():
        at, end, shift = at[open_], end[open_], shift[open_]
        early = strict[np.searchsorted(strict, at + LEAST)]
        late = loose[np.searchsorted(loose, at + USUAL)]
        at = np.minimum(np.where(early < at + USUAL, early, np.minimum(late, at + MOST)), end)
        found.append(at - shift)
    return np.sort(np.concatenate(found)) if found else np.zeros(0, "i8")


def chunk_digests(texts: list[bytes]) -> list[np.ndarray]:
    """For each text its distinct chunks, sorted: 40 bits of digest, then 24 bits of total length.

    A chunk that occurs repeatedly counts once, with the length of all its occurrences.
    """
    stop, ends = cuts(texts), np.cumsum([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), "u1")
    if not len(stop):
        return [np.zeros((0, 2), "u8") for _ in texts]
    start = np.append(0, stop[:-1])
    size = stop - start
    _, value, weight = tables()
    place = np.arange(len(data)) - np.repeat(start, size)
    digest = np.add.reduceat(value[data] * weight[place], start)
    digest ^= digest >> np.uint64(32)
    digest = (digest * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(24)
    out, of = [], np.searchsorted(stop, ends, "right")
    for a, b in zip(np.append(0, of[:-1]), of, strict=True):
        keys, where = np.unique(digest[a:b], return_inverse=True)
        out.append(np.stack([keys, np.bincount(where, size[a:b], len(keys)).astype("u8")], axis=1))
    return out


def text_fingerprint(text: Column | str) -> Column:
    """Fingerprint of ``text``: ten hex digits of digest and six of length for each distinct chunk.

    Equal texts have equal fingerprints. A NULL text counts as empty, which has an empty one.
    """

    @F.arrow_udf("string")
    def fingerprints(texts: pa.Array) -> pa.Array:
        out: list[str] = []
        data = [(t.as_py() or "").encode() for t in texts]
        for some in slices(data):
            for chunks in chunk_digests(some):
                lengths = np.minimum(chunks[:, 1], np.uint64((1 << 24) - 1))
                out.append(((chunks[:, 0] << np.uint64(24)) | lengths).astype(">u8").tobytes().hex())
        return pa.array(out, pa.string())

    return fingerprints(text)


def likeness(of: Column | str, to: Column | str) -> Column:
    """Share of a fingerprint's text length that lies in chunks of the other fingerprint too.

    From 0 to 1. Two empty fingerprints are alike; an empty one is unlike any other.
    """

    @F.arrow_udf("double")
    def shares(own: pa.Array, other: pa.Array) -> pa.Array:
        return pa.array([contained(a.as_py() or "", b.as_py() or "") for a, b in zip(own, other, strict=True)], pa.float64())

    return shares(of, to)


def contained(own: str, other: str) -> float:
    if not own or not other:
        return float(own == other)
    a, b = (np.frombuffer(bytes.fromhex(x), ">u8").astype("u8") for x in (own, other))
    length = (a & np.uint64((1 << 24) - 1)).astype("f8")
    return float(length[np.isin(a >> np.uint64(24), b >> np.uint64(24))].sum() / length.sum())


def slices(data: list[bytes], max_bytes: int = 4 << 20) -> Iterator[list[bytes]]:
    """Runs of ``data`` with about ``max_bytes`` each, or one longer text."""
    start = size = 0
    for i, text in enumerate(data):
        if size and size + len(text) > max_bytes:
            yield data[start:i]
            start, size = i, 0
        size += len(text)
    if start < len(data):
        yield data[start:]
