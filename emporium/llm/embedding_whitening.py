"""Whiten embeddings: project them on the axes of their spread, each scaled to unit variance.

Entries are rounded to integers. Bit-sliced scatter: within a chunk of rows, each dimension is
shifted to start at 0 and cut into bit planes, and a plane is packed across rows into 64-bit
words. The ones that two planes share, weighted by both bits' values, add up to the exact sum of
products of two dimensions. These sums are centred as integers before the eigenvectors are taken,
so that neither the order of rows nor a large mean costs precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.tables import store

CHUNK_ROWS = 16_384
SUM = pa.decimal128(38, 0)


def bit_planes(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Planes of a table of non-negative integers, each packed across rows into 64-bit words.

    Returns the words by plane, each plane's bit, and the first plane of every column.
    """
    bits = [max(1, int(v).bit_length()) for v in values.max(axis=0)]
    starts = np.cumsum([0, *bits[:-1]])
    bit = np.concatenate([np.arange(b) for b in bits])
    ones = (values.T[np.repeat(np.arange(len(bits)), bits)] >> bit[:, None]).astype("u1") & 1
    packed = np.packbits(ones, axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view("u8"), bit, starts


def scatter(values: np.ndarray) -> np.ndarray:
    """Exact sums of products of all pairs of columns, as a matrix of Python integers."""
    low = values.min(axis=0)
    words, bit, starts = bit_planes(values - low)
    shared = np.zeros((len(bit), len(bit)), "i8")
    for i, plane in enumerate(words):
        shared[i, i:] = shared[i:, i] = np.bitwise_count(words[i:] & plane).sum(axis=1, dtype="i8")
    # Sums below 2**62 fit machine integers; Python's own take the rest.
    exact = "i8" if 2 * int(bit.max()) + 2 + len(values).bit_length() < 62 else object
    weight = np.array([1 << int(b) for b in bit], exact)
    products = np.add.reduceat(np.add.reduceat(shared.astype(exact) * weight * weight[:, None], starts, axis=0), starts, axis=1).astype(object)
    sums = np.add.reduceat(shared.diagonal().astype(exact) * weight, starts).astype(object)
    shift = low.astype(object)
    return products + np.outer(shift, sums) + np.outer(sums, shift) + len(values) * np.outer(shift, shift)


def sums_of_products(vectors: DataFrame, dimension: int) -> np.ndarray:
    """The scatter matrix of all ``vectors`` (``x``) with a leading column of ones, which adds their sum and number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            values = batch.column(0).flatten().to_numpy().reshape(-1, dimension)
            for at in range(0, len(values), CHUNK_ROWS):
                part = values[at : at + CHUNK_ROWS]
                total = total + scatter(np.column_stack([np.ones(len(part), "i8"), part]))
        if isinstance(total, np.ndarray):
            i, j = np.triu_indices(dimension + 1)
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array([Decimal(v) for v in total[i, j]], SUM)], ["i", "j", "total"])

    # One row for each pair of dimensions comes back, whatever the number of vectors.
    sums = vectors.select("x").mapInArrow(run, "i long, j long, total decimal(38,0)").groupBy("i", "j").agg(F.sum("total").alias("total")).collect()
    matrix = np.zeros((dimension + 1, dimension + 1), object)
    for r in sums:
        matrix[r["i"], r["j"]] = matrix[r["j"], r["i"]] = int(r["total"])
    return matrix


def whole_entries(vector: Column, scale: int) -> Column:
    """``vector`` times ``scale``, rounded down to integers; NULL if an entry is missing or not finite."""
    # Entries from 2**61 up are as good as infinite: their products fit no decimal.
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) * scale < float(1 << 61), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * scale)))


def whiten(embeddings: DataFrame, components: int = 4, scale: int = 256) -> DataFrame:
    """Whitened coordinates of every vector on the ``components`` axes of greatest variance.

    ``embeddings`` has ``vec_id`` and ``embedding``. Repeated vectors count once for means and
    variances, but every row is returned. Rows whose vector is NULL, has entries that are NULL or
    not finite, or has fewer entries than the longest are dropped. Axes without variance are left out, so equal
    vectors and an empty table give no rows. Other columns are ignored.

    Returns ``vec_id``, ``component`` (from 1), ``n`` (distinct vectors), ``deviation`` (sum of squares
    of ``n`` times the vector minus the sum of all, exact), ``whitened``, ``explained`` (share of all
    variance) and ``identity_error`` (how far the covariance of the result is from the identity at most).
    """
    rows = embeddings.select("vec_id", whole_entries(F.col("embedding"), scale).alias("x")).where("x is not null")
    dimension = rows.agg(F.max(F.size("x"))).first()[0] or 0
    rows = rows.where(F.size("x") == dimension)
    fitted = store(rows.select("x").distinct(), "vectors")
    matrix = sums_of_products(fitted, dimension)
    n, total = matrix[0, 0], matrix[0, 1:]
    centred = n * matrix[1:, 1:] - np.outer(total, total)
    covariance = (centred / max(n * n, 1)).astype("f8")
    values, vectors = np.linalg.eigh(covariance) if dimension else (np.zeros(0), np.zeros((0, 0)))
    found = [k for k in reversed(range(dimension)) if values[k] > dimension * np.finfo("f8").eps * values[-1]][:components]
    axes, mean = vectors[:, found] / np.sqrt(values[found]), (total / max(n, 1)).astype("f8")

    @F.arrow_udf("struct<deviation: decimal(38,0), whitened: array<double>>")
    def project(x: pa.Array) -> pa.Array:
        points = x.flatten().to_numpy().reshape(len(x), dimension)
        reach = n * int(np.abs(points).max(initial=0)) + max(map(abs, total), default=0)
        apart = points * n - total.astype("i8") if dimension * reach**2 < 1 << 62 else points.astype(object) * n - total
        squares = (apart * apart).sum(axis=1)
        deviation = pa.array(squares).cast(SUM) if squares.dtype != object else pa.array([Decimal(v) for v in squares], SUM)
        flat = ((points - mean) @ axes).ravel()
        return pa.StructArray.from_arrays([deviation, pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype="i4") * len(found), flat)], ["deviation", "whitened"])

    place = [F.get(F.col("p.whitened"), F.lit(k)) for k in range(len(found))]
    pairs = [F.covar_pop(place[a], place[b]) - float(a == b) for a in range(len(found)) for b in range(a + 1)]
    error = fitted.select(project("x").alias("p")).agg(F.greatest(F.lit(0.0), F.lit(0.0), *map(F.abs, pairs))).first()[0]
    explained = F.array(*(F.lit(float(values[k] / np.trace(covariance))) for k in found)).cast("array<double>")
    coordinates = rows.select("vec_id", project("x").alias("p")).select("vec_id", "p.deviation", F.posexplode("p.whitened").alias("at", "whitened"))
    return coordinates.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(int(n)).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
