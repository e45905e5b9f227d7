"""Profiling operators against brute-force Python on small inputs."""

from __future__ import annotations

import random
import statistics

import numpy as np

from emporium.operators import profiling as pf


def test_exact_quantiles_match_numpy(spark):
    rnd = random.Random(5)
    values = [round(rnd.uniform(-50, 500), 2) for _ in range(997)] + [7.0] * 300 + [None] * 5
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = pf.exact_quantiles(df, "x", (0.0, 0.25, 0.5, 0.75, 1.0), buckets=16).first()
    clean = [v for v in values if v is not None]
    want = np.quantile(clean, [0.0, 0.25, 0.5, 0.75, 1.0], method="linear")
    assert np.allclose(list(got), want)


def test_describe_numeric(spark):
    values = [1.0, 2.0, 3.0, 4.0, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    row = pf.describe_numeric(df, "x").first()
    assert row["count"] == 4 and row["mean"] == 2.5
    assert abs(row["std"] - statistics.stdev([1, 2, 3, 4])) < 1e-9
    assert (row["p25"], row["p50"], row["p75"]) == (1.75, 2.5, 3.25)
    single = pf.describe_numeric(spark.createDataFrame([(5.0,)], "x double"), "x").first()
    assert single["std"] is None and single["p50"] == 5.0


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,)], "x double")
    rows = pf.histogram(df, "x", bins=5).collect()
    assert len(rows) == 5
    assert [r.row_count for r in rows] == [1, 0, 1, 0, 1]
    const = pf.histogram(spark.createDataFrame([(3.0,), (3.0,)], "x double"), "x", bins=4).collect()
    assert [r.row_count for r in const] == [2, 0, 0, 0]
    assert pf.histogram(spark.createDataFrame([(None,)], "x double"), "x").count() == 0


def test_duplicates_and_nulls(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("a", None), ("b", "x"), ("", "x")], "k string, v string")
    assert tuple(pf.duplicate_count(df).first()) == (2, 5)
    nulls = {r.column_name: r.null_count for r in pf.null_counts(df).collect()}
    assert nulls == {"k": 0, "v": 3}
