"""Parsers and cleansing transforms."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from emporium.functions.parsing import blank_to_null, parse_decimal, parse_flag, parse_iso_timestamp
from emporium.operators.clean import filter_allowed, handle_nulls, keep_latest, normalize_text


def test_blank_to_null_keeps_white_space(spark):
    df = spark.createDataFrame([("",), (" ",), (None,)], "s string")
    assert [r[0] for r in df.select(blank_to_null("s")).collect()] == [None, " ", None]


def test_timestamp_parser_is_strict(spark):
    values = [
        "2026-07-14T10:11:12.123456",
        "2026-07-14 10:11:12",
        "2026/07/14 10:11:12",
        "2026-13-45T25:61:00",
        "not-a-time",
        "",
        "2026-7-4 1:2:3",
        "2026-07-14T10:11:12Z",
        "2026-07-14",
    ]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_iso_timestamp("s", require_time=True)).collect()]
    assert got[0] == dt.datetime(2026, 7, 14, 10, 11, 12, 123456)
    assert got[1] == dt.datetime(2026, 7, 14, 10, 11, 12)
    assert got[2:] == [None] * 7
    loose = [r[0] for r in df.select(parse_iso_timestamp("s")).collect()]
    assert loose[-1] == dt.datetime(2026, 7, 14)


def test_decimal_and_flag_parsers(spark):
    df = spark.createDataFrame(
        [(" 12.5 ", "TRUE"), ("1e3", "yes"), ("$12.00", "0"), ("12,00", "maybe"), ("N/A", None), ("1.5d", "F")], "p string, f string"
    )
    rows = df.select(parse_decimal("p").alias("p"), parse_flag("f").alias("f")).collect()
    assert [r.p for r in rows] == [12.5, 1000.0, None, None, None, None]
    assert [r.f for r in rows] == [True, True, False, None, None, False]


def test_handle_nulls_touches_only_text(spark):
    df = spark.createDataFrame([("", 1)], "s string, n int")
    assert handle_nulls(df).first() == (None, 1)


def test_normalize_and_allow_list(spark):
    df = spark.createDataFrame([(" SEARCH ",), ("page_view",), (None,), ("Cart",)], "t string")
    out = filter_allowed(normalize_text(df, ["t"]), "t", ["search", "cart"])
    assert sorted(r.t for r in out.collect()) == ["cart", "search"]


def test_keep_latest_is_deterministic(spark):
    ts1, ts2 = dt.datetime(2026, 7, 11, 6), dt.datetime(2026, 7, 12, 6)
    df = spark.createDataFrame(
        [("s", "e1", "f1", ts1), ("s", "e1", "f2", ts2), ("s", "e1", "f0", ts2), ("s", "e2", None, ts1), (None, None, "f9", ts1)],
        "session string, event string, file string, ingested timestamp",
    )
    expected = None
    for parts in (1, 2, 5):
        got = sorted(map(tuple, keep_latest(df.repartition(parts), ["session", "event"], "ingested").collect()), key=str)
        expected = expected or got
        assert got == expected
    latest = {(r[0], r[1]): r[2] for r in expected}
    assert latest[("s", "e1")] == "f0"
    assert latest[(None, None)] == "f9"


def test_keep_latest_handles_a_hot_key(spark):
    df = spark.range(5000).select(F.lit("hot").alias("k"), F.col("id").cast("timestamp").alias("ts"), F.col("id").alias("v"))
    out = keep_latest(df, ["k"], "ts").collect()
    assert len(out) == 1 and out[0].v == 4999
