"""Layout jobs preserve rows; the change feed reports exactly the changes."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from emporium.operators.maintenance import compact, distribute_sorted, stored_bytes, table_changes, table_detail, zorder


def test_table_changes_kinds(spark):
    old = spark.createDataFrame([("k1", "a"), ("k2", "b"), ("k3", "c"), ("k5", None)], "k string, v string")
    new = spark.createDataFrame([("k1", "a"), ("k2", "B"), ("k4", "d"), ("k5", None)], "k string, v string")
    got = sorted(tuple(r) for r in table_changes(old, new, ["k"], ["v"], ["k", "v"]).collect())
    assert got == [
        ("delete", "k3", "c"),
        ("insert", "k4", "d"),
        ("update_postimage", "k2", "B"),
        ("update_preimage", "k2", "b"),
    ]


def test_zorder_and_compact_keep_rows(spark, tmp_path):
    rows = [(dt.date(2026, 7, 1 + i % 20), f"c{i % 37:03d}", i) for i in range(500)] + [(None, None, -1)] * 3
    df = spark.createDataFrame(rows, "event_date date, customer_id string, n int")
    zorder(df, ["event_date", "customer_id"], str(tmp_path / "z"), num_files=4)
    back = spark.read.parquet(str(tmp_path / "z"))
    assert Counter(map(tuple, back.collect())) == Counter(rows)
    df.repartition(12).write.parquet(str(tmp_path / "small"))
    small = spark.read.parquet(str(tmp_path / "small"))
    compact(small, str(tmp_path / "big"))
    big = spark.read.parquet(str(tmp_path / "big"))
    assert Counter(map(tuple, big.collect())) == Counter(rows)
    assert len(big.inputFiles()) == 1 < len(small.inputFiles())
    compact(small, str(tmp_path / "two"), stored_bytes(small) * 3 // 5)
    assert len(spark.read.parquet(str(tmp_path / "two")).inputFiles()) == 2


def test_bucketing_colocates_keys(spark, tmp_path):
    df = spark.createDataFrame([(f"p{i % 9}", f"o{i}", i) for i in range(200)], "product_id string, order_id string, n int")
    stored = distribute_sorted(df, "bucket_test", str(tmp_path / "b"), "product_id", ["order_id"], 4)
    buckets = stored.selectExpr("product_id", "regexp_extract(_metadata.file_name, '_(\\\\d{5})', 1) AS bucket").distinct()
    assert buckets.groupBy("product_id").count().where("count > 1").count() == 0
    assert stored.count() == 200


def test_table_detail_counts_rows(spark, tmp_path):
    df = spark.createDataFrame([(dt.date(2026, 7, 11), 1), (dt.date(2026, 7, 11), 2), (dt.date(2026, 7, 12), 3)], "dt date, n int")
    df.write.partitionBy("dt").parquet(str(tmp_path / "t"))
    got = {r.dt: (r.num_files >= 1, r.size_in_bytes > 0, r.total_records) for r in table_detail(spark.read.parquet(str(tmp_path / "t"))).collect()}
    assert got == {dt.date(2026, 7, 11): (True, True, 2), dt.date(2026, 7, 12): (True, True, 1)}
