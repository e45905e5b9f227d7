"""Reruns, empty tables and layouts: what is written is still there, whole and in order, when read back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.operators.maintenance import distribute_sorted, zorder
from emporium.operators.quality import FAILED_RULE, UNIQUENESS, apply_rules, rules_for_table, DEFAULT_RULES
from emporium.plans.curation import curate, curate_latest
from emporium.plans.sources import read_drops, write_drops
from emporium.schemas import CLICKSTREAM_JSON, ENTITIES
from emporium.sources.files import load_manifest
from emporium.sources.storage import write_text
from emporium.sources.tables import read_entities
from emporium.streaming.bronze import widen_schema


def counted(spark, path: str) -> dict:
    return {str(r["dt"]): r["count"] for r in spark.read.parquet(path).groupBy("dt").count().collect()}


def test_newest_drop_keeps_its_rows(spark, sf001, tmp_path):
    raw, out = read_entities(spark, sf001), str(tmp_path)
    full = {r["table_name"]: r["valid_rows"] for r in curate(spark, raw, out).collect()}
    before = {(z, e): counted(spark, f"{out}/{z}/{e}") for z in ("curated", "quarantine") for e in ENTITIES}
    for _ in range(2):
        rows = {r["table_name"]: r for r in curate_latest(spark, raw, out).collect()}
        for e in ENTITIES:
            after, newest = counted(spark, f"{out}/curated/{e}"), str(rows[e]["dt"])
            assert after[newest] == rows[e]["valid_rows"] > 0
            assert {d: n for d, n in after.items() if d != newest} == {d: n for d, n in before["curated", e].items() if d != newest}
            rejected = counted(spark, f"{out}/quarantine/{e}")
            assert rejected.get(newest, 0) == rows[e]["quarantined_rows"]
    assert full["customers"] == sum(before["curated", "customers"].values())


def test_empty_tables_are_curated(spark, sf001, tmp_path):
    empty = {e: df.limit(0) for e, df in read_entities(spark, sf001).items()}
    rows = curate(spark, empty, str(tmp_path)).collect()
    assert {(r["valid_rows"], r["quarantined_rows"], r["quality_score"]) for r in rows} == {(0, 0, 100.0)}
    assert [r["dt"] for r in curate_latest(spark, empty, str(tmp_path)).collect()] == [None] * len(ENTITIES)


def test_distinct_keys_survive_a_shuffled_join_with_earlier_keys(spark):
    (rule,) = (r for r in rules_for_table(DEFAULT_RULES, "customers") if r.check == UNIQUENESS)
    df = spark.range(0, 20_000, 1, 7).select(F.concat(F.lit("c"), "id").alias(rule.column))
    seen = spark.range(19_000, 30_000).select(F.concat(F.lit("c"), "id").alias(rule.column))
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"}
    old = {k: spark.conf.get(k) for k in changed}
    try:
        for k, v in changed.items():
            spark.conf.set(k, v)
        assert apply_rules(df, [rule], {}, {rule.column: seen}).where(F.col(FAILED_RULE).isNull()).count() == 19_000
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def test_schema_starts_from_the_first_drop_and_widens():
    def fields(*names: str) -> T.StructType:
        return T.StructType([T.StructField(n, T.StringType()) for n in names])

    first = widen_schema(fields(), fields("session_id", "page"))
    assert "device" not in first.fieldNames()
    second = widen_schema(first, fields("session_id", "device", "brand_new"))
    assert second.fieldNames() == [*first.fieldNames(), "device", "brand_new"]


def test_zorder_files_cover_narrow_ranges(spark, tmp_path):
    days = [dt.date(2026, 7, 1) + dt.timedelta(days=i) for i in range(20)]
    df = spark.createDataFrame([(d, f"{i * 7919 % 1000:04d}") for d in days for i in range(200)], "event_date date, customer_id string")
    zorder(df, ["event_date", "customer_id"], str(tmp_path / "z"), num_files=16)
    files = spark.read.parquet(str(tmp_path / "z")).groupBy(F.input_file_name()).agg(F.countDistinct("event_date").alias("days"), (F.max("customer_id").cast("int") - F.min("customer_id").cast("int")).alias("span")).collect()
    assert sum(f["days"] for f in files) / len(files) <= 8
    assert sum(f["span"] for f in files) / len(files) <= 500


def test_a_bucket_is_one_sorted_file(spark, tmp_path):
    df = spark.range(0, 4000, 1, 4).select((F.col("id") % 50).alias("product_id"), F.xxhash64("id").alias("order_id"))
    stored = distribute_sorted(df, "sorted_bucket_test", str(tmp_path / "b"), "product_id", ["order_id"], 4)
    files = stored.groupBy(F.input_file_name()).agg(F.collect_list("order_id").alias("ids")).collect()
    assert len(files) == 4 and all(f["ids"] == sorted(f["ids"]) for f in files)


def test_drops_keep_microseconds_and_line_breaks(spark, tmp_path):
    at = dt.datetime(2026, 7, 1, 6, 0, 0, 123456)
    schema = T.StructType([*CLICKSTREAM_JSON.fields[:1], T.StructField("at", T.TimestampType())])
    events = spark.createDataFrame([("s", at, dt.date(2026, 7, 2))], T.StructType([*schema.fields, T.StructField("dt", T.DateType())]))
    write_drops(events, str(tmp_path / "j"), "json")
    assert read_drops(spark, str(tmp_path / "j"), "json", schema).first()["at"] == at
    names = spark.createDataFrame([("1", "two\nlines", dt.date(2026, 7, 2))], "customer_id string, name string, dt date")
    write_drops(names, str(tmp_path / "c"), "csv")
    url = spark.read.text(str(tmp_path / "c")).select("_metadata.file_path").first()[0]
    write_text(spark, str(tmp_path / "m.json"), '{"entries": [{"url": "%s", "mandatory": true}]}' % url)
    assert [r["name"] for r in load_manifest(spark, str(tmp_path / "m.json"), "customer_id string, name string").collect()] == ["two\nlines"]
