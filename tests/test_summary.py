"""The daily revenue summary: refreshed only where something changed, and stored once for the same files."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from emporium.operators import warehouse as wh
from emporium.plans.curation import curated_frames
from emporium.plans.warehouse import revenue_by_category_from_summary, stored_daily_revenue
from emporium.schemas import FACT_SCHEMA, RAW_TABLE
from emporium.sources.tables import read_entities, read_table


def fact_of(spark, lines: list[tuple[int | None, str, float]]):
    """Fact rows of made-up order lines: day of the month, product and amount."""
    day = lambda d: d and dt.date(2026, 7, d)
    return spark.createDataFrame([(f"o{i}", day(d), "c", p, 1, amount, day(20)) for i, (d, p, amount) in enumerate(lines)], FACT_SCHEMA)


def test_refresh_covers_changed_rows_and_moved_products(spark):
    lines = [(1, "p1", 1.0), (2, "p1", 2.0), (3, "p2", 3.0), (4, "p3", 4.0), (None, "p1", 5.0)]
    old, new = fact_of(spark, lines), fact_of(spark, [*lines[:1], (2, "p1", 2.5), *lines[2:], (6, "p1", 1.0), (None, "p1", 5.0)])
    products = "product_id string, category string"
    before = spark.createDataFrame([("p1", "toys"), ("p2", "toys"), ("p3", None)], products)
    after = spark.createDataFrame([("p1", "toys"), ("p2", "books"), ("p3", None), ("p4", "toys")], products)
    dates = wh.changed_order_dates(old, new, before, after)
    assert {r[0] and r[0].day for r in dates.collect()} == {2, 3, 6, None}
    refreshed = wh.refresh_summary(wh.daily_revenue_by_category(old, before), new, after, dates)
    rebuilt = wh.daily_revenue_by_category(new, after)
    assert Counter(map(tuple, refreshed.collect())) == Counter(map(tuple, rebuilt.select(*refreshed.columns).collect()))


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_refresh_sends_changed_dates_to_the_fact(spark):
    new, products = fact_of(spark, [(1, "p1", 1.0), (2, "p2", 2.0)]), spark.createDataFrame([("p1", "toys"), ("p2", None)], "product_id string, category string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        dates = new.select("order_date").limit(1)
        plan = plan_of(wh.refresh_summary(wh.daily_revenue_by_category(new, products), new, products, dates))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and not any("SortMergeJoin" in line and "LeftSemi" in line for line in plan.splitlines())


def test_stored_orders_stay_in_place_for_their_uniqueness_check(spark, sf001):
    lazy, stored = (curated_frames(read_entities(spark, sf001), entities=("orders",), stored=s)["orders"] for s in (False, True))
    assert Counter(map(tuple, stored.collect())) == Counter(map(tuple, lazy.collect()))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in plan_of(stored.select("*"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_summary_is_stored_once_until_the_files_change(spark, sf001, tmp_path):
    for table in RAW_TABLE.values():
        read_table(spark, sf001, table).limit(2000).coalesce(1).write.parquet(f"{tmp_path}/{table}.parquet")
    first = stored_daily_revenue(spark, str(tmp_path)).inputFiles()
    revenue = revenue_by_category_from_summary(spark, str(tmp_path)).collect()
    assert stored_daily_revenue(spark, str(tmp_path)).inputFiles() == first
    items = read_table(spark, str(tmp_path), "shop_order_items")
    items.limit(500).write.parquet(f"{tmp_path}/more")
    spark.read.parquet(f"{tmp_path}/more").write.mode("append").parquet(f"{tmp_path}/shop_order_items.parquet")
    assert stored_daily_revenue(spark, str(tmp_path)).inputFiles() != first
    assert sum(r["total_revenue"] for r in revenue_by_category_from_summary(spark, str(tmp_path)).collect()) > sum(r["total_revenue"] for r in revenue)
