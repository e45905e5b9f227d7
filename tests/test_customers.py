"""Customer history, sessions before orders, companions and the nightly batch on small tables."""

from __future__ import annotations

import datetime as dt

from emporium.operators.clickstream import replays_by_landing_date
from emporium.operators.customers import fifth_of, last_event_before, versions
from emporium.operators.warehouse import bought_together
from emporium.plans.warehouse import run_retail_warehouse

D1, D2, D3 = (dt.date(2026, 7, d) for d in (11, 12, 13))


def test_history_keeps_returns_and_skips_resends(spark):
    rows = [("a", "x", D1), ("a", "x", D1), ("a", "x", D2), ("a", None, D3), ("b", "x", D1), ("b", "y", D2), ("b", "x", D3), (None, "x", D1)]
    got = versions(spark.createDataFrame(rows, "id string, city string, dt date"), "id", ["city"], "dt")
    assert sorted(map(tuple, got.collect()), key=lambda r: (r[0], r[2])) == [
        ("a", "x", D1, D3),
        ("a", None, D3, None),
        ("b", "x", D1, D2),
        ("b", "y", D2, D3),
        ("b", "x", D3, None),
    ]


def test_orders_take_the_last_event_of_their_hour_or_an_earlier_one(spark):
    t = dt.datetime
    events = [("s2", "c", t(2026, 7, 1, 9, 5)), ("s1", "c", t(2026, 7, 1, 9, 5)), ("s3", "c", t(2026, 7, 1, 12, 30)), ("s4", None, t(2026, 7, 1, 8))]
    orders = [("same time", "c", t(2026, 7, 1, 9, 5)), ("later day", "c", t(2026, 7, 3)), ("in hour", "c", t(2026, 7, 1, 12, 10)), ("first", "c", t(2026, 7, 1, 9)), ("nobody", None, t(2026, 7, 3)), ("no time", "c", None)]
    got = last_event_before(
        spark.createDataFrame(orders, "order_id string, customer_id string, order_ts timestamp_ntz"),
        spark.createDataFrame(events, "session_id string, customer_id string, event_ts timestamp_ntz"),
    )
    assert {r.order_id: r.session_id for r in got.collect()} == {"same time": "s1", "later day": "s3", "in hour": "s1", "first": None, "nobody": None, "no time": None}


def test_equal_values_score_alike(spark):
    values = [5, 5, 5, 7, 9, 9, 11]
    df = spark.createDataFrame(list(enumerate(values)), "id int, v int")
    got = {r.v: r.score for r in df.select("v", fifth_of(df, "v", "id", len(values)).alias("score")).collect()}
    assert got == {v: 1 + 5 * sum(w < v for w in values) // len(values) for v in values}


def test_companions_count_orders_once(spark):
    rows = [("1", "a"), ("1", "a"), ("1", "b"), ("2", "a"), ("2", "b"), ("2", "c"), ("3", "d"), (None, "a"), (None, "d")]
    got = bought_together(spark.createDataFrame(rows, "order_id string, product_id string"), 1)
    assert sorted(map(tuple, got.collect())) == [("a", 1, "b", 2), ("b", 1, "a", 2), ("c", 1, "a", 1)]


def test_replays_are_later_copies_in_other_files(spark):
    t = [dt.datetime(2026, 7, d, 6) for d in (11, 12, 13)]
    event = ("s", None, "click", "t", "home", None)
    rows = [(*event, "x/2026-07-11/a", t[0])] * 2 + [(*event, "x/2026-07-12/a", t[1])] * 2 + [(*event, "x/2026-07-13/a", t[2]), ("other", *event[1:], "x/2026-07-13/a", t[2]), (*event, "odd", t[0])]
    schema = "session_id string, customer_id string, event_type string, event_ts string, page string, device string, source_file string, ingestion_timestamp timestamp"
    got = {tuple(r) for r in replays_by_landing_date(spark.createDataFrame(rows, schema)).collect()}
    assert got == {(D1, 2, 0), (D2, 2, 2), (D3, 2, 1), (None, 1, 0)}


def test_nightly_batch_agrees_with_itself(spark, sf001):
    got = {r.table_name: r for r in run_retail_warehouse(spark, sf001).collect()}
    assert len(got) == 8
    assert got["dim_customer"].total_records == got["customers"].total_records > 0
    assert got["dim_product"].total_records == got["products"].total_records
    assert got["fact_orders_items"].total_revenue == got["daily_revenue_by_category"].total_revenue > 0
    assert got["orders"].total_revenue is None
