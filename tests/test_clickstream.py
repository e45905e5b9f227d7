"""Silver cleansing, expectations and dashboard tiles on hand-built events."""

from __future__ import annotations

import datetime as dt

import pytest

from emporium.operators import clickstream as ck
from emporium.operators.quality import ExpectationFailed
from emporium.plans.clickstream import run_silver_expectations

SCHEMA = (
    "session_id string, customer_id string, event_type string, event_ts string, page string, "
    "device string, source_file string, ingestion_timestamp timestamp"
)
T1, T2 = dt.datetime(2026, 7, 11, 6), dt.datetime(2026, 7, 12, 6)


def events(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_silver_normalises_filters_and_deduplicates(spark):
    rows = [
        ("s1", "c1", " SEARCH ", "2026-07-10T10:00:00.000001", " HOME ", None, "f1", T1),
        ("s1", "c1", "search", "2026-07-10T10:00:00.000001", "cart", None, "f2", T2),
        ("s2", "c1", "page_view", "2026-07-10T11:00:00", "home", None, "f1", T1),
        ("s3", "c1", "click", "not-a-time", "home", None, "f1", T1),
        ("s4", None, "click", "2026-07-10T12:00:00", "home", None, "f1", T1),
        ("s5", "c2", "cart", "2026-07-10T23:59:59", None, None, "f1", T1),
    ]
    silver = ck.cleanse_clickstream(events(spark, rows)).collect()
    got = {r.session_id: r for r in silver}
    assert set(got) == {"s1", "s5"}
    assert (got["s1"].event_type, got["s1"].page, got["s1"].source_file) == ("search", "cart", "f2")
    assert got["s5"].page is None and got["s5"].event_hour == 23
    assert got["s5"].event_date == dt.date(2026, 7, 10)


def test_expectation_build_keeps_null_customer_and_drops_null_page(spark, tmp_path):
    rows = [
        ("s1", None, "click", "2026-07-10T10:00:00", "home", None, "f1", T1),
        ("s2", "c1", "click", "2026-07-10T10:00:00", None, None, "f1", T1),
    ]
    report = run_silver_expectations(events(spark, rows), str(tmp_path / "silver"), str(tmp_path / "stage"))
    assert report == [("valid_customer", "warn", 1), ("valid_page", "drop", 1), ("valid_event_type", "fail", 0)]
    published = spark.read.parquet(str(tmp_path / "silver")).collect()
    assert [r.session_id for r in published] == ["s1"]


def test_fail_expectation_publishes_nothing(spark, tmp_path):
    target = str(tmp_path / "silver")
    spark.createDataFrame([("old",)], "session_id string").write.parquet(target)
    rows = [("s1", "c1", None, "2026-07-10T10:00:00", None, None, "f1", T1)]
    with pytest.raises(ExpectationFailed) as err:
        run_silver_expectations(events(spark, rows), target, str(tmp_path / "stage"))
    assert ("valid_event_type", "fail", 1) in err.value.report
    assert [r.session_id for r in spark.read.parquet(target).collect()] == ["old"]


def test_traffic_alert_edges(spark):
    daily = spark.createDataFrame([(dt.date(2026, 7, 15), 100)], "event_date date, total_events bigint")
    assert tuple(ck.traffic_alert(daily, dt.date(2026, 7, 15)).first()) == (dt.date(2026, 7, 15), 100, False)
    assert tuple(ck.traffic_alert(daily, dt.date(2026, 7, 16)).first()) == (dt.date(2026, 7, 16), 0, True)


def test_share_of_total_rounds_half_up(spark):
    summary = spark.createDataFrame([("a", 1), ("b", 1), ("c", 6)], "event_type string, total_events bigint")
    got = [tuple(r) for r in ck.share_of_total(summary).collect()]
    assert got == [("c", 6, 75.0), ("a", 1, 12.5), ("b", 1, 12.5)]


def test_empty_silver_summaries(spark):
    empty = ck.cleanse_clickstream(events(spark, []))
    assert tuple(ck.kpi_summary(empty).first()) == (0, 0, 0, 0)
    assert ck.avg_events_per_session(empty).first()[0] is None
    assert tuple(ck.quality_summary(empty).first()) == (0, 0, 0, None, None)
