"""Rolling customers, funnels and unusual hours, on small made-up events and against reference SQL."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from conftest import assert_same_bag, duck_rows, rows_of

from emporium.operators import traffic as ops
from emporium.plans import traffic

SILVER = "session_id string, customer_id string, event_type string, event_ts timestamp_ntz"


def silver_of(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, SILVER).selectExpr("*", "to_date(event_ts) AS event_date", "hour(event_ts) AS event_hour")


def test_summaries_answer_any_range_and_take_late_events(spark, tmp_path):
    day = dt.datetime(2026, 7, 1)
    events = [(f"s{d}", f"c{i}", "cart", day + dt.timedelta(days=d)) for d in (0, 1, 2, 9, 40) for i in range(d * 50, d * 50 + 3000)]
    root = str(tmp_path)
    ops.store_daily_customers(silver_of(spark, events), root, "1")
    late = [("s", "", "cart", day + dt.timedelta(days=1)), *[e for e in events if e[3].day == 2 and e[3].month == 7]]
    ops.store_daily_customers(silver_of(spark, late), root, "2")
    daily = ops.stored_daily_customers(spark, root)
    assert daily.count() == 5

    by_day: dict[dt.date, set] = {}
    for _, customer, _, ts in [*events, *late]:
        by_day.setdefault(ts.date(), set()).add(customer)
    found = {(r["period_end"], r["window_days"]): r["active_customers"] for r in ops.rolling_customers(daily, [1, 10]).collect()}
    assert set(found) == {(d, w) for d in by_day for w in (1, 10)}
    for (end, length), n in found.items():
        exact = len(set().union(*(c for d, c in by_day.items() if end - dt.timedelta(days=length) < d <= end)))
        assert n == pytest.approx(exact, rel=0.05)
    assert ops.customers_between(daily, "2026-07-02", "2026-07-10") == pytest.approx(3000 + 50 * 8 + 1, rel=0.05)


def test_funnel_by_brute_force(spark):
    pick = random.Random(5)
    rows, start = [], dt.datetime(2026, 7, 1, 22)
    for s in range(120):
        minutes = sorted(pick.sample(range(600), pick.randint(1, 12)))
        rows += [(f"s{s}", "c", pick.choice(["search", "click", "cart", "checkout"]), start + dt.timedelta(minutes=m)) for m in minutes]
    expected = Counter()
    for s in range(120):
        own, reached = [r for r in rows if r[0] == f"s{s}"], 0
        for r in own:
            reached += r[2] == ["search", "click", "cart", "checkout", None][reached]
        for step in range(1, 5):
            expected[own[0][3].date(), step] += reached >= step
    got = {(r["session_date"], r["step"]): r["sessions"] for r in ops.funnel(silver_of(spark, rows)).collect()}
    assert got == dict(expected)


def test_planted_outage_and_rush_are_found(spark):
    pick, rows = random.Random(6), []
    for d in range(1, 15):
        for h in (9, 10):
            n = {(7, 9): 2, (8, 10): 200}.get((d, h), 50 + pick.randint(-5, 5))
            rows += [(f"{d}-{h}-{i}", "c", "cart", dt.datetime(2026, 7, d, h, i % 60)) for i in range(n) for _ in range(2)]
    hours = ops.unusual_hours(silver_of(spark, rows), "2026-07-01", "2026-07-14", 5.0).collect()
    assert len(hours) == 14 * 24
    assert {(r["event_date"].day, r["event_hour"], r["anomaly"]) for r in hours if r["anomaly"]} == {(7, 9, "drop"), (8, 10, "spike")}


@pytest.mark.parametrize(("job", "sql"), [(traffic.purchase_funnel, traffic.PURCHASE_FUNNEL_SQL), (traffic.traffic_anomalies, traffic.TRAFFIC_ANOMALIES_SQL)])
def test_jobs_equal_their_reference_sql(spark, duck, sf001, job, sql):
    assert_same_bag(rows_of(job(spark, sf001)), duck_rows(duck, sql))


def test_rolling_customers_come_near_the_exact_counts(spark, duck, sf001):
    exact = {r[:2]: r[2] for r in duck_rows(duck, traffic.ROLLING_ACTIVE_CUSTOMERS_SQL)}
    found = {r[:2]: r[2] for r in rows_of(traffic.rolling_active_customers(spark, sf001))}
    assert found.keys() == exact.keys() and all(found[k] == pytest.approx(exact[k], rel=0.05) for k in exact)
