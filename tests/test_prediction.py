"""Recommendations and repeat-buyer scores on made-up purchases."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from conftest import assert_same_bag, duck_rows, rows_of
from pyspark.sql import Observation
from pyspark.sql import functions as F

from emporium.operators import prediction
from emporium.operators.governance import visible_rows
from emporium.plans import customers, governance


def test_recommendations_stay_within_a_group(spark, monkeypatch):
    monkeypatch.setattr(prediction, "CATALOGUE_BLOCK", 50)
    monkeypatch.setattr(prediction, "CUSTOMER_PART", 100)
    pick = random.Random(1)
    bought = {(c, c % 2 * 60 + p) for c in range(300) for p in range(60) if pick.random() < 0.5 * (1 - p / 80)}
    bought |= {(301, p) for p in range(115)}  # only five products are left for this customer
    rows = prediction.recommend(spark.createDataFrame(sorted(bought), "customer int, product int")).collect()
    by_customer: dict[int, list] = {}
    for r in sorted(rows, key=lambda r: r["rank"]):
        by_customer.setdefault(r["customer"], []).append(r)
    assert set(by_customer) == {c for c, _ in bought}
    for customer, own in by_customer.items():
        assert [r["rank"] for r in own] == list(range(1, (5 if customer == 301 else 10) + 1))
        assert len({r["product"] for r in own}) == len(own) and not {(customer, r["product"]) for r in own} & bought
    inside = [r["product"] // 60 == r["customer"] % 2 for r in rows if r["customer"] != 301]
    assert sum(inside) > 0.8 * len(inside)


def test_most_bought_products_by_brute_force(spark):
    pick = random.Random(2)
    bought = sorted({(c, int(20 * pick.random() ** 2)) for c in range(50) for _ in range(8)})
    count = [sum(p == q for _, q in bought) for p in range(20)]
    order = sorted((p for p in range(20) if count[p]), key=lambda p: (-count[p], p))
    found = {(r["customer"], r["rank"]): r["product"] for r in prediction.most_bought(spark.createDataFrame(bought, "customer int, product int"), 3).collect()}
    assert found == {(c, i + 1): p for c in range(50) for i, p in enumerate([p for p in order if (c, p) not in bought][:3])}


def test_scores_use_no_later_orders(spark):
    pick, day = random.Random(3), dt.date(2026, 1, 1)
    orders = [(f"c{i}", day + dt.timedelta(days=pick.randrange(150))) for i in range(1200) for _ in range(1 + int(12 * pick.random() ** 4))]
    orders += [(c, d) for c, d in orders if int(c[1:]) % 10 == 0 for d in (d + dt.timedelta(days=k) for k in (5, 9, 30))]
    as_of = dt.date(2026, 4, 20)
    table = spark.createDataFrame(orders, "customer_id string, order_date date")
    scores = prediction.repeat_probability(table, as_of, 30)
    known = {r[0]: r[1] for r in scores.collect()}
    changed = table.where(table.order_date <= as_of).union(spark.createDataFrame([("new", dt.date(2026, 4, 21))] * 9, table.schema))
    again = {r[0]: r[1] for r in prediction.repeat_probability(changed, as_of, 30).collect()}
    assert known.keys() == {c for c, d in orders if d <= as_of} == again.keys()
    assert all(again[c] == pytest.approx(p) and 0 <= p <= 1 for c, p in known.items())

    quality = prediction.forecast_quality(scores, table, as_of, 30).first()
    bought = {c for c, d in orders if 0 < (d - as_of).days <= 30}
    pairs = [(known[a] > known[b]) + 0.5 * (known[a] == known[b]) for a in known if a in bought for b in known if b not in bought]
    assert quality["pairs_in_order"] == pytest.approx(sum(pairs) / len(pairs))
    assert quality["bought_again"] == pytest.approx(len(bought & known.keys()) / len(known))
    assert quality["pairs_in_order"] > 0.6


def test_scores_after_rows_were_observed(spark):
    seen = Observation("rows")
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 3
    days = [(f"c{i}", dt.date(2026, 1, 1) + dt.timedelta(days=i * k % 100)) for i in range(1, 60) for k in (1, 7, 11)]
    scores = prediction.repeat_probability(spark.createDataFrame(days, "customer_id string, order_date date"), dt.date(2026, 3, 20), 30).collect()
    assert scores and all(0 < r["buy_probability"] < 1 for r in scores)


def test_scores_without_examples(spark):
    table = spark.createDataFrame([("a", dt.date(2026, 6, 1))], "customer_id string, order_date date")
    assert [tuple(r) for r in prediction.repeat_probability(table, dt.date(2026, 6, 10), 30).collect()] == [("a", 0.0)]
    assert prediction.repeat_probability(table.limit(0), dt.date(2026, 6, 10), 30).count() == 0


def test_recommendations_meet_their_quality_bar(spark, sf001):
    table = customers.recommend_products(spark, sf001)
    report = spark.read.parquet(f"{table.inputFiles()[0].rsplit('/', 2)[0]}/quality").first()
    assert report["recommended_hits"] >= report["most_bought_hits"] / 2 > 0
    scores = customers.predict_repeat_buyers(spark, sf001)
    quality = spark.read.parquet(f"{scores.inputFiles()[0].rsplit('/', 2)[0]}/quality").first()
    assert quality["pairs_in_order"] >= 0.7 and abs(quality["mean_probability"] - quality["bought_again"]) <= 0.05


def test_recommendations_learn_from_stored_numbers(spark, sf001, monkeypatch):
    plans, recommend = [], prediction.recommend

    def noted(purchases, k):
        plans.append(purchases._jdf.queryExecution().optimizedPlan().toString())
        return recommend(purchases, k)

    monkeypatch.setattr(prediction, "recommend", noted)
    assert customers.recommend_products(spark, sf001).count()
    assert len(plans) == 2 and not any("Join" in p or "customer_id" in p for p in plans)


def test_roles_see_granted_regions_only(spark):
    rows = spark.createDataFrame([(i, r) for i, r in enumerate(["North", " north", "SOUTH", None, "East"])], "id int, region string")
    grants = [("a", "North"), ("a", " NORTH "), ("b", "South")]
    assert [[r["id"] for r in visible_rows(rows, "region", role, grants).collect()] for role in "abc"] == [[0, 1], [2], []]


@pytest.mark.parametrize(
    ("job", "sql"), [(customers.cohort_retention, customers.COHORT_RETENTION_SQL), (governance.publish_regional_orders, governance.REGIONAL_ORDERS_SQL)]
)
def test_jobs_equal_their_reference_sql(spark, duck, sf001, job, sql):
    assert_same_bag(rows_of(job(spark, sf001)), duck_rows(duck, sql))
