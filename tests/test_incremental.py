"""Incremental curation reads a drop once and sends its keys to what was curated before."""

from __future__ import annotations

from emporium.operators.quality import DEFAULT_RULES, FAILED_RULE, apply_rules, failed_rows, rules_for_table, with_row_id
from emporium.streaming import incremental
from emporium.streaming.incremental import keys_met, keys_to_check, parents_first


def test_curated_rows_stay_in_place_for_a_small_drop(spark):
    curated = spark.range(2_000).selectExpr("concat('O', id) as order_id")
    drop = spark.createDataFrame([("O7",), ("O7",), ("new",), (None,)], "order_id string")
    met = keys_met(curated, "order_id", drop, "order_id")
    plan = met._jdf.queryExecution().executedPlan().toString()
    assert [r[0] for r in met.collect()] == ["O7"]
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    met.unpersist()


def test_drops_with_too_many_keys_to_send_meet_the_same_keys(spark, monkeypatch):
    monkeypatch.setattr(incremental, "sized_broadcast", lambda df: df)
    curated = spark.range(2_000).selectExpr("concat('O', id) as order_id")
    drop = spark.range(1_990, 2_010).selectExpr("concat('O', id) as customer")
    met = keys_met(curated, "order_id", drop, "customer")
    assert {r[0] for r in met.collect()} == {f"O{i}" for i in range(1_990, 2_000)}
    met.unpersist()


def test_stored_rows_fail_the_same_rules(spark):
    rows = [("a", "c1"), ("a", "c1"), ("b", "c2"), ("seen", "c1"), (None, "c1"), ("d", None), ("e", "c1")]
    df = with_row_id(spark.createDataFrame(rows, "order_id string, customer_id string").coalesce(1)).persist()
    refs = {"customers": spark.createDataFrame([("c1",)], "customer_id string")}
    prior = {"order_id": spark.createDataFrame([("seen",)], "order_id string")}
    rules = rules_for_table(DEFAULT_RULES, "orders")
    tags = [sorted(map(str, apply_rules(df, rules, refs, prior, stored=s).select("order_id", FAILED_RULE).collect())) for s in (False, True)]
    df.unpersist()
    assert tags[0] == tags[1]
    assert sum("failed_rule=None" not in t for t in tags[1]) == 5


def test_only_columns_with_a_rule_are_exchanged(spark):
    rows = [("a", "c1", "x"), ("a", "c1", "y"), (None, "c1", "z"), ("d", "c9", "z")]
    df = with_row_id(spark.createDataFrame(rows, "order_id string, customer_id string, wide_note string").coalesce(1))
    refs = {"customers": spark.createDataFrame([("c1",)], "customer_id string")}
    failed = failed_rows(df, rules_for_table(DEFAULT_RULES, "orders"), refs)
    plan = failed._jdf.queryExecution().optimizedPlan().toString()
    found = {r.wide_note: r.failed_rule for r in df.join(failed, "_row_id").where("order_id is not null").collect()}
    joins = [line for line in plan.splitlines() if "Project" in line or "Aggregate" in line]
    assert found == {"y": "Uniqueness:order_id", "z": "ReferentialIntegrity:customer_id"}
    assert joins and not any("wide_note" in line for line in joins)


def test_many_curated_keys_are_narrowed_to_those_of_the_rows(spark, monkeypatch):
    monkeypatch.setattr(incremental, "FEW_KEYS", 10)
    rows = spark.createDataFrame([("O7",), (None,)], "parent string")
    for held, expected in ((8, 8), (2_000, 1)):
        keys = keys_to_check(spark.range(held).selectExpr("concat('O', id) as order_id"), "order_id", rows, "parent")
        assert keys.count() == expected
        keys.unpersist()


def test_entities_wait_only_for_their_parents():
    assert parents_first(DEFAULT_RULES) == [["customers", "products"], ["orders", "order_items"]]
