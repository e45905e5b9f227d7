"""Quality rules on small hand-built tables, odd rows included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from emporium.operators.quality import (
    FAILED_RULE,
    Rule,
    apply_rules,
    check_completeness,
    key_overlap,
    matching_rows,
    orphan_rows,
    quality_score,
    referential_integrity_check,
    rules_for_table,
    uniqueness_check,
)
from emporium.plans.curation import process_table


def test_completeness_quarantines_rows_with_any_null(spark):
    df = spark.createDataFrame([(1, 1), (1, None), (None, None)], "a int, b int")
    valid, bad = check_completeness(df, ["a", "b"])
    assert valid.count() == 1 and bad.count() == 2


def test_completeness_rejects_unknown_column(spark):
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(ValueError):
        check_completeness(df, ["a", "missing"])


def test_uniqueness_keeps_one_copy_whatever_the_partitioning(spark):
    df = spark.createDataFrame([("k", "x"), ("k", "y"), ("k", "z"), ("m", "w")], "key string, v string")
    for parts in (1, 3):
        valid, bad = uniqueness_check(df.repartition(parts), "key")
        assert valid.where("key = 'k'").count() == 1
        assert bad.count() == 2


def test_uniqueness_keeps_one_of_exact_copies(spark):
    df = spark.createDataFrame([("k", "x")] * 5, "key string, v string")
    valid, bad = uniqueness_check(df, "key")
    assert valid.count() == 1 and bad.count() == 4


def test_referential_integrity_nulls_and_repeated_parents(spark):
    parent = spark.createDataFrame([("A",), ("A",)], "k string")
    child = spark.createDataFrame([("A",), ("B",), (None,)], "k string")
    valid, bad = referential_integrity_check(child, "k", parent, "k")
    assert [r.k for r in valid.collect()] == ["A"]
    assert sorted(str(r.k) for r in bad.collect()) == ["B", "None"]


def test_rejected_row_cannot_push_out_a_good_copy(spark):
    df = spark.createDataFrame([(1, None), (1, "x")], "k int, v string")
    rules = [Rule("t", "Completeness", "v"), Rule("t", "Uniqueness", "k")]
    tagged = apply_rules(df, rules)
    valid = tagged.where(F.col(FAILED_RULE).isNull()).collect()
    assert [(r.k, r.v) for r in valid] == [(1, "x")]


def test_unknown_check_is_an_error():
    with pytest.raises(ValueError):
        rules_for_table([Rule("t", "Freshness", "ts")], "t")


def test_quality_score_of_empty_table_is_100(spark):
    df = spark.createDataFrame([], "k int").withColumn(FAILED_RULE, F.lit(None).cast("string"))
    row = quality_score(df, "t").first()
    assert (row.valid_rows, row.quarantined_rows, row.quality_score) == (0, 0, 100.0)


def test_valid_plus_quarantine_is_the_input_bag(spark):
    df = spark.createDataFrame(
        [("o1", "c1"), ("o1", "c1"), (None, "c1"), ("o2", None), ("o3", "zz"), ("o4", "c2")], "order_id string, customer_id string"
    )
    customers = spark.createDataFrame([("c1",), ("c2",)], "customer_id string")
    rules = [
        Rule("orders", "Completeness", "order_id"),
        Rule("orders", "Uniqueness", "order_id"),
        Rule("orders", "ReferentialIntegrity", "customer_id", "customers.customer_id"),
    ]
    tagged = apply_rules(df, rules, {"customers": customers})
    counts = {r[0]: r[1] for r in tagged.groupBy(FAILED_RULE).count().collect()}
    assert counts == {
        None: 2,
        "Completeness:order_id": 1,
        "Uniqueness:order_id": 1,
        "ReferentialIntegrity:customer_id": 2,
    }
    assert sum(counts.values()) == df.count()


def test_semi_and_anti_joins_partition_the_child(spark):
    parent = spark.createDataFrame([("A",), ("A",), (None,)], "k string")
    child = spark.createDataFrame([("A", 1), ("A", 1), ("B", 2), (None, 3)], "k string, v int")
    known, unknown = matching_rows(child, parent, "k"), orphan_rows(child, parent, "k")
    assert known.count() == 2 and unknown.count() == 2


def test_key_overlap_matches_null_with_null(spark):
    a = spark.createDataFrame([("x",), (None,), ("y",)], "c string")
    b = spark.createDataFrame([("x",), (None,)], "c string")
    assert sorted(str(r.c) for r in key_overlap(a, b, "c").collect()) == ["None", "x"]


def test_process_table_blanks_dedup_and_required(spark):
    df = spark.createDataFrame(
        [("1", "a", "e"), ("1", "a", "e"), ("2", "", "e"), (None, "b", "e"), (None, "c", "e")], "id string, name string, email string"
    )
    row = process_table(df, ["id"], ["id", "name", "email"], "t").first()
    assert (row.valid_rows, row.quarantined_rows) == (1, 2)
    with pytest.raises(ValueError):
        process_table(df, ["id"], ["id", "missing"], "t")
