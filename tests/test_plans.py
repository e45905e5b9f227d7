"""Plan shape of the heavy jobs: no Python evaluation, pruned scans, pre-aggregated joins."""

from __future__ import annotations

import pytest

from emporium.plans import clickstream as ck
from emporium.plans import curation as cu
from emporium.plans import warehouse as wh


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [wh.revenue_by_category, wh.daily_revenue_by_category, cu.rule_violation_counts, ck.kpi_summary, ck.daily_activity],
)
def test_no_python_in_plan(spark, sf001, job):
    text = plan(job(spark, sf001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_revenue_scans_prune_columns(spark, sf001):
    text = plan(wh.revenue_by_category(spark, sf001))
    scans = [line for line in text.split("\n") if "FileScan" in line and "shop_order_items" in line]
    assert scans
    for line in scans:
        read = line.split("ReadSchema: ")[1]
        assert "unit_price" not in read and "discount_code" not in read and "line_total" in read


def test_silver_dedup_is_an_aggregate_not_a_window(spark, sf001):
    text = plan(ck.silver(spark, sf001))
    assert "Window" not in text
    assert "HashAggregate" in text or "SortAggregate" in text
