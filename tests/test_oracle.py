"""Jobs against independent DuckDB SQL over the same tables (sf0.01)."""

from __future__ import annotations

import pytest

from conftest import assert_same_bag, duck_rows, rows_of
from emporium.plans import clickstream as ck
from emporium.plans import curation as cu
from emporium.plans import customers as cs
from emporium.plans import profiling as pf
from emporium.plans import sources as sc
from emporium.plans import warehouse as wh

CASES = {
    "revenue_by_category": (wh.revenue_by_category, wh.REVENUE_BY_CATEGORY_SQL, True),
    "revenue_by_category_on_day": (wh.revenue_by_category_on_day, wh.REVENUE_BY_CATEGORY_ON_DAY_SQL, True),
    "revenue_by_category_from_summary": (wh.revenue_by_category_from_summary, wh.REVENUE_BY_CATEGORY_FROM_SUMMARY_SQL, True),
    "daily_revenue_by_category": (wh.daily_revenue_by_category, wh.DAILY_REVENUE_BY_CATEGORY_SQL, False),
    "build_fact_order_items": (wh.build_fact_order_items, wh.BUILD_FACT_ORDER_ITEMS_SQL, False),
    "order_volume_by_day": (wh.order_volume_by_day, wh.ORDER_VOLUME_BY_DAY_SQL, False),
    "top_categories_by_line_total": (wh.top_categories_by_line_total, wh.TOP_CATEGORIES_BY_LINE_TOTAL_SQL, True),
    "orders_with_known_customer": (cu.orders_with_known_customer, cu.ORDERS_WITH_KNOWN_CUSTOMER_SQL, False),
    "order_items_unknown_product": (cu.order_items_unknown_product, cu.ORDER_ITEMS_UNKNOWN_PRODUCT_SQL, False),
    "customer_key_overlap": (cu.customer_key_overlap, cu.CUSTOMER_KEY_OVERLAP_SQL, False),
    "rule_violation_counts": (cu.rule_violation_counts, cu.RULE_VIOLATION_COUNTS_SQL, False),
    "gold_daily_events": (ck.gold_daily_events, ck.GOLD_DAILY_EVENTS_SQL, True),
    "gold_event_summary": (ck.gold_event_summary, ck.GOLD_EVENT_SUMMARY_SQL, True),
    "gold_page_summary": (ck.gold_page_summary, ck.GOLD_PAGE_SUMMARY_SQL, True),
    "gold_daily_active_customers": (ck.gold_daily_active_customers, ck.GOLD_DAILY_ACTIVE_CUSTOMERS_SQL, True),
    "daily_activity": (ck.daily_activity, ck.DAILY_ACTIVITY_SQL, False),
    "hourly_activity": (ck.hourly_activity, ck.HOURLY_ACTIVITY_SQL, False),
    "kpi_summary": (ck.kpi_summary, ck.KPI_SUMMARY_SQL, False),
    "clickstream_dashboard_header": (ck.clickstream_dashboard_header, ck.DASHBOARD_HEADER_SQL, False),
    "silver_quality_summary": (ck.silver_quality_summary, ck.SILVER_QUALITY_SUMMARY_SQL, False),
    "avg_events_per_session": (ck.avg_events_per_session, ck.AVG_EVENTS_PER_SESSION_SQL, False),
    "top_customers_by_events": (ck.top_customers_by_events, ck.TOP_CUSTOMERS_BY_EVENTS_SQL, True),
    "top_sessions_by_events": (ck.top_sessions_by_events, ck.TOP_SESSIONS_BY_EVENTS_SQL, True),
    "top_pages": (ck.top_pages, ck.TOP_PAGES_SQL, True),
    "event_type_share": (ck.event_type_share, ck.EVENT_TYPE_SHARE_SQL, True),
    "daily_traffic_trend": (ck.daily_traffic_trend, ck.DAILY_TRAFFIC_TREND_SQL, True),
    "traffic_alert": (ck.traffic_alert, ck.TRAFFIC_ALERT_SQL, False),
    "silver_reconcile_counts": (ck.silver_reconcile_counts, ck.SILVER_RECONCILE_COUNTS_SQL, False),
    "bronze_event_type_counts": (ck.bronze_event_type_counts, ck.BRONZE_EVENT_TYPE_COUNTS_SQL, False),
    "bronze_page_counts": (ck.bronze_page_counts, ck.BRONZE_PAGE_COUNTS_SQL, False),
    "bronze_event_time_range": (ck.bronze_event_time_range, ck.BRONZE_EVENT_TIME_RANGE_SQL, False),
    "bronze_duplicate_replays": (ck.bronze_duplicate_replays, ck.BRONZE_DUPLICATE_REPLAYS_SQL, False),
    "products_bought_together": (wh.products_bought_together, wh.PRODUCTS_BOUGHT_TOGETHER_SQL, False),
    "build_customer_history": (cs.build_customer_history, cs.CUSTOMER_HISTORY_SQL, False),
    "customer_segments": (cs.customer_segments, cs.CUSTOMER_SEGMENTS_SQL, False),
    "link_orders_to_sessions": (cs.link_orders_to_sessions, cs.ORDERS_WITH_SESSIONS_SQL, False),
    "table_row_counts": (pf.table_row_counts, pf.TABLE_ROW_COUNTS_SQL, False),
    "duplicate_row_count": (pf.duplicate_row_count, pf.DUPLICATE_ROW_COUNT_SQL, False),
    "invalid_item_counts": (pf.invalid_item_counts, pf.INVALID_ITEM_COUNTS_SQL, False),
    "product_price_range": (pf.product_price_range, pf.PRODUCT_PRICE_RANGE_SQL, False),
    "null_rates": (pf.null_rates, pf.NULL_RATES_SQL, False),
    "null_map_by_drop": (pf.null_map_by_drop, pf.NULL_MAP_BY_DROP_SQL, False),
    "list_drop_partitions": (sc.list_drop_partitions, sc.LIST_DROP_PARTITIONS_SQL, False),
    "load_error_report": (sc.load_error_report, sc.LOAD_ERROR_REPORT_SQL, False),
    "table_preview": (ck.table_preview, ck.TABLE_PREVIEW_SQL, True),
    "partner_share_export": (ck.partner_share_export, ck.GOLD_DAILY_EVENTS_SQL, True),
    "items_with_category": (wh.items_with_category, wh.ITEMS_WITH_CATEGORY_SQL, False),
    "build_dim_product": (wh.build_dim_product, wh.BUILD_DIM_PRODUCT_SQL, False),
    "build_dim_customer": (wh.build_dim_customer, wh.BUILD_DIM_CUSTOMER_SQL, False),
    "describe_line_total": (pf.describe_line_total, pf.DESCRIBE_LINE_TOTAL_SQL, False),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, sf001, duck, name):
    job, sql, ordered = CASES[name]
    actual = rows_of(job(spark, sf001))
    expected = duck_rows(duck, sql)
    if ordered:
        assert actual == expected
    else:
        assert_same_bag(actual, expected)


def test_approximate_customers_come_near_the_exact_counts(spark, sf001, duck):
    exact, found = dict(duck_rows(duck, pf.DISTINCT_CUSTOMERS_SQL)), dict(rows_of(pf.approx_distinct_customers(spark, sf001)))
    assert found.keys() == exact.keys() and all(found[t] == pytest.approx(n, rel=0.05) for t, n in exact.items())
