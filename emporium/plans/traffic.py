"""Website traffic: silver merged day by day, live counts, and analyses of sessions and customers.

Jobs take ``(spark, data_dir)``. The first two read the landed events as a stream, as they would a
bronze table that keeps growing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from emporium.config import new_run_dir
from emporium.operators import traffic
from emporium.plans.clickstream import SILVER_CLICKSTREAM_SQL, silver
from emporium.schemas import SHOP_CLICKSTREAM
from emporium.sources.tables import table_path
from emporium.streaming.live_traffic import count_new_events, traffic_by_window
from emporium.streaming.silver import merge_new_events, merge_report


def bronze_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    path = table_path(data_dir, SHOP_CLICKSTREAM)
    # As a pattern, since a stream takes any plain path for a folder, and the table may be one file.
    return spark.readStream.schema(spark.read.parquet(path).schema).parquet(f"{path}*")


def merge_silver_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each ingestion date's events into silver, oldest first; one row of counts per date."""
    run = new_run_dir(spark, "merge-silver")
    target = f"{run}/silver_clickstream"
    merge_new_events(bronze_stream(spark, data_dir), target, f"{run}/_checkpoints/silver")
    return merge_report(spark, target)


def live_traffic_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and active sessions per five-minute window and event type, once the stream is read."""
    run = new_run_dir(spark, "live-traffic")
    count_new_events(bronze_stream(spark, data_dir), f"{run}/traffic", f"{run}/_checkpoints/traffic")
    return traffic_by_window(spark, f"{run}/traffic")


def rolling_active_customers(spark: SparkSession, data_dir: str, windows: tuple[int, ...] = (7, 30)) -> DataFrame:
    """Store a summary of each date's customers, and answer weekly and monthly active customers from these alone."""
    root = f"{new_run_dir(spark, 'active-customers')}/daily_customers"
    traffic.store_daily_customers(silver(spark, data_dir), root, "0")
    return traffic.rolling_customers(traffic.stored_daily_customers(spark, root), windows)


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many sessions of each date get from search through click and cart to checkout."""
    return traffic.funnel(silver(spark, data_dir))


def traffic_anomalies(spark: SparkSession, data_dir: str, start=dt.date(2026, 7, 1), end=dt.date(2026, 7, 20), threshold: float = 3.5) -> DataFrame:
    """Hours with unusually few or many sessions, among all hours from ``start`` to ``end``."""
    return traffic.unusual_hours(silver(spark, data_dir), start, end, threshold)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named like the raw tables)
# ---------------------------------------------------------------------------

LIVE_TRAFFIC_BY_WINDOW_SQL = r"""
WITH parsed AS (
    SELECT session_id, customer_id, lower(trim(event_type)) AS event_type, lower(trim(page)) AS page,
           CASE WHEN regexp_full_match(event_ts, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                THEN TRY_CAST(event_ts AS TIMESTAMP) END AS event_ts
    FROM shop_clickstream
), events AS (
    SELECT DISTINCT * FROM parsed
    WHERE session_id IS NOT NULL AND customer_id IS NOT NULL AND event_ts IS NOT NULL
      AND event_type IN ('search', 'click', 'cart', 'checkout')
)
SELECT time_bucket(INTERVAL 5 MINUTE, event_ts) AS window_start, event_type,
       count(*) AS total_events, count(DISTINCT session_id) AS active_sessions
FROM events GROUP BY ALL
"""

# Silver after each ingestion date holds the keys seen up to then.
MERGE_SILVER_CLICKSTREAM_SQL = r"""
WITH parsed AS (
    SELECT session_id, CAST(ingestion_timestamp AT TIME ZONE 'UTC' AS DATE) AS run_date,
           customer_id IS NOT NULL AND coalesce(lower(trim(event_type)) IN ('search', 'click', 'cart', 'checkout'), false) AS valid,
           CASE WHEN regexp_full_match(event_ts, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                THEN TRY_CAST(event_ts AS TIMESTAMP) END AS event_ts
    FROM shop_clickstream
), keys AS (
    SELECT DISTINCT run_date, session_id, event_ts FROM parsed WHERE valid AND session_id IS NOT NULL AND event_ts IS NOT NULL
), marked AS (
    SELECT run_date, run_date = min(run_date) OVER (PARTITION BY session_id, event_ts) AS fresh FROM keys
), runs AS (
    SELECT run_date, count(*) FILTER (WHERE fresh) AS inserted_rows, count(*) FILTER (WHERE NOT fresh) AS replaced_rows FROM marked GROUP BY run_date
), read AS (SELECT run_date, count(*) AS bronze_records FROM parsed GROUP BY run_date)
SELECT run_date, bronze_records, coalesce(inserted_rows, 0) AS inserted_rows, coalesce(replaced_rows, 0) AS replaced_rows,
       CAST(sum(coalesce(inserted_rows, 0)) OVER (ORDER BY run_date) AS BIGINT) AS silver_records
FROM read LEFT JOIN runs USING (run_date)
"""

PURCHASE_FUNNEL_SQL = f"""
WITH s AS ({SILVER_CLICKSTREAM_SQL}),
t1 AS (SELECT session_id, min(event_ts) AS t FROM s WHERE event_type = 'search' GROUP BY ALL),
t2 AS (SELECT s.session_id, min(event_ts) AS t FROM s JOIN t1 ON s.session_id = t1.session_id AND event_ts > t WHERE event_type = 'click' GROUP BY ALL),
t3 AS (SELECT s.session_id, min(event_ts) AS t FROM s JOIN t2 ON s.session_id = t2.session_id AND event_ts > t WHERE event_type = 'cart' GROUP BY ALL),
t4 AS (SELECT s.session_id, min(event_ts) AS t FROM s JOIN t3 ON s.session_id = t3.session_id AND event_ts > t WHERE event_type = 'checkout' GROUP BY ALL),
starts AS (SELECT session_id, CAST(min(event_ts) AS DATE) AS session_date FROM s GROUP BY ALL),
steps AS (FROM (VALUES (1, 'search'), (2, 'click'), (3, 'cart'), (4, 'checkout')) v(step, event_type)),
reached AS (SELECT 1 AS step, session_id FROM t1 UNION ALL SELECT 2, session_id FROM t2 UNION ALL SELECT 3, session_id FROM t3 UNION ALL SELECT 4, session_id FROM t4)
SELECT session_date, step, event_type, count(reached.session_id) AS sessions
FROM starts CROSS JOIN steps LEFT JOIN reached USING (session_id, step) GROUP BY ALL
"""

TRAFFIC_ANOMALIES_SQL = f"""
WITH s AS ({SILVER_CLICKSTREAM_SQL}),
grid AS (SELECT CAST(d AS DATE) AS event_date, CAST(h AS INTEGER) AS event_hour
         FROM generate_series(DATE '2026-07-01', DATE '2026-07-20', INTERVAL 1 DAY) a(d), range(24) b(h)),
hours AS (SELECT event_date, event_hour, count(DISTINCT session_id) AS active_sessions FROM grid LEFT JOIN s USING (event_date, event_hour) GROUP BY ALL),
usual AS (SELECT event_hour, median(active_sessions) AS expected_sessions FROM hours GROUP BY ALL),
apart AS (SELECT *, active_sessions - expected_sessions AS deviation FROM hours JOIN usual USING (event_hour)),
spreads AS (SELECT event_hour, 1.4826 * median(abs(deviation)) AS spread FROM apart GROUP BY ALL)
SELECT event_date, event_hour, active_sessions, expected_sessions,
       CASE WHEN deviation < -3.5 * spread THEN 'drop' WHEN deviation > 3.5 * spread THEN 'spike' END AS anomaly
FROM apart JOIN spreads USING (event_hour)
"""

# Exact counts, which the estimates of rolling_active_customers come near.
ROLLING_ACTIVE_CUSTOMERS_SQL = f"""
WITH days AS (SELECT DISTINCT event_date, customer_id FROM ({SILVER_CLICKSTREAM_SQL})),
ends AS (SELECT DISTINCT event_date AS period_end FROM days), lengths AS (FROM (VALUES (7), (30)) v(window_days))
SELECT period_end, window_days, count(DISTINCT customer_id) AS active_customers
FROM ends CROSS JOIN lengths JOIN days ON event_date BETWEEN period_end - (window_days - 1) AND period_end GROUP BY ALL
"""
