"""Clickstream jobs: bronze audits, silver builds, gold tables and dashboard reports.

Bronze is the landed event table as ingestion leaves it (raw text values,
``source_file`` and ``ingestion_timestamp``).  Reports over silver build it
lazily from bronze in the same plan; jobs that publish a table write it to a
fresh run folder and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from emporium.config import new_run_dir
from emporium.operators import clickstream as ck
from emporium.operators.clean import keep_latest
from emporium.operators.governance import export_share
from emporium.operators.profiling import null_counts, preview
from emporium.operators.quality import ExpectationFailed, observe_expectations, reconcile_counts
from emporium.schemas import SHOP_CLICKSTREAM, SILVER_COLUMNS
from emporium.sources.sinks import save_table
from emporium.sources.tables import read_table

# Day checked by the traffic alert, and its threshold.
ALERT_DAY = dt.date(2026, 7, 15)
ALERT_THRESHOLD = 100


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SHOP_CLICKSTREAM)


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver clickstream as a lazy plan over bronze."""
    return ck.cleanse_clickstream(bronze(spark, data_dir))


def publish_silver(bronze_df: DataFrame, path: str) -> dict[str, int]:
    """Write silver from bronze, replacing ``path``; returns rows in, out and removed.

    Both counts are observed during the single write.
    """
    obs_in, obs_out = Observation("bronze_in"), Observation("silver_out")
    counted = bronze_df.observe(obs_in, F.count(F.lit(1)).alias("n"))
    out = ck.cleanse_clickstream(counted).observe(obs_out, F.count(F.lit(1)).alias("n"))
    save_table(out, path)
    n_in, n_out = int(obs_in.get["n"]), int(obs_out.get["n"])
    return {"bronze_records": n_in, "silver_records": n_out, "removed_records": n_in - n_out}


# ---------------------------------------------------------------------------
# Silver
# ---------------------------------------------------------------------------


def silver_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish silver clickstream; returns the published rows."""
    run = new_run_dir(spark, "silver")
    counts = publish_silver(bronze(spark, data_dir), f"{run}/silver_clickstream")
    spark.createDataFrame([counts]).write.mode("append").parquet(f"{run}/silver_reconcile")
    return spark.read.parquet(f"{run}/silver_clickstream").select(*SILVER_COLUMNS)


def run_silver_expectations(bronze_df: DataFrame, target: str, staging: str) -> list[tuple[str, str, int]]:
    """Build silver without pre-filters and check the expectations on its output.

    Rows are written to ``staging`` while the violations are counted; only
    when no fail-action expectation is violated is the staging output moved
    into place at ``target``.  Otherwise ``ExpectationFailed`` carries the
    report and ``target`` keeps its earlier contents.
    """
    spark = bronze_df.sparkSession
    candidates = ck.expectation_candidates(bronze_df)
    checked, obs = observe_expectations(candidates, ck.SILVER_EXPECTATIONS)
    save_table(checked, staging)
    counts = obs.get
    report = [(e.name, e.action, int(counts[e.name])) for e in ck.SILVER_EXPECTATIONS]
    failed = [r for r in report if r[1] == "fail" and r[2] > 0]
    if failed:
        raise ExpectationFailed(f"expectations failed: {failed}", report)
    spark.read.parquet(staging).write.mode("overwrite").parquet(target)
    return report


def silver_clickstream_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expectation report of the unfiltered silver build: ``(expectation, action, failed_records)``.

    A fail-action violation stops the run before anything is published; the
    report is returned either way.
    """
    run = new_run_dir(spark, "silver-expectations")
    try:
        report = run_silver_expectations(bronze(spark, data_dir), f"{run}/silver_clickstream", f"{run}/_staging")
    except ExpectationFailed as err:
        report = err.report
    return spark.createDataFrame(report, "expectation string, action string, failed_records bigint")


def silver_reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in bronze, rows in silver and rows removed by cleansing."""
    b = bronze(spark, data_dir)
    return reconcile_counts(b, ck.cleanse_clickstream(b))


def silver_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count of every silver column."""
    return null_counts(silver(spark, data_dir), list(SILVER_COLUMNS))


def silver_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct customers and sessions, first and last event time of silver."""
    return ck.quality_summary(silver(spark, data_dir))


def table_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """First ``n`` silver rows by event time and session."""
    cols = [c for c in SILVER_COLUMNS if c != "processing_timestamp"]
    return preview(silver(spark, data_dir).select(*cols), n, ["event_ts", "session_id"])


# ---------------------------------------------------------------------------
# Bronze audits
# ---------------------------------------------------------------------------


def bronze_event_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest raw event-time text in bronze."""
    return ck.event_time_range(bronze(spark, data_dir))


def bronze_event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze events per raw event type, largest first."""
    return ck.event_summary(bronze(spark, data_dir))


def bronze_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze events per raw page value, largest first."""
    return ck.page_summary(bronze(spark, data_dir))


def keep_latest_event_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze deduplicated to the last-ingested copy per raw ``(session_id, event_ts)``."""
    b = bronze(spark, data_dir)
    return keep_latest(
        b,
        ["session_id", "event_ts"],
        "ingestion_timestamp",
        ["source_file", "customer_id", "event_type", "page", "device"],
    )


# ---------------------------------------------------------------------------
# Gold tables
# ---------------------------------------------------------------------------


def _publish(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = f"{new_run_dir(spark, 'gold')}/{name}"
    save_table(df, path)
    return spark.read.parquet(path)


def gold_daily_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish gold ``daily_events`` and return it in date order."""
    return _publish(spark, ck.daily_events(silver(spark, data_dir)), "daily_events").orderBy("event_date")


def gold_event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish gold ``event_summary`` and return it largest first."""
    out = _publish(spark, ck.event_summary(silver(spark, data_dir)), "event_summary")
    return out.orderBy(F.desc("total_events"), F.asc_nulls_last("event_type"))


def gold_page_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish gold ``page_summary`` and return it largest first."""
    out = _publish(spark, ck.page_summary(silver(spark, data_dir)), "page_summary")
    return out.orderBy(F.desc("page_visits"), F.asc_nulls_last("page"))


def gold_daily_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish gold ``daily_active_customers`` and return it in date order."""
    out = _publish(spark, ck.daily_active_customers(silver(spark, data_dir)), "daily_active_customers")
    return out.orderBy("event_date")


# ---------------------------------------------------------------------------
# Reports and dashboard tiles
# ---------------------------------------------------------------------------


def event_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event type's percentage of all silver events."""
    return ck.share_of_total(ck.event_summary(silver(spark, data_dir)))


def daily_traffic_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date-ordered daily events and active customers."""
    s = silver(spark, data_dir)
    return ck.trend(ck.daily_events(s), ck.daily_active_customers(s))


def top_pages(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most visited pages of the gold page summary."""
    return ck.top_pages(ck.page_summary(silver(spark, data_dir)), k)


def top_customers_by_events(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` customers with most silver events."""
    return ck.top_customers(silver(spark, data_dir), k)


def top_sessions_by_events(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` sessions with most silver events."""
    return ck.top_sessions(silver(spark, data_dir), k)


def clickstream_dashboard_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers, distinct sessions and events of silver."""
    return ck.kpi_summary(silver(spark, data_dir), with_active_days=False)


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers, distinct sessions, events and active days of silver."""
    return ck.kpi_summary(silver(spark, data_dir))


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date: events, distinct customers and distinct sessions."""
    return ck.daily_activity(silver(spark, data_dir))


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver events per hour of day."""
    return ck.hourly_activity(silver(spark, data_dir))


def avg_events_per_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean number of silver events per session."""
    return ck.avg_events_per_session(silver(spark, data_dir))


def traffic_alert(spark: SparkSession, data_dir: str, as_of=ALERT_DAY, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """Events on ``as_of`` and whether they fell below ``threshold``."""
    return ck.traffic_alert(ck.daily_events(silver(spark, data_dir)), as_of, threshold)


def partner_share_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export only the allow-listed ``daily_events`` table to a partner folder and read it back."""
    s = silver(spark, data_dir)
    tables = {
        "daily_events": ck.daily_events(s),
        "event_summary": ck.event_summary(s),
        "page_summary": ck.page_summary(s),
        "daily_active_customers": ck.daily_active_customers(s),
        "silver_clickstream": s,
    }
    root = f"{new_run_dir(spark, 'share')}/partner"
    export_share(tables, {"daily_events": ["event_date", "total_events"]}, root)
    return spark.read.parquet(f"{root}/daily_events").orderBy("event_date")


def bronze_duplicate_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows per landing date, and how many repeat an event of an earlier file."""
    return ck.replays_by_landing_date(bronze(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named like the raw tables)
# ---------------------------------------------------------------------------

# Silver clickstream: strict ISO parse, incomplete rows dropped, text
# normalised, allow-list, latest ingested copy per (session_id, event_ts).
SILVER_CLICKSTREAM_SQL = r"""
WITH parsed AS (
    SELECT session_id, customer_id,
           lower(trim(event_type)) AS event_type,
           CASE WHEN regexp_full_match(event_ts, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                THEN TRY_CAST(event_ts AS TIMESTAMP) END AS event_ts,
           lower(trim(page)) AS page, source_file, ingestion_timestamp
    FROM shop_clickstream
), kept AS (
    SELECT * FROM parsed
    WHERE session_id IS NOT NULL AND customer_id IS NOT NULL AND event_ts IS NOT NULL
      AND event_type IN ('search', 'click', 'cart', 'checkout')
    QUALIFY row_number() OVER (PARTITION BY session_id, event_ts
                               ORDER BY ingestion_timestamp DESC, source_file, customer_id, event_type, page) = 1
)
SELECT session_id, customer_id, event_type, event_ts,
       CAST(event_ts AS DATE) AS event_date, CAST(hour(event_ts) AS INTEGER) AS event_hour,
       page, source_file
FROM kept
"""

GOLD_DAILY_EVENTS_SQL = f"""
SELECT event_date, CAST(count(*) AS BIGINT) AS total_events
FROM ({SILVER_CLICKSTREAM_SQL}) s GROUP BY event_date ORDER BY event_date
"""

GOLD_EVENT_SUMMARY_SQL = f"""
SELECT event_type, CAST(count(*) AS BIGINT) AS total_events
FROM ({SILVER_CLICKSTREAM_SQL}) s GROUP BY event_type ORDER BY total_events DESC, event_type
"""

GOLD_PAGE_SUMMARY_SQL = f"""
SELECT page, CAST(count(*) AS BIGINT) AS page_visits
FROM ({SILVER_CLICKSTREAM_SQL}) s GROUP BY page ORDER BY page_visits DESC, page NULLS LAST
"""

GOLD_DAILY_ACTIVE_CUSTOMERS_SQL = f"""
SELECT event_date, CAST(count(DISTINCT customer_id) AS BIGINT) AS active_customers
FROM ({SILVER_CLICKSTREAM_SQL}) s GROUP BY event_date ORDER BY event_date
"""

DAILY_ACTIVITY_SQL = f"""
SELECT event_date, CAST(count(*) AS BIGINT) AS total_events,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers,
       CAST(count(DISTINCT session_id) AS BIGINT) AS unique_sessions
FROM ({SILVER_CLICKSTREAM_SQL}) s GROUP BY event_date
"""

HOURLY_ACTIVITY_SQL = f"""
SELECT event_hour, CAST(count(*) AS BIGINT) AS total_events
FROM ({SILVER_CLICKSTREAM_SQL}) s GROUP BY event_hour
"""

KPI_SUMMARY_SQL = f"""
SELECT CAST(count(DISTINCT customer_id) AS BIGINT) AS total_customers,
       CAST(count(DISTINCT session_id) AS BIGINT) AS total_sessions,
       CAST(count(*) AS BIGINT) AS total_events,
       CAST(count(DISTINCT event_date) AS BIGINT) AS active_days
FROM ({SILVER_CLICKSTREAM_SQL}) s
"""

DASHBOARD_HEADER_SQL = f"""
SELECT CAST(count(DISTINCT customer_id) AS BIGINT) AS total_customers,
       CAST(count(DISTINCT session_id) AS BIGINT) AS total_sessions,
       CAST(count(*) AS BIGINT) AS total_events
FROM ({SILVER_CLICKSTREAM_SQL}) s
"""

SILVER_QUALITY_SUMMARY_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total_records,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers,
       CAST(count(DISTINCT session_id) AS BIGINT) AS unique_sessions,
       min(event_ts) AS earliest_event, max(event_ts) AS latest_event
FROM ({SILVER_CLICKSTREAM_SQL}) s
"""

AVG_EVENTS_PER_SESSION_SQL = f"""
SELECT CAST(avg(n) AS DOUBLE) AS avg_events_per_session
FROM (SELECT session_id, count(*) AS n FROM ({SILVER_CLICKSTREAM_SQL}) s GROUP BY session_id) t
"""

TOP_CUSTOMERS_BY_EVENTS_SQL = f"""
SELECT customer_id, CAST(count(*) AS BIGINT) AS total_events
FROM ({SILVER_CLICKSTREAM_SQL}) s GROUP BY customer_id
ORDER BY total_events DESC, customer_id LIMIT 20
"""

TOP_SESSIONS_BY_EVENTS_SQL = f"""
SELECT session_id, CAST(count(*) AS BIGINT) AS events_in_session
FROM ({SILVER_CLICKSTREAM_SQL}) s GROUP BY session_id
ORDER BY events_in_session DESC, session_id LIMIT 20
"""

TOP_PAGES_SQL = f"""
SELECT page, CAST(count(*) AS BIGINT) AS page_visits
FROM ({SILVER_CLICKSTREAM_SQL}) s GROUP BY page
ORDER BY page_visits DESC, page NULLS LAST LIMIT 10
"""

EVENT_TYPE_SHARE_SQL = f"""
WITH g AS (SELECT event_type, count(*) AS total_events FROM ({SILVER_CLICKSTREAM_SQL}) s GROUP BY event_type)
SELECT event_type, CAST(total_events AS BIGINT) AS total_events,
       CAST(round(CAST(total_events AS DECIMAL(38, 10)) * 100 / (SELECT sum(total_events) FROM g), 2) AS DOUBLE) AS percentage
FROM g ORDER BY total_events DESC, event_type
"""

DAILY_TRAFFIC_TREND_SQL = f"""
SELECT event_date, CAST(count(*) AS BIGINT) AS total_events,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS active_customers
FROM ({SILVER_CLICKSTREAM_SQL}) s GROUP BY event_date ORDER BY event_date
"""

TRAFFIC_ALERT_SQL = f"""
SELECT DATE '2026-07-15' AS as_of, CAST(count(*) AS BIGINT) AS today_events, count(*) < 100 AS alert
FROM ({SILVER_CLICKSTREAM_SQL}) s WHERE event_date = DATE '2026-07-15'
"""

SILVER_RECONCILE_COUNTS_SQL = f"""
SELECT CAST((SELECT count(*) FROM shop_clickstream) AS BIGINT) AS bronze_records,
       CAST((SELECT count(*) FROM ({SILVER_CLICKSTREAM_SQL}) s) AS BIGINT) AS silver_records,
       CAST((SELECT count(*) FROM shop_clickstream) - (SELECT count(*) FROM ({SILVER_CLICKSTREAM_SQL}) s) AS BIGINT) AS removed_records
"""

BRONZE_EVENT_TYPE_COUNTS_SQL = """
SELECT event_type, CAST(count(*) AS BIGINT) AS total_events
FROM shop_clickstream GROUP BY event_type ORDER BY total_events DESC, event_type NULLS LAST
"""

BRONZE_PAGE_COUNTS_SQL = """
SELECT page, CAST(count(*) AS BIGINT) AS page_visits
FROM shop_clickstream GROUP BY page ORDER BY page_visits DESC, page NULLS LAST
"""

BRONZE_EVENT_TIME_RANGE_SQL = """
SELECT min(event_ts COLLATE "binary") AS earliest_event, max(event_ts COLLATE "binary") AS latest_event FROM shop_clickstream
"""

BRONZE_DUPLICATE_REPLAYS_SQL = r"""
WITH b AS (SELECT *, row(session_id, customer_id, event_type, event_ts, page, device) AS event FROM shop_clickstream),
f AS (SELECT DISTINCT event, source_file, ingestion_timestamp FROM b)
SELECT TRY_CAST(NULLIF(regexp_extract(source_file, '(?:^|/)(\d{4}-\d{2}-\d{2})(?:/|$)', 1), '') AS DATE) AS landing_date,
       count(*) AS total_records,
       count(*) FILTER (WHERE EXISTS (FROM f WHERE f.event IS NOT DISTINCT FROM b.event
           AND f.source_file IS DISTINCT FROM b.source_file AND f.ingestion_timestamp < b.ingestion_timestamp)) AS replayed_records
FROM b GROUP BY landing_date
"""

TABLE_PREVIEW_SQL = f"SELECT * FROM ({SILVER_CLICKSTREAM_SQL}) s ORDER BY event_ts, session_id LIMIT 20"
