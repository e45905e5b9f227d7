"""Clickstream medallion: silver cleansing, gold aggregates and dashboard tiles.

Silver keeps one row per ``(session_id, event_ts)``: the copy ingested last.
The choice is an aggregation (see ``clean.keep_latest``), so a replayed or
very busy session never has to fit in one task.  Gold tables are plain
group-bys with map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.parsing import parse_iso_timestamp
from emporium.functions.paths import landing_date_from_path
from emporium.operators.clean import (
    add_audit_columns,
    conform,
    derive_time_parts,
    drop_null_rows,
    filter_allowed,
    keep_latest,
    normalize_text,
)
from emporium.operators.quality import Expectation
from emporium.schemas import ALLOWED_EVENT_TYPES, SILVER_COLUMNS

# Expectations checked on the output of the expectation-based silver build.
SILVER_EXPECTATIONS = (
    Expectation("valid_customer", "customer_id IS NOT NULL", "warn"),
    Expectation("valid_page", "page IS NOT NULL", "drop"),
    Expectation("valid_event_type", "event_type IN ('search', 'click', 'cart', 'checkout')", "fail"),
)

# Columns that break ties between copies of one event ingested at the same time.
_COPY_TIEBREAK = ("source_file", "customer_id", "event_type", "page")


def _parsed(bronze: DataFrame) -> DataFrame:
    return bronze.select(
        "session_id",
        "customer_id",
        "event_type",
        parse_iso_timestamp("event_ts", require_time=True).alias("event_ts"),
        "page",
        "source_file",
        "ingestion_timestamp",
    )


def latest_copies(df: DataFrame) -> DataFrame:
    """One row per ``(session_id, event_ts)``: the latest ingestion, ties by the remaining columns."""
    return keep_latest(df, ["session_id", "event_ts"], "ingestion_timestamp", list(_COPY_TIEBREAK))


def cleanse_clickstream(
    bronze: DataFrame,
    allowed: Sequence[str] = ALLOWED_EVENT_TYPES,
    aliases: dict[str, str] | None = None,
    now=None,
) -> DataFrame:
    """Bronze to silver: parse times, drop incomplete rows, normalise, allow-list, deduplicate, derive.

    Malformed times are parsed to NULL first and then dropped with the other
    incomplete rows.  NULL pages are kept.  ``now`` fixes the processing
    time (tests); by default it is the run time.
    """
    df = _parsed(bronze)
    df = drop_null_rows(df, ["session_id", "customer_id", "event_ts"])
    df = normalize_text(df, ["event_type", "page"])
    df = filter_allowed(df, "event_type", allowed, aliases)
    df = latest_copies(df)
    df = derive_time_parts(df, "event_ts")
    df = add_audit_columns(df, now=now)
    return conform(df, SILVER_COLUMNS)


def expectation_candidates(bronze: DataFrame, now=None) -> DataFrame:
    """Silver candidates without pre-filters: parsed, normalised, latest copy per event.

    NULL session ids and times are values of their own here.
    """
    df = normalize_text(_parsed(bronze), ["event_type", "page"])
    df = latest_copies(df)
    df = derive_time_parts(df, "event_ts")
    df = add_audit_columns(df, now=now)
    return conform(df, SILVER_COLUMNS)


# ---------------------------------------------------------------------------
# Gold tables
# ---------------------------------------------------------------------------


def daily_events(silver: DataFrame) -> DataFrame:
    """``(event_date, total_events)`` for every date with events."""
    return silver.groupBy("event_date").agg(F.count(F.lit(1)).alias("total_events"))


def event_summary(df: DataFrame) -> DataFrame:
    """``(event_type, total_events)``, largest first; NULL is a group of its own."""
    return (
        df.groupBy("event_type")
        .agg(F.count(F.lit(1)).alias("total_events"))
        .orderBy(F.desc("total_events"), F.asc_nulls_last("event_type"))
    )


def page_summary(df: DataFrame) -> DataFrame:
    """``(page, page_visits)``, largest first; NULL page is a group of its own."""
    return (
        df.groupBy("page")
        .agg(F.count(F.lit(1)).alias("page_visits"))
        .orderBy(F.desc("page_visits"), F.asc_nulls_last("page"))
    )


def daily_active_customers(silver: DataFrame) -> DataFrame:
    """``(event_date, active_customers)`` with an exact distinct count."""
    return silver.groupBy("event_date").agg(F.countDistinct("customer_id").alias("active_customers"))


# ---------------------------------------------------------------------------
# Activity reports and dashboard tiles
# ---------------------------------------------------------------------------


def daily_activity(silver: DataFrame) -> DataFrame:
    """Per date: events, distinct customers and distinct sessions."""
    return silver.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.countDistinct("customer_id").alias("unique_customers"),
        F.countDistinct("session_id").alias("unique_sessions"),
    )


def hourly_activity(silver: DataFrame) -> DataFrame:
    """Events per hour of day across all dates."""
    return silver.groupBy("event_hour").agg(F.count(F.lit(1)).alias("total_events"))


def event_time_range(bronze: DataFrame, col: str = "event_ts") -> DataFrame:
    """Earliest and latest raw event-time text (binary text order; NULL ignored)."""
    return bronze.agg(F.min(col).alias("earliest_event"), F.max(col).alias("latest_event"))


def quality_summary(silver: DataFrame) -> DataFrame:
    """Rows, distinct customers and sessions, first and last event time."""
    return silver.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.countDistinct("customer_id").alias("unique_customers"),
        F.countDistinct("session_id").alias("unique_sessions"),
        F.min("event_ts").alias("earliest_event"),
        F.max("event_ts").alias("latest_event"),
    )


def kpi_summary(silver: DataFrame, with_active_days: bool = True) -> DataFrame:
    """Distinct customers, distinct sessions, events and (optionally) active days."""
    aggs = [
        F.countDistinct("customer_id").alias("total_customers"),
        F.countDistinct("session_id").alias("total_sessions"),
        F.count(F.lit(1)).alias("total_events"),
    ]
    if with_active_days:
        aggs.append(F.countDistinct("event_date").alias("active_days"))
    return silver.agg(*aggs)


def avg_events_per_session(silver: DataFrame) -> DataFrame:
    """Mean of the per-session event counts; NULL for empty silver."""
    per_session = silver.groupBy("session_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_session.agg(F.avg("_n").cast("double").alias("avg_events_per_session"))


def traffic_alert(daily: DataFrame, as_of, threshold: int = 100) -> DataFrame:
    """Events on ``as_of`` (0 when the date has no row) and whether they fell below ``threshold``."""
    day = F.lit(as_of).cast("date")
    today = daily.where(F.col("event_date") == day).agg(
        F.coalesce(F.sum("total_events"), F.lit(0)).cast("long").alias("today_events")
    )
    return today.select(day.alias("as_of"), "today_events", (F.col("today_events") < threshold).alias("alert"))


def share_of_total(summary: DataFrame, count_col: str = "total_events", out_col: str = "percentage") -> DataFrame:
    """Each row's percentage of the column total, rounded half up to two places.

    The total is a one-row aggregate joined to every row, so no window
    gathers the rows in one partition.
    """
    total = summary.agg(F.sum(count_col).alias("_total"))
    pct = F.round(
        F.col(count_col).cast("decimal(20,0)") * F.lit(100) / F.col("_total").cast("decimal(20,0)"), 2
    ).cast("double")
    return (
        summary.crossJoin(total)
        .select(*summary.columns, pct.alias(out_col))
        .orderBy(F.desc(count_col), *[F.asc_nulls_last(c) for c in summary.columns if c != count_col])
    )


def trend(daily: DataFrame, active: DataFrame) -> DataFrame:
    """Date-ordered daily events and active customers."""
    return daily.join(active, "event_date", "inner").select(
        "event_date", "total_events", "active_customers"
    ).orderBy("event_date")


def top_pages(summary: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most visited pages; ties by page, NULL last."""
    return summary.orderBy(F.desc("page_visits"), F.asc_nulls_last("page")).limit(k).select("page", "page_visits")


def top_by_events(silver: DataFrame, key: str, out_col: str, k: int = 20) -> DataFrame:
    """The ``k`` keys with most rows; ties by key ascending."""
    return (
        silver.groupBy(key)
        .agg(F.count(F.lit(1)).alias(out_col))
        .orderBy(F.desc(out_col), F.asc_nulls_last(key))
        .limit(k)
    )


def top_customers(silver: DataFrame, k: int = 20) -> DataFrame:
    return top_by_events(silver, "customer_id", "total_events", k)


def top_sessions(silver: DataFrame, k: int = 20) -> DataFrame:
    return top_by_events(silver, "session_id", "events_in_session", k)


def replays_by_landing_date(bronze: DataFrame) -> DataFrame:
    """Rows per landing date, and how many of them repeat an event that an earlier file already had.

    Copies within a file are counted first, so the window over an event holds one row per file.
    The earliest file, and the earliest other one, tell for each copy whether another came before.
    """
    event = ["session_id", "customer_id", "event_type", "event_ts", "page", "device"]
    copies = bronze.groupBy(*event, "source_file", "ingestion_timestamp").agg(F.count(F.lit(1)).alias("_n"))
    same = Window.partitionBy(*event)
    time, file = F.col("ingestion_timestamp"), F.col("source_file")
    seen = copies.withColumn("_first", F.min(F.when(time.isNotNull(), F.struct(time.alias("ts"), file.alias("file")))).over(same))
    other = ~file.eqNullSafe(F.col("_first.file"))
    seen = seen.withColumn("_other", F.min(F.when(other, time)).over(same))
    replayed = F.coalesce(time > F.when(other, F.col("_first.ts")).otherwise(F.col("_other")), F.lit(False))
    return seen.groupBy(landing_date_from_path("source_file").alias("landing_date")).agg(
        F.sum("_n").alias("total_records"), F.sum(F.when(replayed, F.col("_n")).otherwise(0)).alias("replayed_records")
    )
