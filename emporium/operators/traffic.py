"""Traffic analyses over silver clickstream: rolling active customers, purchase funnel, unusual hours."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.sources.upserts import read_upserted, upsert

FUNNEL = ("search", "click", "cart", "checkout")
# 2**14 registers: counts are within about 1 % in two of three cases, for 16 KB a day.
SKETCH_BITS = 14
SUMMARY = "event_date date, customers binary, event_month string"
# Turns the median deviation of normally distributed values into their standard deviation.
SPREAD = 1.4826


# ---------------------------------------------------------------------------
# Active customers over any range of dates
# ---------------------------------------------------------------------------


def daily_customers(silver: DataFrame) -> DataFrame:
    """One sketch of the distinct customers per event date; sketches of several dates can be united."""
    # Hashed first, since sketches pass over empty text.
    sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), F.lit(SKETCH_BITS))
    return silver.groupBy("event_date").agg(sketch.alias("customers")).withColumn("event_month", F.date_format("event_date", "yyyy-MM"))


def store_daily_customers(silver: DataFrame, root: str, step: str) -> None:
    """Bring the stored summaries up to date for the event dates in ``silver``; others stay as they are.

    Each of these dates has to be in ``silver`` as a whole. After late events, that is the dates that
    a merge has touched.
    """
    upsert(daily_customers(silver), root, step, ["event_date"], "event_month")


def stored_daily_customers(spark, root: str) -> DataFrame:
    return read_upserted(spark, root, spark.createDataFrame([], SUMMARY).schema, "event_month")


def customers_between(daily: DataFrame, start, end) -> int:
    """Distinct customers active on any date from ``start`` to ``end``, estimated from the daily summaries."""
    days = daily.where(F.col("event_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return days.agg(F.hll_sketch_estimate(F.hll_union_agg("customers"))).first()[0] or 0


def rolling_customers(daily: DataFrame, windows: Sequence[int]) -> DataFrame:
    """For every date and window length, the distinct customers of the window ending there.

    Each day's summary is sent to the windows it lies in; the events are not read.
    """
    ends = daily.select(F.col("event_date").alias("period_end"))
    lengths = F.explode(F.array(*map(F.lit, windows))).alias("window_days")
    spread = daily.select("event_date", "customers", lengths)
    spread = spread.select("customers", "window_days", F.explode(F.expr("sequence(event_date, date_add(event_date, window_days - 1))")).alias("period_end"))
    united = spread.join(ends, "period_end", "left_semi").groupBy("period_end", "window_days").agg(F.hll_union_agg("customers").alias("customers"))
    return united.select("period_end", "window_days", F.hll_sketch_estimate("customers").alias("active_customers"))


# ---------------------------------------------------------------------------
# Purchase funnel
# ---------------------------------------------------------------------------


def steps_reached(silver: DataFrame, steps: Sequence[str] = FUNNEL) -> DataFrame:
    """``session_id``, ``session_date`` (of its first event) and ``reached``: how many ``steps`` it took in order.

    An hour of a session is looked at as a unit: for each number of steps reached before, it tells
    the number reached after. A session then only strings its hours together, so that even an
    endless one is spread over many tasks. Times are unique within a session.
    """
    number = F.coalesce(*(F.when(F.col("event_type") == s, i + 1) for i, s in enumerate(steps)), F.lit(0))
    events = F.array_sort(F.collect_list(F.when(number > 0, F.struct("event_ts", number.alias("step")))))
    hours = silver.groupBy("session_id", F.date_trunc("hour", "event_ts").alias("hour")).agg(F.min("event_ts").alias("first"), events.alias("events"))
    start = F.array(*(F.lit(i) for i in range(len(steps) + 1)))
    after = F.aggregate("events", start, lambda reached, e: F.transform(reached, lambda r: r + (r + 1 == e["step"]).cast("int")))
    hours = hours.select("session_id", "first", F.struct("hour", after.alias("after")).alias("hour"))
    sessions = hours.groupBy("session_id").agg(F.min("first").alias("first"), F.array_sort(F.collect_list("hour")).alias("hours"))
    reached = F.aggregate("hours", F.lit(0), lambda reached, hour: F.get(hour["after"], reached))
    return sessions.select("session_id", F.to_date("first").alias("session_date"), reached.alias("reached"))


def funnel(silver: DataFrame, steps: Sequence[str] = FUNNEL) -> DataFrame:
    """Sessions per start date that reach each step, also if none does."""
    counts = [F.count_if(F.col("reached") > i).alias(f"step_{i}") for i in range(len(steps))]
    by_date = steps_reached(silver, steps).groupBy("session_date").agg(*counts)
    rows = F.array(*(F.struct(F.lit(i + 1).alias("step"), F.lit(s).alias("event_type"), F.col(f"step_{i}").alias("sessions")) for i, s in enumerate(steps)))
    return by_date.select("session_date", F.inline(rows))


# ---------------------------------------------------------------------------
# Unusual hours
# ---------------------------------------------------------------------------


def unusual_hours(silver: DataFrame, start, end, threshold: float = 3.5) -> DataFrame:
    """Active sessions of every hour from ``start`` to ``end``, judged against the same hour on the other dates.

    The expected number is the median, and the spread comes from the median deviation. So neither a sale
    nor an outage shifts what counts as normal. Hours without events count as 0.
    """
    first, last = F.lit(start).cast("date"), F.lit(end).cast("date")
    active = silver.where(F.col("event_date").between(first, last)).groupBy("event_date", "event_hour").agg(F.countDistinct("session_id").alias("found"))
    dates = silver.sparkSession.range(1).select(F.explode(F.sequence(first, last)).alias("event_date"))
    grid = dates.select("event_date", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("event_hour"))
    hours = grid.join(active, ["event_date", "event_hour"], "left").select("event_date", "event_hour", F.coalesce("found", F.lit(0)).alias("active_sessions"))
    # An hour of the day has one row a date, so its values fit into one row.
    by_hour = hours.groupBy("event_hour").agg(F.median("active_sessions").alias("expected_sessions"), F.collect_list(F.struct("event_date", "active_sessions")).alias("days"))
    rows = by_hour.select("event_hour", "expected_sessions", F.inline("days")).withColumn("deviation", F.col("active_sessions") - F.col("expected_sessions"))
    spread = rows.groupBy(F.col("event_hour")).agg((F.median(F.abs("deviation")) * SPREAD * threshold).alias("limit"))
    judged = rows.join(spread, "event_hour")
    anomaly = F.when(F.col("deviation") < -F.col("limit"), "drop").when(F.col("deviation") > F.col("limit"), "spike")
    return judged.select("event_date", "event_hour", "active_sessions", "expected_sessions", anomaly.alias("anomaly"))
