"""Customers over time: versions of their details, the session before an order, and order segments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.operators.generate import dense_index


def versions(df: DataFrame, key: str, details: Sequence[str], when: str) -> DataFrame:
    """One row per version of a key's details, with ``valid_from`` and ``valid_to`` (outside the version).

    Copies within one date are reduced to the smallest, NULL first. A key's window then holds one
    row per date at most, however often its rows were sent.
    """
    states = df.where(F.col(key).isNotNull()).groupBy(key, when).agg(F.min(F.struct(*details)).alias("_state"))
    by_date = Window.partitionBy(key).orderBy(when)
    before = F.lag("_state").over(by_date)
    # A struct is never NULL here, so a missing state before means the first date.
    changed = states.withColumn("_new", ~before.eqNullSafe(F.col("_state"))).where("_new")
    return changed.select(key, "_state.*", F.col(when).alias("valid_from"), F.lead(when).over(by_date).alias("valid_to"))


def last_event_before(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``session_id`` and ``last_event_ts`` of the customer's latest event at or before ``order_ts``.

    ``orders`` and ``events`` have ``customer_id`` and a time, ``order_ts`` or ``event_ts``. Events at
    the same time give the smallest session. An hour of a customer is looked at as a unit: an order
    takes the last event of its own hour or else that of the latest hour before. So even a
    customer with a large share of all events is spread over many tasks.
    """
    known = F.col("customer_id").isNotNull() & F.col("order_ts").isNotNull()
    moments = (
        events.where("customer_id is not null and event_ts is not null")
        .groupBy("customer_id", F.col("event_ts").alias("_ts"))
        .agg(F.min("session_id").alias("session_id"))
        .select("customer_id", "_ts", F.struct(F.col("_ts").alias("last_event_ts"), "session_id").alias("_event"))
    )
    asked = orders.where(known).select("customer_id", F.col("order_ts").alias("_ts"), F.struct(*orders.columns).alias("_order"))
    rows = moments.unionByName(asked, allowMissingColumns=True).withColumn("_hour", F.date_trunc("hour", "_ts"))
    within = Window.partitionBy("customer_id", "_hour").orderBy("_ts", F.col("_order").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = rows.withColumn("_event", F.last("_event", ignorenulls=True).over(within)).where("_order is not null")
    hours = rows.groupBy("customer_id", "_hour").agg(F.max("_event").alias("_last"))
    earlier = Window.partitionBy("customer_id").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("customer_id", "_hour", F.last("_last", ignorenulls=True).over(earlier).alias("_earlier"))
    linked = found.join(hours, ["customer_id", "_hour"]).withColumn("_event", F.coalesce("_event", "_earlier"))
    linked = linked.select("_order.*", "_event.session_id", "_event.last_event_ts")
    return linked.unionByName(orders.where(~F.coalesce(known, F.lit(False))), allowMissingColumns=True)


def retention(orders: DataFrame) -> DataFrame:
    """Active customers by the month of their first order and the months since; ``orders`` has ``customer_id`` and ``order_date``.

    A customer is reduced to one row a month before anything is joined or looked at in order.
    """
    months = orders.select("customer_id", F.trunc("order_date", "month").alias("month")).distinct()
    own = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    active = own.groupBy("cohort_month", since).agg(F.count(F.lit(1)).alias("active_customers"))
    # Everyone of a cohort is active in its first month.
    everyone = F.first_value("active_customers").over(Window.partitionBy("cohort_month").orderBy("months_since"))
    return active.select("cohort_month", "months_since", everyone.alias("cohort_customers"), "active_customers")


def fifth_of(df: DataFrame, value: str, key: str, rows: int) -> Column:
    """The score 1 to 5 of ``value``: one, and a fifth more for each fifth of the rows strictly below.

    ``key`` is unique among the ``rows`` rows of ``df``. A value reaches a score if the row at the
    fifth's end is smaller, so four rows of the sorted table decide, and equal values score alike.
    """
    ends = [-(-k * rows // 5) - 1 for k in range(1, 5)]
    ranked = dense_index(df.select(F.struct(value, key).alias("_at")), "_at").where(F.col("idx").isin(ends))
    at = {r["idx"]: r[0] for r in ranked.select(f"_at.{value}", "idx").collect()}
    return sum(((F.col(value) > F.lit(at[end])).cast("int") for end in ends), F.lit(1))
