"""Live traffic: events and active sessions in five-minute windows, right also for late and replayed events.

No watermark closes a window, so nothing is dropped for being late. What a watermark would bound
is kept in files instead of in memory: the distinct events seen so far, by the hour they happened. A
batch reads only the hours it has events for, adds the events that are new, and notes by how much
each window's counts have grown. The report sums these increments and never reads the events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators.clean import drop_null_rows, filter_allowed, normalize_text
from emporium.functions.parsing import parse_iso_timestamp
from emporium.schemas import ALLOWED_EVENT_TYPES
from emporium.sources.storage import exists

EVENT = ("session_id", "customer_id", "event_type", "event_ts", "page")
SEEN = "session_id string, customer_id string, event_type string, event_ts timestamp_ntz, page string, window_start timestamp_ntz, batch bigint, hour string"
GROWTH = "window_start timestamp_ntz, event_type string, total_events bigint, active_sessions bigint, batch bigint"


def clean_events(bronze: DataFrame, window: str = "5 minutes") -> DataFrame:
    """Valid events, each once, with the start of their window and their hour."""
    rows = bronze.select("session_id", "customer_id", "event_type", parse_iso_timestamp("event_ts", require_time=True).alias("event_ts"), "page")
    rows = normalize_text(drop_null_rows(rows, ["session_id", "customer_id", "event_ts"]), ["event_type", "page"])
    events = filter_allowed(rows, "event_type", ALLOWED_EVENT_TYPES).distinct()
    return events.withColumns({"window_start": F.window("event_ts", window)["start"], "hour": F.date_format("event_ts", "yyyy-MM-dd-HH")})


def stored_before(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    """What batches other than this one have stored; a replayed batch must not meet its own rows."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).where(F.col("batch") != batch_id)


def window_growth(added: DataFrame, seen: DataFrame) -> DataFrame:
    """By how many events and sessions each window grows when ``added`` joins the events ``seen`` before."""
    session = ["window_start", "event_type", "session_id"]
    known = seen.select(*session).distinct().withColumn("known", F.lit(1))
    sessions = added.groupBy(*session).agg(F.count(F.lit(1)).alias("events")).join(known, session, "left")
    return sessions.groupBy("window_start", "event_type").agg(
        F.sum("events").alias("total_events"), F.count_if(F.col("known").isNull()).alias("active_sessions")
    )


def count_new_events(stream: DataFrame, state: str, checkpoint: str, window: str = "5 minutes") -> None:
    """One run: count the unread rows of ``stream`` into the windows stored at ``state``, then stop.

    Each batch writes to folders of its own and replaces them if it is replayed, so a restart after
    a crash counts no event twice. A table keeps the ``window`` it began with.
    """

    def count(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch_events = f"{state}/arrived/batch={batch_id}"
        clean_events(batch, window).write.mode("overwrite").parquet(batch_events)
        arrived = spark.read.parquet(batch_events)
        hours = [r["hour"] for r in arrived.select("hour").distinct().collect()]
        seen = stored_before(spark, f"{state}/events", SEEN, batch_id).where(F.col("hour").isin(hours))
        same_event = [arrived[c].eqNullSafe(seen[c]) if c == "page" else arrived[c] == seen[c] for c in EVENT]
        new = arrived.join(seen, same_event, "left_anti")
        new.hint("rebalance", "hour").write.mode("overwrite").partitionBy("hour").parquet(f"{state}/events/batch={batch_id}")

        added = spark.read.schema(SEEN).parquet(f"{state}/events/batch={batch_id}")
        window_growth(added, seen).coalesce(1).write.mode("overwrite").parquet(f"{state}/windows/batch={batch_id}")

    query = stream.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def traffic_by_window(spark: SparkSession, state: str) -> DataFrame:
    """Events and distinct sessions per window and event type, from the stored increments."""
    growth = stored_before(spark, f"{state}/windows", GROWTH, -1)
    return growth.groupBy("window_start", "event_type").agg(F.sum("total_events").alias("total_events"), F.sum("active_sessions").alias("active_sessions"))
