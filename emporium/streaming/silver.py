"""Keep silver clickstream current: each run cleans and merges only what bronze has gained since the last."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators.clickstream import cleanse_clickstream
from emporium.schemas import SILVER_COLUMNS
from emporium.sources.upserts import read_upserted, step_notes, upsert

KEY = ("session_id", "event_ts")
PARTITION = "event_date"


def ingestion_date():
    """UTC date of the ingestion, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds("ingestion_timestamp") / 86_400).cast("int"))


def merge_new_events(stream: DataFrame, silver: str, checkpoint: str) -> None:
    """One run: merge the unread rows of ``stream`` (bronze as a stream) into the table at ``silver``, then stop.

    Events are merged by ingestion date, oldest first, also if several dates are waiting. A copy of a
    known event that comes later replaces it; rows that the cleaning drops change nothing.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        dated = batch.withColumn("_run_date", ingestion_date())
        waiting = {r["_run_date"]: r["count"] for r in dated.groupBy("_run_date").count().collect()}
        for day in sorted(waiting, key=lambda d: d or dt.date.min):
            rows = cleanse_clickstream(dated.where(F.col("_run_date").eqNullSafe(F.lit(day))).drop("_run_date"))
            notes = {"run_date": day and day.isoformat(), "bronze_records": waiting[day]}
            # A batch that is replayed after a crash finds the dates it had finished by their names.
            upsert(rows, silver, f"{batch_id:09d}-{day}", KEY, PARTITION, notes)

    query = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def read_silver(spark: SparkSession, silver: str) -> DataFrame:
    """The merged silver table."""
    schema = "session_id string, customer_id string, event_type string, event_ts timestamp_ntz, event_date date, event_hour int, page string, processing_timestamp timestamp, source_file string"
    return read_upserted(spark, silver, spark.createDataFrame([], schema).schema, PARTITION).select(*SILVER_COLUMNS)


def merge_report(spark: SparkSession, silver: str) -> DataFrame:
    """Per ingestion date: rows read, events inserted and replaced, and rows in silver afterwards."""
    notes = step_notes(spark, silver, "run_date date, bronze_records bigint, inserted_rows bigint, replaced_rows bigint, stored_rows bigint")
    return notes.groupBy("run_date").agg(
        F.sum("bronze_records").alias("bronze_records"),
        F.sum("inserted_rows").alias("inserted_rows"),
        F.sum("replaced_rows").alias("replaced_rows"),
        F.max("stored_rows").alias("silver_records"),
    )
