"""Bronze ingestion of landed clickstream files with Structured Streaming.

Each run takes every file not yet recorded in the checkpoint, appends its
rows to the bronze Parquet table and stops (``availableNow``).  A rerun
without new files adds nothing; a restart adds only unread files.  Bronze
keeps raw text: no parsing, trimming or deduplication.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.schemas import BRONZE_COLUMNS, CLICKSTREAM_JSON
from emporium.sources.sinks import TABLE_CODEC
from emporium.sources.storage import exists, read_text, write_text

# Landed records carry the raw event fields; the audit fields are filled from
# the file when a record does not carry them.
BRONZE_SCHEMA = T.StructType(
    list(CLICKSTREAM_JSON.fields)
    + [T.StructField("source_file", T.StringType()), T.StructField("ingestion_timestamp", T.TimestampType())]
)


AUDIT_FIELDS = ("source_file", "ingestion_timestamp")


def stream_files(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "json") -> DataFrame:
    """A streaming frame over existing and newly arriving files under ``path`` (a folder or glob)."""
    return spark.readStream.schema(schema).format(fmt).load(path)


def with_ingest_audit(df: DataFrame) -> DataFrame:
    """Fill ``source_file`` and ``ingestion_timestamp`` from the landed file when a record lacks them."""
    cols = df.columns
    source = F.col("_metadata.file_path")
    arrived = F.col("_metadata.file_modification_time")
    return df.withColumns(
        {
            "source_file": F.coalesce(F.col("source_file"), source) if "source_file" in cols else source,
            "ingestion_timestamp": F.coalesce(F.col("ingestion_timestamp"), arrived)
            if "ingestion_timestamp" in cols
            else arrived,
        }
    )


def ingest_bronze(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    schema: T.StructType = BRONZE_SCHEMA,
) -> int:
    """Append every unread landed file to bronze and stop; returns the rows appended."""
    stream = with_ingest_audit(stream_files(spark, landing, schema))
    cols = [c for c in BRONZE_COLUMNS if c in stream.columns] + [
        c for c in stream.columns if c not in BRONZE_COLUMNS
    ]
    query = (
        stream.select(*cols)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("compression", TABLE_CODEC)
        .trigger(availableNow=True)
        .start(target)
    )
    query.awaitTermination()
    return sum(int(p.get("numInputRows", 0)) for p in query.recentProgress)


def read_bronze(spark: SparkSession, target: str, schema: T.StructType = BRONZE_SCHEMA) -> DataFrame:
    """Stored bronze rows as ``schema`` has them; columns that a file lacks are NULL, and no file's own schema is read."""
    if not exists(spark, target):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(target).select(*schema.fieldNames())


def _load_schema(spark: SparkSession, location: str) -> T.StructType:
    path = f"{location}/schema.json"
    return T.StructType.fromJson(json.loads(read_text(spark, path))) if exists(spark, path) else T.StructType([])


def widen_schema(stored: T.StructType, seen: T.StructType, base: T.StructType = BRONZE_SCHEMA) -> T.StructType:
    """Add fields of ``seen`` that ``stored`` lacks; never drop or retype a stored field.

    A first drop starts the schema with its own fields and the audit fields. Fields that ``base``
    declares take its types; others are kept as text.
    """
    declared = {f.name: f for f in base.fields}
    out = list(stored.fields) or [declared[name] for name in AUDIT_FIELDS if name in declared]
    names = {f.name for f in out}
    out += [declared.get(f.name, T.StructField(f.name, T.StringType())) for f in seen.fields if f.name not in names]
    return T.StructType(out)


def ingest_evolving(spark: SparkSession, landing: str, target: str, checkpoint: str, schema_location: str) -> T.StructType:
    """Append every unread NDJSON file, with a stored schema that widens when new fields appear; returns the schema.

    Each batch looks for new fields in the very lines it is about to append, and stores the wider schema first. So
    no file can be marked as read before its fields have a column. A replayed batch replaces its own rows.
    """
    lines = spark.readStream.text(landing)
    in_path = [c for c in lines.columns if c != "value"]
    lines = lines.select("*", F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_modification_time").alias("_arrived"))

    def append(batch: DataFrame, batch_id: int) -> None:
        found = {r[0] for r in batch.select(F.explode(F.json_object_keys("value"))).distinct().collect()}
        seen = T.StructType([T.StructField(name, T.StringType()) for name in [*sorted(found), *in_path]])
        schema = widen_schema(_load_schema(spark, schema_location), seen)
        write_text(spark, f"{schema_location}/schema.json", json.dumps(schema.jsonValue()))
        audit = {"source_file": [F.col("_path")], "ingestion_timestamp": [F.col("_arrived")]}
        parsed = batch.withColumn("_record", F.from_json("value", schema))
        columns = [
            F.coalesce(F.col("_record")[f.name], *[F.col(c).cast(f.dataType) for c in in_path if c == f.name], *audit.get(f.name, [])).alias(f.name)
            for f in schema.fields
        ]
        parsed.select(*columns).write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    query = lines.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return _load_schema(spark, schema_location)
