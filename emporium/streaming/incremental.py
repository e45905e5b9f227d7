"""Incremental curation: each landed drop is curated exactly once across runs and restarts.

Every entity has a file stream whose checkpoint remembers the files already
processed.  A run takes the unseen files (``availableNow``) and curates each
micro-batch with the ordered rules.  Keys curated by earlier batches fail
the uniqueness rule, and referential rules check against the parents
curated so far; parents are processed before children in every run.

Entities that don't need each other's keys are curated at the same time.

A micro-batch writes its curated and quarantine rows under its own
``batch=<id>`` folder in overwrite mode, so a replayed batch replaces its own
output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.config import sized_broadcast
from emporium.operators.quality import DEFAULT_RULES, FAILED_RULE, REFERENTIAL, ROW_ID, UNIQUENESS, Rule, failed_rows, rules_for_table
from emporium.plans.curation import prepare
from emporium.schemas import ENTITIES, ENTITY_FORMAT, ENTITY_SOURCE_SCHEMA
from emporium.sources.sinks import write_judged
from emporium.sources.storage import exists

# So many curated keys are sent to a drop as they are, without asking first which of them it has.
FEW_KEYS = 100_000

DT_IN_PATH = r"/dt=(\d{4}-\d{2}-\d{2})/"


# Schemas of the curated tables; making one asks Spark to resolve all casts of the entity.
_CURATED_SCHEMA: dict[str, T.StructType] = {}


def _curated_schema(spark: SparkSession, entity: str) -> T.StructType:
    if entity not in _CURATED_SCHEMA:
        source = T.StructType([*ENTITY_SOURCE_SCHEMA[entity].fields, T.StructField("dt", T.DateType())])
        _CURATED_SCHEMA[entity] = prepare(spark.createDataFrame([], source), entity).schema
    return _CURATED_SCHEMA[entity]


def curated_so_far(spark: SparkSession, out: str, zone: str, entity: str, exclude_batch: int | None = None) -> DataFrame:
    """Rows that earlier batches wrote for an entity; none before the first batch."""
    path = f"{out}/{zone}/{entity}"
    # With the schema given, batches without a row of this kind are no obstacle.
    rule = [T.StructField(FAILED_RULE, T.StringType())] if zone == "quarantine" else []
    schema = T.StructType([*_curated_schema(spark, entity).fields, *rule, T.StructField("batch", T.LongType())])
    if not exists(spark, path):
        # Known to be empty when planned, so that joins with it cost nothing.
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    df = spark.read.schema(schema).parquet(path)
    if exclude_batch is not None:
        df = df.where(F.col("batch") != exclude_batch)
    return df


def _file_stream(spark: SparkSession, folder: str, entity: str) -> DataFrame:
    reader = spark.readStream.schema(ENTITY_SOURCE_SCHEMA[entity])
    if ENTITY_FORMAT[entity] == "csv":
        reader = reader.option("header", True).option("escape", '"').option("multiLine", True)
        reader = reader.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    stream = reader.format(ENTITY_FORMAT[entity]).load(folder)
    # A drop's folder gives its date once for each file, the path only row by row.
    date = F.col("dt") if "dt" in stream.columns else F.regexp_extract(F.col("_metadata.file_path"), DT_IN_PATH, 1)
    return stream.withColumn("dt", date.try_cast("date"))


def keys_met(curated: DataFrame, key: str, rows: DataFrame, column: str) -> DataFrame:
    """The curated values of ``key`` that ``rows`` have in ``column``, persisted.

    A drop is small beside all that was curated before it, so its keys go to the curated ones. Only if there are
    too many to send are both sides shuffled; the curated keys are then neither sorted nor collected.
    """
    asked = rows.select(F.col(column).alias("_asked")).where("_asked is not null").distinct().hint("shuffle_hash")
    sent = sized_broadcast(asked)
    met = curated.select(key).join(sent, F.col(key) == F.col("_asked"), "left_semi").persist(StorageLevel.MEMORY_AND_DISK)
    # Of few keys, only few can be met.
    return met if sent is asked else F.broadcast(met)


def keys_to_check(curated: DataFrame, key: str, rows: DataFrame, column: str) -> DataFrame:
    """Curated values of ``key``, persisted: all of them if they are few, else those that ``rows`` have in ``column``."""
    held = curated.select(key)
    if held.limit(FEW_KEYS + 1).count() > FEW_KEYS:
        return keys_met(curated, key, rows, column)
    return F.broadcast(held.persist(StorageLevel.MEMORY_AND_DISK))


def _curate_batch(spark: SparkSession, out: str, entity: str, rules: Sequence[Rule]):
    def run(batch: DataFrame, batch_id: int) -> None:
        # The drop's text is parsed once; all rules read the stored rows. Plain numbers as ids are grouped without sorting.
        rows = prepare(batch, entity).withColumn(ROW_ID, F.monotonically_increasing_id()).persist(StorageLevel.MEMORY_AND_DISK)
        stored = [rows]
        prior = {}
        refs = {}
        try:
            for r in rules:
                if r.check == UNIQUENESS:
                    prior[r.column] = keys_to_check(curated_so_far(spark, out, "curated", entity, exclude_batch=batch_id), r.column, rows, r.column)
                    stored.append(prior[r.column])
                if r.check == REFERENTIAL:
                    parent, column = r.parent
                    refs[parent] = keys_to_check(curated_so_far(spark, out, "curated", parent), column, rows, r.column)
                    stored.append(refs[parent])
            failed = failed_rows(rows, rules, refs, prior).persist(StorageLevel.MEMORY_AND_DISK)
            stored.append(failed)
            write_judged(rows, failed, f"{out}/curated/{entity}/batch={batch_id}", f"{out}/quarantine/{entity}/batch={batch_id}")
        finally:
            for frame in stored:
                frame.unpersist()
        _record_metrics(spark, out, entity, batch_id)

    return run


def _record_metrics(spark: SparkSession, out: str, entity: str, batch_id: int) -> None:
    """Store what a batch curated per landing date; a replayed batch replaces its own rows."""
    zones = [
        curated_so_far(spark, out, zone, entity).where(F.col("batch") == batch_id).select("dt", F.lit(zone == "curated").alias("_valid"))
        for zone in ("curated", "quarantine")
    ]
    counts = zones[0].unionByName(zones[1]).groupBy("dt").agg(
        F.count_if("_valid").alias("valid_rows"), F.count_if(~F.col("_valid")).alias("quarantined_rows")
    )
    counts.coalesce(1).write.mode("overwrite").parquet(f"{out}/metrics/table_name={entity}/batch={batch_id}")


def curate_incremental(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoints: str,
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> None:
    """One run: curate every unseen drop file of each entity, parents first, then stop.

    An entity that has not landed yet is passed over; later runs take it up.
    """
    for wave in parents_first(rules):
        queries = []
        for e in wave:
            folder = f"{landing.rstrip('/')}/{e}"
            if exists(spark, folder):
                stream = _file_stream(spark, folder, e).writeStream.foreachBatch(_curate_batch(spark, out, e, rules_for_table(rules, e)))
                queries.append(stream.option("checkpointLocation", f"{checkpoints}/{e}").trigger(availableNow=True).start())
        errors = []
        for query in queries:
            # If one fails, the others of its wave still finish their drops.
            try:
                query.awaitTermination()
            except StreamingQueryException as err:
                errors.append(err)
        if errors:
            raise errors[0]


def parents_first(rules: Sequence[Rule]) -> list[list[str]]:
    """The entities in waves: each comes after all entities whose keys its rules look up."""
    wave: dict[str, int] = {}
    for e in ENTITIES:
        parents = [r.parent[0] for r in rules_for_table(rules, e) if r.check == REFERENTIAL]
        wave[e] = max((wave[p] + 1 for p in parents if p in wave), default=0)
    return [[e for e in ENTITIES if wave[e] == n] for n in range(max(wave.values()) + 1)]


def incremental_counts(spark: SparkSession, out: str) -> DataFrame:
    """Valid and quarantined rows per entity and landing date over all runs."""
    rows = []
    for e in ENTITIES:
        for zone in ("curated", "quarantine"):
            rows.append(curated_so_far(spark, out, zone, e).select(F.lit(e).alias("table_name"), "dt", F.lit(zone == "curated").alias("_valid")))
    return reduce(DataFrame.unionByName, rows).groupBy("table_name", "dt").agg(
        F.count_if("_valid").alias("valid_rows"), F.count_if(~F.col("_valid")).alias("quarantined_rows")
    )


def quality_trend(spark: SparkSession, out: str) -> DataFrame:
    """Quality score per table and landing date, from the metrics that the runs have stored."""
    schema = "dt date, valid_rows bigint, quarantined_rows bigint, table_name string, batch bigint"
    stored = spark.read.schema(schema).parquet(f"{out}/metrics") if exists(spark, f"{out}/metrics") else spark.createDataFrame([], schema)
    totals = stored.groupBy("table_name", "dt").agg(F.sum("valid_rows").alias("valid_rows"), F.sum("quarantined_rows").alias("quarantined_rows"))
    score = 100.0 * F.col("valid_rows") / (F.col("valid_rows") + F.col("quarantined_rows"))
    return totals.withColumn("quality_score", score).orderBy("table_name", "dt")
