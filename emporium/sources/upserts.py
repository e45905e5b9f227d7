"""Stored tables that change by key: an upsert writes only its own rows, whatever the table holds.

Each upsert is a numbered or named step. It writes its rows to a folder of its own, lists the keys among them
that were stored before, and then writes one small file that tells which steps hold each partition's
rows. That file is what makes the step count: a step that stops earlier leaves the table as it was, and
repeating a finished step changes nothing. Readers leave out a row whose key a later step lists. Replaced
rows stay on disk for readers that began before; nothing here deletes them.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.sources.storage import exists, names_in, read_text, write_text


@dataclass(frozen=True)
class State:
    """The step that last changed each partition and how many rows it has now; ``layers`` are all steps that hold some."""

    step: str = ""
    partitions: dict[str, tuple[str, int]] = field(default_factory=dict)
    layers: dict[str, list[str]] = field(default_factory=dict)

    @property
    def rows(self) -> int:
        return sum(n for _, n in self.partitions.values())


def finished_steps(spark: SparkSession, root: str) -> list[str]:
    """Names of the steps that count, oldest first; steps have to be named in that order."""
    return [name.removesuffix(".json") for name in names_in(spark, f"{root}/steps") if name.endswith(".json") and not name.startswith(".")]


def current_state(spark: SparkSession, root: str) -> State:
    steps = finished_steps(spark, root)
    if not steps:
        return State()
    stored = json.loads(read_text(spark, f"{root}/steps/{steps[-1]}.json"))
    partitions = stored["partitions"]
    return State(steps[-1], {p["value"]: (p["step"], p["rows"]) for p in partitions}, {p["value"]: p.get("layers", [p["step"]]) for p in partitions})


def stored_rows(spark: SparkSession, root: str, schema: T.StructType, partition_col: str, state: State, values: Iterable[str]) -> DataFrame:
    """All rows that steps have written for the partitions in ``values``, replaced ones too, with their ``step``."""
    folders = [f"{root}/data/step={step}/{partition_col}={value}" for value in values for step in state.layers.get(value, [])]
    schema = T.StructType([*schema.fields, T.StructField("step", T.StringType())])
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{root}/data").parquet(*folders).select(*schema.fieldNames())


def read_upserted(spark: SparkSession, root: str, schema: T.StructType, partition_col: str) -> DataFrame:
    """The table's current rows."""
    state = current_state(spark, root)
    rows = stored_rows(spark, root, schema, partition_col, state, state.partitions)
    lists = [f"{root}/replaced/step={step}" for step in finished_steps(spark, root) if exists(spark, f"{root}/replaced/step={step}")]
    if lists:
        listed = spark.read.option("basePath", f"{root}/replaced").parquet(*lists)
        keys = [c for c in listed.columns if c not in ("step", "replaced_by")]
        last = listed.groupBy(*keys).agg(F.max("replaced_by").alias("replaced_by"))
        last = last.select(*[F.col(k).alias(f"_{k}") for k in keys], "replaced_by")
        same_key = reduce(Column.__and__, [F.col(k) == F.col(f"_{k}") for k in keys])
        rows = rows.join(last, same_key & (F.col("step") < F.col("replaced_by")), "left_anti")
    return rows.select(*schema.fieldNames())


def upsert(rows: DataFrame, root: str, step: str, keys: Sequence[str], partition_col: str, notes: Mapping[str, object] | None = None) -> State:
    """Insert ``rows``, each replacing the stored row with the same ``keys``.

    ``rows`` holds a key at most once, and no NULL in ``keys`` or ``partition_col``; a key always falls
    into the same partition. ``notes`` are stored with the step, beside ``inserted_rows``,
    ``replaced_rows`` and ``stored_rows``. One job writes at a time.
    """
    spark, schema = rows.sparkSession, rows.schema
    before = current_state(spark, root)
    if step in finished_steps(spark, root):
        return before
    rows.hint("rebalance", partition_col).write.mode("overwrite").partitionBy(partition_col).parquet(f"{root}/data/step={step}")
    new = spark.read.schema(schema).parquet(f"{root}/data/step={step}")
    value = F.col(partition_col).cast("string").alias("value")
    arrived = {r["value"]: r["count"] for r in new.groupBy(value).count().collect()}
    replaced: dict[str, int] = {}
    if any(v in before.layers for v in arrived):
        # Only keys are compared, and those of a small step are sent to the stored ones. A key may be stored several times.
        stored = stored_rows(spark, root, schema, partition_col, before, arrived).select(*keys)
        known = new.select(*dict.fromkeys([*keys, partition_col])).join(stored, list(keys)).distinct()
        known.withColumn("replaced_by", F.lit(step)).write.mode("overwrite").parquet(f"{root}/replaced/step={step}")
        known = spark.read.schema(known.schema).parquet(f"{root}/replaced/step={step}")
        replaced = {r["value"]: r["count"] for r in known.groupBy(value).count().collect()}
    partitions, layers = dict(before.partitions), dict(before.layers)
    for v, n in arrived.items():
        partitions[v] = (step, before.partitions.get(v, ("", 0))[1] + n - replaced.get(v, 0))
        layers[v] = [*before.layers.get(v, []), step]
    state = State(step, partitions, layers)
    counts = {"inserted_rows": state.rows - before.rows, "replaced_rows": sum(replaced.values()), "stored_rows": state.rows}
    listed = [{"value": v, "step": s, "rows": n, "layers": layers[v]} for v, (s, n) in sorted(partitions.items())]
    write_text(spark, f"{root}/steps/{step}.json", json.dumps({"step": step, **counts, **(notes or {}), "partitions": listed}))
    return state


def step_notes(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """What the finished steps have noted, one row each, as the columns of ``schema``."""
    files = [f"{root}/steps/{step}.json" for step in finished_steps(spark, root)]
    return spark.read.schema(schema).json(files) if files else spark.createDataFrame([], schema)
