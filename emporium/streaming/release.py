"""Release quarantined rows whose missing parent has arrived since they were rejected.

A release moves rows between two stored tables, which no single write can do. So it first stores
what will move and what will stay, and then marks that plan as ready. Carrying it out only copies
stored rows into place, replacing what an earlier attempt wrote. If it stops halfway, the
next run finds the ready plan and carries it out again, so that no row is lost or doubled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators.quality import DEFAULT_RULES, FAILED_RULE, REFERENTIAL, UNIQUENESS, Rule, rules_for_table, tag_missing_parent, tag_seen_keys, union_quarantine
from emporium.schemas import ENTITIES
from emporium.sources.storage import exists, names_in, write_text
from emporium.streaming.incremental import curated_so_far, keys_to_check

REPORT = "table_name string, dt date, rechecked_rows bigint, released_rows bigint, remaining_rows bigint"


def recheck(rejected: DataFrame, rules: Sequence[Rule], parents: dict[str, DataFrame], seen: dict[str, DataFrame]) -> DataFrame:
    """Tag quarantined rows that still fail; NULL in ``failed_rule`` means that a row may be released.

    The keys that the table's rules declare unique stay so: a row fails if its key is curated by now, and of
    several rows with one key only that with the earliest ``dt`` passes. ``parents`` has the curated parents'
    keys by rule name, ``seen`` those of the table itself by column.
    """
    tagged = rejected.withColumn("_rejected_by", F.col(FAILED_RULE)).withColumn(FAILED_RULE, F.lit(None).cast("string"))
    for rule in rules:
        if rule.check == REFERENTIAL:
            tagged = tag_missing_parent(tagged, rule.column, parents[rule.name], rule.parent[1], rule.name)
    for rule in rules:
        if rule.check == UNIQUENESS:
            tagged = tag_seen_keys(tagged, rule.column, seen[rule.column], rule.name)
            key, order = F.col(rule.column), F.struct("dt", "_id")
            first = tagged.where(F.col(FAILED_RULE).isNull()).groupBy(key.alias("_key")).agg(F.min(order).alias("_first"))
            later = F.col(FAILED_RULE).isNull() & (order != F.col("_first"))
            tagged = tagged.join(first, key == F.col("_key"), "left").withColumn(FAILED_RULE, F.when(later, F.lit(rule.name)).otherwise(F.col(FAILED_RULE))).drop("_key", "_first")
    return tagged


def plan_release(spark: SparkSession, out: str, entity: str, rules: Sequence[Rule], plan: str) -> None:
    """Store which rejected rows of an entity move, which stay, and the report; then mark the plan as ready."""
    quarantine = curated_so_far(spark, out, "quarantine", entity)
    by_parent = F.col(FAILED_RULE).isin([r.name for r in rules if r.check == REFERENTIAL])
    # Stored with an id before any join, so that exact copies are told apart in the same way everywhere.
    quarantine.where(by_parent).withColumn("_id", F.monotonically_increasing_id()).write.mode("overwrite").parquet(f"{plan}/rejected")
    rejected = spark.read.parquet(f"{plan}/rejected")
    # Rejected rows are few beside the curated ones, so only the keys that they have are looked up.
    parents = {r.name: keys_to_check(curated_so_far(spark, out, "curated", r.parent[0]), r.parent[1], rejected, r.column) for r in rules if r.check == REFERENTIAL}
    seen = {r.column: keys_to_check(curated_so_far(spark, out, "curated", entity), r.column, rejected, r.column) for r in rules if r.check == UNIQUENESS}
    try:
        checked = recheck(rejected, rules, parents, seen).withColumn("_released", F.col(FAILED_RULE).isNull())
        checked.withColumn(FAILED_RULE, F.col("_rejected_by")).drop("_rejected_by", "_id").write.mode("overwrite").parquet(f"{plan}/checked")
    finally:
        for keys in (*parents.values(), *seen.values()):
            keys.unpersist()
    checked = spark.read.parquet(f"{plan}/checked")

    counts = checked.groupBy("dt").agg(F.count("*").alias("rechecked_rows"), F.count_if("_released").alias("released_rows"))
    report = counts.select(F.lit(entity).alias("table_name"), "*", (F.col("rechecked_rows") - F.col("released_rows")).alias("remaining_rows"))
    report.coalesce(1).write.mode("overwrite").parquet(f"{plan}/report")
    # Only folders that lose rows are written again, each with all rows that stay in it.
    touched = checked.where("_released").select("batch", "dt").distinct()
    stay = union_quarantine(quarantine.where(~F.coalesce(by_parent, F.lit(False))), checked.where("not _released").drop("_released"))
    same_folder = stay["batch"].eqNullSafe(touched["batch"]) & stay["dt"].eqNullSafe(touched["dt"])
    stay.join(F.broadcast(touched), same_folder, "left_semi").write.mode("overwrite").parquet(f"{plan}/remaining")
    write_text(spark, f"{plan}/ready", "")


def carry_out(spark: SparkSession, out: str, entity: str, plan: str, number: int) -> None:
    """Copy the rows of a ready plan into both tables, then mark it as done; may be repeated at any point."""
    checked, remaining = spark.read.parquet(f"{plan}/checked"), spark.read.parquet(f"{plan}/remaining")
    released = checked.where("_released")
    # Releases count down from -1, so they can't meet the numbers of the stream's batches.
    released.drop(FAILED_RULE, "_released", "batch").sortWithinPartitions("dt").write.mode("overwrite").partitionBy("dt").parquet(f"{out}/curated/{entity}/batch={-number}")
    replace_folders(spark, remaining, released.select("batch", "dt").distinct(), f"{out}/quarantine/{entity}")
    growth = released.groupBy("dt").agg(F.count("*").alias("valid_rows"), (-F.count("*")).alias("quarantined_rows"))
    growth.coalesce(1).write.mode("overwrite").parquet(f"{out}/metrics/table_name={entity}/batch={-number}")
    write_text(spark, f"{plan}/done", "")


def replace_folders(spark: SparkSession, rows: DataFrame, folders: DataFrame, table: str) -> None:
    """Make ``rows`` the only content of the ``batch`` and ``dt`` folders listed in ``folders``."""
    rows.sortWithinPartitions("batch", "dt").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch", "dt").parquet(table)
    # Such a write leaves folders alone that get no rows.
    filled = rows.select("batch", "dt").distinct()
    same_folder = folders["batch"].eqNullSafe(filled["batch"]) & folders["dt"].eqNullSafe(filled["dt"])
    for folder in folders.join(filled, same_folder, "left_anti").collect():
        day = folder["dt"].isoformat() if folder["dt"] else "__HIVE_DEFAULT_PARTITION__"
        rows.limit(0).drop("batch", "dt").write.mode("overwrite").parquet(f"{table}/batch={folder['batch']}/dt={day}")


def release_quarantined(spark: SparkSession, out: str, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Recheck the rows at ``out`` that lacked a parent, and move those that now have it to the curated tables.

    ``out`` is what incremental curation has written. Parents go first, so children can follow a parent
    that is released in the same run. Returns rechecked, released and remaining rows per table and
    landing date; a second run releases nothing.
    """
    reports = []
    for entity in ENTITIES:
        own = rules_for_table(rules, entity)
        if not any(r.check == REFERENTIAL for r in own) or not exists(spark, f"{out}/quarantine/{entity}"):
            continue
        plans = f"{out}/releases/{entity}"
        number = max(map(int, names_in(spark, plans)), default=1)
        if exists(spark, f"{plans}/{number}/done"):
            number += 1
        plan = f"{plans}/{number}"
        # A ready plan is an earlier run's that stopped while it moved rows; finishing it is this run's work.
        if not exists(spark, f"{plan}/ready"):
            plan_release(spark, out, entity, own, plan)
        carry_out(spark, out, entity, plan, number)
        reports.append(f"{plan}/report")
    return spark.read.schema(REPORT).parquet(*reports) if reports else spark.createDataFrame([], REPORT)
