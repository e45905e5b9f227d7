"""Batch curation of the four retail entities.

Raw drops are cleaned (empty text to NULL), cast with strict parsers and
checked by an ordered rule set.  Each entity becomes a curated table (valid
rows) and a quarantine table (rejected rows with the rule they failed), both
partitioned by landing date, plus a quality-score row.  Parents (customers,
products) are curated before the children (orders, order items) whose
referential rules read them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.config import new_run_dir
from emporium.operators.clean import cast_columns, deduplicate, handle_nulls
from emporium.operators.quality import (
    DEFAULT_RULES,
    FAILED_RULE,
    REFERENTIAL,
    ROW_ID,
    Rule,
    apply_rules,
    key_overlap,
    matching_rows,
    orphan_rows,
    quality_score,
    rule_violations,
    rules_for_table,
    score_expr,
    surviving_keys,
)
from emporium.schemas import CLEANING_SPEC, ENTITIES, ENTITY_CASTS, SHOP_CUSTOMERS, SHOP_ORDER_ITEMS, SHOP_ORDERS, SHOP_PRODUCTS
from emporium.sources.sinks import write_split
from emporium.sources.tables import read_entities, read_table

METRICS_SCHEMA = "run_id string, run_time timestamp, table_name string, dt date, valid_rows bigint, quarantined_rows bigint, quality_score double"


def prepare(df: DataFrame, entity: str) -> DataFrame:
    """Empty text to NULL, then the entity's strict casts."""
    return cast_columns(handle_nulls(df), ENTITY_CASTS[entity])


def curated_keys(spark: SparkSession, raw: Mapping[str, DataFrame], out: str, parent: str, column: str) -> DataFrame:
    """Keys of a parent's stored curated rows; the schema is given, as an empty table has no file to take it from."""
    return spark.read.schema(prepare(raw[parent], parent).drop(ROW_ID).schema).parquet(f"{out}/curated/{parent}").select(column)


def parent_keys(prepared: DataFrame, tagged: DataFrame | None, rules: Sequence[Rule], column: str) -> DataFrame:
    """Keys of the curated parent rows, using the cheap distinct-key form when the rules allow."""
    keys = surviving_keys(prepared, rules, column)
    if keys is not None:
        return keys
    return tagged.where(F.col(FAILED_RULE).isNull()).select(column)


def tag_entities(
    raw: Mapping[str, DataFrame],
    rules: Sequence[Rule] = DEFAULT_RULES,
    entities: Sequence[str] = ENTITIES,
    stored: bool = False,
) -> dict[str, DataFrame]:
    """Tag every raw row of each entity with its first failed rule, as lazy plans.

    Referential rules check against the parent's curated keys, built in the
    same plan.  ``stored`` tells that the raw rows carry their row id and can
    be read several times; keys with copies are then counted at once, and few
    of them are sent to the rows.
    """
    prepared: dict[str, DataFrame] = {}
    tagged: dict[str, DataFrame] = {}
    for e in entities:
        prepared[e] = prepare(raw[e], e)
        rs = rules_for_table(rules, e)
        refs = {}
        for r in rs:
            if r.check == REFERENTIAL:
                parent, column = r.parent
                if parent not in prepared:
                    prepared[parent] = prepare(raw[parent], parent)
                refs[parent] = parent_keys(
                    prepared[parent], tagged.get(parent), rules_for_table(rules, parent), column
                )
        tagged[e] = apply_rules(prepared[e], rs, refs, stored=stored)
    return tagged


def curated_frames(
    raw: Mapping[str, DataFrame],
    rules: Sequence[Rule] = DEFAULT_RULES,
    entities: Sequence[str] = ENTITIES,
    stored: bool = False,
) -> dict[str, DataFrame]:
    """The valid rows of each entity, as lazy plans (no write); ``stored`` as in ``tag_entities``."""
    return {
        e: t.where(F.col(FAILED_RULE).isNull()).drop(FAILED_RULE, ROW_ID)
        for e, t in tag_entities(raw, rules, entities, stored).items()
    }


def curate(
    spark: SparkSession,
    raw: Mapping[str, DataFrame],
    out: str,
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> DataFrame:
    """Curate all four entities into ``<out>/curated/<entity>`` and ``<out>/quarantine/<entity>``.

    Parents are written first and read back for the children's referential
    rules, which also cuts the lineage.  A quality row per entity is
    appended to ``<out>/metrics``.  Returns this run's metric rows.
    """
    for e in ENTITIES:  # fail before writing anything if a rule is unknown
        rules_for_table(rules, e)
    run_id = uuid.uuid4().hex
    run_time = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    metrics = []
    for e in ENTITIES:
        rs = rules_for_table(rules, e)
        refs = {}
        for r in rs:
            if r.check == REFERENTIAL:
                parent, column = r.parent
                refs[parent] = curated_keys(spark, raw, out, parent, column)
        tagged = apply_rules(prepare(raw[e], e), rs, refs)
        valid, bad = write_split(tagged, f"{out}/curated/{e}", f"{out}/quarantine/{e}")
        total = valid + bad
        score = 100.0 if total == 0 else 100.0 * valid / total
        metrics.append((run_id, run_time, e, None, valid, bad, score))
    spark.createDataFrame(metrics, METRICS_SCHEMA).write.mode("append").parquet(f"{out}/metrics")
    return (
        spark.read.parquet(f"{out}/metrics")
        .where(F.col("run_id") == run_id)
        .select("table_name", "valid_rows", "quarantined_rows", "quality_score")
    )


def curate_latest(
    spark: SparkSession,
    raw: Mapping[str, DataFrame],
    out: str,
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> DataFrame:
    """Curate only the newest drop of each entity and replace only that drop's partitions.

    The newest drop is the greatest ``dt`` compared as a date.  Its rows get
    the cleaning, casts and ordered rules, with uniqueness judged within the
    drop; referential rules read the curated parents over all drops.  Older
    partitions of ``<out>/curated`` and ``<out>/quarantine`` are not touched;
    a target partition that gets no rows is emptied.  Returns one metric row
    per entity: table_name, dt, valid_rows, quarantined_rows, quality_score.
    """
    for e in ENTITIES:
        rules_for_table(rules, e)
    rows = []
    for e in ENTITIES:
        df = raw[e]
        latest = df.agg(F.max(F.col("dt").cast("date"))).first()[0]
        if latest is None:
            rows.append((e, None, 0, 0, 100.0))
            continue
        newest = df.where(F.col("dt") == F.lit(latest))
        rs = rules_for_table(rules, e)
        refs = {}
        for r in rs:
            if r.check == REFERENTIAL:
                parent, column = r.parent
                refs[parent] = curated_keys(spark, raw, out, parent, column)
        tagged = apply_rules(prepare(newest, e), rs, refs)
        valid, bad = write_split(
            tagged, f"{out}/curated/{e}", f"{out}/quarantine/{e}", dynamic=True, target_values=[latest.isoformat()]
        )
        total = valid + bad
        rows.append((e, latest, valid, bad, 100.0 if total == 0 else 100.0 * valid / total))
    return spark.createDataFrame(
        rows, "table_name string, dt date, valid_rows bigint, quarantined_rows bigint, quality_score double"
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of raw tables
# ---------------------------------------------------------------------------


def curate_raw_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate every drop of the four entities and return the quality score per table."""
    out = new_run_dir(spark, "curation")
    return curate(spark, read_entities(spark, data_dir), out)


def rule_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows rejected by each rule of the full curation, rules that reject nothing included."""
    tagged = tag_entities(read_entities(spark, data_dir))
    parts = []
    for i, e in enumerate(ENTITIES):
        v = rule_violations(tagged[e], DEFAULT_RULES, e).select(
            F.lit(e).alias("table_name"), "rule", "violations", (F.lit(i * 100) + F.col("rule_order")).alias("_o")
        )
        parts.append(v)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("_o").drop("_o")


def apply_order_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag every raw order with the first order rule it fails, against the curated customers."""
    raw = read_entities(spark, data_dir)
    tagged = tag_entities(raw, DEFAULT_RULES, ("customers", "orders"))["orders"]
    return tagged.select("order_id", "customer_id", "status", "dt", F.col(FAILED_RULE).alias("failed_rule"))


def process_table(df: DataFrame, key_cols: Sequence[str], required_cols: Sequence[str], table_name: str) -> DataFrame:
    """Basic cleaning: blanks to NULL, one row per key, incomplete rows quarantined, scored.

    Returns the quality row of the table.  A required column the table
    lacks is an error.
    """
    missing = [c for c in required_cols if c not in df.columns]
    if missing:
        raise ValueError(f"required columns not in {table_name}: {missing}")
    d = deduplicate(handle_nulls(df.drop(ROW_ID)), key_cols)
    complete = F.lit(True)
    for c in required_cols:
        complete = complete & F.col(c).isNotNull()
    tagged = d.withColumn(FAILED_RULE, F.when(~complete, F.lit("Completeness:" + ",".join(required_cols))))
    return quality_score(tagged, table_name)


def clean_and_split_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basic cleaning of each raw entity with its key and required columns, scored."""
    raw = read_entities(spark, data_dir, with_row_id=False)
    out = None
    for e in ENTITIES:
        keys, required = CLEANING_SPEC[e]
        row = process_table(raw[e], keys, required, e)
        out = row if out is None else out.unionByName(row)
    return out


def orders_with_known_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw orders whose customer exists among raw customers (exact text; NULL never matches)."""
    orders = handle_nulls(read_table(spark, data_dir, SHOP_ORDERS))
    customers = handle_nulls(read_table(spark, data_dir, SHOP_CUSTOMERS))
    return matching_rows(orders, customers, "customer_id")


def order_items_unknown_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw order lines whose product is NULL or missing from the product catalogue."""
    items = handle_nulls(read_table(spark, data_dir, SHOP_ORDER_ITEMS))
    products = handle_nulls(read_table(spark, data_dir, SHOP_PRODUCTS))
    return orphan_rows(items, products, "product_id")


def customer_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customer ids present in both orders and customers; NULL matches NULL here."""
    orders = handle_nulls(read_table(spark, data_dir, SHOP_ORDERS))
    customers = handle_nulls(read_table(spark, data_dir, SHOP_CUSTOMERS))
    return key_overlap(orders, customers, "customer_id")


__all__ = [
    "prepare",
    "tag_entities",
    "curated_frames",
    "curate",
    "process_table",
    "score_expr",
]


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named like the raw tables)
# ---------------------------------------------------------------------------

ORDERS_WITH_KNOWN_CUSTOMER_SQL = """
SELECT NULLIF(o.order_id, '') AS order_id, NULLIF(o.customer_id, '') AS customer_id, NULLIF(o.order_ts, '') AS order_ts,
       NULLIF(o.store_region, '') AS store_region, NULLIF(o.status, '') AS status,
       NULLIF(o.discount_code, '') AS discount_code, o.dt
FROM shop_orders o
WHERE NULLIF(o.customer_id, '') IN (SELECT NULLIF(customer_id, '') FROM shop_customers WHERE NULLIF(customer_id, '') IS NOT NULL)
"""

ORDER_ITEMS_UNKNOWN_PRODUCT_SQL = """
SELECT NULLIF(i.order_id, '') AS order_id, NULLIF(i.product_id, '') AS product_id, i.quantity, i.unit_price,
       i.line_total, NULLIF(i.discount_code, '') AS discount_code, i.dt
FROM shop_order_items i
WHERE NULLIF(i.product_id, '') IS NULL
   OR NULLIF(i.product_id, '') NOT IN (SELECT NULLIF(product_id, '') FROM shop_products WHERE NULLIF(product_id, '') IS NOT NULL)
"""

CUSTOMER_KEY_OVERLAP_SQL = """
SELECT NULLIF(customer_id, '') AS customer_id FROM shop_orders
INTERSECT
SELECT NULLIF(customer_id, '') AS customer_id FROM shop_customers
"""

# Rejections per rule: completeness, then one survivor per key, then the
# referential check of the survivors (copies of a key agree on the checked
# columns in these tables, so which copy survives does not change the counts).
RULE_VIOLATION_COUNTS_SQL = """
WITH cu AS (SELECT NULLIF(customer_id, '') AS k FROM shop_customers),
pr AS (SELECT NULLIF(product_id, '') AS k FROM shop_products),
ord AS (SELECT NULLIF(order_id, '') AS k, NULLIF(customer_id, '') AS c FROM shop_orders),
ord_first AS (SELECT k, c FROM ord WHERE k IS NOT NULL QUALIFY row_number() OVER (PARTITION BY k ORDER BY c) = 1),
it AS (SELECT NULLIF(product_id, '') AS p FROM shop_order_items)
SELECT 'customers' AS table_name, 'Completeness:customer_id' AS rule, CAST(count(*) FILTER (WHERE k IS NULL) AS BIGINT) AS violations FROM cu
UNION ALL SELECT 'customers', 'Uniqueness:customer_id', CAST(count(*) FILTER (WHERE k IS NOT NULL) - count(DISTINCT k) AS BIGINT) FROM cu
UNION ALL SELECT 'products', 'Completeness:product_id', CAST(count(*) FILTER (WHERE k IS NULL) AS BIGINT) FROM pr
UNION ALL SELECT 'products', 'Uniqueness:product_id', CAST(count(*) FILTER (WHERE k IS NOT NULL) - count(DISTINCT k) AS BIGINT) FROM pr
UNION ALL SELECT 'orders', 'Completeness:order_id', CAST(count(*) FILTER (WHERE k IS NULL) AS BIGINT) FROM ord
UNION ALL SELECT 'orders', 'Uniqueness:order_id', CAST(count(*) FILTER (WHERE k IS NOT NULL) - count(DISTINCT k) AS BIGINT) FROM ord
UNION ALL SELECT 'orders', 'ReferentialIntegrity:customer_id',
    CAST(count(*) FILTER (WHERE c IS NULL OR c NOT IN (SELECT k FROM cu WHERE k IS NOT NULL)) AS BIGINT) FROM ord_first
UNION ALL SELECT 'order_items', 'Completeness:product_id', CAST(count(*) FILTER (WHERE p IS NULL) AS BIGINT) FROM it
UNION ALL SELECT 'order_items', 'ReferentialIntegrity:product_id',
    CAST(count(*) FILTER (WHERE p IS NOT NULL AND p NOT IN (SELECT k FROM pr WHERE k IS NOT NULL)) AS BIGINT) FROM it
"""
