"""Data-quality operators: rule checks, valid/quarantine splits, scores and expectations.

A check never drops rows silently: it tags each row with the first rule it
fails (``failed_rule``), and the valid and quarantine outputs are two filters
of that one tagged frame, so together they equal the input as a bag.

Skew: uniqueness is decided by an aggregation (the smallest row id per key,
with map-side partial aggregation) joined back on the key, never by a window
over the whole key group, so a key holding a third of all rows is split by
adaptive execution's skew-join handling instead of landing in one task.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from emporium.config import sized_broadcast

FAILED_RULE = "failed_rule"
ROW_ID = "_row_id"

COMPLETENESS = "Completeness"
UNIQUENESS = "Uniqueness"
REFERENTIAL = "ReferentialIntegrity"
KNOWN_CHECKS = (COMPLETENESS, UNIQUENESS, REFERENTIAL)


@dataclass(frozen=True)
class Rule:
    """One quality rule: ``check`` applied to ``column`` of ``table``.

    ``referenced`` names the parent key as ``table.column`` for referential
    rules.
    """

    table: str
    check: str
    column: str
    referenced: str | None = None

    @property
    def name(self) -> str:
        return f"{self.check}:{self.column}"

    @property
    def parent(self) -> tuple[str, str]:
        if not self.referenced or "." not in self.referenced:
            raise ValueError(f"rule {self.name} needs a referenced column 'table.column'")
        table, column = self.referenced.split(".", 1)
        return table, column


# The curation rule set, in the order the rules are applied.
DEFAULT_RULES_JSON = """
{
  "Rules": [
    { "Table": "orders", "Check": "Completeness", "Column": "order_id" },
    { "Table": "orders", "Check": "Uniqueness", "Column": "order_id" },
    { "Table": "orders", "Check": "ReferentialIntegrity", "Column": "customer_id", "ReferencedColumn": "customers.customer_id" },
    { "Table": "order_items", "Check": "Completeness", "Column": "product_id" },
    { "Table": "order_items", "Check": "ReferentialIntegrity", "Column": "product_id", "ReferencedColumn": "products.product_id" },
    { "Table": "customers", "Check": "Completeness", "Column": "customer_id" },
    { "Table": "customers", "Check": "Uniqueness", "Column": "customer_id" },
    { "Table": "products", "Check": "Completeness", "Column": "product_id" },
    { "Table": "products", "Check": "Uniqueness", "Column": "product_id" }
  ]
}
"""


def parse_rules(text: str) -> list[Rule]:
    """Parse a JSON rule file of ``{"Rules": [{Table, Check, Column, ReferencedColumn?}]}``."""
    doc = json.loads(text)
    return [
        Rule(r["Table"], r["Check"], r["Column"], r.get("ReferencedColumn"))
        for r in doc["Rules"]
    ]


DEFAULT_RULES: list[Rule] = parse_rules(DEFAULT_RULES_JSON)


def rules_for_table(rules: Iterable[Rule], table: str) -> list[Rule]:
    """The rules of one table, in file order.  Unknown checks raise at once."""
    chosen = [r for r in rules if r.table == table]
    for r in chosen:
        if r.check not in KNOWN_CHECKS:
            raise ValueError(f"unknown quality check {r.check!r} in rule for table {table!r}")
    return chosen


# ---------------------------------------------------------------------------
# Single checks, each returning (valid, quarantine)
# ---------------------------------------------------------------------------


def split(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid rows (no failed rule, tag column dropped) and quarantined rows (tag kept)."""
    valid = tagged.where(F.col(FAILED_RULE).isNull()).drop(FAILED_RULE)
    quarantine = tagged.where(F.col(FAILED_RULE).isNotNull())
    return valid, quarantine


def check_completeness(
    df: DataFrame, required_cols: Sequence[str], skip_missing: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Quarantine rows in which any required column is NULL.

    A required column the table lacks is an error unless ``skip_missing``.
    """
    missing = [c for c in required_cols if c not in df.columns]
    if missing and not skip_missing:
        raise ValueError(f"required columns not in table: {missing}")
    present = [c for c in required_cols if c in df.columns]
    if not present:
        return df, df.limit(0)
    complete = F.lit(True)
    for c in present:
        complete = complete & F.col(c).isNotNull()
    return df.where(complete), df.where(~complete)


def with_row_id(df: DataFrame) -> DataFrame:
    """Make sure the frame carries a unique row id.

    Tables read with ``sources.tables.read_table(..., with_row_id=True)``
    already carry one taken from the file path and row position, which is the
    same under any partitioning and on recomputation.  Otherwise a
    ``monotonically_increasing_id`` is added; it is stable as long as the
    frame is a file scan with narrow transforms on top.
    """
    if ROW_ID in df.columns:
        return df
    return df.withColumn(
        ROW_ID,
        F.struct(F.lit(0).cast("long").alias("file"), F.monotonically_increasing_id().alias("row")),
    )


def _tag(df: DataFrame, condition, name: str) -> DataFrame:
    """Set ``failed_rule`` to ``name`` where ``condition`` holds and no rule failed yet."""
    return df.withColumn(FAILED_RULE, F.coalesce(F.col(FAILED_RULE), F.when(condition, F.lit(name))))


def _start(df: DataFrame) -> DataFrame:
    if FAILED_RULE in df.columns:
        return df
    return df.withColumn(FAILED_RULE, F.lit(None).cast("string"))


def tag_duplicates(df: DataFrame, keys: Sequence[str], name: str, stored: bool = False) -> DataFrame:
    """Among rows not yet rejected, keep the smallest row id per key and tag the rest.

    NULL keys compare equal.  Rows already rejected by an earlier rule are
    not seen and cannot push out another copy.  Only keys that have copies are
    joined back, so the joined side stays small however many keys there are.
    If the rows are ``stored``, those keys are counted first, and few of them
    are sent to the rows, which then stay where they are.
    """
    df = with_row_id(_start(df))
    keys = list(keys)
    winners = (
        df.where(F.col(FAILED_RULE).isNull())
        .groupBy(*keys)
        .agg(F.min(ROW_ID).alias("_winner"), F.count(F.lit(1)).alias("_copies"))
        .where("_copies > 1")
        .select(*[F.col(k).alias(f"_wk{i}") for i, k in enumerate(keys)], "_winner")
    )
    if stored:
        winners = sized_broadcast(winners)
    cond = None
    for i, k in enumerate(keys):
        c = df[k].eqNullSafe(winners[f"_wk{i}"])
        cond = c if cond is None else cond & c
    joined = df.join(winners, cond, "left")
    tagged = _tag(
        joined,
        F.col(FAILED_RULE).isNull() & F.coalesce(F.col(ROW_ID) != F.col("_winner"), F.lit(False)),
        name,
    )
    return tagged.drop("_winner", *[f"_wk{i}" for i in range(len(keys))])


def uniqueness_check(df: DataFrame, column: str | Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Keep one row per key and quarantine the other copies."""
    keys = [column] if isinstance(column, str) else list(column)
    tagged = tag_duplicates(df, keys, f"{UNIQUENESS}:{','.join(keys)}")
    valid, quarantine = split(tagged)
    return valid, quarantine


def tag_missing_parent(
    df: DataFrame, column: str, parent_keys: DataFrame, parent_column: str, name: str
) -> DataFrame:
    """Tag rows (not yet rejected) whose key is NULL or absent from the parent keys.

    The parent side is reduced to its distinct non-NULL keys first; the join
    keeps the child's columns only.
    """
    df = _start(df)
    keys = (
        parent_keys.select(F.col(parent_column).alias("_parent_key"))
        .where(F.col("_parent_key").isNotNull())
        .distinct()
        .withColumn("_parent_found", F.lit(True))
    )
    joined = df.join(keys, df[column] == keys["_parent_key"], "left")
    tagged = _tag(joined, F.col("_parent_found").isNull(), name)
    return tagged.drop("_parent_key", "_parent_found")


def referential_integrity_check(
    df: DataFrame, column: str, ref_df: DataFrame, ref_column: str
) -> tuple[DataFrame, DataFrame]:
    """Split on the key existing in the parent; a NULL key is quarantined."""
    tagged = tag_missing_parent(df, column, ref_df, ref_column, f"{REFERENTIAL}:{column}")
    return split(tagged)


# ---------------------------------------------------------------------------
# Ordered rule sets
# ---------------------------------------------------------------------------


def tag_seen_keys(df: DataFrame, column: str, seen: DataFrame, name: str) -> DataFrame:
    """Tag rows (not yet rejected) whose key already occurs in ``seen`` (keys curated earlier)."""
    df = _start(df)
    keys = (
        seen.select(F.col(column).alias("_seen_key"))
        .where(F.col("_seen_key").isNotNull())
        .distinct()
        .withColumn("_seen", F.lit(True))
    )
    joined = df.join(keys, df[column] == keys["_seen_key"], "left")
    return _tag(joined, F.col("_seen").isNotNull(), name).drop("_seen_key", "_seen")


def apply_rules(
    df: DataFrame,
    rules: Sequence[Rule],
    reference_dfs: Mapping[str, DataFrame] | None = None,
    prior_keys: Mapping[str, DataFrame] | None = None,
    stored: bool = False,
) -> DataFrame:
    """Tag each row with the name of the first rule it fails, or NULL.

    Rules run in order and each sees only the rows that passed the earlier
    ones, all inside one lazy plan.  ``reference_dfs`` maps a parent table
    name to its curated rows for referential rules.  ``prior_keys`` maps a
    unique column to keys curated by earlier runs, which then fail the
    uniqueness rule too.  ``stored`` tells that ``df`` is persisted, with its
    row id, and cheap to read several times.  An unknown check raises.
    """
    reference_dfs = reference_dfs or {}
    prior_keys = prior_keys or {}
    # A generated id must be taken before any join: after one, each branch of the plan could
    # number the rows in another order.
    tagged = _start(with_row_id(df) if any(r.check == UNIQUENESS for r in rules) else df)
    for rule in rules:
        if rule.check == COMPLETENESS:
            tagged = _tag(tagged, F.col(rule.column).isNull(), rule.name)
        elif rule.check == UNIQUENESS:
            if rule.column in prior_keys:
                tagged = tag_seen_keys(tagged, rule.column, prior_keys[rule.column], rule.name)
            tagged = tag_duplicates(tagged, [rule.column], rule.name, stored)
        elif rule.check == REFERENTIAL:
            table, column = rule.parent
            if table not in reference_dfs:
                raise ValueError(f"rule {rule.name} needs the curated {table!r} rows")
            tagged = tag_missing_parent(tagged, rule.column, reference_dfs[table], column, rule.name)
        else:
            raise ValueError(f"unknown quality check {rule.check!r} in rule {rule.name}")
    return tagged


def failed_rows(
    df: DataFrame,
    rules: Sequence[Rule],
    reference_dfs: Mapping[str, DataFrame] | None = None,
    prior_keys: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Row id and first failed rule of each row that fails one; ``df`` is persisted, with its row id.

    Only the columns that the rules check are exchanged, however wide the rows are.
    """
    checked = df.select(ROW_ID, *dict.fromkeys(r.column for r in rules))
    tagged = apply_rules(checked, rules, reference_dfs, prior_keys, stored=True)
    return tagged.where(F.col(FAILED_RULE).isNotNull()).select(ROW_ID, FAILED_RULE)


def surviving_keys(df: DataFrame, rules: Sequence[Rule], key: str) -> DataFrame | None:
    """The distinct keys that pass ``rules``, computed without tagging rows.

    When every rule is a completeness or uniqueness check on ``key`` itself,
    exactly one row survives per non-NULL key, so the surviving keys are the
    distinct non-NULL keys: one partial aggregation instead of a tag-and-join.
    Returns None when the rules do not allow the shortcut.
    """
    if all(r.column == key and r.check in (COMPLETENESS, UNIQUENESS) for r in rules):
        return df.select(key).where(F.col(key).isNotNull()).distinct()
    return None


def rule_violations(tagged: DataFrame, rules: Sequence[Rule] | None = None, table: str | None = None) -> DataFrame:
    """Rows rejected per rule: ``(rule, violations)``.

    With ``rules`` given, every rule gets a row, including those that reject
    nothing (the rule list is configuration, joined as a tiny frame).
    """
    counts = (
        tagged.where(F.col(FAILED_RULE).isNotNull())
        .groupBy(F.col(FAILED_RULE).alias("rule"))
        .agg(F.count(F.lit(1)).alias("violations"))
    )
    if rules is None:
        return counts
    spark = tagged.sparkSession
    names = spark.createDataFrame(
        [(i, r.name) for i, r in enumerate(rules) if table is None or r.table == table],
        "rule_order int, rule string",
    )
    return (
        names.join(counts, "rule", "left")
        .select("rule_order", "rule", F.coalesce("violations", F.lit(0)).cast("long").alias("violations"))
    )


def quality_score(tagged: DataFrame, table_name: str) -> DataFrame:
    """One row: valid and quarantined counts and ``100 * valid / total`` (100 when empty)."""
    agg = tagged.agg(
        F.count_if(F.col(FAILED_RULE).isNull()).alias("valid_rows"),
        F.count_if(F.col(FAILED_RULE).isNotNull()).alias("quarantined_rows"),
    )
    return agg.select(
        F.lit(table_name).alias("table_name"),
        F.col("valid_rows").cast("long").alias("valid_rows"),
        F.col("quarantined_rows").cast("long").alias("quarantined_rows"),
        score_expr("valid_rows", "quarantined_rows").alias("quality_score"),
    )


def score_expr(valid: str, quarantined: str):
    total = F.col(valid) + F.col(quarantined)
    return F.when(total == 0, F.lit(100.0)).otherwise(F.col(valid) * 100.0 / total).cast("double")


# ---------------------------------------------------------------------------
# Expectations
# ---------------------------------------------------------------------------


class ExpectationFailed(RuntimeError):
    """Raised when a fail-action expectation has violations; carries the report."""

    def __init__(self, message: str, report: list[tuple[str, str, int]]):
        super().__init__(message)
        self.report = report


@dataclass(frozen=True)
class Expectation:
    """A named SQL predicate that valid rows satisfy; NULL counts as a violation.

    ``action`` is ``warn`` (keep the row), ``drop`` (remove it) or ``fail``
    (stop the run before anything is published).
    """

    name: str
    predicate: str
    action: str

    def violated(self):
        return ~F.coalesce(F.expr(self.predicate), F.lit(False))


def observe_expectations(df: DataFrame, expectations: Sequence[Expectation]) -> tuple[DataFrame, Observation]:
    """Count each expectation's violations as a side metric of the next action on ``df``.

    The counts are collected while the rows stream through the write, so no
    extra pass over the data is needed.  Rows failing a ``drop``
    expectation are removed after counting.
    """
    obs = Observation("expectations")
    counted = df.observe(
        obs,
        *[F.count_if(e.violated()).alias(e.name) for e in expectations],
        F.count(F.lit(1)).alias("_rows"),
    )
    for e in expectations:
        if e.action == "drop":
            counted = counted.where(~e.violated())
        elif e.action not in ("warn", "fail"):
            raise ValueError(f"unknown expectation action {e.action!r}")
    return counted, obs


def expect(df: DataFrame, name: str, predicate: str) -> tuple[DataFrame, Observation]:
    """Keep violating rows and count them."""
    return observe_expectations(df, [Expectation(name, predicate, "warn")])


def expect_or_drop(df: DataFrame, name: str, predicate: str) -> tuple[DataFrame, Observation]:
    """Remove violating rows, counting them."""
    return observe_expectations(df, [Expectation(name, predicate, "drop")])


def expect_or_fail(df: DataFrame, name: str, predicate: str) -> tuple[DataFrame, Observation]:
    """Count violations; the caller raises before publishing when any occurred."""
    return observe_expectations(df, [Expectation(name, predicate, "fail")])


# ---------------------------------------------------------------------------
# Key checks between tables
# ---------------------------------------------------------------------------


def matching_rows(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Child rows whose key exists in the parent (NULL never matches); each row at most once."""
    pk = parent_key or key
    keys = parent.select(F.col(pk).alias("_pk")).where(F.col("_pk").isNotNull())
    return child.join(keys, child[key] == keys["_pk"], "left_semi")


def orphan_rows(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Child rows whose key is NULL or missing from the parent: the complement of ``matching_rows``."""
    pk = parent_key or key
    keys = parent.select(F.col(pk).alias("_pk")).where(F.col("_pk").isNotNull())
    return child.join(keys, child[key] == keys["_pk"], "left_anti")


def union_quarantine(*dfs: DataFrame) -> DataFrame:
    """Bag union of rejected rows by column name; missing columns become NULL."""
    if not dfs:
        raise ValueError("union_quarantine needs at least one frame")
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def key_overlap(a: DataFrame, b: DataFrame, col: str) -> DataFrame:
    """Distinct values of ``col`` present in both frames; here NULL matches NULL."""
    return a.select(col).intersect(b.select(col))


def reconcile_counts(before: DataFrame, after: DataFrame, names=("bronze_records", "silver_records", "removed_records")) -> DataFrame:
    """Rows in, rows out and rows removed, as one row."""
    n_in, n_out, n_removed = names
    left = before.agg(F.count(F.lit(1)).alias(n_in))
    right = after.agg(F.count(F.lit(1)).alias(n_out))
    return left.crossJoin(right).select(
        F.col(n_in).cast("long"), F.col(n_out).cast("long"), (F.col(n_in) - F.col(n_out)).cast("long").alias(n_removed)
    )
