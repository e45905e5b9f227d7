"""Mix sources to target weights that change while a model trains.

Each source follows a schedule of weights over training time. Its integral is the source's share
of all tokens, and tells which part of the share is due by any time. A source's documents stand in
a fixed random order, so each begins at a known offset of the source's demand; inverting the
integral gives the time at which that offset is due, and thereby a position in training.
Everything is a column expression or an aggregation; no source has to fit into one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.tables import number_rows, store

# Weights at equally spaced times from start to end, linear in between; the mean weights are 3, 1 and 2.
SCHEDULES = ((4.0, 3.0, 2.0), (0.5, 1.0, 1.5), (2.0, 2.0, 2.0))
STRETCH_ROWS = 10_000


def word_count(text: Column | str) -> Column:
    """Words of a text, cut at ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def integrals(weights: Sequence[float]) -> list[float]:
    """Integral of a schedule up to each of its times; the whole of training lasts 1."""
    step = 1 / (len(weights) - 1)
    return list(accumulate(((a + b) / 2 * step for a, b in zip(weights, weights[1:], strict=False)), initial=0.0))


def due_time(share: Column, weights: Sequence[float]) -> Column:
    """The time by which ``share`` (0 to 1) of a source's demand is due: the inverted integral."""
    sums, step = integrals(weights), 1 / (len(weights) - 1)
    due, time = share * sums[-1], F.lit(1.0)
    for i in reversed(range(len(weights) - 1)):
        a, slope, rest = weights[i], (weights[i + 1] - weights[i]) / step, due - sums[i]
        root = F.sqrt(F.greatest(a * a + 2 * slope * rest, F.lit(0.0)))
        inside = F.when(rest > 0, i * step + F.least(2 * rest / (a + root), F.lit(step))).otherwise(i * step)
        time = F.when(due <= sums[i + 1], inside).otherwise(time)
    return time


def due_share(time: Column, weights: Sequence[float]) -> Column:
    """The part of a source's demand that is due by ``time``: the integral itself."""
    sums, step = integrals(weights), 1 / (len(weights) - 1)
    due = F.lit(0.0)
    for i, (a, b) in enumerate(zip(weights, weights[1:], strict=False)):
        spent = F.greatest(F.least(time - i * step, F.lit(step)), F.lit(0.0))
        due = due + a * spent + (b - a) / step * spent * spent / 2
    return due / sums[-1]


def with_targets(sources: DataFrame, demand: float, repeats: int) -> DataFrame:
    """Share ``demand`` by ``weight``; a source gives ``repeats`` times its ``source_size`` at most, the others take the rest."""
    most, level, weight = F.col("source_size") * repeats, 0.0, F.col("weight")
    while True:
        full = most <= weight * level
        left = sources.agg(F.sum(F.when(full, most)).alias("full"), F.sum(F.when(~full, weight)).alias("weight")).first()
        raised = (demand - (left["full"] or 0)) / left["weight"] if left["weight"] else level
        if raised <= level:
            return sources.withColumn("target", F.least(weight * level, most.cast("double")))
        level = raised


def plan_mix(docs: DataFrame, schedules: Sequence[Sequence[float]] = SCHEDULES, demand: float = 1.5, repeats: int = 2) -> DataFrame:
    """Choose how often each document is read, and where in training.

    ``docs`` has ``doc_id``, ``source`` and ``text``. The sources, in order of their names with NULL last,
    follow ``schedules`` in turn. All of them together give ``demand`` times the words there are, and each gives
    at most ``repeats`` times its own. Documents are read whole, but for the last reading of a source,
    which stops at the target. Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``,
    ``taken`` (words, repeats counted) and ``positions`` (the words read in training before each
    reading, about). NULL and empty texts take no words; repeated rows are documents of their own;
    an empty table gives no rows. Reruns over the same rows agree. Other columns are ignored.
    """
    order = F.xxhash64(F.col("doc_id"), F.lit(7))
    rows = docs.select("doc_id", "source", word_count("text").alias("size"), order.alias("_order"), F.monotonically_increasing_id().alias("_made"))
    # Stored first: dealing rows out by range evaluates them twice, and their sizes read whole texts.
    placed = number_rows(store(rows, "mix-sizes"), [F.col("source").asc_nulls_last(), "_order", "size", "_made"], "mix-order").drop("_order", "_made")
    # Words before each document: first within a stretch of the order, then those of all earlier stretches.
    stretch = F.floor(F.col("number") / STRETCH_ROWS)
    placed = placed.withColumn("_stretch", stretch)
    earlier = Window.orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("_stretch").agg(F.sum("size").alias("_words")).select("_stretch", F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy("_stretch").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("size").over(within), F.lit(0)) + F.col("_start")
    placed = store(placed.join(totals, "_stretch").withColumn("before", before).drop("_stretch", "_start"), "mix-offsets")

    sources = placed.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("before").alias("_first"), F.min("number").alias("_rank"))
    sources = number_rows(sources, ["_rank"], "mix-sources").withColumn("schedule", F.col("number") % len(schedules)).drop("number", "_rank")
    means = F.array(*(F.lit(integrals(s)[-1]) for s in schedules))
    words = sources.agg(F.sum("source_size")).first()[0] or 0
    sources = store(with_targets(sources.withColumn("weight", F.get(means, F.col("schedule"))), demand * words, repeats), "mix-targets")
    totals_due = {r["schedule"]: r["target"] for r in sources.groupBy("schedule").agg(F.sum("target").alias("target")).collect()}

    def position(offset: Column) -> Column:
        """Words that all sources together have given by the time at which ``offset`` words of this one are due."""
        share = F.when(F.col("target") > 0, offset / F.col("target")).otherwise(0.0)
        time = F.lit(0.0)
        for k, weights in enumerate(schedules):
            time = F.when(F.col("schedule") == k, due_time(share, weights)).otherwise(time)
        return F.transform(F.array(time), lambda t: F.floor(sum((due_share(t, schedules[k]) * due for k, due in totals_due.items()), F.lit(0.0))))[0]

    near = sources.withColumnRenamed("source", "_source")
    rows = placed.join(near, F.col("source").eqNullSafe(F.col("_source"))).withColumn("_at", F.col("before") - F.col("_first"))
    starts = F.array(*(F.col("_at") + k * F.col("source_size") for k in range(repeats)))
    end = F.round("target").cast("long")
    read = F.when(F.col("size") > 0, F.filter(starts, lambda start: start < end)).otherwise(F.array().cast("array<bigint>"))
    words = F.aggregate("_read", F.lit(0).cast("long"), lambda total, start: total + F.least(F.col("size"), end - start))
    rows = rows.withColumn("_read", read).withColumn("taken", words)
    return rows.withColumn("positions", F.transform("_read", position)).select("doc_id", "source", "size", "source_size", "target", "taken", "positions")


def in_training_order(planned: DataFrame) -> DataFrame:
    """One row for each reading, sorted by its ``position``: the document's ``reading``, from 0, and its first ``words``.

    Documents that are never read come last, with one row whose ``position`` is NULL.
    """
    readings = planned.select("*", F.posexplode_outer("positions").alias("reading", "position")).drop("positions")
    readings = readings.withColumn("words", F.least(F.col("size"), F.col("taken") - F.col("reading") * F.col("size")))
    return readings.orderBy(F.col("position").asc_nulls_last(), "doc_id")
