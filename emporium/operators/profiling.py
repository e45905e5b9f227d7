"""Profiling: row and NULL counts, duplicates, ranges, summary statistics and histograms.

Everything is a handful of global or grouped aggregations with map-side
partial aggregation.  Exact quantiles avoid collecting all values in one
task: they count distinct values, locate the needed ranks through a bounded
number of equal-width buckets, and only order the values of those buckets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, total_records)`` for each named frame."""
    parts = [df.agg(F.count(F.lit(1)).alias("total_records")).select(F.lit(name).alias("table_name"), "total_records") for name, df in tables.items()]
    return _union(parts)


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _unpivot(wide: DataFrame, cols: Sequence[str], name_col: str, value_col: str) -> DataFrame:
    return wide.unpivot([], list(cols), name_col, value_col)


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """``(column_name, null_count)`` per column, from one aggregation.  Empty text is not NULL."""
    cols = list(cols or df.columns)
    wide = df.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in cols])
    return _unpivot(wide, cols, "column_name", "null_count")


def null_rates(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """``(column_name, null_rate)``: NULL values over rows, from one aggregation."""
    cols = list(cols or df.columns)
    wide = df.agg(*[F.avg(F.col(c).isNull().cast("double")).alias(c) for c in cols])
    return _unpivot(wide, cols, "column_name", "null_rate")


def duplicate_count(df: DataFrame) -> DataFrame:
    """Whole-row copies beyond the first, and total rows; NULL equals NULL.

    Grouping on every column collapses each copy group on the map side, so a
    group holding a large share of rows costs no more than any other.
    """
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("duplicate_rows"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total_records"),
    )


def value_range(df: DataFrame, col: str | Column, lo: str = "min_value", hi: str = "max_value") -> DataFrame:
    """Minimum and maximum of a column (NULL ignored)."""
    c = F.col(col) if isinstance(col, str) else col
    return df.agg(F.min(c).alias(lo), F.max(c).alias(hi))


def invalid_counts(df: DataFrame, predicates: Mapping[str, Column]) -> DataFrame:
    """One row counting the rows that satisfy each named predicate (NULL does not count)."""
    return df.agg(*[F.count_if(F.coalesce(p, F.lit(False))).cast("long").alias(n) for n, p in predicates.items()])


def approx_distinct(df: DataFrame, col: str, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct non-NULL values (HyperLogLog++, relative error ``rsd``)."""
    return df.agg(F.approx_count_distinct(col, rsd).cast("long").alias("approx_distinct"))


def distinct_keys(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of one column."""
    return df.select(col).distinct()


def preview(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """The first ``n`` rows in a stable order (a distributed top-n, not a full sort)."""
    return df.orderBy(*[F.asc_nulls_last(c) for c in order_by]).limit(n)


def exact_quantiles(df: DataFrame, col: str, probs: Sequence[float], buckets: int = 4096) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics.

    For probability q the value at zero-based position q*(n-1) of the
    sorted non-NULL values is returned, interpolating between neighbours.
    Output: one row with columns ``q0, q1, ...`` in the order of ``probs``.
    """
    v = F.col(col).cast("double")
    counts = df.where(v.isNotNull()).groupBy(v.alias("v")).agg(F.count(F.lit(1)).alias("c"))
    stats = counts.agg(F.sum("c").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"))
    scale = F.when(F.col("hi") > F.col("lo"), F.lit(buckets) / (F.col("hi") - F.col("lo")))
    bucket = F.coalesce(F.least(F.floor((F.col("v") - F.col("lo")) * scale), F.lit(buckets - 1)), F.lit(0)).cast("int")
    tagged = counts.crossJoin(stats).select("v", "c", bucket.alias("b"))
    per_bucket = tagged.groupBy("b").agg(F.sum("c").alias("bc"))
    # At most `buckets` rows: a running sum over them is cheap even in one partition.
    spans = per_bucket.select(
        "b",
        (F.sum("bc").over(Window.orderBy("b").rowsBetween(Window.unboundedPreceding, 0)) - F.col("bc")).alias("first_rank"),
        "bc",
    )
    wanted = stats.where(F.col("n") > 0).select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("qi"),
                        (F.lit(q) * (F.col("n") - 1)).alias("pos"),
                    )
                    for i, q in enumerate(probs)
                ]
            )
        ).alias("t"),
        "n",
    ).select(
        "t.qi",
        "t.pos",
        F.floor("t.pos").cast("long").alias("r_lo"),
        F.least(F.floor("t.pos") + 1, F.col("n") - 1).cast("long").alias("r_hi"),
    )
    ranks = wanted.select("qi", F.col("r_lo").alias("r")).union(wanted.select("qi", F.col("r_hi").alias("r")))
    located = ranks.join(spans, (F.col("r") >= F.col("first_rank")) & (F.col("r") < F.col("first_rank") + F.col("bc")))
    needed = located.select("b").distinct()
    inside = tagged.join(F.broadcast(needed), "b", "left_semi")
    w = Window.partitionBy("b").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    ordered = inside.select("b", "v", (F.sum("c").over(w) - F.col("c")).alias("start"), "c")
    values = (
        located.select("qi", "r", "b", "first_rank")
        .join(ordered, "b")
        .where((F.col("r") - F.col("first_rank") >= F.col("start")) & (F.col("r") - F.col("first_rank") < F.col("start") + F.col("c")))
        .select("qi", "r", "v")
    )
    lo = values.select("qi", F.col("r").alias("r_lo"), F.col("v").alias("v_lo"))
    hi = values.select("qi", F.col("r").alias("r_hi"), F.col("v").alias("v_hi"))
    result = (
        wanted.join(lo, ["qi", "r_lo"]).join(hi, ["qi", "r_hi"])
        .select("qi", (F.col("v_lo") + (F.col("pos") - F.col("r_lo")) * (F.col("v_hi") - F.col("v_lo"))).alias("value"))
    )
    spark = df.sparkSession
    slots = spark.range(len(probs)).select(F.col("id").cast("int").alias("qi"))
    return (
        slots.join(result, "qi", "left")
        .groupBy()
        .pivot("qi", list(range(len(probs))))
        .agg(F.first("value"))
        .select(*[F.col(str(i)).alias(f"q{i}") for i in range(len(probs))])
    )


def describe_numeric(df: DataFrame, col: str) -> DataFrame:
    """Count, mean, sample deviation, minimum, quartiles and maximum of a column."""
    v = F.col(col).cast("double")
    moments = df.agg(
        F.count(v).cast("long").alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )
    quartiles = exact_quantiles(df, col, (0.25, 0.5, 0.75))
    return moments.crossJoin(quartiles).select(
        "count",
        "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min",
        F.col("q0").alias("p25"),
        F.col("q1").alias("p50"),
        F.col("q2").alias("p75"),
        "max",
    )


def histogram(df: DataFrame, col: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram between the minimum and maximum, empty bins included.

    The maximum falls in the last bin; when all values are equal every value
    is in bin 0.  No rows when no value exists.
    """
    v = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    stats = v.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).where(F.col("lo").isNotNull())
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    bin_of = F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(
        F.least(F.floor((F.col("v") - F.col("lo")) / width), F.lit(bins - 1))
    ).cast("int")
    counts = v.crossJoin(F.broadcast(stats)).select(bin_of.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("row_count"))
    spark = df.sparkSession
    grid = stats.crossJoin(spark.range(bins).select(F.col("id").cast("int").alias("bin"))).select(
        "bin",
        (F.col("lo") + F.col("bin") * width).alias("bin_start"),
        (F.col("lo") + (F.col("bin") + 1) * width).alias("bin_end"),
    )
    return (
        grid.join(counts, "bin", "left")
        .select("bin", "bin_start", "bin_end", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"))
        .orderBy("bin")
    )


def null_map(df: DataFrame, bucket: Column, bucket_name: str, cols: Sequence[str] | None = None) -> DataFrame:
    """NULL fraction of each column per bucket: the data behind a NULL heat map."""
    cols = list(cols or df.columns)
    wide = df.groupBy(bucket.alias(bucket_name)).agg(*[F.avg(F.col(c).isNull().cast("double")).alias(c) for c in cols])
    return wide.unpivot([bucket_name], cols, "column_name", "null_rate")
