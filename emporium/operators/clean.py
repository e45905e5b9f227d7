"""Row cleansing: blanks, casts, normalisation, time parts and deduplication.

Every function is a lazy ``DataFrame -> DataFrame`` transform; none of them
runs a Spark job.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.functions.parsing import (
    blank_to_null,
    parse_decimal,
    parse_flag,
    parse_iso_timestamp,
)

# Column kinds understood by ``cast_columns``.
_KINDS = ("string", "int", "bigint", "double", "decimal_text", "flag", "date", "timestamp")


def handle_nulls(df: DataFrame) -> DataFrame:
    """Turn empty text into NULL in every string column; white space is kept."""
    exprs = {
        f.name: blank_to_null(f.name)
        for f in df.schema.fields
        if isinstance(f.dataType, T.StringType)
    }
    return df.withColumns(exprs) if exprs else df


def _cast(c: str, kind: str) -> Column:
    if kind == "decimal_text":
        return parse_decimal(c)
    if kind == "flag":
        return parse_flag(c)
    if kind == "timestamp":
        return parse_iso_timestamp(c)
    if kind == "date":
        return F.to_date(parse_iso_timestamp(c))
    if kind in ("int", "bigint", "double", "string"):
        return F.col(c).try_cast(kind)
    raise ValueError(f"unknown column kind {kind!r}; expected one of {_KINDS}")


def cast_columns(df: DataFrame, kinds: dict[str, str]) -> DataFrame:
    """Cast columns in one projection; text that does not parse becomes NULL.

    ``kinds`` maps a column to ``string``, ``int``, ``bigint``, ``double``,
    ``decimal_text`` (strict decimal text to double), ``flag`` (yes/no text to
    boolean), ``date`` or ``timestamp`` (strict ISO text, no zone).
    """
    present = {c: k for c, k in kinds.items() if c in df.columns}
    return df.withColumns({c: _cast(c, k) for c, k in present.items()}) if present else df


def reconcile_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Add the schema's missing columns as typed NULLs and order columns as the schema does."""
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    extra = [c for c in df.columns if c not in schema.fieldNames()]
    return df.select(*cols, *extra)


def drop_null_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows in which any of ``cols`` is NULL."""
    return df.dropna(how="any", subset=list(cols))


def normalize_text(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Lower-case and strip leading and trailing spaces; NULL stays NULL."""
    return df.withColumns({c: F.lower(F.trim(F.col(c))) for c in cols})


def parse_timestamp(df: DataFrame, col: str, require_time: bool = True) -> DataFrame:
    """Replace ISO text in ``col`` by ``timestamp_ntz``; malformed values become NULL."""
    return df.withColumn(col, parse_iso_timestamp(col, require_time=require_time))


def filter_allowed(
    df: DataFrame,
    col: str,
    values: Sequence[str],
    aliases: dict[str, str] | None = None,
) -> DataFrame:
    """Keep rows whose ``col`` is one of ``values``; NULL is dropped.

    ``aliases`` optionally renames old spellings first (for example an old
    app's ``add_to_cart`` to ``cart``).
    """
    if aliases:
        mapped = F.col(col)
        for old, new in aliases.items():
            mapped = F.when(F.col(col) == old, F.lit(new)).otherwise(mapped)
        df = df.withColumn(col, mapped)
    return df.where(F.col(col).isin(*values))


def derive_time_parts(
    df: DataFrame, ts: str, date_col: str = "event_date", hour_col: str = "event_hour"
) -> DataFrame:
    """Add the calendar date and hour (0-23) of a zone-less timestamp."""
    return df.withColumns({date_col: F.to_date(F.col(ts)), hour_col: F.hour(F.col(ts)).cast("int")})


def add_audit_columns(df: DataFrame, processing_col: str = "processing_timestamp", now=None) -> DataFrame:
    """Stamp rows with the processing time (``now`` overrides the clock, as in tests)."""
    value = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
    return df.withColumn(processing_col, value)


def conform(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Select exactly ``cols``, in that order."""
    return df.select(*cols)


def filter_dates(df: DataFrame, col: str, start, end=None) -> DataFrame:
    """Keep one date, or an inclusive date range when ``end`` is given."""
    d = F.col(col).cast("date")
    if end is None:
        return df.where(d == F.lit(start).cast("date"))
    return df.where(d.between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def deduplicate(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per single or composite key; NULL keys form one group.

    Spark plans this as an aggregate with a map-side partial step, so a key
    holding a large share of rows is collapsed before the shuffle.
    """
    return df.dropDuplicates(list(keys))


def keep_latest(
    df: DataFrame,
    keys: Sequence[str],
    latest_by: str,
    tiebreak: Sequence[str] | None = None,
) -> DataFrame:
    """Keep the row with the greatest ``latest_by`` per key.

    Ties go to the row whose ``tiebreak`` columns are smallest (NULL first);
    by default these are all remaining columns in table order, so the result
    does not depend on input order or partitioning.  The choice is one
    aggregation of a struct minimum: partial aggregation collapses every hot
    key on the map side, so no task ever holds a whole group.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    if tiebreak is None:
        tiebreak = [c for c in others if c != latest_by]
    rest = [c for c in others if c != latest_by and c not in tiebreak]
    dtype = df.schema[latest_by].dataType
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        order = -F.unix_micros(F.col(latest_by).cast("timestamp"))
    elif isinstance(dtype, T.NumericType):
        order = -F.col(latest_by)
    elif isinstance(dtype, T.DateType):
        order = -F.unix_date(F.col(latest_by))
    else:
        raise TypeError(f"keep_latest needs a numeric or time column, got {dtype}")
    # NULL in latest_by sorts after every real value.
    order = F.coalesce(order, F.lit(2**62).cast("long"))
    packed = F.struct(
        order.alias("_order"),
        *[F.col(c).alias(f"_t{i}") for i, c in enumerate(tiebreak)],
        F.col(latest_by).alias("_latest"),
        *[F.col(c).alias(f"_r{i}") for i, c in enumerate(rest)],
    )
    best = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    out = {latest_by: F.col("_best._latest")}
    out.update({c: F.col(f"_best._t{i}") for i, c in enumerate(tiebreak)})
    out.update({c: F.col(f"_best._r{i}") for i, c in enumerate(rest)})
    return best.select(*[F.col(c) if c in keys else out[c].alias(c) for c in df.columns])
