"""Strict text parsers that return NULL instead of failing.

Raw drops arrive as CSV and NDJSON text, so prices, flags and times are
strings.  Spark's own casts are lenient (``'1.5d'`` becomes 1.5 and
``'2026-7-4 1:2:3'`` a timestamp), so each parser first checks the accepted
shape with a regular expression and only then casts with ``try_cast``.  All
of it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date, optionally followed by 'T' or a space and a time with up to
# six fraction digits.
ISO_DATE_OPTIONAL_TIME = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?$"
# ISO-8601 date and time, 'T' or space separated, up to six fraction digits.
ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
# Decimal text: optional sign, digits with an optional point, optional
# exponent, optional surrounding spaces.
DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"

# Accepted spellings of a boolean flag, compared case-insensitively.
TRUE_WORDS = ("true", "t", "yes", "y", "1")
FALSE_WORDS = ("false", "f", "no", "n", "0")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """Empty text becomes NULL; white space is kept as it is."""
    return F.nullif(_col(c), F.lit(""))


def parse_iso_timestamp(c: str | Column, require_time: bool = False) -> Column:
    """Parse ISO text to ``timestamp_ntz``; anything else, impossible dates included, is NULL."""
    c = _col(c)
    pattern = ISO_DATE_TIME if require_time else ISO_DATE_OPTIONAL_TIME
    return F.when(c.rlike(pattern), c.try_cast("timestamp_ntz"))


def parse_decimal(c: str | Column) -> Column:
    """Parse decimal text to double; ``'$12.00'``, ``'12,00'`` and ``'N/A'`` give NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), F.trim(c).try_cast("double"))


def parse_flag(c: str | Column) -> Column:
    """Parse a yes/no flag, ignoring case; unknown spellings give NULL."""
    low = F.lower(_col(c))
    return F.when(low.isin(*TRUE_WORDS), F.lit(True)).when(low.isin(*FALSE_WORDS), F.lit(False))
