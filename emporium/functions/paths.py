"""Path parts: landing dates written into file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A path segment that is exactly an ISO date, e.g. ".../clickstream/2026-07-11/events.json".
DATE_SEGMENT = r"(?:^|/)(\d{4}-\d{2}-\d{2})(?:/|$)"


def landing_date_from_path(c: str | Column) -> Column:
    """The landing date named by the ``YYYY-MM-DD`` segment of a file path, or NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nullif(F.regexp_extract(c, DATE_SEGMENT, 1), F.lit("")).try_cast("date")
