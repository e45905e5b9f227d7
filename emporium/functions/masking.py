"""Column masks used by the governance operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that replaces every value under the constant mask.
CONSTANT_MASK = "***MASKED***"
# Text that replaces the hidden part of an e-mail address.
EMAIL_STARS = "*****"


def mask_email(c: str | Column, is_admin: bool = False) -> Column:
    """Partially mask an e-mail address.

    Admins see the value unchanged.  Otherwise NULL stays NULL, an address
    with ``@`` keeps its first two characters and everything from the first
    ``@`` on (``alice@x.com`` -> ``al*****@x.com``), and a value without
    ``@`` becomes ``*****`` so no part of a malformed address leaks.
    """
    c = F.col(c) if isinstance(c, str) else c
    if is_admin:
        return c
    at = F.locate("@", c)
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(at > 0, F.concat(F.substring(c, 1, 2), F.lit(EMAIL_STARS), c.substr(at, F.length(c))))
        .otherwise(F.lit(EMAIL_STARS))
    )


def mask_constant(c: str | Column | None = None) -> Column:
    """Replace every value, NULL included, with the constant mask."""
    return F.lit(CONSTANT_MASK)
