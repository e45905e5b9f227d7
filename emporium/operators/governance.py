"""Governance as transforms: column masks per role, tag-based column visibility, allow-listed export.

These produce restricted outputs (views or tables); they are not a security
boundary, since anyone who can read the source files bypasses them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions.masking import mask_constant, mask_email


@dataclass(frozen=True)
class MaskPolicy:
    """A mask attached to ``column`` for ``role``; the highest ``priority`` wins."""

    column: str
    role: str
    mask: str  # "constant", "partial_email" or "none"
    priority: int = 0


# Masks on the customer e-mail column: restricted analysts see a constant,
# analysts a partial mask, admins the value.
EMAIL_POLICIES = (
    MaskPolicy("email", "restricted_analyst", "constant", 10),
    MaskPolicy("email", "data_analyst", "partial_email", 0),
    MaskPolicy("email", "admins", "none", 0),
)
EMAIL_ROLES = ("admins", "restricted_analyst", "data_analyst")


def _mask_expr(col: str, mask: str) -> Column:
    if mask == "constant":
        return mask_constant(col)
    if mask == "partial_email":
        return mask_email(col)
    if mask == "none":
        return F.col(col)
    raise ValueError(f"unknown mask {mask!r}")


def masked_column(col: str, role: str, policies: Sequence[MaskPolicy], roles: Sequence[str] | None = None) -> Column:
    """The column as ``role`` sees it: the highest-priority mask attached for that role, else the value.

    With ``roles`` given, a role outside it is an error.
    """
    if roles is not None and role not in roles:
        raise ValueError(f"unknown role {role!r}; known roles: {list(roles)}")
    attached = [p for p in policies if p.column == col and p.role == role]
    if not attached:
        return F.col(col)
    best = max(attached, key=lambda p: p.priority)
    return _mask_expr(col, best.mask)


def apply_masks(df: DataFrame, policies: Sequence[MaskPolicy], role: str, roles: Sequence[str] | None = None) -> DataFrame:
    """Publish ``df`` for one role: every masked column replaced in a single projection."""
    masked_cols = {p.column for p in policies}
    return df.select(*[masked_column(c, role, policies, roles).alias(c) if c in masked_cols else F.col(c) for c in df.columns])


# Regions whose orders each role may see.
REGION_GRANTS = (
    ("admins", "North"),
    ("admins", "South"),
    ("admins", "East"),
    ("admins", "West"),
    ("data_analyst", "North"),
    ("data_analyst", "South"),
    ("restricted_analyst", "West"),
)
# Phone numbers are for admins only.
PHONE_POLICIES = (
    MaskPolicy("phone", "restricted_analyst", "constant"),
    MaskPolicy("phone", "data_analyst", "constant"),
)


def visible_rows(df: DataFrame, column: str, role: str, grants: Sequence[tuple[str, str]]) -> DataFrame:
    """Rows whose ``column`` has a value that ``grants``, pairs of role and value, give to ``role``.

    Case and outer spaces don't matter. A role without a grant sees no rows, and nobody sees NULL. The
    filter reads the stored column, so masks that are applied afterwards can't change it.
    """
    granted = sorted({value.strip().lower() for grantee, value in grants if grantee == role})
    return df.where(F.lower(F.trim(column)).isin(granted)) if granted else df.limit(0)


# Sensitivity tags of the customer table and the tags each role is granted.
CUSTOMER_TABLE_TAG = "Confidential"
CUSTOMER_COLUMN_TAGS = {"email": "PII", "phone": "PII"}
ROLE_GRANTS = {
    "data_analyst": ("Confidential",),
    "data_engineer": ("Confidential", "PII"),
}


def visible_columns(
    columns: Sequence[str],
    table_tag: str | None,
    column_tags: Mapping[str, str],
    granted: Sequence[str],
) -> list[str]:
    """Columns a role may see: a column's own tag overrides the table tag; untagged columns are hidden."""
    out = []
    for c in columns:
        tag = column_tags.get(c, table_tag)
        if tag is not None and tag in granted:
            out.append(c)
    return out


def project_by_tags(
    df: DataFrame,
    role: str,
    table_tag: str | None = CUSTOMER_TABLE_TAG,
    column_tags: Mapping[str, str] = CUSTOMER_COLUMN_TAGS,
    grants: Mapping[str, Sequence[str]] = ROLE_GRANTS,
) -> DataFrame:
    """Keep only the columns whose tag ``role`` is granted."""
    if role not in grants:
        raise ValueError(f"unknown role {role!r}")
    return df.select(*visible_columns(df.columns, table_tag, column_tags, grants[role]))


def export_share(tables: Mapping[str, DataFrame], allowed: Mapping[str, Sequence[str]], root: str) -> list[str]:
    """Write only allow-listed tables, with only their allowed columns, under ``root``.

    ``allowed`` maps a table name to its exported columns.  Returns the
    names written.
    """
    written = []
    for name, cols in allowed.items():
        if name not in tables:
            raise ValueError(f"allow-listed table {name!r} was not provided")
        tables[name].select(*cols).write.mode("overwrite").parquet(f"{root.rstrip('/')}/{name}")
        written.append(name)
    return written
