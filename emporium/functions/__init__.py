"""Column expressions shared by the operators: strict parsers, masks and path parts."""

from emporium.functions.parsing import (
    blank_to_null,
    parse_decimal,
    parse_flag,
    parse_iso_timestamp,
)
from emporium.functions.masking import mask_constant, mask_email
from emporium.functions.paths import landing_date_from_path

__all__ = [
    "blank_to_null",
    "parse_decimal",
    "parse_flag",
    "parse_iso_timestamp",
    "mask_constant",
    "mask_email",
    "landing_date_from_path",
]
