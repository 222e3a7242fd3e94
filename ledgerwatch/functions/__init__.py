"""Column expressions used by the cleaning and feature steps."""

from ledgerwatch.functions.calendar import calendar_columns, is_night, is_weekend
from ledgerwatch.functions.parsing import (
    empty_to_null,
    normalize_header_name,
    normalize_type,
    parse_number,
    parse_timestamp,
)

__all__ = [
    "calendar_columns",
    "empty_to_null",
    "is_night",
    "is_weekend",
    "normalize_header_name",
    "normalize_type",
    "parse_number",
    "parse_timestamp",
]
