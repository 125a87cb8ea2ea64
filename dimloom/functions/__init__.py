"""Column expressions shared by the dimension builders and reports."""

from dimloom.functions.codes import ART_OUTCOMES, decode_codes
from dimloom.functions.dates import (
    PLACEHOLDER_DAY,
    calendar_day,
    date_key,
    date_parts,
    day_start,
    fiscal_quarter,
    fiscal_year,
    load_date_column,
    stamp_load_date,
)
from dimloom.functions.text import fold_name, is_missing_name, strip_spaces

__all__ = [
    "ART_OUTCOMES",
    "PLACEHOLDER_DAY",
    "calendar_day",
    "date_key",
    "date_parts",
    "day_start",
    "decode_codes",
    "fiscal_quarter",
    "fiscal_year",
    "fold_name",
    "is_missing_name",
    "load_date_column",
    "stamp_load_date",
    "strip_spaces",
]
