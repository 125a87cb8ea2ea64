"""Reusable table operators built from Spark DataFrame operations."""
from dimloom.operators.calendar import date_series, explode_date_range
from dimloom.operators.components import connected_components
from dimloom.operators.filters import filter_missing_text, filter_positive_key
from dimloom.operators.preview import preview_rows
from dimloom.operators.versions import current_versions

__all__ = [
    "connected_components",
    "current_versions",
    "date_series",
    "explode_date_range",
    "filter_missing_text",
    "filter_positive_key",
    "preview_rows",
]
