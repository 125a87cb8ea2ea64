"""Row filters. Both are plain predicates, so Catalyst pushes them to the scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.functions.text import is_missing_name


def filter_positive_key(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` is greater than zero; NULL, 0 and negatives go."""
    return df.where(F.col(key) > 0)


def filter_missing_text(df: DataFrame, column: str) -> DataFrame:
    """Drop NULL and values that fold to '' or 'NULL' (case, trailing spaces)."""
    return df.where(~is_missing_name(column))
