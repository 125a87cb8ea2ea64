"""Repeatable previews of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def preview_rows(df: DataFrame, order_by: Sequence[str] | None = None, n: int = 20) -> DataFrame:
    """The first ``n`` rows ordered by ``order_by`` (all columns by default),
    ascending with NULL first.

    Ordering by every column makes the preview fully determined. Spark plans
    ``orderBy(...).limit(n)`` as a top-k that keeps ``n`` rows per task, so the
    cost does not depend on the table size beyond one scan.
    """
    cols = list(order_by) if order_by else df.columns
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in cols]).limit(n)
