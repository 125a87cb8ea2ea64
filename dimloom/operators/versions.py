"""Current versions of re-sent and corrected records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def current_versions(df: DataFrame, columns: Sequence[str] | None = None,
                     id_col: str = "visit_id", version_col: str = "date_imported",
                     deduplicated: bool = False) -> DataFrame:
    """One row per ``id_col``: the values of its row with the greatest ``version_col``.

    Rows equal in ``id_col`` and ``version_col`` are copies, so the choice is
    unique. Each column is taken with ``max_by(column, version_col)``, which
    keeps NULL values of the chosen row. Only the requested columns are read,
    so the scan is pruned; for numeric and date columns the aggregate buffer is
    fixed-width and Spark combines re-sent copies map-side before the single
    shuffle on ``id_col``.

    With ``deduplicated=True`` the caller states that ``df`` already holds
    one current row per ``id_col`` (the table ``ingest_visits_dedup``
    writes), and the columns are only selected: no shuffle at all. Reports
    run after a load can then share one de-duplication instead of each
    repeating it over the whole visit table.
    """
    order = [id_col] + [c for c in (columns or df.columns) if c != id_col]
    if version_col not in order:
        order.append(version_col)
    if deduplicated:
        return df.select(*order)
    cols = [c for c in (columns or df.columns) if c not in (id_col, version_col)]
    aggs = [F.max_by(c, version_col).alias(c) for c in cols]
    out = df.groupBy(id_col).agg(*aggs, F.max(version_col).alias(version_col))
    return out.select(*order)


def current_rows(df: DataFrame, id_col: str = "visit_id", version_col: str = "date_imported") -> DataFrame:
    """The whole rows of ``current_versions``, for tables with text columns.

    Aggregating text would sort the table before and after the shuffle. Here it
    is shuffled as it is and sorted once: a row is current if no later one follows.
    """
    order = Window.partitionBy(id_col).orderBy(version_col)
    return df.withColumn("_later", F.lead(F.lit(True)).over(order)).where("_later is null").drop("_later")
