"""Partitions that stay small however large the tables grow."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 250_000


def partitions_for(df: DataFrame, rows: int) -> int:
    """How many tasks ``rows`` rows take, each with about ``ROWS_PER_TASK``; at least one for every core."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` with rows of equal ``keys`` in one partition, and as many partitions as ``rows`` needs.

    ``rows`` is the size of ``df`` or of the table it comes from; counting a Parquet table
    reads only its footers. Windows and aggregates over ``keys`` and more columns then run without
    another shuffle, and the memory of a task doesn't grow with the table.
    """
    return df.repartition(partitions_for(df, rows), *keys)
