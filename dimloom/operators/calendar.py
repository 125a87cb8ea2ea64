"""Day series: one row per calendar day between two dates, both included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _as_date(d: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(d) if isinstance(d, str) else d


def date_series(spark: SparkSession, start: dt.date | str, end: dt.date | str,
                name: str = "calendar_date") -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive.

    Built on ``spark.range`` so the days are generated in parallel inside the
    executors rather than as one array; the size is fixed by the two bounds,
    not by any data. Reversed bounds are rejected.
    """
    start, end = _as_date(start), _as_date(end)
    if start > end:
        raise ValueError(f"start {start} is after end {end}")
    n = (end - start).days + 1
    return spark.range(n).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias(name))


def explode_date_range(df: DataFrame, start: Column | str, end: Column | str,
                       name: str = "calendar_date") -> DataFrame:
    """Append one row per day from ``start`` to ``end`` to each input row.

    Bounds may be DATE columns or ISO ``yyyy-MM-dd`` text, which ``to_date``
    parses (on a DATE it changes nothing). Uses ``sequence`` with an explicit
    one-day step, so reversed bounds fail instead of silently counting down.
    Each input row expands on its own, so no pairs are formed between rows.
    """
    s = F.to_date(F.col(start) if isinstance(start, str) else start)
    e = F.to_date(F.col(end) if isinstance(end, str) else end)
    return df.withColumn(name, F.explode(F.sequence(s, e, F.expr("INTERVAL 1 DAY"))))
