"""Date expressions: calendar keys, parts, fiscal quarters and the load stamp.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
Timestamps are TIMESTAMP_NTZ throughout; casting one to DATE drops the time of
day without any time-zone shift.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Source systems write 1900-01-01 when a date is unknown.
PLACEHOLDER_DAY = dt.date(1900, 1, 1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_day(c: Column | str) -> Column:
    """The calendar day of a date or timestamp; NULL stays NULL."""
    return _col(c).cast("date")


def day_start(d: dt.date | str) -> Column:
    """Midnight of a day as a TIMESTAMP_NTZ literal, with no time-zone shift.

    Comparing a timestamp column with this literal, rather than casting the
    column to a date, lets the predicate reach the Parquet scan.
    """
    if isinstance(d, str):
        d = dt.date.fromisoformat(d)
    return F.lit(d).cast("timestamp_ntz")


def date_key(c: Column | str) -> Column:
    """The ``yyyyMMdd`` integer of a date or timestamp; NULL stays NULL.

    Arithmetic on the date parts gives the same value as formatting the date
    and casting the text, without the string round trip. The key orders the
    same way as the date, so ``max`` of keys is the key of the ``max`` date.
    """
    c = _col(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def fiscal_quarter(c: Column | str, start_month: int = 10) -> Column:
    """Quarter of a fiscal year that starts in ``start_month``.

    With the default October start: October-December is 1, January-March 2,
    April-June 3 and July-September 4.
    """
    _check_month(start_month)
    m = F.month(_col(c))
    return (F.floor(F.pmod(m - F.lit(start_month), F.lit(12)) / 3) + 1).cast("int")


def fiscal_year(c: Column | str, start_month: int = 10) -> Column:
    """Calendar year in which the fiscal year containing the date ends."""
    _check_month(start_month)
    c = _col(c)
    if start_month == 1:
        return F.year(c).cast("int")
    return (F.year(c) + F.when(F.month(c) >= start_month, 1).otherwise(0)).cast("int")


def date_parts(c: Column | str) -> dict[str, Column]:
    """Year, month, day of month and calendar quarter, as integer columns."""
    c = _col(c)
    return {
        "year": F.year(c).cast("int").alias("year"),
        "month": F.month(c).cast("int").alias("month"),
        "day": F.dayofmonth(c).cast("int").alias("day"),
        "calendar_quarter": F.quarter(c).cast("int").alias("calendar_quarter"),
    }


_LOW_BITS = 2 ** 32
_LOW_OFFSET = 2 ** 31


def day_pair_key(day: Column | str, other: Column | str) -> Column:
    """A BIGINT that orders like the pair (day, other), other NULL lowest.

    The day's number (days since 1970-01-01) fills the high 32 bits and the
    other date's number, offset to stay positive, the low 32; NULL other is
    0. Every DATE fits exactly, so ``max`` of keys is the key of the pair
    maximum. Unlike ``max(struct(...))``, whose buffer is not fixed-width,
    it lets Spark aggregate with a hash table combined map-side.
    """
    d, o = _col(day), _col(other)
    low = F.coalesce(F.unix_date(o).cast("bigint") + F.lit(_LOW_OFFSET), F.lit(0).cast("bigint"))
    return F.when(d.isNotNull(), F.unix_date(d).cast("bigint") * F.lit(_LOW_BITS) + low)


def day_of_pair_key(key: Column | str) -> Column:
    """The first date of a ``day_pair_key``."""
    return F.date_from_unix_date(F.shiftright(_col(key), 32).cast("int"))


def other_of_pair_key(key: Column | str) -> Column:
    """The second date of a ``day_pair_key``; NULL when it was NULL."""
    low = F.pmod(_col(key), F.lit(_LOW_BITS))
    return F.when(low != 0, F.date_from_unix_date((low - F.lit(_LOW_OFFSET)).cast("int")))


def load_date_column(load_date: dt.date | str | None = None) -> Column:
    """The run date: a literal when given, else ``current_date()``.

    ``current_date()`` is folded to one value per query by the optimizer; a
    refresh that spans several queries passes one literal to all of them.
    """
    if load_date is None:
        return F.current_date()
    if isinstance(load_date, str):
        load_date = dt.date.fromisoformat(load_date)
    return F.lit(load_date)


def stamp_load_date(df: DataFrame, load_date: dt.date | str | None = None) -> DataFrame:
    """Append a ``load_date`` column holding the run date."""
    return df.withColumn("load_date", load_date_column(load_date))


def _check_month(month: int) -> None:
    if not 1 <= month <= 12:
        raise ValueError(f"month must be 1..12, got {month}")
