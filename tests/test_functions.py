"""Column functions and the calendar, on small made-up rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from dimloom.functions import date_key, decode_codes, fiscal_quarter, fiscal_year, fold_name
from dimloom.functions.text import is_missing_name
from dimloom.plans.dimensions import dim_art_outcome, dim_date


def test_date_key_and_fiscal_boundaries(spark):
    days = [dt.date(2023, 9, 30), dt.date(2023, 10, 1), dt.date(2023, 12, 31), dt.date(2024, 1, 1),
            dt.date(2024, 2, 29), dt.date(2024, 3, 31), dt.date(2024, 4, 1), dt.date(2024, 7, 1), None]
    df = spark.createDataFrame([(d,) for d in days], "d DATE")
    rows = df.select(date_key("d").alias("k"), fiscal_quarter("d").alias("q"),
                     fiscal_year("d").alias("y")).collect()
    assert [r.k for r in rows] == [20230930, 20231001, 20231231, 20240101, 20240229, 20240331,
                                   20240401, 20240701, None]
    assert [r.q for r in rows] == [4, 1, 1, 2, 2, 2, 3, 4, None]
    assert [r.y for r in rows] == [2023, 2024, 2024, 2024, 2024, 2024, 2024, 2024, None]


def test_fold_name_partner_and_agency_rules(spark):
    raw = ["Acme", "acme", "Acme ", " Acme", "", "  ", "NULL", "null", None]
    df = spark.createDataFrame([(v,) for v in raw], "s STRING")
    folded = {r.f for r in df.select(fold_name("s").alias("f")).distinct().collect()}
    assert folded == {"ACME", " ACME", "", "NULL", None}
    kept = {r.f for r in df.where(~is_missing_name("s")).select(fold_name("s").alias("f")).distinct().collect()}
    assert kept == {"ACME", " ACME"}


def test_fold_keeps_tabs_and_non_breaking_spaces(spark):
    df = spark.createDataFrame([("a\t",), ("a ",), ("a  ",)], "s STRING")
    assert sorted(r.f for r in df.select(fold_name("s").alias("f")).collect()) == ["A", "A\t", "A "]


def test_decode_codes_is_case_sensitive(spark):
    df = spark.createDataFrame([("uL",), ("UL",), ("V",), (None,), ("X",)], "c STRING")
    assert [r.l for r in df.select(decode_codes("c").alias("l")).collect()] == [
        "Undocumented Loss", None, "Active", None, None]


def test_dim_date_covers_every_day(spark):
    d = dim_date(spark, load_date=dt.date(2024, 5, 1))
    assert d.columns == ["date_key", "calendar_date", "year", "month", "day", "calendar_quarter",
                         "fiscal_quarter", "load_date"]
    stats = d.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("date_key").alias("keys"),
                  F.min("calendar_date").alias("lo"), F.max("calendar_date").alias("hi")).first()
    assert (stats.n, stats.keys, stats.lo, stats.hi) == (73414, 73414, dt.date(1900, 1, 1), dt.date(2100, 12, 31))
    first = d.limit(3).collect()
    assert [r.date_key for r in first] == [19000101, 19000102, 19000103]
    oct1 = d.where(F.col("date_key") == 20231001).first()
    assert (oct1.fiscal_quarter, oct1.calendar_quarter, oct1.load_date) == (1, 4, dt.date(2024, 5, 1))


def test_dim_date_rejects_reversed_bounds(spark):
    import pytest
    with pytest.raises(ValueError):
        dim_date(spark, "2020-01-02", "2020-01-01")


def test_dim_art_outcome(spark):
    rows = {r.art_outcome: r.art_outcome_description
            for r in dim_art_outcome(spark, dt.date(2024, 1, 1)).collect()}
    assert rows == {"S": "Stopped", "D": "Dead", "L": "Loss To Follow Up", "NV": "No Visit",
                    "T": "Transferred Out", "V": "Active", "NP": "New Patient", "uL": "Undocumented Loss"}


def test_day_series_both_ends_and_reversed_bounds(spark):
    import pytest
    from dimloom.operators.calendar import date_series, explode_date_range

    days = [r.calendar_date for r in date_series(spark, "2024-02-27", dt.date(2024, 3, 1)).collect()]
    assert days == [dt.date(2024, 2, 27), dt.date(2024, 2, 28), dt.date(2024, 2, 29), dt.date(2024, 3, 1)]
    with pytest.raises(ValueError):
        date_series(spark, "2024-03-02", "2024-03-01")

    rows = spark.createDataFrame([("a", "2023-12-30", dt.date(2024, 1, 1)),
                                  ("b", "2024-05-05", dt.date(2024, 5, 5))], "k STRING, s STRING, e DATE")
    got = sorted((r.k, r.calendar_date) for r in explode_date_range(rows, "s", "e").collect())
    assert got == [("a", dt.date(2023, 12, 30)), ("a", dt.date(2023, 12, 31)), ("a", dt.date(2024, 1, 1)),
                   ("b", dt.date(2024, 5, 5))]
    reversed_rows = spark.createDataFrame([("2024-01-02", "2024-01-01")], "s STRING, e STRING")
    with pytest.raises(Exception):
        explode_date_range(reversed_rows, "s", "e").collect()
