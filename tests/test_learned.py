"""Learned reports: who stays away, and which records are one person."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from dimloom.plans import matching as M
from dimloom.plans.interruptions import interruption_risk
from dimloom.sources.schemas import PATIENT_REGISTER, PATIENT_VISITS
from dimloom.sources.tables import read_table

CUT = dt.date(2024, 12, 31)


def test_patients_who_stayed_away_before(spark):
    """Made-up patients: even ones come monthly as booked, odd ones skip most months."""
    rnd, rows = random.Random(1), []
    for pk in range(600):
        for month in range(30):
            day = dt.datetime(2022, 8, 1) + dt.timedelta(days=30 * month + pk % 28)
            if pk % 2 == 0 or rnd.random() < .35:
                rows.append((len(rows), pk, 1, day, "S", (day + dt.timedelta(days=30)).date(), day + dt.timedelta(days=2)))
    visits = spark.createDataFrame(rows, PATIENT_VISITS)
    late = visits.withColumns({"visit_id": F.col("visit_id") + 10**6, "date_imported": F.lit(dt.datetime(2025, 1, 1)).cast("timestamp_ntz"), "patient_pk": F.col("patient_pk") + 1})
    found = interruption_risk(visits.unionByName(late), CUT).collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, interruption_risk(visits, CUT).collect()))
    steady, other = ([r.risk for r in found if r.patient_pk % 2 == x] for x in (0, 1))
    assert len(steady) > 250 and len(other) > 50 and all(r.due_day > CUT for r in found)
    assert sum(steady) / len(steady) < 0.15 and sum(other) / len(other) > 0.35
    assert interruption_risk(visits.limit(0), CUT).count() == 0


def test_risk_beats_the_average(spark, odd):
    visits = read_table(spark, os.path.join(os.path.dirname(odd), "sf0.01"), "patient_visits")
    day = F.col("visit_date").cast("date")
    came = visits.where(day > F.lit(dt.date(2025, 12, 31))).select("site_code", "patient_pk", day.alias("day"))
    known = interruption_risk(visits, dt.date(2025, 12, 31)).where("date_add(due_day, 30) <= '2026-06-30'")
    away = 1 - F.coalesce(F.max((F.col("day") <= F.date_add("due_day", 30)).cast("int")), F.lit(0))
    rows = known.join(came, ["site_code", "patient_pk"], "left").groupBy("site_code", "patient_pk", "due_day", "risk").agg(away.alias("away")).collect()
    share = sum(r.away for r in rows) / len(rows)
    assert sum((r.risk - r.away) ** 2 for r in rows) / len(rows) < 0.9 * share * (1 - share)


def test_hidden_identifier_confirms_matches(spark, odd):
    """National identifiers take no part in the comparison, so they can judge it."""
    register = read_table(spark, os.path.join(os.path.dirname(odd), "sf0.1"), "patient_register")
    nupi = register.where("nupi <> ''").groupBy("site_code", "patient_pk").agg(F.min("nupi").alias("nupi"))
    other = nupi.toDF("other_site_code", "other_patient_pk", "other_nupi")
    known = M.match_probabilities(register).join(nupi, ["site_code", "patient_pk"]).join(other, other.columns[:2])
    right, found, there = known.select(*[F.count_if(c) for c in (
        (F.col("probability") >= .5) & (F.col("nupi") == F.col("other_nupi")), F.col("probability") >= .5, F.col("nupi") == F.col("other_nupi"))]).first()
    assert right / found >= 0.95 and right / there >= 0.95


def test_pairs_already_linked_are_left_out(spark):
    """People made up for the test; the second record of each is a transfer."""
    def row(n, site, number, born, nupi=None, how="New"):
        return (number, n, site, "FM"[n % 2], born, ["Single", "Married"][n % 3 % 2], nupi, how, ["OPD", "VCT", "MCH"][n % 3])
    born = lambda n: dt.date(1950 + n % 50, n % 12 + 1, n % 28 + 1)
    rows = [r for n in range(200) for r in (row(n, 1, f"1-{n}", born(n), f"N{n}"), row(n, 2, f"1-{n}", born(n), f"N{n}", "Transfer-In"))]
    rows += [row(n, 3, f"3-{n}", born(n + 1)) for n in range(200)]
    rows += [row(900, 1, "1-900", born(900)), row(900, 2, "1 900", None, how="transfer-in")]  # no birth date: not linked
    from dimloom.plans.linkage import patient_record_links
    register = spark.createDataFrame(rows, PATIENT_REGISTER)
    found = M.likely_same_person(register, patient_record_links(register)).collect()
    assert [tuple(r)[:4] for r in found] == [(1, 900, 2, 900)]
    assert M.likely_same_person(register.limit(0), patient_record_links(register)).count() == 0
