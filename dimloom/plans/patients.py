"""Patient-level reports over the register, baselines and current visits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimloom.functions.dates import PLACEHOLDER_DAY, calendar_day
from dimloom.functions.text import strip_spaces
from dimloom.operators.versions import current_versions



def _positive_patient():
    """Rows of a positive site code with a patient key."""
    return (F.col("site_code") > 0) & F.col("patient_pk").isNotNull()


def _known_patient():
    """Rows with both a site code and a patient key."""
    return F.col("site_code").isNotNull() & F.col("patient_pk").isNotNull()


# Current version of each visit: per visit_id, the row with the greatest
# date_imported. Shared by the oracle SQL of every current-visit query.
CURRENT_VISITS_CTE = """
cur AS (
  SELECT * FROM patient_visits
  QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY date_imported DESC) = 1)
"""


def patients_per_site_gender(register: DataFrame) -> DataFrame:
    """Distinct patients per positive site code and gender text as stored."""
    return (register.where(_positive_patient())
            .groupBy("site_code", "gender")
            .agg(F.count_distinct("patient_pk").alias("patients")))


PATIENTS_PER_SITE_GENDER_SQL = """
SELECT site_code, gender, count(DISTINCT patient_pk) AS patients
FROM patient_register WHERE site_code > 0 AND patient_pk IS NOT NULL
GROUP BY site_code, gender
"""


def who_stage_distribution(baselines: DataFrame) -> DataFrame:
    """Distinct patients per site and WHO stage at baseline (NULL a stage)."""
    return (baselines.where(_known_patient())
            .groupBy("site_code", "b_who")
            .agg(F.count_distinct("patient_pk").alias("patients")))


WHO_STAGE_DISTRIBUTION_SQL = """
SELECT site_code, b_who, count(DISTINCT patient_pk) AS patients
FROM who_baselines WHERE site_code IS NOT NULL AND patient_pk IS NOT NULL
GROUP BY site_code, b_who
"""


def who_stage_transitions(baselines: DataFrame) -> DataFrame:
    """Distinct patients per (enrolment stage, baseline stage) pair."""
    pairs = (baselines.where(_known_patient())
             .select("e_who", "b_who", "site_code", "patient_pk").distinct())
    return pairs.groupBy("e_who", "b_who").agg(F.count(F.lit(1)).alias("patients"))


WHO_STAGE_TRANSITIONS_SQL = """
SELECT e_who, b_who, count(DISTINCT (site_code, patient_pk)) AS patients
FROM who_baselines WHERE site_code IS NOT NULL AND patient_pk IS NOT NULL
GROUP BY e_who, b_who
"""


def nupi_coverage_per_site(register: DataFrame) -> DataFrame:
    """Share of each positive site's patients carrying a national identifier."""
    has = F.col("nupi").isNotNull() & (strip_spaces("nupi") != "")
    per_patient = (register.where(_positive_patient())
                   .groupBy("site_code", "patient_pk")
                   .agg(F.max(has.cast("int")).alias("has_nupi")))
    return (per_patient.groupBy("site_code")
            .agg(F.count(F.lit(1)).alias("patients"),
                 F.sum("has_nupi").cast("bigint").alias("with_nupi"))
            .withColumn("share", F.col("with_nupi") / F.col("patients")))


NUPI_COVERAGE_PER_SITE_SQL = """
WITH p AS (
  SELECT site_code, patient_pk,
         max(CASE WHEN nupi IS NOT NULL AND replace(nupi, ' ', '') <> '' THEN 1 ELSE 0 END) AS has_nupi
  FROM patient_register WHERE site_code > 0 AND patient_pk IS NOT NULL
  GROUP BY site_code, patient_pk)
SELECT site_code, count(*) AS patients, sum(has_nupi) AS with_nupi,
       sum(has_nupi)::DOUBLE / count(*) AS share
FROM p GROUP BY site_code
"""


def latest_visit_per_patient(visits: DataFrame, *, deduplicated: bool = False) -> DataFrame:
    """Per patient and site: visits, latest visit and the return date booked
    at it (the greatest non-NULL one among visits at that latest time)."""
    cur = current_versions(visits, ["visit_id", "site_code", "patient_pk", "visit_date",
                                     "next_appointment_date"], deduplicated=deduplicated)
    cur = cur.where(_known_patient() & F.col("visit_date").isNotNull())
    # One row per visit time first, then per patient: both in hash tables, after one shuffle.
    patient = ["site_code", "patient_pk"]
    return (cur.repartition(*patient).groupBy(*patient, "visit_date")
            .agg(F.count(F.lit(1)).alias("visits"), F.max("next_appointment_date").alias("next"))
            .groupBy(*patient)
            .agg(F.sum("visits").alias("visits"), F.max("visit_date").alias("last_visit_date"),
                 F.max_by("next", "visit_date").alias("next_appointment_date")))


LATEST_VISIT_PER_PATIENT_SQL = "WITH " + CURRENT_VISITS_CTE + """,
k AS (SELECT * FROM cur WHERE site_code IS NOT NULL AND patient_pk IS NOT NULL AND visit_date IS NOT NULL),
m AS (SELECT site_code, patient_pk, count(*) AS visits, max(visit_date) AS last_visit_date
      FROM k GROUP BY site_code, patient_pk)
SELECT m.site_code, m.patient_pk, m.visits, m.last_visit_date,
       (SELECT max(k.next_appointment_date) FROM k
        WHERE k.site_code = m.site_code AND k.patient_pk = m.patient_pk
          AND k.visit_date = m.last_visit_date) AS next_appointment_date
FROM m
"""


def treatment_returns(visits: DataFrame, as_of: dt.date, days: int = 30, *, deduplicated: bool = False) -> DataFrame:
    """Every return of a patient more than ``days`` days after being due.

    A patient's visits of one calendar day make one visit day. It is due on the
    latest return date booked that day, or on the day itself if none lies after
    it, and is compared with the patient's next visit day. Visits without a date,
    dated 1900-01-01 or after ``as_of`` aren't counted.
    """
    day, booked = calendar_day("visit_date"), F.col("next_appointment_date")
    visit_days = (current_versions(visits, ["visit_id", "site_code", "patient_pk", "visit_date", "next_appointment_date"],
                                   deduplicated=deduplicated)
                  .where(_known_patient() & (day != F.lit(PLACEHOLDER_DAY)) & (day <= F.lit(as_of)))
                  .groupBy("site_code", "patient_pk", day.alias("last_visit_day"))
                  .agg(F.max(F.when(booked > day, booked)).alias("booked")))
    following = Window.partitionBy("site_code", "patient_pk").orderBy("last_visit_day")
    return (visit_days.select("site_code", "patient_pk", "last_visit_day",
                              F.coalesce("booked", "last_visit_day").alias("due_day"),
                              F.lead("last_visit_day").over(following).alias("return_day"))
            .withColumn("days_late", F.date_diff("return_day", "due_day"))
            .where(F.col("days_late") > days))


# With 30 days, as of 2026-06-30.
TREATMENT_RETURNS_SQL = "WITH " + CURRENT_VISITS_CTE + """,
visit_days AS (
  SELECT site_code, patient_pk, CAST(visit_date AS DATE) AS last_visit_day,
         max(next_appointment_date) FILTER (next_appointment_date > CAST(visit_date AS DATE)) AS booked
  FROM cur
  WHERE site_code IS NOT NULL AND patient_pk IS NOT NULL
    AND CAST(visit_date AS DATE) <> DATE '1900-01-01' AND CAST(visit_date AS DATE) <= DATE '2026-06-30'
  GROUP BY ALL),
pairs AS (
  SELECT site_code, patient_pk, last_visit_day, coalesce(booked, last_visit_day) AS due_day,
         lead(last_visit_day) OVER (PARTITION BY site_code, patient_pk ORDER BY last_visit_day) AS return_day
  FROM visit_days)
SELECT *, CAST(return_day - due_day AS INTEGER) AS days_late FROM pairs WHERE return_day - due_day > 30
"""


def patients_seen_per_site(visits: DataFrame, as_of: dt.date | None = None,
                           days: int = 90, *, deduplicated: bool = False) -> DataFrame:
    """Patients and visits per site whose visit day d has as_of - days < d <= as_of.

    ``as_of`` defaults to the latest day a visit row was imported, evaluated
    once as a scalar subquery.
    """
    cur = current_versions(visits, ["visit_id", "site_code", "patient_pk", "visit_date"],
                           deduplicated=deduplicated)
    d = calendar_day("visit_date")
    hi = F.lit(as_of) if as_of is not None else latest_import_day(visits)
    seen = cur.where(_known_patient() & (d > F.date_sub(hi, days)) & (d <= hi))
    return (seen.groupBy("site_code")
            .agg(F.count_distinct("patient_pk").alias("patients"),
                 F.count(F.lit(1)).alias("visits")))


def latest_import_day(visits: DataFrame):
    """The latest day a visit row was imported, as a scalar subquery column."""
    return visits.select(F.max(calendar_day("date_imported"))).scalar()


# With the default reporting date (latest import day) and 90 days.
PATIENTS_SEEN_PER_SITE_SQL = "WITH " + CURRENT_VISITS_CTE + """,
p AS (SELECT max(CAST(date_imported AS DATE)) AS as_of FROM patient_visits)
SELECT site_code, count(DISTINCT patient_pk) AS patients, count(*) AS visits
FROM cur, p
WHERE site_code IS NOT NULL AND patient_pk IS NOT NULL AND visit_date IS NOT NULL
  AND CAST(visit_date AS DATE) > p.as_of - 90 AND CAST(visit_date AS DATE) <= p.as_of
GROUP BY site_code
"""


def visits_without_register(visits: DataFrame, register: DataFrame,
                            *, deduplicated: bool = False) -> DataFrame:
    """Current visits whose (site, patient) is not in the register, per site."""
    cur = (current_versions(visits, ["visit_id", "site_code", "patient_pk"],
                            deduplicated=deduplicated)
           .where(_known_patient()))
    known = register.where(_known_patient()).select("site_code", "patient_pk").distinct()
    orphans = cur.join(known, ["site_code", "patient_pk"], "left_anti")
    return (orphans.groupBy("site_code")
            .agg(F.count(F.lit(1)).alias("visits"),
                 F.count_distinct("patient_pk").alias("patients")))


VISITS_WITHOUT_REGISTER_SQL = "WITH " + CURRENT_VISITS_CTE + """
SELECT site_code, count(*) AS visits, count(DISTINCT patient_pk) AS patients
FROM cur c
WHERE site_code IS NOT NULL AND patient_pk IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM patient_register r
                  WHERE r.site_code = c.site_code AND r.patient_pk = c.patient_pk)
GROUP BY site_code
"""
