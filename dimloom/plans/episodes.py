"""What holds at each point in a patient's care: disease stage, and sites that treat them.

Both reports order events in time and sweep over them once, so nothing is paired
with everything else that happened to a patient.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimloom.functions.dates import PLACEHOLDER_DAY, calendar_day
from dimloom.operators.spread import spread
from dimloom.operators.versions import current_versions
from dimloom.plans.linkage import PATIENT_RECORD_LINKS_SQL
from dimloom.plans.patients import CURRENT_VISITS_CTE

RECORD = ["site_code", "patient_pk"]
PERSON = ["group_site_code", "group_patient_pk"]


def who_stage_at_visit(visits: DataFrame, baselines: DataFrame, *, deduplicated: bool = False) -> DataFrame:
    """Every current visit with the patient's latest WHO stage found by that day.

    Findings at enrolment and at baseline both count; of several on one day, the
    highest stage. Visits without a date or a patient have none.
    """
    cur = current_versions(visits, ["visit_id", *RECORD, "visit_date"], deduplicated=deduplicated).select(
        "visit_id", *RECORD, calendar_day("visit_date").alias("day"))
    finding = F.explode(F.array(*[F.struct(F.col(f"{x}_who").cast("int").alias("stage"), F.col(f"{x}_who_date").alias("day")) for x in "eb"]))
    findings = (baselines.where(F.col("site_code").isNotNull() & F.col("patient_pk").isNotNull()).select(*RECORD, finding.alias("f"))
                .select(*RECORD, "f.*").where(F.col("stage").isNotNull() & (F.col("day") != F.lit(PLACEHOLDER_DAY))))
    events = cur.unionByName(findings, allowMissingColumns=True)
    # Visits without a patient match nothing, so each stands alone instead of all in one task.
    unknown = F.when(F.col("site_code").isNull() | F.col("patient_pk").isNull(), F.col("visit_id"))
    so_far = (Window.partitionBy(*RECORD, unknown).orderBy("day", F.col("visit_id").isNotNull(), "stage")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    known = F.last(F.when(F.col("stage").isNotNull(), F.struct("stage", "day")), ignorenulls=True).over(so_far)
    return (events.withColumn("known", known).where(F.col("visit_id").isNotNull())
            .select("visit_id", *RECORD, F.col("day").alias("visit_day"), F.col("known.stage").alias("who_stage"),
                    F.col("known.day").alias("stage_day")))


WHO_STAGE_AT_VISIT_SQL = "WITH " + CURRENT_VISITS_CTE + """,
f AS (SELECT site_code, patient_pk, e_who AS stage, e_who_date AS d FROM who_baselines
      UNION SELECT site_code, patient_pk, b_who, b_who_date FROM who_baselines)
SELECT visit_id, site_code, patient_pk, CAST(visit_date AS DATE) AS visit_day, CAST(best.stage AS INTEGER) AS who_stage,
       best.d AS stage_day
FROM (SELECT cur.*, (SELECT max({'d': f.d, 'stage': f.stage}) FROM f
                     WHERE f.site_code = cur.site_code AND f.patient_pk = cur.patient_pk AND f.stage IS NOT NULL
                       AND f.d <> DATE '1900-01-01' AND f.d <= CAST(cur.visit_date AS DATE)) AS best
      FROM cur)
"""


def care_across_sites(visits: DataFrame, links: DataFrame, as_of: dt.date, *, deduplicated: bool = False) -> DataFrame:
    """Periods in which each person was in care at the same number of sites.

    ``links`` names the person of each record, as ``patient_record_links`` does. A visit
    puts its patient in care at the site until the booked return. Stays at one site are
    merged first, so a site counts once; then one pass over the days on which a
    stay starts or has ended gives the number of sites. All of this happens where a
    person's stays have been brought together.
    """
    day = calendar_day("visit_date")
    stays = (current_versions(visits, ["visit_id", *RECORD, "visit_date", "next_appointment_date"], deduplicated=deduplicated)
             .where((day != F.lit(PLACEHOLDER_DAY)) & (day <= F.lit(as_of)))
             .select(*RECORD, day.alias("start"), F.greatest(day, "next_appointment_date").alias("end"))
             .join(links.select(*RECORD, *PERSON), RECORD))
    stays = spread(stays, visits.count(), *PERSON)
    in_order = Window.partitionBy(*PERSON, "site_code").orderBy("start")
    before = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    merged = (stays.withColumn("fresh", F.coalesce(F.col("start") > before, F.lit(True)).cast("int"))
              .withColumn("stay", F.sum("fresh").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
              .groupBy(*PERSON, "site_code", "stay").agg(F.min("start").alias("start"), F.max("end").alias("end")))
    change = F.explode(F.array(F.struct(F.col("start").alias("day"), F.lit(1).alias("change")),
                               F.struct(F.date_add("end", 1).alias("day"), F.lit(-1).alias("change"))))
    # A stay that starts as another ends changes nothing.
    changes = (merged.select(*PERSON, change.alias("c")).select(*PERSON, "c.*").groupBy(*PERSON, "day")
               .agg(F.sum("change").alias("change")).where(F.col("change") != 0))
    days = Window.partitionBy(*PERSON).orderBy("day")
    return (changes.select(*PERSON, F.col("day").alias("start_day"), F.date_sub(F.lead("day").over(days), 1).alias("end_day"),
                           F.sum("change").over(days).cast("int").alias("sites"))
            .where(F.col("sites") > 0))


# As of 2026-06-30, day by day.
CARE_ACROSS_SITES_SQL = "WITH " + CURRENT_VISITS_CTE + f""",
people AS ({PATIENT_RECORD_LINKS_SQL}),
days AS (
  SELECT DISTINCT group_site_code, group_patient_pk, site_code,
         unnest(generate_series(CAST(visit_date AS DATE),
                greatest(CAST(visit_date AS DATE), next_appointment_date), INTERVAL 1 DAY))::DATE AS d
  FROM cur JOIN people USING (site_code, patient_pk)
  WHERE CAST(visit_date AS DATE) <> DATE '1900-01-01' AND CAST(visit_date AS DATE) <= DATE '2026-06-30'),
counted AS (SELECT group_site_code, group_patient_pk, d, count(*) AS sites FROM days GROUP BY ALL),
runs AS (SELECT *, d - CAST(row_number() OVER (PARTITION BY group_site_code, group_patient_pk, sites ORDER BY d) AS INTEGER) AS run
         FROM counted)
SELECT group_site_code, group_patient_pk, min(d) AS start_day, max(d) AS end_day, CAST(sites AS INTEGER) AS sites
FROM runs GROUP BY group_site_code, group_patient_pk, sites, run
"""
