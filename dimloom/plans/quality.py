"""Data-quality queries that explain what the dimensions show or hide.

Each query is a short chain of grouped aggregates and joins; where a count
needs distinct rows or keys it first groups by the finer key (combined
map-side) and then counts groups, instead of running several distinct
aggregates side by side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.functions.dates import PLACEHOLDER_DAY, calendar_day
from dimloom.functions.text import fold_name
from dimloom.plans.dimensions import dim_patient
from dimloom.plans.patients import latest_import_day
from dimloom.sources.schemas import BASELINE_COLUMNS, EMR_SITES, PATIENT_REGISTER


def sites_without_visits(sites: DataFrame, visits: DataFrame) -> DataFrame:
    """Listed site codes with no visit row at all, whatever its date.

    The visit table is reduced to its distinct site codes (a map-side
    combine leaves about one row per site and task) before the anti-join.
    """
    codes = (sites.where(F.col("mfl_code").isNotNull())
             .groupBy("mfl_code").agg(F.count(F.lit(1)).alias("site_rows")))
    seen = visits.where(F.col("site_code").isNotNull()).select("site_code").distinct()
    return codes.join(seen, codes.mfl_code == seen.site_code, "left_anti")


SITES_WITHOUT_VISITS_SQL = """
SELECT mfl_code, count(*) AS site_rows
FROM emr_sites s
WHERE mfl_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM patient_visits v WHERE v.site_code = s.mfl_code)
GROUP BY mfl_code
"""


def orphan_visit_sites(sites: DataFrame, visits: DataFrame) -> DataFrame:
    """Visit site codes missing from the site list, with their activity.

    Visits are aggregated per site first, then the (small) per-site result is
    anti-joined with the site codes, so the large table is never joined.
    """
    day = calendar_day("visit_date")
    per_site = (visits.where(F.col("site_code").isNotNull())
                .groupBy("site_code")
                .agg(F.count(F.lit(1)).alias("visit_rows"),
                     F.count_distinct("visit_id").alias("visits"),
                     F.min(day).alias("first_visit_day"),
                     F.max(day).alias("last_visit_day")))
    listed = sites.where(F.col("mfl_code").isNotNull()).select("mfl_code").distinct()
    return per_site.join(listed, per_site.site_code == listed.mfl_code, "left_anti")


ORPHAN_VISIT_SITES_SQL = """
SELECT site_code, count(*) AS visit_rows, count(DISTINCT visit_id) AS visits,
       min(CAST(visit_date AS DATE)) AS first_visit_day,
       max(CAST(visit_date AS DATE)) AS last_visit_day
FROM patient_visits
WHERE site_code IS NOT NULL
  AND site_code NOT IN (SELECT mfl_code FROM emr_sites WHERE mfl_code IS NOT NULL)
GROUP BY site_code
"""


def duplicate_site_codes(sites: DataFrame) -> DataFrame:
    """Site codes listed more than once, with their distinct rows and names."""
    all_cols = EMR_SITES.fieldNames()
    per_row = (sites.where(F.col("mfl_code").isNotNull())
               .groupBy(*all_cols).agg(F.count(F.lit(1)).alias("n")))
    return (per_row.groupBy("mfl_code")
            .agg(F.sum("n").alias("site_rows"),
                 F.count(F.lit(1)).alias("distinct_rows"),
                 F.count_distinct("facility_name").alias("names"))
            .where(F.col("site_rows") > 1))


DUPLICATE_SITE_CODES_SQL = """
SELECT mfl_code, count(*) AS site_rows,
       count(DISTINCT (mfl_code, facility_name, sub_county, county, emr, project,
                       longitude, latitude, sdp, sdp_agency)) AS distinct_rows,
       count(DISTINCT facility_name) AS names
FROM emr_sites
WHERE mfl_code IS NOT NULL
GROUP BY mfl_code
HAVING count(*) > 1
"""


def visit_date_quality(visits: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Per site code (NULL one group), counts of missing, placeholder, future
    and inconsistent visit dates over all rows as stored.

    ``as_of`` defaults to the latest day a visit row was imported.
    """
    day = calendar_day("visit_date")
    cutoff = F.lit(as_of) if as_of is not None else latest_import_day(visits)
    appt = F.col("next_appointment_date")
    return (visits.groupBy("site_code")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("visit_date").isNull()).alias("null_dates"),
                 F.count_if(day == F.lit(PLACEHOLDER_DAY)).alias("placeholder_dates"),
                 F.count_if(day > cutoff).alias("future_dates"),
                 F.count_if(appt < day).alias("appointment_before_visit")))


# With the default reporting date: the latest day a visit row was imported.
VISIT_DATE_QUALITY_SQL = """
WITH p AS (SELECT max(CAST(date_imported AS DATE)) AS as_of FROM patient_visits)
SELECT site_code, count(*) AS rows,
       count(*) FILTER (WHERE visit_date IS NULL) AS null_dates,
       count(*) FILTER (WHERE CAST(visit_date AS DATE) = DATE '1900-01-01') AS placeholder_dates,
       count(*) FILTER (WHERE CAST(visit_date AS DATE) > (SELECT as_of FROM p)) AS future_dates,
       count(*) FILTER (WHERE next_appointment_date < CAST(visit_date AS DATE)) AS appointment_before_visit
FROM patient_visits
GROUP BY site_code
"""


def register_quality_per_site(register: DataFrame) -> DataFrame:
    """Per register site code (NULL, 0 and negatives included), counts of
    repeated rows, missing keys, patients and missing or placeholder births."""
    cols = PATIENT_REGISTER.fieldNames()
    per_row = register.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    dob = F.col("dob")
    return (per_row.groupBy("site_code")
            .agg(F.sum("n").alias("rows"),
                 (F.sum("n") - F.count(F.lit(1))).alias("repeated_rows"),
                 F.coalesce(F.sum(F.when(F.col("patient_pk").isNull(), F.col("n"))), F.lit(0))
                 .cast("bigint").alias("null_keys"),
                 F.count_distinct("patient_pk").alias("patients"),
                 F.coalesce(F.sum(F.when(dob.isNull() | (dob == F.lit(PLACEHOLDER_DAY)), F.col("n"))),
                            F.lit(0)).cast("bigint").alias("dob_missing")))


REGISTER_QUALITY_PER_SITE_SQL = """
SELECT site_code, count(*) AS rows,
       count(*) - count(DISTINCT (patient_id, patient_pk, site_code, gender, dob, marital_status,
                                  nupi, patient_type, patient_source)) AS repeated_rows,
       count(*) FILTER (WHERE patient_pk IS NULL) AS null_keys,
       count(DISTINCT patient_pk) AS patients,
       count(*) FILTER (WHERE dob IS NULL OR dob = DATE '1900-01-01') AS dob_missing
FROM patient_register
GROUP BY site_code
"""


def partner_name_variants(sites: DataFrame) -> DataFrame:
    """Raw spellings merged into each folded partner name."""
    return (sites.groupBy(fold_name("sdp").alias("partner_name"))
            .agg((F.count_distinct("sdp")
                  + F.max(F.when(F.col("sdp").isNull(), 1).otherwise(0))).alias("variants"),
                 F.count(F.lit(1)).alias("site_rows")))


PARTNER_NAME_VARIANTS_SQL = """
SELECT upper(rtrim(sdp, ' ')) AS partner_name,
       count(DISTINCT sdp) + max(CASE WHEN sdp IS NULL THEN 1 ELSE 0 END) AS variants,
       count(*) AS site_rows
FROM emr_sites
GROUP BY upper(rtrim(sdp, ' '))
"""


def patient_pk_site_collisions(register: DataFrame) -> DataFrame:
    """Patient keys used at more than one positive site code."""
    return (register.where((F.col("site_code") > 0) & F.col("patient_pk").isNotNull())
            .groupBy("patient_pk")
            .agg(F.count_distinct("site_code").alias("sites"),
                 F.count(F.lit(1)).alias("register_rows"))
            .where(F.col("sites") > 1))


PATIENT_PK_SITE_COLLISIONS_SQL = """
SELECT patient_pk, count(DISTINCT site_code) AS sites, count(*) AS register_rows
FROM patient_register
WHERE site_code > 0 AND patient_pk IS NOT NULL
GROUP BY patient_pk
HAVING count(DISTINCT site_code) > 1
"""


def nupi_shared_records(register: DataFrame) -> DataFrame:
    """National identifiers held by more than one site-level patient record."""
    held = (register.where(F.col("site_code").isNotNull() & F.col("patient_pk").isNotNull()
                           & F.col("nupi").isNotNull() & (F.col("nupi") != ""))
            .select("nupi", "site_code", "patient_pk").distinct())
    return (held.groupBy("nupi")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_distinct("site_code").alias("sites"))
            .where(F.col("records") > 1))


NUPI_SHARED_RECORDS_SQL = """
SELECT nupi, count(DISTINCT (site_code, patient_pk)) AS records, count(DISTINCT site_code) AS sites
FROM patient_register
WHERE site_code IS NOT NULL AND patient_pk IS NOT NULL AND nupi IS NOT NULL AND nupi <> ''
GROUP BY nupi
HAVING count(DISTINCT (site_code, patient_pk)) > 1
"""


def baseline_conflicts(baselines: DataFrame) -> DataFrame:
    """Patients whose baseline rows disagree; exact repeats are no conflict."""
    versions = (baselines.where(F.col("patient_pk").isNotNull() & F.col("site_code").isNotNull())
                .select("site_code", "patient_pk", *BASELINE_COLUMNS).distinct())
    return (versions.groupBy("site_code", "patient_pk")
            .agg(F.count(F.lit(1)).alias("versions"))
            .where(F.col("versions") > 1))


BASELINE_CONFLICTS_SQL = """
SELECT site_code, patient_pk, count(DISTINCT (e_who, e_who_date, b_who, b_who_date)) AS versions
FROM who_baselines
WHERE patient_pk IS NOT NULL AND site_code IS NOT NULL
GROUP BY site_code, patient_pk
HAVING count(DISTINCT (e_who, e_who_date, b_who, b_who_date)) > 1
"""


def unknown_baseline_keys(baselines: DataFrame, register: DataFrame) -> DataFrame:
    """Baseline rows whose key matches no registered patient, per site code."""
    known = register.where(F.col("patient_pk").isNotNull()).select("patient_pk").distinct()
    orphans = (baselines.where(F.col("patient_pk").isNotNull())
               .select("site_code", "patient_pk")
               .join(known, "patient_pk", "left_anti"))
    return (orphans.groupBy("site_code")
            .agg(F.count(F.lit(1)).alias("baseline_rows"),
                 F.count_distinct("patient_pk").alias("keys")))


UNKNOWN_BASELINE_KEYS_SQL = """
SELECT site_code, count(*) AS baseline_rows, count(DISTINCT patient_pk) AS keys
FROM who_baselines b
WHERE patient_pk IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM patient_register r WHERE r.patient_pk = b.patient_pk)
GROUP BY site_code
"""


def reduce_or(conds):
    """OR of several boolean columns."""
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def baseline_fanout(register: DataFrame, baselines: DataFrame) -> DataFrame:
    """Patients with more than one patient-dimension row, and how many.

    Every distinct register row of a patient pairs with each distinct baseline of
    its key, or stands alone if there is none. So the rows are counted from one
    row per patient and one per key, without building the pairs.
    """
    known = F.col("patient_pk").isNotNull()
    rows = (register.where((F.col("site_code") > 0) & known).distinct()
            .groupBy("site_code", "patient_pk").agg(F.count(F.lit(1)).alias("rows")))
    any_stage = reduce_or([F.col(c).isNotNull() for c in BASELINE_COLUMNS])
    per_key = (baselines.where(known).select("patient_pk", *BASELINE_COLUMNS).distinct()
               .groupBy("patient_pk").agg(F.count(F.lit(1)).alias("n"), F.count_if(any_stage).alias("baselines")))
    return (rows.join(per_key, "patient_pk", "left")
            .select("site_code", "patient_pk", (F.col("rows") * F.coalesce("n", F.lit(1))).alias("dim_rows"),
                    F.coalesce("baselines", F.lit(0)).alias("baselines"))
            .where(F.col("dim_rows") > 1))


BASELINE_FANOUT_SQL = """
WITH reg AS (SELECT DISTINCT * FROM patient_register WHERE site_code > 0),
     stg AS (SELECT DISTINCT patient_pk, e_who, e_who_date, b_who, b_who_date
             FROM who_baselines WHERE patient_pk IS NOT NULL),
     dim AS (SELECT DISTINCT r.*, s.e_who, s.e_who_date, s.b_who, s.b_who_date
             FROM reg r LEFT JOIN stg s ON r.patient_pk = s.patient_pk)
SELECT site_code, patient_pk, count(*) AS dim_rows,
       count(DISTINCT CASE WHEN e_who IS NOT NULL OR e_who_date IS NOT NULL OR b_who IS NOT NULL
                                OR b_who_date IS NOT NULL
                           THEN (e_who, e_who_date, b_who, b_who_date) END) AS baselines
FROM dim
WHERE patient_pk IS NOT NULL
GROUP BY site_code, patient_pk
HAVING count(*) > 1
"""


def patient_baseline_pairs(register: DataFrame, baselines: DataFrame) -> DataFrame:
    """Rows the key-only patient-to-baseline join yields per key, before
    de-duplication, without running that join.

    Every register row of key ``k`` pairs with each of the ``b(k)`` baseline
    rows of ``k`` (or counts once when ``b(k)`` is 0), so the joined count is
    ``register_rows * max(b(k), 1)``: two aggregates and a join of one row per
    key replace the quadratic join of a reused key.
    """
    reg = (register.where(F.col("site_code") > 0)
           .groupBy("patient_pk")
           .agg(F.count(F.lit(1)).alias("register_rows"),
                F.count_distinct("site_code").alias("sites")))
    base = (baselines.where(F.col("patient_pk").isNotNull())
            .groupBy("patient_pk").agg(F.count(F.lit(1)).alias("b")))
    return (reg.join(base, "patient_pk", "left")
            .select("patient_pk", "register_rows",
                    (F.col("register_rows") * F.coalesce(F.col("b"), F.lit(1))).alias("joined_rows"),
                    "sites"))


PATIENT_BASELINE_PAIRS_SQL = """
SELECT r.patient_pk, count(DISTINCT r.rid) AS register_rows, count(*) AS joined_rows,
       count(DISTINCT r.site_code) AS sites
FROM (SELECT *, row_number() OVER () AS rid FROM patient_register WHERE site_code > 0) r
LEFT JOIN who_baselines b ON r.patient_pk = b.patient_pk
GROUP BY r.patient_pk
"""
