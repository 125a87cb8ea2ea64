"""The six warehouse dimensions: date, facility, patient, partner, agency and
ART outcome."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.functions.codes import ART_OUTCOMES, decode_codes
from dimloom.functions.dates import (
    date_key,
    date_parts,
    fiscal_quarter,
    load_date_column,
    stamp_load_date,
)
from dimloom.operators.aggregates import distinct_members, latest_day_per_key, latest_per_key
from dimloom.operators.calendar import date_series
from dimloom.operators.filters import filter_missing_text
from dimloom.operators.joins import left_join, null_safe_lookup
from dimloom.sources.literal import literal_table
from dimloom.sources.schemas import BASELINE_COLUMNS, PATIENT_REGISTER, WHO_BASELINES
from pyspark.sql import types as T

SITE_COLUMNS = ["mfl_code", "facility_name", "sub_county", "county", "emr", "project",
                "longitude", "latitude"]
REGISTER_COLUMNS = PATIENT_REGISTER.fieldNames()
PATIENT_COLUMNS = REGISTER_COLUMNS + BASELINE_COLUMNS
BASELINE_FIELDS = [WHO_BASELINES[c] for c in BASELINE_COLUMNS]

CALENDAR_START = dt.date(1900, 1, 1)
CALENDAR_END = dt.date(2100, 12, 31)


def dim_date(spark: SparkSession, start: dt.date | str = CALENDAR_START,
             end: dt.date | str = CALENDAR_END, fiscal_start_month: int = 10,
             load_date: dt.date | str | None = None) -> DataFrame:
    """Calendar with one row per day from ``start`` to ``end`` inclusive.

    Columns: ``yyyyMMdd`` key, the date, year, month, day, calendar quarter,
    the quarter of an October-based fiscal year and the load date. Rows are
    sorted by date. The default range is 1900-01-01 to 2100-12-31, 73,414 days.
    """
    d = F.col("calendar_date")
    parts = date_parts(d)
    return (date_series(spark, start, end)
            .select(date_key(d).alias("date_key"), d,
                    parts["year"], parts["month"], parts["day"], parts["calendar_quarter"],
                    fiscal_quarter(d, fiscal_start_month).alias("fiscal_quarter"),
                    load_date_column(load_date).alias("load_date"))
            .orderBy("calendar_date"))


def last_visit_per_site(visits: DataFrame) -> DataFrame:
    """Greatest visit time per site code; NULL codes are one group."""
    return latest_per_key(visits.select("site_code", "visit_date"), "site_code",
                          "visit_date", "last_visit_date")


def last_upload_day_per_site(manifests: DataFrame) -> DataFrame:
    """Greatest upload day per site code; NULL codes are one group."""
    return latest_day_per_key(manifests.select("site_code", "date_received"), "site_code",
                              "date_received", "last_upload_day")


def dim_facility(sites: DataFrame, visits: DataFrame, manifests: DataFrame,
                 load_date: dt.date | str | None = None) -> DataFrame:
    """Every site-list row with the date keys of its latest visit and upload.

    Visits and uploads are reduced to one row per site code *before* the
    joins, so the large tables are only scanned (two columns each) and
    combined map-side; the joins then see one row per site and never
    multiply site rows. Matching is null-safe: a site listed without a code
    takes the activity recorded without a code. Repeated site rows are kept,
    so the row count equals the site list's.
    """
    out = null_safe_lookup(
        sites.select(*SITE_COLUMNS), "mfl_code",
        (last_visit_per_site(visits), "site_code"),
        (last_upload_day_per_site(manifests), "site_code"),
    )
    return out.select(*SITE_COLUMNS,
                      date_key("last_visit_date").alias("last_visit_date_key"),
                      date_key("last_upload_day").alias("last_upload_date_key"),
                      load_date_column(load_date).alias("load_date"))


def dim_patient(patients: DataFrame, baselines: DataFrame,
                on: Sequence[str] = ("patient_pk",)) -> DataFrame:
    """Patients at positive site codes with their WHO-stage baselines.

    By default baselines match on ``patient_pk`` alone: a key reused at
    several sites gives each of those patients all of that key's baselines.
    Pass ``on=("patient_pk", "site_code")`` to match within the site only.
    The result holds one row per distinct combination of its 13 columns.

    Both inputs are de-duplicated before the join instead of de-duplicating
    its output. The output is then distinct by construction: a register row
    fixes the nine patient columns and the join key, a baseline row fixes the
    four stage columns, and an unmatched patient appears once with NULLs. The
    join's output, which is large when keys are reused, is never shuffled
    again; a heavily reused key is split across tasks by adaptive skew-join
    handling on the register side. (site_code is positive, so only
    patient_pk can be NULL.)
    """
    keys = list(on)
    for k in keys:
        if k not in ("patient_pk", "site_code"):
            raise ValueError(f"join key must be patient_pk and optionally site_code, got {k}")
    register = patients.where(F.col("site_code") > 0).select(*REGISTER_COLUMNS).distinct()
    stages = (baselines.where(F.col("patient_pk").isNotNull())
              .select(*keys, *BASELINE_COLUMNS).distinct())
    # Rows without a key can match nothing. Rather than all landing in the one
    # partition that NULL keys hash to, they join on a hash of the whole row,
    # flagged so that no baseline row can equal it; the register is read and
    # de-duplicated once.
    keyed = F.col("patient_pk").isNotNull()
    left = register.select("*", keyed.alias("_keyed"),
                           F.coalesce(F.col("patient_pk"), F.xxhash64(*REGISTER_COLUMNS)).alias("_pk"))
    right = stages.select(F.lit(True).alias("_keyed"), F.col("patient_pk").alias("_pk"),
                          *[k for k in keys if k != "patient_pk"], *BASELINE_COLUMNS)
    on = ["_keyed", "_pk", *[k for k in keys if k != "patient_pk"]]
    return left_join(left, right, on).select(*PATIENT_COLUMNS)


def dim_partner(sites: DataFrame, load_date: dt.date | str | None = None) -> DataFrame:
    """Distinct service delivery partners, upper-cased with trailing spaces
    removed. Placeholders are kept as names: NULL, '' and 'NULL'."""
    return stamp_load_date(distinct_members(sites, "sdp", "partner_name"), load_date)


def dim_agency(sites: DataFrame) -> DataFrame:
    """Distinct funding agencies, upper-cased with trailing spaces removed,
    without NULL, empty or 'NULL' placeholders."""
    return distinct_members(filter_missing_text(sites, "sdp_agency"), "sdp_agency", "agency_name")


def dim_art_outcome(spark: SparkSession, load_date: dt.date | str | None = None) -> DataFrame:
    """The eight ART outcome codes with their labels."""
    codes = literal_table(spark, [(code,) for code, _ in ART_OUTCOMES],
                          T.StructType([T.StructField("art_outcome", T.StringType())]))
    labelled = codes.withColumns({"art_outcome_description": decode_codes("art_outcome")})
    return stamp_load_date(labelled, load_date)


# Expected-result SQL of the builders over the source tables, with the run date as
# the load date. NULL site codes match with IS NOT DISTINCT FROM.
DIM_FACILITY_SQL = """
WITH v AS (SELECT site_code, max(visit_date) AS d FROM patient_visits GROUP BY site_code),
m AS (SELECT site_code, max(CAST(date_received AS DATE)) AS d FROM upload_manifests GROUP BY site_code)
SELECT s.mfl_code, s.facility_name, s.sub_county, s.county, s.emr, s.project, s.longitude, s.latitude,
       CAST(strftime(v.d, '%Y%m%d') AS INTEGER) AS last_visit_date_key,
       CAST(strftime(m.d, '%Y%m%d') AS INTEGER) AS last_upload_date_key,
       current_date AS load_date
FROM emr_sites s
LEFT JOIN v ON s.mfl_code IS NOT DISTINCT FROM v.site_code
LEFT JOIN m ON s.mfl_code IS NOT DISTINCT FROM m.site_code
"""

DIM_PATIENT_SQL = """
SELECT DISTINCT r.patient_id, r.patient_pk, r.site_code, r.gender, r.dob, r.marital_status, r.nupi,
       r.patient_type, r.patient_source, b.e_who, b.e_who_date, b.b_who, b.b_who_date
FROM patient_register r LEFT JOIN who_baselines b ON r.patient_pk = b.patient_pk
WHERE r.site_code > 0
"""

DIM_PATIENT_SITE_KEY_SQL = """
SELECT DISTINCT r.patient_id, r.patient_pk, r.site_code, r.gender, r.dob, r.marital_status, r.nupi,
       r.patient_type, r.patient_source, b.e_who, b.e_who_date, b.b_who, b.b_who_date
FROM patient_register r
LEFT JOIN who_baselines b ON r.patient_pk = b.patient_pk AND r.site_code = b.site_code
WHERE r.site_code > 0
"""

DIM_PARTNER_SQL = """
SELECT DISTINCT upper(rtrim(sdp, ' ')) AS partner_name, current_date AS load_date FROM emr_sites
"""

DIM_AGENCY_SQL = """
SELECT DISTINCT upper(rtrim(sdp_agency, ' ')) AS agency_name FROM emr_sites
WHERE sdp_agency IS NOT NULL AND upper(rtrim(sdp_agency, ' ')) NOT IN ('', 'NULL')
"""

PREVIEW_ROWS_SQL = ("SELECT * FROM (" + DIM_FACILITY_SQL + ") ORDER BY ALL NULLS FIRST LIMIT 20")

DISTINCT_PATIENT_ROWS_SQL = "SELECT DISTINCT * FROM patient_register"

POSITIVE_SITE_PATIENTS_SQL = "SELECT * FROM patient_register WHERE site_code > 0"
