"""Visit and upload activity reports per site, month, quarter and day.

Visit counts use the current version of each visit (``current_versions``): one
shuffle on ``visit_id`` collapses re-sent copies and superseded corrections.
Counting distinct ids per group afterwards needs no second distinct, because
the current table already holds each id once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimloom.functions.dates import (
    calendar_day,
    date_key,
    date_parts,
    day_start,
    fiscal_quarter,
    fiscal_year,
)
from dimloom.functions.text import fold_name, is_missing_name
from dimloom.operators.calendar import explode_date_range
from dimloom.operators.nearest import known_position, nearest
from dimloom.operators.versions import current_rows, current_versions
from dimloom.plans.dimensions import last_upload_day_per_site, last_visit_per_site
from dimloom.plans.patients import CURRENT_VISITS_CTE
from dimloom.sources.workspace import scratch_table


def latest_visit_per_site(visits: DataFrame) -> DataFrame:
    """Greatest visit time per site code over all rows; NULL codes are one group."""
    return last_visit_per_site(visits)


LATEST_VISIT_PER_SITE_SQL = """
SELECT site_code, max(visit_date) AS last_visit_date FROM patient_visits GROUP BY site_code
"""


def latest_upload_day_per_site(manifests: DataFrame) -> DataFrame:
    """Greatest upload day per site code over all rows; NULL codes are one group."""
    return last_upload_day_per_site(manifests)


LATEST_UPLOAD_DAY_PER_SITE_SQL = """
SELECT site_code, max(CAST(date_received AS DATE)) AS last_upload_day
FROM upload_manifests GROUP BY site_code
"""


def ingest_visits_dedup(visits: DataFrame) -> DataFrame:
    """One current row per visit, all columns as stored."""
    return current_rows(visits)


INGEST_VISITS_DEDUP_SQL = "WITH " + CURRENT_VISITS_CTE + """
SELECT visit_id, patient_pk, site_code, visit_date, visit_type, next_appointment_date, date_imported
FROM cur
"""


def site_visit_days(visits: DataFrame, *, deduplicated: bool = False) -> DataFrame:
    """Current visits per site code (NULL one group) and calendar day."""
    cur = current_versions(visits, ["visit_id", "site_code", "visit_date"],
                           deduplicated=deduplicated)
    return (cur.where(F.col("visit_date").isNotNull())
            .groupBy("site_code", calendar_day("visit_date").alias("visit_day"))
            .agg(F.count(F.lit(1)).alias("visits")))


SITE_VISIT_DAYS_SQL = "WITH " + CURRENT_VISITS_CTE + """
SELECT site_code, CAST(visit_date AS DATE) AS visit_day, count(*) AS visits
FROM cur WHERE visit_date IS NOT NULL
GROUP BY site_code, CAST(visit_date AS DATE)
"""


def visits_per_site_fiscal_quarter(visits: DataFrame, start_month: int = 10,
                                   *, deduplicated: bool = False) -> DataFrame:
    """Current visits and distinct patients per site and fiscal quarter."""
    cur = current_versions(visits, ["visit_id", "site_code", "patient_pk", "visit_date"],
                           deduplicated=deduplicated)
    d = F.col("visit_date")
    return (cur.where(d.isNotNull())
            .groupBy("site_code", fiscal_year(d, start_month).alias("fiscal_year"),
                     fiscal_quarter(d, start_month).alias("fiscal_quarter"))
            .agg(F.count(F.lit(1)).alias("visits"),
                 F.count_distinct("patient_pk").alias("patients")))


VISITS_PER_SITE_FISCAL_QUARTER_SQL = "WITH " + CURRENT_VISITS_CTE + """
SELECT site_code,
       CAST(year(visit_date) + CASE WHEN month(visit_date) >= 10 THEN 1 ELSE 0 END AS INTEGER) AS fiscal_year,
       CAST(CASE WHEN month(visit_date) >= 10 THEN 1 WHEN month(visit_date) <= 3 THEN 2
                 WHEN month(visit_date) <= 6 THEN 3 ELSE 4 END AS INTEGER) AS fiscal_quarter,
       count(*) AS visits, count(DISTINCT patient_pk) AS patients
FROM cur WHERE visit_date IS NOT NULL
GROUP BY ALL
"""


def visits_per_month(visits: DataFrame, *, deduplicated: bool = False) -> DataFrame:
    """Programme-wide current visits, sites and patients per calendar month.

    A patient is a (site, key) pair. Grouping by month, site and patient first
    makes both distinct counts plain sums, and later shuffles carry few rows.
    """
    cur = current_versions(visits, ["visit_id", "site_code", "patient_pk", "visit_date"],
                           deduplicated=deduplicated)
    d, month = F.col("visit_date"), ["year", "month"]
    return (cur.where(d.isNotNull())
            .groupBy(F.year(d).cast("int").alias("year"), F.month(d).cast("int").alias("month"), "site_code", "patient_pk")
            .agg(F.count(F.lit(1)).alias("visits"))
            .groupBy(*month, "site_code").agg(F.sum("visits").alias("visits"), F.count("patient_pk").alias("patients"))
            .groupBy(*month).agg(F.sum("visits").alias("visits"), F.count("site_code").alias("sites"),
                                 F.coalesce(F.sum(F.when(F.col("site_code").isNotNull(), F.col("patients"))), F.lit(0))
                                 .alias("patients")))


VISITS_PER_MONTH_SQL = "WITH " + CURRENT_VISITS_CTE + """
SELECT CAST(year(visit_date) AS INTEGER) AS year, CAST(month(visit_date) AS INTEGER) AS month,
       count(*) AS visits, count(DISTINCT site_code) AS sites,
       count(DISTINCT CASE WHEN site_code IS NOT NULL AND patient_pk IS NOT NULL
                           THEN (site_code, patient_pk) END) AS patients
FROM cur WHERE visit_date IS NOT NULL
GROUP BY ALL
"""


def top_sites_by_visits(visits: DataFrame, k: int = 10, *, deduplicated: bool = False) -> DataFrame:
    """The ``k`` sites with the most current visits, ranked 1..k.

    Spark plans ``orderBy().limit(k)`` as a per-task top-k followed by one
    merge of at most ``k`` rows per task; the rank window then runs over
    those ``k`` rows only.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    cur = current_versions(visits, ["visit_id", "site_code"], deduplicated=deduplicated)
    per_site = (cur.where(F.col("site_code").isNotNull())
                .groupBy("site_code").agg(F.count(F.lit(1)).alias("visits")))
    order = [F.col("visits").desc(), F.col("site_code").asc()]
    top = per_site.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "site_code", "visits")


TOP_SITES_BY_VISITS_SQL = "WITH " + CURRENT_VISITS_CTE + """,
s AS (SELECT site_code, count(*) AS visits FROM cur WHERE site_code IS NOT NULL GROUP BY site_code)
SELECT CAST(row_number() OVER (ORDER BY visits DESC, site_code) AS INTEGER) AS rank, site_code, visits
FROM s ORDER BY visits DESC, site_code LIMIT 10
"""


def visit_date_attributes(visits: DataFrame, start_month: int = 10,
                          *, deduplicated: bool = False) -> DataFrame:
    """Calendar keys and quarters of each current visit, to join the calendar."""
    cur = current_versions(visits, ["visit_id", "site_code", "patient_pk", "visit_date",
                                     "next_appointment_date"], deduplicated=deduplicated)
    d = F.col("visit_date")
    parts = date_parts(d)
    return cur.select("visit_id", "site_code", "patient_pk",
                      date_key(d).alias("visit_date_key"), parts["year"], parts["month"],
                      parts["calendar_quarter"],
                      fiscal_quarter(d, start_month).alias("fiscal_quarter"),
                      date_key("next_appointment_date").alias("appointment_date_key"))


VISIT_DATE_ATTRIBUTES_SQL = "WITH " + CURRENT_VISITS_CTE + """
SELECT visit_id, site_code, patient_pk,
       CAST(year(visit_date) * 10000 + month(visit_date) * 100 + day(visit_date) AS INTEGER) AS visit_date_key,
       CAST(year(visit_date) AS INTEGER) AS year, CAST(month(visit_date) AS INTEGER) AS month,
       CAST(quarter(visit_date) AS INTEGER) AS calendar_quarter,
       CAST(CASE WHEN month(visit_date) >= 10 THEN 1 WHEN month(visit_date) <= 3 THEN 2
                 WHEN month(visit_date) <= 6 THEN 3 WHEN month(visit_date) <= 9 THEN 4 END AS INTEGER)
         AS fiscal_quarter,
       CAST(year(next_appointment_date) * 10000 + month(next_appointment_date) * 100
            + day(next_appointment_date) AS INTEGER) AS appointment_date_key
FROM cur
"""


def county_facility_summary(sites: DataFrame, manifests: DataFrame) -> DataFrame:
    """Per county: site rows, distinct sites, sites that uploaded, latest upload day.

    Manifests are reduced to one row per site code before the join, so the
    join sees one row per listed site.
    """
    uploads = (manifests.where(F.col("site_code").isNotNull() & F.col("date_received").isNotNull())
               .groupBy("site_code")
               .agg(F.max(calendar_day("date_received")).alias("last_upload_day")))
    listed = (sites.groupBy("county", "mfl_code").agg(F.count(F.lit(1)).alias("n")))
    joined = listed.join(uploads, listed.mfl_code == uploads.site_code, "left")
    return (joined.groupBy("county")
            .agg(F.sum("n").alias("site_rows"),
                 F.count("mfl_code").alias("sites"),
                 F.count("site_code").alias("sites_uploading"),
                 F.max("last_upload_day").alias("last_upload_day")))


COUNTY_FACILITY_SUMMARY_SQL = """
WITH u AS (SELECT site_code, max(CAST(date_received AS DATE)) AS d FROM upload_manifests
           WHERE site_code IS NOT NULL AND date_received IS NOT NULL GROUP BY site_code)
SELECT s.county, count(*) AS site_rows, count(DISTINCT s.mfl_code) AS sites,
       count(DISTINCT CASE WHEN u.site_code IS NOT NULL THEN s.mfl_code END) AS sites_uploading,
       max(u.d) AS last_upload_day
FROM emr_sites s LEFT JOIN u ON s.mfl_code = u.site_code
GROUP BY s.county
"""


def partner_site_counts(sites: DataFrame) -> DataFrame:
    """Site rows and distinct site codes per partner name, folded as in the
    partner dimension (placeholders kept)."""
    return (sites.groupBy(fold_name("sdp").alias("partner_name"))
            .agg(F.count(F.lit(1)).alias("site_rows"),
                 F.count_distinct("mfl_code").alias("sites")))


PARTNER_SITE_COUNTS_SQL = """
SELECT upper(rtrim(sdp, ' ')) AS partner_name, count(*) AS site_rows, count(DISTINCT mfl_code) AS sites
FROM emr_sites GROUP BY upper(rtrim(sdp, ' '))
"""


def agency_partner_pairs(sites: DataFrame) -> DataFrame:
    """Distinct site codes per (agency, partner), agencies folded and filtered
    as in the agency dimension, partners as in the partner dimension."""
    return (sites.where(~is_missing_name("sdp_agency"))
            .groupBy(fold_name("sdp_agency").alias("agency_name"),
                     fold_name("sdp").alias("partner_name"))
            .agg(F.count_distinct("mfl_code").alias("sites")))


AGENCY_PARTNER_PAIRS_SQL = """
SELECT upper(rtrim(sdp_agency, ' ')) AS agency_name, upper(rtrim(sdp, ' ')) AS partner_name,
       count(DISTINCT mfl_code) AS sites
FROM emr_sites
WHERE sdp_agency IS NOT NULL AND upper(rtrim(sdp_agency, ' ')) NOT IN ('', 'NULL')
GROUP BY 1, 2
"""


def emr_latest_upload(sites: DataFrame, manifests: DataFrame) -> DataFrame:
    """Per record system of the site list: its sites and their latest upload day."""
    uploads = (manifests.where(F.col("site_code").isNotNull())
               .groupBy("site_code")
               .agg(F.max(calendar_day("date_received")).alias("last_upload_day")))
    # A system listed only on rows without a code keeps its group, with no sites.
    systems = sites.select(fold_name("emr").alias("emr_name"), "mfl_code").distinct()
    return (systems.join(uploads, systems.mfl_code == uploads.site_code, "left")
            .groupBy("emr_name")
            .agg(F.count("mfl_code").alias("sites"),
                 F.max("last_upload_day").alias("last_upload_day")))


EMR_LATEST_UPLOAD_SQL = """
WITH u AS (SELECT site_code, max(CAST(date_received AS DATE)) AS d FROM upload_manifests
           WHERE site_code IS NOT NULL GROUP BY site_code)
SELECT upper(rtrim(s.emr, ' ')) AS emr_name, count(DISTINCT s.mfl_code) AS sites, max(u.d) AS last_upload_day
FROM emr_sites s LEFT JOIN u ON s.mfl_code = u.site_code
GROUP BY upper(rtrim(s.emr, ' '))
"""


def manifests_per_site_month(manifests: DataFrame) -> DataFrame:
    """Distinct uploads and the patients they reported per site and month.

    Copies share a manifest id, so the manifests are first reduced to one row
    per id (combined map-side), then summed per site and month.
    """
    ts = F.col("date_received")
    one = (manifests.where(ts.isNotNull())
           .groupBy("manifest_id")
           .agg(F.first("site_code").alias("site_code"), F.first("date_received").alias("ts"),
                F.first("patient_count").alias("patient_count")))
    return (one.groupBy("site_code", F.year("ts").cast("int").alias("year"),
                        F.month("ts").cast("int").alias("month"))
            .agg(F.count(F.lit(1)).alias("uploads"),
                 F.sum("patient_count").cast("bigint").alias("patients_reported")))


MANIFESTS_PER_SITE_MONTH_SQL = """
WITH m AS (SELECT DISTINCT manifest_id, site_code, date_received, patient_count
           FROM upload_manifests WHERE date_received IS NOT NULL)
SELECT site_code, CAST(year(date_received) AS INTEGER) AS year,
       CAST(month(date_received) AS INTEGER) AS month,
       count(*) AS uploads, CAST(sum(patient_count) AS BIGINT) AS patients_reported
FROM m GROUP BY ALL
"""


def upload_gaps_per_site(manifests: DataFrame) -> DataFrame:
    """Per site, the number of upload days and the longest gap between two
    consecutive ones, with the day it started (earliest on ties).

    The window runs over distinct (site, day) rows, at most one per day and
    site, so a site with many uploads does not make a large window group.
    """
    days = (manifests.where(F.col("site_code").isNotNull() & F.col("date_received").isNotNull())
            .select("site_code", calendar_day("date_received").alias("day")).distinct())
    w = Window.partitionBy("site_code").orderBy("day")
    gaps = days.select("site_code", "day",
                       F.lag("day").over(w).alias("prev"))
    gap = F.date_diff("day", "prev")
    # Rank gaps by length descending, then by start ascending; min_by skips
    # the first day of each site, whose ordering is NULL.
    rank = F.when(F.col("prev").isNotNull(), F.struct((-gap).alias("g"), F.col("prev").alias("p")))
    return (gaps.groupBy("site_code")
            .agg(F.count(F.lit(1)).alias("upload_days"),
                 F.max(gap).cast("int").alias("longest_gap_days"),
                 F.min_by("prev", rank).alias("gap_start")))


UPLOAD_GAPS_PER_SITE_SQL = """
WITH d AS (SELECT DISTINCT site_code, CAST(date_received AS DATE) AS day FROM upload_manifests
           WHERE site_code IS NOT NULL AND date_received IS NOT NULL),
g AS (SELECT site_code, day, lag(day) OVER (PARTITION BY site_code ORDER BY day) AS prev FROM d)
SELECT site_code, count(*) AS upload_days,
       CAST(max(day - prev) AS INTEGER) AS longest_gap_days,
       arg_min(prev, ((-(day - prev)), prev)) FILTER (WHERE prev IS NOT NULL) AS gap_start
FROM g GROUP BY site_code
"""


def silent_sites(sites: DataFrame, manifests: DataFrame, as_of: dt.date | None = None,
                 days: int = 30) -> DataFrame:
    """Listed sites with no upload in the ``days`` before ``as_of``, or none at all.

    Uploads after ``as_of`` are ignored. ``as_of`` defaults to the latest
    upload day in the manifests, evaluated once as a scalar subquery.
    """
    day = calendar_day("date_received")
    cutoff = F.lit(as_of) if as_of is not None else manifests.select(F.max(day)).scalar()
    last = (manifests.where(F.col("site_code").isNotNull() & (day <= cutoff))
            .groupBy("site_code").agg(F.max(day).alias("last_upload_day")))
    listed = sites.where(F.col("mfl_code").isNotNull()).select("mfl_code").distinct()
    joined = listed.join(last, listed.mfl_code == last.site_code, "left")
    silent = F.date_diff(cutoff, F.col("last_upload_day"))
    return (joined.where(F.col("last_upload_day").isNull() | (silent > days))
            .select("mfl_code", "last_upload_day", silent.cast("int").alias("days_silent")))


def nearest_uploading_site(sites: DataFrame, manifests: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """For each silent site the nearest listed site that isn't silent, with the distance.

    A site listed at several positions counts at each. Both are NULL for a silent site
    without a position, or if no uploading site has one.
    """
    silent, _ = scratch_table(silent_sites(sites, manifests, as_of, days).select("mfl_code"), "silent-sites")
    placed = (sites.where(F.col("mfl_code").isNotNull() & known_position("longitude", "latitude"))
              .select("mfl_code", F.col("longitude").cast("double").alias("lon"), F.col("latitude").cast("double").alias("lat")).distinct())
    waiting = placed.join(silent, "mfl_code", "left_semi")
    found = nearest(waiting, placed.join(silent, "mfl_code", "left_anti").withColumnRenamed("mfl_code", "id"))
    best = waiting.join(found, ["lon", "lat"]).groupBy("mfl_code").agg(F.min(F.struct("km", "id")).alias("best"))
    return silent.join(best, "mfl_code", "left").select("mfl_code", F.col("best.id").alias("nearest_mfl_code"), F.col("best.km").alias("distance_km"))


# As of 2026-06-30, by measuring every pair. Distances in metres, as engines differ in the last digits.
NEAREST_UPLOADING_SITE_SQL = """
WITH l AS (SELECT site_code, max(CAST(date_received AS DATE)) AS d FROM upload_manifests
           WHERE CAST(date_received AS DATE) <= DATE '2026-06-30' GROUP BY site_code),
s AS (SELECT DISTINCT mfl_code, coalesce(DATE '2026-06-30' - l.d > 30, true) AS silent
      FROM emr_sites LEFT JOIN l ON mfl_code = site_code WHERE mfl_code IS NOT NULL),
p AS (SELECT DISTINCT mfl_code, silent, radians(longitude) AS lon, radians(latitude) AS lat FROM emr_sites JOIN s USING (mfl_code)
      WHERE longitude <> 0 AND latitude <> 0 AND abs(longitude) <= 180 AND abs(latitude) <= 90),
pairs AS (SELECT a.mfl_code, b.mfl_code AS other, 12742 * asin(sqrt(least(1, power(sin((a.lat - b.lat) / 2), 2)
                 + cos(a.lat) * cos(b.lat) * power(sin((a.lon - b.lon) / 2), 2)))) AS km
          FROM p a JOIN p b ON a.silent AND NOT b.silent),
best AS (SELECT mfl_code, arg_min(other, (km, other)) AS nearest_mfl_code, min(km) AS km FROM pairs GROUP BY mfl_code)
SELECT mfl_code, nearest_mfl_code, round(km, 3) AS distance_km FROM s LEFT JOIN best USING (mfl_code) WHERE silent
"""


# With the default reporting date (latest upload day) and 30 days.
SILENT_SITES_SQL = """
WITH p AS (SELECT max(CAST(date_received AS DATE)) AS as_of FROM upload_manifests),
l AS (SELECT site_code, max(CAST(date_received AS DATE)) AS d FROM upload_manifests, p
      WHERE site_code IS NOT NULL AND CAST(date_received AS DATE) <= p.as_of GROUP BY site_code),
s AS (SELECT DISTINCT mfl_code FROM emr_sites WHERE mfl_code IS NOT NULL)
SELECT s.mfl_code, l.d AS last_upload_day, CAST(p.as_of - l.d AS INTEGER) AS days_silent
FROM s LEFT JOIN l ON s.mfl_code = l.site_code, p
WHERE l.d IS NULL OR p.as_of - l.d > 30
"""


def site_days_without_visits(sites: DataFrame, visits: DataFrame,
                             window_start: dt.date = dt.date(2025, 1, 1),
                             window_end: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """Each listed site's days in the window without any visit row.

    Every site row expands to the window's days with a generator (no join
    pairs rows), and the visit rows in the window, reduced to distinct
    (site, day) map-side, are anti-joined away. The output grows with sites
    times window days, both bounded by the input and the parameters.
    """
    if window_start > window_end:
        raise ValueError("window_start is after window_end")
    day = calendar_day("visit_date")
    seen = (visits.where(F.col("site_code").isNotNull()
                         & (F.col("visit_date") >= day_start(window_start))
                         & (F.col("visit_date") < day_start(window_end + dt.timedelta(days=1))))
            .select("site_code", day.alias("calendar_date")).distinct())
    listed = sites.where(F.col("mfl_code").isNotNull()).select("mfl_code").distinct()
    all_days = explode_date_range(listed, F.lit(window_start), F.lit(window_end)).select(
        "mfl_code", "calendar_date")
    return all_days.join(seen, (all_days.mfl_code == seen.site_code)
                         & (all_days.calendar_date == seen.calendar_date), "left_anti")


SITE_DAYS_WITHOUT_VISITS_SQL = """
WITH s AS (SELECT DISTINCT mfl_code FROM emr_sites WHERE mfl_code IS NOT NULL),
d AS (SELECT CAST(g AS DATE) AS calendar_date
      FROM generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2025-12-31', INTERVAL 1 DAY) t(g))
SELECT s.mfl_code, d.calendar_date FROM s, d
WHERE NOT EXISTS (SELECT 1 FROM patient_visits v WHERE v.site_code = s.mfl_code
                  AND CAST(v.visit_date AS DATE) = d.calendar_date)
"""


def site_latest_upload(sites: DataFrame, manifests: DataFrame) -> DataFrame:
    """Each site-list row with the day of its latest upload, NULL matching NULL.

    The two inputs may come from different databases. They are named and
    joined in SQL (``spark.sql`` with DataFrame parameters, which registers
    and drops the views itself); the manifests are first reduced to one row
    per site code, so the join never sees the raw uploads.
    """
    return sites.sparkSession.sql(
        """
        SELECT s.mfl_code, s.facility_name, m.last_upload_day AS latest_upload_day
        FROM {sites} AS s
        LEFT JOIN {latest} AS m ON s.mfl_code <=> m.site_code
        """,
        sites=sites, latest=last_upload_day_per_site(manifests))


SITE_LATEST_UPLOAD_SQL = """
WITH m AS (SELECT site_code, max(CAST(date_received AS DATE)) AS d FROM upload_manifests GROUP BY site_code)
SELECT s.mfl_code, s.facility_name, m.d AS latest_upload_day
FROM emr_sites s LEFT JOIN m ON s.mfl_code IS NOT DISTINCT FROM m.site_code
"""
