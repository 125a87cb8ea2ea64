"""Approximate distinct counts and quantiles with stated error bounds.

Distinct counts use HyperLogLog sketches (Spark's ``hll_sketch_agg``). A
sketch has a fixed size set by ``lg_config_k``, independent of the number of
rows, and sketches merge, so the per-site and per-county counts combine
partial sketches map-side and never shuffle the patient keys themselves. The
relative standard error is about ``1.04 / sqrt(2 ** lg_config_k)``; the
defaults keep the stated bound at five or more standard errors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.functions.dates import PLACEHOLDER_DAY, calendar_day
from dimloom.operators.versions import current_versions

# lg_config_k 14: about 0.8% standard error, for a 5% bound.
SITE_SKETCH_LG_K = 14
# lg_config_k 16: about 0.4% standard error, for a 2% bound.
GLOBAL_SKETCH_LG_K = 16


# lg_config_k 14 of a theta sketch: under 0.8% of the patients in either set as standard error, for a 5% bound.
QUARTER_SKETCH_LG_K = 14


def patient_sketches(visits: DataFrame, as_of: dt.date, lg_config_k: int = QUARTER_SKETCH_LG_K, *,
                     deduplicated: bool = False) -> DataFrame:
    """A theta sketch of the patients seen in each fiscal quarter; sketches of two
    quarters intersect, which counts of distinct patients can't."""
    day = calendar_day("visit_date")
    quarter = F.year(day) * 4 + F.quarter(day) - 1
    return (current_versions(visits, ["visit_id", "site_code", "patient_pk", "visit_date"], deduplicated=deduplicated)
            .where(F.col("site_code").isNotNull() & F.col("patient_pk").isNotNull() & (day != F.lit(PLACEHOLDER_DAY)) & (day <= F.lit(as_of)))
            .select(quarter.alias("quarter"), F.xxhash64("site_code", "patient_pk").alias("patient"), day.alias("day"))
            .groupBy("quarter").agg(F.theta_sketch_agg("patient", lg_config_k).alias("patients"), F.max("day").alias("day"))
            .select("quarter", F.last_day(F.add_months(F.trunc("day", "quarter"), 2)).alias("period_end"), "patients"))


def patients_in_both_quarters(sketches: DataFrame) -> DataFrame:
    """Estimated patients seen in both of any two quarters, from their sketches alone."""
    latest = sketches.select(F.max("quarter")).scalar()
    first = sketches.select("quarter", F.col("period_end").alias("first_period_end"), F.col("patients").alias("before")).where(F.col("quarter") < latest)
    later = first.withColumn("quarter", F.explode(F.sequence(F.col("quarter") + 1, latest)))
    both = F.theta_sketch_estimate(F.theta_intersection("before", "patients"))
    return later.join(sketches, "quarter").select("first_period_end", F.col("period_end").alias("second_period_end"),
                                                  both.cast("double").alias("patients_estimate"))


def approx_distinct_patients_per_site(visits: DataFrame, lg_config_k: int = SITE_SKETCH_LG_K) -> DataFrame:
    """Estimated distinct non-NULL patient keys per non-NULL site code."""
    return (visits.where(F.col("site_code").isNotNull())
            .groupBy("site_code")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("patient_pk", lg_config_k))
                 .cast("double").alias("patients_estimate")))


APPROX_DISTINCT_PATIENTS_PER_SITE_SQL = """
SELECT site_code, CAST(count(DISTINCT patient_pk) AS DOUBLE) AS patients_estimate
FROM patient_visits WHERE site_code IS NOT NULL GROUP BY site_code
"""


def approx_patients_per_county(visits: DataFrame, sites: DataFrame,
                               lg_config_k: int = SITE_SKETCH_LG_K) -> DataFrame:
    """Estimated distinct (site, patient) pairs per county of the site list.

    One sketch per site code is built from the visits, then joined to the
    site list (one small row per site) and merged per county. A pair is
    sketched as the 64-bit hash of both keys, so equal keys at two sites stay
    two patients. A code listed twice under one county merges its sketch
    with itself, which changes nothing.
    """
    per_site = (visits.where(F.col("site_code").isNotNull() & F.col("patient_pk").isNotNull())
                .groupBy("site_code")
                .agg(F.hll_sketch_agg(F.xxhash64("site_code", "patient_pk"), lg_config_k)
                     .alias("sketch")))
    listed = sites.where(F.col("mfl_code").isNotNull()).select("county", "mfl_code").distinct()
    return (listed.join(per_site, listed.mfl_code == per_site.site_code, "inner")
            .groupBy("county")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double")
                 .alias("patients_estimate")))


APPROX_PATIENTS_PER_COUNTY_SQL = """
WITH p AS (SELECT DISTINCT site_code, patient_pk FROM patient_visits
           WHERE site_code IS NOT NULL AND patient_pk IS NOT NULL),
s AS (SELECT DISTINCT county, mfl_code FROM emr_sites WHERE mfl_code IS NOT NULL)
SELECT s.county, CAST(count(DISTINCT (p.site_code, p.patient_pk)) AS DOUBLE) AS patients_estimate
FROM p JOIN s ON p.site_code = s.mfl_code
GROUP BY s.county
"""


def approx_visits_per_patient_quantiles(visits: DataFrame, accuracy: int = 10000,
                                        *, deduplicated: bool = False) -> DataFrame:
    """Median and 90th percentile of current visits per patient, per site.

    ``percentile_approx`` keeps a mergeable quantile summary per site, whose
    rank error is at most ``1 / accuracy`` of the site's patients; the
    default is far inside a 1% bound.
    """
    cur = (current_versions(visits, ["visit_id", "site_code", "patient_pk"],
                            deduplicated=deduplicated)
           .where(F.col("site_code").isNotNull() & F.col("patient_pk").isNotNull()))
    per_patient = cur.groupBy("site_code", "patient_pk").agg(F.count(F.lit(1)).alias("visits"))
    q = F.percentile_approx("visits", [0.5, 0.9], accuracy)
    return (per_patient.groupBy("site_code")
            .agg(F.count(F.lit(1)).alias("patients"), q.alias("q"))
            .select("site_code", "patients",
                    F.col("q")[0].cast("bigint").alias("median_visits"),
                    F.col("q")[1].cast("bigint").alias("p90_visits")))


def approx_distinct_nupi(register: DataFrame, lg_config_k: int = GLOBAL_SKETCH_LG_K) -> DataFrame:
    """Estimated distinct non-empty national identifiers in the register.

    Each task builds one fixed-size sketch and only those sketches are
    merged, so the final step handles one small row per task.
    """
    n = F.col("nupi")
    return (register.where(n.isNotNull() & (n != ""))
            .agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(n, lg_config_k)), F.lit(0))
                 .cast("double").alias("nupi_estimate")))


APPROX_DISTINCT_NUPI_SQL = """
SELECT CAST(count(DISTINCT nupi) AS DOUBLE) AS nupi_estimate
FROM patient_register WHERE nupi IS NOT NULL AND nupi <> ''
"""
