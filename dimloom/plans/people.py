"""Reports on people rather than records, from the outcome history and the site list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimloom.functions.text import fold_name, is_missing_name
from dimloom.plans.linkage import PATIENT_RECORD_LINKS_SQL
from dimloom.plans.outcomes import HISTORY_CTE, ON_TREATMENT, RECORD, sex_and_birth

PERSON = ["group_site_code", "group_patient_pk"]


def on_treatment_by_funder(latest: DataFrame, links: DataFrame, sites: DataFrame) -> DataFrame:
    """People on treatment by county, partner and agency, with every subtotal.

    ``latest`` holds the outcome history of one quarter end and ``links`` the person of each
    record. A person counts once in each row, however many records or sites they have; so a
    subtotal can be less than its parts. A column that is summed over is NULL and marked in
    its ``all_`` column.
    """
    people = (latest.where(F.col("art_outcome").isin(ON_TREATMENT)).select(*RECORD).join(links, RECORD)
              .select(*PERSON, "site_code").distinct())
    places = sites.select(F.col("mfl_code").alias("site_code"), "county", fold_name("sdp").alias("partner_name"),
                          F.when(~is_missing_name("sdp_agency"), fold_name("sdp_agency")).alias("agency_name")).distinct()
    by = ["county", "partner_name", "agency_name"]
    placed = people.join(places, "site_code", "left").select(*PERSON, *by).distinct()
    return (placed.cube(*by).agg(F.count_distinct(*PERSON).alias("people"), *[
                (F.grouping(c) == 1).alias(a) for c, a in zip(by, ("all_counties", "all_partners", "all_agencies"))])
            .select(*by, "all_counties", "all_partners", "all_agencies", "people"))


# As of 2026-06-30.
ON_TREATMENT_BY_FUNDER_SQL = "WITH " + HISTORY_CTE + f""",
people AS ({PATIENT_RECORD_LINKS_SQL}),
s AS (SELECT DISTINCT mfl_code AS site_code, county, upper(rtrim(sdp, ' ')) AS partner_name,
             CASE WHEN upper(rtrim(sdp_agency, ' ')) NOT IN ('', 'NULL') THEN upper(rtrim(sdp_agency, ' ')) END AS agency_name
      FROM emr_sites)
SELECT county, partner_name, agency_name, grouping(county) = 1 AS all_counties, grouping(partner_name) = 1 AS all_partners,
       grouping(agency_name) = 1 AS all_agencies, count(DISTINCT (group_site_code, group_patient_pk)) AS people
FROM history JOIN people USING (site_code, patient_pk) LEFT JOIN s USING (site_code)
WHERE period_end = DATE '2026-06-30' AND art_outcome IN ('V', 'NP')
GROUP BY CUBE (county, partner_name, agency_name)
"""


def pseudonym(secret: str, *columns: str) -> Column:
    """A keyed hash of the columns: the same for the same secret, and not to be worked
    out without it. Hashed twice, so that nothing can be appended to what was hashed."""
    inner = F.sha2(F.concat_ws("|", F.lit(secret), *[F.col(c).cast("string") for c in columns]), 256)
    return F.sha2(F.concat_ws("|", F.lit(secret), inner), 256)


def deidentified_patients(latest: DataFrame, register: DataFrame, sites: DataFrame, secret: str, k: int = 10) -> DataFrame:
    """One row per record of ``latest`` in which no fewer than ``k`` rows look alike.

    Rows whose county, sex and year of birth fewer than ``k`` share lose the year. Of these,
    those whose county and sex fewer than ``k`` share lose the county, and of these, those whose
    sex fewer than ``k`` share lose that too; if fewer than ``k`` are left then, they go.
    """
    if not secret:
        raise ValueError("a secret is needed, or anyone could work out the pseudonyms")
    county = (sites.groupBy(F.col("mfl_code").alias("site_code")).agg(F.min("county").alias("county"), F.max("county").alias("other"))
              .where(F.col("county") == F.col("other")).drop("other"))
    rows = (latest.select(*RECORD, "art_outcome").join(sex_and_birth(register), RECORD).join(county, "site_code", "left")
            .select(pseudonym(secret, *RECORD).alias("pseudonym"), "county", "sex", F.year("born").alias("birth_year"), "art_outcome"))
    # Worked out on counts, of which there are no more than counties, sexes and years allow.
    by = ["county", "sex", "birth_year"]
    groups = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n")).withColumn("level", F.when(F.col("n") < k, 1).otherwise(0))
    for level, shared in enumerate((["county", "sex"], ["sex"], []), 1):
        alike = F.sum("n").over(Window.partitionBy("level", *shared))
        groups = groups.withColumn("level", F.when((F.col("level") == level) & (alike < k), level + 1).otherwise(F.col("level")))
    hidden = {"birth_year": 1, "county": 2, "sex": 3}
    groups = groups.where(F.col("level") < 4).select(
        *[F.col(c).alias(f"_{c}") for c in by], *[F.when(F.col("level") < hidden[c], F.col(c)).alias(f"new_{c}") for c in by])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in by]
    return rows.join(groups, same).select("pseudonym", *[F.col(f"new_{c}").alias(c) for c in by], "art_outcome")
