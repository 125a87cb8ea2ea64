"""Record linkage: site-level patient records that belong to one person.

A record is a (site_code, patient_pk) of the register at a positive site. Two
records are linked when they share a national identifier, or a clinic number
(spaces and hyphens removed) together with a real date of birth. Groups are
the connected sets under those links, found with the distributed
``connected_components`` operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.functions.dates import PLACEHOLDER_DAY
from dimloom.operators.components import connected_components

RECORD = ["site_code", "patient_pk"]


def link_keys(register: DataFrame) -> DataFrame:
    """``(site_code, patient_pk, link_key)`` for every identifier a record carries.

    Keys are tagged by kind so a national identifier never equals a clinic
    number by accident.
    """
    rows = register.where((F.col("site_code") > 0) & F.col("patient_pk").isNotNull())
    nupi = F.col("nupi")
    by_nupi = F.when(nupi.isNotNull() & (nupi != ""), F.concat(F.lit("n:"), nupi))
    clean_id = F.translate(F.col("patient_id"), " -", "")
    dob = F.col("dob")
    by_id = F.when(clean_id.isNotNull() & (clean_id != "") & dob.isNotNull()
                   & (dob != F.lit(PLACEHOLDER_DAY)),
                   F.concat(F.lit("i:"), clean_id, F.lit("|"), dob.cast("string")))
    # One read of the register: each row yields its (at most two) keys.
    return (rows.select(*RECORD, F.explode(F.array(by_nupi, by_id)).alias("link_key"))
            .where(F.col("link_key").isNotNull()))


def patient_record_links(register: DataFrame) -> DataFrame:
    """Every record with its group's smallest record and the group's size."""
    records = (register.where((F.col("site_code") > 0) & F.col("patient_pk").isNotNull())
               .select(*RECORD).distinct())
    return connected_components(link_keys(register), RECORD, "link_key", records=records)


# The same groups by brute force: every record reaches every record it shares a
# link key with, reachability is closed recursively, and each record's group is
# the smallest record it reaches.
PATIENT_RECORD_LINKS_SQL = """
WITH RECURSIVE
reg AS (SELECT * FROM patient_register WHERE site_code > 0 AND patient_pk IS NOT NULL),
recs AS (SELECT DISTINCT site_code, patient_pk FROM reg),
keyed AS (
  SELECT site_code, patient_pk, 'n:' || nupi AS k FROM reg WHERE nupi IS NOT NULL AND nupi <> ''
  UNION
  SELECT site_code, patient_pk,
         'i:' || replace(replace(patient_id, ' ', ''), '-', '') || '|' || CAST(dob AS VARCHAR)
  FROM reg
  WHERE replace(replace(patient_id, ' ', ''), '-', '') <> '' AND dob IS NOT NULL
    AND dob <> DATE '1900-01-01'),
linked AS (
  SELECT DISTINCT a.site_code AS s1, a.patient_pk AS p1, b.site_code AS s2, b.patient_pk AS p2
  FROM keyed a JOIN keyed b ON a.k = b.k),
reach(s1, p1, s2, p2) AS (
  SELECT site_code, patient_pk, site_code, patient_pk FROM recs
  UNION
  SELECT r.s1, r.p1, l.s2, l.p2 FROM reach r JOIN linked l ON r.s2 = l.s1 AND r.p2 = l.p1),
grp AS (
  SELECT s1, p1, first(s2 ORDER BY s2, p2) AS gs, first(p2 ORDER BY s2, p2) AS gp
  FROM reach GROUP BY s1, p1)
SELECT s1 AS site_code, p1 AS patient_pk, gs AS group_site_code, gp AS group_patient_pk,
       count(*) OVER (PARTITION BY gs, gp) AS group_size
FROM grp
"""
