"""Dimension builders on small hand-made rows, including odd ones.

All sites, patients, visits and uploads here are made up for the tests.
"""

import datetime as dt

from dimloom.plans.dimensions import dim_agency, dim_facility, dim_partner, dim_patient
from dimloom.sources.schemas import EMR_SITES, PATIENT_REGISTER, PATIENT_VISITS, UPLOAD_MANIFESTS, WHO_BASELINES

T = dt.datetime
D = dt.date


def _sites(spark, rows):
    full = [(c, n, None, None, None, None, None, None, p, a) for c, n, p, a in rows]
    return spark.createDataFrame(full, EMR_SITES)


def test_facility_null_safe_and_repeats(spark):
    sites = _sites(spark, [(1, "A", None, None), (1, "A", None, None), (None, "no code", None, None),
                           (2, "B", None, None)])
    visits = spark.createDataFrame([
        (1, 1, 1, T(2023, 12, 31), "x", None, T(2024, 1, 1)),
        (2, 1, 1, T(2024, 2, 29, 10), "x", None, T(2024, 3, 1)),
        (3, 1, None, T(2022, 1, 1), "x", None, T(2024, 3, 1)),
        (4, 1, 9, T(2025, 1, 1), "x", None, T(2025, 1, 1)),
        (5, 1, 2, None, "x", None, T(2025, 1, 1)),
    ], PATIENT_VISITS)
    manifests = spark.createDataFrame([(1, 1, T(2024, 5, 5, 23, 59, 59), None, None, None, 3),
                                       (2, None, T(2020, 1, 1), None, None, None, 3)], UPLOAD_MANIFESTS)
    out = dim_facility(sites, visits, manifests, D(2024, 6, 1)).collect()
    got = sorted(((r.mfl_code or 0), r.last_visit_date_key, r.last_upload_date_key) for r in out)
    assert got == [(0, 20220101, 20200101), (1, 20240229, 20240505), (1, 20240229, 20240505), (2, None, None)]
    assert all(r.load_date == D(2024, 6, 1) for r in out)


def test_patient_key_only_versus_site_key(spark):
    reg = spark.createDataFrame([
        ("a", 7, 100, "F", None, None, None, None, None),
        ("b", 7, 200, "M", None, None, None, None, None),
        ("b", 7, 200, "M", None, None, None, None, None),  # exact repeat
        ("c", 8, 0, "M", None, None, None, None, None),  # site 0 is dropped
        ("d", None, 100, "M", None, None, None, None, None),
    ], PATIENT_REGISTER)
    base = spark.createDataFrame([(7, 100, 1, None, 2, None), (7, 200, 3, None, 3, None),
                                  (7, 200, 3, None, 3, None), (None, 100, 4, None, 4, None)], WHO_BASELINES)
    key_only = dim_patient(reg, base).collect()
    assert len(key_only) == 5  # a and b each get both baselines, d gets none
    site_key = dim_patient(reg, base, on=("patient_pk", "site_code")).collect()
    assert sorted((r.patient_id, r.e_who) for r in site_key) == [("a", 1), ("b", 3), ("d", None)]


def test_patient_unchanged_by_duplicated_inputs(spark, sf_small):
    from dimloom.sources.tables import read_table
    reg = read_table(spark, sf_small, "patient_register")
    base = read_table(spark, sf_small, "who_baselines")
    once = dim_patient(reg, base)
    twice = dim_patient(reg.unionByName(reg), base.unionByName(base))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_partner_and_agency_examples(spark):
    values = ["Acme", "acme", "Acme ", " Acme", "", "  ", "NULL", "null", None]
    sites = _sites(spark, [(i, "s", v, v) for i, v in enumerate(values)])
    partners = {r.partner_name for r in dim_partner(sites, D(2024, 1, 1)).collect()}
    assert partners == {"ACME", " ACME", "", "NULL", None}
    agencies = [r.agency_name for r in dim_agency(sites).collect()]
    assert sorted(agencies) == [" ACME", "ACME"]
    assert dim_agency(sites).columns == ["agency_name"]
