"""Every report on one small set of tables, with results worked out by hand.

All sites, patients, visits and uploads here are made up for the tests. They hold
repeated rows, missing keys, a corrected visit, placeholder and future dates.
"""

import datetime as dt
from collections import Counter

import pytest
from dimloom.operators.filters import filter_positive_key
from dimloom.plans import activity as A
from dimloom.plans import estimates as E
from dimloom.plans import patients as P
from dimloom.plans import quality as Q
from dimloom.sources.schemas import EMR_SITES, PATIENT_REGISTER, PATIENT_VISITS, UPLOAD_MANIFESTS, WHO_BASELINES

D, T = dt.date, dt.datetime

SITES = [(code, name, None, county, emr, None, None, None, partner, agency) for code, name, county, emr, partner, agency in [
    (1, "Alpha", "North", "One", "Acme", "Fund"),
    (1, "Alpha", "North", "One", "Acme", "Fund"),
    (1, "Alpha clinic", "South", "one ", "acme ", "fund "),
    (2, "Beta", "North", "Two", " Acme", "NULL"),
    (3, "Gamma", None, None, None, None),
    (None, "Delta", "South", "Two", "NULL", "Aid"),
]]
VISITS = [(visit, patient, site, day, "Scheduled", booked, arrived) for visit, patient, site, day, booked, arrived in [
    (1, 11, 1, T(2024, 1, 10), D(2024, 2, 10), T(2024, 1, 11)),
    (1, 11, 1, T(2024, 1, 10), D(2024, 2, 10), T(2024, 1, 11)),  # sent again
    (1, 11, 1, T(2024, 1, 10), D(2024, 3, 1), T(2024, 1, 20)),  # corrected
    (2, 11, 1, T(2024, 3, 5), D(2024, 3, 1), T(2024, 3, 6)),
    (3, 12, 1, T(1900, 1, 1), None, T(2024, 3, 7)),
    (4, 12, 2, T(2030, 1, 1), None, T(2024, 3, 8)),
    (5, None, 2, None, D(2024, 5, 1), T(2024, 3, 8)),
    (6, 11, 9, T(2024, 1, 10), None, T(2024, 3, 9)),
    (7, 13, None, T(2024, 10, 1), None, T(2024, 3, 10)),
]]
REGISTER = [(number, patient, site, gender, born, None, national, None, None) for number, patient, site, gender, born, national in [
    ("a", 11, 1, "F", D(2000, 1, 1), "N1"),
    ("a", 11, 1, "F", D(2000, 1, 1), "N1"),
    ("b", 12, 1, "Female", D(1900, 1, 1), " "),
    ("b", 12, 1, "F", None, None),
    ("a", 11, 2, "F", D(2000, 1, 1), "N1"),  # transferred
    ("c", None, 1, "M", None, "N2"),
    ("d", 13, 0, "M", D(1990, 5, 5), "N3"),
    ("e", 14, None, "M", D(1990, 5, 5), ""),
]]
BASELINES = [(patient, site, enrolled, None, base, None) for patient, site, enrolled, base in [
    (11, 1, 1, 2), (11, 1, 1, 2), (11, 1, 3, 2), (12, 1, 1, None), (99, 1, 2, 2), (99, None, 2, 2), (None, 1, 4, 4)]]
MANIFESTS = [(upload, site, day, None, None, None, patients) for upload, site, day, patients in [
    (1, 1, T(2024, 1, 1, 23, 59), 10),
    (1, 1, T(2024, 1, 1, 23, 59), 10),
    (2, 1, T(2024, 1, 11, 8), 5),
    (3, 1, T(2024, 1, 21, 8), None),
    (4, 2, None, 7),
    (5, 9, T(2024, 2, 1), 3),
    (6, None, T(2024, 2, 2), None),
]]


@pytest.fixture(scope="module")
def tables(spark):
    rows = {"s": (SITES, EMR_SITES), "v": (VISITS, PATIENT_VISITS), "r": (REGISTER, PATIENT_REGISTER),
            "b": (BASELINES, WHO_BASELINES), "m": (MANIFESTS, UPLOAD_MANIFESTS)}
    return {name: spark.createDataFrame(*table).repartition(3) for name, table in rows.items()}


CASES = {
    "listed sites without visits": (lambda s, v, **_: Q.sites_without_visits(s, v), [(3, 1)]),
    "visited sites that are not listed": (
        lambda s, v, **_: Q.orphan_visit_sites(s, v), [(9, 1, 1, D(2024, 1, 10), D(2024, 1, 10))]),
    "site codes listed twice": (lambda s, **_: Q.duplicate_site_codes(s), [(1, 3, 2, 2)]),
    "visit dates": (
        lambda v, **_: Q.visit_date_quality(v, D(2024, 12, 31)),
        [(1, 5, 0, 1, 0, 1), (2, 2, 1, 0, 1, 0), (9, 1, 0, 0, 0, 0), (None, 1, 0, 0, 0, 0)]),
    "register quality": (
        lambda r, **_: Q.register_quality_per_site(r),
        [(1, 5, 1, 1, 2, 3), (2, 1, 0, 0, 1, 0), (0, 1, 0, 0, 1, 0), (None, 1, 0, 0, 1, 0)]),
    "partner spellings": (
        lambda s, **_: Q.partner_name_variants(s), [("ACME", 2, 3), (" ACME", 1, 1), ("NULL", 1, 1), (None, 1, 1)]),
    "patient keys at several sites": (lambda r, **_: Q.patient_pk_site_collisions(r), [(11, 2, 3)]),
    "shared national identifiers": (lambda r, **_: Q.nupi_shared_records(r), [("N1", 2, 2)]),
    "disagreeing baselines": (lambda b, **_: Q.baseline_conflicts(b), [(1, 11, 2)]),
    "baselines of unknown patients": (
        lambda b, r, **_: Q.unknown_baseline_keys(b, r), [(1, 1, 1), (None, 1, 1)]),
    "patients with several dimension rows": (
        lambda r, b, **_: Q.baseline_fanout(r, b), [(1, 11, 2, 2), (2, 11, 2, 2), (1, 12, 2, 1)]),
    "patient and baseline pairs": (
        lambda r, b, **_: Q.patient_baseline_pairs(r, b), [(11, 3, 9, 2), (12, 2, 2, 1), (None, 1, 1, 1)]),
    "patients by gender": (
        lambda r, **_: P.patients_per_site_gender(r), [(1, "F", 2), (1, "Female", 1), (2, "F", 1)]),
    "stages at baseline": (lambda b, **_: P.who_stage_distribution(b), [(1, 2, 2), (1, None, 1)]),
    "stage changes": (
        lambda b, **_: P.who_stage_transitions(b), [(1, 2, 1), (3, 2, 1), (1, None, 1), (2, 2, 1)]),
    "patients seen, first day inside": (
        lambda v, **_: P.patients_seen_per_site(v, D(2024, 4, 8), 90), [(1, 1, 2), (9, 1, 1)]),
    "patients seen, first day outside": (
        lambda v, **_: P.patients_seen_per_site(v, D(2024, 4, 9), 90), [(1, 1, 1)]),
    "visits of unregistered patients": (
        lambda v, r, **_: P.visits_without_register(v, r), [(2, 1, 1), (9, 1, 1)]),
    "national identifier coverage": (
        lambda r, **_: P.nupi_coverage_per_site(r), [(1, 2, 1, 0.5), (2, 1, 1, 1.0)]),
    "latest visit per patient": (
        lambda v, **_: P.latest_visit_per_patient(v),
        [(1, 11, 2, T(2024, 3, 5), D(2024, 3, 1)), (1, 12, 1, T(1900, 1, 1), None),
         (2, 12, 1, T(2030, 1, 1), None), (9, 11, 1, T(2024, 1, 10), None)]),
    "latest visit per site": (
        lambda v, **_: A.latest_visit_per_site(v),
        [(1, T(2024, 3, 5)), (2, T(2030, 1, 1)), (9, T(2024, 1, 10)), (None, T(2024, 10, 1))]),
    "latest upload per site": (
        lambda m, **_: A.latest_upload_day_per_site(m),
        [(1, D(2024, 1, 21)), (2, None), (9, D(2024, 2, 1)), (None, D(2024, 2, 2))]),
    "visit days": (
        lambda v, **_: A.site_visit_days(v),
        [(1, D(2024, 1, 10), 1), (1, D(2024, 3, 5), 1), (1, D(1900, 1, 1), 1), (2, D(2030, 1, 1), 1),
         (9, D(2024, 1, 10), 1), (None, D(2024, 10, 1), 1)]),
    "visits per fiscal quarter": (
        lambda v, **_: A.visits_per_site_fiscal_quarter(v),
        [(1, 2024, 2, 2, 1), (1, 1900, 2, 1, 1), (2, 2030, 2, 1, 1), (9, 2024, 2, 1, 1), (None, 2025, 1, 1, 1)]),
    "visits per month": (
        lambda v, **_: A.visits_per_month(v),
        [(2024, 1, 2, 2, 2), (2024, 3, 1, 1, 1), (1900, 1, 1, 1, 1), (2030, 1, 1, 1, 1), (2024, 10, 1, 0, 0)]),
    "busiest sites": (lambda v, **_: A.top_sites_by_visits(v, 2), [(1, 1, 3), (2, 2, 2)]),
    "busiest sites, ties by code": (
        lambda v, **_: A.top_sites_by_visits(v.where("visit_id in (2, 4, 6)")), [(1, 1, 1), (2, 2, 1), (3, 9, 1)]),
    "calendar keys of visits": (
        lambda v, **_: A.visit_date_attributes(v),
        [(1, 1, 11, 20240110, 2024, 1, 1, 2, 20240301), (2, 1, 11, 20240305, 2024, 3, 1, 2, 20240301),
         (3, 1, 12, 19000101, 1900, 1, 1, 2, None), (4, 2, 12, 20300101, 2030, 1, 1, 2, None),
         (5, 2, None, None, None, None, None, None, 20240501), (6, 9, 11, 20240110, 2024, 1, 1, 2, None),
         (7, None, 13, 20241001, 2024, 10, 4, 1, None)]),
    "counties": (
        lambda s, m, **_: A.county_facility_summary(s, m),
        [("North", 3, 2, 1, D(2024, 1, 21)), ("South", 2, 1, 1, D(2024, 1, 21)), (None, 1, 1, 0, None)]),
    "sites per partner": (
        lambda s, **_: A.partner_site_counts(s), [("ACME", 3, 1), (" ACME", 1, 1), ("NULL", 1, 0), (None, 1, 1)]),
    "agencies and partners": (
        lambda s, **_: A.agency_partner_pairs(s), [("FUND", "ACME", 1), ("AID", "NULL", 0)]),
    "uploads per record system": (
        lambda s, m, **_: A.emr_latest_upload(s, m), [("ONE", 1, D(2024, 1, 21)), ("TWO", 1, None), (None, 1, None)]),
    "uploads per month": (
        lambda m, **_: A.manifests_per_site_month(m),
        [(1, 2024, 1, 3, 15), (9, 2024, 2, 1, 3), (None, 2024, 2, 1, None)]),
    "upload gaps, earliest of equals": (
        lambda m, **_: A.upload_gaps_per_site(m), [(1, 3, 10, D(2024, 1, 1)), (9, 1, None, None)]),
    "silent sites, last day allowed": (
        lambda s, m, **_: A.silent_sites(s, m, D(2024, 2, 20), 30), [(2, None, None), (3, None, None)]),
    "silent sites, a day later": (
        lambda s, m, **_: A.silent_sites(s, m, D(2024, 2, 21), 30),
        [(1, D(2024, 1, 21), 31), (2, None, None), (3, None, None)]),
    "days without visits": (
        lambda s, v, **_: A.site_days_without_visits(s, v, D(2024, 1, 10), D(2024, 1, 11)),
        [(1, D(2024, 1, 11)), (2, D(2024, 1, 10)), (2, D(2024, 1, 11)), (3, D(2024, 1, 10)), (3, D(2024, 1, 11))]),
    "current visits": (lambda v, **_: A.ingest_visits_dedup(v), VISITS[2:]),
    "patients at real sites": (lambda r, **_: filter_positive_key(r, "site_code"), REGISTER[:6]),
    "estimated patients per site": (
        lambda v, **_: E.approx_distinct_patients_per_site(v), [(1, 2), (2, 1), (9, 1)]),
    "estimated patients per county": (
        lambda s, v, **_: E.approx_patients_per_county(v, s), [("North", 3), ("South", 2)]),
    "estimated visits per patient": (
        lambda v, **_: E.approx_visits_per_patient_quantiles(v), [(1, 2, 1, 2), (2, 1, 1, 1), (9, 1, 1, 1)]),
    "estimated national identifiers": (lambda r, **_: E.approx_distinct_nupi(r), [(4,)]),  # a space counts
}


@pytest.mark.parametrize("name", CASES)
def test_report(tables, name):
    report, expected = CASES[name]
    assert Counter(map(tuple, report(**tables).collect())) == Counter(expected)
