"""Reports on care over time, uploads and people, worked out by hand on made-up rows."""

import datetime as dt
import math
import random
from collections import Counter

import pytest

from compare import assert_same_rows, duckdb_rows
from dimloom import jobs
from dimloom.operators.nearest import nearest
from dimloom.plans import activity as A
from dimloom.plans import episodes as V
from dimloom.plans import estimates as E
from dimloom.plans import outcomes as O
from dimloom.plans import people as N
from dimloom.plans import uploads as U
from dimloom.sources.schemas import EMR_SITES, PATIENT_REGISTER, PATIENT_VISITS, UPLOAD_MANIFESTS, WHO_BASELINES

D, T = dt.date, dt.datetime
HISTORY = "site_code bigint, patient_pk bigint, period_end date, art_outcome string, first_visit_day date"
LINKS = "site_code bigint, patient_pk bigint, group_site_code bigint, group_patient_pk bigint"


def visits(spark, rows):
    return spark.createDataFrame([(i, pk, site, at, "S", back, T(2024, 9, 1)) for i, (site, pk, at, back) in enumerate(rows)], PATIENT_VISITS)


def manifests(spark, rows):
    return spark.createDataFrame([(i, site, at, emr, version, mode, n) for i, site, at, emr, version, mode, n in rows], UPLOAD_MANIFESTS)


def test_transfers_and_patients_in_care_are_not_lost(spark):
    ends = [D(2023, 3, 31), D(2023, 6, 30), D(2023, 9, 30)]
    history = [(1, pk, end, code, D(2023, 1, 5)) for pk, codes in enumerate([
        ["NP", "V", "V"], ["NP", "T", "T"], ["NP", "uL", "V"], ["NP", "V", "D"]]) for end, code in zip(ends, codes)]
    history += [(1, 9, ends[1], "NP", D(2023, 4, 1)), (1, 9, ends[2], "T", D(2023, 4, 1)), (1, 10, ends[2], "NV", None)]
    rows = O.retention_survival(spark.createDataFrame(history, HISTORY)).orderBy("cohort", "quarters_since_start").collect()
    assert [tuple(r) for r in rows] == [
        (ends[0], 0, 4, 0, 0, 1.0), (ends[0], 1, 4, 1, 1, 0.75), (ends[0], 2, 2, 1, 0, 0.375),
        (ends[1], 0, 1, 0, 0, 1.0), (ends[1], 1, 1, 0, 1, 1.0)]


def test_stage_known_at_each_visit(spark):
    seen = visits(spark, [(1, 1, T(2024, 1, 1), None), (1, 1, T(2024, 2, 1, 9), None), (1, 1, T(2024, 5, 1), None), (1, 1, None, None),
                          (2, 1, T(2024, 5, 1), None), (None, 1, T(2024, 5, 1), None), (1, None, T(2024, 5, 1), None)])
    found = spark.createDataFrame([(1, 1, 2, D(2024, 2, 1), 3, D(2024, 2, 1)), (1, 1, 1, D(2024, 4, 1), 4, D(1900, 1, 1)),
                                   (1, 1, None, D(2024, 4, 20), 4, None), (1, None, 4, D(2024, 1, 1), 4, D(2024, 1, 1)),
                                   (None, 1, 4, D(2024, 1, 1), 4, D(2024, 1, 1))], WHO_BASELINES)
    got = {r.visit_id: (r.who_stage, r.stage_day) for r in V.who_stage_at_visit(seen, found).collect()}
    assert got == {0: (None, None), 1: (3, D(2024, 2, 1)), 2: (1, D(2024, 4, 1)), **{i: (None, None) for i in (3, 4, 5, 6)}}


def test_sites_at_once(spark):
    """Two records at site 1 and one at site 2 belong to one person."""
    links = spark.createDataFrame([(1, 1, 1, 1), (1, 2, 1, 1), (2, 5, 1, 1)], LINKS)
    seen = visits(spark, [(1, 1, T(2024, 1, 1), D(2024, 1, 10)), (1, 2, T(2024, 1, 5), D(2024, 1, 12)), (2, 5, T(2024, 1, 11), D(2024, 1, 1)),
                          (1, 1, T(2024, 1, 13), None), (2, 5, T(2024, 3, 1), D(2024, 3, 2)), (2, 5, T(1900, 1, 1), None), (2, 5, T(2025, 1, 1), None)])
    rows = V.care_across_sites(seen, links, D(2024, 6, 30)).orderBy("start_day").collect()
    assert [tuple(r)[2:] for r in rows] == [
        (D(2024, 1, 1), D(2024, 1, 10), 1), (D(2024, 1, 11), D(2024, 1, 11), 2), (D(2024, 1, 12), D(2024, 1, 13), 1), (D(2024, 3, 1), D(2024, 3, 2), 1)]


def test_system_periods(spark):
    rows = [(1, 7, T(2024, 1, 1), "acme ", "1", "Full", 1), (1, 7, T(2024, 1, 1), "acme ", "1", "Full", 1), (2, 7, T(2024, 1, 2), "ACME", "1", "Full", 1),
            (3, 7, T(2024, 1, 3), "ACME", "2", "Full", 1), (4, 7, T(2024, 5, 3), "ACME", "1", "Full", 1), (5, 7, T(2024, 1, 4), None, "2", "Full", 1)]
    found = U.site_system_history(manifests(spark, rows)).orderBy("valid_from").collect()
    assert [tuple(r)[1:] for r in found] == [(1, "ACME", "1", T(2024, 1, 1), T(2024, 1, 2), T(2024, 1, 3), 2),
                                             (3, "ACME", "2", T(2024, 1, 3), T(2024, 1, 3), T(2024, 5, 3), 1),
                                             (4, "ACME", "1", T(2024, 5, 3), T(2024, 5, 3), None, 1)]


def test_single_odd_upload_is_no_shift(spark):
    counts = [100, 90, 110, 5, 105, 100, 100, 40, 45, 30, 44]
    rows = [(i, 7, T(2024, 1, 1 + i), "A", "1", " FULL ", n) for i, n in enumerate(counts)]
    rows += [(50, 7, T(2024, 1, 8, 5), "A", "1", "Incremental", 1), (51, 7, T(2024, 1, 8, 5), "A", "1", "Full", None), rows[4]]
    assert [tuple(r) for r in U.reported_patient_shifts(manifests(spark, rows)).collect()] == [(7, 7, D(2024, 1, 8), 100, 40)]


def test_nearest_matches_all_pairs(spark):
    """Places made up all over the globe: at the poles, the date line and on top of each other."""
    rnd = random.Random(3)

    def place(i):
        if i % 4 == 0:
            return rnd.uniform(-180, 180), rnd.choice([1, -1]) * rnd.uniform(89, 90)
        if i % 4 == 1:
            return rnd.choice([1, -1]) * rnd.uniform(179.9, 180), rnd.uniform(-5, 5)
        return (rnd.gauss(37, .5), rnd.gauss(1, .5)) if i % 4 == 2 else (rnd.uniform(-180, 180), rnd.uniform(-90, 90))
    here, there = [place(i) for i in range(80)], [(*place(i), i) for i in range(60)]
    there += [(*there[2][:2], 1000), (*here[5], 2000), (*here[5], 1999)]

    def km(a, b):
        (x, y), (u, v) = ([math.radians(c) for c in p[:2]] for p in (a, b))
        return 12742 * math.asin(min(1, math.sqrt(math.sin((y - v) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((x - u) / 2) ** 2)))
    found = {(r.lon, r.lat): (r.id, r.km) for r in nearest(spark.createDataFrame(here, "lon double, lat double"),
                                                         spark.createDataFrame(there, "lon double, lat double, id bigint")).collect()}
    assert len(found) == 80 and found[here[5]] == (1999, 0)
    for p in here:
        best = min(km(p, q) for q in there)
        assert found[p][1] == pytest.approx(best, abs=1e-6) and km(p, next(q for q in there if q[2] == found[p][0])) == pytest.approx(best, abs=1e-6)


def test_nearest_uploading_site(spark, odd):
    found = jobs.nearest_uploading_site(spark, odd)
    assert_same_rows(found.selectExpr("mfl_code", "nearest_mfl_code", "round(distance_km, 3) AS distance_km"), odd, A.NEAREST_UPLOADING_SITE_SQL)


def test_silent_site_without_a_position(spark):
    sites = spark.createDataFrame([(code, *[None] * 5, lon, lat, None, None) for code, lon, lat in [
        (1, 0.0, 5.0), (2, 30.0, 1.0), (3, 200.0, 1.0), (4, 31.0, 1.0), (4, 30.5, 1.0), (5, 29.0, 1.0)]], EMR_SITES)
    uploads = manifests(spark, [(1, 4, T(2024, 6, 1), "A", "1", "Full", 1), (2, 5, T(2024, 6, 1), "A", "1", "Full", 1)])
    got = {r.mfl_code: (r.nearest_mfl_code, r.distance_km) for r in A.nearest_uploading_site(sites, uploads, D(2024, 6, 15)).collect()}
    assert got == {1: (None, None), 3: (None, None), 2: (4, pytest.approx(55.589, abs=0.001))}


def test_patients_of_two_quarters(spark):
    rows = [(1, pk, T(2024, 1 + 3 * q, 5), None) for q, (a, b) in enumerate([(0, 3000), (1000, 4000), (5000, 5100)]) for pk in range(a, b)]
    rows += [(1, 1, T(2024, 1, 9), None), (None, 1, T(2023, 1, 9), None), (1, 1, T(1900, 1, 1), None), (1, 1, T(2025, 1, 1), None)]
    found = E.patients_in_both_quarters(E.patient_sketches(visits(spark, rows), D(2024, 12, 31)))
    got = {(r.first_period_end, r.second_period_end): r.patients_estimate for r in found.collect()}
    ends = [D(2024, 3, 31), D(2024, 6, 30), D(2024, 9, 30)]
    assert got == {(ends[0], ends[1]): pytest.approx(2000, abs=0.05 * 4000), (ends[0], ends[2]): 0, (ends[1], ends[2]): 0}


def test_people_count_once_in_each_subtotal(spark):
    """One person with a record at each of two sites; site 1 is listed under two agencies."""
    end = D(2024, 3, 31)
    latest = spark.createDataFrame([(1, 1, end, "V", None), (2, 1, end, "NP", None), (1, 2, end, "V", None), (3, 1, end, "V", None), (1, 3, end, "D", None)], HISTORY)
    links = spark.createDataFrame([(1, 1, 1, 1), (2, 1, 1, 1), (1, 2, 1, 2), (3, 1, 3, 1), (1, 3, 1, 3)], LINKS)
    sites = spark.createDataFrame([(code, None, None, "North", None, None, None, None, sdp, agency) for code, sdp, agency in [
        (1, "p", "Fund"), (1, "P ", "null"), (2, "q", "fund ")]], EMR_SITES)
    got = {tuple(r)[:6]: r.people for r in N.on_treatment_by_funder(latest, links, sites).collect()}
    assert got[None, None, None, True, True, True] == 3 and got["North", None, None, False, True, True] == 2
    assert got["North", "P", "FUND", False, False, False] == got["North", "P", None, False, False, False] == 2
    assert got[None, "Q", None, True, False, True] == 1 and got[None, None, None, False, False, False] == 1


@pytest.mark.parametrize("k", [1, 3, 10, 10_000])
def test_nobody_stands_out(spark, odd, k):
    rows = [tuple(r) for r in jobs.deidentified_patients(spark, odd, "made-up secret", k).collect()]
    again = jobs.deidentified_patients(spark, odd, "made-up secret", 1).collect()
    born = {r.pseudonym: (r.county, r.sex, r.birth_year) for r in again}
    # The same steps on the rows themselves.
    level = dict.fromkeys(born, 0)
    for n, parts in enumerate([(0, 1, 2), (0, 1), (1,), ()]):
        alike = Counter(tuple(born[p][i] for i in parts) for p in born if level[p] == n)
        level |= {p: n + 1 for p in born if level[p] == n and alike[tuple(born[p][i] for i in parts)] < k}
    want = {p: (c if level[p] < 2 else None, s if level[p] < 3 else None, y if level[p] < 1 else None) for p, (c, s, y) in born.items() if level[p] < 4}
    assert {r[0]: r[1:4] for r in rows} == want and len(rows) == len(want)
    assert len(born) == duckdb_rows(odd, "SELECT count(*) FROM (SELECT DISTINCT site_code, patient_pk FROM patient_register WHERE site_code > 0 AND patient_pk IS NOT NULL)")[1][0][0]
