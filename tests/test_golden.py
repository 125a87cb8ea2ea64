"""Hand-worked golden cases and properties of the builders.

The sites, patients and visits in these cases are made up for the tests.
"""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dimloom.functions import fiscal_quarter, fold_name
from dimloom.plans.dimensions import dim_date, dim_facility, dim_patient
from dimloom.sources.schemas import EMR_SITES, PATIENT_REGISTER, PATIENT_VISITS, UPLOAD_MANIFESTS, WHO_BASELINES

D, T = dt.date, dt.datetime


def test_calendar_golden_rows(spark):
    cal = dim_date(spark, load_date=D(2024, 1, 1))
    want = {19000101: (1, 2), 20000229: (1, 2), 20220630: (2, 3), 20220930: (3, 4),
            20221001: (4, 1), 21001231: (4, 1)}
    got = {r.date_key: (r.calendar_quarter, r.fiscal_quarter)
           for r in cal.where(F.col("date_key").isin(*want, 19000229, 21000229)).collect()}
    assert got == want


def test_facility_golden_case(spark):
    sites = spark.createDataFrame(
        [(c, n, None, None, None, None, None, None, None, None)
         for c, n in [(1, "A"), (1, "A2"), (2, "B"), (3, "C"), (None, "X")]], EMR_SITES)
    visits = spark.createDataFrame(
        [(i, 1, c, d, None, None, T(2024, 6, 1)) for i, (c, d) in enumerate(
            [(1, T(2023, 12, 31)), (1, T(2024, 2, 29)), (2, None), (None, T(2020, 5, 5)), (9, T(2024, 1, 1))])],
        PATIENT_VISITS)
    manifests = spark.createDataFrame(
        [(i, c, d, None, None, None, None) for i, (c, d) in enumerate(
            [(1, T(2024, 3, 1, 0, 0, 1)), (1, T(2024, 3, 1, 23, 59, 59)), (2, T(2024, 1, 15, 8))])],
        UPLOAD_MANIFESTS)
    rows = {(r.mfl_code, r.facility_name): (r.last_visit_date_key, r.last_upload_date_key)
            for r in dim_facility(sites, visits, manifests, D(2024, 6, 1)).collect()}
    assert rows == {(1, "A"): (20240229, 20240301), (1, "A2"): (20240229, 20240301),
                    (2, "B"): (None, 20240115), (3, "C"): (None, None), (None, "X"): (20200505, None)}


def test_patient_golden_case(spark):
    reg = spark.createDataFrame(
        [(p, k, s, None, None, None, None, None, None) for p, k, s in
         [("a", 1, 10), ("a", 1, 10), ("b", 1, 20), ("c", 2, 10), ("d", 3, 0), ("e", 4, -1),
          ("f", 5, None), ("g", None, 10)]], PATIENT_REGISTER)
    base = spark.createDataFrame([(k, s, e, None, None, None) for k, s, e in
                                  [(1, 10, 1), (1, 10, 1), (1, 20, 3), (None, 10, 4)]], WHO_BASELINES)
    key_only = sorted((r.patient_id, r.e_who) for r in dim_patient(reg, base).collect())
    assert key_only == [("a", 1), ("a", 3), ("b", 1), ("b", 3), ("c", None), ("g", None)]
    by_site = sorted((r.patient_id, r.e_who)
                     for r in dim_patient(reg, base, on=("patient_pk", "site_code")).collect())
    assert by_site == [("a", 1), ("b", 3), ("c", None), ("g", None)]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="aB \t-", max_size=6) | st.none(), min_size=1, max_size=12))
def test_fold_name_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s STRING")
    got = [r.f for r in df.select(fold_name("s").alias("f")).collect()]
    assert got == [None if v is None else v.rstrip(" ").upper() for v in values]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.dates(min_value=D(1900, 1, 1), max_value=D(2100, 12, 31)), min_size=1, max_size=20),
       st.integers(min_value=1, max_value=12))
def test_fiscal_quarter_matches_python(spark, days, start):
    df = spark.createDataFrame([(d,) for d in days], "d DATE")
    got = [r.q for r in df.select(fiscal_quarter("d", start).alias("q")).collect()]
    assert got == [(d.month - start) % 12 // 3 + 1 for d in days]


@settings(max_examples=15, deadline=None)
@given(st.dictionaries(
    st.tuples(st.integers(min_value=1, max_value=6), st.integers(min_value=0, max_value=4)),
    st.tuples(st.none() | st.integers(min_value=1, max_value=3),
              st.none() | st.sampled_from(["Scheduled", "unscheduled ", ""]),
              st.none() | st.dates(min_value=D(2020, 1, 1), max_value=D(2020, 12, 31))),
    min_size=1, max_size=15),
    st.lists(st.integers(min_value=0, max_value=14), max_size=10))
def test_current_versions_match_python(spark, versions, repeats):
    from dimloom.operators.versions import current_versions
    # Made-up versions keyed by (visit_id, import day); repeats re-send copies.
    keys = sorted(versions)
    rows = [(vid, 1, site, T(2020, 1, 1), vtype, appt, T(2021, 1, 1 + day))
            for (vid, day), (site, vtype, appt) in versions.items()]
    rows += [rows[i % len(rows)] for i in repeats]
    df = spark.createDataFrame(rows, PATIENT_VISITS).repartition(3)
    got = {r.visit_id: tuple(r) for r in current_versions(df).collect()}
    want = {}
    for vid, day in keys:
        site, vtype, appt = versions[(vid, day)]
        want[vid] = (vid, 1, site, T(2020, 1, 1), vtype, appt, T(2021, 1, 1 + day))
    assert got == want


@settings(max_examples=10, deadline=None)
@given(st.lists(st.dates(min_value=D(1900, 1, 1), max_value=D(2100, 12, 31)) | st.none(),
                min_size=1, max_size=20))
def test_date_key_matches_python(spark, days):
    from dimloom.functions import date_key
    df = spark.createDataFrame([(d,) for d in days], "d DATE")
    got = [r.k for r in df.select(date_key("d").alias("k")).collect()]
    assert got == [None if d is None else int(d.strftime("%Y%m%d")) for d in days]
