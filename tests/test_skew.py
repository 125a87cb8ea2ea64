"""Results stay whole and exact when one key holds a third of all rows.

Every row here is made up for the tests.
"""

import datetime as dt

from dimloom.operators.versions import current_versions
from dimloom.plans.dimensions import dim_patient
from dimloom.plans.linkage import patient_record_links
from dimloom.plans.quality import patient_baseline_pairs
from dimloom.sources.schemas import PATIENT_REGISTER, PATIENT_VISITS, WHO_BASELINES

T = dt.datetime


def test_current_versions_with_a_huge_group_of_copies(spark):
    hot = [(1, 5, 7, T(2024, 1, 1), "S", None, T(2024, 2, 1))] * 600
    late = [(1, 5, 8, T(2024, 1, 2), "U", dt.date(2024, 3, 1), T(2024, 2, 2))]
    rest = [(i, i % 9, i % 5, T(2024, 1, 1 + i % 28), "S", None, T(2024, 2, 1)) for i in range(2, 1200)]
    df = spark.createDataFrame(hot + late + rest, PATIENT_VISITS).repartition(8)
    cur = {r.visit_id: r for r in current_versions(df).collect()}
    assert len(cur) == 1199
    assert (cur[1].site_code, cur[1].visit_type, cur[1].next_appointment_date) == (8, "U", dt.date(2024, 3, 1))


def test_patient_join_with_a_key_reused_everywhere(spark):
    # Key 1 is used at 40 sites and carries 30 distinct baselines: every
    # patient with it gets every baseline, as the key-only match intends.
    reg = [(f"p{s}", 1, s, "F", None, None, None, None, None) for s in range(1, 41)]
    reg += [(f"q{i}", 100 + i, 1, "M", None, None, None, None, None) for i in range(40)]
    reg += [(f"n{i}", None, 2, "M", None, None, None, None, None) for i in range(40)]
    base = [(1, s, s % 4 + 1, dt.date(2020, 1, 1) + dt.timedelta(days=s), 1, None) for s in range(1, 31)]
    base += [(100 + i, 1, 2, None, 2, None) for i in range(40)]
    reg_df = spark.createDataFrame(reg, PATIENT_REGISTER).repartition(8)
    base_df = spark.createDataFrame(base, WHO_BASELINES).repartition(8)
    assert dim_patient(reg_df, base_df).count() == 40 * 30 + 40 + 40
    pairs = {r.patient_pk: (r.register_rows, r.joined_rows)
             for r in patient_baseline_pairs(reg_df, base_df).collect()}
    assert pairs[1] == (40, 1200) and pairs[None] == (40, 40)


def test_linkage_with_one_identifier_on_a_third_of_records(spark):
    rows = [(f"X-{i}", i, 1 + i % 7, "F", None, None, "SHARED" if i % 3 == 0 else f"N{i}", None, None)
            for i in range(300)]
    links = patient_record_links(spark.createDataFrame(rows, PATIENT_REGISTER)).collect()
    shared = [r for r in links if r.patient_pk % 3 == 0]
    assert {r.group_size for r in shared} == {100}
    assert len({(r.group_site_code, r.group_patient_pk) for r in shared}) == 1
    first = min((1 + i % 7, i) for i in range(0, 300, 3))
    assert (shared[0].group_site_code, shared[0].group_patient_pk) == first
    assert all(r.group_size == 1 for r in links if r.patient_pk % 3 != 0)
