"""Every query against DuckDB SQL over the sample and the odd tables."""

import pytest

from compare import assert_same_rows
from dimloom import jobs
from dimloom.plans import (activity, dimensions, episodes, estimates, linkage, outcomes, patients, people, quality, refresh,
                           uploads)

CASES = [
    (jobs.sites_without_visits, quality.SITES_WITHOUT_VISITS_SQL),
    (jobs.orphan_visit_sites, quality.ORPHAN_VISIT_SITES_SQL),
    (jobs.duplicate_site_codes, quality.DUPLICATE_SITE_CODES_SQL),
    (jobs.visit_date_quality, quality.VISIT_DATE_QUALITY_SQL),
    (jobs.register_quality_per_site, quality.REGISTER_QUALITY_PER_SITE_SQL),
    (jobs.partner_name_variants, quality.PARTNER_NAME_VARIANTS_SQL),
    (jobs.patient_pk_site_collisions, quality.PATIENT_PK_SITE_COLLISIONS_SQL),
    (jobs.nupi_shared_records, quality.NUPI_SHARED_RECORDS_SQL),
    (jobs.baseline_conflicts, quality.BASELINE_CONFLICTS_SQL),
    (jobs.unknown_baseline_keys, quality.UNKNOWN_BASELINE_KEYS_SQL),
    (jobs.baseline_fanout, quality.BASELINE_FANOUT_SQL),
    (jobs.patient_baseline_pairs, quality.PATIENT_BASELINE_PAIRS_SQL),
    (jobs.load_dim_facility, dimensions.DIM_FACILITY_SQL),
    (jobs.load_dim_patient, dimensions.DIM_PATIENT_SQL),
    (jobs.load_dim_patient_site_key, dimensions.DIM_PATIENT_SITE_KEY_SQL),
    (jobs.load_dim_partner, dimensions.DIM_PARTNER_SQL),
    (jobs.load_dim_agency, dimensions.DIM_AGENCY_SQL),
    (jobs.preview_rows, dimensions.PREVIEW_ROWS_SQL),
    (jobs.upsert_dim_facility, dimensions.DIM_FACILITY_SQL),
    (jobs.distinct_patient_rows, dimensions.DISTINCT_PATIENT_ROWS_SQL),
    (jobs.positive_site_patients, dimensions.POSITIVE_SITE_PATIENTS_SQL),
    (jobs.patients_per_site_gender, patients.PATIENTS_PER_SITE_GENDER_SQL),
    (jobs.who_stage_distribution, patients.WHO_STAGE_DISTRIBUTION_SQL),
    (jobs.who_stage_transitions, patients.WHO_STAGE_TRANSITIONS_SQL),
    (jobs.latest_visit_per_patient, patients.LATEST_VISIT_PER_PATIENT_SQL),
    (jobs.patients_seen_per_site, patients.PATIENTS_SEEN_PER_SITE_SQL),
    (jobs.treatment_returns, patients.TREATMENT_RETURNS_SQL),
    (jobs.visits_without_register, patients.VISITS_WITHOUT_REGISTER_SQL),
    (jobs.nupi_coverage_per_site, patients.NUPI_COVERAGE_PER_SITE_SQL),
    (jobs.patient_record_links, linkage.PATIENT_RECORD_LINKS_SQL),
    (jobs.refresh_dimensions, refresh.REFRESH_ROW_COUNTS_SQL),
    (jobs.latest_visit_per_site, activity.LATEST_VISIT_PER_SITE_SQL),
    (jobs.latest_upload_day_per_site, activity.LATEST_UPLOAD_DAY_PER_SITE_SQL),
    (jobs.ingest_visits_dedup, activity.INGEST_VISITS_DEDUP_SQL),
    (jobs.site_visit_days, activity.SITE_VISIT_DAYS_SQL),
    (jobs.visits_per_site_fiscal_quarter, activity.VISITS_PER_SITE_FISCAL_QUARTER_SQL),
    (jobs.visits_per_month, activity.VISITS_PER_MONTH_SQL),
    (jobs.top_sites_by_visits, activity.TOP_SITES_BY_VISITS_SQL),
    (jobs.visit_date_attributes, activity.VISIT_DATE_ATTRIBUTES_SQL),
    (jobs.county_facility_summary, activity.COUNTY_FACILITY_SUMMARY_SQL),
    (jobs.partner_site_counts, activity.PARTNER_SITE_COUNTS_SQL),
    (jobs.agency_partner_pairs, activity.AGENCY_PARTNER_PAIRS_SQL),
    (jobs.emr_latest_upload, activity.EMR_LATEST_UPLOAD_SQL),
    (jobs.manifests_per_site_month, activity.MANIFESTS_PER_SITE_MONTH_SQL),
    (jobs.upload_gaps_per_site, activity.UPLOAD_GAPS_PER_SITE_SQL),
    (jobs.silent_sites, activity.SILENT_SITES_SQL),
    (jobs.site_days_without_visits, activity.SITE_DAYS_WITHOUT_VISITS_SQL),
    (jobs.site_system_history, uploads.SITE_SYSTEM_HISTORY_SQL),
    (jobs.reported_patient_shifts, uploads.REPORTED_PATIENT_SHIFTS_SQL),
    (jobs.who_stage_at_visit, episodes.WHO_STAGE_AT_VISIT_SQL),
    (jobs.care_across_sites, episodes.CARE_ACROSS_SITES_SQL),
    (jobs.art_outcome_history, outcomes.ART_OUTCOME_HISTORY_SQL),
    (jobs.retention_survival, outcomes.RETENTION_SURVIVAL_SQL),
    (jobs.on_treatment_by_funder, people.ON_TREATMENT_BY_FUNDER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_small", "odd"])
def test_matches_duckdb_sql(spark, request, folder, job, sql):
    source_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, source_dir), source_dir, sql)


def test_top_sites_order(spark, odd):
    rows = jobs.top_sites_by_visits(spark, odd, k=5).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert all(a["visits"] >= b["visits"] for a, b in zip(rows, rows[1:]))


def test_estimates_within_bounds(spark, odd):
    from compare import duckdb_rows
    for job, sql, key, bound in [
        (jobs.approx_distinct_patients_per_site, estimates.APPROX_DISTINCT_PATIENTS_PER_SITE_SQL, "site_code", 0.05),
        (jobs.approx_patients_per_county, estimates.APPROX_PATIENTS_PER_COUNTY_SQL, "county", 0.05),
        (jobs.approx_distinct_nupi, estimates.APPROX_DISTINCT_NUPI_SQL, None, 0.02),
    ]:
        got = {(r[key] if key else None): r["patients_estimate" if key else "nupi_estimate"]
               for r in job(spark, odd).collect()}
        _, exact_rows = duckdb_rows(odd, sql)
        exact = {(r[0] if key else None): r[-1] for r in exact_rows}
        assert set(got) == set(exact)
        for k, v in exact.items():
            assert abs(got[k] - v) <= bound * max(v, 1e-9) or (v == 0 and got[k] == 0), (k, got[k], v)


def test_quantiles_within_rank_error(spark, odd):
    import collections
    from compare import duckdb_rows
    _, rows = duckdb_rows(odd, "WITH " + patients.CURRENT_VISITS_CTE + """
        SELECT site_code, patient_pk, count(*) FROM cur
        WHERE site_code IS NOT NULL AND patient_pk IS NOT NULL GROUP BY ALL""")
    per_site = collections.defaultdict(list)
    for site, _, n in rows:
        per_site[site].append(n)
    got = jobs.approx_visits_per_patient_quantiles(spark, odd).collect()
    assert {r["site_code"] for r in got} == set(per_site)
    for r in got:
        values = sorted(per_site[r["site_code"]])
        n = len(values)
        assert r["patients"] == n
        slack = max(1, int(0.01 * n))
        for q, v in ((0.5, r["median_visits"]), (0.9, r["p90_visits"])):
            target = q * n
            ranks = [i for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(i - target) for i in range(ranks[0], ranks[-1] + 2)) <= slack + 1


@pytest.mark.parametrize("folder", ["sf_small", "odd"])
def test_site_latest_upload_sql_over_named_tables(spark, request, folder):
    from dimloom.sources.tables import SourceSet
    source_dir = request.getfixturevalue(folder)
    df = jobs.site_latest_upload(spark, SourceSet.parquet(source_dir))
    assert_same_rows(df, source_dir, activity.SITE_LATEST_UPLOAD_SQL)
    # The SQL's views are dropped again once the plan is built.
    assert not [t for t in spark.catalog.listTables() if t.isTemporary]


def test_estimates_of_sites_without_patient_keys_are_zero(spark):
    import datetime as dt

    from dimloom.sources.schemas import PATIENT_VISITS
    T = dt.datetime
    # Made-up visits: site 1 has only rows without a patient key.
    rows = [(1, None, 1, T(2024, 1, 1), "S", None, T(2024, 1, 2)),
            (2, None, 1, T(2024, 1, 1), "S", None, T(2024, 1, 2)),
            (3, 7, 2, T(2024, 1, 1), "S", None, T(2024, 1, 2)),
            (4, 7, None, T(2024, 1, 1), "S", None, T(2024, 1, 2))]
    visits = spark.createDataFrame(rows, PATIENT_VISITS)
    got = {r.site_code: r.patients_estimate for r in estimates.approx_distinct_patients_per_site(visits).collect()}
    assert got == {1: 0.0, 2: 1.0}
