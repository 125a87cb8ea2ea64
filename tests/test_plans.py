"""Physical plans: no Python UDFs or pair-forming joins, pruned scans,
and aggregation below the facility joins."""

from dimloom import jobs


def _plan(df):
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_no_python_or_nested_loop_operators(spark, sf_small):
    for job in (jobs.sites_without_visits, jobs.orphan_visit_sites, jobs.baseline_fanout,
                jobs.visits_per_month, jobs.site_days_without_visits, jobs.approx_patients_per_county,
                jobs.art_outcome_history, jobs.county_facility_summary, jobs.silent_sites):
        plan = _plan(job(spark, sf_small))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, (job.__name__, bad)


def test_facility_scans_only_needed_columns(spark, sf_small):
    from dimloom.plans.dimensions import dim_facility
    from dimloom.sources.tables import read_table
    df = dim_facility(read_table(spark, sf_small, "emr_sites"), read_table(spark, sf_small, "patient_visits"),
                      read_table(spark, sf_small, "upload_manifests"))
    plan = _plan(df)
    assert "ReadSchema: struct<site_code:bigint,visit_date:timestamp_ntz>" in plan
    assert "ReadSchema: struct<site_code:bigint,date_received:timestamp_ntz>" in plan
    assert plan.count("partial_max") >= 2


def test_window_filter_reaches_scan(spark, sf_small):
    plan = _plan(jobs.site_days_without_visits(spark, sf_small))
    assert "GreaterThanOrEqual(visit_date,2025-01-01T00:00)" in plan


def test_incremental_reads_only_new_rows(spark, sf_small):
    import datetime as dt
    from dimloom.plans.incremental import arrived_after
    from dimloom.sources.tables import read_table
    visits, manifests = arrived_after(read_table(spark, sf_small, "patient_visits"),
                                      read_table(spark, sf_small, "upload_manifests"),
                                      dt.datetime(2024, 1, 1))
    assert "GreaterThan(date_imported,2024-01-01T00:00)" in _plan(visits)
    assert "GreaterThan(date_received,2024-01-01T00:00)" in _plan(manifests)


def _scans_of(plan, table):
    return sum(1 for line in plan.splitlines() if line.lstrip().startswith("Location:")
               and f"/{table}.parquet" in line)


def test_each_large_table_read_once(spark, sf_small):
    from dimloom.plans.dimensions import dim_patient
    from dimloom.plans.linkage import link_keys
    from dimloom.sources.tables import read_table
    register = read_table(spark, sf_small, "patient_register")
    baselines = read_table(spark, sf_small, "who_baselines")
    assert _scans_of(_plan(dim_patient(register, baselines)), "patient_register") == 1
    assert _scans_of(_plan(dim_patient(register, baselines, on=("patient_pk", "site_code"))),
                     "patient_register") == 1
    assert _scans_of(_plan(link_keys(register)), "patient_register") == 1
    assert _scans_of(_plan(jobs.art_outcome_summary(spark, sf_small)), "patient_visits") == 1


def test_visits_are_not_sorted_before_the_shuffle(spark, sf_small):
    from dimloom.plans.activity import ingest_visits_dedup
    from dimloom.sources.tables import read_table
    current = _plan(ingest_visits_dedup(read_table(spark, sf_small, "patient_visits")))
    assert "Window" in current and "SortAggregate" not in current
    for job in (jobs.visits_per_month, jobs.latest_visit_per_patient):
        plan = _plan(job(spark, sf_small))
        assert "Expand" not in plan and "SortAggregate" not in plan


def test_reports_over_the_current_table_do_not_shuffle_visit_ids(spark, sf_small, tmp_path):
    from dimloom.sources.targets import ParquetTarget
    wh = ParquetTarget(str(tmp_path / "wh"))
    jobs.ingest_visits_dedup(spark, sf_small, target=wh)
    for job in (jobs.visits_per_month, jobs.latest_visit_per_patient, jobs.site_visit_days):
        assert "hashpartitioning(visit_id" in _plan(job(spark, sf_small))
        assert "hashpartitioning(visit_id" not in _plan(job(spark, sf_small, current_from=wh))


def test_propagation_rounds_use_hash_aggregates(spark):
    from dimloom.operators.components import _propagate
    links = spark.createDataFrame([(1, "a"), (2, "a"), (2, "b"), (3, "b")], "rid BIGINT, k STRING")
    labels = spark.createDataFrame([(1, 1), (2, 1), (3, 2)], "rid BIGINT, label BIGINT")
    plan = _plan(_propagate(links, "k", labels))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_outcome_history_aggregates_visits_with_hash_tables(spark, sf_small):
    plan = _plan(jobs.art_outcome_summary(spark, sf_small))
    assert "HashAggregate" in plan and "SortAggregate" not in plan
