"""Reports read from the written current-visits table equal reports over the raw visits."""

import datetime as dt

import pytest

from dimloom.operators.versions import current_versions
from dimloom.plans import activity as A
from dimloom.plans import estimates as E
from dimloom.plans import outcomes as O
from dimloom.plans import patients as P
from dimloom.sources.schemas import PATIENT_EXITS
from dimloom.sources.tables import read_table

REPORTS = [
    ("site_visit_days", lambda v, r, **k: A.site_visit_days(v, **k)),
    ("visits_per_site_fiscal_quarter", lambda v, r, **k: A.visits_per_site_fiscal_quarter(v, **k)),
    ("visits_per_month", lambda v, r, **k: A.visits_per_month(v, **k)),
    ("top_sites_by_visits", lambda v, r, **k: A.top_sites_by_visits(v, 5, **k)),
    ("visit_date_attributes", lambda v, r, **k: A.visit_date_attributes(v, **k)),
    ("latest_visit_per_patient", lambda v, r, **k: P.latest_visit_per_patient(v, **k)),
    ("patients_seen_per_site", lambda v, r, **k: P.patients_seen_per_site(v, **k)),
    ("visits_without_register", lambda v, r, **k: P.visits_without_register(v, r, **k)),
    ("approx_visits_per_patient_quantiles", lambda v, r, **k: E.approx_visits_per_patient_quantiles(v, **k)),
    ("art_outcome_history",
     lambda v, r, **k: O.art_outcome_history(r, v, v.sparkSession.createDataFrame([], PATIENT_EXITS), dt.date(2025, 6, 30), **k)),
]


@pytest.fixture(scope="module")
def tables(spark, odd, tmp_path_factory):
    visits = read_table(spark, odd, "patient_visits")
    path = str(tmp_path_factory.mktemp("current") / "current_visits")
    A.ingest_visits_dedup(visits).write.parquet(path)
    return visits, spark.read.parquet(path), read_table(spark, odd, "patient_register")


@pytest.mark.parametrize("name,report", REPORTS, ids=[r[0] for r in REPORTS])
def test_report_over_current_table_equals_raw(tables, name, report):
    raw, current, register = tables
    a = report(raw, register)
    b = report(current, register, deduplicated=True)
    assert a.columns == b.columns
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_deduplicated_read_has_no_shuffle(tables):
    _, current, _ = tables
    plan = A.site_visit_days(current, deduplicated=True)._jdf.queryExecution().executedPlan().toString()
    # One exchange remains: the report's own grouping by site and day.
    assert plan.count("Exchange hashpartitioning(visit_id") == 0


def test_command_line_reports_from_the_current_table(spark, odd, tmp_path):
    from dimloom import jobs
    from dimloom.__main__ import main

    wh, out = str(tmp_path / "wh"), str(tmp_path / "out")
    assert main(["run", "ingest_visits_dedup", "--source", odd, "--output", wh]) == 0
    assert main(["run", "visits_per_month", "--source", odd, "--current-from", wh, "--output", out]) == 0
    got, want = spark.read.parquet(out), jobs.visits_per_month(spark, odd)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    with pytest.raises(SystemExit):
        main(["run", "duplicate_site_codes", "--source", odd, "--current-from", wh, "--output", out + "2"])


def test_reports_over_a_streamed_current_table_include_late_batches(spark, odd, tmp_path):
    from dimloom import jobs
    from dimloom.sources.targets import ParquetTarget
    from dimloom.streaming import jobs as S

    visits = read_table(spark, odd, "patient_visits")
    target = ParquetTarget(str(tmp_path / "wh"))
    halves = visits.randomSplit([0.5, 0.5], seed=3)
    # The first half was loaded, the second streamed.
    target.overwrite(current_versions(halves[0]), "current_visits")
    S.apply_current_visits_batch(target, "current_visits", halves[1], 0)
    # One more batch, made-up corrections that move 50 visits by 400 days:
    # reports must see it too.
    late = (visits.orderBy("visit_id", "date_imported").limit(50)
            .withColumn("visit_date", visits.visit_date + dt.timedelta(days=400))
            .withColumn("date_imported", visits.date_imported + dt.timedelta(days=3650)))
    S.apply_current_visits_batch(target, "current_visits", late, 1)
    got = jobs.visits_per_month(spark, odd, current_from=target)
    expected = A.visits_per_month(visits.unionByName(late))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
