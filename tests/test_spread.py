"""Tasks stay small as tables grow. Every row here is made up for the tests."""

import contextlib
import datetime as dt
import io

import pytest

from dimloom.operators import spread as sizes
from dimloom.sources.schemas import PATIENT_VISITS

T, ROWS, AS_OF = dt.datetime, 1200, dt.date(2024, 12, 31)


@pytest.fixture
def visits(spark, monkeypatch):
    """Enough visits for 24 tasks."""
    monkeypatch.setattr(sizes, "ROWS_PER_TASK", 50)
    rows = [(i, i % 90, i % 7 + 1, T(2024, 1 + i % 12, 1 + i % 28), "S", dt.date(2024, 1 + i % 12, 28), T(2024, 12, 29)) for i in range(ROWS)]
    return spark.createDataFrame(rows, PATIENT_VISITS)


def _spread_by(df, *keys, tasks=24):
    """Whether the plan brings rows of equal keys together in that many tasks."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return any(line.count("#") and f", {tasks}), REPARTITION_BY_NUM" in line and all(f"{k}#" in line for k in keys)
               for line in out.getvalue().splitlines())


def test_days_in_care_are_swept_in_small_tasks(visits):
    from dimloom.plans.episodes import care_across_sites
    links = visits.selectExpr("site_code", "patient_pk", "site_code as group_site_code", "patient_pk as group_patient_pk").distinct()
    assert _spread_by(care_across_sites(visits, links, AS_OF), "group_site_code", "group_patient_pk")


def test_a_batch_meets_stored_visits_in_small_tasks(spark, visits, tmp_path):
    from dimloom.sources.targets import ParquetTarget
    from dimloom.streaming import jobs
    target = ParquetTarget(str(tmp_path))
    jobs.apply_current_visits_batch(target, "cur", visits.where("visit_id < 600"), 0)
    old, new = jobs._batch_versions(spark, target, "cur", visits.where("visit_id >= 500"), 1)
    # 600 stored rows and 700 new ones
    assert _spread_by(new, "visit_id", tasks=26)
    assert sorted(r.visit_id for r in old.collect()) == [*range(500, 600)] and new.count() == 700


def test_outcomes_are_worked_out_in_small_tasks(spark, visits):
    from dimloom.plans.outcomes import art_outcome_history, art_retention_by_cohort
    from dimloom.sources.schemas import PATIENT_EXITS, PATIENT_REGISTER
    none = [spark.createDataFrame([], s) for s in (PATIENT_REGISTER, PATIENT_EXITS)]
    assert _spread_by(art_retention_by_cohort(art_outcome_history(none[0], visits, none[1], AS_OF)), "site_code", "patient_pk")


def test_waiting_patients_are_found_in_small_tasks(visits, monkeypatch):
    from dimloom.plans import interruptions
    stored, store = {}, interruptions.scratch_table
    monkeypatch.setattr(interruptions, "scratch_table", lambda df, label: stored.update({label: df}) or store(df, label))
    interruptions.interruption_risk(visits, AS_OF)
    assert _spread_by(stored["waiting-patients"], "site_code", "patient_pk")
