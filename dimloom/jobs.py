"""Runnable jobs: one function per query, taking ``(spark, source_dir)``.

``source_dir`` holds the five source tables as ``<table>.parquet``. Jobs that
write a warehouse table take a ``target`` (a ``ParquetTarget``); without
one they write into a new folder under the session's shared work folder
(``spark.checkpoint.dir``) and return the table read back, so the returned
rows are what the warehouse holds.

Visit reports de-duplicate re-sent and corrected visits themselves. Given
``current_from``, a warehouse where ``ingest_visits_dedup`` wrote the
current-visits table, they read that table instead, so a batch of reports
shares one de-duplication.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.plans import activity as A
from dimloom.plans import dimensions as D
from dimloom.plans import episodes as V
from dimloom.plans import estimates as E
from dimloom.plans import incremental as I
from dimloom.plans import interruptions as K
from dimloom.plans import linkage as L
from dimloom.plans import matching as M
from dimloom.plans import outcomes as O
from dimloom.plans import patients as P
from dimloom.plans import people as N
from dimloom.plans import quality as Q
from dimloom.plans import refresh as R
from dimloom.plans import uploads as U
from dimloom.plans import warehouse as W
from dimloom.operators.aggregates import distinct_rows
from dimloom.operators.filters import filter_positive_key
from dimloom.operators.preview import preview_rows as _preview
from dimloom.sources.tables import ParquetSource, SourceSet
from dimloom.sources.targets import ParquetTarget
from dimloom.sources.workspace import new_work_folder
from dimloom.streaming.jobs import read_current_visits


# The day that outcome reports describe unless told otherwise.
REPORTING_DAY = "2026-06-30"


def _read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return ParquetSource(source_dir).read(spark, table)


def work_target(spark: SparkSession, label: str = "warehouse") -> ParquetTarget:
    """A new, empty warehouse under the session's shared work folder."""
    return ParquetTarget(new_work_folder(spark, label))


def _visits(spark: SparkSession, source_dir: str,
            current_from: ParquetTarget | None) -> tuple[DataFrame, bool]:
    """The visits a report starts from, and whether they are already current.

    With ``current_from``, a warehouse holding the current-visits table
    (written by ``ingest_visits_dedup`` or kept by ``stream_current_visits``),
    reports read that table and skip their own de-duplication (a shuffle of
    the whole visit table each).
    """
    if current_from is not None:
        # A streamed table's batches are reconciled (one shuffle). One written whole is read as is.
        if not current_from.has_batches(spark, "current_visits"):
            return current_from.read(spark, "current_visits"), True
        return read_current_visits(spark, current_from), True
    return _read(spark, source_dir, "patient_visits"), False


def _as_date(d: dt.date | str | None) -> dt.date | None:
    return dt.date.fromisoformat(d) if isinstance(d, str) else d


# -- dimension loads ---------------------------------------------------------

def _load(df: DataFrame, name: str, target: ParquetTarget | None) -> DataFrame:
    spark = df.sparkSession
    target = target or work_target(spark)
    target.overwrite(df, name)
    return target.read(spark, name)


def load_dim_facility(spark: SparkSession, source_dir: str, load_date=None,
                      target: ParquetTarget | None = None) -> DataFrame:
    """Build the facility dimension, replace its target and return it read back."""
    sources = SourceSet.parquet(source_dir)
    df = D.dim_facility(sources.read(spark, "emr_sites"), sources.read(spark, "patient_visits"),
                        sources.read(spark, "upload_manifests"), _as_date(load_date))
    return _load(df, "dim_facility", target)


def facility_activity(spark: SparkSession, sources: SourceSet, load_date=None) -> DataFrame:
    """The facility dimension's rows from any sources. Databases given as a
    ``CatalogSource`` work out the latest visit and upload of each site themselves."""
    return D.dim_facility(*[sources.read(spark, t) for t in ("emr_sites", "patient_visits", "upload_manifests")], _as_date(load_date))


def load_dim_patient(spark: SparkSession, source_dir: str,
                     target: ParquetTarget | None = None) -> DataFrame:
    """Patient dimension with baselines matched on patient key alone."""
    df = D.dim_patient(_read(spark, source_dir, "patient_register"),
                       _read(spark, source_dir, "who_baselines"))
    return _load(df, "dim_patient", target)


def load_dim_patient_site_key(spark: SparkSession, source_dir: str,
                              target: ParquetTarget | None = None) -> DataFrame:
    """Patient dimension with baselines matched on patient key and site code."""
    df = D.dim_patient(_read(spark, source_dir, "patient_register"),
                       _read(spark, source_dir, "who_baselines"), on=("patient_pk", "site_code"))
    return _load(df, "dim_patient", target)


def load_dim_partner(spark: SparkSession, source_dir: str, load_date=None,
                     target: ParquetTarget | None = None) -> DataFrame:
    """Partner dimension, placeholders kept."""
    df = D.dim_partner(_read(spark, source_dir, "emr_sites"), _as_date(load_date))
    return _load(df, "dim_partner", target)


def load_dim_agency(spark: SparkSession, source_dir: str,
                    target: ParquetTarget | None = None) -> DataFrame:
    """Agency dimension, placeholders dropped."""
    df = D.dim_agency(_read(spark, source_dir, "emr_sites"))
    return _load(df, "dim_agency", target)


def refresh_dimensions(spark: SparkSession, source_dir: str, load_date=None,
                       target: ParquetTarget | None = None) -> DataFrame:
    """Rebuild and replace all six dimensions; row counts read back."""
    return R.refresh_dimensions(spark, SourceSet.parquet(source_dir),
                                target or work_target(spark), _as_date(load_date))


def load_warehouse(spark: SparkSession, as_of=REPORTING_DAY) -> DataFrame:
    """Load all dimensions and the outcome history between the places that the
    session's settings name; see ``dimloom.plans.warehouse``."""
    return W.load_warehouse(spark, _as_date(as_of))


def preview_rows(spark: SparkSession, source_dir: str, n: int = 20, load_date=None) -> DataFrame:
    """The first ``n`` facility-dimension rows in full column order."""
    sources = SourceSet.parquet(source_dir)
    df = D.dim_facility(sources.read(spark, "emr_sites"), sources.read(spark, "patient_visits"),
                        sources.read(spark, "upload_manifests"), _as_date(load_date))
    return _preview(df, n=n)


def upsert_dim_facility(spark: SparkSession, source_dir: str, cutoff: dt.datetime | None = None,
                        load_date=None, target: ParquetTarget | None = None) -> DataFrame:
    """Merge activity that arrived after ``cutoff`` into a facility dimension
    built at ``cutoff``; returns the target after the merge.

    When the target holds no facility dimension yet, one is first built
    from the rows that had arrived by ``cutoff``. ``cutoff`` defaults to 90
    days before the latest visit import.
    """
    sites = _read(spark, source_dir, "emr_sites")
    visits = _read(spark, source_dir, "patient_visits")
    manifests = _read(spark, source_dir, "upload_manifests")
    if cutoff is None:
        latest = visits.agg(F.max("date_imported")).first()[0]
        cutoff = latest - dt.timedelta(days=90)
    target = target or work_target(spark)
    if not target.exists(spark, "dim_facility"):
        target.overwrite(I.facility_as_of(sites, visits, manifests, cutoff, _as_date(load_date)),
                         "dim_facility")
    new_visits, new_manifests = I.arrived_after(visits, manifests, cutoff)
    merged = I.merge_facility_activity(target.read(spark, "dim_facility"), new_visits,
                                       new_manifests, _as_date(load_date))
    target.overwrite(merged, "dim_facility")
    return target.read(spark, "dim_facility")


def ingest_visits_dedup(spark: SparkSession, source_dir: str,
                        target: ParquetTarget | None = None) -> DataFrame:
    """Write the current-visits table and return it read back."""
    return _load(A.ingest_visits_dedup(_read(spark, source_dir, "patient_visits")),
                 "current_visits", target)


# -- data quality ------------------------------------------------------------

def sites_without_visits(spark, source_dir):
    """Listed site codes with no visit row at all, so their facility visit key is NULL."""
    return Q.sites_without_visits(_read(spark, source_dir, "emr_sites"),
                                  _read(spark, source_dir, "patient_visits"))


def orphan_visit_sites(spark, source_dir):
    """Visit site codes missing from the site list, with activity the dimension cannot show."""
    return Q.orphan_visit_sites(_read(spark, source_dir, "emr_sites"),
                                _read(spark, source_dir, "patient_visits"))


def duplicate_site_codes(spark, source_dir):
    """Site codes listed more than once, each giving several facility dimension rows."""
    return Q.duplicate_site_codes(_read(spark, source_dir, "emr_sites"))


def visit_date_quality(spark, source_dir, as_of=None):
    """Per site, missing, placeholder, future and inconsistent visit dates."""
    return Q.visit_date_quality(_read(spark, source_dir, "patient_visits"), _as_date(as_of))


def register_quality_per_site(spark, source_dir):
    """Per register site code, repeated rows, missing keys and missing or placeholder births."""
    return Q.register_quality_per_site(_read(spark, source_dir, "patient_register"))


def partner_name_variants(spark, source_dir):
    """How many raw spellings the partner dimension folds into each partner name."""
    return Q.partner_name_variants(_read(spark, source_dir, "emr_sites"))


def patient_pk_site_collisions(spark, source_dir):
    """Patient keys used at several sites, which make the key-only baseline match ambiguous."""
    return Q.patient_pk_site_collisions(_read(spark, source_dir, "patient_register"))


def nupi_shared_records(spark, source_dir):
    """National identifiers carried by more than one site-level patient record."""
    return Q.nupi_shared_records(_read(spark, source_dir, "patient_register"))


def baseline_conflicts(spark, source_dir):
    """Patients whose baseline rows disagree, giving them several patient dimension rows."""
    return Q.baseline_conflicts(_read(spark, source_dir, "who_baselines"))


def unknown_baseline_keys(spark, source_dir):
    """Baseline rows whose patient key matches no registered patient; the dimension drops them."""
    return Q.unknown_baseline_keys(_read(spark, source_dir, "who_baselines"),
                                   _read(spark, source_dir, "patient_register"))


def baseline_fanout(spark, source_dir):
    """Patients with more than one patient dimension row, and how many each has."""
    return Q.baseline_fanout(_read(spark, source_dir, "patient_register"),
                             _read(spark, source_dir, "who_baselines"))


def patient_baseline_pairs(spark, source_dir):
    """Rows the patient-to-baseline join yields per patient key, before de-duplication."""
    return Q.patient_baseline_pairs(_read(spark, source_dir, "patient_register"),
                                    _read(spark, source_dir, "who_baselines"))


def distinct_patient_rows(spark, source_dir):
    """Register rows with exact repeats removed; rows differing anywhere are all kept."""
    return distinct_rows(_read(spark, source_dir, "patient_register"))


def positive_site_patients(spark, source_dir):
    """Register rows at positive site codes, the patient dimension's population."""
    return filter_positive_key(_read(spark, source_dir, "patient_register"), "site_code")


# -- patients ----------------------------------------------------------------

def patients_per_site_gender(spark, source_dir):
    """Registered patients per site and recorded gender text."""
    return P.patients_per_site_gender(_read(spark, source_dir, "patient_register"))


def who_stage_distribution(spark, source_dir):
    """Patients per site by WHO clinical stage at baseline."""
    return P.who_stage_distribution(_read(spark, source_dir, "who_baselines"))


def who_stage_transitions(spark, source_dir):
    """Patients per pair of WHO stage at enrolment and at baseline."""
    return P.who_stage_transitions(_read(spark, source_dir, "who_baselines"))


def nupi_coverage_per_site(spark, source_dir):
    """Share of each site's registered patients carrying a national identifier."""
    return P.nupi_coverage_per_site(_read(spark, source_dir, "patient_register"))


def latest_visit_per_patient(spark, source_dir, current_from: ParquetTarget | None = None):
    """Per patient and site: visits, latest visit and the return date booked at it."""
    visits, dedup = _visits(spark, source_dir, current_from)
    return P.latest_visit_per_patient(visits, deduplicated=dedup)


def patients_seen_per_site(spark, source_dir, as_of=None, days: int = 90,
                           current_from: ParquetTarget | None = None):
    """Patients and visits per site in the ``days`` up to the reporting date."""
    visits, dedup = _visits(spark, source_dir, current_from)
    return P.patients_seen_per_site(visits, _as_date(as_of), days, deduplicated=dedup)


def visits_without_register(spark, source_dir, current_from: ParquetTarget | None = None):
    """Per site, current visits whose patient is not registered at that site."""
    visits, dedup = _visits(spark, source_dir, current_from)
    return P.visits_without_register(visits, _read(spark, source_dir, "patient_register"),
                                     deduplicated=dedup)


def treatment_returns(spark, source_dir, as_of=REPORTING_DAY, days: int = 30,
                      current_from: ParquetTarget | None = None):
    """Returns to care more than ``days`` days after the patient was due."""
    visits, dedup = _visits(spark, source_dir, current_from)
    return P.treatment_returns(visits, _as_date(as_of), days, deduplicated=dedup)


def interruption_risk(spark, source_dir, cut_off="2025-12-31", days: int = 30):
    """Who is likely to stay away after the next appointment, learned from earlier ones."""
    return K.interruption_risk(_read(spark, source_dir, "patient_visits"), _as_date(cut_off), days)


def likely_same_person(spark, source_dir, least: float = 0.5):
    """Pairs of records that likely belong to one person though no shared identifier links them."""
    return M.likely_same_person(_read(spark, source_dir, "patient_register"), patient_record_links(spark, source_dir), least)


def patient_record_links(spark, source_dir):
    """Site-level patient records grouped into people through shared identifiers."""
    return L.patient_record_links(_read(spark, source_dir, "patient_register"))


def _history(spark, source_dir, as_of, current_from=None):
    visits, dedup = _visits(spark, source_dir, current_from)
    return O.art_outcome_history(_read(spark, source_dir, "patient_register"), visits, _read(spark, source_dir, "patient_exits"),
                                 _as_date(as_of), deduplicated=dedup)


def art_outcome_history(spark, source_dir, as_of=REPORTING_DAY, current_from: ParquetTarget | None = None,
                        target: ParquetTarget | None = None):
    """Build each record's outcome per fiscal quarter, replace the fact table and return it read back."""
    return _load(_history(spark, source_dir, as_of, current_from), "fact_art_history", target)


def art_outcome_summary(spark, source_dir, as_of=REPORTING_DAY, current_from: ParquetTarget | None = None):
    """Records per site, fiscal quarter end and outcome code."""
    return O.art_outcome_summary(_history(spark, source_dir, as_of, current_from))


def art_retention_by_cohort(spark, source_dir, as_of=REPORTING_DAY, current_from: ParquetTarget | None = None):
    """Records, active records and retention per site, start cohort and quarter end."""
    return O.art_retention_by_cohort(_history(spark, source_dir, as_of, current_from))


def art_history_restatement(spark, source_dir, cut_off="2025-12-31"):
    """How outcomes reported at ``cut_off`` have changed through rows that arrived later."""
    return O.art_history_restatement(*(_read(spark, source_dir, t) for t in ("patient_register", "patient_visits", "patient_exits")),
                                     _as_date(cut_off))


def on_treatment_by_age_sex(spark, source_dir, as_of=REPORTING_DAY):
    """Patients on treatment per fiscal quarter end, county, sex and age band."""
    return O.on_treatment_by_age_sex(_history(spark, source_dir, as_of), _read(spark, source_dir, "patient_register"),
                                     _read(spark, source_dir, "emr_sites"))


def retention_survival(spark, source_dir, as_of=REPORTING_DAY, current_from: ParquetTarget | None = None):
    """Share of each start cohort still in care, by quarters since the start."""
    return O.retention_survival(_history(spark, source_dir, as_of, current_from))


def _latest_outcomes(spark, source_dir, as_of):
    return O.at_last_quarter(_history(spark, source_dir, as_of), _as_date(as_of))


def on_treatment_by_funder(spark, source_dir, as_of=REPORTING_DAY):
    """People on treatment by county, partner and funding agency, with all subtotals."""
    return N.on_treatment_by_funder(_latest_outcomes(spark, source_dir, as_of), patient_record_links(spark, source_dir),
                                    _read(spark, source_dir, "emr_sites"))


def deidentified_patients(spark, source_dir, secret: str | None = None, k: int = 10, as_of=REPORTING_DAY):
    """An extract for research in which at least ``k`` patients look alike.

    Keep the ``secret`` to get the same pseudonyms again. Without one, a new one is made
    and forgotten, so that nobody can trace them.
    """
    return N.deidentified_patients(_latest_outcomes(spark, source_dir, as_of), _read(spark, source_dir, "patient_register"),
                                   _read(spark, source_dir, "emr_sites"), secret or secrets.token_hex(32), k)


def who_stage_at_visit(spark, source_dir, current_from: ParquetTarget | None = None):
    """Every visit with the patient's WHO stage as known that day."""
    visits, dedup = _visits(spark, source_dir, current_from)
    return V.who_stage_at_visit(visits, _read(spark, source_dir, "who_baselines"), deduplicated=dedup)


def care_across_sites(spark, source_dir, as_of=REPORTING_DAY, current_from: ParquetTarget | None = None):
    """When each person was in care, and at how many sites at once."""
    visits, dedup = _visits(spark, source_dir, current_from)
    return V.care_across_sites(visits, patient_record_links(spark, source_dir), _as_date(as_of), deduplicated=dedup)


def current_visits_table(spark, source_dir, stored: ParquetTarget | None = None):
    """The stored current-visits table, unchanged. Without ``stored`` it is written first."""
    if stored is None:
        stored = work_target(spark)
        ingest_visits_dedup(spark, source_dir, target=stored)
    return stored.read(spark, "current_visits")


# -- activity ----------------------------------------------------------------

def latest_visit_per_site(spark, source_dir):
    """Latest visit time per site code, the visit half of the facility dimension."""
    return A.latest_visit_per_site(_read(spark, source_dir, "patient_visits"))


def latest_upload_day_per_site(spark, source_dir):
    """Latest upload day per site code, the upload half of the facility dimension."""
    return A.latest_upload_day_per_site(_read(spark, source_dir, "upload_manifests"))


def site_visit_days(spark, source_dir, current_from: ParquetTarget | None = None):
    """Current visits per site and calendar day, each visit counted once."""
    visits, dedup = _visits(spark, source_dir, current_from)
    return A.site_visit_days(visits, deduplicated=dedup)


def visits_per_site_fiscal_quarter(spark, source_dir, current_from: ParquetTarget | None = None):
    """Visits and patients per site and quarter of the October-based fiscal year."""
    visits, dedup = _visits(spark, source_dir, current_from)
    return A.visits_per_site_fiscal_quarter(visits, deduplicated=dedup)


def visits_per_month(spark, source_dir, current_from: ParquetTarget | None = None):
    """Programme-wide visits, sites and patients per calendar month."""
    visits, dedup = _visits(spark, source_dir, current_from)
    return A.visits_per_month(visits, deduplicated=dedup)


def top_sites_by_visits(spark, source_dir, k: int = 10, current_from: ParquetTarget | None = None):
    """The ``k`` sites with the most current visits, ranked."""
    visits, dedup = _visits(spark, source_dir, current_from)
    return A.top_sites_by_visits(visits, k, deduplicated=dedup)


def visit_date_attributes(spark, source_dir, current_from: ParquetTarget | None = None):
    """Current visits with calendar keys and quarters, ready to join the calendar."""
    visits, dedup = _visits(spark, source_dir, current_from)
    return A.visit_date_attributes(visits, deduplicated=dedup)


def county_facility_summary(spark, source_dir):
    """Per county: listed sites, how many uploaded, and their latest upload day."""
    return A.county_facility_summary(_read(spark, source_dir, "emr_sites"),
                                     _read(spark, source_dir, "upload_manifests"))


def partner_site_counts(spark, source_dir):
    """Sites supported by each service delivery partner, names folded as in the dimension."""
    return A.partner_site_counts(_read(spark, source_dir, "emr_sites"))


def agency_partner_pairs(spark, source_dir):
    """Sites per pair of funding agency and partner."""
    return A.agency_partner_pairs(_read(spark, source_dir, "emr_sites"))


def emr_latest_upload(spark, source_dir):
    """Per record system, the sites running it and their latest upload."""
    return A.emr_latest_upload(_read(spark, source_dir, "emr_sites"),
                               _read(spark, source_dir, "upload_manifests"))


def manifests_per_site_month(spark, source_dir):
    """Uploads and reported patients per site and month, for reporting completeness."""
    return A.manifests_per_site_month(_read(spark, source_dir, "upload_manifests"))


def upload_gaps_per_site(spark, source_dir):
    """Per site, the longest stretch between consecutive upload days."""
    return A.upload_gaps_per_site(_read(spark, source_dir, "upload_manifests"))


def silent_sites(spark, source_dir, as_of=None, days: int = 30):
    """Listed sites with no upload in the ``days`` before the reporting date, or none ever."""
    return A.silent_sites(_read(spark, source_dir, "emr_sites"),
                          _read(spark, source_dir, "upload_manifests"), _as_date(as_of), days)


def nearest_uploading_site(spark, source_dir, as_of=REPORTING_DAY, days: int = 30):
    """For each silent site the nearest one that still uploads."""
    return A.nearest_uploading_site(_read(spark, source_dir, "emr_sites"), _read(spark, source_dir, "upload_manifests"),
                                    _as_date(as_of), days)


def site_system_history(spark, source_dir):
    """The periods in which each site ran each version of its record system."""
    return U.site_system_history(_read(spark, source_dir, "upload_manifests"))


def reported_patient_shifts(spark, source_dir, span: int = 3, factor: int = 2):
    """Sudden lasting changes in the number of patients a site reports."""
    return U.reported_patient_shifts(_read(spark, source_dir, "upload_manifests"), span, factor)


def site_days_without_visits(spark, source_dir, window_start="2025-01-01", window_end="2025-12-31"):
    """For each listed site, the days of the window with no visit at all."""
    return A.site_days_without_visits(_read(spark, source_dir, "emr_sites"),
                                      _read(spark, source_dir, "patient_visits"),
                                      _as_date(window_start), _as_date(window_end))


# -- estimates ---------------------------------------------------------------

def approx_distinct_patients_per_site(spark, source_dir):
    """Estimated distinct patients per site from the whole visit table (5% bound)."""
    return E.approx_distinct_patients_per_site(_read(spark, source_dir, "patient_visits"))


def approx_patients_per_county(spark, source_dir):
    """Estimated distinct patients per county through the site list (5% bound)."""
    return E.approx_patients_per_county(_read(spark, source_dir, "patient_visits"),
                                        _read(spark, source_dir, "emr_sites"))


def approx_visits_per_patient_quantiles(spark, source_dir, current_from: ParquetTarget | None = None):
    """Median and 90th percentile of visits per patient per site (1% rank error)."""
    visits, dedup = _visits(spark, source_dir, current_from)
    return E.approx_visits_per_patient_quantiles(visits, deduplicated=dedup)


def approx_distinct_nupi(spark, source_dir):
    """Estimated distinct national identifiers in the whole register (2% bound)."""
    return E.approx_distinct_nupi(_read(spark, source_dir, "patient_register"))


def patients_in_both_quarters(spark, source_dir, as_of=REPORTING_DAY, current_from: ParquetTarget | None = None,
                              target: ParquetTarget | None = None):
    """Estimated patients seen in both of any two quarters (5% bound). One sketch a quarter
    is stored in ``patient_sketches``; every pair is answered from those."""
    visits, dedup = _visits(spark, source_dir, current_from)
    return E.patients_in_both_quarters(_load(E.patient_sketches(visits, _as_date(as_of), deduplicated=dedup), "patient_sketches", target))


# -- connectors --------------------------------------------------------------

def site_latest_upload(spark: SparkSession, sources: SourceSet) -> DataFrame:
    """Site list from the operational source joined with manifests from the
    central source: each site row with its latest upload day."""
    return A.site_latest_upload(sources.read(spark, "emr_sites"),
                                sources.read(spark, "upload_manifests"))


def partitioned_visit_read(spark: SparkSession, source, slices: int = 8) -> DataFrame:
    """The whole visit table read in ``slices`` parallel ranges of visit_id,
    with the declared column names and types."""
    if slices < 1:
        raise ValueError("slices must be at least 1")
    return source.read(spark, "patient_visits", partition_column="visit_id", num_partitions=slices)


def check_target_columns(spark: SparkSession, source_dir: str, dimension: str,
                         target_columns, load_date=None) -> DataFrame:
    """Columns of ``dimension`` that a target with ``target_columns`` lacks."""
    sources = SourceSet.parquet(source_dir)
    tables = {t: sources.read(spark, t) for t in
              ("emr_sites", "patient_visits", "upload_manifests", "patient_register", "who_baselines")}
    plans = R.build_dimensions(spark, tables, _as_date(load_date) or dt.date.today())
    return R.check_target_columns(spark, plans, dimension, target_columns)
