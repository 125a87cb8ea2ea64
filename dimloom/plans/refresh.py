"""Full refresh of the six dimensions into a warehouse target."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.plans import dimensions as D
from dimloom.sources.targets import ColumnMismatch, missing_target_columns

# Target tables in the order they are replaced.
DIMENSIONS = ("dim_date", "dim_facility", "dim_patient", "dim_partner", "dim_agency",
              "dim_art_outcome")


def build_dimensions(spark: SparkSession, tables: Mapping[str, DataFrame],
                     load_date: dt.date) -> dict[str, DataFrame]:
    """Plans of all six dimensions over the source ``tables``, one load date."""
    return {
        "dim_date": D.dim_date(spark, load_date=load_date),
        "dim_facility": D.dim_facility(tables["emr_sites"], tables["patient_visits"],
                                       tables["upload_manifests"], load_date),
        "dim_patient": D.dim_patient(tables["patient_register"], tables["who_baselines"]),
        "dim_partner": D.dim_partner(tables["emr_sites"], load_date),
        "dim_agency": D.dim_agency(tables["emr_sites"]),
        "dim_art_outcome": D.dim_art_outcome(spark, load_date),
    }


def target_column_mismatches(plans: Mapping[str, DataFrame],
                             target_columns: Mapping[str, Sequence[str] | None]) -> list[tuple[str, str]]:
    """``(dimension, column)`` for each output column its target lacks.

    Names compare ignoring case; target columns the output lacks (an identity
    column, say) are allowed. Absent targets (None) are created on write and
    report nothing.
    """
    out = []
    for name, df in plans.items():
        cols = target_columns.get(name)
        if cols is not None:
            out.extend((name, c) for c in missing_target_columns(df.columns, cols))
    return out


def check_target_columns(spark: SparkSession, plans: Mapping[str, DataFrame], dimension: str,
                         target_columns: Sequence[str]) -> DataFrame:
    """``(dimension, column_name)`` for each output column the target lacks.

    An empty result means the write may go ahead. Only the plan's schema is
    analysed; no data is read.
    """
    if dimension not in plans:
        raise ValueError(f"unknown dimension {dimension!r}; expected one of {sorted(plans)}")
    rows = [(dimension, c) for c in missing_target_columns(plans[dimension].columns, target_columns)]
    return spark.createDataFrame(rows, "dimension STRING, column_name STRING")


def refresh_dimensions(spark: SparkSession, sources, target,
                       load_date: dt.date | str | None = None) -> DataFrame:
    """Rebuild all six dimensions and replace their target tables, in order.

    Every plan is built and analysed, and every target's columns checked,
    before the first write; all six are then written unpublished and only
    published once every write has finished. A dimension that cannot be
    built, checked or computed fails the run with an error and leaves all
    targets unchanged. Each dimension is
    computed once, by its write; nothing is previewed or printed. Returns one
    row per dimension with the row count read back from the target.

    ``target`` is a ``ParquetTarget`` (snapshots replace tables atomically)
    or a ``JdbcTarget`` (each table's rows are replaced in one database
    transaction from a staged copy). Either way a rerun after a stop at any
    point ends exactly as one uninterrupted refresh.
    """
    if load_date is None:
        load_date = dt.date.today()
    elif isinstance(load_date, str):
        load_date = dt.date.fromisoformat(load_date)
    tables = {t: sources.read(spark, t) for t in
              ("emr_sites", "patient_visits", "upload_manifests", "patient_register", "who_baselines")}
    replace_tables(spark, target, build_dimensions(spark, tables, load_date))
    return row_counts(spark, target, DIMENSIONS)


def replace_tables(spark: SparkSession, target, plans: Mapping[str, DataFrame]) -> None:
    """Replace each target table that ``plans`` names with its plan's rows.

    All columns are checked before the first write. Every table is then computed
    and written in full before any is published, so a failure on the way leaves
    all targets as they were.
    """
    for df in plans.values():
        df.schema  # analysis errors surface here, before any write
    mismatches = target_column_mismatches(plans, {n: target.columns(spark, n) for n in plans})
    if mismatches:
        raise ColumnMismatch(mismatches[0][0], [c for n, c in mismatches if n == mismatches[0][0]])
    staged = stage_concurrently(target, plans, list(plans))
    for name in plans:
        target.publish(spark, staged[name])


def stage_concurrently(target, plans: Mapping[str, DataFrame], names: Sequence[str]) -> dict:
    """Write every plan unpublished, submitting the Spark jobs side by side.

    The writes are independent, and most dimensions are small: run one after
    another, each would leave most of the cluster's task slots idle while it
    finishes. Submitted from separate threads, the scheduler interleaves their
    tasks. Every write is waited for; if any failed, the first error is raised
    and nothing has been published.
    """
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        futures = {n: pool.submit(target.overwrite, plans[n], n, publish=False) for n in names}
    errors = [f.exception() for f in futures.values() if f.exception() is not None]
    if errors:
        raise errors[0]
    return {n: f.result() for n, f in futures.items()}


def row_counts(spark: SparkSession, target, names: Sequence[str]) -> DataFrame:
    """``(dimension, row_count)``, counted in each target table."""
    parts = [target.row_count(spark, n).select(F.lit(n).alias("dimension"), "row_count") for n in names]
    return reduce(DataFrame.unionByName, parts)


# Row count of each target after a refresh: one calendar row per day from
# 1900-01-01 to 2100-12-31, the eight outcome codes, and the rows of the four
# dimensions built from the source tables.
REFRESH_ROW_COUNTS_SQL = (
    "SELECT 'dim_date' AS dimension, count(*) AS row_count"
    " FROM generate_series(DATE '1900-01-01', DATE '2100-12-31', INTERVAL 1 DAY)"
    " UNION ALL SELECT 'dim_facility', count(*) FROM (" + D.DIM_FACILITY_SQL + ")"
    " UNION ALL SELECT 'dim_patient', count(*) FROM (" + D.DIM_PATIENT_SQL + ")"
    " UNION ALL SELECT 'dim_partner', count(*) FROM (" + D.DIM_PARTNER_SQL + ")"
    " UNION ALL SELECT 'dim_agency', count(*) FROM (" + D.DIM_AGENCY_SQL + ")"
    " UNION ALL SELECT 'dim_art_outcome', CAST(8 AS BIGINT)"
)
