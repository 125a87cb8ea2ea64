"""Incremental refresh of the facility dimension.

The facility dimension's two keys are maxima, so new activity can be merged
into an existing build without rereading history: per site, take the
greatest of the stored key and the key of the rows that arrived since the
cut-off. Only the rows imported (or received) after the cut-off are read;
Catalyst pushes that predicate into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.functions.dates import date_key, load_date_column
from dimloom.operators.joins import null_safe_lookup
from dimloom.plans.dimensions import SITE_COLUMNS, dim_facility


def arrived_by(visits: DataFrame, manifests: DataFrame, cutoff: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Visits imported and manifests received at or before ``cutoff``.

    Manifests without a receipt time have no arrival to compare and count
    as already present.
    """
    t = F.lit(cutoff).cast("timestamp_ntz")
    return (visits.where(F.col("date_imported") <= t),
            manifests.where(F.col("date_received").isNull() | (F.col("date_received") <= t)))


def arrived_after(visits: DataFrame, manifests: DataFrame, cutoff: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Visits imported and manifests received after ``cutoff``."""
    t = F.lit(cutoff).cast("timestamp_ntz")
    return (visits.where(F.col("date_imported") > t), manifests.where(F.col("date_received") > t))


def facility_as_of(sites: DataFrame, visits: DataFrame, manifests: DataFrame,
                   cutoff: dt.datetime, load_date: dt.date | None = None) -> DataFrame:
    """The facility dimension as a build at ``cutoff`` would have produced it."""
    v, m = arrived_by(visits, manifests, cutoff)
    return dim_facility(sites, v, m, load_date)


def merge_facility_activity(existing: DataFrame, new_visits: DataFrame, new_manifests: DataFrame,
                            load_date: dt.date | None = None) -> DataFrame:
    """Bring an existing facility dimension up to date with new rows.

    New visits and manifests are reduced to one key per site code (combined
    map-side), then looked up null-safely like a full build. A key only
    moves forward: ``greatest`` keeps the stored key unless a new row carries
    a later day, and skips NULL on either side.
    """
    visit_keys = (new_visits.groupBy("site_code")
                  .agg(F.max(date_key("visit_date")).alias("new_visit_key")))
    upload_keys = (new_manifests.groupBy("site_code")
                   .agg(F.max(date_key("date_received")).alias("new_upload_key")))
    merged = null_safe_lookup(existing, "mfl_code", (visit_keys, "site_code"), (upload_keys, "site_code"))
    return merged.select(
        *SITE_COLUMNS,
        F.greatest("last_visit_date_key", "new_visit_key").alias("last_visit_date_key"),
        F.greatest("last_upload_date_key", "new_upload_key").alias("last_upload_date_key"),
        load_date_column(load_date).alias("load_date"))
