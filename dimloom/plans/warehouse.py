"""The whole warehouse loaded in one run that the session's settings describe.

========================  =====================================================
``spark.ods.url``         operational store: sites, register, baselines, visits, exits
``spark.central.url``     upload service: manifests
``spark.edw.url``         the warehouse
``spark.edw.table.X``     table that takes target X, for each of the seven ``TARGETS``
``spark.edw.load_date``   optional; today if unset
``<source>.slices``       optional; parallel connections per table read, 8 if unset
========================  =====================================================

A URL that begins with ``jdbc:`` is a database, with ``.driver``, ``.user`` and
``.password`` beside it. Any other is a folder of Parquet tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.plans.outcomes import art_outcome_history
from dimloom.plans.refresh import DIMENSIONS, build_dimensions, replace_tables, row_counts
from dimloom.sources.jdbc import CENTRAL_PREFIX, ODS_PREFIX, WAREHOUSE_PREFIX, JdbcConnection, JdbcTarget
from dimloom.sources.schemas import SOURCE_SCHEMAS
from dimloom.sources.tables import JdbcSource, ParquetSource, SourceSet
from dimloom.sources.targets import ParquetTarget

TARGETS = (*DIMENSIONS, "fact_art_history")


def _setting(spark: SparkSession, name: str) -> str:
    value = spark.conf.get(name, None)
    if not value:
        raise ValueError(f"{name} is not set")
    return value


def _source(spark: SparkSession, prefix: str):
    url = _setting(spark, f"{prefix}.url")
    if url.startswith("jdbc:"):
        return JdbcSource(JdbcConnection.from_conf(spark, prefix), slices=int(spark.conf.get(f"{prefix}.slices", "8")))
    return ParquetSource(url)


def configured_sources(spark: SparkSession) -> SourceSet:
    """The sources that the session's settings name."""
    return SourceSet(ods=_source(spark, ODS_PREFIX), central=_source(spark, CENTRAL_PREFIX))


def configured_target(spark: SparkSession) -> ParquetTarget | JdbcTarget:
    """The warehouse that the session's settings name."""
    url = _setting(spark, f"{WAREHOUSE_PREFIX}.url")
    return JdbcTarget(JdbcConnection.from_conf(spark, WAREHOUSE_PREFIX)) if url.startswith("jdbc:") else ParquetTarget(url)


def load_warehouse(spark: SparkSession, as_of: dt.date) -> DataFrame:
    """Replace the six dimensions and the outcome history up to ``as_of``.

    Settings, sources and the targets' columns are checked before the first
    write. Returns ``(target, table_name, row_count)``, counted in each table.
    """
    names = {t: _setting(spark, f"{WAREHOUSE_PREFIX}.table.{t}") for t in TARGETS}
    if len({n.lower() for n in names.values()}) < len(names):
        raise ValueError(f"two targets share a table: {names}")
    sources, target = configured_sources(spark), configured_target(spark)
    load_date = dt.date.fromisoformat(spark.conf.get(f"{WAREHOUSE_PREFIX}.load_date", dt.date.today().isoformat()))
    tables = {t: sources.read(spark, t) for t in SOURCE_SCHEMAS}
    plans = build_dimensions(spark, tables, load_date) | {"fact_art_history": art_outcome_history(
        tables["patient_register"], tables["patient_visits"], tables["patient_exits"], as_of)}
    replace_tables(spark, target, {names[t]: plans[t] for t in TARGETS})
    target_of = F.create_map(*[F.lit(x) for t, n in names.items() for x in (n, t)])
    return row_counts(spark, target, list(names.values())).select(
        target_of[F.col("dimension")].alias("target"), F.col("dimension").alias("table_name"), "row_count")
