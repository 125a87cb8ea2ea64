"""Snapshot targets, JDBC round trips on embedded Derby, and the refresh."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from dimloom import jobs
from dimloom.plans.warehouse import TARGETS
from dimloom.sources.tables import read_table
from dimloom.sources.targets import ColumnMismatch, ParquetTarget


@pytest.fixture()
def target(tmp_path):
    return ParquetTarget(str(tmp_path / "wh"))


def test_overwrite_keeps_definition_and_replaces_rows(spark, target):
    old = spark.createDataFrame([(1, "a", 99)], "k BIGINT, v STRING, extra INT")
    target.overwrite(old, "t")
    new = spark.createDataFrame([(2, "b"), (3, "c")], "k BIGINT, v STRING")
    target.overwrite(new, "t")
    back = target.read(spark, "t")
    assert back.columns == ["k", "v", "extra"]
    assert sorted((r.k, r.v, r.extra) for r in back.collect()) == [(2, "b", None), (3, "c", None)]


def test_mismatch_leaves_old_rows(spark, target):
    target.overwrite(spark.createDataFrame([(1,)], "partner_name STRING"), "p")
    bad = spark.createDataFrame([("x",)], "`upper(sdp)` STRING")
    with pytest.raises(ColumnMismatch):
        target.overwrite(bad, "p")
    assert [r[0] for r in target.read(spark, "p").collect()] == ["1"]


def test_uncommitted_snapshot_is_invisible(spark, target):
    target.overwrite(spark.createDataFrame([(1,)], "k INT"), "t")
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    hconf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        spark.createDataFrame([(2,)], "k INT").write.parquet(f"{target.table_path('t')}/v{50:012d}-stopped")
    finally:
        hconf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert [r.k for r in target.read(spark, "t").collect()] == [1]


def test_refresh_is_repeatable_and_survives_a_stopped_run(spark, sf_small, target):
    day = dt.date(2024, 1, 31)
    first = {r.dimension: r.row_count for r in jobs.refresh_dimensions(spark, sf_small, day, target).collect()}
    assert first["dim_date"] == 73414 and first["dim_art_outcome"] == 8
    snap = {n: sorted(map(tuple, target.read(spark, n).collect()), key=repr) for n in first}
    # A run stopped after emptying one table and half-writing another.
    target.overwrite(target.read(spark, "dim_partner").limit(0), "dim_partner")
    again = {r.dimension: r.row_count for r in jobs.refresh_dimensions(spark, sf_small, day, target).collect()}
    assert again == first
    for n in first:
        assert sorted(map(tuple, target.read(spark, n).collect()), key=repr) == snap[n]


def test_refresh_fails_before_writing_on_mismatch(spark, sf_small, target):
    target.overwrite(spark.createDataFrame([("x", dt.date(2020, 1, 1))], "`upper(sdp)` STRING, load_date DATE"),
                     "dim_partner")
    with pytest.raises(ColumnMismatch):
        jobs.refresh_dimensions(spark, sf_small, dt.date(2024, 1, 31), target)
    assert not target.exists(spark, "dim_date")


def test_failure_while_computing_changes_no_target(spark, sf_small, target):
    from dimloom.plans.refresh import DIMENSIONS, refresh_dimensions
    from dimloom.sources.tables import SourceSet

    day = dt.date(2024, 1, 31)
    jobs.refresh_dimensions(spark, sf_small, day, target)
    before = {n: target.latest_snapshot(spark, n) for n in DIMENSIONS}

    class BrokenRegister:
        """Reads the sample, but the register fails once rows are computed."""

        def __init__(self):
            self.inner = SourceSet.parquet(sf_small)

        def read(self, spark, table):
            df = self.inner.read(spark, table)
            if table == "patient_register":
                df = df.withColumn("gender", F.when(F.col("site_code").isNotNull(),
                                                    F.raise_error(F.lit("register unreadable")))
                                   .otherwise(F.col("gender")).cast("string"))
            return df

    with pytest.raises(Exception):
        refresh_dimensions(spark, BrokenRegister(), target, day)
    assert {n: target.latest_snapshot(spark, n) for n in DIMENSIONS} == before


def test_staged_snapshot_invisible_until_published(spark, target):
    target.overwrite(spark.createDataFrame([(1,)], "k INT"), "t")
    path = target.overwrite(spark.createDataFrame([(2,)], "k INT"), "t", publish=False)
    assert [r.k for r in target.read(spark, "t").collect()] == [1]
    target.publish(spark, path)
    assert [r.k for r in target.read(spark, "t").collect()] == [2]


@pytest.fixture
def settings(spark):
    """Sets session settings for one test."""
    names = []

    def apply(values):
        for name, value in values.items():
            spark.conf.set(name, value)
            names.append(name)

    yield apply
    for name in names:
        spark.conf.unset(name)


def test_warehouse_load_checks_settings_and_columns_first(spark, sf_small, settings, target):
    settings({"spark.ods.url": sf_small, "spark.edw.url": target.root} | {f"spark.edw.table.{t}": t for t in TARGETS})
    with pytest.raises(ValueError, match="spark.central.url"):
        jobs.load_warehouse(spark)
    settings({"spark.central.url": sf_small})
    target.overwrite(spark.range(1), "fact_art_history")
    with pytest.raises(ColumnMismatch):
        jobs.load_warehouse(spark)
    settings({"spark.edw.table.dim_date": "dim_agency"})
    with pytest.raises(ValueError, match="share"):
        jobs.load_warehouse(spark)
    assert not target.exists(spark, "dim_date") and not target.exists(spark, "dim_agency")
