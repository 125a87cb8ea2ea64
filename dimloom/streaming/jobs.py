"""Streaming maintenance of per-site maxima, current visits, daily counts and
the facility dimension.

Two patterns cover all jobs:

* Per-site maxima (latest visit, latest upload, the facility keys) are
  streaming aggregations with no watermark, so rows that arrive late or out
  of order are always applied. Their state holds one row per site code. Each
  micro-batch emits the complete result, which is as small as the site list,
  and replaces the target snapshot.
* Current visits are a plain table partitioned by batch: each micro-batch adds its
  own current versions, and readers take the latest version per visit. Daily
  counts are kept the same way: each batch adds the signed change it makes to each
  (site, day), moving each visit's count from its replaced version to its new one
  and looking up only the batch's visit ids. Every batch is computed from the
  batches before it, so one that is run again after a failure writes the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimloom.functions.dates import calendar_day, date_key, load_date_column
from dimloom.operators.spread import spread
from dimloom.operators.versions import current_versions
from dimloom.plans.dimensions import SITE_COLUMNS
from dimloom.sources.schemas import PATIENT_VISITS
from dimloom.sources.targets import ParquetTarget

VISIT_COLUMNS = PATIENT_VISITS.fieldNames()

# Each batch of current visits is also partitioned by ranges of 2**20 visit ids. Ids
# are handed out roughly in arrival order, so a batch's visits fall in few
# ranges and reading their stored versions skips the rest of the table.
ID_RANGE_BITS = 20
_STORED_VISITS = T.StructType([*PATIENT_VISITS, T.StructField("id_range", T.LongType())])

# Snapshots of a per-site table that a running stream leaves for readers that
# have just opened one.
KEPT_SNAPSHOTS = 3


def _with_id_range(df: DataFrame) -> DataFrame:
    return df.withColumn("id_range", F.shiftright("visit_id", ID_RANGE_BITS))


def _run(writer, available_now: bool, checkpoint: str):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _replace_each_batch(target: ParquetTarget, name: str, shape=None):
    """Replaces the table with each batch's complete result. Of the snapshots that
    this run of the stream wrote, only the last ``KEPT_SNAPSHOTS`` stay."""
    written = []

    def write(batch: DataFrame, batch_id: int) -> None:
        written.append(target.overwrite(shape(batch) if shape else batch, name, batch=batch_id))
        if len(written) > KEPT_SNAPSHOTS:
            path = batch.sparkSession._jvm.org.apache.hadoop.fs.Path(written.pop(0))
            path.getFileSystem(batch.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    return write


def stream_latest_visit_per_site(visits: DataFrame, target: ParquetTarget, checkpoint: str,
                                 name: str = "latest_visit_per_site", available_now: bool = True):
    """Keep ``name`` equal to the latest visit time per site code (NULL one group)."""
    agg = visits.groupBy("site_code").agg(F.max("visit_date").alias("last_visit_date"))
    return _run(agg.writeStream.outputMode("complete")
                .foreachBatch(_replace_each_batch(target, name)), available_now, checkpoint)


def stream_latest_upload_per_site(manifests: DataFrame, target: ParquetTarget, checkpoint: str,
                                  name: str = "latest_upload_day_per_site", available_now: bool = True):
    """Keep ``name`` equal to the latest upload day per site code (NULL one group)."""
    agg = (manifests.groupBy("site_code")
           .agg(F.max(calendar_day("date_received")).alias("last_upload_day")))
    return _run(agg.writeStream.outputMode("complete")
                .foreachBatch(_replace_each_batch(target, name)), available_now, checkpoint)


def stream_dim_facility(sites: DataFrame, visits: DataFrame, manifests: DataFrame,
                        target: ParquetTarget, checkpoint: str, load_date: dt.date | None = None,
                        name: str = "dim_facility", available_now: bool = True):
    """Keep the facility dimension's two keys current from both streams.

    Visits and manifests are unioned into one stream of (site, kind, key)
    events, so one aggregation and one checkpoint cover both; each batch
    looks the per-site keys up null-safely for every site-list row.
    """
    events = (visits.select("site_code", date_key("visit_date").alias("visit_key"),
                            F.lit(None).cast("int").alias("upload_key"))
              .unionByName(manifests.select("site_code", F.lit(None).cast("int").alias("visit_key"),
                                            date_key("date_received").alias("upload_key"))))
    keys = events.groupBy("site_code").agg(F.max("visit_key").alias("last_visit_date_key"),
                                           F.max("upload_key").alias("last_upload_date_key"))
    listed = sites.select(*SITE_COLUMNS)
    stamp = load_date_column(load_date)

    def shape(batch: DataFrame) -> DataFrame:
        joined = listed.join(batch, listed.mfl_code.eqNullSafe(batch.site_code), "left")
        return joined.select(*SITE_COLUMNS, "last_visit_date_key", "last_upload_date_key",
                             stamp.alias("load_date"))

    return _run(keys.writeStream.outputMode("complete")
                .foreachBatch(_replace_each_batch(target, name, shape)), available_now, checkpoint)


def read_current_visits(spark: SparkSession, target: ParquetTarget, name: str = "current_visits") -> DataFrame:
    """The latest version of each visit over all batches, and over the table as a
    load wrote it if there was one."""
    rows = target.read_batches(spark, name, PATIENT_VISITS)
    if target.exists(spark, name):
        rows = rows.unionByName(target.read(spark, name).select(*VISIT_COLUMNS))
    return current_versions(rows, VISIT_COLUMNS)


def _batch_versions(spark: SparkSession, target: ParquetTarget, name: str, batch: DataFrame,
                    batch_id: int) -> tuple[DataFrame, DataFrame]:
    """For the visits in ``batch``: their stored current versions before the
    batch, and their current versions after it.

    Only id ranges between the batch's least and greatest are read. Stored and new rows
    are brought together by visit once, and one aggregate finds both versions.
    """
    size, least, greatest = _with_id_range(batch.select("visit_id")).agg(
        F.count(F.lit(1)), F.min("id_range"), F.max("id_range")).first()
    stored = (target.read_batches(spark, name, _STORED_VISITS, before_batch=batch_id)
              .where(F.col("id_range").between(F.lit(least), F.lit(greatest))))
    rows = (stored.select(*VISIT_COLUMNS, F.lit(True).alias("stored"))
            .unionByName(batch.select(*VISIT_COLUMNS, F.lit(False).alias("stored"))))
    version = lambda of: F.max_by(F.when(of, F.struct(*VISIT_COLUMNS)), F.when(of, F.col("date_imported")))
    both = (spread(rows, size + stored.count(), "visit_id").groupBy("visit_id")
            .agg(version(F.col("stored")).alias("old"), version(F.lit(True)).alias("new"), F.bool_and("stored").alias("untouched"))
            .where(~F.col("untouched")))
    return both.where(F.col("old").isNotNull()).select("old.*"), both.select("new.*")


def apply_current_visits_batch(target: ParquetTarget, name: str, batch: DataFrame, batch_id: int) -> None:
    """Add one batch's current versions, at a cost in proportion to the batch. An
    arriving row older than a stored version changes nothing for readers."""
    target.append(_with_id_range(current_versions(batch.select(*VISIT_COLUMNS), VISIT_COLUMNS)),
                  name, batch_id, partition_by="id_range")


def stream_current_visits(visits: DataFrame, target: ParquetTarget, checkpoint: str,
                          name: str = "current_visits", available_now: bool = True):
    """Merge each arriving batch of visit rows into the current-visits table."""
    return _run(visits.writeStream.outputMode("append").foreachBatch(
        lambda batch, batch_id: apply_current_visits_batch(target, name, batch, batch_id)), available_now, checkpoint)


def _day_counts(current: DataFrame) -> DataFrame:
    return (current.where(F.col("visit_date").isNotNull())
            .groupBy("site_code", calendar_day("visit_date").alias("visit_day"))
            .agg(F.count(F.lit(1)).alias("visits")))


DAY_COUNTS = T.StructType([T.StructField("site_code", T.LongType()),
                           T.StructField("visit_day", T.DateType()),
                           T.StructField("visits", T.LongType())])


def apply_daily_counts_batch(target: ParquetTarget, name: str, versions: str,
                             batch: DataFrame, batch_id: int) -> None:
    """Update visits per site and day with one batch.

    Each visit in the batch moves its count from the (site, day) of its
    stored current version to that of its new current version: the batch
    adds one for every new version and takes one away for every version it
    replaces (an older re-send adds and removes the same one). Only these
    signed changes, summed per (site, day), are added to the table, so a
    batch costs in proportion to its own rows, not to the counts.
    ``read_daily_visit_counts`` adds them up.
    """
    spark = batch.sparkSession
    old, new = _batch_versions(spark, target, versions, batch, batch_id)
    change = (_day_counts(new).unionByName(
        _day_counts(old).select("site_code", "visit_day", (-F.col("visits")).alias("visits")))
        .groupBy("site_code", "visit_day").agg(F.sum("visits").alias("visits"))
        .where(F.col("visits") != 0))
    target.append(change, name, batch_id)
    target.append(_with_id_range(new), versions, batch_id, partition_by="id_range")


def read_daily_visit_counts(spark: SparkSession, target: ParquetTarget, name: str = "site_visit_days") -> DataFrame:
    """Visits per site and day: every batch's changes, summed; days that fall to zero have no row."""
    return (target.read_batches(spark, name, DAY_COUNTS).groupBy("site_code", "visit_day")
            .agg(F.sum("visits").alias("visits")).where(F.col("visits") > 0))


def stream_daily_visit_counts(visits: DataFrame, target: ParquetTarget, checkpoint: str,
                              name: str = "site_visit_days", versions: str = "current_visits",
                              available_now: bool = True):
    """Keep visits per site and day current, counting each streamed visit's current
    version once; see ``apply_daily_counts_batch``."""
    return _run(visits.writeStream.outputMode("append").foreachBatch(
        lambda batch, batch_id: apply_daily_counts_batch(target, name, versions, batch, batch_id)), available_now, checkpoint)


def read_stream(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over ``folder``, oldest files first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
