"""Alerts for sites that stop uploading, kept while manifests stream in.

The stream's state holds the distinct upload days of each site. No watermark drops late
rows, so an upload that arrives late corrects, splits or withdraws the silence it falls into.

After each batch the silences as of that moment replace their table, and what changed since
the batch before is added to a log: ``raised`` once for each silence, ``resumed`` when the
site uploads again (or that day moves), ``withdrawn`` if a late upload disproves it. A batch that is
run again after a stop is compared with the same earlier table and replaces its own log
entries, so no alert is lost or doubled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimloom.functions.dates import calendar_day
from dimloom.sources.targets import ParquetTarget
from dimloom.streaming.jobs import _replace_each_batch, _run

CHANGES = "_changes"
KEY = ["site_code", "silent_since"]


def silences(sites: DataFrame, as_of: dt.date, days: int) -> DataFrame:
    """Every stretch of more than ``days`` days without an upload by ``as_of``, from
    ``sites(site_code, upload_days)``; ``resumed_day`` is NULL while it lasts."""
    in_order = sites.select("site_code", F.array_sort("upload_days").alias("d"))
    after = F.transform("d", lambda day, i: F.struct(day.alias("silent_since"), F.get("d", i + 1).alias("resumed_day")))
    return (in_order.select("site_code", F.explode(after).alias("s")).select("site_code", "s.*")
            .where(F.date_diff(F.coalesce("resumed_day", F.lit(as_of)), "silent_since") > days)
            .select(*KEY, F.date_add("silent_since", days + 1).alias("alert_day"), "resumed_day"))


def changed_alerts(old: DataFrame, new: DataFrame) -> DataFrame:
    """What happened to each alert between two tables of silences."""
    old = old.select(*KEY, F.lit(True).alias("was"), F.col("resumed_day").alias("old_day"))
    both = new.withColumn("is", F.lit(True)).join(old, KEY, "full")
    change = (F.when(F.col("was").isNull(), "raised").when(F.col("is").isNull(), "withdrawn")
              .when(~F.col("resumed_day").eqNullSafe(F.col("old_day")), "resumed"))
    return both.select(*KEY, "resumed_day", change.alias("change")).where(F.col("change").isNotNull())


def stream_silence_alerts(manifests: DataFrame, target: ParquetTarget, checkpoint: str, as_of: dt.date | None = None,
                          days: int = 30, name: str = "site_silences", available_now: bool = True):
    """Keep ``name`` equal to all silences so far, and log every alert.

    ``as_of`` is the day on which silence is judged, by default the day of each batch;
    uploads after it are ignored.
    """
    day = calendar_day("date_received")
    uploads = (manifests.where(F.col("site_code").isNotNull() & day.isNotNull() & (day <= (F.lit(as_of) if as_of else F.current_date())))
               .groupBy("site_code").agg(F.collect_set(day).alias("upload_days")))
    replace = _replace_each_batch(target, name, lambda batch: silences(batch, as_of or dt.date.today(), days))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        replace(batch, batch_id)
        new = target.read(spark, name)
        before = target.latest_snapshot(spark, name, before_batch=batch_id)
        old = spark.read.parquet(before) if before else new.limit(0)
        target.append(changed_alerts(old, new), name + CHANGES, batch_id)

    return _run(uploads.writeStream.outputMode("complete").foreachBatch(write), available_now, checkpoint)


def read_alert_log(spark: SparkSession, target: ParquetTarget, name: str = "site_silences") -> DataFrame:
    """Every change of an alert, once."""
    schema = T.StructType([T.StructField("site_code", T.LongType()), T.StructField("silent_since", T.DateType()),
                           T.StructField("resumed_day", T.DateType()), T.StructField("change", T.StringType())])
    return target.read_batches(spark, name + CHANGES, schema)


# With 30 days, as of 2026-06-30.
SITE_SILENCES_SQL = """
WITH d AS (SELECT DISTINCT site_code, CAST(date_received AS DATE) AS d FROM upload_manifests
           WHERE site_code IS NOT NULL AND CAST(date_received AS DATE) <= DATE '2026-06-30'),
n AS (SELECT *, lead(d) OVER (PARTITION BY site_code ORDER BY d) AS resumed_day FROM d)
SELECT site_code, d AS silent_since, d + 31 AS alert_day, resumed_day FROM n
WHERE coalesce(resumed_day, DATE '2026-06-30') - d > 30
"""
