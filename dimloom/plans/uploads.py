"""What the series of a site's uploads tells: the systems it ran, and sudden changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimloom.functions.dates import calendar_day
from dimloom.functions.text import fold_name

IN_ORDER = ["date_received", "manifest_id"]


def site_system_history(manifests: DataFrame) -> DataFrame:
    """The periods in which each site ran each version of its record system.

    A period lasts until the first upload from another system or version, however
    long the site was silent; going back to an old version starts a new one.
    """
    known = (manifests.select("manifest_id", "site_code", "date_received", fold_name("emr_name").alias("emr_name"), "emr_version")
             .dropna().distinct())
    order = Window.partitionBy("site_code").orderBy(*IN_ORDER)
    same = (F.lag("emr_name").over(order) == F.col("emr_name")) & (F.lag("emr_version").over(order) == F.col("emr_version"))
    runs = (known.withColumn("first", ~F.coalesce(same, F.lit(False))).withColumn("run", F.sum(F.col("first").cast("int")).over(order))
            .groupBy("site_code", "run", "emr_name", "emr_version")
            .agg(F.max(F.when(F.col("first"), F.col("manifest_id"))).alias("first_manifest_id"), F.min("date_received").alias("valid_from"),
                 F.max("date_received").alias("last_seen"), F.count(F.lit(1)).alias("uploads")))
    next_run = F.lead("valid_from").over(Window.partitionBy("site_code").orderBy("run"))
    return runs.select("site_code", "first_manifest_id", "emr_name", "emr_version", "valid_from", "last_seen",
                       next_run.alias("valid_to"), "uploads")


SITE_SYSTEM_HISTORY_SQL = """
WITH m AS (SELECT DISTINCT manifest_id, site_code, date_received, upper(rtrim(emr_name, ' ')) AS emr_name, emr_version
           FROM upload_manifests WHERE site_code IS NOT NULL AND date_received IS NOT NULL AND emr_name IS NOT NULL
             AND emr_version IS NOT NULL),
n AS (SELECT *, row_number() OVER (PARTITION BY site_code ORDER BY date_received, manifest_id)
                - row_number() OVER (PARTITION BY site_code, emr_name, emr_version ORDER BY date_received, manifest_id) AS run FROM m),
r AS (SELECT site_code, arg_min(manifest_id, (date_received, manifest_id)) AS first_manifest_id, emr_name, emr_version,
             min(date_received) AS valid_from, max(date_received) AS last_seen, count(*) AS uploads
      FROM n GROUP BY site_code, emr_name, emr_version, run)
SELECT site_code, first_manifest_id, emr_name, emr_version, valid_from, last_seen,
       lead(valid_from) OVER (PARTITION BY site_code ORDER BY valid_from, first_manifest_id) AS valid_to, uploads
FROM r
"""


def reported_patient_shifts(manifests: DataFrame, span: int = 3, factor: int = 2) -> DataFrame:
    """Full uploads from which on a site reports more than ``factor`` times as many
    patients as before, or fewer than one ``factor``-th.

    All of the ``span`` uploads from there on must differ so from each of the ``span``
    before, so a single odd upload doesn't count.
    """
    full = (manifests.where(F.lower(F.trim("upload_mode")) == "full")
            .select("manifest_id", "site_code", "date_received", "patient_count").dropna().distinct())
    order = Window.partitionBy("site_code").orderBy(*IN_ORDER)
    counts = F.collect_list("patient_count")
    both = full.withColumns({"before": F.array_sort(counts.over(order.rowsBetween(-span, -1))),
                             "after": F.array_sort(counts.over(order.rowsBetween(0, span - 1)))})

    def above(a: str, b: str):
        return F.array_min(a).cast("bigint") > F.array_max(b).cast("bigint") * factor

    def median(x: str):
        return ((F.get(x, F.lit((span - 1) // 2)).cast("bigint") + F.get(x, F.lit(span // 2))) / 2).cast("int")
    return (both.where((F.size("before") == span) & (F.size("after") == span) & (above("before", "after") | above("after", "before")))
            .select("manifest_id", "site_code", calendar_day("date_received").alias("shift_day"),
                    median("before").alias("count_before"), median("after").alias("count_after")))


# With three uploads and a factor of two.
REPORTED_PATIENT_SHIFTS_SQL = """
WITH m AS (SELECT DISTINCT manifest_id, site_code, date_received, patient_count FROM upload_manifests
           WHERE lower(trim(upload_mode, ' ')) = 'full' AND site_code IS NOT NULL AND date_received IS NOT NULL
             AND patient_count IS NOT NULL),
w AS (SELECT *, list(patient_count) OVER (o ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS b,
             list(patient_count) OVER (o ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS a
      FROM m WINDOW o AS (PARTITION BY site_code ORDER BY date_received, manifest_id))
SELECT manifest_id, site_code, CAST(date_received AS DATE) AS shift_day, list_sort(b)[2] AS count_before, list_sort(a)[2] AS count_after
FROM w WHERE len(a) = 3 AND len(b) = 3 AND (list_min(a) > 2 * list_max(b) OR list_min(b) > 2 * list_max(a))
"""
