"""Which patients are likely to stay away after their next appointment.

The model learns from the past: on several earlier days, who was waiting for an
appointment, what was known about them then, and whether they came. It then looks at
those waiting on the cut-off day in the same way. One aggregate per patient and day gives
all of this, so the visits are read once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.functions.dates import PLACEHOLDER_DAY, day_of_pair_key, day_pair_key, other_of_pair_key
from dimloom.operators.spread import spread
from dimloom.operators.versions import current_versions
from dimloom.sources.workspace import scratch_table

RECORD = ["site_code", "patient_pk"]
# How long before the cut-off the earlier days lie. Recent behaviour foretells best; who waited
# too long for the outcome to be known yet doesn't count.
LEARNED_DAYS_BEFORE = (60, 120, 180, 240)
FEATURES = ["wait", "since", "booked", "visits", "pace", "early", "recent"]


def waiting_patients(visits: DataFrame, days: list[dt.date]) -> DataFrame:
    """Per day of ``days`` the patients with an appointment after it, what was known of
    them by then, and ``next_day``, the next day they came (as known now)."""
    day, arrived = F.col("day"), F.col("date_imported").cast("date")
    rows = visits.select(*RECORD, F.col("visit_date").cast("date").alias("day"), "next_appointment_date", "date_imported").where(
        F.col("site_code").isNotNull() & F.col("patient_pk").isNotNull() & (day != F.lit(PLACEHOLDER_DAY)))
    known = (day <= F.col("at")) & (arrived <= F.col("at"))
    booked = F.when(F.col("next_appointment_date") > day, F.col("next_appointment_date"))
    per = (rows.withColumn("at", F.explode(F.array(*map(F.lit, days)))).groupBy(*RECORD, "at")
           .agg(F.max(F.when(known, day_pair_key(day, booked))).alias("last"), F.min(F.when(known, day)).alias("first"),
                F.count_if(known).alias("visits"), F.count_if(known & (day > F.date_sub("at", 365))).alias("recent"),
                F.min(F.when(day > F.col("at"), day)).alias("next_day")))
    last, due = day_of_pair_key("last"), other_of_pair_key("last")
    return (per.where(due > F.col("at")).withColumns({"last_day": last, "due_day": due})
            .withColumns({"wait": F.date_diff("due_day", "at"), "since": F.date_diff("at", "last_day"), "booked": F.date_diff("due_day", "last_day"),
                          "early": F.date_diff("at", "first")})
            .withColumn("pace", F.date_diff("last_day", "first") / F.col("visits")))


def interruption_risk(visits: DataFrame, cut_off: dt.date, days: int = 30, max_rows: int = 200_000) -> DataFrame:
    """For every patient who waits for an appointment on ``cut_off``, the probability of
    no visit until ``days`` after it.

    Only rows imported by ``cut_off`` count, for learning as well. The model is fitted on at
    most ``max_rows`` earlier cases, chosen by a hash. Without any, every risk is one half.
    """
    arrived = visits.where(F.col("date_imported") < F.lit(cut_off + dt.timedelta(days=1)).cast("timestamp_ntz"))
    current = current_versions(arrived, ["visit_id", *RECORD, "visit_date", "next_appointment_date"])
    # A patient's visits come together before each is looked at for several days.
    current = spread(current, visits.count(), *RECORD)
    cases, _ = scratch_table(waiting_patients(current, [cut_off, *(cut_off - dt.timedelta(days=n) for n in LEARNED_DAYS_BEFORE)]), "waiting-patients")
    now = cases.where(F.col("at") == F.lit(cut_off))
    limit = F.date_add("due_day", days)
    past = (cases.where((F.col("at") < F.lit(cut_off)) & (limit <= F.lit(cut_off)))
            .withColumn("away", F.coalesce(F.col("next_day") > limit, F.lit(True)).cast("double"))
            .orderBy(F.xxhash64(*RECORD, "at")).limit(max_rows))
    past, _ = scratch_table(past.select("away", *FEATURES), "earlier-cases")
    if past.select("away").distinct().count() < 2:
        risk = past.select(F.coalesce(F.avg("away"), F.lit(0.5))).first()[0]
        return now.select(*RECORD, "due_day", F.lit(risk).alias("risk"))
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                             GBTClassifier(labelCol="away", maxDepth=4, maxIter=20, stepSize=0.2, seed=1)]).fit(past)
    return model.transform(now).select(*RECORD, "due_day", vector_to_array("probability")[1].alias("risk"))
