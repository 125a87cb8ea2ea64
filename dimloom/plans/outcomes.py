"""Treatment outcomes: what became of each patient by the end of each quarter.

Every registered record (site and patient key, at a positive site code) has one row
per fiscal quarter end, from the quarter of its first visit to the last one by the
reporting date. Only visits and exits dated by the quarter end count. The outcome is
the first that applies:

* ``D``, ``S``, ``T``, ``L``: the latest exit with one of these reasons (Dead, Stopped,
  Transferred Out, Loss To Follow Up), unless the patient was seen after it.
* ``NP`` (New Patient): the first visit falls in this quarter.
* ``V`` (Active): the quarter ends at most ``grace_days`` after the return date booked
  at the last visit, or after that visit if none was.
* ``uL`` (Undocumented Loss): otherwise.

A record without any visit by the last quarter end has a single row there, coded ``NV``.
A visit without a date, or dated 1900-01-01, isn't counted; a return date on or before
the visit counts as not booked.

Visits are reduced to one row per record and quarter by a hash aggregate. Running maxima
over these, the exits and the register rows carry everything forward, and each quarter's
last row is then repeated for the quarters up to the next, so rows multiply only in the
last step.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimloom.functions.codes import decode_codes
from dimloom.functions.dates import (
    PLACEHOLDER_DAY,
    date_key,
    day_of_pair_key,
    day_pair_key,
    fiscal_quarter,
    fiscal_year,
    other_of_pair_key,
)
from dimloom.operators.spread import spread
from dimloom.operators.versions import current_versions
from dimloom.plans.patients import CURRENT_VISITS_CTE

RECORD = ["site_code", "patient_pk"]
EXIT_CODES = {"dead": "D", "stopped": "S", "transferred out": "T", "loss to follow up": "L"}
ON_TREATMENT = ["V", "NP"]


def _quarter(day: Column | str) -> Column:
    """Quarters since year 0. Fiscal quarters begin with calendar quarters."""
    return F.year(day) * 4 + F.quarter(day) - 1


def _quarter_end(quarter: Column) -> Column:
    return F.last_day(F.make_date(F.floor(quarter / 4).cast("int"), (quarter % 4 * 3 + 3).cast("int"), F.lit(1)))


def last_quarter(as_of: dt.date) -> int:
    """The last quarter that has ended by ``as_of``, counted as in the history."""
    tomorrow = as_of + dt.timedelta(days=1)
    return tomorrow.year * 4 + (tomorrow.month - 1) // 3 - 1


def at_last_quarter(history: DataFrame, as_of: dt.date) -> DataFrame:
    """The history's rows at the last quarter end by ``as_of``: one for each record."""
    return history.where(F.col("period_end") == _quarter_end(F.lit(last_quarter(as_of))))


def art_outcome_history(register: DataFrame, visits: DataFrame, exits: DataFrame, as_of: dt.date,
                        grace_days: int = 30, *, deduplicated: bool = False) -> DataFrame:
    """One row per registered record and fiscal quarter end, with its outcome code."""
    current = current_versions(visits, ["visit_id", *RECORD, "visit_date", "next_appointment_date"], deduplicated=deduplicated)
    return _outcomes(register, current, exits, as_of, grace_days, RECORD, visits.count() + register.count())


def _outcomes(register: DataFrame, current: DataFrame, exits: DataFrame, as_of: dt.date, grace_days: int,
              record: list[str], rows: int) -> DataFrame:
    """The history of each ``record``, whose columns all three tables have, from current visits.
    ``rows`` is about how many visits and register rows there are."""
    last = last_quarter(as_of)
    day = F.col("visit_date").cast("date")
    booked = F.when(F.col("next_appointment_date") > day, F.col("next_appointment_date"))
    seen = (current
            .where(day.isNotNull() & (day != F.lit(PLACEHOLDER_DAY)) & (F.col("site_code") > 0) & F.col("patient_pk").isNotNull())
            .groupBy(*record, _quarter(day).alias("quarter"))
            .agg(F.max(day_pair_key(day, booked)).alias("visit"), F.min(day).alias("first_visit_day")))
    reason = F.create_map(*[F.lit(x) for pair in EXIT_CODES.items() for x in pair])[F.lower(F.trim("exit_reason"))]
    left = (exits.where(F.col("exit_date").isNotNull()).withColumn("code", reason).where("code is not null")
            .select(*record, _quarter("exit_date").alias("quarter"), F.struct("exit_date", "exit_id", "code").alias("exit")))
    registered = register.select(*record, F.lit(last).alias("quarter"), F.lit(True).alias("registered"))
    events = (seen.unionByName(left, allowMissingColumns=True).unionByName(registered, allowMissingColumns=True)
              .where((F.col("site_code") > 0) & F.col("patient_pk").isNotNull() & (F.col("quarter") <= last)))
    events = spread(events, rows, *record)

    whole = Window.partitionBy(*record)
    in_order = whole.orderBy("quarter")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = events.select(
        *record, "quarter", F.max("visit").over(so_far).alias("visit"), F.max("exit").over(so_far).alias("exit"),
        F.min("first_visit_day").over(so_far).alias("first_visit_day"),
        F.lead("quarter").over(in_order).alias("next"), F.bool_or("registered").over(whole).alias("registered"))
    # A quarter's last row has seen all of it. The register's own event stands at the last
    # quarter, so every record has a row there.
    closing = F.col("next").isNull() | (F.col("next") > F.col("quarter"))
    rows = (known.where(F.col("registered") & closing & (F.col("visit").isNotNull() | (F.col("quarter") == last)))
            .withColumn("quarter", F.explode(F.sequence("quarter", F.coalesce(F.col("next") - 1, F.lit(last)))))
            .withColumns({"period_end": _quarter_end(F.col("quarter")), "last_visit_day": day_of_pair_key("visit"),
                          "return_date": other_of_pair_key("visit")}))
    due = F.date_add(F.coalesce("return_date", "last_visit_day"), grace_days)
    outcome = (F.when(F.col("visit").isNull(), "NV")
               .when(F.col("exit.exit_date") >= F.col("last_visit_day"), F.col("exit.code"))
               .when(_quarter("first_visit_day") == F.col("quarter"), "NP")
               .when(F.col("period_end") <= due, "V").otherwise("uL"))
    return rows.select(*record, "period_end", outcome.alias("art_outcome"), "first_visit_day", "last_visit_day",
                       "return_date")


# As of 2026-06-30, by looking at all visits and exits for every quarter end.
HISTORY_CTE = CURRENT_VISITS_CTE + """,
rec AS (SELECT DISTINCT site_code, patient_pk FROM patient_register WHERE site_code > 0 AND patient_pk IS NOT NULL),
v AS (SELECT site_code, patient_pk, CAST(visit_date AS DATE) AS d,
             CASE WHEN next_appointment_date > CAST(visit_date AS DATE) THEN next_appointment_date ELSE DATE '0001-01-01' END AS back
      FROM cur WHERE CAST(visit_date AS DATE) <> DATE '1900-01-01'),
x AS (SELECT site_code, patient_pk, exit_date AS d, exit_id AS i,
             CASE lower(trim(exit_reason, ' ')) WHEN 'dead' THEN 'D' WHEN 'stopped' THEN 'S' WHEN 'transferred out' THEN 'T'
                  WHEN 'loss to follow up' THEN 'L' END AS code
      FROM patient_exits WHERE exit_date IS NOT NULL),
ends AS (SELECT last_day(CAST(m AS DATE)) AS period_end
         FROM generate_series(DATE '1900-03-01', DATE '2026-06-01', INTERVAL 3 MONTH) AS t(m)),
seen AS (SELECT site_code, patient_pk, period_end, min(d) AS first_visit_day, max({'d': d, 'back': back}) AS l
         FROM rec JOIN v USING (site_code, patient_pk) JOIN ends ON d <= period_end GROUP BY ALL),
gone AS (SELECT site_code, patient_pk, period_end, max({'d': d, 'i': i, 'code': code}) AS x
         FROM x JOIN ends ON d <= period_end WHERE code IS NOT NULL GROUP BY ALL),
history AS (
  SELECT site_code, patient_pk, period_end,
         CASE WHEN x.d >= l.d THEN x.code
              WHEN date_trunc('quarter', first_visit_day) = date_trunc('quarter', period_end) THEN 'NP'
              WHEN period_end <= greatest(l.d, l.back) + 30 THEN 'V' ELSE 'uL' END AS art_outcome,
         first_visit_day, l.d AS last_visit_day, nullif(l.back, DATE '0001-01-01') AS return_date
  FROM seen LEFT JOIN gone USING (site_code, patient_pk, period_end)
  UNION ALL
  SELECT site_code, patient_pk, DATE '2026-06-30', 'NV', NULL, NULL, NULL
  FROM rec WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.site_code = rec.site_code AND s.patient_pk = rec.patient_pk))
"""
ART_OUTCOME_HISTORY_SQL = "WITH " + HISTORY_CTE + "SELECT * FROM history"
RETENTION_SURVIVAL_SQL = "WITH " + HISTORY_CTE + """,
h AS (SELECT *, min(period_end) OVER (PARTITION BY site_code, patient_pk) AS cohort,
             coalesce(sum(CAST(art_outcome NOT IN ('NP', 'V') AS INTEGER)) OVER (
               PARTITION BY site_code, patient_pk ORDER BY period_end ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS ended
      FROM history WHERE art_outcome <> 'NV'),
q AS (SELECT cohort, CAST(date_diff('quarter', cohort, period_end) AS INTEGER) AS quarters_since_start, count(*) AS at_risk,
             count(*) FILTER (art_outcome IN ('S', 'D', 'L', 'uL')) AS lost, count(*) FILTER (art_outcome = 'T') AS transferred
      FROM h WHERE ended = 0 GROUP BY ALL)
SELECT *, product(1 - lost / at_risk) OVER (PARTITION BY cohort ORDER BY quarters_since_start) AS retention FROM q
"""


def art_outcome_summary(history: DataFrame) -> DataFrame:
    """Records per site, quarter end and outcome, from the outcome history.

    Patients on treatment are the ``V`` and ``NP`` rows together.
    """
    return (history.groupBy("site_code", "period_end", "art_outcome").agg(F.count(F.lit(1)).alias("records"))
            .withColumns({"period_key": date_key("period_end"), "art_outcome_description": decode_codes("art_outcome"),
                          "on_treatment": F.col("art_outcome").isin(ON_TREATMENT)}))


def art_retention_by_cohort(history: DataFrame, start_month: int = 10) -> DataFrame:
    """Retention on treatment per site and start-of-care cohort, from the history.

    A record's cohort is the fiscal year and quarter of its first visit. At each
    quarter end from then on, the cohort's ``records`` are counted with how many are
    ``active`` (on treatment, new patients included) and how many ``transferred_out``.
    ``retention`` is active over records not transferred out, as transfers continue
    care elsewhere; it is NULL when every record transferred.
    """
    first, code = F.col("first_visit_day"), F.col("art_outcome")
    counts = (history.where(first.isNotNull())
              .groupBy("site_code", fiscal_year(first, start_month).alias("cohort_fiscal_year"),
                       fiscal_quarter(first, start_month).alias("cohort_fiscal_quarter"), "period_end")
              .agg(F.count(F.lit(1)).alias("records"), F.count_if(code.isin(ON_TREATMENT)).alias("active"),
                   F.count_if(code == "T").alias("transferred_out")))
    staying = F.col("records") - F.col("transferred_out")
    return counts.withColumn("retention", F.when(staying > 0, F.col("active") / staying))


def retention_survival(history: DataFrame) -> DataFrame:
    """The share of each start cohort still in care, by quarters since the start.

    A record is at risk until its first outcome other than ``NP`` or ``V``. Transfers,
    and records still in care at the end, leave the count without lowering retention;
    who comes back after a loss doesn't count again.
    """
    quarter, code = _quarter("period_end"), F.col("art_outcome")
    ended = ~code.isin(ON_TREATMENT)
    # Twice the quarter, plus one for a transfer, so that one number tells both.
    end = F.min(F.when(ended, quarter * 2 + F.when(code == "T", 1).otherwise(0)))
    spans = (history.where(F.col("first_visit_day").isNotNull())
             .groupBy(*RECORD, "first_visit_day").agg(end.alias("end"), F.max(quarter).alias("last")))
    cohort = _quarter("first_visit_day")
    counts = spans.groupBy(cohort.alias("start"), (F.coalesce(F.floor(F.col("end") / 2), "last") - cohort).cast("int").alias("until"),
                           (F.col("end") % 2).alias("how")).agg(F.count(F.lit(1)).alias("records"))
    # From here on there is a row per cohort and quarter, not per record.
    quarters = counts.withColumn("quarters_since_start", F.explode(F.sequence(F.lit(0), "until")))
    left = lambda how: F.sum(F.when((F.col("until") == F.col("quarters_since_start")) & (F.col("how") == how), F.col("records")).otherwise(0))
    risks = quarters.groupBy("start", "quarters_since_start").agg(
        F.sum("records").alias("at_risk"), left(0).alias("lost"), left(1).alias("transferred"))
    so_far = Window.partitionBy("start").orderBy("quarters_since_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return risks.select(_quarter_end(F.col("start")).alias("cohort"), "quarters_since_start", "at_risk", "lost", "transferred",
                        F.product(1 - F.col("lost") / F.col("at_risk")).over(so_far).alias("retention"))


def art_history_restatement(register: DataFrame, visits: DataFrame, exits: DataFrame, as_of: dt.date,
                            grace_days: int = 30) -> DataFrame:
    """Records per quarter end and pair of outcomes: as known on ``as_of``, and as known now.

    An outcome is NULL where that history has no row for the record and quarter. Visits are
    read and de-duplicated once: each keeps its latest version and that of ``as_of``.
    """
    known = F.col("date_imported").cast("date") <= F.lit(as_of)
    columns = [*RECORD, "visit_date", "next_appointment_date"]
    version = {"old": F.when(known, F.col("date_imported")), "new": F.col("date_imported")}
    both = visits.groupBy("visit_id").agg(*[F.max_by(c, v).alias(f"{e}_{c}") for e, v in version.items() for c in columns])
    current = both.select(F.explode(F.array(*[
        F.struct(F.lit(e).alias("edition"), *[F.col(f"{e}_{c}").alias(c) for c in columns]) for e in version])).alias("v")).select("v.*")
    editions = F.array(*map(F.lit, version))
    exits = exits.withColumn("edition", F.explode(F.when(known, editions).otherwise(F.array(F.lit("new")))))
    history = _outcomes(register.withColumn("edition", F.explode(editions)), current, exits, as_of, grace_days, ["edition", *RECORD],
                        len(version) * (visits.count() + register.count()))
    outcome = lambda e: F.max(F.when(F.col("edition") == e, F.col("art_outcome"))).alias(f"{e}_outcome")
    return (history.groupBy(*RECORD, "period_end").agg(outcome("old"), outcome("new"))
            .groupBy("period_end", "old_outcome", "new_outcome").agg(F.count(F.lit(1)).alias("records")))


def sex_and_birth(register: DataFrame) -> DataFrame:
    """``sex`` and ``born`` of every record, from all its register rows; NULL where
    those contradict each other or say nothing."""
    gender = F.lower(F.trim("gender"))
    born = F.when(F.col("dob") != F.lit(PLACEHOLDER_DAY), F.col("dob"))
    people = register.groupBy(*RECORD).agg(
        F.bool_or(gender.isin("f", "female")).alias("f"), F.bool_or(gender.isin("m", "male")).alias("m"),
        F.min(born).alias("born"), F.max(born).alias("other"))
    sex = F.when(F.col("f") & ~F.coalesce("m", F.lit(False)), "F").when(F.col("m") & ~F.coalesce("f", F.lit(False)), "M")
    return people.select(*RECORD, sex.alias("sex"), F.when(F.col("born") == F.col("other"), F.col("born")).alias("born"))


def on_treatment_by_age_sex(history: DataFrame, register: DataFrame, sites: DataFrame) -> DataFrame:
    """Records on treatment per quarter end, county, sex and five-year age band.

    Sex and birth date come from all register rows of a record and are NULL where
    those contradict each other or say nothing. A site listed in several counties
    counts in each; an unlisted one under NULL.
    """
    people = sex_and_birth(register)
    had_birthday = date_key("period_end") % 10000 >= date_key("born") % 10000
    age = F.year("period_end") - F.year("born") - F.when(had_birthday, 0).otherwise(1)
    counted = (history.where(F.col("art_outcome").isin(ON_TREATMENT)).join(people, RECORD)
               .withColumn("age_from", F.when(F.col("born") <= F.col("period_end"), (F.floor(age / 5) * 5).cast("int")))
               .groupBy("site_code", "period_end", "sex", "age_from").agg(F.count(F.lit(1)).alias("patients")))
    counties = sites.select(F.col("mfl_code").alias("site_code"), "county").distinct()
    return (counted.join(counties, "site_code", "left").groupBy("period_end", "county", "sex", "age_from")
            .agg(F.sum("patients").alias("patients")))
