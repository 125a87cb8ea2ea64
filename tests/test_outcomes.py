"""Treatment outcomes on made-up patients, and against a plain pass over the odd tables."""

import collections
import datetime as dt
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from dimloom import jobs
from dimloom.plans import outcomes as O
from dimloom.plans import patients as P
from dimloom.sources.schemas import EMR_SITES, PATIENT_EXITS, PATIENT_REGISTER, PATIENT_VISITS
from dimloom.sources.tables import read_table

D, T = dt.date, dt.datetime
IMPORTED = T(2024, 4, 1)


def person(pk, site=10, gender="F", dob=None):
    return (f"p{pk}", pk, site, gender, dob, None, None, None, None)


def tables(spark, register, visits, exits=()):
    return (spark.createDataFrame(register, PATIENT_REGISTER),
            spark.createDataFrame([(i, pk, 10, at, "S", back, IMPORTED) for i, (pk, at, back) in enumerate(visits)], PATIENT_VISITS),
            spark.createDataFrame([(i, pk, 10, day, why, IMPORTED) for i, (pk, day, why) in enumerate(exits)], PATIENT_EXITS))


def test_each_outcome(spark):
    made = tables(spark, [person(pk) for pk in (*range(1, 11), 1)] + [person(1, 0), person(None)], [
        (2, T(2024, 2, 1), D(2024, 5, 1)),      # starts in the quarter
        (3, T(2023, 6, 1), D(2024, 4, 15)),     # booked ahead
        (4, T(2024, 3, 2), D(2024, 2, 1)), (4, T(2023, 6, 1), None),  # return date before the visit: none
        (5, T(2023, 6, 1), D(2023, 7, 1)),      # missed by months
        (6, T(2023, 6, 1), None), (7, T(2023, 6, 1), None), (8, T(2024, 3, 5), None), (8, T(2023, 1, 1), None),
        (9, T(1900, 1, 1), None),               # unknown date
        (10, T(2050, 1, 1), None),              # mistyped
    ], [(6, D(2023, 8, 1), " DEAD "), (6, D(2023, 9, 1), "Other"), (7, D(2023, 8, 1), "Stopped"), (7, D(2023, 8, 1), "transferred out"),
        (8, D(2024, 3, 1), "Dead"), (5, D(2024, 5, 1), "Dead")])
    found = {r.patient_pk: r for r in O.art_outcome_history(*made, D(2024, 5, 30)).where("period_end = '2024-03-31'").collect()}
    assert {pk: r.art_outcome for pk, r in found.items()} == {
        1: "NV", 2: "NP", 3: "V", 4: "V", 5: "uL", 6: "D", 7: "T", 8: "V", 9: "NV", 10: "NV"}
    assert found[4].return_date is None and found[9].first_visit_day is None


def test_history_spans_all_quarters(spark):
    made = tables(spark, [person(1)], [(1, T(2019, 11, 5), None), (1, T(2022, 1, 1), D(2022, 3, 5))])
    rows = O.art_outcome_history(*made, D(2024, 3, 31)).orderBy("period_end").collect()
    assert [r.period_end for r in rows][:2] == [D(2019, 12, 31), D(2020, 3, 31)] and len(rows) == 18
    assert "".join(r.art_outcome[0] for r in rows) == "Nuuuuuuuu" + "V" + "u" * 8


def test_retention_counts_new_patients(spark):
    made = tables(spark, [person(1), person(2)], [(1, T(2023, 11, 5), D(2024, 3, 20)), (2, T(2023, 12, 1), None)])
    rows = O.art_retention_by_cohort(O.art_outcome_history(*made, D(2024, 3, 31))).orderBy("period_end").collect()
    assert [(r.cohort_fiscal_year, r.cohort_fiscal_quarter, r.records, r.active, r.retention) for r in rows] == [
        (2024, 1, 2, 2, 1.0), (2024, 1, 2, 1, 0.5)]


def test_restatement_pairs_outcomes(spark):
    """Of two patients seen in time, one's visit was imported late."""
    register, visits, exits = tables(spark, [person(1), person(2)], [(1, T(2024, 1, 5), None), (2, T(2023, 12, 5), None)])
    visits = visits.withColumn("date_imported", F.when(F.col("patient_pk") == 1, F.lit(T(2024, 1, 6))).otherwise(F.lit(IMPORTED)).cast("timestamp_ntz"))
    assert {tuple(r) for r in O.art_history_restatement(register, visits, exits, D(2024, 3, 31)).collect()} == {
        (D(2023, 12, 31), None, "NP", 1), (D(2024, 3, 31), "NP", "NP", 1), (D(2024, 3, 31), "NV", "uL", 1)}


def test_restatement_matches_two_separate_histories(spark, odd):
    register, visits, exits = (read_table(spark, odd, t) for t in ("patient_register", "patient_visits", "patient_exits"))
    day, key = D(2025, 12, 31), ["site_code", "patient_pk", "period_end"]
    in_time = F.col("date_imported").cast("date") <= F.lit(day)
    old = O.art_outcome_history(register, visits.where(in_time), exits.where(in_time), day).select(*key, F.col("art_outcome").alias("o"))
    new = O.art_outcome_history(register, visits, exits, day).select(*key, F.col("art_outcome").alias("n"))
    expected = old.join(new, key, "full").groupBy("period_end", "o", "n").count()
    found = O.art_history_restatement(register, visits, exits, day)
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()
    assert not found.where("old_outcome is distinct from new_outcome").isEmpty()
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Relation [visit_id#") == 1


def test_on_treatment_by_age_and_sex(spark):
    register, visits, exits = tables(
        spark, [person(1, dob=D(1984, 3, 31)), person(1, gender=" female"), person(2, dob=D(1984, 4, 1)), person(2, gender="M"),
                person(3, gender="Male", dob=D(2030, 1, 1))], [(pk, T(2024, 3, 5), None) for pk in (1, 2, 3)])
    sites = spark.createDataFrame([(10, *[None] * 2, c, *[None] * 6) for c in ("A", "A", "B")], EMR_SITES)
    found = O.on_treatment_by_age_sex(O.art_outcome_history(register, visits, exits, D(2024, 3, 31)), register, sites)
    assert {tuple(r)[1:] for r in found.collect()} == {(c, *r) for c in "AB" for r in (("F", 40, 1), (None, 35, 1), ("M", None, 1))}


def test_history_matches_a_plain_pass(spark, odd):
    read = lambda t: pq.read_table(os.path.join(odd, f"{t}.parquet")).to_pylist()
    end, unknown, low = D(2026, 6, 30), D(1900, 1, 1), D.min
    key = lambda r: (r["site_code"], r["patient_pk"])
    records = {key(r) for r in read("patient_register") if (r["site_code"] or 0) > 0 and r["patient_pk"] is not None}
    current, visits, exits = {}, collections.defaultdict(list), collections.defaultdict(list)
    for v in read("patient_visits"):
        if v["visit_id"] not in current or v["date_imported"] > current[v["visit_id"]]["date_imported"]:
            current[v["visit_id"]] = v
    for v in current.values():
        if v["visit_date"] and v["visit_date"].date() != unknown:
            visits[key(v)].append((v["visit_date"].date(), v["next_appointment_date"] or low))
    codes = {"dead": "D", "stopped": "S", "transferred out": "T", "loss to follow up": "L"}
    for x in read("patient_exits"):
        if x["exit_date"] and (code := codes.get((x["exit_reason"] or "").strip(" ").lower())):
            exits[key(x)].append((x["exit_date"], x["exit_id"], code))
    want = {}
    for record in records:
        first = min((d for d, _ in visits[record]), default=None)
        if first is None or first > end:
            want[(*record, end)] = ("NV", None, None, None)
            continue
        year, quarter = first.year, (first.month - 1) // 3
        while True:
            close = (D(year + quarter // 3, quarter % 4 * 3 + 4, 1) if quarter < 3 else D(year + 1, 1, 1)) - dt.timedelta(days=1)
            if close > end:
                break
            last = max(d for d, _ in visits[record] if d <= close)
            back = max(a for d, a in visits[record] if d == last)
            back = back if back > last else None
            gone = max((x for x in exits[record] if x[0] <= close), default=(low,))
            code = (gone[2] if gone[0] >= last else "NP" if (first.year, (first.month - 1) // 3) == (year, quarter)
                    else "V" if close <= (back or last) + dt.timedelta(days=30) else "uL")
            want[(*record, close)] = (code, first, last, back)
            year, quarter = (year, quarter + 1) if quarter < 3 else (year + 1, 0)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.art_outcome_history(spark, odd).collect()}
    assert got == want
    summary = jobs.art_outcome_summary(spark, odd)
    assert summary.groupBy().sum("records").first()[0] == len(want)


def test_returns_after_an_absence(spark):
    _, visits, _ = tables(spark, [], [
        (1, T(2024, 1, 1, 8), D(2024, 1, 20)), (1, T(2024, 1, 1, 17), D(2024, 2, 1)),  # due on the later booking
        (1, T(2024, 3, 3), None), (1, T(2024, 4, 4), None),                            # 31 and 32 days late
        (2, T(2024, 1, 1), D(2023, 1, 1)), (2, T(2024, 1, 31), None),                  # 30 days after: in time
        (3, T(1900, 1, 1), None), (3, None, None), (3, T(2024, 1, 1), None), (3, T(2024, 6, 1), None),
        (None, T(2023, 1, 1), None), (None, T(2024, 1, 1), None)])
    rows = P.treatment_returns(visits, D(2024, 5, 31)).orderBy("return_day").collect()
    assert [tuple(r)[1:] for r in rows] == [(1, D(2024, 1, 1), D(2024, 2, 1), D(2024, 3, 3), 31),
                                            (1, D(2024, 3, 3), D(2024, 3, 3), D(2024, 4, 4), 32)]
