"""Streaming jobs fed in batches, stopped and restarted between batches."""

import datetime as dt

from pyspark.sql import functions as F

from dimloom.operators.versions import current_versions
from dimloom.plans.activity import site_visit_days
from dimloom.plans.dimensions import dim_facility, last_visit_per_site
from dimloom.sources.schemas import PATIENT_VISITS, UPLOAD_MANIFESTS
from dimloom.sources.tables import read_table
from dimloom.sources.targets import ParquetTarget
from dimloom.streaming import jobs as S

T = dt.datetime


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _batches(df, n):
    pos = df.withColumn("_p", F.monotonically_increasing_id())
    edges = pos.approxQuantile("_p", [i / n for i in range(1, n)], 0.0)
    bounds = [None, *edges, None]
    out = []
    for lo, hi in zip(bounds, bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("_p") > lo)
        if hi is not None:
            cond = cond & (F.col("_p") <= hi)
        out.append(pos.where(cond).drop("_p"))
    return out


def _run_batches(spark, tmp_path, batches, start, schema):
    incoming, ckpt = str(tmp_path / "in"), str(tmp_path / "ckpt")
    target = ParquetTarget(str(tmp_path / "wh"))
    for b in batches:
        b.write.mode("append").parquet(incoming)
        start(S.read_stream(spark, incoming, schema), target, ckpt).awaitTermination()
    return target


def test_current_visits_and_day_counts_with_late_corrections(spark, tmp_path):
    # Made-up visits: a correction arriving later moves a visit to another day,
    # an older re-send arrives after the newer version, and copies repeat.
    rows = [
        (1, 5, 1, T(2024, 1, 1), "S", None, T(2024, 1, 2)),
        (2, 5, 1, T(2024, 1, 1), "S", None, T(2024, 1, 2)),
        (3, 6, None, T(2024, 1, 3), "S", None, T(2024, 1, 4)),
        (1, 5, 1, T(2024, 1, 5), "S", dt.date(2024, 2, 1), T(2024, 1, 9)),
        (2, 5, 1, T(2024, 1, 1), "S", None, T(2024, 1, 2)),
        (4, 7, 1, None, "S", None, T(2024, 1, 9)),
        (3, 6, None, T(2023, 1, 3), "S", None, T(2024, 1, 1)),
    ]
    visits = spark.createDataFrame(rows, PATIENT_VISITS)
    batches = [spark.createDataFrame(rows[:3], PATIENT_VISITS), spark.createDataFrame(rows[3:5], PATIENT_VISITS),
               spark.createDataFrame(rows[5:], PATIENT_VISITS)]
    target = _run_batches(spark, tmp_path, batches, S.stream_daily_visit_counts, PATIENT_VISITS)
    assert _same(S.read_current_visits(spark, target), current_versions(visits))
    assert _same(S.read_daily_visit_counts(spark, target), site_visit_days(visits))


def test_latest_visit_stream_matches_batch(spark, tmp_path, odd):
    visits = read_table(spark, odd, "patient_visits")
    target = _run_batches(spark, tmp_path, _batches(visits, 3), S.stream_latest_visit_per_site, PATIENT_VISITS)
    assert _same(target.read(spark, "latest_visit_per_site"), last_visit_per_site(visits))


def test_dim_facility_stream_matches_batch(spark, tmp_path, odd):
    sites = read_table(spark, odd, "emr_sites")
    visits = read_table(spark, odd, "patient_visits")
    manifests = read_table(spark, odd, "upload_manifests")
    target = ParquetTarget(str(tmp_path / "wh"))
    ckpt = str(tmp_path / "ckpt")
    day = dt.date(2024, 1, 1)
    for v, m in zip(_batches(visits, 2), _batches(manifests, 2)):
        v.write.mode("append").parquet(str(tmp_path / "v"))
        m.write.mode("append").parquet(str(tmp_path / "m"))
        S.stream_dim_facility(sites, S.read_stream(spark, str(tmp_path / "v"), PATIENT_VISITS),
                              S.read_stream(spark, str(tmp_path / "m"), UPLOAD_MANIFESTS),
                              target, ckpt, load_date=day).awaitTermination()
    assert _same(target.read(spark, "dim_facility"), dim_facility(sites, visits, manifests, day))


def test_replayed_batches_change_nothing(spark, tmp_path, odd):
    """A batch run again after a stop mid-merge gives the same tables."""
    visits = read_table(spark, odd, "patient_visits")
    parts = _batches(visits, 3)
    target = ParquetTarget(str(tmp_path / "wh"))
    S.apply_daily_counts_batch(target, "days", "cur", parts[0], 0)
    S.apply_daily_counts_batch(target, "days", "cur", parts[1], 1)
    # Stopped after the versions were written, before the counts: run it again.
    S.apply_current_visits_batch(target, "cur", parts[2], 2)
    S.apply_daily_counts_batch(target, "days", "cur", parts[2], 2)
    S.apply_daily_counts_batch(target, "days", "cur", parts[1], 1)
    S.apply_daily_counts_batch(target, "days", "cur", parts[2], 2)
    assert _same(S.read_current_visits(spark, target, "cur"), current_versions(visits))
    assert _same(S.read_daily_visit_counts(spark, target, "days"), site_visit_days(visits))


def test_batch_lookup_reads_only_touched_id_ranges(spark, tmp_path):
    import contextlib
    import io
    far = 7 << S.ID_RANGE_BITS
    old = spark.createDataFrame([(1, 1, 1, T(2024, 1, 1), "S", None, T(2024, 1, 2)),
                                 (far, 1, 1, T(2024, 1, 1), "S", None, T(2024, 1, 2))], PATIENT_VISITS)
    target = ParquetTarget(str(tmp_path / "wh"))
    S.apply_current_visits_batch(target, "cur", old, 0)
    batch = spark.createDataFrame([(far, 1, 2, T(2024, 1, 3), "S", None, T(2024, 1, 4))], PATIENT_VISITS)
    stored_old, new = S._batch_versions(spark, target, "cur", batch, 1)
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        stored_old.explain("formatted")
    filters = [line for line in buf.getvalue().splitlines() if "PartitionFilters" in line]
    assert filters and all(">= 7)" in f and "<= 7)" in f for f in filters), filters
    assert [r.visit_id for r in stored_old.collect()] == [far]
    assert [r.site_code for r in new.collect()] == [2]


def test_each_id_range_gets_one_file(spark, tmp_path):
    visits = spark.range(0, 20 << S.ID_RANGE_BITS, 1 << 17, 8).select(
        F.shuffle(F.array("id"))[0].alias("visit_id"), *[F.lit(None).cast(f.dataType).alias(f.name) for f in PATIENT_VISITS[1:6]],
        F.lit(T(2024, 1, 1)).cast("timestamp_ntz").alias("date_imported"))
    S.apply_current_visits_batch(ParquetTarget(str(tmp_path)), "cur", visits, 0)
    assert len(list(tmp_path.glob("cur/batches/batch=0/id_range=*/*.parquet"))) == 20


def test_a_running_stream_keeps_few_snapshots(spark, tmp_path):
    """Seven arrivals taken one by one; the table still holds the latest of all."""
    for day in range(1, 8):
        (spark.createDataFrame([(day, 1, 5, T(2024, 1, day), "S", None, T(2024, 2, 1))], PATIENT_VISITS).coalesce(1)
         .write.mode("append").parquet(str(tmp_path / "in")))
    target = ParquetTarget(str(tmp_path / "wh"))
    arriving = S.read_stream(spark, str(tmp_path / "in"), PATIENT_VISITS, max_files_per_trigger=1)
    S.stream_latest_visit_per_site(arriving, target, str(tmp_path / "ckpt")).awaitTermination()
    assert len(target._snapshots(spark, "latest_visit_per_site")) == S.KEPT_SNAPSHOTS
    assert [tuple(r) for r in target.read(spark, "latest_visit_per_site").collect()] == [(5, T(2024, 1, 7))]


def test_day_counts_over_many_restarts_match_batch(spark, tmp_path, odd):
    visits = read_table(spark, odd, "patient_visits")
    target = _run_batches(spark, tmp_path, _batches(visits, 5), S.stream_daily_visit_counts, PATIENT_VISITS)
    assert _same(S.read_current_visits(spark, target), current_versions(visits))
    assert _same(S.read_daily_visit_counts(spark, target), site_visit_days(visits))
    # Anyone can read the stored rows: plain Parquet with the batch as a column.
    stored = spark.read.parquet(target.batches_path("current_visits"))
    assert [r.batch for r in stored.select("batch").distinct().orderBy("batch").collect()] == [0, 1, 2, 3, 4]


def test_silence_alerts_across_restarts(spark, tmp_path):
    """Uploads made up for three sites, some arriving late; a restart after every batch."""
    from dimloom.streaming.alerts import read_alert_log, stream_silence_alerts

    D = dt.date
    batches = [[(1, D(2024, 1, 1)), (2, D(2024, 1, 1)), (2, D(2024, 5, 20)), (3, D(2024, 5, 30))],
               [(1, D(2024, 5, 25)), (1, D(2024, 1, 1))],                                  # site 1 is back
               [(2, D(2024, 3, 1)), (1, D(2025, 1, 1)), (None, D(2024, 1, 1))],            # splits the silence of site 2
               [(1, D(2024, 1, 1 + 29)), (1, D(2024, 2, 28)), (1, D(2024, 3, 28)), (1, D(2024, 4, 26))]]  # there was none at site 1
    frames = [spark.createDataFrame([(i, site, dt.datetime(d.year, d.month, d.day, 12), "A", "1", "Full", 1) for i, (site, d) in enumerate(b)],
                                    UPLOAD_MANIFESTS) for b in batches]
    target = _run_batches(spark, tmp_path, frames, lambda s, t, c: stream_silence_alerts(s, t, c, D(2024, 6, 15)), UPLOAD_MANIFESTS)
    assert {tuple(r) for r in target.read(spark, "site_silences").collect()} == {
        (2, D(2024, 1, 1), D(2024, 2, 1), D(2024, 3, 1)), (2, D(2024, 3, 1), D(2024, 4, 1), D(2024, 5, 20))}
    log = sorted((r.site_code, r.silent_since, r.change, r.resumed_day) for r in read_alert_log(spark, target).collect() if r.site_code == 1)
    assert log == [(1, D(2024, 1, 1), "raised", None), (1, D(2024, 1, 1), "resumed", D(2024, 5, 25)), (1, D(2024, 1, 1), "withdrawn", None)]
    changes = [r.change for r in read_alert_log(spark, target).where("site_code = 2").collect()]
    assert sorted(changes) == ["raised", "raised", "resumed"]
