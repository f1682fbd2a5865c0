"""Streaming jobs give the batch result, also after a restart from the checkpoint."""

import glob
import os
import shutil
import uuid

from pyspark.sql import functions as F

from tests import fixtures
from tests.compare import rows_of_spark
from wattweek.plans import reports
from wattweek.streaming import jobs


def land(df, path):
    """Place ``df`` as one Parquet file at ``path``, as an upstream writer would."""
    tmp = f"{path}.{uuid.uuid4().hex}.tmp"
    df.coalesce(1).write.parquet(tmp)
    shutil.copyfile(glob.glob(tmp + "/part-*.parquet")[0], path)


def _landing(spark, root):
    land(fixtures.activities(spark), root + "/landing/activities-1.parquet")
    land(fixtures.samples(spark), root + "/landing/samples-1.parquet")


def test_weekly_rollup_equals_batch_and_survives_restart(spark, scratch_dir):
    _landing(spark, scratch_dir)
    landing, out, ckpt = scratch_dir + "/landing", scratch_dir + "/out", scratch_dir + "/ckpt"
    jobs.stream_weekly_rollup(spark, landing, out, ckpt, "activities-*.parquet", "samples-*.parquet")
    first = rows_of_spark(jobs.weekly_rollup_result(spark, out))
    energy = {(r[1], r[4]) for r in first if r[0] == "energy"}
    batch = {(r.week_start, r.energy) for r in reports.weekly_energy(fixtures.activities(spark)).collect()}
    assert energy == batch
    power = sorted((r[1], r[2], r[3]) for r in first if r[0] == "power")
    want = sorted(
        (r.week_start, r.power_zone_index, r.seconds)
        for r in reports.weekly_power_zones(fixtures.samples(spark), fixtures.activities(spark), None, None).collect()
    )
    assert power == want
    # New samples of activity 3 land after a restart from the same checkpoint.
    land(fixtures.samples(spark, [(3, 2, 500, 100)]), landing + "/samples-2.parquet")
    jobs.stream_weekly_rollup(spark, landing, out, ckpt, "activities-*.parquet", "samples-*.parquet")
    after = rows_of_spark(jobs.weekly_rollup_result(spark, out))
    assert after == batch_rollup(spark, fixtures.samples(spark, fixtures.SAMPLE_ROWS + [(3, 2, 500, 100)]))
    assert first == batch_rollup(spark, fixtures.samples(spark))


def batch_rollup(spark, samples):
    acts = fixtures.activities(spark)
    out = [("energy", r.week_start, None, None, r.energy) for r in reports.weekly_energy(acts).collect()]
    for series, build, col in (("power", reports.weekly_power_zones, "power_zone_index"),
                               ("heartrate", reports.weekly_hr_zones, "hr_zone_index")):
        out += [(series, r.week_start, r[col], r.seconds, None) for r in build(samples, acts, None, None).collect()]
    return sorted(out, key=repr)


def test_enriched_stream_waits_for_record(spark, scratch_dir):
    landing, out, ckpt = scratch_dir + "/landing", scratch_dir + "/out", scratch_dir + "/ckpt"
    land(fixtures.samples(spark), landing + "/samples-1.parquet")
    land(fixtures.activities(spark).where("id <> 3"), landing + "/activities-1.parquet")
    jobs.stream_enriched_samples(spark, landing, out, ckpt, "activities-*.parquet", "samples-*.parquet")
    assert jobs.enriched_stream_result(spark, out).count() == 8
    land(fixtures.activities(spark).where("id = 3"), landing + "/activities-2.parquet")
    jobs.stream_enriched_samples(spark, landing, out, ckpt, "activities-*.parquet", "samples-*.parquet")
    jobs.stream_enriched_samples(spark, landing, out, ckpt, "activities-*.parquet", "samples-*.parquet")
    assert jobs.enriched_stream_result(spark, out).count() == 10
    # A later samples file of an activity whose record is already there.
    land(fixtures.samples(spark, [(3, 2, 500, 100)]), landing + "/samples-2.parquet")
    jobs.stream_enriched_samples(spark, landing, out, ckpt, "activities-*.parquet", "samples-*.parquet")
    result = jobs.enriched_stream_result(spark, out)
    assert result.count() == 11
    assert result.where("activity_id = 3 and time = 2").first().power_zone_index == 7


def test_rollup_counts_each_sample_once_over_one_file_batches(spark, scratch_dir):
    landing, out, ckpt = scratch_dir + "/landing", scratch_dir + "/out", scratch_dir + "/ckpt"
    land(fixtures.activities(spark), landing + "/activities-1.parquet")
    land(fixtures.samples(spark).where("activity_id <> 3"), landing + "/samples-1.parquet")
    land(fixtures.samples(spark).where("activity_id = 3"), landing + "/samples-2.parquet")
    # One file per micro-batch: the record comes before some of its samples.
    jobs.stream_weekly_rollup(
        spark, landing, out, ckpt, "activities-*.parquet", "samples-*.parquet",
        max_files_per_trigger=1,
    )
    got = rows_of_spark(jobs.weekly_rollup_result(spark, out))
    assert got == batch_rollup(spark, fixtures.samples(spark))


def _feed_frame(spark, rows):
    return spark.createDataFrame(rows, "received_at timestamp, athlete_id bigint, record string")


def _payload_frame(spark, rows):
    return spark.createDataFrame(rows, "activity_id bigint, received_at timestamp, payload string")


def test_feed_validation_marks_duplicates_across_batches(spark, scratch_dir):
    import datetime as dt

    from tests.test_ingest import record

    landing, out, ckpt = scratch_dir + "/landing", scratch_dir + "/out", scratch_dir + "/ckpt"
    t = dt.datetime(2024, 2, 2)
    # Made-up listing rows, including deliberately broken JSON text.
    land(_feed_frame(spark, [(t, 7, record(10)), (t, 7, "{broken")]), landing + "/activity_feed-1.parquet")
    jobs.stream_feed_validation(spark, landing, out, ckpt)
    land(_feed_frame(spark, [(t, 7, record(10)), (t, 7, record(11, start=None))]), landing + "/activity_feed-2.parquet")
    jobs.stream_feed_validation(spark, landing, out, ckpt)
    jobs.stream_feed_validation(spark, landing, out, ckpt)
    got = sorted(((r.id, r.status) for r in jobs.feed_validation_result(spark, out).collect()), key=repr)
    want = [(10, "ok"), (10, "duplicate"), (None, "bad_json"), (11, "missing_start_date")]
    assert got == sorted(want, key=repr)
    assert spark.read.parquet(out + "/valid").count() == 1


def test_stream_ingest_waits_for_payload_and_restarts_cleanly(spark, scratch_dir):
    import datetime as dt

    from tests.test_ingest import payload, record
    from wattweek.plans import tables
    from wattweek.sources.sinks import write_samples
    from wattweek.sources.store import scan_activities, scan_samples

    store = scratch_dir + "/store"
    fixtures.activities(spark).write.parquet(tables.table_path(store, "activities"))
    write_samples(fixtures.samples(spark), tables.table_path(store, "samples"))
    landing, out, ckpt = scratch_dir + "/landing", scratch_dir + "/out", scratch_dir + "/ckpt"
    t = dt.datetime(2024, 3, 1)
    # A late upload (starts before the newest stored activity) and two new ones.
    land(_feed_frame(spark, [
        (t, 7, record(30, start="2024-01-03T10:00:00Z")),
        (t, 7, record(31, start="2024-02-20T10:00:00Z")),
        (t, 7, record(32, start="2024-02-21T10:00:00Z")),
        (t, 7, record(2)),
        # Made-up truncated listing text.
        (t, 7, record(33)[:25]),
    ]), landing + "/activity_feed-1.parquet")
    land(_payload_frame(spark, [
        (30, t, payload(time=[0, 1], watts=[5, 6])),
        (32, t, payload(time=[0, 1], watts=[5])),
    ]), landing + "/stream_payloads-1.parquet")
    jobs.stream_ingest(spark, landing, store, out, ckpt)
    first = sorted((r.activity_id, r.sample_rows) for r in jobs.ingest_result(spark, out).collect())
    assert first == [(30, 2)]
    # A batch that appended the record of 31 and stopped before listing it.
    from wattweek.sources.feed import current_records
    from wattweek.sources.sinks import append_activities

    stopped = current_records(_feed_frame(spark, [(t, 7, record(31, start="2024-02-20T10:00:00Z"))]))
    append_activities(stopped, tables.table_path(store, "activities"))
    land(_payload_frame(spark, [(31, t, payload(time=[0, 1, 2], watts=[1, 2, 3]))]), landing + "/stream_payloads-2.parquet")
    jobs.stream_ingest(spark, landing, store, out, ckpt)
    jobs.stream_ingest(spark, landing, store, out, ckpt)
    got = sorted((r.activity_id, r.sample_rows) for r in jobs.ingest_result(spark, out).collect())
    assert got == [(30, 2), (31, 3)]
    ids = sorted(r.id for r in scan_activities(spark, tables.table_path(store, "activities")).collect())
    assert ids == [1, 2, 3, 4, 30, 31]
    samples = scan_samples(spark, tables.table_path(store, "samples"))
    assert samples.where("activity_id in (30, 31)").count() == 5
    assert spark.read.parquet(out + "/quarantine").select("activity_id").collect()[0][0] == 32
    reasons = [r.reason for r in spark.read.parquet(out + "/quarantine_records").collect()]
    assert reasons == ["bad_json"]


def test_rollup_over_many_small_batches_equals_batch(spark, scratch_dir):
    landing, out, ckpt = scratch_dir + "/landing", scratch_dir + "/out", scratch_dir + "/ckpt"
    s = fixtures.samples(spark)
    land(s.where("activity_id in (1, 99)"), landing + "/samples-1.parquet")
    land(fixtures.activities(spark).where("id in (1, 2)"), landing + "/activities-1.parquet")
    land(s.where("activity_id = 2 and time < 60"), landing + "/samples-2.parquet")
    land(s.where("activity_id in (3, 4) or (activity_id = 2 and time >= 60)"), landing + "/samples-3.parquet")
    land(fixtures.activities(spark).where("id in (3, 4)"), landing + "/activities-2.parquet")
    jobs.stream_weekly_rollup(
        spark, landing, out, ckpt, "activities-*.parquet", "samples-*.parquet",
        max_files_per_trigger=1,
    )
    assert rows_of_spark(jobs.weekly_rollup_result(spark, out)) == batch_rollup(spark, s)
    state_versions = spark.read.parquet(out + "/weekly_state").select("batch_id").distinct().count()
    assert state_versions >= 3


def test_late_records_find_their_samples_after_the_landed_files_are_gone(spark, scratch_dir):
    landing = scratch_dir + "/landing"
    patterns = ("activities-*.parquet", "samples-*.parquet")
    samples, activities = fixtures.samples(spark), fixtures.activities(spark)
    land(samples, landing + "/samples-1.parquet")
    land(activities.where("id = 1"), landing + "/activities-1.parquet")

    def run():
        for name, job in (("rollup", jobs.stream_weekly_rollup), ("enriched", jobs.stream_enriched_samples)):
            job(spark, landing, f"{scratch_dir}/{name}", f"{scratch_dir}/ckpt-{name}", *patterns)

    run()
    os.remove(landing + "/samples-1.parquet")
    # The record of 1 lands again with other values; the first one stays in force.
    again = activities.where("id = 1").withColumn("kilojoules", F.lit(1e6))
    land(activities.where("id > 1").unionByName(again), landing + "/activities-2.parquet")
    run()
    run()
    assert rows_of_spark(jobs.weekly_rollup_result(spark, scratch_dir + "/rollup")) == batch_rollup(spark, samples)
    want = samples.join(activities.selectExpr("id as activity_id"), "activity_id").count()
    assert jobs.enriched_stream_result(spark, scratch_dir + "/enriched").count() == want


def test_streams_pick_up_what_lands_after_their_start(spark, scratch_dir):
    landing = scratch_dir + "/landing"
    patterns = ("activities-*.parquet", "samples-*.parquet")
    samples, activities = fixtures.samples(spark), fixtures.activities(spark)
    land(activities.where("id < 3"), landing + "/activities-1.parquet")
    land(samples.where("activity_id < 3"), landing + "/samples-1.parquet")
    names = {"rollup": jobs.stream_weekly_rollup, "enriched": jobs.stream_enriched_samples}

    def run(late):
        queries = [
            job(spark, landing, f"{scratch_dir}/{n}", f"{scratch_dir}/ckpt-{n}", *patterns, available_now=False, max_files_per_trigger=1)
            for n, job in names.items()
        ]
        for query in queries:
            query.processAllAvailable()
        for df, name in late:
            land(df, f"{landing}/{name}.parquet")
            for query in queries:
                query.processAllAvailable()
        for query in queries:
            query.stop()

    run([(samples.where("activity_id = 3"), "samples-2"), (activities.where("id = 3"), "activities-2")])
    run([(activities.where("id > 3"), "activities-3"), (samples.where("activity_id > 3"), "samples-3")])
    assert rows_of_spark(jobs.weekly_rollup_result(spark, scratch_dir + "/rollup")) == batch_rollup(spark, samples)
    written = spark.read.parquet(scratch_dir + "/enriched/enriched").select("activity_id", "time", "watts")
    want = samples.join(activities.selectExpr("id as activity_id"), "activity_id").select("activity_id", "time", "watts")
    assert sorted(map(tuple, written.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_ingest_stream_commits_what_lands_after_its_start(spark, scratch_dir):
    import datetime as dt

    from tests.test_ingest import payload, record

    landing, out, ckpt = scratch_dir + "/landing", scratch_dir + "/out", scratch_dir + "/ckpt"
    t = dt.datetime(2024, 3, 1)
    land(_feed_frame(spark, [(t, 7, record(30))]), landing + "/activity_feed-1.parquet")
    land(_payload_frame(spark, [(30, t, payload(time=[0], watts=[5]))]), landing + "/stream_payloads-1.parquet")
    query = jobs.stream_ingest(spark, landing, scratch_dir + "/store", out, ckpt, available_now=False)
    query.processAllAvailable()
    land(_payload_frame(spark, [(31, t, payload(time=[0, 1], watts=[5, 6]))]), landing + "/stream_payloads-2.parquet")
    query.processAllAvailable()
    land(_feed_frame(spark, [(t, 7, record(31))]), landing + "/activity_feed-2.parquet")
    query.processAllAvailable()
    query.stop()
    assert sorted((r.activity_id, r.sample_rows) for r in jobs.ingest_result(spark, out).collect()) == [(30, 1), (31, 2)]


def test_feed_validation_reads_whole_texts_and_offsets(spark, scratch_dir):
    import datetime as dt

    from tests.test_ingest import record

    t = dt.datetime(2024, 2, 2)
    # Made-up listing rows: stray text after an object, two objects, and an offset instead of Z.
    texts = [record(10) + " x", record(11) + "," + record(11), record(12, start="2024-02-01T10:00:00+00:00"), f" {record(13)}\n"]
    land(_feed_frame(spark, [(t, 7, r) for r in texts]), scratch_dir + "/landing/activity_feed-1.parquet")
    jobs.stream_feed_validation(spark, scratch_dir + "/landing", scratch_dir + "/out", scratch_dir + "/ckpt")
    got = sorted((r.status, r.id) for r in jobs.feed_validation_result(spark, scratch_dir + "/out").where("id > 11").collect())
    assert got == [("ok", 12), ("ok", 13)]
    assert jobs.feed_validation_result(spark, scratch_dir + "/out").where("status = 'bad_json'").count() == 2


def test_ingest_stream_follows_the_latest_record_and_payload(spark, scratch_dir):
    import datetime as dt

    from tests.test_ingest import payload, record
    from wattweek.plans import tables

    store, landing = scratch_dir + "/store", scratch_dir + "/landing"
    out, ckpt = scratch_dir + "/out", scratch_dir + "/ckpt"
    fixtures.activities(spark).write.parquet(tables.table_path(store, "activities"))
    first, later = dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 2)
    # Made-up records and payloads: 2 is stored before the stream starts, the others are new.
    ids = (2, 30, 31, 32)
    land(_feed_frame(spark, [(first, 7, record(i)) for i in ids]), landing + "/activity_feed-1.parquet")
    two = payload(time=[0, 1], watts=[5, 6])
    land(_payload_frame(spark, [(i, first, two) for i in ids]), landing + "/stream_payloads-1.parquet")
    jobs.stream_ingest(spark, landing, store, out, ckpt)

    def stored():
        names = {r.id: r.name for r in tables.activities(spark, store).collect()}
        rows = {r.activity_id: r["count"] for r in tables.samples(spark, store).groupBy("activity_id").count().collect()}
        return {i: names[i] for i in names if i > 4}, rows, names[2]

    assert stored() == ({30: "Ride", 31: "Ride", 32: "Ride"}, {30: 2, 31: 2, 32: 2}, None)
    land(_feed_frame(spark, [(later, 7, record(i, name="Renamed")) for i in (2, 30)]), landing + "/activity_feed-2.parquet")
    unequal = payload(time=[0, 1], watts=[5])
    land(_payload_frame(spark, [(31, later, unequal), (32, later, "{}")]), landing + "/stream_payloads-2.parquet")
    jobs.stream_ingest(spark, landing, store, out, ckpt)
    assert stored() == ({30: "Renamed", 32: "Ride"}, {30: 2}, None)
    got = sorted((r.activity_id, r.sample_rows) for r in jobs.ingest_result(spark, out).collect())
    assert got == [(30, 2), (32, 0)]
    # A withdrawn activity comes back with a usable payload.
    land(_payload_frame(spark, [(31, dt.datetime(2024, 3, 3), two)]), landing + "/stream_payloads-3.parquet")
    jobs.stream_ingest(spark, landing, store, out, ckpt)
    assert stored() == ({30: "Renamed", 31: "Ride", 32: "Ride"}, {30: 2, 31: 2}, None)
