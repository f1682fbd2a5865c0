"""Feed parsing, payload decoding and the incremental sync on made-up records."""

import json

from pyspark.sql import functions as F

from tests import fixtures
from wattweek.plans import ingest, tables
from wattweek.sources import feed as feed_mod
from wattweek.sources.sinks import write_samples
from wattweek.sources.store import scan_activities, scan_samples


def record(i, start="2024-02-01T10:00:00Z", name="Ride", kj=100.0, athlete=7):
    """A made-up activity record as the upstream API would list it."""
    return json.dumps(
        {"id": i, "athlete": {"id": athlete, "resource_state": 1}, "start_date": start,
         "name": name, "kilojoules": kj, "device_watts": True, "private": False,
         "moving_time": 60, "elapsed_time": 70, "hide_from_home": None}
    )


def feed_rows(spark, rows):
    return spark.createDataFrame(rows, "received_at timestamp, athlete_id bigint, record string")


def test_parse_and_quarantine(spark):
    import datetime as dt

    t = dt.datetime(2024, 2, 2)
    # Made-up listing rows: repeats, a null start, a non-ISO start, truncated
    # JSON, a non-object, a record without id and non-ASCII text.
    rows = [
        (t, 7, record(10)),
        (t, 7, record(10)),
        (t, 7, record(11, start=None)),
        (t, 7, record(12, start="2024-02-01 10:00:00")),
        (t, 7, record(13)[:40]),
        (t, 7, "[1, 2]"),
        (t, 7, json.dumps({"start_date": "2024-02-01T10:00:00Z"})),
        (t, 7, record(14, name="  Émile 🚴 ")),
    ]
    good, bad = feed_mod.parse_activity_feed(feed_rows(spark, rows))
    assert sorted(r.id for r in good.collect()) == [10, 10, 14]
    assert [r.name for r in good.where("id = 14").collect()] == ["  Émile 🚴 "]
    reasons = sorted(r.reason for r in bad.collect())
    assert reasons == ["bad_json", "bad_json", "missing_id", "missing_start_date", "missing_start_date"]
    status = feed_mod.feed_validation(feed_rows(spark, rows))
    assert sorted(r.status for r in status.where("id = 10").collect()) == ["duplicate", "ok"]


def test_latest_version_wins_with_text_tiebreak(spark):
    import datetime as dt

    t1, t2 = dt.datetime(2024, 2, 2), dt.datetime(2024, 2, 3)
    rows = [(t1, 7, record(10, name="a")), (t2, 7, record(10, name="b")), (t2, 7, record(10, name="c"))]
    out = feed_mod.dedupe_activity_feed(feed_rows(spark, rows)).collect()
    assert [(r.id, r.name, r.versions) for r in out] == [(10, "c", 3)]


def payload(**channels):
    """A made-up channel payload."""
    return json.dumps({k: {"data": v, "series_type": "time"} for k, v in channels.items()})


def _store(spark, root):
    fixtures.activities(spark).write.parquet(tables.table_path(root, "activities"))
    write_samples(fixtures.samples(spark), tables.table_path(root, "samples"))


def test_incremental_sync_is_idempotent_and_restartable(spark, scratch_dir):
    import datetime as dt

    _store(spark, scratch_dir)
    t = dt.datetime(2024, 2, 2)
    feed = feed_rows(spark, [
        (t, 7, record(20, start="2024-01-20T10:00:00Z")),
        (t, 7, record(21, start="2024-01-21T10:00:00Z")),
        (t, 7, record(22, start="2024-01-22T10:00:00Z")),
        (t, 7, record(5, start="2024-01-02T10:00:00Z")),
    ])
    payloads = spark.createDataFrame(
        [(20, t, payload(time=[0, 1, 2], watts=[1, 2, 3])),
         (21, t, payload(time=[0, 1], watts=[1])),
         (22, t, "{}")],
        "activity_id bigint, received_at timestamp, payload string",
    )
    # A stopped earlier run left samples of activity 20 without its record.
    write_samples(fixtures.samples(spark, [(20, 9, 9, 9)]), tables.table_path(scratch_dir, "samples"))
    out = ingest.incremental_sync(spark, scratch_dir, feed, payloads).collect()
    assert sorted((r.activity_id, r.sample_rows) for r in out) == [(20, 3), (22, 0)]
    again = ingest.incremental_sync(spark, scratch_dir, feed, payloads).collect()
    assert again == []
    acts = scan_activities(spark, tables.table_path(scratch_dir, "activities"))
    assert sorted(r.id for r in acts.collect()) == [1, 2, 3, 4, 20, 22]
    samples = scan_samples(spark, tables.table_path(scratch_dir, "samples"))
    assert sorted(r.time for r in samples.where("activity_id = 20").collect()) == [0, 1, 2]
    assert samples.count() == len(fixtures.SAMPLE_ROWS) + 3


def test_upsert_replaces_changed_records_once(spark, scratch_dir):
    import datetime as dt

    fixtures.activities(spark).write.parquet(tables.table_path(scratch_dir, "activities"))
    t = dt.datetime(2024, 2, 2)
    stored = scan_activities(spark, tables.table_path(scratch_dir, "activities"))
    first = stored.where("id = 2").select(F.to_json(F.struct(*stored.columns))).first()[0]
    edited = json.loads(first)
    edited["name"] = "Renamed"
    edited["start_date"] = "2024-01-08T00:00:00Z"
    feed = feed_rows(spark, [(t, 7, json.dumps(edited)), (t, 7, record(77))])
    out = {r.id: (r.name, r.changed) for r in ingest.upsert_activity_records(spark, scratch_dir, feed).collect()}
    assert out[2] == ("Renamed", True) and 77 not in out
    assert not any(v[1] for k, v in out.items() if k != 2)
    rerun = ingest.upsert_activity_records(spark, scratch_dir, feed).collect()
    assert not any(r.changed for r in rerun)


def test_daily_refresh_skips_unchanged_reports(spark, scratch_dir):
    import datetime as dt

    from wattweek.plans.stages import daily_refresh

    _store(spark, scratch_dir)
    t = dt.datetime(2024, 2, 2)
    feed = feed_rows(spark, [(t, 7, record(20, start="2024-01-20T10:00:00Z"))])
    payloads = spark.createDataFrame(
        [(20, t, payload(time=[0, 1, 2], watts=[150, 200, 400]))],
        "activity_id bigint, received_at timestamp, payload string",
    )
    reports_dir = scratch_dir + "/reports"
    first = dict(daily_refresh(spark, scratch_dir, feed, payloads, reports_dir).collect())
    assert first["sync"] == 1 and first["latest_week"] > 0
    written = spark.read.parquet(reports_dir + "/weekly_energy").inputFiles()
    second = dict(daily_refresh(spark, scratch_dir, feed, payloads, reports_dir).collect())
    assert second["sync"] == 0
    assert {k: v for k, v in second.items() if k != "sync"} == {k: v for k, v in first.items() if k != "sync"}
    assert spark.read.parquet(reports_dir + "/weekly_energy").inputFiles() == written


def test_stopped_replace_is_finished_by_the_next_run(spark, scratch_dir):
    from wattweek.plans.ingest import _write_journal, finish_pending_replace

    fixtures.activities(spark).write.parquet(tables.table_path(scratch_dir, "activities"))
    staged = scratch_dir + "/staged"
    fixtures.activities(spark).where("id <> 4").write.parquet(staged)
    # A run that recorded its replace and then stopped before overwriting.
    _write_journal(spark, scratch_dir, staged, "pending")
    assert finish_pending_replace(spark, scratch_dir)
    ids = sorted(r.id for r in scan_activities(spark, tables.table_path(scratch_dir, "activities")).collect())
    assert ids == [1, 2, 3]
    assert not finish_pending_replace(spark, scratch_dir)


def test_missed_late_uploads_and_cursor_listing(spark):
    import datetime as dt

    from wattweek.plans.ingest import activities_after, missed_late_uploads

    acts = fixtures.activities(spark)
    t = dt.datetime(2024, 1, 20, 12, 0)
    feed = feed_rows(spark, [
        (t, 7, record(40, start="2024-01-10T12:00:00Z")),
        (t, 7, record(41, start="2024-01-18T12:00:00Z")),
        (t, 7, record(2)),
    ])
    late = {r.id: r.lag_hours for r in missed_late_uploads(acts, feed).collect()}
    assert late == {40: 240.0}
    # Stored ids are not excluded from the listing: id 2 is relisted with a
    # start after the cursor.
    after = sorted(r.id for r in activities_after(acts, feed).collect())
    assert after == [2, 41]


def test_energy_reconciliation_ratio(spark):
    from wattweek.operators.quality import energy_reconciliation

    acts = fixtures.activities(spark).withColumn(
        "kilojoules", F.when(F.col("id") == 3, F.lit(0.0)).otherwise(F.col("kilojoules"))
    )
    got = {r.id: (r.sample_kj, r.ratio) for r in energy_reconciliation(fixtures.samples(spark), acts).collect()}
    assert got[1] == (0.2, 0.2 / 50.0)
    assert got[3] == (0.2, None)
    assert 4 not in got


def test_failed_sync_leaves_reports_untouched(spark, scratch_dir):
    import datetime as dt

    import pytest

    from wattweek.plans.stages import daily_refresh

    _store(spark, scratch_dir)
    t = dt.datetime(2024, 2, 2)
    feed = feed_rows(spark, [(t, 7, record(20, start="2024-01-20T10:00:00Z"))])
    payloads = spark.createDataFrame(
        [(20, t, payload(time=[0, 1], watts=[150, 200]))],
        "activity_id bigint, received_at timestamp, payload string",
    )
    reports_dir = scratch_dir + "/reports"
    daily_refresh(spark, scratch_dir, feed, payloads, reports_dir).collect()
    before = {n: sorted(spark.read.parquet(f"{reports_dir}/{n}").inputFiles())
              for n in ("weekly_energy", "weekly_distributions", "latest_week")}
    # A landed listing that fails while it is read, made up for the test.
    broken = feed.withColumn("record", F.raise_error(F.lit("listing unreadable")).cast("string"))
    with pytest.raises(Exception):
        daily_refresh(spark, scratch_dir, broken, payloads, reports_dir)
    after = {n: sorted(spark.read.parquet(f"{reports_dir}/{n}").inputFiles()) for n in before}
    assert after == before


def test_sync_clears_stale_samples_and_quarantines_once(spark, scratch_dir):
    import datetime as dt

    _store(spark, scratch_dir)
    t = dt.datetime(2024, 2, 2)
    feed = feed_rows(spark, [(t, 7, record(i, start=f"2024-01-{i}T10:00:00Z")) for i in (20, 21)])
    payloads = spark.createDataFrame(
        [(20, t, "{}"), (21, t, payload(time=[0, 1], watts=[1]))],
        "activity_id bigint, received_at timestamp, payload string",
    )
    # A stopped earlier run left samples of an activity whose payload is now empty.
    write_samples(fixtures.samples(spark, [(20, 9, 9, 9)]), tables.table_path(scratch_dir, "samples"))
    for _ in range(2):
        ingest.incremental_sync(spark, scratch_dir, feed, payloads)
    samples = scan_samples(spark, tables.table_path(scratch_dir, "samples"))
    assert samples.where("activity_id = 20").count() == 0
    assert samples.count() == len(fixtures.SAMPLE_ROWS)
    assert spark.read.parquet(scratch_dir + "/_quarantine/payloads").count() == 1


def test_sync_settles_a_stopped_replace_first(spark, scratch_dir):
    import datetime as dt

    _store(spark, scratch_dir)
    staged = scratch_dir + "/staged"
    fixtures.activities(spark).write.parquet(staged)
    ingest._write_journal(spark, scratch_dir, staged, "pending")
    t = dt.datetime(2024, 2, 2)
    feed = feed_rows(spark, [(t, 7, record(22, start="2024-01-22T10:00:00Z"))])
    payloads = spark.createDataFrame([], "activity_id bigint, received_at timestamp, payload string")
    assert ingest.incremental_sync(spark, scratch_dir, feed, payloads).count() == 1
    assert 22 in {r.id for r in ingest.upsert_activity_records(spark, scratch_dir, feed).collect()}


def test_missing_landed_tables_raise(spark, scratch_dir):
    import pytest
    from pyspark.errors import AnalysisException

    for read in (tables.feed, tables.payloads):
        with pytest.raises(AnalysisException):
            read(spark, scratch_dir)


def test_refresh_reruns_reports_for_another_instant(spark, scratch_dir):
    from wattweek.plans.stages import daily_refresh

    _store(spark, scratch_dir)
    feed = spark.createDataFrame([], "received_at timestamp, athlete_id bigint, record string")
    payloads = spark.createDataFrame([], "activity_id bigint, received_at timestamp, payload string")
    out = scratch_dir + "/reports"
    first = dict(daily_refresh(spark, scratch_dir, feed, payloads, out, "2024-02-01T00:00:00Z").collect())
    later = dict(daily_refresh(spark, scratch_dir, feed, payloads, out, "2030-01-01T00:00:00Z").collect())
    assert first["weekly_distributions"] > 0
    assert later["weekly_distributions"] == later["latest_week"] == 0


def test_relayout_moves_an_orphan_whose_record_arrives(spark, scratch_dir):
    from wattweek.plans.stages import relayout_samples_by_week
    from wattweek.sources.store import scan_samples_by_week

    samples, activities = fixtures.samples(spark).where("activity_id in (1, 2)"), fixtures.activities(spark)
    for known in ("id = 1", "id in (1, 2)", "id in (1, 2)"):
        relayout_samples_by_week(spark, samples, activities.where(known), scratch_dir + "/weeks")
        assert scan_samples_by_week(spark, scratch_dir + "/weeks").count() == samples.count()
    assert scan_samples_by_week(spark, scratch_dir + "/weeks").where("start_week is null").count() == 0


def test_jobs_write_what_they_set_aside(spark, scratch_dir):
    import datetime as dt

    from wattweek.plans import jobs

    t = dt.datetime(2024, 2, 2)
    # Made-up landed rows, one of each table unusable.
    feed_rows(spark, [(t, 7, record(10)), (t, 7, "{broken")]).write.parquet(tables.table_path(scratch_dir, tables.FEED))
    rows = [(10, t, payload(time=[0, 1], watts=[5, 6])), (11, t, payload(time=[0, 1], watts=[5]))]
    landed = spark.createDataFrame(rows, "activity_id bigint, received_at timestamp, payload string")
    landed.write.parquet(tables.table_path(scratch_dir, tables.PAYLOADS))
    aside = {name: f"{scratch_dir}/aside/{name}" for name in ("feed", "channels", "payloads")}
    assert jobs.parse_activity_feed(spark, scratch_dir, aside["feed"]).count() == 1
    assert jobs.channels_to_samples(spark, scratch_dir, aside["channels"]).count() == 2
    assert jobs.validate_channel_payloads(spark, scratch_dir, aside["payloads"]).count() == 2
    read = {name: spark.read.parquet(path).collect() for name, path in aside.items()}
    assert [(r.record, r.reason) for r in read["feed"]] == [("{broken", "bad_json")]
    assert [(r.activity_id, r.status, r.time_length) for r in read["channels"]] == [(11, "unequal_lengths", 2)]
    assert [(r.activity_id, r.payload, r.status) for r in read["payloads"]] == [(11, rows[1][2], "unequal_lengths")]


def test_a_json_activity_store_serves_reports_and_ingest(spark, scratch_dir):
    import datetime as dt

    from wattweek.plans import jobs
    from wattweek.sources.sinks import append_activities

    stores = {fmt: f"{scratch_dir}/{fmt}" for fmt in ("parquet", "json")}
    t = dt.datetime(2024, 3, 1)
    # Made-up listing: an edit of a stored activity and a new one with a payload.
    feed = feed_rows(spark, [(t, 7, record(2, name="Renamed")), (t, 7, record(50, start="2024-02-05T08:00:00.123456Z"))])
    landed = spark.createDataFrame([(50, t, payload(time=[0], watts=[5]))], "activity_id bigint, received_at timestamp, payload string")
    found = {}
    for fmt, store in stores.items():
        for one in range(1, 5):  # one file per activity
            append_activities(fixtures.activities(spark).where(F.col("id") == one).coalesce(1), f"{store}/activities.{fmt}", fmt)
        write_samples(fixtures.samples(spark), tables.table_path(store, tables.SAMPLES))
        assert ingest.incremental_sync(spark, store, feed, landed).count() == 1
        ingest.upsert_activity_records(spark, store, feed)
        records = tables.activities(spark, store).select("id", "name", "start_date").collect()
        found[fmt] = sorted(map(tuple, records)), sorted(jobs.weekly_distributions(spark, store).collect(), key=repr)
    assert found["json"] == found["parquet"]
    assert (2, "Renamed") in {r[:2] for r in found["json"][0]}
    assert tables.activity_store(spark, stores["json"])[1] == "json"
