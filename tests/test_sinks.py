"""Round trips through the sample store, merging channel sets and the week layout."""

from pyspark.sql import functions as F

from tests import fixtures
from wattweek.operators.union import merge_channel_sets
from wattweek.plans.ingest import sample_store_summary
from wattweek.plans.stages import relayout_samples_by_week
from wattweek.sources.sinks import write_samples, write_series
from wattweek.sources.store import scan_activities, scan_samples


def test_write_samples_replaces_only_batch_activities(spark, scratch_dir):
    path = scratch_dir + "/samples"
    write_samples(fixtures.samples(spark), path)
    write_samples(fixtures.samples(spark, [(2, 0, 5, 5), (2, 0, 5, 5)]), path)
    got = {r.activity_id: r.rows for r in sample_store_summary(scan_samples(spark, path)).collect()}
    assert got == {1: 2, 2: 2, 3: 2, 4: 1, 99: 1}
    assert scan_samples(spark, path).schema == fixtures.samples(spark).schema


def test_missing_store_reads_empty(spark, scratch_dir):
    assert scan_samples(spark, scratch_dir + "/nothing").count() == 0
    assert scan_activities(spark, scratch_dir + "/nothing").count() == 0


def test_merge_channel_sets_widens_and_fills(spark):
    stored = fixtures.samples(spark, [(1, 0, 100, 90), (1, 0, 100, 90)])
    other = spark.createDataFrame([(1, 0, 99.5)], "activity_id bigint, time bigint, watts double")
    out = merge_channel_sets([stored, other])
    assert dict(out.dtypes)["watts"] == "double"
    assert sorted(r.watts for r in out.collect()) == [99.5, 100.0, 100.0]
    assert out.where(F.col("heartrate").isNull()).count() == 1


def test_relayout_keeps_every_row_and_is_idempotent(spark, scratch_dir):
    s, a = fixtures.samples(spark), fixtures.activities(spark)
    target = scratch_dir + "/by_week"
    first = {(r.start_week, r.activity_id): r.rows for r in relayout_samples_by_week(spark, s, a, target).collect()}
    second = {(r.start_week, r.activity_id): r.rows for r in relayout_samples_by_week(spark, s, a, target).collect()}
    assert first == second
    assert sum(first.values()) == s.count()
    assert first[(None, 99)] == 1


def test_series_keeps_nulls(spark, scratch_dir):
    df = spark.createDataFrame([("2024-01-01", None)], "week_start string, energy double")
    write_series(df, scratch_dir + "/series")
    text = spark.read.text(scratch_dir + "/series").first()[0]
    assert '"energy":null' in text


def test_activity_store_json_round_trip_keeps_nulls(spark, scratch_dir):
    from wattweek.sources.sinks import append_activities

    acts = fixtures.activities(spark)
    append_activities(acts, scratch_dir + "/acts", "json")
    text = spark.read.text(scratch_dir + "/acts").collect()
    assert all('"hide_from_home":null' in r[0] for r in text)
    assert any('"start_date":"2024-01-08T00:00:00' in r[0] and 'Z"' in r[0] for r in text)
    back = scan_activities(spark, scratch_dir + "/acts", "json")
    assert back.schema.simpleString() == acts.schema.simpleString()
    assert sorted(back.collect(), key=lambda r: r.id) == sorted(acts.collect(), key=lambda r: r.id)


def test_relayout_merges_into_existing_week(spark, scratch_dir):
    s, a = fixtures.samples(spark), fixtures.activities(spark)
    target = scratch_dir + "/by_week"
    relayout_samples_by_week(spark, s.where("activity_id = 2"), a, target)
    out = {
        (r.start_week.isoformat(), r.activity_id): r.rows
        for r in relayout_samples_by_week(spark, s.where("activity_id = 3"), a, target).collect()
    }
    # Activities 2 and 3 both start in the week of 2024-01-08.
    assert out == {("2024-01-08", 2): 5, ("2024-01-08", 3): 2}
