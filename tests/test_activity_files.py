"""Importing single-activity files, saving every week, and readings written as real numbers; all made up."""

import json
import os

import pyarrow as pa
import pyarrow.parquet
import pytest

from tests.compare import rows_of_spark
from tests.fixtures import activities, samples
from wattweek.plans import reports, tables, week_archive
from wattweek.sources.activity_files import import_activity_files


def write_samples(root, activity_id, **channels):
    folder = os.path.join(root, f"activity_id={activity_id}")
    os.makedirs(folder)
    pyarrow.parquet.write_table(pa.table(channels), os.path.join(folder, "part.parquet"))


def test_import_of_mixed_files(spark, scratch_dir):
    records, series = os.path.join(scratch_dir, "records"), os.path.join(scratch_dir, "series")
    os.makedirs(records)
    for row in activities(spark).limit(2).collect():
        record = row.asDict(recursive=True) | {"start_date": "2024-01-08T00:00:00Z", "name": " Tour é\U0001f6b4"}
        with open(os.path.join(records, f"{row.id}.json"), "w") as file:
            json.dump(record, file)
    write_samples(series, 1, time=[0, 1, 1], watts=[100.0, None, 150.0], distance=[0.0, 1.5, 1.5])
    write_samples(series, 2, time=[0, 1], watts=[7, 8], heartrate=[120.0, 121.0])
    write_samples(series, 3_000_000_001, time=[5])
    out = os.path.join(scratch_dir, "out")
    targets = tables.table_path(out, tables.ACTIVITIES), tables.table_path(out, tables.SAMPLES)
    got = {r.activity_id: tuple(r)[2:] for r in import_activity_files(spark, records, series, *targets).collect()}
    assert got[1] == (" Tour é\U0001f6b4", 50.0, 3, 250, None)
    assert got[2][2:] == (2, 15, 241) and got[3_000_000_001] == (None, None, 1, None, None)
    assert tables.samples(spark, out).where("activity_id = 1").agg({"distance": "sum"}).first()[0] == 3.0
    assert reports.weekly_energy(tables.activities(spark, out)).first().energy == 150.5


def test_values_that_cannot_be_kept_stop_the_import(spark, scratch_dir):
    write_samples(os.path.join(scratch_dir, "s"), 1, time=[0], watts=[100.5])
    with pytest.raises(Exception, match="cannot keep"):
        import_activity_files(spark, scratch_dir + "/none", scratch_dir + "/s", scratch_dir + "/a", scratch_dir + "/b")


def test_published_weeks_follow_the_data(spark, scratch_dir):
    acts, rides = activities(spark), samples(spark)
    first = week_archive.publish_week_distributions(spark, rides, acts, scratch_dir)
    assert rows_of_spark(first) == rows_of_spark(week_archive.all_week_distributions(rides, acts))
    weeks = [str(r.week_start) for r in week_archive.saved_weeks(spark, scratch_dir).collect()]
    assert weeks == ["2024-01-15", "2024-01-08", "2024-01-01"]
    for week in weeks:
        saved = week_archive.saved_distributions(spark, scratch_dir, week).drop("week_start")
        assert rows_of_spark(saved) == rows_of_spark(reports.week_distributions_for_week(rides, acts, week))
    fewer = acts.where("id <> 1")
    week_archive.publish_week_distributions(spark, rides, fewer, scratch_dir)
    assert "2024-01-01" not in [str(r.week_start) for r in week_archive.saved_weeks(spark, scratch_dir).collect()]
