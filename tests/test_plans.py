"""Physical plans: no Python in the hot path, filters and columns reach the scan."""

import os

import pytest

from tests.conftest import data_root
from wattweek.operators.bucketed import weekly_zone_seconds
from wattweek.plans import jobs, tables
from wattweek.plans.training import power_hr_curve


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_zone_report_plan(spark):
    root = os.path.join(data_root(), "sf0.01")
    text = plan_text(jobs.weekly_distributions(spark, root))
    assert "PythonUDF" not in text and "BatchEvalPython" not in text
    assert text.count("FileScan parquet") <= 5
    report = plan_text(jobs.weekly_power_zones(spark, root))
    assert "GreaterThanOrEqual(start_date" in report
    assert "ReadSchema: struct<activity_id:bigint,time:bigint,watts:bigint>" in report


def test_week_layout_prunes_folders_and_keeps_results(spark, scratch_dir):
    from tests import fixtures
    from wattweek.plans import reports
    from wattweek.sources.sinks import write_samples_by_week
    from wattweek.sources.store import scan_samples_by_week

    s, a = fixtures.samples(spark), fixtures.activities(spark)
    write_samples_by_week(s, a, scratch_dir + "/by_week")
    by_week = scan_samples_by_week(spark, scratch_dir + "/by_week")
    flat = reports.weekly_hr_zones(s, a, fixtures.AS_OF, 1).collect()
    pruned = reports.weekly_hr_zones(by_week, a, fixtures.AS_OF, 1)
    assert pruned.collect() == flat
    text = plan_text(pruned)
    assert "PartitionFilters: [isnotnull(start_week" in text and "start_week#" in text


def test_per_activity_store_is_pruned_at_run_time(spark, scratch_dir):
    from tests import fixtures
    from wattweek.plans import reports
    from wattweek.sources.sinks import write_samples
    from wattweek.sources.store import scan_samples

    write_samples(fixtures.samples(spark), scratch_dir + "/samples")
    stored = scan_samples(spark, scratch_dir + "/samples")
    out = reports.weekly_power_zones(stored, fixtures.activities(spark), fixtures.AS_OF, 1)
    out.collect()
    text = plan_text(out)
    assert "dynamicpruning" in text
    assert "isnan" not in text


def test_latest_week_report_reads_samples_once(spark):
    text = plan_text(jobs.latest_week_distributions(spark, os.path.join(data_root(), "sf0.01")))
    assert text.count("ReadSchema: struct<activity_id:bigint,time:bigint,watts:bigint,heartrate:bigint>") == 1
    assert text.count("FileScan parquet") == 2


@pytest.mark.parametrize("job", [weekly_zone_seconds, power_hr_curve])
def test_weekly_jobs_aggregate_the_samples_once(spark, sf001, job):
    """One scan is aggregated; the other recounts the groups that span a Monday."""
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # shows reused exchanges before a run
    try:
        plan = plan_text(job(tables.samples(spark, sf001), tables.activities(spark, sf001)))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert plan.count("FileScan parquet [activity_id") == 2
