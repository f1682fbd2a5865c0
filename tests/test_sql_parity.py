"""Every job with a SQL statement returns the same rows as DuckDB does."""

import os

import pytest

from tests.compare import assert_same, duck
from tests.conftest import data_root
from wattweek.operators import quality_sql
from wattweek.plans import ingest_sql, jobs, report_sql, training_sql

CASES = {
    "enriched_samples": report_sql.ENRICHED_SAMPLES_SQL,
    "weekly_energy": report_sql.WEEKLY_ENERGY_SQL,
    "weekly_energy_lookback": report_sql.WEEKLY_ENERGY_LOOKBACK_SQL,
    "weekly_energy_by_athlete": report_sql.WEEKLY_ENERGY_BY_ATHLETE_SQL,
    "weekly_power_zones": report_sql.WEEKLY_POWER_ZONES_SQL,
    "weekly_hr_zones": report_sql.WEEKLY_HR_ZONES_SQL,
    "weekly_power_zones_by_athlete": report_sql.WEEKLY_POWER_ZONES_BY_ATHLETE_SQL,
    "weekly_hr_zones_by_athlete": report_sql.WEEKLY_HR_ZONES_BY_ATHLETE_SQL,
    "weekly_power_zones_by_sport": report_sql.WEEKLY_POWER_ZONES_BY_SPORT_SQL,
    "weekly_power_zones_by_trainer": report_sql.WEEKLY_POWER_ZONES_BY_TRAINER_SQL,
    "weekly_distributions": report_sql.WEEKLY_DISTRIBUTIONS_SQL,
    "latest_power_week": report_sql.LATEST_POWER_WEEK_SQL,
    "latest_week_distributions": report_sql.LATEST_WEEK_DISTRIBUTIONS_SQL,
    "athlete_latest_week_distributions": report_sql.ATHLETE_LATEST_WEEK_DISTRIBUTIONS_SQL,
    "week_distributions_for_week": report_sql.WEEK_DISTRIBUTIONS_FOR_WEEK_SQL,
    "power_weeks_desc": report_sql.POWER_WEEKS_DESC_SQL,
    "zone_time_totals": report_sql.ZONE_TIME_TOTALS_SQL,
    "activity_zone_time": report_sql.ACTIVITY_ZONE_TIME_SQL,
    "weekly_zone_shares": report_sql.WEEKLY_ZONE_SHARES_SQL,
    "three_zone_intensity": report_sql.THREE_ZONE_INTENSITY_SQL,
    "weekly_zones_local_week": report_sql.WEEKLY_ZONES_LOCAL_WEEK_SQL,
    "orphan_samples": quality_sql.ORPHAN_SAMPLES_SQL,
    "activities_without_samples": quality_sql.ACTIVITIES_WITHOUT_SAMPLES_SQL,
    "duplicate_samples": quality_sql.DUPLICATE_SAMPLES_SQL,
    "channel_coverage": quality_sql.CHANNEL_COVERAGE_SQL,
    "recording_gaps": quality_sql.RECORDING_GAPS_SQL,
    "cross_week_activities": quality_sql.CROSS_WEEK_ACTIVITIES_SQL,
    "energy_reconciliation": quality_sql.ENERGY_RECONCILIATION_SQL,
    "activity_sample_summary": quality_sql.ACTIVITY_SAMPLE_SUMMARY_SQL,
    "sport_weekly_volume": training_sql.SPORT_WEEKLY_VOLUME_SQL,
    "estimated_power_share": training_sql.ESTIMATED_POWER_SHARE_SQL,
    "power_hr_efficiency_weekly": training_sql.POWER_HR_EFFICIENCY_WEEKLY_SQL,
    "power_hr_curve": training_sql.POWER_HR_CURVE_SQL,
    "zone_mix_energy_correlation": training_sql.ZONE_MIX_ENERGY_CORRELATION_SQL,
    "weekly_power_zones_24": report_sql.WEEKLY_POWER_ZONES_24_SQL,
    "scan_activities": ingest_sql.SCAN_ACTIVITIES_SQL,
    "scan_samples": ingest_sql.SCAN_SAMPLES_SQL,
    "high_water_mark": ingest_sql.HIGH_WATER_MARK_SQL,
    "high_water_mark_by_athlete": ingest_sql.HIGH_WATER_MARK_BY_ATHLETE_SQL,
    "parse_activity_feed": ingest_sql.PARSE_ACTIVITY_FEED_SQL,
    "dedupe_activity_feed": ingest_sql.DEDUPE_ACTIVITY_FEED_SQL,
    "activities_after": ingest_sql.ACTIVITIES_AFTER_SQL,
    "missed_late_uploads": ingest_sql.MISSED_LATE_UPLOADS_SQL,
    "validate_channel_payloads": ingest_sql.VALIDATE_CHANNEL_PAYLOADS_SQL,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    if request.param == "odd":
        path = os.path.join(data_root(), "odd")
        if not os.path.isdir(path):
            pytest.skip("no odd tables beside the scale folders")
        return path
    return os.path.join(data_root(), request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, root, name):
    assert_same(getattr(jobs, name)(spark, root), duck(root), CASES[name])
