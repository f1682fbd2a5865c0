"""Report jobs over a warehouse root, each a function of ``(spark, root)``.

These are the runnable forms of the reports in :mod:`wattweek.plans.reports`.
They read the stores under ``root`` and report as of the newest stored
activity start (the moment of the last sync), so results are reproducible
for a given store. Lookbacks use the report defaults unless stated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from wattweek.functions.weeks import as_of_column, week_start
from wattweek.operators import enrich as enrich_ops
from wattweek.operators import quality
from wattweek.operators import union as union_ops
from wattweek.plans import energy_estimates, ingest, performance, repair, reports, tables, training
from wattweek.session import configure, scratch_root
from wattweek.sources import feed as feed_ops
from wattweek.sources import payloads as payload_ops


def _tables(spark: SparkSession, root: str):
    """Samples and activities."""
    configure(spark)
    return tables.samples(spark, root), tables.activities(spark, root)


def _stores(spark: SparkSession, root: str):
    """Samples, activities and the report instant (the newest stored start).

    The instant is fetched once as a single value, so lookback cutoffs fold to
    literals that Spark pushes into the Parquet scan of the activity table.
    """
    samples, acts = _tables(spark, root)
    return samples, acts, reports.newest_start(acts)


def _set_aside(spark: SparkSession, rows: DataFrame, kind: str, folder: str | None) -> None:
    """Write rows that a job cannot use to the new folder ``folder``.

    Without one they go to ``wattweek-quarantine`` under the session's checkpoint folder.
    """
    rows.write.parquet(folder or _new_folder(spark, f"quarantine/{kind}"))


def _new_folder(spark: SparkSession, kind: str) -> str:
    return f"{scratch_root(spark).rstrip('/')}/wattweek-{kind}-{uuid.uuid4().hex}"


def enriched_samples(spark: SparkSession, root: str) -> DataFrame:
    """Samples of the last 52 weeks with absolute time and zones, ascending by time."""
    s, a, as_of = _stores(spark, root)
    return enrich_ops.enriched_samples(s, a, as_of, 52)


def weekly_energy(spark: SparkSession, root: str) -> DataFrame:
    """Energy per Monday-based UTC week over all history, ascending by week."""
    configure(spark)
    return reports.weekly_energy(tables.activities(spark, root))


def weekly_energy_lookback(spark: SparkSession, root: str) -> DataFrame:
    """Energy per week for activities in the 12-week lookback."""
    _, a, as_of = _stores(spark, root)
    return reports.weekly_energy_lookback(a, as_of, 12)


def weekly_energy_by_athlete(spark: SparkSession, root: str) -> DataFrame:
    """Energy per athlete and week over all history."""
    configure(spark)
    return reports.weekly_energy_by_athlete(tables.activities(spark, root))


def weekly_power_zones(spark: SparkSession, root: str) -> DataFrame:
    """Seconds and hours per week and power zone over the 12-week lookback."""
    s, a, as_of = _stores(spark, root)
    return reports.weekly_power_zones(s, a, as_of, 12)


def weekly_power_zones_24(spark: SparkSession, root: str) -> DataFrame:
    """Power-zone time over the 24-week lookback the daily report uses."""
    s, a, as_of = _stores(spark, root)
    return reports.weekly_power_zones(s, a, as_of, 24)


def weekly_hr_zones(spark: SparkSession, root: str) -> DataFrame:
    """Seconds and hours per week and heart-rate zone over the 12-week lookback."""
    s, a, as_of = _stores(spark, root)
    return reports.weekly_hr_zones(s, a, as_of, 12)


def weekly_power_zones_by_athlete(spark: SparkSession, root: str) -> DataFrame:
    """Power-zone time per athlete, week and zone over the 12-week lookback."""
    s, a, as_of = _stores(spark, root)
    return reports.weekly_power_zones_by_athlete(s, a, as_of, 12)


def weekly_hr_zones_by_athlete(spark: SparkSession, root: str) -> DataFrame:
    """Heart-rate-zone time per athlete, week and zone over the 12-week lookback."""
    s, a, as_of = _stores(spark, root)
    return reports.weekly_hr_zones_by_athlete(s, a, as_of, 12)


def weekly_power_zones_by_sport(spark: SparkSession, root: str) -> DataFrame:
    """Power-zone time per sport type, week and zone over the 12-week lookback."""
    s, a, as_of = _stores(spark, root)
    return reports.weekly_power_zones_by_sport(s, a, as_of, 12)


def weekly_power_zones_by_trainer(spark: SparkSession, root: str) -> DataFrame:
    """Power-zone time per trainer flag, week and zone over the 12-week lookback."""
    s, a, as_of = _stores(spark, root)
    return reports.weekly_power_zones_by_trainer(s, a, as_of, 12)


def weekly_distributions(spark: SparkSession, root: str) -> DataFrame:
    """Energy, power-zone hours and heart-rate-zone hours on one week axis (12 weeks)."""
    s, a, as_of = _stores(spark, root)
    return reports.weekly_distributions(s, a, as_of, 12)


def latest_power_week(spark: SparkSession, root: str) -> DataFrame:
    """The newest week with power data in a one-week lookback."""
    s, a, as_of = _stores(spark, root)
    return reports.latest_power_week(s, a, as_of)


def latest_week_distributions(spark: SparkSession, root: str) -> DataFrame:
    """Power and heart-rate zone time of the latest power week."""
    s, a, as_of = _stores(spark, root)
    return reports.latest_week_distributions(s, a, as_of)


def athlete_latest_week_distributions(spark: SparkSession, root: str) -> DataFrame:
    """Each athlete's zone time in that athlete's own latest power week."""
    s, a, as_of = _stores(spark, root)
    return reports.athlete_latest_week_distributions(s, a, as_of)


def week_distributions_for_week(spark: SparkSession, root: str) -> DataFrame:
    """Distributions of the week holding the newest stored activity."""
    s, a, as_of = _stores(spark, root)
    return reports.week_distributions_for_week(s, a, week_start(as_of_column(as_of)))


def power_weeks_desc(spark: SparkSession, root: str) -> DataFrame:
    """Every week with power data, newest first, with its position."""
    s, a = _tables(spark, root)
    return reports.power_weeks_desc(s, a)


def zone_time_totals(spark: SparkSession, root: str) -> DataFrame:
    """All-history seconds and hours in each power and heart-rate zone."""
    s, a = _tables(spark, root)
    return reports.zone_time_totals(s, a)


def activity_zone_time(spark: SparkSession, root: str) -> DataFrame:
    """Power and heart-rate zone time of every stored activity."""
    s, a = _tables(spark, root)
    return reports.activity_zone_time(s, a)


def weekly_zone_shares(spark: SparkSession, root: str) -> DataFrame:
    """Each zone's share of a week's measured time (12-week lookback)."""
    s, a, as_of = _stores(spark, root)
    return reports.weekly_zone_shares(s, a, as_of, 12)


def three_zone_intensity(spark: SparkSession, root: str) -> DataFrame:
    """Three-zone weekly power split at 188 W and 300 W (power-zone breaks 2 and 5)."""
    s, a, as_of = _stores(spark, root)
    return reports.three_zone_intensity(s, a, 188, 300, as_of, 12)


def weekly_zones_local_week(spark: SparkSession, root: str) -> DataFrame:
    """Weekly energy and zone seconds on each activity's local calendar."""
    s, a = _tables(spark, root)
    return reports.weekly_zones_local_week(s, a)


# ---------------------------------------------------------------------------
# Store health
# ---------------------------------------------------------------------------


def orphan_samples(spark: SparkSession, root: str) -> DataFrame:
    """Stored sample sets whose activity record was never committed."""
    s, a = _tables(spark, root)
    return quality.orphan_samples(s, a)


def activities_without_samples(spark: SparkSession, root: str) -> DataFrame:
    """Stored activities with no stored samples."""
    s, a = _tables(spark, root)
    return quality.activities_without_samples(a, s)


def duplicate_samples(spark: SparkSession, root: str) -> DataFrame:
    """Sample keys stored more than once, with the number of distinct rows."""
    configure(spark)
    return quality.duplicate_samples(tables.samples(spark, root))


def channel_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per activity, the rows and non-null count of every channel."""
    configure(spark)
    return quality.channel_coverage(tables.samples(spark, root))


def recording_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Pauses longer than 10 seconds in every activity's recording."""
    configure(spark)
    return quality.recording_gaps(tables.samples(spark, root), 10)


def cross_week_activities(spark: SparkSession, root: str) -> DataFrame:
    """Activities with samples outside the week they started in."""
    s, a = _tables(spark, root)
    return quality.cross_week_activities(s, a)


def energy_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Recorded energy against the energy summed from power samples."""
    s, a = _tables(spark, root)
    return quality.energy_reconciliation(s, a)


def activity_sample_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per activity, sample count, time span and power and heart-rate summary."""
    s, a = _tables(spark, root)
    return quality.activity_sample_summary(s, a)


# ---------------------------------------------------------------------------
# Training analytics
# ---------------------------------------------------------------------------


def sport_weekly_volume(spark: SparkSession, root: str) -> DataFrame:
    """Weekly count, moving hours, distance and energy per sport."""
    configure(spark)
    return training.sport_weekly_volume(tables.activities(spark, root))


def estimated_power_share(spark: SparkSession, root: str) -> DataFrame:
    """Weekly energy from measured and estimated power, and the estimated share."""
    configure(spark)
    return training.estimated_power_share(tables.activities(spark, root))


def power_hr_efficiency_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Weekly mean power over mean heart rate (12-week lookback)."""
    s, a, as_of = _stores(spark, root)
    return training.power_hr_efficiency_weekly(s, a, as_of, 12)


def weekly_power_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate weekly power quantiles over the 12-week lookback."""
    s, a, as_of = _stores(spark, root)
    return training.weekly_power_quantiles_approx(s, a, as_of, 12)


def weekly_hr_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate weekly heart-rate quantiles over the 12-week lookback."""
    s, a, as_of = _stores(spark, root)
    return training.weekly_hr_quantiles_approx(s, a, as_of, 12)


def weekly_active_athletes_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct active athletes per week."""
    configure(spark)
    return training.weekly_active_athletes_approx(tables.activities(spark, root))


def power_hr_curve(spark: SparkSession, root: str) -> DataFrame:
    """Weekly least-squares power versus heart rate and temperature per athlete."""
    s, a = _tables(spark, root)
    return training.power_hr_curve(s, a)


def zone_mix_energy_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of each power zone's weekly share with weekly energy (24 weeks)."""
    s, a, as_of = _stores(spark, root)
    return training.zone_mix_energy_correlation(s, a, as_of, 24)


def optimal_zone_mix(spark: SparkSession, root: str) -> DataFrame:
    """Zone mix of every athlete's top-energy quarter of weeks with power data."""
    configure(spark)
    return training.optimal_zone_mix(tables.samples(spark, root), tables.activities(spark, root))


# ---------------------------------------------------------------------------
# Ingest reads (no writes)
# ---------------------------------------------------------------------------


def power_duration_curve(spark: SparkSession, root: str) -> DataFrame:
    """Best mean power each athlete held for 5 seconds to an hour, per week over all history."""
    return performance.power_duration_curve(*_tables(spark, root))


def performance_zone_mix(spark: SparkSession, root: str) -> DataFrame:
    """The power-zone mix in the six weeks before each athlete's peak weeks, and before the others."""
    return performance.performance_zone_mix(*_tables(spark, root))


def weekly_training_load(spark: SparkSession, root: str) -> DataFrame:
    """Zone-weighted heart-rate time and energy per athlete and week over all history."""
    return performance.weekly_training_load(*_tables(spark, root))


def fitness_fatigue_daily(spark: SparkSession, root: str) -> DataFrame:
    """Every athlete's long-term (42 days) and short-term (7 days) training load, day by day."""
    return performance.fitness_fatigue_daily(*_tables(spark, root))


def energy_drivers(spark: SparkSession, root: str) -> DataFrame:
    """How far each athlete's weekly energy follows the number, length and intensity of activities."""
    configure(spark)
    return performance.energy_drivers(tables.activities(spark, root))


def fill_missing_energy(spark: SparkSession, root: str, weekly: str | None = None) -> DataFrame:
    """Every activity's energy, estimated where none was recorded.

    Energy per week, recorded and estimated apart, is saved to the new folder ``weekly``,
    by default one under the session's checkpoint folder.
    """
    configure(spark)
    filled = energy_estimates.fill_missing_energy(tables.activities(spark, root))
    energy_estimates.weekly_filled_energy(filled).write.parquet(weekly or _new_folder(spark, "filled-energy"))
    return filled


def repair_sample_store(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Per activity, the samples kept and removed by a repair of the sample store.

    The repaired store and the removed rows go to the new folder ``target``, by default
    one under the session's checkpoint folder.
    """
    samples, acts = _tables(spark, root)
    return repair.repair_sample_store(spark, samples, acts, target or _new_folder(spark, "repaired-samples"))


def scan_activities(spark: SparkSession, root: str) -> DataFrame:
    """The activity store under the declared 54-field schema."""
    configure(spark)
    return tables.activities(spark, root)


def scan_samples(spark: SparkSession, root: str) -> DataFrame:
    """The sample store under the declared sample schema."""
    configure(spark)
    return tables.samples(spark, root)


def high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    """The ingest cursor: newest stored start, or the default when empty."""
    configure(spark)
    return ingest.high_water_mark(tables.activities(spark, root))


def high_water_mark_by_athlete(spark: SparkSession, root: str) -> DataFrame:
    """One ingest cursor and activity count per athlete."""
    configure(spark)
    return ingest.high_water_mark_by_athlete(tables.activities(spark, root))


def parse_activity_feed(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Usable feed rows as typed records; the others are set aside with their text and a reason."""
    configure(spark)
    records, unusable = feed_ops.parse_activity_feed(tables.feed(spark, root))
    _set_aside(spark, unusable, "feed", quarantine)
    return records


def dedupe_activity_feed(spark: SparkSession, root: str) -> DataFrame:
    """The current version of every listed activity with its version count."""
    configure(spark)
    return feed_ops.dedupe_activity_feed(tables.feed(spark, root))


def activities_after(spark: SparkSession, root: str) -> DataFrame:
    """Listed activities whose current version starts after the cursor."""
    configure(spark)
    return ingest.activities_after(tables.activities(spark, root), tables.feed(spark, root))


def missed_late_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Unstored listed activities a start-time cursor can never pick up."""
    configure(spark)
    return ingest.missed_late_uploads(tables.activities(spark, root), tables.feed(spark, root))


def activity_channels(spark: SparkSession, root: str) -> DataFrame:
    """Channel arrays of each activity listed after the cursor."""
    configure(spark)
    after = ingest.activities_after(tables.activities(spark, root), tables.feed(spark, root))
    return payload_ops.activity_channels(tables.payloads(spark, root), after)


def channels_to_samples(spark: SparkSession, root: str, errors: str | None = None) -> DataFrame:
    """Sample rows decoded from the latest payload of every activity.

    Activities whose channels differ in length are set aside as errors.
    """
    configure(spark)
    samples, unequal = payload_ops.decode_payloads(tables.payloads(spark, root))
    _set_aside(spark, unequal, "channels", errors)
    return samples


def validate_channel_payloads(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """The status of every landed channel payload; those that are not ok are set aside with their text."""
    configure(spark)
    payloads = tables.payloads(spark, root)
    _set_aside(spark, payload_ops.quarantined_payloads(payloads), "payloads", quarantine)
    return payload_ops.validate_channel_payloads(payloads)


def merge_channel_sets(spark: SparkSession, root: str) -> DataFrame:
    """Stored samples together with samples decoded from landed payloads."""
    configure(spark)
    decoded = payload_ops.channels_to_samples(tables.payloads(spark, root))
    return union_ops.merge_channel_sets([tables.samples(spark, root), decoded])
