"""Incremental ingest of landed activity listings and channel payloads.

The store is a folder with two tables: ``activities.parquet`` (committed
records) and ``samples.parquet`` (one partition per activity). A sync works
from a cursor, the newest stored activity start, and commits each new
activity in two writes: its samples first, then its record. The record is
the commit marker, so a run stopped between the writes leaves samples
without a record, and the next run rewrites exactly those samples.

The set of new activities, with the payload chosen for each, is fixed in a
staging table (under the session's checkpoint folder, or the store's
``_staging`` folder when none is set) before either write, so both writes
agree even if more data lands meanwhile, and a lost executor re-reads the
staged table rather than recomputing the selection.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattweek.functions.weeks import as_instant
from wattweek.plans.tables import ACTIVITIES, SAMPLES, activity_store, table_path
from wattweek.session import checkpoint_root
from wattweek.sources.feed import current_records, latest_versions, valid_records
from wattweek.sources.payloads import (
    STATUS_EMPTY,
    STATUS_NO_TIME,
    STATUS_OK,
    explode_channels,
    latest_payloads,
    with_status,
)
from wattweek.sources.schemas import ACTIVITY_FIELDS, SAMPLE_SCHEMA
from wattweek.sources.sinks import append_activities, clear_partition, replace_table, write_samples
from wattweek.sources.store import read_store, scan_activities, scan_samples

# The cursor of an empty store: syncing starts from this instant.
DEFAULT_CURSOR = _dt.datetime(2024, 1, 1, tzinfo=_dt.timezone.utc)

RECORD_FIELDS = [name for name, _ in ACTIVITY_FIELDS]


def high_water_mark(activities: DataFrame, default=DEFAULT_CURSOR) -> DataFrame:
    """Exactly one row: the newest stored start, or ``default`` for an empty store."""
    return activities.agg(F.coalesce(F.max("start_date"), as_instant(default)).alias("cursor"))


def cursor(activities: DataFrame, default=DEFAULT_CURSOR) -> Column:
    """The ingest cursor as a scalar Column."""
    return high_water_mark(activities, default).scalar()


def high_water_mark_by_athlete(activities: DataFrame) -> DataFrame:
    """One cursor per athlete with stored activities, and how many they have."""
    return activities.groupBy(F.col("athlete.id").alias("athlete_id")).agg(
        F.max("start_date").alias("cursor"), F.count(F.lit(1)).alias("activities")
    )


def activities_after(activities: DataFrame, feed: DataFrame) -> DataFrame:
    """Listed activities whose current version starts strictly after the cursor.

    Stored ids are not excluded, and late uploads that start before the cursor
    are not listed: that is what a start-time cursor sees.
    """
    current = current_records(feed)
    return current.where(F.col("start_date") > cursor(activities)).select(
        "id", F.col("athlete.id").alias("athlete_id"), "start_date", "received_at"
    )


def missed_late_uploads(activities: DataFrame, feed: DataFrame) -> DataFrame:
    """Listed, unstored activities starting at or before the cursor.

    A start-time cursor never picks these up. ``lag_hours`` is the time from
    the activity's start to its first landing.
    """
    records = valid_records(feed)
    first = records.groupBy("id").agg(F.min("received_at").alias("first_received_at"))
    stored = activities.select("id")
    current = latest_versions(records).join(stored, "id", "left_anti")
    late = current.where(F.col("start_date") <= cursor(activities)).select("id", "start_date")
    lag = (F.unix_micros("first_received_at") - F.unix_micros("start_date")) / F.lit(3.6e9)
    return late.join(first, "id").select(
        "id", "start_date", "first_received_at", lag.alias("lag_hours")
    )


def new_activities(activities: DataFrame, feed: DataFrame) -> DataFrame:
    """Valid records starting after the cursor with an id not yet stored, latest per id."""
    records = valid_records(feed).where(F.col("start_date") > cursor(activities))
    unseen = records.join(activities.select("id"), "id", "left_anti")
    return latest_versions(unseen)


def _staging(root: str, kind: str, spark: SparkSession | None = None) -> str:
    """A new folder for a staged table that cuts a job's lineage.

    It lies under the session's checkpoint folder (the shared folder the
    cluster names) when one is set, else under the store's ``_staging``.
    """
    shared = checkpoint_root(spark) if spark is not None else None
    base = f"{shared.rstrip('/')}/wattweek-staging" if shared else f"{root.rstrip('/')}/_staging"
    return f"{base}/{kind}-{uuid.uuid4().hex}"


def _remove_own(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this run created."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def plan_sync(activities: DataFrame, feed: DataFrame, payloads: DataFrame) -> DataFrame:
    """New activities with their chosen payload and its status.

    Columns: the 54 record fields, ``received_at``, ``payload``, ``status``
    (null when no payload landed) and ``sample_rows``.
    """
    new = new_activities(activities, feed)
    ids = new.select(F.col("id").alias("activity_id"))
    chosen = latest_payloads(payloads.join(ids, "activity_id", "left_semi"))
    checked = with_status(chosen).select(
        F.col("activity_id").alias("id"), "payload", "status", "time_length"
    )
    return new.join(checked, "id", "left").select(
        *RECORD_FIELDS,
        "received_at",
        "payload",
        "status",
        F.coalesce(F.col("time_length"), F.lit(0)).cast("bigint").alias("sample_rows"),
    )


COMMITTABLE = (STATUS_OK, STATUS_EMPTY, STATUS_NO_TIME)


def clear_stale_samples(spark: SparkSession, samples_path: str, without_rows: DataFrame) -> None:
    """Empty the sample partitions of ids (``activity_id``) that should have no samples but do."""
    ids = without_rows.select("activity_id")
    stale = scan_samples(spark, samples_path).join(ids, "activity_id", "left_semi")
    for row in stale.select("activity_id").distinct().toLocalIterator():
        clear_partition(spark, samples_path, "activity_id", row.activity_id, SAMPLE_SCHEMA)


def incremental_sync(
    spark: SparkSession,
    store: str,
    feed: DataFrame,
    payloads: DataFrame,
) -> DataFrame:
    """Sync new activities into the store at ``store`` and return what was committed.

    Returns one row per committed activity: ``activity_id``, ``start_date`` and
    ``sample_rows``. Activities whose payload has unequal channel lengths or is
    not JSON are not committed; they are written to ``_quarantine/payloads``
    under the store with their status. Running twice equals running once.
    """
    finish_pending_replace(spark, store)
    acts_path, fmt = activity_store(spark, store)
    samples_path = table_path(store, SAMPLES)
    stored = scan_activities(spark, acts_path, fmt)
    stage = _staging(store, "sync", spark)
    plan_sync(stored, feed, payloads).write.parquet(stage)
    planned = spark.read.parquet(stage)
    ok = F.col("status").isNull() | F.col("status").isin(*COMMITTABLE)
    committed = planned.where(ok)
    rejected = planned.where(~ok)
    quarantine = f"{store.rstrip('/')}/_quarantine/payloads"
    rejected = rejected.select(F.col("id").alias("activity_id"), "received_at", "payload", "status")
    known = read_store(spark, quarantine, rejected.schema)
    rejected = rejected.join(known, ["activity_id", "received_at", "payload"], "left_anti")
    if not rejected.isEmpty():
        rejected.write.mode("append").parquet(quarantine)
    if not committed.isEmpty():
        bundles = (
            committed.where(F.col("status") == STATUS_OK)
            .select(F.col("id").alias("activity_id"), "payload")
            .transform(with_status)
        )
        write_samples(explode_channels(bundles), samples_path)
        without_rows = committed.where(F.col("sample_rows") == 0)
        clear_stale_samples(spark, samples_path, without_rows.withColumnRenamed("id", "activity_id"))
        append_activities(committed.select(*RECORD_FIELDS), acts_path, fmt)
    result = committed.select(F.col("id").alias("activity_id"), "start_date", "sample_rows")
    out_path = f"{stage}-result"
    result.write.parquet(out_path)
    _remove_own(spark, stage)
    return spark.read.parquet(out_path)


def write_activities(
    spark: SparkSession, store: str, feed: DataFrame
) -> DataFrame:
    """Append the current version of every listed id not yet stored.

    Returns the store read back: ``id``, ``start_date``, ``name``,
    ``kilojoules`` and ``is_new`` (true for records this call added).
    """
    finish_pending_replace(spark, store)
    acts_path, fmt = activity_store(spark, store)
    stored = scan_activities(spark, acts_path, fmt)
    batch = latest_versions(valid_records(feed).join(stored.select("id"), "id", "left_anti"))
    stage = _staging(store, "append", spark)
    batch.select(*RECORD_FIELDS).write.parquet(stage)
    staged = spark.read.parquet(stage)
    if not staged.isEmpty():
        append_activities(staged, acts_path, fmt)
    added = f"{stage}-ids"
    staged.select("id").write.parquet(added)
    _remove_own(spark, stage)
    after = scan_activities(spark, acts_path, fmt)
    new_ids = spark.read.parquet(added).withColumn("is_new", F.lit(True))
    return after.join(new_ids, "id", "left").select(
        "id",
        "start_date",
        "name",
        "kilojoules",
        F.coalesce(F.col("is_new"), F.lit(False)).alias("is_new"),
    )


def _journal_path(store: str) -> str:
    return f"{store.rstrip('/')}/_journal/activities"


JOURNAL_SCHEMA = "staged string, state string, format string"


def _write_journal(spark: SparkSession, store: str, staged: str, state: str, fmt: str = "parquet") -> None:
    spark.createDataFrame([(staged, state, fmt)], JOURNAL_SCHEMA).coalesce(1).write.mode(
        "overwrite"
    ).parquet(_journal_path(store))


def _staged_records(spark: SparkSession, staged: str) -> DataFrame:
    return spark.read.parquet(staged).select(*RECORD_FIELDS)


def finish_pending_replace(spark: SparkSession, store: str) -> bool:
    """Complete an activity-table replace that a stopped run left half done.

    A replace first records the staged copy in the store's journal, then
    overwrites the table, then marks the journal done. If the journal still
    says pending, the table may be partly written, so it is rewritten from
    the staged copy. Returns whether a replace was finished.
    """
    try:
        rows = spark.read.schema(JOURNAL_SCHEMA).parquet(_journal_path(store)).collect()
    except AnalysisException:
        return False
    pending = [(r.staged, r.format) for r in rows if r.state == "pending"]
    if not pending:
        return False
    staged, fmt = pending[0]
    replace_table(_staged_records(spark, staged), f"{store.rstrip('/')}/{ACTIVITIES}.{fmt}", fmt)
    _write_journal(spark, store, staged, "done", fmt)
    return True


def replace_activities(spark: SparkSession, store: str, staged: str) -> None:
    """Replace the activity table with the staged copy at ``staged``, crash-safe."""
    acts_path, fmt = activity_store(spark, store)
    _write_journal(spark, store, staged, "pending", fmt)
    replace_table(_staged_records(spark, staged), acts_path, fmt)
    _write_journal(spark, store, staged, "done", fmt)


def commit_records(
    spark: SparkSession, store: str, records: DataFrame, withdrawn: DataFrame
) -> None:
    """Make ``records`` the only stored ones of their ids, and remove the ids of ``withdrawn``.

    New ids are appended. The table is replaced only when a stored record changes
    or goes, so doing the same again changes nothing.
    """
    acts_path, fmt = activity_store(spark, store)
    stored = scan_activities(spark, acts_path, fmt)
    whole = F.struct(*[F.col(n) for n in RECORD_FIELDS])
    decided = records.select("id", whole.alias("_new")).unionByName(
        withdrawn.select("id"), allowMissingColumns=True
    )
    outdated = stored.join(decided, "id").where(~whole.eqNullSafe(F.col("_new")))
    if outdated.isEmpty():
        added = records.join(stored.select("id"), "id", "left_anti")
        if not added.isEmpty():
            append_activities(added, acts_path, fmt)
        return
    stage = _staging(store, "commit", spark)
    others = stored.join(decided.select("id"), "id", "left_anti")
    others.select(*RECORD_FIELDS).unionByName(records.select(*RECORD_FIELDS)).write.parquet(stage)
    replace_activities(spark, store, stage)
    _remove_own(spark, stage)


def upsert_activity_records(
    spark: SparkSession, store: str, feed: DataFrame
) -> DataFrame:
    """Replace stored records whose current feed version differs in any field.

    Ids not in the store are not added. Returns one row per stored id:
    ``id``, ``start_date``, ``name``, ``kilojoules``, ``private`` and
    ``changed``. When nothing changed the store is not rewritten, so a rerun
    is a no-op that reports ``changed = false`` everywhere.
    """
    finish_pending_replace(spark, store)
    acts_path, fmt = activity_store(spark, store)
    stored = scan_activities(spark, acts_path, fmt)
    current = current_records(feed).select(
        "id", F.struct(*[F.col(n) for n in RECORD_FIELDS]).alias("_new")
    )
    old = F.struct(*[F.col(n) for n in RECORD_FIELDS])
    joined = stored.join(current, "id", "left").withColumn(
        "changed", F.col("_new").isNotNull() & ~old.eqNullSafe(F.col("_new"))
    )
    merged = joined.select(
        *[
            F.when(F.col("changed"), F.col(f"_new.{n}")).otherwise(F.col(n)).alias(n)
            for n in RECORD_FIELDS
        ],
        "changed",
    )
    stage = _staging(store, "upsert", spark)
    merged.write.parquet(stage)
    staged = spark.read.parquet(stage)
    result = f"{stage}-result"
    staged.select("id", "start_date", "name", "kilojoules", "private", "changed").write.parquet(result)
    if not staged.where("changed").isEmpty():
        replace_activities(spark, store, stage)
    _remove_own(spark, stage)
    return spark.read.parquet(result)


def write_sample_batch(spark: SparkSession, store: str, samples: DataFrame) -> DataFrame:
    """Write a batch of decoded samples and return the store's per-activity summary."""
    samples_path = table_path(store, SAMPLES)
    write_samples(samples, samples_path)
    return sample_store_summary(scan_samples(spark, samples_path))


def sample_store_summary(samples: DataFrame) -> DataFrame:
    """Rows and time span per activity in a sample store."""
    return samples.groupBy("activity_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("time").alias("min_time"),
        F.max("time").alias("max_time"),
    )
