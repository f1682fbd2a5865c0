"""The daily pipeline: sync, then rebuild the saved report outputs.

Each report stage reads the store, writes its result table (replacing the
previous output, null values kept) and returns the table read back. A stage
is skipped when its parameters and the files of its inputs are the same as at its last run; its
output is then exactly what a rerun would write. The input fingerprint is a
hash of the input file listing, which Spark already knows from planning the
scan, so deciding to skip reads no data.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattweek.plans import reports, tables
from wattweek.plans.ingest import _remove_own, _staging, incremental_sync
from wattweek.sources.schemas import SAMPLE_SCHEMA
from wattweek.sources.sinks import clear_partition, with_start_week, write_series, write_weeked_samples
from wattweek.sources.store import scan_samples_by_week

DAILY_LOOKBACK_WEEKS = 24


def weekly_energy_report(spark: SparkSession, store: str, out: str) -> DataFrame:
    """Save all-history weekly energy to ``out`` and return it read back."""
    report = reports.weekly_energy(tables.activities(spark, store))
    write_series(report, out, "parquet")
    return spark.read.parquet(out).orderBy("week_start")


def weekly_distributions_report(
    spark: SparkSession, store: str, out: str, as_of=None, weeks: int = DAILY_LOOKBACK_WEEKS
) -> DataFrame:
    """Save the 24-week energy and zone-hour table to ``out`` and return it read back."""
    acts = tables.activities(spark, store)
    as_of = reports.latest_start(acts) if as_of is None else as_of
    report = reports.weekly_distributions(tables.samples(spark, store), acts, as_of, weeks)
    write_series(report, out, "parquet")
    return spark.read.parquet(out)


def latest_week_report(spark: SparkSession, store: str, out: str, as_of=None) -> DataFrame:
    """Save the latest power week's zone time with its caption; empty without power data."""
    acts = tables.activities(spark, store)
    as_of = reports.latest_start(acts) if as_of is None else as_of
    report = reports.latest_week_distributions(
        tables.samples(spark, store), acts, as_of, caption=True
    )
    write_series(report, out, "parquet")
    return spark.read.parquet(out)


def input_fingerprint(*frames: DataFrame, parameters: tuple = ()) -> str:
    """A hash of the files behind the given scans and of the report's parameters."""
    digest = hashlib.sha256(repr(parameters).encode())
    for df in frames:
        for name in sorted(df.inputFiles()):
            digest.update(name.encode())
            digest.update(b"\n")
        digest.update(b"--\n")
    return digest.hexdigest()


def _previous_fingerprint(spark: SparkSession, path: str) -> str | None:
    try:
        rows = spark.read.parquet(path).select("fingerprint").collect()
    except Exception:
        return None
    return rows[0][0] if rows else None


def _run_stage(spark: SparkSession, name: str, out_root: str, inputs, build, parameters=()) -> int:
    out = f"{out_root.rstrip('/')}/{name}"
    marker = f"{out_root.rstrip('/')}/_fingerprints/{name}"
    fingerprint = input_fingerprint(*inputs, parameters=parameters)
    if _previous_fingerprint(spark, marker) == fingerprint:
        return spark.read.parquet(out).count()
    rows = build(out).count()
    spark.createDataFrame([(fingerprint,)], "fingerprint string").write.mode(
        "overwrite"
    ).parquet(marker)
    return rows


def daily_refresh(
    spark: SparkSession,
    store: str,
    feed: DataFrame,
    payloads: DataFrame,
    out_root: str,
    as_of=None,
) -> DataFrame:
    """Sync the store, then rebuild the three report outputs under ``out_root``.

    Returns one row per stage with the number of rows it returned. If the
    sync fails, the exception propagates and no report output is touched.
    """
    synced = incremental_sync(spark, store, feed, payloads).count()
    acts = tables.activities(spark, store)
    samples = tables.samples(spark, store)
    counts = [("sync", synced)]
    counts.append(
        (
            "weekly_energy",
            _run_stage(spark, "weekly_energy", out_root, [acts],
                       lambda out: weekly_energy_report(spark, store, out)),
        )
    )
    counts.append(
        (
            "weekly_distributions",
            _run_stage(spark, "weekly_distributions", out_root, [acts, samples],
                       lambda out: weekly_distributions_report(spark, store, out, as_of),
                       (str(as_of), DAILY_LOOKBACK_WEEKS)),
        )
    )
    counts.append(
        (
            "latest_week",
            _run_stage(spark, "latest_week", out_root, [acts, samples],
                       lambda out: latest_week_report(spark, store, out, as_of),
                       (str(as_of),)),
        )
    )
    return spark.createDataFrame(counts, "stage string, rows bigint")


def relayout_samples_by_week(
    spark: SparkSession, samples: DataFrame, activities: DataFrame, target: str
) -> DataFrame:
    """Rewrite samples into a store partitioned by each activity's start week.

    Every week that receives rows is rewritten as its existing rows of other
    activities plus all input rows of the week, so rows already there are
    kept and a rerun gives the same store. When the target already holds
    rows, the merged weeks are staged first, because Spark cannot overwrite
    the partitions it is reading; a first layout is written directly.
    Returns rows per (start_week, activity_id).
    """
    incoming = with_start_week(samples, activities)
    existing = scan_samples_by_week(spark, target)
    if existing.isEmpty():
        write_weeked_samples(incoming, target)
    else:
        replaced = incoming.select("activity_id").distinct()
        # An activity may have moved: its record landed late, or its start was corrected.
        left = existing.join(replaced, "activity_id", "left_semi").select("start_week").distinct()
        touched = incoming.select("start_week").unionByName(left).distinct()
        kept = existing.join(touched, existing.start_week.eqNullSafe(touched.start_week), "left_semi")
        kept = kept.join(replaced, "activity_id", "left_anti")
        merged = incoming.unionByName(kept.select(*incoming.columns))
        stage = _staging(target, "relayout", spark)
        merged.write.parquet(stage)
        merged = spark.read.parquet(stage)
        filled = merged.select("start_week").distinct()
        emptied = left.join(filled, left.start_week.eqNullSafe(filled.start_week), "left_anti").collect()
        write_weeked_samples(merged, target)
        for row in emptied:
            clear_partition(spark, target, "start_week", row.start_week, SAMPLE_SCHEMA)
        _remove_own(spark, stage)
    after = scan_samples_by_week(spark, target)
    return after.groupBy("start_week", "activity_id").agg(F.count(F.lit(1)).alias("rows"))
