"""Structured Streaming jobs: feed validation, ingest, weekly rollup, enriched samples.

Each job reads landed Parquet files as a stream and processes micro-batches
with ``foreachBatch``. What later batches need again is kept in tables bucketed by
activity: the ingest keeps every arrival, the rollup and the enriched samples keep
the activity records and the samples that still wait for theirs. A batch reads only
the buckets it touches, and the result does not depend on the order of arrival.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattweek.functions.weeks import epoch_day, week_start
from wattweek.operators.enrich import enrich
from wattweek.plans.ingest import (
    COMMITTABLE,
    RECORD_FIELDS,
    _remove_own,
    _staging,
    clear_stale_samples,
    commit_records,
    finish_pending_replace,
)
from wattweek.plans import tables
from wattweek.plans.tables import SAMPLES, table_path
from wattweek.plans.reports import SERIES_ENERGY, SERIES_HR, SERIES_POWER
from wattweek.sources.feed import (
    STATUS_DUPLICATE,
    STATUS_OK,
    latest_versions,
    valid_records,
    with_parsed_record,
)
from wattweek.sources.payloads import explode_channels, latest_payloads, with_status
from wattweek.sources.schemas import ACTIVITY_SCHEMA, FEED_SCHEMA, PAYLOADS_SCHEMA, READING_CHANNELS, SAMPLE_SCHEMA
from wattweek.sources.sinks import write_samples
from wattweek.streaming.landing import (
    latest_per_key,
    read_batches,
    read_landing,
    write_batch,
)


def _run(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None],
         available_now: bool = True):
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# ---------------------------------------------------------------------------
# Feed validation
# ---------------------------------------------------------------------------

FEED_STATUS_SCHEMA = T.StructType(
    [
        T.StructField("received_at", T.TimestampType()),
        T.StructField("athlete_id", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("record", T.StringType()),
        T.StructField("row_key", T.StringType()),
        T.StructField("received_day", T.LongType()),
    ]
)


def stream_feed_validation(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    pattern: str = "activity_feed*.parquet",
    available_now: bool = True,
):
    """Validate landed listing rows as they arrive.

    Writes ``<out>/status`` (every row with its status), ``<out>/quarantine``
    (rows that are not ok, with their text) and ``<out>/valid`` (ok rows for
    ingest). Of identical rows (same ``received_at``, ``athlete_id`` and text),
    one keeps its status and the rest are ``duplicate``, across batches too.
    """
    status_path = f"{out}/status"

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = with_parsed_record(batch, any_offset=True).select(
            "received_at",
            "athlete_id",
            F.when(F.col("status") != "bad_json", F.col("rec.id")).alias("id"),
            "status",
            "record",
            F.sha2(
                F.concat_ws("\u0001", F.col("received_at").cast("string"),
                            F.col("athlete_id").cast("string"), F.col("record")), 256
            ).alias("row_key"),
            epoch_day("received_at").cast("bigint").alias("received_day"),
        )
        # Identical rows share received_at, so earlier keys are looked up only
        # in the day partitions this batch touches.
        days = parsed.select("received_day").distinct()
        seen = (
            read_batches(spark, status_path, FEED_STATUS_SCHEMA)
            .where(F.col("batch_id") < batch_id)
            .join(days, "received_day", "left_semi")
            .select("row_key")
            .distinct()
        )
        order = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
        ranked = parsed.withColumn("_n", order).join(
            seen.withColumn("_seen", F.lit(True)), "row_key", "left"
        )
        dup = (F.col("_n") > 1) | F.col("_seen").isNotNull()
        marked = ranked.withColumn(
            "status", F.when(dup, F.lit(STATUS_DUPLICATE)).otherwise(F.col("status"))
        ).select(*[f.name for f in FEED_STATUS_SCHEMA.fields])
        marked.persist()
        write_batch(marked, status_path, batch_id, by=("received_day",))
        write_batch(marked.where(F.col("status") != STATUS_OK), f"{out}/quarantine", batch_id)
        write_batch(
            marked.where(F.col("status") == STATUS_OK).select("received_at", "athlete_id", "record"),
            f"{out}/valid",
            batch_id,
        )
        marked.unpersist()

    return _run(read_landing(spark, landing, FEED_SCHEMA, pattern), checkpoint, handle, available_now)


def feed_validation_result(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/status", FEED_STATUS_SCHEMA).select(
        "received_at", "athlete_id", "id", "status"
    )


# ---------------------------------------------------------------------------
# Ingest
# ---------------------------------------------------------------------------

# Arrivals are kept by a hash of their activity id, so a batch reads only the buckets it touches.
ARRIVAL_BUCKETS = 64
ARRIVAL_SCHEMA = T.StructType(
    [
        T.StructField("activity_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("athlete_id", T.LongType()),
        T.StructField("record", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("bucket", T.IntegerType()),
    ]
)
INGEST_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("activity_id", T.LongType()),
        T.StructField("start_date", T.TimestampType()),
        T.StructField("sample_rows", T.LongType()),
        T.StructField("committed", T.BooleanType()),
    ]
)


def _feed_arrivals(feed: DataFrame) -> DataFrame:
    """Landed feed rows with their status and, when usable, their activity id."""
    parsed = with_parsed_record(feed)
    return parsed.select(
        F.when(F.col("status") == STATUS_OK, F.col("rec.id")).alias("activity_id"),
        "received_at",
        "athlete_id",
        "record",
        "status",
    )


def stream_ingest(
    spark: SparkSession,
    landing: str,
    store: str,
    out: str,
    checkpoint: str,
    feed_pattern: str = "activity_feed*.parquet",
    payload_pattern: str = "stream_payloads*.parquet",
    available_now: bool = True,
):
    """Move landed records and payloads into the store by activity id.

    An id is committed once it has a valid record and a payload, whatever
    its start time, so late uploads are included. Ids stored before the
    stream first started are left alone (the set is fixed in
    ``<out>/initial_ids``). Ids this stream committed follow their latest record
    and payload: both are replaced when newer ones land, and an id whose latest
    payload cannot be used is withdrawn from the store. Samples are written
    before the record. Unusable payloads go to ``<out>/quarantine`` and unusable
    feed rows to ``<out>/quarantine_records`` with a reason. Decisions are listed
    in ``<out>/committed``.

    Every arrival is kept once in ``<out>/arrivals``, by a hash of its activity id,
    so a batch never reads the landing folder's history.
    """
    samples_path = table_path(store, SAMPLES)
    arrivals_path = f"{out}/arrivals"
    feed_stream = read_landing(spark, landing, FEED_SCHEMA, feed_pattern)
    payload_stream = read_landing(spark, landing, PAYLOADS_SCHEMA, payload_pattern)
    arrivals = _feed_arrivals(feed_stream).unionByName(
        payload_stream.select("activity_id", "received_at", "payload"), allowMissingColumns=True
    )

    initial_path = f"{out}/initial_ids"

    def initial_ids() -> DataFrame:
        """Ids stored when the stream first started, fixed once for all batches."""
        try:
            return spark.read.parquet(initial_path)
        except AnalysisException:
            stored = tables.activities(spark, store).select(F.col("id").alias("activity_id"))
            stored.write.mode("overwrite").parquet(initial_path)
            return spark.read.parquet(initial_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        finish_pending_replace(spark, store)
        write_batch(
            batch.where(F.col("status").isNotNull() & (F.col("status") != STATUS_OK)).select(
                "received_at", "athlete_id", "record", F.col("status").alias("reason")
            ),
            f"{out}/quarantine_records",
            batch_id,
        )
        bucket = F.pmod(F.hash("activity_id"), F.lit(ARRIVAL_BUCKETS)).alias("bucket")
        usable = batch.where(F.col("activity_id").isNotNull()).select(
            *ARRIVAL_SCHEMA.fieldNames()[:-1], bucket
        )
        write_batch(usable.hint("rebalance", "bucket"), arrivals_path, batch_id, by=("bucket",))
        kept = read_batches(spark, arrivals_path, ARRIVAL_SCHEMA)
        touched = kept.where(F.col("batch_id") == batch_id)
        buckets = [r.bucket for r in touched.select("bucket").distinct().collect()]
        candidates = touched.select("activity_id").distinct().join(initial_ids(), "activity_id", "left_anti")
        # Partition filters on the buckets come first; the ids then pick their own rows.
        history = kept.where(F.col("bucket").isin(buckets)).join(candidates, "activity_id", "left_semi")
        feed = history.where(F.col("record").isNotNull())
        records = latest_versions(valid_records(feed)).withColumnRenamed("id", "activity_id")
        payloads = history.where(F.col("record").isNull()).select("activity_id", "received_at", "payload")
        chosen = with_status(latest_payloads(payloads)).select(
            "activity_id", "payload", "status", F.coalesce("time_length", F.lit(0)).cast("bigint").alias("sample_rows")
        )
        stage = _staging(out, "ingest", spark)
        records.join(chosen, "activity_id").write.parquet(stage)
        staged = spark.read.parquet(stage)
        ok = F.col("status").isin(*COMMITTABLE)
        write_batch(
            staged.where(~ok).select("activity_id", "received_at", "payload", "status"),
            f"{out}/quarantine",
            batch_id,
        )
        bundles = staged.where(F.col("status") == STATUS_OK).select("activity_id", "payload")
        write_samples(explode_channels(with_status(bundles)), samples_path)
        clear_stale_samples(spark, samples_path, staged.where(~ok | (F.col("sample_rows") == 0)))
        decided = staged.withColumnRenamed("activity_id", "id")
        commit_records(spark, store, decided.where(ok).select(*RECORD_FIELDS), decided.where(~ok).select("id"))
        write_batch(
            staged.select("activity_id", "start_date", "sample_rows", ok.alias("committed")),
            f"{out}/committed",
            batch_id,
        )
        _remove_own(spark, stage)

    return _run(arrivals, checkpoint, handle, available_now)


def ingest_result(spark: SparkSession, out: str) -> DataFrame:
    """One row per id the stream committed, from the newest batch that decided it."""
    decided = latest_per_key(read_batches(spark, f"{out}/committed", INGEST_RESULT_SCHEMA), "activity_id")
    return decided.where(F.col("committed")).select("activity_id", "start_date", "sample_rows")


# ---------------------------------------------------------------------------
# Weekly rollup and enriched samples
# ---------------------------------------------------------------------------
#
# A sample counts in the one batch from which on both it and its activity's record
# are there. Until then it waits in a table of its own, so no batch reads the landing
# folder's history, and outputs are only ever added to.

LANDED_READINGS = ["activity_id", "time", *READING_CHANNELS]
WAITING_SCHEMA = T.StructType(
    [*[SAMPLE_SCHEMA[name] for name in LANDED_READINGS], T.StructField("bucket", T.IntegerType())]
)
KNOWN_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("activity_id", T.LongType()),
        T.StructField("start_date", T.TimestampType()),
        T.StructField("kilojoules", T.DoubleType()),
        T.StructField("bucket", T.IntegerType()),
    ]
)


def _arrivals(
    spark: SparkSession,
    landing: str,
    acts_pattern: str,
    samples_pattern: str,
    max_files: int | None = None,
) -> DataFrame:
    """Landed activity records and landed samples as one stream."""
    acts = read_landing(spark, landing, ACTIVITY_SCHEMA, acts_pattern, max_files)
    acts = acts.select(F.lit(True).alias("is_record"), F.col("id").alias("activity_id"), "start_date", "kilojoules")
    samples = read_landing(spark, landing, SAMPLE_SCHEMA, samples_pattern, max_files)
    samples = samples.select(F.lit(False).alias("is_record"), *LANDED_READINGS)
    rows = samples.unionByName(acts, allowMissingColumns=True)
    return rows.withColumn("bucket", F.pmod(F.hash("activity_id"), F.lit(ARRIVAL_BUCKETS)))


def _met(spark: SparkSession, batch: DataFrame, batch_id: int, out: str) -> tuple[DataFrame, DataFrame]:
    """(enriched samples, activity records) that count from this batch on.

    Records are kept in ``<out>/records``, samples without one in ``<out>/waiting``, both
    by a hash of the activity id, and only the buckets that the batch touches are read.
    Of several records of one id the first to land counts.
    """
    records_path, waiting_path = f"{out}/records", f"{out}/waiting"

    def buckets_of(rows: DataFrame) -> Column:
        return F.col("bucket").isin([r.bucket for r in rows.select("bucket").distinct().collect()])

    touched = buckets_of(batch)
    earlier = read_batches(spark, records_path, KNOWN_RECORD_SCHEMA).where(touched & (F.col("batch_id") < batch_id))
    landed = batch.where("is_record").select(*KNOWN_RECORD_SCHEMA.fieldNames()).dropDuplicates(["activity_id"])
    landed = landed.join(earlier, "activity_id", "left_anti")
    write_batch(landed.hint("rebalance", "bucket"), records_path, batch_id, by=("bucket",))

    known = read_batches(spark, records_path, KNOWN_RECORD_SCHEMA).where(touched & (F.col("batch_id") <= batch_id))
    new = known.where(F.col("batch_id") == batch_id)
    samples = batch.where(~F.col("is_record")).select(*WAITING_SCHEMA.fieldNames())
    unmatched = samples.join(known, "activity_id", "left_anti")
    write_batch(unmatched.hint("rebalance", "bucket"), waiting_path, batch_id, by=("bucket",))

    waited = read_batches(spark, waiting_path, WAITING_SCHEMA).where(buckets_of(new) & (F.col("batch_id") < batch_id))
    waited = waited.join(new, "activity_id", "left_semi")
    ready = samples.select(*LANDED_READINGS).unionByName(waited.select(*LANDED_READINGS))
    return enrich(ready, known.withColumnRenamed("activity_id", "id"), None, None), new


_ROLLUP_KEYS = ["series", "week_start", "zone_index"]
_ROLLUP_SUMS = ["seconds", "energy_sum", "energy_n", "activities"]

ROLLUP_SCHEMA = T.StructType(
    [
        T.StructField("series", T.StringType()),
        T.StructField("week_start", T.DateType()),
        T.StructField("zone_index", T.IntegerType()),
        T.StructField("seconds", T.LongType()),
        T.StructField("energy_sum", T.DecimalType(38, 6)),
        T.StructField("energy_n", T.LongType()),
        T.StructField("activities", T.LongType()),
    ]
)


def _weekly_sums(enriched: DataFrame, activities: DataFrame) -> DataFrame:
    """What samples and activity records add to the weekly rollup.

    Energy is an exact decimal sum with a count of non-null values, so a week whose
    energies are all null still reports null.
    """
    zones = [
        F.struct(F.lit(series).alias("series"), F.col(index).alias("zone_index"))
        for series, index in ((SERIES_POWER, "power_zone_index"), (SERIES_HR, "hr_zone_index"))
    ]
    seconds = enriched.select(week_start("ts").alias("week_start"), F.inline(F.array(*zones)))
    seconds = seconds.where("zone_index is not null").groupBy(*_ROLLUP_KEYS).agg(F.count("*").alias("seconds"))
    energy = activities.groupBy(F.lit(SERIES_ENERGY).alias("series"), week_start("start_date").alias("week_start")).agg(
        F.sum(F.col("kilojoules").cast(ROLLUP_SCHEMA["energy_sum"].dataType)).alias("energy_sum"),
        F.count("kilojoules").alias("energy_n"),
        F.count("*").alias("activities"),
    )
    return seconds.unionByName(energy, allowMissingColumns=True)


def _latest_version(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    versions = read_batches(spark, path, ROLLUP_SCHEMA)
    if before is not None:
        versions = versions.where(F.col("batch_id") < before)
    newest = versions.agg(F.max("batch_id")).scalar()
    return versions.where(F.col("batch_id") == newest).drop("batch_id")


def _rollup_rows(state: DataFrame) -> DataFrame:
    """The published weekly rollup from the additive state."""
    energy = F.col("series") == SERIES_ENERGY
    return state.select(
        *_ROLLUP_KEYS,
        F.when(~energy, F.col("seconds")).alias("seconds"),
        F.when(energy & (F.col("energy_n") > 0), F.col("energy_sum").cast("double")).alias("energy"),
    )


def stream_weekly_rollup(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    acts_pattern: str = "activities*.parquet",
    samples_pattern: str = "samples*.parquet",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Keep weekly energy and zone time current as activities and samples land.

    Each batch adds the samples and records that count from it on to the newest version
    of the rollup in ``<out>/weekly_state``. Version ``k`` is always built from the newest
    one before ``k``, so a replayed batch writes the same version again. The published
    table is ``<out>/weekly``.
    """
    state_path = f"{out}/weekly_state"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        added = _weekly_sums(*_met(spark, batch, batch_id, out))
        both = _latest_version(spark, state_path, before=batch_id).unionByName(added)
        state = both.groupBy(*_ROLLUP_KEYS).agg(*[F.sum(c).alias(c) for c in _ROLLUP_SUMS])
        write_batch(state.coalesce(1), state_path, batch_id)
        batch.unpersist()
        weekly = _rollup_rows(_latest_version(spark, state_path))
        weekly.coalesce(1).write.mode("overwrite").parquet(f"{out}/weekly")

    stream = _arrivals(spark, landing, acts_pattern, samples_pattern, max_files_per_trigger)
    return _run(stream, checkpoint, handle, available_now)


def weekly_rollup_result(spark: SparkSession, out: str) -> DataFrame:
    """The current weekly rollup from the newest state version."""
    return _rollup_rows(_latest_version(spark, f"{out}/weekly_state"))


ENRICHED_STREAM_SCHEMA = T.StructType(
    [
        T.StructField("ts", T.TimestampType()),
        T.StructField("activity_id", T.LongType()),
        T.StructField("time", T.LongType()),
        T.StructField("watts", T.LongType()),
        T.StructField("heartrate", T.LongType()),
        T.StructField("power_zone_index", T.IntegerType()),
        T.StructField("power_zone", T.StringType()),
        T.StructField("hr_zone_index", T.IntegerType()),
        T.StructField("hr_zone", T.StringType()),
    ]
)


def stream_enriched_samples(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    acts_pattern: str = "activities*.parquet",
    samples_pattern: str = "samples*.parquet",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Append enriched samples to ``<out>/enriched`` once their activity record has landed."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        enriched, _ = _met(spark, batch, batch_id, out)
        write_batch(enriched.select(*ENRICHED_STREAM_SCHEMA.fieldNames()), f"{out}/enriched", batch_id)
        batch.unpersist()

    stream = _arrivals(spark, landing, acts_pattern, samples_pattern, max_files_per_trigger)
    return _run(stream, checkpoint, handle, available_now)


def enriched_stream_result(spark: SparkSession, out: str) -> DataFrame:
    rows = read_batches(spark, f"{out}/enriched", ENRICHED_STREAM_SCHEMA)
    return rows.select(*ENRICHED_STREAM_SCHEMA.fieldNames())
