"""Mixing the sources of a corpus to target weights.

Every source gets a share of the mix. A low-discrepancy schedule spreads the shares
evenly over training time: slot ``t`` of ``2^m`` stands at the van der Corput point
of ``t`` on the unit line, which the cumulative shares divide among the sources.
The points are the bit-reversed slot numbers, so each source's slots follow from its
stretch of the line without comparing slots to sources. Each source's documents are
shuffled and laid end to end, cut into blocks of equal numbers of words, and its
n-th slot takes its n-th block; after the last block the source starts over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattweek.llm.storage import numbered, staged

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
#: Slots per document; a source's share of the mix is off by at most one slot.
SLOTS_PER_DOCUMENT = 8
#: Rows that a running sum orders in one group.
ROWS_PER_STRETCH = 4096
SLOTS_PER_STEP = 1 << 16


def count_words(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = MOST_REPEATS) -> DataFrame:
    """(source, source_no, source_size, target) for the sources of ``sizes`` (source, size).

    Sources in code point order, null last, weigh ``weights`` in turn and share the
    total size. No target exceeds ``repeats`` times its source's size; what is above
    is shared among the others by weight until none is above. The level at which
    sources fill is the largest that any split into full and open sources gives.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.row_number().over(in_order) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    weighed = per_source.select("source", "source_size", place.alias("source_no"), weight.alias("weight"))
    cap = F.col("source_size") * repeats
    fills_first = Window.orderBy(cap / F.col("weight"), "source_no")
    before = fills_first.rowsBetween(Window.unboundedPreceding, -1)
    after = fills_first.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0))) / F.sum(
        "weight"
    ).over(after)
    levelled = weighed.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    return levelled.select(
        "source", "source_no", "source_size", F.least(F.col("weight") * F.col("level"), cap.cast("double")).alias("target")
    )


def _running_sum(df: DataFrame, stretch: Column, order: list, value: str, total: str) -> DataFrame:
    """``df`` with ``total``, the sum of ``value`` over the same source's earlier rows.

    Rows are ordered by stretch and then by ``order``; only single stretches are
    sorted in one group, so a source of any size is spread over many tasks. Spark takes
    exploded rows for as few as they came from, so the joins here must not be broadcast.
    """
    df = df.withColumn("stretch", stretch)
    sums = df.groupBy("source_no", "stretch").agg(F.sum(value).alias("within"))
    earlier = Window.partitionBy("source_no").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("source_no", "stretch", F.coalesce(F.sum("within").over(earlier), F.lit(0)).alias("start"))
    inside = Window.partitionBy("source_no", "stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = df.withColumn("inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return placed.join(starts.hint("merge"), ["source_no", "stretch"]).withColumn(total, F.col("start") + F.col("inside")).drop(
        "stretch", "inside", "start"
    )


def slot_schedule(targets: DataFrame, log2_slots: int) -> DataFrame:
    """(source_no, slot, rank): who provides each slot, and the slot's rank within its source."""
    slots = 1 << log2_slots
    line = Window.orderBy("source_no")
    end = F.sum("target").over(line) / F.sum("target").over(Window.partitionBy())
    bounds = targets.withColumn("to", F.round(end * slots).cast("long"))
    bounds = bounds.withColumn("from", F.coalesce(F.lag("to").over(line), F.lit(0)))
    steps = bounds.where("to > from").withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.expr(f"(to - from - 1) div {SLOTS_PER_STEP}")))
    )
    first = F.col("from") + F.col("step") * SLOTS_PER_STEP
    # The few rows of steps become many slots, so the number of tasks is stated: Spark would merge them into one.
    tasks = min(int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-slots // SLOTS_PER_STEP))
    points = steps.repartition(tasks, "source_no", "step").select(
        "source_no", F.explode(F.sequence(first, F.least(first + SLOTS_PER_STEP, "to") - 1)).alias("point")
    )
    digits = F.lpad(F.bin("point"), log2_slots, "0") if log2_slots else F.lit("0")
    timed = points.select("source_no", F.conv(F.reverse(digits), 2, 10).cast("long").alias("slot"), F.lit(1).alias("one"))
    return _running_sum(timed, F.expr(f"slot div {SLOTS_PER_STEP}"), ["slot"], "one", "rank").drop("one")


def mix_sources(
    documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = MOST_REPEATS
) -> tuple[DataFrame, DataFrame]:
    """The documents' part in a mix of all sources, and the training order.

    Takes rows (doc_id, text, source). The first result has one row for each of them:
    (doc_id, size, source_size, target, taken), where ``taken`` counts the document's
    words in the mix, repeats included, at most ``repeats`` times its size. The second
    lists (slot, doc_id, first_word, words): what each slot takes, in training order.
    Documents with null or empty text have size 0 and no part; a null source is a
    source of its own. Repeated rows and null ids are kept, other columns ignored. An
    empty table gives empty results. Runs over the same rows agree.
    """
    sizes = numbered(
        documents.select("doc_id", "source", count_words(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("shuffle"))
    )
    totals = sizes.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("words"), F.count_if(F.col("size") > 0).alias("documents")).first()
    log2_slots = (max(1, totals.documents) * SLOTS_PER_DOCUMENT - 1).bit_length()
    block = max(totals.words, 1) / (1 << log2_slots)
    stretches = -(-max(1, totals.documents) // ROWS_PER_STRETCH)

    targets = staged(source_targets(sizes, weights, repeats).coalesce(1))
    schedule = slot_schedule(targets.where("target > 0"), log2_slots)
    held = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    laid = _running_sum(
        held.where("size > 0"), F.pmod("shuffle", F.lit(stretches)), ["shuffle", "doc_id", "size", "row_no"], "size", "offset"
    )
    copies = laid.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
    begin = F.col("epoch") * F.col("source_size") + F.col("offset")
    copies = copies.select("source_no", "row_no", "doc_id", "size", begin.alias("begin"))
    first = F.floor(F.col("begin") / block)
    last = F.floor((F.col("begin") + F.col("size")) / block)
    pieces = copies.withColumn("rank", F.explode(F.sequence(first, last)))
    start = F.greatest("begin", F.floor(F.col("rank") * F.lit(block)))
    stop = F.least(F.col("begin") + F.col("size"), F.floor((F.col("rank") + 1) * F.lit(block)))
    pieces = pieces.select(
        "source_no", "rank", "row_no", "doc_id", (start - F.col("begin")).alias("first_word"), (stop - start).alias("words")
    ).where("words > 0")
    order = pieces.join(schedule.hint("merge"), ["source_no", "rank"])
    taken = order.groupBy("row_no").agg(F.sum("words").alias("taken"))
    parts = held.join(taken, "row_no", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )
    return parts, order.select("slot", "doc_id", "first_word", "words")
