"""Shards of equal size that keep linked documents together, by balanced label propagation.

Documents are linked when they share a group, such as a text or a site. Linked ones
start in shards at random. In every round each of them looks for the shard that holds
most of its neighbours and asks to move there. Shards admit what other documents
leave in exchange, and what their free capacity takes; when more ask, a hash decides
who moves. A group larger than a shard fills one after the other. Documents without
links are dealt last, so that they level the sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattweek.llm.skew import join_counted, running_total
from wattweek.llm.storage import numbered, staged

SHARDS = 8
MOST_ROUNDS = 20
#: Propagation ends when less than this share of the linked bytes may move.
SETTLED = 0.001
#: Linked documents fill shards up to this share; the rest levels out chance.
FILLED = 0.97


def _fraction(*columns: Column | str) -> Column:
    """A number in [0, 1) that a hash of the columns gives."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 30)) / (1 << 30)


def _linked(rows: DataFrame) -> DataFrame:
    """(row_no, mark, size, groups) of rows that share a group with another, with only such groups."""
    members = rows.select("row_no", "mark", "size", F.explode(F.array_distinct("groups")).alias("group"))
    shared = staged(members.where("group is not null").groupBy("group").agg(F.count("*").alias("n")).where("n > 1"))
    found = join_counted(members, shared, "group", "n")
    return found.groupBy("row_no", "mark", "size").agg(F.collect_list("group").alias("groups"))


def _wishes(placed: DataFrame, shards: int, is_open: list[bool]) -> DataFrame:
    """``placed`` with ``best``: the open shard, or the own one, that holds most neighbours.

    A document counts as one neighbour of its own. A hash of group and shard breaks ties,
    so that the members of a group agree.
    """
    members = placed.withColumn("group", F.explode("groups"))
    held = F.array(*[F.count_if(F.col("shard") == k) for k in range(shards)])
    held = staged(members.groupBy("group").agg(held.alias("held"), F.count("*").alias("n")))
    near = join_counted(members, held, "group", "n")
    itself = 1 - 1 / F.size("groups")  # counted in each of its groups
    scores = [
        F.sum(F.col("held")[k] - F.when(F.col("shard") == k, itself).otherwise(0) + _fraction("group", F.lit(k)) / 2).alias(f"near_{k}")
        for k in range(shards)
    ]
    scored = near.groupBy("row_no", "mark", "size", "groups", "shard").agg(*scores)
    offered = [
        F.when(F.lit(is_open[k]) | (F.col("shard") == k), F.struct(F.col(f"near_{k}").alias("near"), F.lit(k).alias("k")))
        for k in range(shards)
    ]
    return scored.select("row_no", "mark", "size", "groups", "shard", F.array_max(F.array(*offered))["k"].alias("best"))


def _admitted(flows: dict[tuple[int, int], int], shards: int, capacity: float) -> tuple[list[float], list[bool]]:
    """The share of each flow between shards that may move, and which shards still take documents.

    ``flows`` sums the sizes that want from one shard to another, or to stay. Opposite
    flows are exchanged; what remains is admitted in proportion to the free capacity.
    """
    load = [sum(flows.get((i, j), 0) for j in range(shards)) for i in range(shards)]
    moves = {(i, j): min(s, flows.get((j, i), 0)) for (i, j), s in flows.items() if i != j}
    for j in range(shards):
        asked = {(i, k): s - moves[i, k] for (i, k), s in flows.items() if k == j != i}
        room = max(0.0, capacity - load[j])
        for flow, size in asked.items():
            moves[flow] += size * min(1.0, room / max(1, sum(asked.values())))
    after = [load[k] + sum(m * ((j == k) - (i == k)) for (i, j), m in moves.items()) for k in range(shards)]
    leaving = [sum(s - moves[i, j] for (i, j), s in flows.items() if i == k != j) for k in range(shards)]
    is_open = [capacity - after[k] > 0.01 * capacity or leaving[k] > 0.01 * capacity for k in range(shards)]
    return [moves.get((i, j), 0) / max(1, flows.get((i, j), 0)) for i in range(shards) for j in range(shards)], is_open


def propagate(linked: DataFrame, shards: int, capacity: float) -> DataFrame:
    """(row_no, mark, size, shard) for ``linked`` after rounds of balanced label propagation."""
    placed = linked.withColumn("shard", F.floor(_fraction("mark") * shards).cast("int"))
    is_open = [True] * shards
    for turn in range(MOST_ROUNDS):
        wishes = staged(_wishes(placed, shards, is_open))
        sums = wishes.groupBy("shard", "best").agg(F.sum("size").alias("size")).collect()
        flows = {(r.shard, r.best): r.size for r in sums}
        share, is_open = _admitted(flows, shards, capacity)
        allowed = F.array(*map(F.lit, share))[F.col("shard") * shards + F.col("best")]
        # Where groups overlap, neighbours that all move at once would miss each other.
        moves = _fraction("mark", "row_no", F.lit(turn)) < F.when(F.size("groups") > 1, allowed / 2).otherwise(allowed)
        placed = wishes.select("row_no", "mark", "size", "groups", F.when(moves, F.col("best")).otherwise(F.col("shard")).alias("shard"))
        moved = sum(s * share[i * shards + j] for (i, j), s in flows.items() if i != j)
        if moved <= SETTLED * sum(flows.values()):
            break
    return placed.select("row_no", "mark", "size", "shard")


def _loads(placed: DataFrame) -> dict[int | None, int]:
    """Size of each shard, and of the rows without one."""
    return {r.shard: r.size for r in placed.groupBy("shard").agg(F.sum("size").alias("size")).collect()}


def _dealt(placed: DataFrame, part: Column, shards: int, target: float, n_rows: int) -> DataFrame:
    """``placed`` with the rows of ``part`` that had no shard dealt in proportion to what each shard lacks.

    They are laid end to end, and the line is cut where one shard is served.
    """
    load = _loads(placed)
    waiting = F.col("shard").isNull() & part
    line = running_total(placed.where(waiting).drop("shard"), [], ["mark", "row_no"], F.col("size"), "offset", n_rows)
    lacks = [max(0.0, target - load.get(k, 0)) for k in range(shards)]
    middle = F.col("offset") + F.col("size") / 2
    length = placed.where(waiting).agg(F.sum("size")).first()[0] or 0
    ends = [length * sum(lacks[: k + 1]) / max(1.0, sum(lacks)) for k in range(shards - 1)]
    shard = sum([(middle >= end).cast("int") for end in ends], F.lit(0))
    return placed.where(~waiting).unionByName(line.withColumn("shard", shard).drop("offset"))


def shard_documents(documents: DataFrame, groups: Column, shards: int = SHARDS) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row of ``documents`` (doc_id, text).

    ``groups`` is an array of longs: rows with a common element are linked. ``size`` is
    the number of UTF-8 bytes of the text plus 1; shards differ in their sum by about one
    document. ``slot`` numbers the rows of a shard from 0. A null text counts as empty.
    Null groups link nothing. Null or repeated ids and repeated rows are rows like any
    other; extra columns are ignored, and an empty table gives an empty result.
    """
    content = F.coalesce("text", F.lit(""))
    rows = documents.select(
        "doc_id",
        (F.octet_length(content) + 1).cast("long").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"),
        F.xxhash64("doc_id", "text").alias("mark"),
        groups.alias("groups"),
    )
    rows = numbered(rows)
    totals = rows.agg(F.count("*").alias("n"), F.coalesce(F.sum("size"), F.lit(0)).alias("size")).first()
    target = totals.size / shards
    placed = staged(propagate(_linked(rows), shards, FILLED * target))
    # Chance may overfill a shard: its surplus is dealt again with the unlinked documents.
    load = _loads(placed)
    keeps = [min(1.0, FILLED * target / load[k]) if load.get(k, 0) > target else 1.0 for k in range(shards)]
    placed = placed.where(_fraction("row_no", "mark") < F.array(*map(F.lit, keeps))[F.col("shard")])
    placed = staged(rows.drop("groups").join(placed.select("row_no", "shard"), "row_no", "left"))
    # The short ones come last: they make up for what the long ones leave uneven.
    for part in (F.col("size") > totals.size / max(1, totals.n), F.lit(True)):
        placed = staged(_dealt(placed, part, shards, target, totals.n))
    slots = running_total(placed, ["shard"], ["mark", "row_no"], F.lit(1).cast("long"), "slot", totals.n)
    return slots.select("doc_id", "size", "text_crc32", "shard", "slot")
