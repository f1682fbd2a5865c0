"""Shards of equal size that keep linked documents together; all documents are made up."""

import random
import zlib

from pyspark.sql import functions as F

from wattweek.llm.sharding import shard_documents

SCHEMA = "doc_id long, text string, row_no long, shard string"


def text_key():
    return F.array(F.xxhash64("text"))


def frame(spark, texts):
    return spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(texts)], SCHEMA)


def check(rows, texts, shards):
    """Every row once, with its size and checksum, and slots without gaps; returns the shards' sizes."""
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in rows) == sorted(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in enumerate(texts)
    )
    for k in range(shards):
        slots = sorted(r.slot for r in rows if r.shard == k)
        assert slots == list(range(len(slots)))
    return [sum(r.size for r in rows if r.shard == k) for k in range(shards)]


def test_copies_stay_together_and_sizes_are_even(spark):
    random.seed(5)
    texts = [f"copy {i % 60} " * 20 for i in range(240)] + ["é" * random.randint(1, 400) + str(i) for i in range(800)]
    texts += [None, None, "", "x" * 3000]
    rows = shard_documents(frame(spark, texts), text_key(), 4).collect()
    sizes = check(rows, texts, 4)
    assert max(sizes) - min(sizes) <= 0.02 * sum(sizes) / 4
    for i in range(60):
        assert len({r.shard for r in rows if r.doc_id < 240 and r.doc_id % 60 == i}) == 1


def test_group_larger_than_a_shard_is_split_into_few(spark):
    texts = ["the same text"] * 800 + [f"text no {i:04}" for i in range(1200)]
    rows = shard_documents(frame(spark, texts), text_key(), 8).collect()
    sizes = check(rows, texts, 8)
    assert max(sizes) - min(sizes) <= 0.02 * sum(sizes) / 8
    held = [sum(r.shard == k for r in rows if r.doc_id < 800) for k in range(8)]
    assert sum(sorted(held)[-4:]) >= 0.9 * 800  # 3.2 shards would hold them all


def test_chains_of_links_are_cut_rarely(spark):
    """Documents linked in rings of ten through groups of two: few links join different shards."""
    ring = lambda i: [i, i // 10 * 10 + (i + 1) % 10]
    rows = spark.createDataFrame([(i, "word " * 9, ring(i)) for i in range(2000)], "doc_id long, text string, links array<long>")
    shard = {r.doc_id: r.shard for r in shard_documents(rows, F.col("links"), 4).collect()}
    cut = sum(shard[i] != shard[i // 10 * 10 + (i - 1) % 10] for i in range(2000))
    # At random three quarters are cut; a ring settles once everyone has a neighbour beside them.
    assert cut < 0.55 * 0.75 * 2000
    sizes = [list(shard.values()).count(k) for k in range(4)]
    assert max(sizes) - min(sizes) <= 2


def test_odd_rows(spark):
    odd = spark.createDataFrame([(None, None, 1, "a"), (None, None, 1, "a"), (3, "", None, None), (3, "x", 2, "b")], SCHEMA)
    rows = shard_documents(odd, F.lit(None).cast("array<long>"), 3).collect()
    assert sorted(r.size for r in rows) == [1, 1, 1, 2] and all(0 <= r.shard < 3 for r in rows)
    assert shard_documents(odd.limit(0), text_key()).count() == 0
