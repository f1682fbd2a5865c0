"""The mix's targets against plain water-filling, and its shares, limits and order."""

import re

import pytest

from wattweek.llm.mixing import mix_sources, source_targets


def plain_targets(sizes, weights=(5, 2, 1), repeats=3):
    """Targets by source, resharing what is above a limit until none is above."""
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, open_ = {}, set(order)
    while open_:
        level = (sum(sizes.values()) - sum(full.values())) / sum(weight[s] for s in open_)
        above = {s for s in open_ if weight[s] * level > repeats * sizes[s]}
        if not above:
            return full | {s: weight[s] * level for s in open_}
        full |= {s: repeats * sizes[s] for s in above}
        open_ -= above
    return full


@pytest.mark.parametrize(
    "sizes",
    [
        {"a": 100, "b": 100, "c": 100},
        {"a": 1, "b": 1000, "C": 30, None: 5, "": 400, "é": 2, "z": 0},
        {"a": 7},
        {None: 0},
    ],
)
def test_targets(spark, sizes):
    rows = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, size long")
    got = {r.source: r.target for r in source_targets(rows).collect()}
    assert got == {s: pytest.approx(t) for s, t in plain_targets(sizes).items()}


def corpus(spark):
    """Made-up documents: a large source, small ones, odd texts and repeated rows."""
    rows = [(i, "w " * (i % 50 + 1), "big") for i in range(600)] + [(i, "x\ty\x0bz q", f"s{i % 7}") for i in range(600, 900)]
    rows += [(900, "w " * 5000, None), (901, None, "big"), (902, "", "s1"), (903, " \n", "only"), (1, "w w", "big"), (1, "w w", "big")]
    return rows, spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, size int")


def test_documents_and_order(spark):
    rows, documents = corpus(spark)
    parts, order = mix_sources(documents)
    got, order = parts.collect(), order.collect()
    size = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    assert sorted((r.doc_id, r.size) for r in got) == sorted((i, size(t)) for i, t, _ in rows)
    sizes = {}
    for _, t, s in rows:
        sizes[s] = sizes.get(s, 0) + size(t)
    targets, total = plain_targets(sizes), sum(sizes.values())
    by_source = {}
    for r in got:
        assert 0 <= r.taken <= 3 * r.size
        by_source.setdefault((r.source_size, r.target), []).append(r.taken)
    slots = 8192  # the next power of two from eight for each document with words
    slot = total / slots
    for s, n in sizes.items():
        near = [(k, v) for k, v in by_source.items() if k == (n, pytest.approx(targets[s]))]
        same = sum(sizes[o] == n and targets[o] == pytest.approx(targets[s]) for o in sizes)
        assert near and abs(sum(near[0][1]) - same * targets[s]) <= same * (slot + 1)
    assert sum(r.words for r in order) == sum(r.taken for r in got)
    # Every stretch of the order holds the large documents' source in its share.
    first = [r for r in order if r.slot < slots // 2]
    assert sum(r.words for r in first if r.doc_id == 900) == pytest.approx(
        sum(r.words for r in order if r.doc_id == 900) / 2, rel=0.02
    )
    again = mix_sources(documents.repartition(3))[0].collect()
    assert sorted(map(tuple, again), key=str) == sorted(map(tuple, got), key=str)


def test_empty_table(spark):
    parts, order = mix_sources(spark.createDataFrame([], "doc_id long, text string, source string"))
    assert parts.collect() == order.collect() == []
