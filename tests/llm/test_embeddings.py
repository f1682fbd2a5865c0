"""Embedding links and nearest neighbours against brute force."""

import tracemalloc

import numpy as np
import pandas as pd
import pytest

from wattweek.llm import embedding_join, nearest, vectors as embedding_vectors
from wattweek.llm.embedding_join import link_embeddings
from wattweek.llm.nearest import nearest_neighbours

ODD = [None, [0.0] * 12, [float("nan")] * 12, [float("inf")] + [1.0] * 11, [None] + [1.0] * 11]


def vectors(spark, n=700, dimensions=12):
    """Made-up vectors in clusters, with copies, multiples, odd ones, a repeated row and a null id."""
    random = np.random.default_rng(8)
    centres = random.normal(size=(40, dimensions))
    rows = centres[random.integers(0, 40, n)] + random.normal(scale=0.25, size=(n, dimensions))
    rows[50:80], rows[100:110] = rows[50], rows[50] * 3
    table = [(i * 5, r) for i, r in enumerate(rows.tolist())]
    usable = [*table, table[7], (None, table[50][1])]
    odd = [(100_000 + i * 100, v) for i, v in enumerate(ODD)]
    frame = spark.createDataFrame([(*r, 1) for r in usable + odd], "vec_id long, embedding array<double>, node int")
    return usable, odd, frame


@pytest.mark.parametrize("stretch, leaf", [(2048, 256), (64, 9)])
def test_links_equal_all_pairs(spark, monkeypatch, stretch, leaf):
    monkeypatch.setattr(embedding_join, "STRETCH", stretch)
    monkeypatch.setattr(embedding_join, "LEAF", leaf)
    usable, odd, frame = vectors(spark)
    matrix = np.array([v for _, v in usable])
    unit = matrix / np.linalg.norm(matrix, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    component = np.arange(len(usable))
    for _ in usable:
        component = np.array([component[row].min() for row in linked])
    least = {}
    for (i, _), c in zip(usable, component):
        if i is not None:
            least[c] = min(i, least.get(c, i))
    want = [(i, int(n) - 1, least[c], i == least[c]) for (i, _), n, c in zip(usable, linked.sum(1), component)]
    want += [(i, 0, i, True) for i, _ in odd]
    assert sorted(map(tuple, link_embeddings(frame).collect()), key=str) == sorted(want, key=str)


def test_vectors_are_not_written_for_every_pair(spark):
    """Stretches meet where they are stored: a shuffle would hold each one as often as it meets another."""
    columns = "stretch long, nodes array<long>, copies array<long>, vectors binary, low array<double>, high array<double>"
    rows = [(i, [i], [1], b"", [float(i)], [i + 0.5]) for i in range(4)]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pairs = embedding_join._meeting(spark.createDataFrame(rows, columns), 0.6)
        found = {(r.stretch, r.other_stretch) for r in pairs.collect()}
        plan = pairs._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert found == {(i, j) for i in range(4) for j in (i, i + 1) if j < 4}
    assert "CartesianProduct" in plan and "Exchange" not in plan


def test_nearest_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "VECTORS_PER_LIST", 100)
    monkeypatch.setattr(nearest, "CHUNK_ROWS", 50)
    usable, _, frame = vectors(spark)
    usable = [r for r in usable[:-2]]
    ids, matrix = np.array([i for i, _ in usable]), np.array([v for _, v in usable])
    got = {}
    for r in nearest_neighbours(frame.dropDuplicates(["vec_id"]), frame.where("vec_id % 100 = 0")).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    assert set(got) == {i for i in ids.tolist() if i % 100 == 0}
    hits = 0
    for query, found in got.items():
        distance = np.sqrt(((matrix - matrix[ids == query][0]) ** 2).sum(1))
        order = [k for k in np.lexsort((ids, distance)) if ids[k] != query][:10]
        assert sorted(found) == list(range(1, 11))
        for vec_id, score in found.values():
            assert score == pytest.approx(distance[ids == vec_id][0], abs=1e-12)
        ranked = [found[k][::-1] for k in range(1, 11)]
        assert ranked == sorted(ranked)
        hits += len({ids[k] for k in order} & {v for v, _ in found.values()})
    assert hits / (10 * len(got)) >= 0.95


def test_fitting_many_lists_takes_little_memory():
    """The distances of all vectors to all centres would take 134 MB at once."""
    rows = np.random.default_rng(6).normal(size=(8192, 8))
    tracemalloc.start()
    try:
        centres, scanned = nearest.fit_lists(rows, 2048, 10)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(centres) == 2048 and 1 <= scanned <= 2048 and most < 100e6


@pytest.mark.parametrize("ids", [400, 2])
def test_sample_is_full_whatever_the_keys(spark, monkeypatch, ids):
    monkeypatch.setattr(embedding_vectors, "SAMPLE_VECTORS", 50)
    frame = spark.createDataFrame([(i % ids, [float(i)]) for i in range(400)], "vec_id long, embedding array<double>")
    got = embedding_vectors.sample(frame, "vec_id", 400)
    assert len(np.unique(got)) == 50


@pytest.mark.parametrize("dimensions", [32, 100, 384])
def test_one_query_among_copies(dimensions):
    random = np.random.default_rng(4)
    rotation = np.linalg.qr(random.normal(size=(dimensions, dimensions)))[0]
    rows = random.normal(size=(300, dimensions))
    rows[:60] = rows[0]
    table = pd.DataFrame({"vec_id": range(300), "embedding": rows.tolist()})
    found = nearest._scan(table, table[:1], rotation, 10)
    assert found["vec_id"].tolist() == list(range(1, 11)) and not found["score"].any()


@pytest.mark.parametrize("seed", range(40))
def test_ten_candidates_are_all_found(seed):
    """The rows that set the bound stay, however the tests judge them."""
    random = np.random.default_rng(seed)
    rotation = np.linalg.qr(random.normal(size=(384, 384)))[0]
    rows = random.normal(size=(11, 384)) * random.exponential(size=384) ** 3 @ rotation.T
    table = pd.DataFrame({"vec_id": range(11), "embedding": rows.tolist()})
    assert len(nearest._scan(table, table, rotation, 10)) == 110


def test_small_far_cluster_finds_ten(spark, monkeypatch):
    """Five vectors far from all others have only four neighbours in their own list."""
    monkeypatch.setattr(nearest, "VECTORS_PER_LIST", 50)
    random = np.random.default_rng(1)
    rows = np.concatenate([random.normal(size=(600, 8)), 500 + random.normal(size=(5, 8))])
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(rows.tolist())], "vec_id long, embedding array<double>")
    found = nearest_neighbours(frame, frame.where("vec_id >= 600")).collect()
    assert len(found) == 50 and sum(r.vec_id >= 600 for r in found) == 20


def test_few_rows(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert link_embeddings(empty).collect() == nearest_neighbours(empty, empty).collect() == []
    two = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 2.0])], "vec_id long, embedding array<float>")
    assert [r.n_links for r in link_embeddings(two).collect()] == [0, 0]
    assert [(r.query_id, r["rank"], r.vec_id) for r in nearest_neighbours(two, two).collect()] == [(1, 1, 2), (2, 1, 1)]
