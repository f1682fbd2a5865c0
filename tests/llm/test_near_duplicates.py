"""Near-duplicate groups against a comparison of all pairs of full shingle sets."""

import random

import pytest

from wattweek.llm import near_duplicates as module
from wattweek.llm.components import connected_components
from wattweek.llm.minhash import shingles, superminhash
from wattweek.llm.near_duplicates import near_duplicates


def shingle_set(text, n):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def expected(rows, n, percent):
    """Smallest id that links reach from each row, by all pairs."""
    sets = [shingle_set(t, n) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[find(i)] = min(doc_id, least.get(find(i), doc_id))
    return [(d, len(s), c := least.get(find(i)), d == c) for i, ((d, _), s) in enumerate(zip(rows, sets))]


def corpus():
    """Made-up documents: edited copies of a few texts, a passage that many share, and odd texts."""
    rnd = random.Random(4)
    word = lambda: "".join(rnd.choice("abcdefgh") for _ in range(4))
    shared = [word() for _ in range(60)]
    texts = []
    for copies, edits in ((60, 12), (25, 30), (3, 2), (1, 0), (1, 0)):
        base = [word() for _ in range(200)]
        for _ in range(copies):
            text = list(base)
            for _ in range(rnd.randrange(edits + 1)):
                text[rnd.randrange(len(text))] = word()
            texts.append(" ".join(text))
    texts += [" ".join([word() for _ in range(100)] + shared) for _ in range(60)]
    texts += ["a b", "A\tB ", "a b c", "", " \n", "one", "One", texts[0], texts[0].upper(), "é b c d", "É b c d"]
    rnd.shuffle(texts)
    rows = [(i * 3, t) for i, t in enumerate(texts)]
    return rows + [(None, texts[0]), (None, None), (None, "only this one has no id"), rows[5]]


@pytest.mark.parametrize("words, percent, chunk", [(3, 85, 2048), (5, 80, 16)])
def test_groups_equal_all_pairs(spark, monkeypatch, words, percent, chunk):
    monkeypatch.setattr(module, "CHUNK_NODES", chunk)
    rows = corpus()
    documents = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, node string")
    got = [tuple(r) for r in near_duplicates(documents, words, percent).collect()]
    assert sorted(got, key=str) == sorted(expected(rows, words, percent), key=str)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_signatures_agree_as_the_sets_do():
    rnd = random.Random(2)
    for similarity in (0.2, 0.5, 0.85):
        agree = []
        for _ in range(60):
            words = [str(rnd.random()) for _ in range(300)]
            n = round(300 * similarity)
            half = (300 - n) // 2
            a, b = words[: n + half], words[:n] + words[n + half :]
            agree.append((superminhash(shingles(" ".join(a), 1)) == superminhash(shingles(" ".join(b), 1))).mean())
        assert sum(agree) / len(agree) == pytest.approx(n / 300, abs=0.03)


def test_components_of_chains_stars_and_rings(spark):
    edges = [(i, i + 1) for i in range(0, 200)] + [(1000, 1000 + i) for i in range(1, 300)] + [(7000, 7002), (7002, 7001), (7001, 7000)]
    edges += [(5, 5), (9001, 9000), (9000, 9001)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    want = {n: 0 for n in range(201)} | {1000 + i: 1000 for i in range(300)} | {7000 + i: 7000 for i in range(3)}
    assert got == want | {9000: 9000, 9001: 9000}
