"""Source divergence against a plain computation over small made-up documents."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from wattweek.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, n long"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_divergence(rows, least, top):
    counts, holders = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, _ in rows:
        found = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(found)
        holders[lang or ""].update(set(found))
    out = []
    for lang, held in holders.items():
        terms = [t for t, n in held.items() if n >= least]
        sources = sorted(s for other, s in counts if other == lang)

        def frequencies(found):
            total = sum(found[t] for t in terms) + 2 * len(terms)
            return {t: 1 + 10**9 * (found[t] + 2) // total for t in terms}

        def gap(p, q):
            return (p - q) ** 2 // (p + q)

        own = {s: frequencies(counts[lang, s]) for s in sources}
        usual = frequencies(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = sorted((-sum(gap(own[s][t], own[o][t]) for t in terms), o) for o in sources if o != s)
            told = sorted((-gap(own[s][t], usual[t]), t) for t in terms if counts[lang, s][t] and own[s][t] > usual[t])
            out += [(lang, s, "pair", o, -v, i) for i, (v, o) in enumerate(pairs, 1)]
            out += [(lang, s, "term", t, -v, i) for i, (v, t) in enumerate(told[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("rows_per_tree, part_bytes", [(1 << 17, 1 << 20), (5, 16)])
def test_equals_plain_computation(spark, monkeypatch, rows_per_tree, part_bytes):
    monkeypatch.setattr(divergence, "ROWS_PER_TREE", rows_per_tree)
    monkeypatch.setattr(divergence, "PART_BYTES", part_bytes)
    random.seed(11)
    words = ["Alpha", "beta", "Élan", "ÉLAN", "x", "naïve", "日本", "it's", "a1b", "gamma-delta"]
    rows = []
    for i in range(300):
        source = f"s{min(int(random.expovariate(0.4)), 7)}"
        text = " ".join(random.choices(words, [1 + (hash_ + i % 3) % 7 for hash_ in range(10)], k=random.randint(0, 30)))
        rows.append((i, text, random.choice(["en", "fr"]), source, 1))
    rows += [(1, None, None, None, 1), (None, "", "en", "silent", 1), (2, "w" * 200, "de", "only", 1)] + rows[:5]
    found = divergence.source_divergence(spark.createDataFrame(rows, SCHEMA), 4, 3)
    assert sorted(map(tuple, found.collect())) == plain_divergence(rows, 4, 3)


def test_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def peak_mb(work):
    """Largest memory that Python and NumPy hold for ``work``, and its result."""
    tracemalloc.start()
    try:
        result = work()
        return tracemalloc.get_traced_memory()[1] / 1e6, result
    finally:
        tracemalloc.stop()


def test_counting_terms_of_much_text_takes_little_memory():
    words = "".join(map(chr, range(97, 123)))
    text = " ".join(a + b for a in words for b in words)  # 676 different terms
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 500, "source": ["web"] * 500, "text": [text] * 500})

    def total():
        return sum(pa.compute.sum(part["n"]).as_py() for part in divergence._count_terms(iter([batch] * 20)))

    peak, n = peak_mb(total)
    assert n == 20 * 500 * 676
    assert peak < 200


def test_summing_pairs_of_many_rows_takes_little_memory():
    generator = np.random.default_rng(5)
    n_rows, n_sources = 10_000, 12
    freqs = generator.integers(1, 10**6, (n_rows, n_sources))
    rows = pd.DataFrame({"places": [np.arange(n_sources)] * n_rows, "freqs": list(freqs), "n": 1})
    peak, sums = peak_mb(lambda: divergence.pair_sums(rows, np.full(n_sources, 7), n_rows))
    for a in range(n_sources):
        for b in range(a + 1, n_sources):
            p, q = freqs[:, a], freqs[:, b]
            assert sums[a, b] == ((p - q) ** 2 // (p + q)).sum()
    assert peak < 25
