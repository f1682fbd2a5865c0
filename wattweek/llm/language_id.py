"""Language identification with character language models.

Each language has an interpolated Kneser-Ney model of letters and word ends, kept as
sorted arrays of n-gram hashes. A text gets the language with the lowest
cross-entropy per character. A text that even this model finds far more surprising
than the language's own documents is rejected; how far is calibrated on documents
that the models were not fitted to.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattweek.llm.storage import in_training_fold

ORDER = 4
UNDETERMINED = "und"
#: Documents per language to fit to, about; the fifth of them calibrates rejection.
SAMPLE_DOCUMENTS = 2000
#: Rejection starts this much beyond the surprise that this share of the calibration documents stays
#: below; the rest may be mislabelled or garbage.
SLACK = 3.0
USUAL_SHARE = 0.95
#: Standard deviation of normally distributed values over their median deviation.
NORMAL = 1.4826
PART_CHARS = 1 << 20
LETTER = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def char_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a text and their counts; both empty if it has no letter.

    Letters count in lower case, everything between words as one word end. An n-gram
    packs four characters of 16 bits; letters beyond them share codes.
    """
    grams, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for start in range(0, len(text), PART_CHARS):
        points = np.frombuffer(text[start : start + PART_CHARS].lower().encode("utf-32-le", "replace"), "<u4")
        codes = np.where(LETTER[points], np.maximum(points & 0xFFFF, 1), 0).astype(np.uint64)
        codes = np.concatenate([np.zeros(ORDER - 1, np.uint64), codes, np.zeros(1, np.uint64)])
        keep = np.ones(len(codes), bool)
        keep[ORDER - 1 :] = (codes[ORDER - 1 :] != 0) | (codes[ORDER - 2 : -1] != 0)
        codes = codes[keep]
        if len(codes) < ORDER:
            continue
        packed = codes[ORDER - 1 :].copy()
        for back in range(1, ORDER):
            packed |= codes[ORDER - 1 - back : len(codes) - back] << np.uint64(16 * back)
        found, n = np.unique(packed, return_counts=True)
        grams.append(found)
        counts.append(n)
    if len(grams) <= 2:
        return grams[-1], counts[-1]
    return _summed(np.concatenate(grams), np.concatenate(counts))


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, place = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(place, values, len(distinct)).astype(np.int64)


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the keys in a sorted table, and which of them it holds."""
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


class LanguageModel:
    """Interpolated Kneser-Ney model of one language."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        """``grams``: sorted distinct n-grams of the highest order, with their counts."""
        self.levels = []
        for order in range(ORDER, 0, -1):
            ones, twos = (counts == 1).sum(), (counts == 2).sum()
            discount = ones / (ones + 2 * twos) if ones and twos else 0.5
            histories, place = np.unique(grams >> np.uint64(16), return_inverse=True)
            totals = np.bincount(place, counts)
            held_back = discount * np.bincount(place) / totals
            self.levels.append((grams, (counts - discount) / totals[place], histories, held_back))
            if order > 1:
                # Lower orders count the different characters that an n-gram follows.
                grams, counts = np.unique(grams & np.uint64((1 << 16 * (order - 1)) - 1), return_counts=True)
        self.letters = len(grams) + 1

    def log_chance(self, grams: np.ndarray) -> np.ndarray:
        """Log probability of each n-gram's last character after the ones before it."""
        chance = np.full(len(grams), 1 / self.letters)
        for order, (known, share, histories, held_back) in zip(range(1, ORDER + 1), reversed(self.levels), strict=True):
            own = grams & np.uint64((1 << 16 * order) - 1)
            at, seen = _find(histories, own >> np.uint64(16))
            place, listed = _find(known, own)
            chance = np.where(seen, np.where(listed, share[place], 0) + held_back[at] * chance, chance)
        return np.log(chance)


@dataclass
class LanguageIdentifier:
    """Models of all languages, and how surprising a document of each may be."""

    names: list[str]
    models: list[LanguageModel]
    grams: np.ndarray = field(init=False)
    chances: np.ndarray = field(init=False)
    #: For each language: median cross-entropy, its variance between documents and within them, and the limit.
    usual: np.ndarray | None = None

    def __post_init__(self):
        self.grams = np.unique(np.concatenate([m.levels[0][0] for m in self.models]))
        self.chances = np.stack([m.log_chance(self.grams) for m in self.models], 1).astype(np.float32)

    def entropies(self, text: str) -> tuple[np.ndarray, int]:
        """Cross-entropy per character under each language, and the number of characters."""
        grams, counts = char_ngrams(text)
        if not len(grams):
            return np.zeros(len(self.names)), 0
        at, known = _find(self.grams, grams)
        total = counts[known] @ self.chances[at[known]].astype(np.float64)
        if not known.all():
            rare = grams[~known]
            total = total + np.array([counts[~known] @ m.log_chance(rare) for m in self.models])
        return -total / counts.sum(), int(counts.sum())

    def surprise(self, language: int, entropy: float, n: int) -> float:
        """Deviation from the language's own documents, in standard deviations for this length."""
        middle, between, within, _ = self.usual[language]
        return (entropy - middle) / np.sqrt(between + within / n)

    def calibrate(self, measured: dict[str, list[tuple[float, int]]]) -> None:
        """Sets the limits of rejection from documents of each language: their cross-entropy and length."""
        self.usual = np.tile([0.0, 1.0, 1.0, np.inf], (len(self.names), 1))
        for i, name in enumerate(self.names):
            seen = [(e, n) for e, n in measured.get(name, []) if n]
            if len(seen) < 20:
                continue  # too few to say what is usual: nothing is rejected
            entropy, n = np.array(seen).T
            long = n >= np.median(n)
            middle = np.median(entropy[long])
            deviation = np.abs(entropy - middle)
            between = (NORMAL * np.median(deviation[long])) ** 2 + 1e-6
            within = (NORMAL * np.median((deviation * np.sqrt(n))[~long])) ** 2 if (~long).any() else 0.0
            self.usual[i] = middle, between, max(within, 1.0), 0
            # At least two standard deviations: other documents may vary more than a small sample does.
            self.usual[i, 3] = SLACK * max(2.0, np.quantile([self.surprise(i, *s) for s in seen], USUAL_SHARE))

    def identify(self, text: str | None) -> tuple[str, float, bool]:
        """(language, score, rejected)."""
        entropy, n = self.entropies(text or "")
        if not n:
            return UNDETERMINED, 0.0, True
        best = int(entropy.argmin())
        score = 1 / np.exp(np.clip((entropy[best] - entropy) * n, -700, 0)).sum()
        rejected = self.usual is not None and self.surprise(best, entropy[best], n) > self.usual[best, 3]
        return self.names[best], float(score), bool(rejected)


def _count_ngrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            found = [char_ngrams(t) for t in texts]
            grams, counts = _summed(np.concatenate([g for g, _ in found]), np.concatenate([c for _, c in found]))
            yield pd.DataFrame({"lang": lang, "gram": grams.view(np.int64), "n": counts})


def fit(documents: DataFrame) -> LanguageIdentifier | None:
    """Models from a sample of the training fold's documents with a language; None if it has none.

    Reads (doc_id, text, lang). The sample takes about ``SAMPLE_DOCUMENTS`` documents
    of each language, chosen by a hash of their ids.
    """
    known = documents.where(in_training_fold() & F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r.lang: r.n for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return None
    shares = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, SAMPLE_DOCUMENTS / n))])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    sample = known.where(draw < shares[F.col("lang")]).select("lang", "text", (F.xxhash64("doc_id", F.lit(1)) % 5 == 0).alias("calibrates"))
    counted = sample.where("not calibrates").select("lang", "text").mapInPandas(_count_ngrams, "lang string, gram long, n long")
    counts = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    models = {}
    for lang, rows in counts.groupby("lang"):
        grams = rows["gram"].to_numpy().view(np.uint64)
        order = np.argsort(grams)
        models[lang] = LanguageModel(grams[order], rows["n"].to_numpy()[order])
    if not models:
        return None
    identifier = LanguageIdentifier(list(models), list(models.values()))

    @F.pandas_udf("entropy double, n long")
    def measure(langs: pd.Series, texts: pd.Series) -> pd.DataFrame:
        found = [(entropy[identifier.names.index(lang)], n) for lang, (entropy, n) in zip(langs, map(identifier.entropies, texts))]
        return pd.DataFrame(found, columns=["entropy", "n"])

    calibrating = sample.where(F.col("calibrates") & F.col("lang").isin(identifier.names))
    held = calibrating.select("lang", measure("lang", "text").alias("found")).select("lang", "found.*").toPandas()
    identifier.calibrate({lang: list(zip(rows["entropy"], rows["n"])) for lang, rows in held.groupby("lang")})
    return identifier


def text_language(identifier: LanguageIdentifier | None) -> Callable[[str], Column]:
    """A function of a text column: its (lang_pred, score, rejected)."""

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def identify(texts: pd.Series) -> pd.DataFrame:
        found = [identifier.identify(t) if identifier else (UNDETERMINED, 0.0, True) for t in texts]
        return pd.DataFrame(found, columns=["lang_pred", "score", "rejected"])

    return identify


def identify_documents(documents: DataFrame, identifier: LanguageIdentifier | None) -> DataFrame:
    """(doc_id, lang_pred, score, rejected) for every row of ``documents`` (doc_id, text).

    ``score`` is the chance of ``lang_pred`` among the learned languages. A text that is
    null or has no letter is ``und`` with score 0 and rejected; so is every text without
    an identifier. Repeated rows and null ids are kept; other columns are ignored.
    """
    return documents.select("doc_id", text_language(identifier)("text").alias("found")).select("doc_id", "found.*")
