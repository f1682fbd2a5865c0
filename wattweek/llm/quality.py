"""A document quality classifier over learned subword vectors.

Words and the character n-grams inside them are hashed to a table of vectors; a
document is the average of its vectors, and a softmax layer gives its class. Both
are learned by stochastic gradient descent on a bounded sample of labelled
documents. Without anything between average and output, the trained layers fold
into one weight per table row, so scoring is a lookup and a mean.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattweek.llm.storage import in_training_fold, staged

NGRAMS = (3, 4, 5)
LOG2_ROWS = 17
DIMENSIONS = 8
EPOCHS = 8
RATE = 2.0
#: Labelled documents to learn from, and table rows that they may have together; one has at most 2^17.
SAMPLE_DOCUMENTS = 6000
SAMPLE_ROWS = 1 << 25
#: Longer texts are hashed in parts, cut between words.
PART_BYTES = 1 << 20

FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)
REPEATED = np.uint64(0xC2B2AE3D27D4EB4F)
WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


UP, DOWN = _powers(FACTOR, PART_BYTES + 2), _powers(INVERSE, PART_BYTES + 2)


def _parts(content: bytes) -> Iterator[bytes]:
    start = 0
    while len(content) - start > PART_BYTES:
        cut = content.rfind(b" ", start + 1, start + PART_BYTES)
        cut = cut if cut > 0 else start + PART_BYTES
        yield content[start:cut]
        start = cut
    yield content[start:]


def table_rows(part: bytes) -> np.ndarray:
    """Table rows of a text's words and of the n-grams inside words, ends included.

    A word that repeats the one before it adds a row of its own for that, because an
    average of word vectors alone cannot tell repetition from ordinary use.
    """
    text = np.frombuffer(b" " + part + b" ", np.uint8)
    white = WHITE[text]
    keep = np.ones(len(text), bool)
    keep[1:] = ~(white[1:] & white[:-1])  # white space between words counts as one mark
    text, white = text[keep], white[keep]
    values = np.where(white, np.uint64(1), text.astype(np.uint64) + np.uint64(2))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * UP[: len(values)], out=sums[1:])
    marks = np.flatnonzero(white)
    starts, ends = marks[:-1] + 1, marks[1:]
    words = (sums[ends] - sums[starts]) * DOWN[starts]
    hashes = [words, np.full(int((words[1:] == words[:-1]).sum()), REPEATED)]
    inner = np.concatenate([[0], np.cumsum(white)])
    for n in NGRAMS:
        at = np.arange(len(values) - n + 1)
        at = at[inner[at + n - 1] == inner[at + 1]]  # no mark but at the ends
        hashes.append((sums[at + n] - sums[at]) * DOWN[at] + np.uint64(n))
    mixed = np.concatenate(hashes)
    mixed ^= mixed >> np.uint64(29)
    return (mixed * REPEATED >> np.uint64(64 - LOG2_ROWS)).astype(np.int64)


def train(documents: list[bytes], labels: list[int], seed: int = 7) -> tuple[np.ndarray, float]:
    """One weight per table row and a bias, from stochastic gradient descent on both layers.

    Documents stay packed, and are unpacked one at a time.
    """
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (1 << LOG2_ROWS, DIMENSIONS)).astype(np.float32)
    output, bias = np.zeros((2, DIMENSIONS), np.float32), np.zeros(2, np.float32)
    steps, done = EPOCHS * len(documents), 0
    for _ in range(EPOCHS):
        for i in random.permutation(len(documents)):
            rows, share = _unpacked(documents[i])
            rate = RATE * (1 - done / steps)
            done += 1
            hidden = share @ vectors[rows]
            scores = output @ hidden + bias
            chance = np.exp(scores - scores.max())
            error = -chance / chance.sum()
            error[labels[i]] += 1
            back = error @ output
            output += rate * 0.1 * np.outer(error, hidden)
            bias += rate * 0.1 * error
            # Scaled by the norm of the shares, long and short documents learn alike.
            vectors[rows] += (rate / np.sqrt(share @ share)) * share[:, None] * back
    difference = output[1] - output[0]
    return vectors @ difference, float(bias[1] - bias[0])


def quality_score(model: tuple[np.ndarray, float]) -> Callable[[str], Column]:
    """A function of a text column: the chance of label 1, between 0 and 1."""
    weights, bias = model

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        scores = np.empty(len(texts))
        for i, text in enumerate(texts):
            total, n = 0.0, 0
            for part in _parts((text or "").encode()):
                found = weights[table_rows(part)]
                total, n = total + float(found.sum(dtype=np.float64)), n + len(found)
            scores[i] = total / max(1, n) + bias
        return pd.Series(1 / (1 + np.exp(-np.clip(scores, -500, 500))))

    return score


def _packed(texts: pd.Series) -> pd.DataFrame:
    """The distinct table rows of each whole text with their counts, packed, and how many there are."""
    found = []
    for text in texts:
        counts = sum(np.bincount(table_rows(part), minlength=1 << LOG2_ROWS) for part in _parts(text.encode()))
        rows = np.flatnonzero(counts)
        numbers = np.concatenate([np.diff(rows, prepend=0), counts[rows]]).astype("<i4")
        # Small numbers: their high bytes are zeros, which pack best side by side.
        found.append((zlib.compress(numbers.view(np.uint8).reshape(-1, 4).T.tobytes(), 1), len(rows)))
    return pd.DataFrame(found, columns=["features", "n"])


def _unpacked(features: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Table rows and their shares of all features of a document."""
    numbers = np.frombuffer(zlib.decompress(features), np.uint8).reshape(4, -1).T.copy().view("<i4")
    steps, counts = numbers.reshape(2, -1)
    return np.cumsum(steps, dtype=np.int32), (counts / max(1, counts.sum())).astype(np.float32)


def training_sample(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(features, label) of at most ``SAMPLE_DOCUMENTS`` labelled documents of the training fold.

    They are chosen by a hash of their ids; very long ones may fill ``SAMPLE_ROWS`` earlier.
    """
    known = labels.where(in_training_fold() & F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(SAMPLE_DOCUMENTS)
    texts = documents.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    pack = F.pandas_udf(_packed, "features binary, n long")
    packed = staged(texts.select("doc_id", "label", pack("text").alias("found")).select("doc_id", "label", "found.*"))
    so_far = Window.orderBy(F.xxhash64("doc_id"), "doc_id", "label", "features")
    held = packed.withColumns({"held": F.sum("n").over(so_far), "place": F.row_number().over(so_far)})
    return held.where((F.col("held") <= SAMPLE_ROWS) & (F.col("place") <= SAMPLE_DOCUMENTS)).orderBy("place").select("features", "label")


def fit(documents: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """A model from the labelled documents of the training fold; without any, one that scores 0.5."""
    sample = training_sample(documents, labels).toPandas()
    if sample.empty:
        return np.zeros(1 << LOG2_ROWS, np.float32), 0.0
    return train(sample["features"].tolist(), sample["label"].astype(int).tolist())


def score_documents(documents: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """(doc_id, score) for every row of ``documents`` (doc_id, text).

    ``score`` is the chance of label 1, between 0 and 1. A null or empty text gets the
    model's prior. Repeated rows and null ids are kept; other columns are ignored.
    """
    return documents.select("doc_id", quality_score(model)("text").alias("score"))
