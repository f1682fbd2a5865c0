"""Embedding columns as numpy arrays."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Vectors that principal axes, rotations and cluster centres are fitted to.
SAMPLE_VECTORS = 16_384


def usable(embedding: str = "embedding") -> Column:
    """True for vectors without null or non-finite components that are not zero."""
    value = F.col(embedding)
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(value, lambda x: x != 0), F.lit(False))


def matrix(column) -> np.ndarray:
    """Rows of a pandas column of arrays, in double precision."""
    return np.array(column.tolist(), np.float64) if len(column) else np.zeros((0, 1))


def sample(vectors: DataFrame, key: str, total: int) -> np.ndarray:
    """At most ``SAMPLE_VECTORS`` of the ``total`` rows of ``embedding``, chosen by a hash of ``key``.

    Only rows with small hashes are sorted: each partition would offer as many as the sample has.
    If ``key`` repeats so often that too few rows have one, all rows are sorted.
    """
    digest = F.xxhash64(key)
    wanted = min(SAMPLE_VECTORS, total)
    share = 1.25 * SAMPLE_VECTORS / max(total, 1)
    offered = vectors.where(digest < int(-(2**63) + share * 2**64)) if share < 1 else vectors
    found = _first(offered, digest, key)
    return found if len(found) >= wanted or share >= 1 else _first(vectors, digest, key)


def _first(vectors: DataFrame, digest: Column, key: str) -> np.ndarray:
    # Coalesced, the rows are chosen by the executors, and the driver gets no others.
    rows = vectors.orderBy(digest, key).limit(SAMPLE_VECTORS).select("embedding").coalesce(1).toPandas()
    return matrix(rows["embedding"])
