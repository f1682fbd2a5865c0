"""Word shingles and SuperMinHash signatures."""

from __future__ import annotations

import numpy as np
import pandas as pd

SIZE = 128
MIX1, MIX2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
STEP = np.uint64(0x9E3779B97F4A7C15)
#: Elements whose permutations are held at once.
PART = 1 << 14


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * MIX1
    x = (x ^ (x >> np.uint64(27))) * MIX2
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's runs of ``words`` words.

    Words stand between ASCII white space, A-Z in lower case. A text with fewer words
    has one shingle, the whole sequence; one without words has none.
    """
    found = (text or "").encode().lower().split()  # of bytes, both work on ASCII only
    if not found:
        return np.zeros(0, np.uint64)
    hashes = pd.util.hash_array(np.array(found, object), categorize=False)
    n = min(words, len(found))
    out = np.full(len(found) - n + 1, n, np.uint64)
    for i in range(n):
        out = _mix(out * STEP + hashes[i : len(hashes) - n + 1 + i])
    return np.unique(out)


def superminhash(elements: np.ndarray, size: int = SIZE) -> np.ndarray:
    """Signature of a set of hashes: ``size`` values, equal at a place with the sets' Jaccard similarity.

    In step ``j`` every element draws a value between ``j`` and ``j + 1`` for the place
    that its own random permutation has at ``j``; each place keeps its least value. Steps
    end once no place can improve, after one or two for all but short texts.
    """
    least = np.full(size, float(size))
    for start in range(0, len(elements), PART):
        state = elements[start : start + PART]
        places = np.tile(np.arange(size, dtype=np.uint8 if size <= 256 else np.uint16), (len(state), 1))
        rows = np.arange(len(state))
        for j in range(size):
            if least.max() <= j:
                break
            state = _mix(state + STEP)
            value = (state >> np.uint64(32)).astype(np.float64) / (1 << 32) + j
            other = j + ((state & np.uint64(0xFFFFFFFF)) * np.uint64(size - j) >> np.uint64(32)).astype(np.int64)
            drawn = places[rows, other]
            places[rows, other] = places[:, j]
            np.minimum.at(least, drawn, value)
    return least
