"""Byte-level BPE encoding and decoding with a public rank file.

Bytes are mapped to Latin-1 characters so that one Aho-Corasick automaton finds
the vocabulary's longest entry at each position of a pre-token. Encoding takes the
longest entry and steps back to a shorter one where two neighbours could not stand
side by side after the merges; such pair tests are remembered. A sequence whose
neighbours all pass is exactly what the merges give, and each position is given up
at most once, so the time is linear in the text.
"""

from __future__ import annotations

import base64
import hashlib
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Encoded pre-tokens and pair tests that a worker remembers, and the longest pre-token among them.
REMEMBERED = 1 << 18
REMEMBERED_CHARS = 64


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from the lines of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


class ByteBpe:
    """Encoder and decoder for one rank table."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        if any(chr(byte) not in self.ranks for byte in range(256)):
            raise ValueError("the rank table lacks single bytes, so it cannot encode every text")
        self.packed = {token: rank.to_bytes(4, "little") for token, rank in self.ranks.items()}
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(pattern).findall
        self.automaton = ahocorasick.Automaton()
        for token in self.ranks:
            self.automaton.add_word(token, len(token))
        self.automaton.make_automaton()
        self.reach = max(map(len, self.ranks))
        #: The longest vocabulary entry that a token starts with, itself excepted.
        self.shorter = {
            t: next((t[:n] for n in range(len(t) - 1, 0, -1) if t[:n] in self.ranks), "") for t in self.ranks
        }
        self.halves = lru_cache(None)(self._halves)
        self.adjacent = lru_cache(REMEMBERED)(self._adjacent)
        self.remembered = lru_cache(REMEMBERED)(self._encode_piece)

    def _halves(self, token: str) -> tuple[str, str] | None:
        """The two tokens whose merge gives ``token``; None for a single byte."""
        parts = list(token)
        while len(parts) > 2:
            best = min(range(len(parts) - 1), key=lambda i: self.ranks.get(parts[i] + parts[i + 1], 1 << 62))
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        return (parts[0], parts[1]) if len(parts) == 2 else None

    def _adjacent(self, left: str, right: str) -> bool:
        """Whether the merges leave these two tokens side by side.

        Goes back through both tokens' merges, the latest first. If the two parts at
        the border could merge before one of them grew, they would have.
        """
        ranks, before = self.ranks, 1 << 62
        while True:
            if ranks.get(left + right, 1 << 62) < before:
                return False
            left_parts, right_parts = self.halves(left), self.halves(right)
            if left_parts and (not right_parts or ranks[left] > ranks[right]):
                before, left = ranks[left], left_parts[1]
            elif right_parts:
                before, right = ranks[right] + 1, right_parts[0]  # of equal merges the left one comes first
            else:
                return True

    def _longest(self, text: str) -> str:
        """The longest vocabulary entry that ``text`` starts with."""
        token = text[: self.automaton.longest_prefix(text)]  # may end inside a longer entry
        while token not in self.packed:
            token = token[:-1]
        return token

    def _encode_piece(self, piece: str) -> bytes:
        text = piece.encode().decode("latin-1")
        if text in self.packed:
            return self.packed[text]
        size, adjacent, shorter = len(text), self.adjacent, self.shorter
        given_up = bytearray(size + 1)
        found: list[str] = []
        at, token, last = 0, self._longest(text[: self.reach]), ""
        while at < size:
            end = at + len(token)
            if not given_up[end] and (not last or adjacent(last, token)):
                found.append(token)
                at, last = end, token
                token = self._longest(text[at : at + self.reach]) if at < size else ""
                continue
            token = shorter[token]
            while not token:  # nothing fits here: give the position up and shorten the token before
                given_up[at] = 1
                at -= len(last)
                token = shorter[found.pop()]
                last = found[-1] if found else ""
        return b"".join(map(self.packed.__getitem__, found))

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        return b"".join(
            self.remembered(p) if len(p) <= REMEMBERED_CHARS else self._encode_piece(p) for p in self.split(text)
        )

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(1)
def _loaded(content: bytes, pattern: str) -> ByteBpe:
    return ByteBpe(parse_ranks(content), pattern)


def encode_documents(documents: DataFrame, ranks: bytes, pattern: str = PATTERN) -> DataFrame:
    """(doc_id, ids) for every row of ``documents`` (doc_id, text).

    ``ranks`` is the content of a rank file; ``ids`` holds the token ids as
    little-endian unsigned 32-bit integers, without special tokens. A null or empty
    text has no ids. Repeated rows and null ids are kept; other columns are ignored.
    """

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        bpe = _loaded(ranks, pattern)
        return pd.Series([bpe.encode(text or "") for text in texts], dtype=object)

    return documents.select("doc_id", encode("text").alias("ids"))


def digest_encoded(encoded: DataFrame, ranks: bytes, pattern: str = PATTERN, keep_ids: bool = False) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of rows (doc_id, ids): decodes every row.

    With ``keep_ids``, the ids stand after the doc_id.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(column: pd.Series) -> pd.DataFrame:
        bpe = _loaded(ranks, pattern)
        rows = [
            (len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(bpe.decode(ids)).hexdigest())
            for ids in column
        ]
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    kept = ["doc_id", "ids"] if keep_ids else ["doc_id"]
    return encoded.select(*kept, digest("ids").alias("digest")).select(*kept, "digest.*")
