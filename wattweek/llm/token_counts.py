"""Token counts of whole documents without building their token ids.

A byte-level BPE tokenizer first splits a text into pre-tokens and then encodes
each by itself, so a text's count is the sum over its pre-tokens. Each distinct
pre-token is encoded once for the whole corpus and joined to the per-document
pre-token frequencies. Frequent pre-tokens, which would be hot join keys, are
looked up in a broadcast dictionary of bounded size instead; which ones it holds
comes from a sample and changes only the cost, never a count.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wattweek.llm.storage import numbered

#: The split pattern of byte-level BPE tokenizers with ``use_regex``.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Characters outside blocks whose letter and number classes have been settled for long;
#: Unicode versions differ on them, so the tokenizer library itself splits texts that hold any.
UNSETTLED = re.compile("[^\u0000-ԯ -⁯　-鿿가-힣]")

FREQUENT_PIECES = 1 << 17
SAMPLE_DOCUMENTS = 20_000  # about


class PieceCounter:
    """Splits texts into pre-tokens and counts the tokens of single pre-tokens."""

    def __init__(self, definition: str):
        """``definition``: the JSON text of a byte-level BPE tokenizer."""
        config = json.loads(definition)
        kind = config["pre_tokenizer"] or {}
        if kind.get("type") != "ByteLevel" or kind.get("add_prefix_space") or config["normalizer"]:
            raise ValueError("needs a byte-level tokenizer without normalizer and prefix space")
        added = config["added_tokens"]
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in added):
            raise ValueError("added tokens that strip or match whole words are not supported")
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        longest_first = sorted((t["content"] for t in added), key=len, reverse=True)
        self.added = re.compile("|".join(map(re.escape, longest_first))) if added else None

    def split(self, text: str) -> tuple[list[str], int]:
        """The pre-tokens of a text, and how many added tokens stand between them."""
        parts = self.added.split(text) if self.added else [text]
        pieces: list[str] = []
        for part in parts:
            if UNSETTLED.search(part):
                spans = self.tokenizer.pre_tokenizer.pre_tokenize_str(part)
                pieces += [part[start:end] for _, (start, end) in spans]
            else:
                pieces += SPLIT.findall(part)
        return pieces, len(parts) - 1

    def count(self, pieces: list[str]) -> list[int]:
        """Tokens of each pre-token."""
        return [len(e.ids) for e in self.tokenizer.encode_batch(pieces, add_special_tokens=False)]


def _frequencies(
    batches: Iterator[pa.RecordBatch], definition: str, frequent: dict[str, int]
) -> Iterator[pa.RecordBatch]:
    counter = PieceCounter(definition)
    for batch in batches:
        n_bytes, known, offsets, pieces, counts = [], [], [0], [], []
        for text in batch.column("text").to_pylist():
            text = text or ""
            split, total = counter.split(text)
            for piece, n in Counter(split).items():
                tokens = frequent.get(piece)
                if tokens is None:
                    pieces.append(piece)
                    counts.append(n)
                else:
                    total += n * tokens
            n_bytes.append(len(text.encode()))
            known.append(total)
            offsets.append(len(pieces))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(n_bytes, pa.int64()),
                pa.array(known, pa.int64()),
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(pieces, pa.string())),
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(counts, pa.int32())),
            ],
            names=["doc_id", "n_bytes", "known", "pieces", "counts"],
        )


def _encode_distinct(batches: Iterator[pa.RecordBatch], definition: str) -> Iterator[pa.RecordBatch]:
    counter = PieceCounter(definition)
    for batch in batches:
        tokens = counter.count(batch.column("piece").to_pylist())
        yield pa.RecordBatch.from_arrays(
            [batch.column("piece"), pa.array(tokens, pa.int32())], names=["piece", "tokens"]
        )


def frequent_pieces(documents: DataFrame, definition: str) -> dict[str, int]:
    """Token counts of the most frequent pre-tokens in a sample of the documents."""
    share = min(1.0, SAMPLE_DOCUMENTS / max(1, documents.count()))
    rows = documents.select("text").sample(share, seed=1)
    sample = rows.mapInArrow(partial(_sample_pieces, definition=definition), "piece string, n long")
    top = sample.groupBy("piece").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "piece")
    seen = [r.piece for r in top.limit(FREQUENT_PIECES).collect()]
    return dict(zip(seen, PieceCounter(definition).count(seen), strict=True))


def _sample_pieces(batches: Iterator[pa.RecordBatch], definition: str) -> Iterator[pa.RecordBatch]:
    counter = PieceCounter(definition)
    for batch in batches:
        seen: Counter[str] = Counter()
        for text in batch.column("text").to_pylist():
            seen.update(set(counter.split(text or "")[0]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], names=["piece", "n"]
        )


def count_tokens(documents: DataFrame, definition: str, frequent: dict[str, int] | None = None) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for every row of ``documents`` (doc_id, text).

    ``definition`` is the tokenizer's JSON text. Counts equal the tokenizer's own
    without begin, end or padding tokens; an added token's string inside a text
    counts as that token. A null or empty text has 0 bytes and 0 tokens. Repeated
    rows and null ids are kept, one output row for each input row; other columns
    are ignored.
    """
    if frequent is None:
        frequent = frequent_pieces(documents, definition)
    rows = numbered(
        documents.select("doc_id", "text").mapInArrow(
            partial(_frequencies, definition=definition, frequent=frequent),
            f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_bytes long, known long, "
            "pieces array<string>, counts array<int>",
        )
    )
    rare = rows.select("row_no", F.explode(F.arrays_zip("pieces", "counts")).alias("p"))
    rare = rare.select("row_no", F.col("p.pieces").alias("piece"), F.col("p.counts").alias("n"))
    tokens = rare.select("piece").distinct().mapInArrow(
        partial(_encode_distinct, definition=definition), "piece string, tokens int"
    )
    found = rare.join(tokens, "piece").groupBy("row_no").agg(F.sum(F.col("n") * F.col("tokens")).alias("rare"))
    return rows.join(found, "row_no", "left").select(
        "doc_id", "n_bytes", (F.col("known") + F.coalesce("rare", F.lit(0))).alias("n_tokens")
    )
