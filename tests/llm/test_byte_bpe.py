"""Encoding against the tiktoken library, and exact round trips."""

import hashlib

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from wattweek.llm.byte_bpe import PATTERN, ByteBpe, digest_encoded, encode_documents, parse_ranks
from wattweek.llm.jobs import tokenizer_file


@pytest.fixture(scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def pair(request):
    ranks = parse_ranks(tokenizer_file(request.param))
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return ByteBpe(ranks), library


@settings(max_examples=400, deadline=None)
@given(st.text(st.sampled_from("aaabcdehtinorsABC  \n'é日1234.$#"), max_size=60) | st.text(max_size=40))
def test_ids_equal_the_library(pair, text):
    bpe, library = pair
    ids = bpe.encode(text)
    assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
    assert bpe.decode(ids) == text.encode()


@pytest.mark.parametrize("text", ["a" * 100_001, "ab" * 5001, "\n" * 50_000, "=-" * 9999])
def test_long_pieces(pair, text):
    bpe, library = pair
    assert np.frombuffer(bpe.encode(text), "<u4").tolist() == library.encode_ordinary(text)


def test_documents(spark):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    rows = [(1, "Hello <|endoftext|> world", "x"), (2, None, "x"), (2, "", "x"), (None, "é" * 3000, "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = digest_encoded(encode_documents(documents, ranks), ranks).collect()
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=parse_ranks(ranks), special_tokens={})
    want = []
    for doc_id, text, _ in rows:
        ids = library.encode_ordinary(text or "")
        digests = (np.array(ids, "<u4").tobytes(), (text or "").encode())
        want.append((doc_id, len(ids), *(hashlib.sha256(d).hexdigest() for d in digests)))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert digest_encoded(encode_documents(documents.limit(0), ranks), ranks).collect() == []
