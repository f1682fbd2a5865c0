"""Token counts against the tokenizer library itself."""

from tokenizers import Tokenizer

from wattweek.llm.jobs import tokenizer_file
from wattweek.llm.token_counts import count_tokens

#: Made-up texts, odd ones included.
TEXTS = [
    None,
    "",
    " ",
    "It's the day's end,  isn't it?\n\n  Yes 123 times",
    "a<|endoftext|>b<|endoftext|><|endoftext|>",
    "<|endoftext",
    "日本語のテキスト ԴԵԸ՘ \U0001f600‍ é é",
    "՘a՘ ꟎1 \U0002b73ax",
    "\x00\x1c\x85  x y",
    "word " * 5000,
    "x" * 50000,
]


def test_counts_equal_the_library(spark):
    definition = tokenizer_file("byte_bpe_50k.json").decode()
    library = Tokenizer.from_str(definition)
    rows = [(i, t, "n") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "n"), (None, "a b", "n")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, piece string")
    want = sorted(
        ((i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t, _ in rows),
        key=str,
    )
    for frequent in (None, {}, {" the": 1, "word": 1}):
        assert sorted(map(tuple, count_tokens(documents, definition, frequent).collect()), key=str) == want


def test_empty_table(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert count_tokens(documents, tokenizer_file("byte_bpe_50k.json").decode()).collect() == []
