"""Held-out accuracy of the language and quality models, and their odd cases."""

import random

import numpy as np
import pytest

from wattweek.llm import language_id, quality

#: Syllables of four made-up languages.
LANGUAGES = {"aa": "the ing er on at", "bb": "ei sch un der ß", "cc": "ou é que eau le", "dd": "ção os que ar ñ"}


def prose(rnd, lang, n):
    parts = LANGUAGES[lang].split()
    return " ".join("".join(rnd.choice(parts) for _ in range(rnd.randrange(1, 4))) for _ in range(n)).capitalize() + "."


def corpus(spark, n=1200):
    """Made-up documents: good prose, and bad ones that are symbols, capitals or repeated words."""
    rnd = random.Random(3)
    documents, labels = [], []
    for i in range(n):
        lang = rnd.choice(list(LANGUAGES))
        text, good = prose(rnd, lang, rnd.randrange(8, 80)), i % 5 > 0
        if not good:
            text = [text.replace(" ", "$$$ "), text.upper() + "!!", " ".join([text.split()[0]] * 40)][i // 5 % 3]
        documents.append((i, text, lang if i % 7 else None, "x"))
        labels.append((i, int(good)))
    return (
        spark.createDataFrame(documents, "doc_id long, text string, lang string, score string"),
        spark.createDataFrame(labels, "doc_id long, quality int"),
    )


def odd(spark):
    rows = [(1, None), (2, ""), (3, "12 !? \U0001f600"), (3, "12 !? \U0001f600"), (None, "x" * 3_000_000), (5, "퟿\x00 a")]
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_languages(spark):
    documents, _ = corpus(spark)
    identifier = language_id.fit(documents)
    found = language_id.identify_documents(documents, identifier).join(documents.drop("score"), "doc_id").collect()
    held = [r for r in found if r.lang]
    assert np.mean([r.lang == r.lang_pred for r in held]) > 0.97
    assert all(0 <= r.score <= 1 for r in found)
    assert sum(r.rejected for r in found) <= 3
    got = {(r.doc_id, r.lang_pred, r.rejected) for r in language_id.identify_documents(odd(spark), identifier).collect()}
    assert {(i, "und", True) for i in (1, 2, 3)} <= got
    other = spark.createDataFrame([(1, "Щ жыв фкп йцщ зхъ " * 30)], "doc_id long, text string")
    assert language_id.identify_documents(other, identifier).first().rejected
    assert language_id.fit(documents.limit(0)) is None
    assert language_id.identify_documents(odd(spark), None).where("lang_pred = 'und'").count() == 6


def test_wrong_labels_do_not_loosen_rejection(spark):
    documents, _ = corpus(spark)
    rnd = random.Random(9)
    # Made-up garbage under the labels of real languages.
    garbage = [(5000 + i, "".join(chr(rnd.randrange(0x4E00, 0x9000)) for _ in range(200)), lang, "x") for i in range(12) for lang in LANGUAGES]
    identifier = language_id.fit(documents.union(spark.createDataFrame(garbage, documents.schema)))
    foreign = ["".join(rnd.choice("щжывфкпйцзхъ ") for _ in range(300)) for _ in range(20)]
    assert all(identifier.identify(text)[2] for text in foreign)
    assert sum(identifier.identify(r.text)[2] for r in documents.collect()) <= 3


def test_model_chances_sum_to_one():
    grams, counts = language_id.char_ngrams("the thing that then there " * 3)
    model = language_id.LanguageModel(grams, counts)
    letters = np.unique(grams & np.uint64(0xFFFF))
    for history in np.unique(grams >> np.uint64(16))[:20]:
        chances = np.exp(model.log_chance((history << np.uint64(16)) | letters))
        unseen = np.exp(model.log_chance(np.array([(history << np.uint64(16)) | np.uint64(999)])))
        assert chances.sum() + unseen[0] == pytest.approx(1)


def test_quality(spark):
    documents, labels = corpus(spark)
    model = quality.fit(documents, labels)
    scored = quality.score_documents(documents, model).join(labels, "doc_id")
    held = scored.where("crc32(cast(cast(doc_id as string) as binary)) % 3 = 1").collect()
    assert np.mean([(r.score >= 0.5) == r.quality for r in held]) > 0.95
    scores = quality.score_documents(odd(spark), model).collect()
    assert len(scores) == 6 and all(0 <= r.score <= 1 for r in scores)
    untrained = quality.fit(documents, labels.limit(0))
    assert {r.score for r in quality.score_documents(odd(spark), untrained).collect()} == {0.5}


def test_long_labelled_texts_teach(spark):
    """Every labelled text is longer than a part that is hashed at once would have to be."""
    rnd = random.Random(4)
    rows = [(i, " ".join(rnd.choices(["good", "fine"] if i % 2 else ["bad", "poor"], k=20_000)), i % 2) for i in range(60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit(table.select("doc_id", "text"), table.select("doc_id", "quality"))
    scores = quality.score_documents(table, model).join(table, "doc_id").collect()
    assert all((r.score >= 0.5) == r.quality for r in scores)


def test_letters_beyond_sixteen_bits(spark):
    identifier = language_id.fit(corpus(spark, 300)[0])
    assert len(language_id.char_ngrams("\U00020000")[0]) and identifier.identify("\U00020000")[0] != "und"
