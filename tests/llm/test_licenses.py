"""Licence scans against a plain comparison of every passage to every template."""

import re

import pytest

from wattweek.llm.jobs import document_licenses
from wattweek.llm.licenses import TEMPLATES, THRESHOLD, scan_licenses
from wattweek.llm.licenses import TEXTS as TEXT_FOLDER

#: Made-up documents around real licence notices.
TEXTS = [
    "Some words.\nReleased under the MIT License.\nMore words here.",
    "released   under the MIT license",
    "RELEASED UNDER THE MIT LICENSE. Released under the MIT License.",
    "Licensed under the Apache License, Version 2.0.\r\nLicensed under CC BY-NC 4.0.",
    "Permission is hereby granted, free of charge, to any person\nobtaining a copy of this software and associated\n"
    + TEMPLATES[4][1].split("associated ")[1],
    "The license of a driver was released under the bridge",
    "MIT",
    "",
    None,
    "...",
    "word " * 20000 + "\nThis work is licensed under the GNU General Public License, version 3.",
]


def bigrams(text):
    words = re.sub(r"[\W_]+", " ", text.lower()).strip().split(" ")
    return {f"{a} {b}" for a, b in zip(words, words[1:])} or set(words)


def expected(text):
    text = text or ""
    passages = re.split("\r?\n", text) + [p for p in re.split("\r?\n[ \t]*\r?\n", text) if "\n" in p]
    found = []
    for p in passages:
        own = bigrams(p)
        scores = [2 * len(own & bigrams(t)) / (len(own) + len(bigrams(t))) for _, t in TEMPLATES]
        best = max(scores)
        if best >= THRESHOLD:
            found.append((TEMPLATES[scores.index(best)][0], pytest.approx(best), p))
    return found


def test_notices_equal_a_plain_comparison(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], "x"), (None, TEXTS[1], "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, license string")
    got = {r.doc_id: [tuple(f) for f in r.found] for r in scan_licenses(documents).collect()}
    assert got == {i: expected(t) for i, t, _ in rows}
    assert sum(map(len, got.values())) >= 8
    assert scan_licenses(documents).count() == len(rows)
    assert scan_licenses(documents.limit(0)).collect() == []


def test_notice_inside_a_long_line(spark):
    prose = "These made-up words stand around a notice and have nothing to do with it at all, " * 3
    documents = spark.createDataFrame([(1, f"{prose}Released under the\nMIT License. {prose}")], "doc_id long, text string")
    assert [f.license for f in scan_licenses(documents).first().found] == ["MIT"]


def test_notices_within_longer_text(spark):
    prose = "These made-up words stand around a notice and have nothing to do with it at all, "
    header = (
        "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General "
        "Public License as published by\nthe Free Software Foundation, either version 3 of the License, or\n"
        "(at your option) any later version."
    )
    texts = {
        ("MIT", "GPL-3.0"): prose * 3 + "Released under the MIT License. " + prose + header.replace("\n", " ") + " " + prose,
        ("GPL-3.0",): prose + "\n" + prose + header + "\n" + prose * 4,
        ("LicenseRef-reserved",): "Some words.\nAll rights reserved.\nMore of them.",
        ("Apache-2.0",): prose + "\n\n" + (TEXT_FOLDER / "Apache-2.0.txt").read_text().split("\n\n")[9],
    }
    documents = spark.createDataFrame(list(enumerate(texts.values())), "doc_id long, text string")
    got = {r.doc_id: r.found for r in scan_licenses(documents).collect()}
    assert [tuple(dict.fromkeys(f.license for f in got[i])) for i in range(len(texts))] == list(texts)
    assert got[0][0].passage == "Released under the MIT License."


def test_document_lists_every_licence(spark, scratch_dir):
    text = "Released under the MIT License.\n\nThis work is licensed under the GNU General Public License, version 3."
    spark.createDataFrame([(1, text)], "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    row = document_licenses(spark, scratch_dir).first()
    assert [f.license for f in row.found] == ["MIT", "GPL-3.0"]


def test_full_texts_get_their_own_licence(spark, scratch_dir):
    texts = {file.stem: file.read_text() for file in TEXT_FOLDER.glob("*.txt")}
    # Made-up document with two notices of equal length: the first one counts.
    texts["MIT"] = "Released under the MIT License.\nLicensed under CC BY-SA 4.0...."
    documents = spark.createDataFrame(list(enumerate(texts.values())), "doc_id long, text string")
    documents.repartition(len(texts)).write.parquet(f"{scratch_dir}/documents.parquet")
    got = {r.doc_id: r.license for r in document_licenses(spark, scratch_dir).collect()}
    assert [got[i] for i in range(len(texts))] == list(texts)
