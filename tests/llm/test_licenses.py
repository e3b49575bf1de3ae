"""License notices: exact phrases as a plain scan finds them, longer notices with changed words."""

import random
import re

import pytest

from quarry.llm.licenses import PHRASES, find_licenses

MIT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"


def _found(spark, texts):
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, position string")
    return {row.doc_id: row for row in find_licenses(docs).collect()}


def _scan(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    phrases = [(notice.label, re.findall(r"[a-z0-9]+", notice.text.lower())) for notice in PHRASES]
    places = [(start, start + len(phrase), label) for label, phrase in phrases for start in range(len(words)) if words[start : start + len(phrase)] == phrase]
    return len(words), sorted(places)


def test_phrases_as_a_plain_scan_finds_them(spark):
    rng = random.Random(3)
    parts = ["under", "the", "MIT", "License", "Apache", "License,", "Version", "2", "2.0", "CC", "BY-NC", "cc by", "nc", "ſ", "İ", "K", "under the MIT License", "\n", ""]
    texts = [" ".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(300)]
    texts += [None, "", "cc", "CC BY-NC " * 5000, "CC BY-NC", "CC BY-NC", "CC_BY\x00NC", "Kcc by nc"]
    got = _found(spark, texts)
    assert {i: (row.n_words, [(x.start, x.end, x.label) for x in row.found if x.exact]) for i, row in got.items()} == {i: _scan(text) for i, text in enumerate(texts)}


@pytest.mark.parametrize(
    "text, labels, start",
    [
        (f"one two {MIT}.", ["mit"], 2),
        (f"one {MIT.replace('free of charge', 'without any charge at all')}", ["mit"], 1),  # words added and changed
        (MIT.replace("to any person ", ""), ["mit"], 0),
        (" ".join(MIT.split()[:8]), [], None),  # too little of it
        (" ".join(sorted(MIT.split())), [], None),  # the same words in another order
        (f"{MIT} {MIT}", ["mit", "mit"], 0),
    ],
)
def test_notices_with_changes(spark, text, labels, start):
    found = _found(spark, [text])[0].found
    assert [x.label for x in found] == labels
    assert not found or found[0].start == start and found[0].share >= 0.7


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "CC BY-NC"), (1, "CC BY-NC"), (1, "other"), (None, None)], "doc_id long, text string")
    assert sorted(((row.doc_id, len(row.found)) for row in find_licenses(docs).collect()), key=str) == [(1, 0), (1, 1), (None, 0)]
    assert find_licenses(docs.limit(0)).collect() == []
