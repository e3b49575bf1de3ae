"""License notices in texts, found where many word groups agree on one alignment.

Every run of :data:`GRAM` words of a text is joined with the places where the same run
stands in known notices. A match votes for a diagonal: the word of the text at which
the notice would begin. A notice that is quoted word for word collects all its votes on
one diagonal. Where words were added or left out, the votes go to diagonals side by
side, which are merged. What the merged votes cover decides whether the notice counts.

Texts themselves never move: only matches and one row for each document are shuffled.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Words in a run that is looked up.
GRAM = 3
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class Notice(NamedTuple):
    """A license text to look for. An ``exact`` one must stand word for word."""

    label: str
    text: str
    exact: bool = False


#: Short names of licenses, which only count word for word.
PHRASES = (
    Notice("mit", "under the MIT License", True),
    Notice("apache-2", "Apache License, Version 2", True),
    Notice("cc-by-nc", "CC BY-NC", True),
)
#: Usual openings of license texts, and the sentences that point to a license.
NOTICES = (
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    Notice("apache-2", "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    Notice("gpl", "it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    Notice("gpl", "licensed under the GNU General Public License"),
    Notice("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    Notice("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    Notice("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    Notice("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    Notice("unlicense", "This is free and unencumbered software released into the public domain"),
)
#: Most words that all notices together may have: their runs are sent to every executor.
MOST_NOTICE_WORDS = 1_000_000


def license_words(text: Column) -> Column:
    """Runs of ASCII letters and digits and of characters beyond ASCII, with A-Z in lower case; none for NULL."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, SEPARATORS), "")


def notice_grams(spark: SparkSession, notices: Sequence[Notice]) -> DataFrame:
    """Each run of words of each notice with its place: one row for (``notice``, ``place``)."""
    rows, total = [], 0
    for number, (label, text, exact) in enumerate(notices):
        words = [word for word in re.split(SEPARATORS, text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))) if word]
        if len(words) < GRAM:
            raise ValueError(f"a notice needs {GRAM} words or more: {text!r}")
        total += len(words)
        rows += [(number, label, exact, len(words), place, words[place : place + GRAM]) for place in range(len(words) - GRAM + 1)]
    if total > MOST_NOTICE_WORDS:
        raise ValueError(f"the notices have {total} words, more than {MOST_NOTICE_WORDS}")
    return spark.createDataFrame(rows, "notice int, label string, exact boolean, notice_words int, place int, gram array<string>")


def _hash(words: Sequence[Column]) -> Column:
    return F.xxhash64(*words)


def find_licenses(docs: DataFrame, notices: Sequence[Notice] = PHRASES + NOTICES, least_share: float = 0.7, gap: int = 4, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The notices in each text: (``doc_id``, ``n_words``, ``found``).

    ``found`` is an array of (``label``, ``exact``, ``start``, ``end``, ``share``) by start: words
    from ``start`` (counted from 0) up to ``end`` (exclusive) hold ``share`` of the notice's words. A notice
    counts from ``least_share`` on, an exact one only in full. Diagonals up to ``gap`` words
    apart are taken as one place of a notice.

    There is one row for each distinct pair of id and text, so repeated rows give one. A
    text that is NULL or has fewer words than a run has an empty ``found``. A NULL id is
    kept as it is. Other columns of ``docs`` play no part.
    """
    grams = notice_grams(docs.sparkSession, notices)
    grams = grams.withColumn("hash", _hash([F.col("gram")[i] for i in range(GRAM)]))
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(F.col(text)).alias("content"), license_words(F.col(text)).alias("words"))
    # Position -1 stands for the document itself, so that one without any match stays.
    runs = texts.select("*", F.explode(F.sequence(F.lit(-1), F.greatest(F.size("words") - GRAM, F.lit(-1)))).alias("position"))
    words = [F.get("words", F.col("position") + i) for i in range(GRAM)]
    runs = runs.withColumn("hash", F.when(F.col("position") >= 0, _hash(words)))
    # The words themselves are compared as well: two runs may share a hash.
    same = F.slice("words", F.greatest("position", F.lit(0)) + 1, GRAM) == F.col("gram")
    votes = runs.join(F.broadcast(grams), "hash", "left").where((F.col("position") < 0) | same)

    document = ["doc_id", "content", "n_words"]
    notice = ["notice", "label", "exact", "notice_words"]
    votes = votes.select("doc_id", "content", F.size("words").alias("n_words"), *notice, "place", (F.col("position") - F.col("place")).alias("diagonal"))
    diagonals = votes.repartition("doc_id", "content", "n_words").groupBy(*document, *notice, "diagonal").agg(F.collect_set("place").alias("places"))

    along = Window.partitionBy(*document, "notice").orderBy("diagonal")
    far = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(along) > gap)
    spans = diagonals.withColumn("far", F.coalesce(far, F.lit(True)).cast("int")).withColumn("span", F.sum("far").over(along))
    covered = F.flatten(F.transform(F.flatten(F.collect_list("places")), lambda place: F.sequence(place, place + GRAM - 1)))
    spans = spans.groupBy(*document, *notice, "span").agg(
        F.min(F.col("diagonal") + F.array_min("places")).alias("start"),
        F.max(F.col("diagonal") + F.array_max("places") + GRAM).alias("end"),
        (F.size(F.array_distinct(covered)) / F.col("notice_words")).alias("share"),
    )
    counts = F.col("notice").isNotNull() & (F.col("share") >= F.when(F.col("exact"), 1.0).otherwise(least_share))
    found = F.collect_list(F.when(counts, F.struct("start", "end", "label", "exact", "share")))
    return spans.groupBy(*document).agg(F.array_sort(found).alias("found")).drop("content")
