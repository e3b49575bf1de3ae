"""What the text classifiers see of a document: statistics of its form, and hashed terms."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import U64, hash_strings, mix, pieces, split_words

#: For each word whether it matches; a document has the share of its words that do.
WORD_FORMS = {
    "capitalised": r"^\p{Lu}",
    "upper": r"^\P{Ll}*\p{Lu}\P{Ll}*$",
    "digit": r"\p{Nd}",
    "symbol": r"[#*$%&|<>{}=_\\/^~@+]",
    "stop": r"[.!?]$",
    "comma": r"[,;:]$",
    "shout": r"!!",
    "no_letter": r"^\P{L}+$",
}
STATISTICS = ("log_words", "word_length", "distinct_words", "repeated_next", "distinct_pairs", "log_lines", "distinct_lines", *WORD_FORMS)
BUCKETS = 1 << 20
PREFIXES = (4, 5)


def _distinct_share(owner: np.ndarray, values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Distinct values of each owner by its number of values; 1 where it has none."""
    both = np.unique(mix(owner.astype(U64) + U64(1)) ^ values.astype(U64) if values.dtype == U64 else owner * (int(values.max(initial=0)) + 1) + values, return_index=True)[1]
    return np.where(counts > 0, np.bincount(owner[both], minlength=len(counts)) / np.maximum(counts, 1), 1.0)


def document_statistics(texts: pa.Array) -> np.ndarray:
    """One row of STATISTICS for each text; all are defined for an empty one."""
    texts = pc.fill_null(texts, "")
    counts, codes, distinct = split_words(texts)
    n, owner = np.maximum(counts, 1), np.repeat(np.arange(len(counts)), counts)
    mean = lambda values: np.bincount(owner, weights=values[codes], minlength=len(counts)) / n
    codes = codes.astype(np.int64)
    same = owner[1:] == owner[:-1]
    repeated = np.bincount(owner[1:][same & (codes[1:] == codes[:-1])], minlength=len(counts)) / n
    pairs = mix(codes[:-1].astype(U64) << U64(32) | codes[1:].astype(U64))[same]
    lines = pc.split_pattern(texts, "\n")
    n_lines = pc.list_value_length(lines).to_numpy(zero_copy_only=False).astype(np.int64)
    line_codes = lines.flatten().dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    columns = [
        np.log1p(counts),
        mean(pc.utf8_length(distinct).to_numpy(zero_copy_only=False).astype(float)),
        _distinct_share(owner, codes, counts),
        repeated,
        _distinct_share(owner[1:][same], pairs, np.maximum(counts - 1, 0)),
        np.log1p(n_lines),
        _distinct_share(np.repeat(np.arange(len(n_lines)), n_lines), line_codes, n_lines),
        *(mean(pc.match_substring_regex(distinct, form).to_numpy(zero_copy_only=False).astype(float)) for form in WORD_FORMS.values()),
    ]
    return np.stack(columns, axis=1).astype(np.float32)


def terms(texts: pa.Array, chosen: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Terms in each text as (text, bucket) pairs without repeats, in order.

    Terms are words without outer punctuation in lower case, and the first letters of
    longer ones, which inflected forms share. ``chosen`` gives for every bucket a new
    number, or -1 to leave it out.
    """
    counts, codes, distinct = split_words(texts)
    plain = pc.utf8_lower(pc.replace_substring_regex(distinct, r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", ""))
    owner, found = np.repeat(np.arange(len(counts)), counts), []
    for seed, length in enumerate((None, *PREFIXES)):
        hashed = (mix(hash_strings(plain if length is None else pc.utf8_slice_codeunits(plain, 0, length)) + U64(seed)) % U64(BUCKETS)).astype(np.int64)
        there = pc.greater(pc.utf8_length(plain), length or 0).to_numpy(zero_copy_only=False)
        bucket = np.where(there, hashed if chosen is None else chosen[hashed], -1)[codes]
        found.append((owner * BUCKETS + bucket)[bucket >= 0])
    both = np.unique(np.concatenate(found))
    return both // BUCKETS, both % BUCKETS


class Sample(NamedTuple):
    """Labelled documents on the driver: statistics, and (document, bucket) pairs."""

    labels: np.ndarray
    statistics: np.ndarray
    owners: np.ndarray
    buckets: np.ndarray


def _describe(with_terms: bool) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            statistics = document_statistics(piece["text"])
            owners, buckets = terms(piece["text"]) if with_terms else (np.zeros(0, int), np.zeros(0, int))
            ends = np.searchsorted(owners, np.arange(len(piece) + 1)).astype(np.int32)
            width = np.arange(0, statistics.size + 1, len(STATISTICS), dtype=np.int32)
            yield pa.record_batch({"label": piece["label"], "statistics": pa.ListArray.from_arrays(width, statistics.reshape(-1)), "terms": pa.ListArray.from_arrays(ends, buckets.astype(np.int32))})

    return describe


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int, with_terms: bool = True, doc_id: str = "doc_id", text: str = "text") -> Sample:
    """Features of at most ``most`` labelled documents, chosen by a hash of their ids.

    ``labels`` has ``doc_id`` and an integer ``label``; rows without either are left out.
    Only the chosen ids, a table of bounded size, are sent to the documents.
    """
    usable = labels.select(F.col("doc_id").alias("labelled_id"), F.col("label").cast("int").alias("label")).dropna().dropDuplicates(["labelled_id"])
    chosen = usable.orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(most)
    named = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    joined = named.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id")).select("label", "text")
    found = joined.mapInArrow(_describe(with_terms), "label int, statistics array<float>, terms array<int>").toArrow().combine_chunks()
    sizes = pc.list_value_length(found["terms"]).to_numpy()
    flat = lambda name: pa.concat_arrays([chunk.flatten() for chunk in found[name].chunks]).to_numpy() if len(found) else np.zeros(0)
    return Sample(found["label"].to_numpy(), flat("statistics").reshape(-1, len(STATISTICS)), np.repeat(np.arange(len(found)), sizes), flat("terms").astype(np.int64))


def choose_terms(sample: Sample, most: int, least_documents: int = 8) -> np.ndarray:
    """Number the ``most`` buckets that differ most between the labels; -1 for all others."""
    chosen = np.full(BUCKETS, -1, np.int64)
    classes = np.unique(sample.labels)
    total = np.bincount(sample.buckets, minlength=BUCKETS)
    score = np.zeros(BUCKETS)
    for kind in classes:
        own = sample.labels == kind
        expected = total * own.mean()
        there = np.bincount(sample.buckets[own[sample.owners]], minlength=BUCKETS)
        score = np.maximum(score, (there - expected) ** 2 / np.maximum(expected, 1))
    score[total < least_documents] = 0
    best = np.argsort(-score, kind="stable")[:most]
    best = best[score[best] > 0]
    chosen[best] = np.arange(len(best))
    return chosen


def presence(owners: np.ndarray, numbers: np.ndarray, rows: int, width: int) -> np.ndarray:
    """A matrix with 1 where a document has a term."""
    out = np.zeros((rows, width), np.float32)
    out[owners, numbers] = 1
    return out
