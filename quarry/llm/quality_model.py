"""Document quality by gradient-boosted trees over statistics of a text's form.

Trees are grown on histograms: each statistic is cut into BINS ranges once, and a
split is found from sums for each range. A fitted model is a few flat arrays of full
binary trees, so that scoring walks all documents of a batch down one level at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import pieces
from quarry.llm.text_features import document_statistics, labelled_sample

#: Labelled documents that a model is fitted on, at most.
MOST_ROWS = 20_000
BINS, DEPTH, TREES, RATE, SMOOTHING = 64, 4, 80, 0.15, 1.0


class Trees(NamedTuple):
    """For each tree and inner node a statistic and its bound, for each leaf a value."""

    start: float
    feature: np.ndarray
    bound: np.ndarray
    value: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total = np.full(len(x), self.start)
        rows = np.arange(len(x))
        for feature, bound, value in zip(self.feature, self.bound, self.value):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > bound[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray) -> Trees:
    """Fit to labels 0 and 1. Without rows, or with one label only, every score is the label's share."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    inner = 2**DEPTH - 1
    feature, bound, value = np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf), np.zeros((TREES, inner + 1))
    start = float(np.log(share / (1 - share)))
    if len(np.unique(y)) < 2:
        return Trees(start, feature, bound, value)
    edges = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    binned = np.stack([np.searchsorted(edge, column, side="left") for edge, column in zip(edges, x.T)], axis=1)
    total = np.full(len(y), start)
    for tree in range(TREES):
        p = 1 / (1 + np.exp(-total))
        slope, curve, node = y - p, p * (1 - p), np.zeros(len(y), np.int64)
        for level in range(DEPTH):
            first, width = 2**level - 1, 2**level
            best = np.zeros(width)
            for k in range(x.shape[1]):
                place = (node - first) * BINS + binned[:, k]
                g, h = (np.bincount(place, weights=w, minlength=width * BINS).reshape(width, BINS).cumsum(axis=1) for w in (slope, curve))
                gain = lambda a, b: a**2 / (b + SMOOTHING)
                gains = (gain(g, h) + gain(g[:, -1:] - g, h[:, -1:] - h) - gain(g[:, -1:], h[:, -1:]))[:, :-1]
                cut = gains.argmax(axis=1)
                most = gains[np.arange(width), cut]
                better = np.flatnonzero(most > best + 1e-9)
                best[better] = most[better]
                feature[tree, first + better], bound[tree, first + better] = k, edges[k][cut[better]]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[tree, node]] > bound[tree, node])
        leaf = node - inner
        g, h = (np.bincount(leaf, weights=w, minlength=inner + 1) for w in (slope, curve))
        value[tree] = RATE * g / (h + SMOOTHING)
        total += value[tree, leaf]
    return Trees(start, feature, bound, value)


def fit(docs: DataFrame, labels: DataFrame, most: int = MOST_ROWS) -> Trees:
    """Fit to ``labels`` (``doc_id``, ``label`` 0 or 1), on a sample of at most ``most`` documents."""
    sample = labelled_sample(docs, labels, most, with_terms=False)
    return fit_trees(sample.statistics, sample.labels)


def _scorer(model: Trees) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            yield pa.record_batch({"doc_id": piece["doc_id"], "score": pa.array(model.score(document_statistics(piece["text"])))})

    return score


def score_documents(docs: DataFrame, model: Trees, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Quality of each text from 0 to 1: (``doc_id``, ``score``). NULL is an empty text."""
    named = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return named.mapInArrow(_scorer(model), "doc_id long, score double")
