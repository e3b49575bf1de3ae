"""Toxicity by a factorization machine over hashed terms.

Besides a weight, each term has a vector of FACTORS numbers, and two terms of a
document add the product of their vectors. So an insult beside the mention of a group
can count for more than the two apart, which a sum of weights cannot express.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import pieces
from quarry.llm.text_features import choose_terms, labelled_sample, presence, terms

#: Labelled documents that a model is fitted on, at most.
MOST_ROWS = 12_000
MOST_TERMS, FACTORS, STEPS, RATE, DECAY = 1024, 8, 250, 0.03, 0.0005


class Machine(NamedTuple):
    chosen: np.ndarray
    start: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of term presence."""
        total = self.start + x @ self.weights + (((x @ self.factors) ** 2).sum(axis=1) - x @ (self.factors**2).sum(axis=1)) / 2
        return 1 / (1 + np.exp(-np.clip(total, -30, 30).astype(float)))


def fit_machine(x: np.ndarray, y: np.ndarray, chosen: np.ndarray) -> Machine:
    """Minimise the log loss of all rows together, with Adam's step sizes.

    Both labels weigh the same, however rare one is, so 0.5 is the bound between them. With
    one label only, or no rows, every score is that label's smoothed share.
    """
    share = (y.sum() + 0.5) / (len(y) + 1)
    both = len(np.unique(y)) > 1
    start = 0.0 if both else float(np.log(share / (1 - share)))
    weight = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((y == 0).sum(), 1))
    factors = np.random.default_rng(7).normal(0, 0.01, (x.shape[1], FACTORS)).astype(np.float32)
    state = [np.zeros(1, np.float32), np.zeros(x.shape[1], np.float32), factors]
    means, squares = [np.zeros_like(s) for s in state], [np.zeros_like(s) for s in state]
    for step in range(1, STEPS + 1 if both else 1):
        slope = ((Machine(chosen, start + float(state[0][0]), *state[1:]).score(x) - y) * weight).astype(np.float32)
        summed = x.T @ slope
        gradients = [slope.sum(keepdims=True), summed + DECAY * state[1], x.T @ (slope[:, None] * (x @ state[2])) - summed[:, None] * state[2] + DECAY * state[2]]
        for k, gradient in enumerate(gradients):
            means[k] = 0.9 * means[k] + 0.1 * gradient
            squares[k] = 0.99 * squares[k] + 0.01 * gradient**2
            state[k] = state[k] - RATE * (means[k] / (1 - 0.9**step)) / (np.sqrt(squares[k] / (1 - 0.99**step)) + 1e-8)
    return Machine(chosen, start + float(state[0][0]), state[1], state[2])


def fit(docs: DataFrame, labels: DataFrame, most: int = MOST_ROWS) -> Machine:
    """Fit to ``labels`` (``doc_id``, ``label`` 0 or 1), on a sample of at most ``most`` documents."""
    sample = labelled_sample(docs, labels, most)
    chosen = choose_terms(sample, MOST_TERMS)
    number = chosen[sample.buckets]
    there = number >= 0
    return fit_machine(presence(sample.owners[there], number[there], len(sample.labels), int(chosen.max()) + 1), sample.labels, chosen)


def _scorer(model: Machine) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            x = presence(*terms(piece["text"], model.chosen), len(piece), len(model.weights))
            yield pa.record_batch({"doc_id": piece["doc_id"], "score": pa.array(model.score(x))})

    return score


def score_documents(docs: DataFrame, model: Machine, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Toxicity of each text from 0 to 1: (``doc_id``, ``score``). NULL is an empty text."""
    named = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return named.mapInArrow(_scorer(model), "doc_id long, score double")
