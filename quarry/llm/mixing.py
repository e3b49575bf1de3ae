"""Mix documents so that domains reach target shares of the tokens.

A document may belong to several domains in part. A classifier fitted on a labelled
table gives each document's share in each domain. Each domain gets a rate, how often its
documents should appear, and a document appears as often as its shares say. The domain
with the largest target always has rate 1, so its documents stay as they are.

A small share is only the classifier's doubt. It counts as tokens of that domain, but the
domain's rate does not apply to it: otherwise a domain that should vanish, or that hardly
occurs, would drop or repeat documents that plainly belong elsewhere.

The expected tokens are linear in the domains' rates, so one sum over a narrow table is
enough to find them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import pieces, split_words
from quarry.llm.text_features import choose_terms, document_statistics, labelled_sample, presence, terms
from quarry.session import cut_lineage

#: Labelled documents that the classifier is fitted on, at most.
MOST_ROWS = 12_000
MOST_TERMS, FIT_STEPS, FIT_RATE, DECAY = 512, 300, 0.05, 0.0002
MOST_STEPS = 100
#: A document belongs to a domain from this share on.
LEAST_SHARE = 0.05
#: Pull of the rates towards 1. The shares of the tokens miss their targets by about this much at most.
PULL = 0.0001


class Domains(NamedTuple):
    """A softmax classifier over statistics of form and chosen terms."""

    names: list[str]
    chosen: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Share of each text in each domain; rows sum to 1."""
        width = int(self.chosen.max()) + 1
        x = _inputs(document_statistics(texts), presence(*terms(texts, self.chosen), len(texts), width), self.centre, self.scale)
        return _softmax(x @ self.weights)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def _inputs(statistics: np.ndarray, there: np.ndarray, centre: np.ndarray, scale: np.ndarray) -> np.ndarray:
    return np.concatenate([np.clip((statistics - centre) / scale, -8, 8), there, np.ones((len(there), 1))], axis=1).astype(np.float32)


def fit_domains(docs: DataFrame, labelled: DataFrame, names: list[str], most: int = MOST_ROWS) -> Domains:
    """Fit to ``labelled`` (``doc_id``, ``domain``), on a sample of at most ``most`` documents.

    Rows with a domain not in ``names`` are left out. Without labelled rows all domains
    are equally likely.
    """
    number = F.array_position(F.array(*map(F.lit, names)), F.col("domain")).cast("int") - 1
    sample = labelled_sample(docs, labelled.select("doc_id", number.alias("label")).where("label >= 0"), most)
    chosen = choose_terms(sample, MOST_TERMS)
    place = chosen[sample.buckets]
    there = place >= 0
    rows = len(sample.labels)
    centre, scale = (sample.statistics.mean(axis=0), sample.statistics.std(axis=0) + 1e-6) if rows else (np.zeros(sample.statistics.shape[1]), np.ones(sample.statistics.shape[1]))
    x = _inputs(sample.statistics, presence(sample.owners[there], place[there], rows, int(chosen.max()) + 1), centre, scale)
    wanted = np.eye(len(names), dtype=np.float32)[sample.labels]
    weights = np.zeros((x.shape[1], len(names)), np.float32)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, FIT_STEPS + 1 if rows else 1):
        gradient = x.T @ (_softmax(x @ weights) - wanted) / rows + DECAY * weights
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        weights -= FIT_RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return Domains(names, chosen, centre, scale, weights)


def _placer(model: Domains) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            shares = model.shares(piece["text"]).astype(float)
            offsets = np.arange(0, shares.size + 1, shares.shape[1], dtype=np.int32)
            tokens = pa.array(split_words(piece["text"])[0].astype(np.int64))
            yield pa.record_batch({"doc_id": piece["doc_id"], "content": piece["content"], "n_tokens": tokens, "shares": pa.ListArray.from_arrays(offsets, shares.reshape(-1))})

    return place


def _belongs(k: int) -> Column:
    share = F.col("shares")[k]
    return F.when(share >= LEAST_SHARE, share).otherwise(0.0)


def _rate(rates: np.ndarray) -> Column:
    return F.greatest(sum((_belongs(k) * float(rate - 1) for k, rate in enumerate(rates) if rate != 1), F.lit(1.0)), F.lit(0.0))


def fit_rates(placed: DataFrame, targets: list[float]) -> np.ndarray:
    """Rates of zero or more for the domains that bring their shares of the tokens close to ``targets``."""
    n, wanted = len(targets), np.array(targets) / sum(targets)
    own = lambda k: F.col("n_tokens") * F.col("shares")[k]
    sums = placed.agg(*[F.sum(own(k)).alias(f"t{k}") for k in range(n)], *[F.sum(own(i) * _belongs(j)).alias(f"m{i}_{j}") for i in range(n) for j in range(n)])
    sums = np.array([x or 0.0 for x in sums.first()])
    total = max(sums[:n].sum(), 1.0)
    return solve_rates(sums[:n] / total, sums[n:].reshape(n, n) / total, wanted)


def solve_rates(tokens: np.ndarray, moved: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Rates by least squares, where ``moved[i, j]`` are tokens of domain i that follow the rate of domain j.

    Only steps that lower the error are taken. The largest domain takes what is left of
    the tokens, so its own error is not counted.
    """
    others = np.arange(len(wanted)) != wanted.argmax()
    pull = np.sqrt(PULL * moved.diagonal()[others])
    rates = np.ones(len(wanted))

    def errors(rates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        now = tokens + moved @ (rates - 1)
        total = max(now.sum(), 1e-12)
        slope = moved / total - np.outer(now, moved.sum(axis=0)) / total**2
        return np.append((now / total - wanted)[others], pull * (rates - 1)[others]), np.vstack([slope[others][:, others], np.diag(pull)])

    error, slope = errors(rates)
    for _ in range(MOST_STEPS):
        free = (pull > 0) & ((rates[others] > 0) | (slope.T @ error < 0))
        step = np.zeros(len(pull))
        step[free] = np.linalg.lstsq(slope[:, free], error, rcond=None)[0]
        for part in 0.5 ** np.arange(20):
            trial = rates.copy()
            trial[others] = np.maximum(rates[others] - part * step, 0)
            after, after_slope = errors(trial)
            if after @ after < (1 - 1e-9) * (error @ error):
                break
        else:
            break
        rates, error, slope = trial, after, after_slope
    return rates


def mix_documents(docs: DataFrame, model: Domains, targets: dict[str, float], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """How often each document should appear: (``doc_id``, ``content``, ``n_tokens``, ``shares``, ``rate``, ``copies``).

    ``targets`` gives each domain's share of the tokens, 0 where a domain is missing.
    ``shares`` are in the order of ``model.names``, and tokens are words. ``copies`` is the
    rate rounded up or down by a hash of id and text, so that it is right on average and the
    same in every run. ``content`` is a hash of the text, which tells apart rows with one id.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    named = docs.select(F.col(doc_id).cast("long").alias("doc_id"), body.alias("text"), F.xxhash64(body).alias("content"))
    placed = cut_lineage(named.mapInArrow(_placer(model), "doc_id long, content long, n_tokens long, shares array<double>"))
    return choose_copies(placed, [targets.get(name, 0.0) for name in model.names])


def choose_copies(placed: DataFrame, targets: list[float]) -> DataFrame:
    """Add ``rate`` and ``copies`` to documents with ``n_tokens`` and ``shares``."""
    rate = _rate(fit_rates(placed, targets))
    chance = F.pmod(F.xxhash64("doc_id", "content", F.lit("mix")), F.lit(1 << 30)) / float(1 << 30)
    return placed.withColumn("rate", rate).withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))


def apply_mix(docs: DataFrame, mixed: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs``, each as often as ``mixed`` says."""
    changed = cut_lineage(mixed.where("copies <> 1").select(F.col("doc_id").alias("mixed_id"), F.col("content").alias("mixed_content"), "copies").distinct())
    row = docs.select(F.struct("*").alias("row"), F.col(doc_id).cast("long").alias("id"), F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("content"))
    joined = row.join(changed, F.col("id").eqNullSafe(F.col("mixed_id")) & (F.col("content") == F.col("mixed_content")), "left")
    copies = F.coalesce("copies", F.lit(1))
    return joined.where(copies > 0).select("row", F.explode(F.array_repeat(F.lit(1), copies))).select("row.*")
