"""Near-duplicate embeddings by random-hyperplane signatures and exact cosines.

In each of TABLES tables a vector's signature holds on which side of BITS random
planes it lies; vectors of a label with equal signatures share a bucket. Equal
vectors count as one with a weight. A bucket is dealt out as pairs of blocks of at
most about BLOCK vectors, whose cosines a task computes as one matrix product, so a
large group of similar vectors spreads over many tasks. A pair counts in the first
table that brings it together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import groups
from quarry.llm.blocks import block_pairs
from quarry.llm.components import connected_components
from quarry.session import cut_lineage

LEAST_COSINE = 0.98
#: A pair at cosine 0.98 shares no bucket with a probability of 0.0003.
BITS, TABLES = 14, 16
BLOCK = 1024
ROWS = 4096


def signatures(vectors: np.ndarray) -> np.ndarray:
    """One number for each vector and table. The planes depend on the dimension alone."""
    planes = np.random.default_rng(vectors.shape[1]).standard_normal((vectors.shape[1], TABLES * BITS))
    sides = (vectors @ planes > 0).reshape(len(vectors), TABLES, BITS)
    return (sides @ (1 << np.arange(BITS))).astype(np.int32)


def _sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            part = batch.slice(start, ROWS)
            lengths = pc.list_value_length(part["vector"]).to_numpy()
            for length in np.unique(lengths):
                own = part.filter(pa.array(lengths == length))
                vectors = own["vector"].flatten().to_numpy().reshape(len(own), length)
                flat = pa.array(signatures(vectors).reshape(-1))
                tables = pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, TABLES, dtype=np.int32), flat)
                yield pa.record_batch({"node": own["node"], "label": own["label"], "copies": own["copies"], "vector": own["vector"], "signatures": tables})


def _local_components(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links the first row that it is connected with."""
    label = np.arange(len(linked))
    while True:
        lowest = np.where(linked, label[None, :], len(label)).min(axis=1)
        new = np.minimum(label, lowest)
        new = np.minimum(new, new[new])
        if (new == label).all():
            return label
        label = new


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each vector of a pair of blocks the weight of its links, and one node it is connected with."""
    out: list[tuple[np.ndarray, ...]] = []
    for rows in groups(batches, "work"):
        if len(rows) < 2:
            continue
        node, copies, side, table = (rows[name].to_numpy() for name in ("node", "copies", "side", "table"))
        vectors = rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
        vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        linked = vectors @ vectors.T >= LEAST_COSINE
        np.fill_diagonal(linked, False)
        if side.any():
            linked &= side[:, None] != side[None, :]
        a, b = np.nonzero(linked)
        if not len(a):
            continue
        tables = rows["signatures"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
        earlier = np.zeros(len(a), bool)
        for k in range(int(table[0])):
            earlier |= tables[a, k] == tables[b, k]
        weight = np.bincount(a, weights=np.where(earlier, 0, copies[b]), minlength=len(rows)).astype(np.int64)
        some = linked.any(axis=1)
        out.append((node[some], node[_local_components(linked)][some], weight[some]))
        if sum(len(x[0]) for x in out) > 50_000:
            yield pa.record_batch(list(map(np.concatenate, zip(*out))), ["node", "other", "weight"])
            out = []
    if out:
        yield pa.record_batch(list(map(np.concatenate, zip(*out))), ["node", "other", "weight"])


def embedding_duplicates(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label") -> DataFrame:
    """Links and group of each vector: (``vec_id``, ``n_links``, ``component_id``, ``kept``).

    Vectors are linked when their labels are equal and their cosine is LEAST_COSINE or more.
    One that is NULL, empty or zero, has a NULL or non-finite component or no label or id is
    linked with nothing. ``component_id`` is the smallest id reachable over links, its own
    included, and ``kept`` tells whether that is its own. Rows that repeat an id with an
    equal vector count once. Vectors of different length are never linked.
    """
    vector = F.col(embedding).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists(vector, lambda x: x != 0) & F.col(label).isNotNull() & F.col(vec_id).isNotNull()
    named = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.concat_ws(" ", F.size(vector), F.col(label).cast("string")).alias("label"), F.when(usable, vector).alias("vector"))
    key = F.when(F.col("vector").isNotNull(), F.sha2(F.concat_ws(",", "label", F.col("vector").cast("array<string>")), 256))
    keyed = named.withColumn("content", key)
    there = keyed.where("content is not null").dropDuplicates(["content", "vec_id"])
    distinct = there.groupBy("content").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector"))

    signed = cut_lineage(distinct.select("node", "label", "copies", "vector").mapInArrow(_sign, "node long, label string, copies long, vector array<double>, signatures array<int>"))
    placed = signed.select("node", "label", F.posexplode("signatures").alias("table", "signature"))
    met = block_pairs(placed, ["label", "table", "signature"], "node", BLOCK).select("work", "side", "node", "table")
    work = met.join(signed, "node").select("work", "node", "table", "side", "copies", "vector", "signatures")
    found = cut_lineage(work.repartition("work").sortWithinPartitions("work").mapInArrow(_compare, "node long, other long, weight long"))
    components = connected_components(found.select("node", "other"))
    links = found.groupBy("node").agg(F.sum("weight").alias("others"))

    of_content = distinct.select("content", "node", "copies").join(links, "node", "left").join(components, "node", "left")
    joined = keyed.select("vec_id", "content").join(of_content, "content", "left")
    n_links = F.coalesce(F.col("copies") - 1 + F.coalesce("others", F.lit(0)), F.lit(0)).cast("long")
    component = F.coalesce("component", "node", "vec_id")
    return joined.select("vec_id", n_links.alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
