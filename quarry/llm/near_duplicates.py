"""Near-duplicate documents by the similarity of their five-word shingles.

Each distinct shingle set is sketched into SKETCH numbers: rounds of hashing place
every shingle into a random bin until all bins are filled, and in the last rounds a
bin takes the smallest hash of the whole set, so that every coordinate is filled for
sets of any size. Two sketches agree in a coordinate with the probability of the
sets' Jaccard similarity. Sketches that agree in a whole band share a bucket, and
candidates from the buckets are verified on the full sets.

Large groups stay cheap because a bucket compares its members with its first one
only. Where members remain outside the first one's component, all members of the bucket
are compared in blocks, so that no link between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import PIECE_BYTES, U64, groups, hash_strings, mix, pieces, split_words
from quarry.llm.blocks import block_pairs
from quarry.llm.components import connected_components
from quarry.session import cut_lineage

WIDTH = 5
#: Two sets at similarity 0.75 share no band with a probability of 0.0001, and two at 0.3 share one with 0.03.
BANDS, ROWS = 48, 6
SKETCH = BANDS * ROWS
LEAST_PERCENT = 75
#: Texts that are compared all with all at once, and bins for their shingles in total.
BLOCK, MOST_COUNTS = 256, 1 << 23

_STEP = U64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, in ascending order: their number, and the hashes one text after the other.

    Words are what lies between ASCII white space, with A-Z in lower case. A text with fewer
    words than ``width`` has its whole sequence as one shingle, and one without words none.
    """
    counts, codes, distinct = split_words(pc.ascii_lower(pc.fill_null(texts, "")))
    hashes = hash_strings(distinct)[codes]
    ends = np.cumsum(counts)
    own = np.maximum(counts - width + 1, np.minimum(counts, 1))
    starts = np.repeat(ends - counts, own) + np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own)
    longest = np.repeat(np.minimum(counts, width), own)
    folded = np.zeros(len(starts), U64)
    for k in range(width):
        there = longest > k
        folded[there] = mix(folded[there] * _STEP + hashes[starts[there] + k] + U64(k + 1))
    stops = np.cumsum(own)
    for start, stop in zip(stops - own, stops):
        folded[start:stop].sort()
    new = np.ones(len(folded), bool)
    new[1:] = folded[1:] != folded[:-1]
    new[(stops - own)[own > 0]] = True
    return np.bincount(np.repeat(np.arange(len(own)), own)[new], minlength=len(own)), folded[new]


def sketch_sets(sizes: np.ndarray, hashes: np.ndarray, bins: int = SKETCH) -> np.ndarray:
    """One row of ``bins`` numbers for each set; those of an empty set mean nothing."""
    unfilled, seeds = np.iinfo(U64).max, mix(np.arange(1, 2 * bins + 1, dtype=U64))
    out = np.full((len(sizes), bins), unfilled, U64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    for turn in range(2 * bins):
        there = (out == unfilled).any(axis=1)[owner]
        owner, hashes = owner[there], hashes[there]
        if not len(owner):
            break
        mixed = mix(hashes ^ seeds[turn])
        place = ((mixed >> U64(32)) * U64(bins) >> U64(32)).astype(np.int64) if turn < bins else turn - bins
        # The turn stands in front, so a later one never replaces what an earlier one placed.
        np.minimum.at(out.reshape(-1), owner * bins + place, (U64(turn) << U64(32)) | (mixed & U64(0xFFFFFFFF)))
    return out


def _describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, 128-bit digest and bucket of each band, by text."""
    for piece in pieces(batches, "text"):
        sizes, hashes = shingle_sets(piece["text"])
        sketch = sketch_sets(sizes, hashes)
        sums = [np.concatenate([np.zeros(1, U64), np.cumsum(mix(hashes + U64(seed)))]) for seed in (1, 2)]
        ends = np.cumsum(sizes)
        buckets = np.tile(np.arange(BANDS, dtype=U64), (len(sizes), 1))
        for column in range(ROWS):
            buckets = mix(buckets * _STEP + sketch.reshape(len(sizes), BANDS, ROWS)[:, :, column])
        yield pa.record_batch(
            {
                "doc_id": piece["doc_id"],
                "n_shingles": pa.array(sizes.astype(np.int64)),
                **{f"digest{k}": pa.array((total[ends] - total[ends - sizes]).view(np.int64)) for k, total in enumerate(sums)},
                "buckets": pa.ListArray.from_arrays(np.arange(0, BANDS * len(sizes) + 1, BANDS, dtype=np.int32), buckets.reshape(-1).view(np.int64)),
            }
        )


def _linked(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two ascending sets are similar enough."""
    if 100 * min(len(a), len(b)) < LEAST_PERCENT * max(len(a), len(b), 1):
        return False
    common = int((a[np.minimum(np.searchsorted(a, b), len(a) - 1)] == b).sum())
    return 100 * common >= LEAST_PERCENT * (len(a) + len(b) - common)


def _similar(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose full sets are similar enough; equal ``a`` come one after the other."""
    for piece in pieces(batches, "text_b", PIECE_BYTES // 4):
        _, first, which = np.unique(piece["a"].to_numpy(), return_index=True, return_inverse=True)
        sets = []
        for texts in (piece["text_a"].take(pa.array(first)), piece["text_b"]):
            sizes, hashes = shingle_sets(texts)
            sets.append(np.split(hashes, np.cumsum(sizes)[:-1]))
        linked = np.zeros(len(piece), bool)
        for row, (other, b) in enumerate(zip(which, sets[1])):
            linked[row] = _linked(sets[0][other], b)
        yield pa.record_batch({"a": piece["a"], "b": piece["b"]}).filter(pa.array(linked))


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    with_b = pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    with_both = with_b.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    return cut_lineage(with_both.select("a", "b", "text_a", "text_b").mapInArrow(_similar, "a long, b long").distinct())


def _link_components(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between different components in each pair of blocks.

    Shingles are counted in a row of bins for each text. The product of two rows is never
    below the number of common shingles, so most pairs are ruled out by one matrix product.
    """
    for rows in groups(batches, "work"):
        node, component, side = (rows[name].to_numpy() for name in ("b", "component", "side"))
        if (component == component[0]).all():
            continue
        sizes, hashes = shingle_sets(rows["text"].combine_chunks())
        bins = 1 << int(np.log2(max(64, min(16 * sizes.max(), MOST_COUNTS // len(rows)))))
        place = np.repeat(np.arange(len(rows)), sizes) * bins + (hashes % U64(bins)).astype(np.int64)
        counts = np.bincount(place, minlength=len(rows) * bins).astype(np.float32).reshape(len(rows), bins)
        both = sizes[:, None] + sizes[None, :]
        maybe = (100 + LEAST_PERCENT) * (counts @ counts.T) >= LEAST_PERCENT * both
        maybe &= (component[:, None] != component[None, :]) & ((side[:, None] != side[None, :]) | (side == 0).all())
        sets, found = np.split(hashes, np.cumsum(sizes)[:-1]), []
        for i, j in np.argwhere(np.triu(maybe)):
            if component[i] != component[j] and _linked(sets[i], sets[j]):
                found.append(sorted((int(node[i]), int(node[j]))))
                component = np.where(component == component[j], component[i], component)
        if found:
            yield pa.record_batch({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})


def _left_over(star: DataFrame, texts: DataFrame, components: DataFrame) -> DataFrame:
    """Links within buckets whose first member does not connect all others."""
    own, first = (components.select(F.col("node").alias(name), F.col("component").alias(f"{name}_component")) for name in ("b", "a"))
    placed = star.join(own, "b", "left").join(first, "a", "left").withColumns({f"{name}_component": F.coalesce(f"{name}_component", name) for name in "ab"})
    outside = F.max(F.col("a_component") != F.col("b_component"))
    still_open = placed.groupBy("bucket").agg(outside.alias("outside"), F.count("*").alias("n")).where("outside and n > 1").select("bucket")
    members = placed.join(still_open, "bucket", "left_semi").select("bucket", "b", F.col("b_component").alias("component"))
    work = block_pairs(members, ["bucket"], "b", BLOCK).join(texts.withColumnRenamed("doc_id", "b"), "b")
    rows = work.select("work", "side", "b", "component", "text").repartition("work").sortWithinPartitions("work")
    return cut_lineage(rows.mapInArrow(_link_components, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The group of near duplicates that each row of ``docs`` belongs to.

    Columns: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable over
    links of at least LEAST_PERCENT similarity, its own included) and ``kept`` (whether it
    is that smallest one). A text without words, NULL included, is linked with nothing.
    Rows with the same id are one document that has all their links. A row without an id
    joins the group of the texts equal to its own; if there is none, its group is NULL and
    it is kept.
    """
    named = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    schema = "doc_id long, n_shingles long, digest0 long, digest1 long, buckets array<long>"
    sketched = cut_lineage(named.mapInArrow(_describe, schema))
    same = ["digest0", "digest1"]
    sets = sketched.where("n_shingles > 0 and doc_id is not null").groupBy(same).agg(F.min("doc_id").alias("node"), F.first("buckets").alias("buckets"))

    members = sets.select(F.explode("buckets").alias("bucket"), F.col("node").alias("b"))
    shared = members.groupBy("bucket").agg(F.min("b").alias("a"), F.count("*").alias("n")).where("n > 1").drop("n")
    star = cut_lineage(members.join(shared, "bucket").where("b > a"))
    pairs = star.select("a", "b").distinct()
    involved = star.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = cut_lineage(named.join(involved, "doc_id", "left_semi"))
    links = _verified(pairs, texts)
    components = connected_components(links)
    components = connected_components(links.union(_left_over(star, texts, components)))

    of_set = sets.select(*same, "node").join(components, "node", "left").select(*same, F.coalesce("component", "node").alias("component"))
    found = sketched.select("doc_id", "n_shingles", *same).join(of_set, same, "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    kept = F.coalesce(F.col("doc_id") == component, component.isNull())
    return found.select("doc_id", "n_shingles", component.alias("component_id"), kept.alias("kept"))


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the near duplicates of an earlier document; rows without an id stay.

    Of rows with the same id one stays.
    """
    names = {name.lower() for name in docs.columns}
    own = next(name for name in (f"_id{'_' * n}" for n in range(len(names) + 1)) if name not in names)
    found = cut_lineage(near_duplicates(docs, doc_id, text).select(F.col("doc_id").alias(own), F.col("kept").alias("stays")).where(F.col(own).isNotNull()))
    ids = found.groupBy(own).agg(F.count("*").alias("n"), F.min("stays").alias("stays"))
    special = cut_lineage(ids.where("n > 1 or not stays")).select(own, "stays")
    single = docs.join(special.select(own), F.col(doc_id) == F.col(own), "left_anti")
    repeated = docs.join(special.where("stays").select(own), F.col(doc_id) == F.col(own), "left_semi").dropDuplicates([doc_id])
    return single.unionByName(repeated)
