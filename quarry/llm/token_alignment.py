"""How the tokens of two tokenizers cover the same text, and how often each pair of tokens does.

A text is cut before its words. Both tokenizers end a token there, so each distinct word is
encoded and aligned once, and a text is put together from its words. Tokens that share bytes are linked.

The first pass counts the linked pairs of ids. Distinct pairs are dealt out to shards by a
hash, and a minimal perfect hash gives each pair of a shard a place in a dense vector
of counts. Vectors of different tasks are added up in a tree. The second pass aligns the texts
again and looks the counts up; the pairs kept beside them tell known pairs from unknown ones.
"""

from __future__ import annotations

import hashlib
import io
import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import U64, mix, pieces
from quarry.llm.minimal_hash import Level, build, places
from quarry.llm.shared_files import new_file, open_file
from quarry.session import new_output_dir

#: Pairs of a shard, about.
SHARD = 1 << 17
#: Shards that a worker keeps in memory, 16 bytes a pair; others are read again when they are needed.
MOST_SHARDS = 64
#: Words whose alignment a worker remembers, about 300 bytes each; others are aligned again when they come back.
MOST_SEEN = 250_000
#: Distinct pairs that a task counts before it passes them on.
MOST_COUNTED = 2_000_000
#: Bytes of text that a task works on at once; a longer text comes alone. The more there are, the more often a word comes back.
PIECE_BYTES = 3 << 20
#: Words that are encoded together.
ROW = 1000
#: Counted rows that are added up to one vector, and vectors that are added up at once.
VECTOR_ROWS, FAN_IN = 1 << 20, 16

#: Spaces that don't stand alone between two words: there a text is cut with care.
ODD_SPACE = r"^ | ([\s\p{Z}\x1c-\x1f\x{85}]|$)"
BEFORE_WORD = regex.compile(r"(?<=[^ ]) (?=[^\s\p{Z}\x1c-\x1f\x85])")

Batches = Iterable[pa.RecordBatch]


class Tokenizers(NamedTuple):
    """Paths of a byte-level BPE file of the tokenizers library and of a sentencepiece model, present on every worker."""

    byte_level: str
    pieces: str


#: What is known of a word: its numbers of first tokens, second tokens and groups (32 bits each), its linked pairs (64 bits each), and its groups.
#: The numbers are 0 where the tokens' bytes aren't the word's.
Aligned = tuple[bytes, bytes, str]


@lru_cache(maxsize=1)
def _loaded(paths: Tokenizers) -> tuple:
    """Both encoders, the number of bytes of each of their ids, and the second one's bytes themselves."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(paths.byte_level), SentencePieceProcessor(model_file=paths.pieces)
    first.encode_special_tokens = True
    first_sizes = np.zeros(first.get_vocab_size(), np.int64)
    for token, i in first.get_vocab(with_added_tokens=False).items():
        first_sizes[i] = len(token)  # each character stands for one byte
    parts = [bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode() for i in range(second.get_piece_size()) for piece in [second.id_to_piece(i)]]
    return first, second, first_sizes, np.array(list(map(len, parts)), np.int64), pa.array(parts, pa.binary())


@lru_cache(maxsize=1)
def _seen(paths: Tokenizers) -> dict[str, Aligned]:
    """The alignments of words that this worker has met; frequent words come early."""
    return {}


def _cut(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array, list[str]]:
    """Words of each text without the space before them: the texts' order, numbers of words, codes, distinct words."""
    odd = pc.match_substring_regex(texts, ODD_SPACE).to_numpy(zero_copy_only=False)
    order = np.argsort(odd, kind="stable")
    plain = pc.split_pattern(texts.filter(pa.array(~odd)), " ")
    careful = pa.array([BEFORE_WORD.split(text) for text in texts.filter(pa.array(odd)).to_pylist()], pa.list_(pa.string()))
    lists = pa.concat_arrays([plain, careful])
    coded = lists.flatten().dictionary_encode()
    return order, pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64), coded.indices.to_numpy(zero_copy_only=False), coded.dictionary.to_pylist()


def _texts_of_groups(ids: np.ndarray, token_ends: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The ids up to each cut, joined by commas."""
    bounds = np.searchsorted(token_ends, np.concatenate([[0], cuts]), side="right").astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(bounds, pa.array(ids).cast(pa.string())), ",")


def _align(words: list[str], paths: Tokenizers) -> list[Aligned]:
    """Align each word, with a space before it, on its own."""
    first, second, first_sizes, second_sizes, second_bytes = _loaded(paths)
    spaced = [" " + word for word in words]
    # Words go in rows, as starting on a text takes longer than a word. One that ends in white space would reach into the next.
    stops = sorted({len(words), *range(0, len(words), ROW), *(i + 1 for i, word in enumerate(spaced) if word[-1].isspace())})
    rows = ["".join(spaced[start:stop]) for start, stop in zip(stops, stops[1:])]
    # The library's results hold far more than ids, so rows are passed to it one by one.
    a = np.concatenate([np.array(first.encode_batch_fast([row], add_special_tokens=False)[0].ids, np.int64) for row in rows])
    b = np.concatenate([np.array(x, np.int64) for x in (second.encode(row[1:]) for row in rows)])
    joined = "".join(rows).encode()
    if second_bytes.take(pa.array(b)).buffers()[2] != pa.py_buffer(joined):
        if len(words) == 1:
            return [(bytes(12), b"", "")]
        middle = len(words) // 2
        return _align(words[:middle], paths) + _align(words[middle:], paths)

    a_ends, b_ends = np.cumsum(first_sizes[a]), np.cumsum(second_sizes[b])
    # Between two neighbouring ends lie one token of each side, and each linked pair has one such stretch.
    sides = np.zeros(len(joined) + 1, np.int8)
    sides[a_ends] += 1
    sides[b_ends] += 1
    ends, cuts = np.flatnonzero(sides), np.flatnonzero(sides == 2)
    pairs = (a[np.searchsorted(a_ends, ends)] * len(second_bytes) + b[np.searchsorted(b_ends, ends)]).astype("<u8")
    groups = pc.binary_join_element_wise(_texts_of_groups(a, a_ends, cuts), _texts_of_groups(b, b_ends, cuts), "|")

    word_ends = np.cumsum([len(word.encode()) for word in spaced])
    upto = [np.concatenate([[0], np.searchsorted(x, word_ends, side="right")]) for x in (a_ends, b_ends, cuts, ends)]
    numbers = np.stack([np.diff(x) for x in upto[:3]], 1).astype("<i4").view("V12").ravel().tolist()
    listed = pc.binary_join(pa.ListArray.from_arrays(upto[2].astype(np.int32), groups), ";").to_pylist()
    packed, bounds = pairs.tobytes(), (8 * upto[3]).tolist()
    return list(zip(numbers, (packed[start:stop] for start, stop in zip(bounds, bounds[1:])), listed))


def align_words(words: list[str], paths: Tokenizers) -> list[Aligned]:
    """The alignment of each distinct word."""
    seen = _seen(paths)
    new = [word for word in words if word not in seen]
    aligned = dict(zip(new, _align(new, paths))) if new else {}
    out = [aligned.get(word) or seen[word] for word in words]
    if len(seen) < MOST_SEEN:
        seen.update(aligned)
    return out


class PairCounts(NamedTuple):
    """The file of each shard with its pairs and counts, the number of shards, and the highest count of each id of the second tokenizer."""

    files: dict[int, str]
    shards: int
    best: np.ndarray


class Piece(NamedTuple):
    """Some texts: their rows, the first word of each, the words' codes, and the groups, numbers and pairs of each distinct word."""

    rows: pa.RecordBatch
    bounds: np.ndarray
    codes: np.ndarray
    groups: list[str]
    numbers: np.ndarray
    pairs: np.ndarray
    pair_bounds: np.ndarray
    whole: np.ndarray


def _piece(rows: pa.RecordBatch, paths: Tokenizers) -> Piece:
    order, counts, codes, distinct = _cut(rows["text"])
    numbers, pairs, groups = map(list, zip(*align_words(distinct, paths)))
    numbers = np.frombuffer(b"".join(numbers), "<i4").reshape(-1, 3).astype(np.int64)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    pair_bounds = np.concatenate([[0], np.cumsum(list(map(len, pairs))) // 8])
    rows = rows.take(pa.array(order))
    # A text counts only if all its words do.
    unlike = _sums((numbers[:, 0] == 0).astype(np.int64)[codes], bounds)
    whole = (unlike == 0) & (pc.binary_length(rows["text"]).to_numpy(zero_copy_only=False) > 0)
    return Piece(rows, bounds, codes, groups, numbers, np.frombuffer(b"".join(pairs), "<u8"), pair_bounds, whole)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of the values between each two neighbouring bounds."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])


def _added(pairs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct pair and the sum of its counts."""
    distinct, place = np.unique(pairs, return_inverse=True)
    sums = np.zeros(len(distinct), np.int64)
    np.add.at(sums, place, counts)
    return distinct, sums


def _linked(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """Linked pairs of the piece's texts and how often they are linked."""
    used = np.repeat(piece.whole, np.diff(piece.bounds))
    times = np.repeat(np.bincount(piece.codes[used], minlength=len(piece.groups)), np.diff(piece.pair_bounds))
    return _added(piece.pairs[times > 0], times[times > 0])


def _count(paths: Tokenizers) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    def count(batches: Batches) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.zeros(0, "<u8"), np.zeros(0, np.int64)
        rows = lambda: pa.record_batch({"pair": pairs.astype(np.int64), "n": counts})
        for texts in pieces(batches, "text", PIECE_BYTES):
            pairs, counts = _added(*map(np.concatenate, zip((pairs, counts), _linked(_piece(texts, paths)))))
            pa.default_memory_pool().release_unused()
            if len(pairs) > MOST_COUNTED:
                yield rows()
                pairs, counts = pairs[:0], counts[:0]
        yield rows()

    return count


def _shard(pairs: np.ndarray, shards: int) -> np.ndarray:
    return (mix(pairs.astype(U64)) >> U64(20)) % U64(shards)


def _dealt(shards: int) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    def deal(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("shard", pa.array(_shard(batch["pair"].to_numpy(zero_copy_only=False), shards).astype(np.int32)))

    return deal


def _save(stream, arrays: Iterable[np.ndarray]) -> None:
    for x in arrays:
        held = io.BytesIO()
        np.save(held, x)
        stream.write(held.getbuffer())


@lru_cache(maxsize=MOST_SHARDS)
def _hash_of(address: str) -> tuple[list[Level], np.ndarray, np.ndarray | None]:
    """The levels, pairs and counts in a file; no counts in one that was written before counting."""
    with open_file(address) as stream:
        held, arrays = io.BytesIO(stream.read()), []
    while held.tell() < held.getbuffer().nbytes:
        arrays.append(np.load(held))
    levels = int(arrays[0][0])
    return [Level(*arrays[1 + 2 * i : 3 + 2 * i]) for i in range(levels)], arrays[2 * levels + 1], arrays[2 * levels + 2] if len(arrays) > 2 * levels + 2 else None


def _flat(levels: list[Level]) -> list[np.ndarray]:
    return [np.array([len(levels)]), *(x for level in levels for x in level)]


def count_pairs(docs: DataFrame, paths: Tokenizers, folder: str) -> PairCounts:
    """Count how often each pair of ids is linked in the column ``text``."""
    spark = docs.sparkSession
    docs.select("text").mapInArrow(_count(paths), "pair bigint, n bigint").write.parquet(f"{folder}/counted")
    counted = spark.read.schema("pair bigint, n bigint").parquet(f"{folder}/counted")
    n_rows, n_pairs = counted.count(), counted.select("pair").distinct().count()
    shards = n_pairs // SHARD + 8
    counted = counted.mapInArrow(_dealt(shards), "pair bigint, n bigint, shard int")

    def write_hash(rows: pa.Table) -> pa.Table:
        pairs = rows["pair"].to_numpy().astype(U64)
        levels, ordered = build(pairs), np.zeros_like(pairs)
        ordered[places(levels, pairs)] = pairs
        with new_file(f"{folder}/hashes", ".pairs") as (address, stream):
            _save(stream, [*_flat(levels), ordered])
        return pa.table({"shard": rows["shard"][:1], "file": [address]})

    counted.select("shard", "pair").distinct().groupBy("shard").applyInArrow(write_hash, "shard int, file string").write.parquet(f"{folder}/hash_files")
    hashes = dict(map(tuple, spark.read.parquet(f"{folder}/hash_files").collect()))

    def vector(rows: pa.Table) -> pa.Table:
        levels, pairs, _ = _hash_of(hashes[rows["shard"][0].as_py()])
        total = np.zeros(len(pairs), np.int64)
        np.add.at(total, places(levels, rows["pair"].to_numpy()), rows["n"].to_numpy())
        return pa.table({"shard": rows["shard"][:1], "part": rows["part"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    def added(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(counts.as_py(), np.int64) for counts in rows["counts"])
        return pa.table({"shard": rows["shard"][:1], "part": rows["part"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    parts, kind = n_rows // (shards * VECTOR_ROWS) + 1, "shard int, part int, counts binary"
    vectors = counted.withColumn("part", F.pmod(F.xxhash64("pair", "n"), F.lit(parts)).cast("int")).groupBy("shard", "part").applyInArrow(vector, kind)
    while parts > 1:
        parts = -(-parts // FAN_IN)
        vectors = vectors.withColumn("part", F.col("part") % parts).groupBy("shard", "part").applyInArrow(added, kind)

    n_ids = len(_loaded(paths)[4])

    def write_counts(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, packed in zip(batch["shard"].to_pylist(), batch["counts"]):
                (levels, pairs, _), counts = _hash_of(hashes[shard]), np.frombuffer(packed.as_py(), np.int64)
                with new_file(f"{folder}/counts", ".pairs") as (address, stream):
                    _save(stream, [*_flat(levels), pairs, counts])
                best = np.zeros(n_ids, np.int64)
                np.maximum.at(best, (pairs % U64(n_ids)).astype(np.int64), counts)
                ids = np.flatnonzero(best)
                yield pa.record_batch({"shard": pa.array([shard] * len(ids), pa.int32()), "file": [address] * len(ids), "id": ids, "best": best[ids]})

    vectors.mapInArrow(write_counts, "shard int, file string, id bigint, best bigint").write.parquet(f"{folder}/best")
    written, best = spark.read.schema("shard int, file string, id bigint, best bigint").parquet(f"{folder}/best"), np.zeros(n_ids, np.int64)
    for i, highest in written.groupBy("id").agg(F.max("best")).collect():  # at most one row for each id of the vocabulary
        best[i] = highest
    return PairCounts(dict(map(tuple, written.select("shard", "file").distinct().collect())), shards, best)


def _look_up(pairs: np.ndarray, counted: PairCounts) -> np.ndarray:
    """The count of each pair; 0 for one that was never counted."""
    found, shard = np.zeros(len(pairs), np.int64), _shard(pairs, counted.shards).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
        if len(rows) and shard[rows[0]] in counted.files:
            levels, known, counts = _hash_of(counted.files[shard[rows[0]]])
            place = places(levels, pairs[rows])
            found[rows] = np.where((place >= 0) & (known[place] == pairs[rows]), counts[place], 0)
    return found


def _described(piece: Piece, counted: PairCounts) -> pa.RecordBatch:
    counts = _look_up(piece.pairs, counted)
    best = counts == counted.best[(piece.pairs % U64(len(counted.best))).astype(np.int64)]
    links = [np.diff(piece.pair_bounds), _sums(best.astype(np.int64), piece.pair_bounds), _sums(counts, piece.pair_bounds)]
    totals = [_sums(of_words[piece.codes], piece.bounds) * piece.whole for of_words in (*piece.numbers.T, *links)]
    groups = [";".join([piece.groups[i] for i in piece.codes[start:stop]]) if whole else "" for start, stop, whole in zip(piece.bounds, piece.bounds[1:], piece.whole)]
    names = ["n_first", "n_second", "n_groups", "n_links", "n_best", "count_sum"]
    return pa.record_batch({"doc_id": piece.rows["doc_id"], **dict(zip(names, totals)), "groups": pa.array(groups, pa.string())})


def _describe(paths: Tokenizers, counted: PairCounts) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    def describe(batches: Batches) -> Iterator[pa.RecordBatch]:
        for texts in pieces(batches, "text", PIECE_BYTES):
            yield _described(_piece(texts, paths), counted)
            pa.default_memory_pool().release_unused()

    return describe


def align_tokens(docs: DataFrame, paths: Tokenizers, folder: str | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """How the two tokenizers' tokens of each text lie over each other.

    One row for each row of ``docs``: (``doc_id``, ``n_first``, ``n_second``, ``n_groups``, ``n_links``, ``n_best``, ``count_sum``, ``groups``).
    Both encode the text with a space before it and without special tokens. Groups
    end where a token of each side ends; ``groups`` lists them as ``1,2|3;4|5,6``. Two tokens that share
    a byte are linked. A pair of ids counts as often as it is linked in all texts: ``count_sum`` adds the counts of a text's
    links, ``n_best`` is the number of links whose count is the highest of their second id.

    A text that is NULL or empty, or whose tokens' bytes are not its own, has zeros and an
    empty ``groups``. Counts are written to ``folder``, by default a new one among the session's
    checkpoints. Other columns play no part.
    """
    named = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    counted = count_pairs(named, paths, folder or new_output_dir(docs.sparkSession, "token_pairs"))
    kind = named.schema["doc_id"].dataType.simpleString()
    return named.mapInArrow(_describe(paths, counted), f"doc_id {kind}, n_first bigint, n_second bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups string")
