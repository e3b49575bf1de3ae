"""Token ids of a corpus in binary files, in the order of the document ids.

A file is a row of sections, each of which can be read alone: six little-endian
64-bit numbers (the bytes ``TOKENS01``, documents, ids, words, blocks, escapes), then
the document ids, their ids' counts, the first word of each block (32 bits), the
escapes and the words of :mod:`quarry.llm.simple8b`. A NULL document id is stored as
the smallest 64-bit number.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.batches import pieces, split_words
from quarry.llm.shared_files import listed, new_file, open_file
from quarry.llm.simple8b import Coded, decode, encode

MAGIC = int.from_bytes(b"TOKENS01", "little")
#: Words whose ids a worker remembers, about 200 bytes each. Others are encoded again when they come back.
MOST_SEEN = 600_000
#: Words that are encoded together.
ROW = 256
NO_ID = np.iinfo(np.int64).min


@lru_cache(maxsize=1)
def _tokenizer(path: str):
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Tokenizer.from_file(path)


@lru_cache(maxsize=1)
def _seen(path: str) -> dict[str, bytes]:
    """The ids, as 32-bit numbers, of words that this worker has encoded; frequent words come early."""
    return {}


def _encode_new(words: list[str], path: str) -> list[bytes]:
    """The ids of words that were not met before.

    The library takes longer to start on a text than to encode a word, so words go in
    rows of ROW. Each id belongs to the word in which its characters start.
    """
    rows = [words[i : i + ROW] for i in range(0, len(words), ROW)]
    coded, out = _tokenizer(path).encode_batch(list(map("\n".join, rows)), add_special_tokens=False), []
    for row, x in zip(rows, coded):
        starts = np.fromiter((start for start, _ in x.offsets), np.int64, len(x))
        word_ends = np.cumsum(np.fromiter(map(len, row), np.int64, len(row)) + 1)
        stops = (4 * np.searchsorted(starts, word_ends)).tolist()
        ids = array("i", x.ids).tobytes()
        out += [ids[start:stop] for start, stop in zip([0, *stops], stops)]
    return out


def _encode_words(words: list[str], path: str) -> list[bytes]:
    seen = _seen(path)
    new = [word for word in words if word not in seen]
    coded = dict(zip(new, _encode_new(new, path)))
    out = [coded[word] if word in coded else seen[word] for word in words]
    if len(seen) < MOST_SEEN:
        seen.update(coded)
    return out


def tokenize(texts: pa.Array, path: str, end_id: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Ids of each text with ``end_id`` after them: their number, and the ids one text after the other.

    The vocabulary drops white space, so each distinct word between spaces is encoded once.
    """
    counts, codes, words = split_words(texts)
    coded = _encode_words(words.to_pylist(), path)
    sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
    flat = np.frombuffer(b"".join(coded), np.int32)
    own = sizes[codes]
    ends = np.cumsum(own)
    ids = flat[np.repeat((np.cumsum(sizes) - sizes)[codes] - (ends - own), own) + np.arange(own.sum())]
    totals = np.diff(np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])])
    if end_id is None:
        return totals, ids
    return totals + 1, np.insert(ids, np.cumsum(totals), end_id)


def _writer(folder: str, path: str, end_id: int | None) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        with new_file(folder, ".tokens") as (address, stream):
            for piece in pieces(batches, "text"):
                counts, ids = tokenize(piece["text"], path, end_id)
                coded = encode(ids)
                head = [MAGIC, len(counts), coded.length, len(coded.words), len(coded.block_starts), len(coded.escapes)]
                doc_ids = pc.fill_null(piece["doc_id"], int(NO_ID)).to_numpy(zero_copy_only=False)
                for part, kind in ((head, "<u8"), (doc_ids, "<i8"), (counts, "<i8"), (coded.block_starts, "<u4"), (coded.escapes, "<u8"), (coded.words, "<u8")):
                    stream.write(np.asarray(part).astype(kind).tobytes())
                total += coded.length
        yield pa.record_batch({"file": [address], "part": pa.array([TaskContext.get().partitionId()], pa.int32()), "n_tokens": pa.array([total], pa.int64())})

    return write


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode all texts and write them to new files in ``folder``; returns the files in order.

    Columns: ``file``, ``part`` (ascending with the document ids), ``n_tokens`` and ``start``,
    the number of ids in earlier files. NULL is an empty text. ``tokenizer`` is the path of a
    tokenizers JSON file for words without white space, present on every worker.
    """
    named = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    ordered = named.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    files = listed(ordered.mapInArrow(_writer(folder, tokenizer, end_id), "file string, part int, n_tokens long"), folder)
    # One row for each file: the running total is over partitions, not over documents.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0).cast("long")))
    return placed.repartition(files.rdd.getNumPartitions(), "file")


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for address, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
            with open_file(address) as stream:
                take = lambda n, kind: np.frombuffer(stream.read(n * np.dtype(kind).itemsize), kind)
                while len(head := take(6, "<u8")):
                    magic, n_docs, length, n_words, n_blocks, n_escapes = map(int, head)
                    if magic != MAGIC:
                        raise ValueError(f"{address} is not a token file or is damaged")
                    doc_ids, counts, blocks, escapes, words = (take(n, kind) for n, kind in ((n_docs, "<i8"), (n_docs, "<i8"), (n_blocks, "<u4"), (n_escapes, "<u8"), (n_words, "<u8")))
                    ids = decode(Coded(length, words, blocks, escapes)).astype("<u4")
                    ends = np.concatenate([[0], np.cumsum(counts)])
                    packed = pa.Array.from_buffers(pa.large_binary(), n_docs, [None, pa.py_buffer((4 * ends).astype(np.int64)), pa.py_buffer(ids)])
                    yield pa.record_batch(
                        {
                            "doc_id": pa.array(doc_ids, mask=doc_ids == NO_ID),
                            "start": pa.array(start + ends[:-1]),
                            "n_tokens": pa.array(counts),
                            "ids": packed.cast(pa.binary()),
                        }
                    )
                    start += length


def read_token_files(files: DataFrame) -> DataFrame:
    """The documents of the files that :func:`write_token_files` returned.

    Columns: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``, as
    little-endian unsigned 32-bit numbers.
    """
    return files.select("file", "start").mapInArrow(_read, "doc_id long, start long, n_tokens long, ids binary")
