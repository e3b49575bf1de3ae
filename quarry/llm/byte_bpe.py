"""Byte-level BPE that encodes each distinct word of a corpus once.

Texts are cut into pre-tokens. Most are single tokens, which a table of the vocabulary
answers. The others are gathered from all partitions, brought together by a shuffle of
distinct words, and merged once each. Their ids go back to the partitions that need
them, where every text is put together by the positions of its pre-tokens. Texts
themselves never move: only one row for each distinct word of a partition does.

Decoding joins ids with the vocabulary's bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyarrow import dataset, fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import PIECE_BYTES, pieces
from quarry.session import new_output_dir

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE_BEFORE_SPACE = r"[\s\p{Z}\x0b\x1c-\x1f\x{85}] "
#: Distinct words that a task gathers before it passes them on.
MOST_GATHERED = 500_000


@lru_cache(maxsize=1)
def vocabulary(path: str) -> tuple[tiktoken.Encoding, dict[str, int], pa.Array]:
    """The encoder of a rank file, the ids of tokens that are whole characters, and the bytes of each id."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoder = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    whole = {}
    for token, rank in ranks.items():
        try:
            whole[token.decode()] = rank
        except UnicodeDecodeError:
            continue
    table: list[bytes | None] = [None] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return encoder, whole, pa.array(table, pa.large_binary())


def _chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Cut each text before its spaces: number of chunks, the code of each, and the distinct chunks by code.

    No pre-token reaches over such a cut unless other white space stands before the space.
    A text where it does is one chunk.
    """
    whole = pc.match_substring_regex(texts, SPACE_BEFORE_SPACE)
    lists = pc.split_pattern(pc.if_else(whole, "", texts), " ")
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    first = np.zeros(int(counts.sum()), bool)
    first[np.cumsum(counts) - counts] = True
    spaced = pc.binary_join_element_wise(pc.if_else(pa.array(first), "", " "), lists.flatten(), "")
    uncut = np.zeros(len(first), bool)
    uncut[(np.cumsum(counts) - counts)[whole.to_numpy(zero_copy_only=False)]] = True
    coded = pc.replace_with_mask(spaced, pa.array(uncut), texts.filter(whole)).dictionary_encode()
    return counts, coded.indices.to_numpy(zero_copy_only=False), coded.dictionary.to_pylist()


def _gather(path: str) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole, part, words = vocabulary(path)[1], TaskContext.get().partitionId(), set()
        rows = lambda: pa.record_batch({"part": pa.array(np.full(len(words), part, np.int32)), "word": pa.array(list(words), pa.string())})
        find = regex.compile(PATTERN).findall
        for piece in pieces(batches, "text", PIECE_BYTES):
            for chunk in _chunks(piece["text"])[2]:
                words.update(find(chunk))
            pa.default_memory_pool().release_unused()
            if len(words) > MOST_GATHERED:
                words.difference_update(whole)
                yield rows()
                words.clear()
        words.difference_update(whole)
        yield rows()

    return gather


def _merge(path: str) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, last, ids = vocabulary(path)[0].encode_ordinary, None, b""
        for batch in batches:
            out = []
            for word in batch["word"].to_pylist():  # sorted: equal words follow each other
                if word != last:
                    last, ids = word, np.array(encode(word), "<u2" if len(vocabulary(path)[2]) <= 65536 else "<u4").tobytes()
                out.append(ids)
            yield pa.record_batch({"part": batch["part"], "word": batch["word"], "ids": pa.array(out, pa.binary())})

    return merge


def _known(folder: str, part: int) -> dict[str, bytes]:
    """The merged words of one partition; none if there were none."""
    system, path = fs.FileSystem.from_uri(f"{folder}/part={part}")
    if system.get_file_info(path).type == fs.FileType.NotFound:
        return {}
    known: dict[str, bytes] = {}
    for words in dataset.dataset(path, filesystem=system, format="parquet").to_batches(columns=["word", "ids"], batch_readahead=1, fragment_readahead=1):
        known.update(zip(words["word"].to_pylist(), words["ids"].to_pylist()))
    return known


def _assemble(path: str, folder: str) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def assemble(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, whole, table = vocabulary(path)
        kind = "<u2" if len(table) <= 65536 else "<u4"
        merged = _known(folder, TaskContext.get().partitionId())
        merged.update((word, rank.to_bytes(np.dtype(kind).itemsize, "little")) for word, rank in whole.items())
        find = regex.compile(PATTERN).findall

        def ids_of(word: str) -> bytes:
            # A partition that was cut differently this time has words that were not gathered for it.
            return merged.get(word) or np.array(encoder.encode_ordinary(word), kind).tobytes()

        for piece in pieces(batches, "text", PIECE_BYTES):
            counts, codes, chunks = _chunks(piece["text"])
            ids = [b"".join(map(ids_of, find(chunk))) for chunk in chunks]
            sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // np.dtype(kind).itemsize
            flat, own = np.frombuffer(b"".join(ids), kind), sizes[codes]
            ends = np.cumsum(own)
            place = np.repeat((np.cumsum(sizes) - sizes)[codes] - (ends - own), own)
            place += np.arange(len(place))
            tokens = flat[place].astype(np.int32)
            bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])]
            yield pa.record_batch({"doc_id": piece["doc_id"], "tokens": pa.ListArray.from_arrays(bounds.astype(np.int32), tokens)})
            # Two workers run side by side in each task: free this piece before the next one is cut.
            del counts, codes, chunks, ids, sizes, flat, own, ends, place, tokens, bounds
            pa.default_memory_pool().release_unused()

    return assemble


def encode_documents(docs: DataFrame, ranks: str, folder: str | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The token ids of each text: (``doc_id``, ``tokens``), without special tokens; none for NULL.

    ``ranks`` is the path of a rank file, present on every worker. The merged words are
    written to ``folder``, by default a new one among the session's checkpoints.
    """
    folder = folder or new_output_dir(docs.sparkSession, "merged_words")
    named = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    gathered = named.select("text").mapInArrow(_gather(ranks), "part int, word string")
    merged = gathered.repartition("word").sortWithinPartitions("word").mapInArrow(_merge(ranks), "part int, word string, ids binary")
    merged.repartition("part").write.partitionBy("part").parquet(folder)
    kind = docs.select(F.col(doc_id).alias("doc_id")).schema["doc_id"].dataType.simpleString()
    return named.mapInArrow(_assemble(ranks, folder), f"doc_id {kind}, tokens array<int>")


def _decode(path: str) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = vocabulary(path)[2]
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                found = table.take(part["tokens"].flatten())
                offsets = np.frombuffer(found.buffers()[1], np.int64)[: len(found) + 1]
                ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(part["tokens"]), 0).to_numpy(zero_copy_only=False))])
                texts = pa.Array.from_buffers(pa.large_binary(), len(part), [None, pa.py_buffer(offsets[ends].copy()), found.buffers()[2]])
                yield pa.RecordBatch.from_arrays([*(part[name] for name in part.schema.names if name != "tokens"), texts.cast(pa.binary())], [*(name for name in part.schema.names if name != "tokens"), "bytes"])

    return decode


def decode_tokens(encoded: DataFrame, ranks: str) -> DataFrame:
    """``encoded`` with the bytes that its ``tokens`` stand for in ``bytes``, in their place."""
    others = [f"`{field.name}` {field.dataType.simpleString()}" for field in encoded.schema if field.name != "tokens"]
    return encoded.mapInArrow(_decode(ranks), ", ".join([*others, "bytes binary"]))
