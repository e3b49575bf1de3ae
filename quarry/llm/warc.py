"""Web archives: WARC files written and read in chunks.

Payloads travel as rows of record id, chunk number and at most CHUNK_BYTES bytes, so
that no step needs a whole record in memory. The writer compresses chunk by chunk,
each record as a gzip member of its own. The reader returns chunks with the size and
SHA-256 digest of the payload up to there, so the last one carries those of the whole.

Of pages with equal payloads only one is stored; the others refer to it.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.shared_files import listed, new_file, open_file

CHUNK_BYTES = 1 << 20
#: A shorter payload is stored each time: a reference would not save anything.
LEAST_SHARED_BYTES = 100
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNKS = "page_id long, record_type string, refers_to long, chunk int, last boolean, data binary, payload_bytes long, payload_digest string"


def payload_chunks(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Chunk rows of the records to write, those of a record one after the other.

    A payload of LEAST_SHARED_BYTES or more is sent for the page with the smallest id
    only; the others become revisits with one empty chunk. NULL is an empty payload.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    named = pages.select(
        F.col(page_id).cast("long").alias("page_id"),
        F.col(url).alias("url"),
        payload.alias("payload"),
        F.length(payload).cast("long").alias("payload_bytes"),
        F.sha2(payload, 256).alias("payload_digest"),
    )
    first = named.where(F.col("payload_bytes") >= LEAST_SHARED_BYTES).groupBy(F.col("payload_digest").alias("digest")).agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    joined = named.join(first.where("n > 1"), F.col("payload_digest") == F.col("digest"), "left")
    revisit = F.coalesce(F.col("first") != F.col("page_id"), F.lit(False))
    sent = joined.select("page_id", "url", "payload_bytes", "payload_digest", F.when(revisit, F.col("first")).alias("refers_to"), F.when(~revisit, F.col("payload")).otherwise(F.lit(b"")).alias("data"))
    count = F.greatest(F.ceil(F.length("data") / CHUNK_BYTES), F.lit(1)).cast("int")
    cut = sent.withColumn("chunk", F.explode(F.sequence(F.lit(0), count - 1)))
    part = F.substring("data", F.col("chunk") * CHUNK_BYTES + 1, F.lit(CHUNK_BYTES))
    return cut.select("page_id", "url", "payload_bytes", "payload_digest", "refers_to", "chunk", part.alias("data"))


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'none' if page_id is None else page_id}>"


def _page(urn: str | None) -> int | None:
    value = (urn or "").strip("<>").rpartition(":")[2]
    return None if value in ("", "none") else int(value)


def _head(row: dict, date: str) -> bytes:
    revisit = row["refers_to"] is not None
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _urn(row["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": "".join((row["url"] or "urn:unknown").split()),
        "WARC-Payload-Digest": f"sha256:{row['payload_digest']}",
        "X-Payload-Length": row["payload_bytes"],
        **({"WARC-Refers-To": _urn(row["refers_to"]), "WARC-Profile": PROFILE} if revisit else {}),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(HTTP) + (0 if revisit else row["payload_bytes"]),
    }
    return b"WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()).encode() + b"\r\n" + HTTP


def _writer(folder: str, date: str) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, member = 0, None
        with new_file(folder, ".warc.gz") as (address, stream):
            for row in (row for batch in batches for row in batch.to_pylist()):
                if row["chunk"] == 0:
                    if member:
                        stream.write(member.compress(b"\r\n\r\n") + member.flush())
                    member = zlib.compressobj(4, wbits=31)
                    stream.write(member.compress(_head(row, date)))
                    records += 1
                stream.write(member.compress(row["data"]))
            if member:
                stream.write(member.compress(b"\r\n\r\n") + member.flush())
        yield pa.record_batch({"file": [address], "records": pa.array([records], pa.int64())})

    return write


def write_archives(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z", page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write a record for each page to new archives in ``folder``; returns ``file`` and ``records`` of each.

    ``date`` is the capture time to record. It is a parameter so that a repeated task
    writes the same bytes.
    """
    chunks = payload_chunks(pages, page_id, url, html)
    return listed(chunks.mapInArrow(_writer(folder, date), "file string, records long"), folder)


class _Unzipped:
    """Reads gzip members one after the other in bounded parts."""

    def __init__(self, stream: pa.NativeFile):
        self.stream, self.member, self.rest, self.held = stream, zlib.decompressobj(wbits=31), b"", b""

    def _more(self) -> bool:
        while True:
            if self.member.eof:
                self.rest, self.member = self.member.unused_data or self.rest, zlib.decompressobj(wbits=31)
            self.rest = self.rest or self.stream.read(CHUNK_BYTES)
            if not self.rest:
                return False
            out = self.member.decompress(self.rest, CHUNK_BYTES)
            self.rest = self.member.unconsumed_tail
            if out:
                self.held += out
                return True

    def line(self) -> bytes:
        while b"\r\n" not in self.held and self._more():
            pass
        line, _, self.held = self.held.partition(b"\r\n")
        return line

    def take(self, most: int) -> bytes:
        """Up to ``most`` bytes, fewer only at the end."""
        while len(self.held) < most and self._more():
            pass
        out, self.held = self.held[:most], self.held[most:]
        return out

    def fields(self) -> dict[str, str]:
        return dict(line.decode().split(": ", 1) for line in iter(self.line, b""))


def _records(source: _Unzipped) -> Iterator[dict]:
    while version := source.line():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not the start of a record: {version[:40]!r}")
        head = source.fields()
        left, http = int(head["Content-Length"]), source.take(len(HTTP))
        left -= len(http)
        base = {"page_id": _page(head["WARC-Record-ID"]), "record_type": head["WARC-Type"], "refers_to": _page(head.get("WARC-Refers-To"))}
        if head["WARC-Type"] == "revisit":
            digest = head["WARC-Payload-Digest"].partition(":")[2]
            yield base | {"chunk": 0, "last": True, "data": b"", "payload_bytes": int(head["X-Payload-Length"]), "payload_digest": digest}
        else:
            digest, done, chunk = hashlib.sha256(), 0, 0
            while left or not chunk:
                data = source.take(min(left, CHUNK_BYTES))
                if left and not data:
                    raise ValueError("an archive ends within a record")
                digest.update(data)
                left, done = left - len(data), done + len(data)
                yield base | {"chunk": chunk, "last": not left, "data": data, "payload_bytes": done, "payload_digest": digest.hexdigest()}
                chunk += 1
        source.take(4)


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = {"page_id": pa.int64(), "record_type": pa.string(), "refers_to": pa.int64(), "chunk": pa.int32(), "last": pa.bool_(), "data": pa.binary(), "payload_bytes": pa.int64(), "payload_digest": pa.string()}
    schema = pa.schema(list(kinds.items()))
    for address in (address for batch in batches for address in batch["file"].to_pylist()):
        with open_file(address) as stream:
            held: list[dict] = []
            size = 0
            for record in _records(_Unzipped(stream)):
                held.append(record)
                size += len(record["data"])
                if size >= 4 * CHUNK_BYTES or len(held) >= 10_000:
                    yield pa.RecordBatch.from_pylist(held, schema)
                    held, size = [], 0
            if held:
                yield pa.RecordBatch.from_pylist(held, schema)


def read_archives(files: DataFrame) -> DataFrame:
    """The chunks of all records in the archives that :func:`write_archives` returned.

    ``payload_bytes`` and ``payload_digest`` (SHA-256 in hex) cover the payload up to and with
    the chunk; where ``last`` is true, all of it. A revisit has one chunk without data and the
    size and digest that its record states.
    """
    return files.select("file").mapInArrow(_read, CHUNKS)
