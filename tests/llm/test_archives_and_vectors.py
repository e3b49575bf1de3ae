"""Web archives and embeddings, against brute-force versions on rows built here."""

from __future__ import annotations

import gzip
import hashlib

import numpy as np

from quarry.llm import embedding_duplicates, warc
from quarry.llm.components import connected_components
from quarry.session import new_output_dir


def test_archives_return_every_payload_in_chunks(spark):
    html = {1: "<p>one</p>", 2: "<p>one</p>", 5: "é" * 800_000, 4: "é" * 800_000, 3: "a" * 100, 7: "a" * 100, 8: None, 9: "", 10: "a" * 99, 11: "a" * 99}
    pages = spark.createDataFrame([(i, None if i == 9 else f"http://example.org/{i}", h, 0) for i, h in html.items()], "page_id long, url string, html string, chunk int")
    files = warc.write_archives(pages, new_output_dir(spark, "archives"))
    chunks = warc.read_archives(files).collect()
    smallest: dict[str, int] = {}
    for i in sorted(html):
        smallest.setdefault(html[i] or "", i)
    for i, text in html.items():
        payload = (text or "").encode()
        own = sorted((c for c in chunks if c.page_id == i), key=lambda c: c.chunk)
        first = smallest[text or ""] if len(payload) >= 100 else i
        assert [c.last for c in own] == [False] * (len(own) - 1) + [True]
        assert (own[-1].payload_bytes, own[-1].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (own[-1].record_type, own[-1].refers_to) == (("response", None) if first == i else ("revisit", first))
        assert b"".join(c.data for c in own) == (payload if first == i else b"")
        assert all(len(c.data) <= warc.CHUNK_BYTES for c in own)
    with gzip.open(files.first().file.removeprefix("file://")) as archive:
        assert archive.readline() == b"WARC/1.1\r\n"


def test_vectors_equal_all_pairs(spark, monkeypatch):
    random = np.random.default_rng(3)
    centres = random.standard_normal((6, 16))
    vectors = [list(map(float, centres[k % 6] + 0.04 * random.standard_normal(16))) for k in range(120)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(200 + i, vectors[0], 0) for i in range(5)]
    none = [(300, None, 0), (301, [], 0), (302, [0.0] * 16, 0), (303, [float("nan")] + [1.0] * 15, 0), (304, [None] + [1.0] * 15, 0), (305, vectors[0], None)]
    frame = spark.createDataFrame([*rows, *none], "vec_id long, embedding array<double>, label int")
    x = np.array([v for _, v, _ in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label, ids = np.array([r[2] for r in rows]), np.array([r[0] for r in rows])
    linked = (x @ x.T >= 0.98) & (label[:, None] == label[None, :])
    np.fill_diagonal(linked, False)
    group = ids.copy()
    for _ in ids:
        group = np.minimum(group, np.where(linked, group[None, :], 10**9).min(axis=1))
    expected = {(int(i), int(n), int(g), bool(i == g)) for i, n, g in zip(ids, linked.sum(axis=1), group)} | {(r[0], 0, r[0], True) for r in none}
    assert linked.any()
    for block in (1024, 8):  # one block to a group, and several
        monkeypatch.setattr(embedding_duplicates, "BLOCK", block)
        assert {tuple(r) for r in embedding_duplicates.embedding_duplicates(frame).collect()} == expected


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, k) for k in range(101, 150)] + [(7, 7), (3, 2)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 150)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_vectors_of_different_length_under_one_label(spark):
    rows = [(1, [1.0, 2.0, 3.0], 0), (2, [1.0, 2.0, 3.0, 0.0], 0), (3, [2.0, 4.0, 6.0], 0), (4, [1.0, 2.0, 3.0, 0.01], 0), (5, [1.0, 2.0, 3.0], 1)]
    found = embedding_duplicates.embedding_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    assert sorted((row.vec_id, row.component_id) for row in found.collect()) == [(1, 1), (2, 2), (3, 1), (4, 2), (5, 5)]
