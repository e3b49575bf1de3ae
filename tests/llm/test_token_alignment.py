"""Token alignment agrees with one that walks over the tokens of whole texts."""

import os
from bisect import bisect_left
from collections import Counter

import numpy as np
import pytest

from quarry.llm import minimal_hash
from quarry.llm.token_alignment import Tokenizers, align_tokens

# Made up for the test: white space of all kinds, special tokens as plain text, characters of several bytes.
ODD_TEXTS = [
    None, "", " ", "  ", "a", " a", "a ", "a  b", "a\n b", "a\n\n  b c  ", "\n", "x▁y", "<s> </s> <|endoftext|> b", "é漢字 漢 字　 a",
    "\x00 a", "a\x1c b", "a \x1c", "\x85 b \x85", "it's  'll  we'll\t\tx\r\n ", "a b c d e f g", "naïve 😀😀 ‍ 👩‍👩‍👧 z" * 3, "\xa0 a \xa0b",
    "1234 56  789   0    1", "ﬁ ½ ① Å", "a" * 3000 + " " * 50 + "b", "the cat and the hat", "the cat and the hat",
]


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return Tokenizers(f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")


def _spans(tokens):
    ends = np.cumsum([len(token) for _, token in tokens]).tolist()
    return [(start, end, i) for start, end, (i, _) in zip([0, *ends], ends, tokens)]


def _expected(texts, paths):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(paths.byte_level), SentencePieceProcessor(model_file=paths.pieces)
    first.encode_special_tokens = True
    alphabet = {character: byte for byte, character in zip(_byte_order(), _byte_characters())}
    aligned = []
    for text in texts:
        whole = f" {text}".encode()
        a = [(i, bytes(alphabet[c] for c in first.id_to_token(i))) for i in first.encode(f" {text}", add_special_tokens=False).ids]
        names = [(i, second.id_to_piece(i)) for i in second.encode(text or "")]
        b = [(i, bytes([int(name[3:5], 16)]) if second.is_byte(i) else name.replace("▁", " ").encode()) for i, name in names]
        if not text or b"".join(x for _, x in b) != whole:
            aligned.append(([], [], [], []))
            continue
        a, b = _spans(a), _spans(b)
        cuts = sorted({end for _, end, _ in a} & {end for _, end, _ in b})
        links = [(i, j) for start, end, i in a for other_start, other_end, j in b if start < other_end and other_start < end]
        aligned.append((a, b, cuts, links))
    counts = Counter(link for *_, links in aligned for link in links)
    best = {}
    for (_, j), n in counts.items():
        best[j] = max(best.get(j, 0), n)
    for a, b, cuts, links in aligned:
        sides = [[[str(i) for _, end, i in side if bisect_left(cuts, end) == group] for group in range(len(cuts))] for side in (a, b)]
        groups = ";".join(",".join(x) + "|" + ",".join(y) for x, y in zip(*sides))
        yield len(a), len(b), len(cuts), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), groups


def _byte_order():
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    return plain + [byte for byte in range(256) if byte not in plain]


def _byte_characters():
    order = _byte_order()
    return [chr(byte) if place < 188 else chr(256 + place - 188) for place, byte in enumerate(order)]


def test_same_as_walking_over_whole_texts(spark, paths):
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string").withColumnRenamed("doc_id", "n_links")
    got = {row[0]: tuple(row[1:]) for row in align_tokens(docs, paths, doc_id="n_links").collect()}
    assert got == dict(enumerate(_expected(ODD_TEXTS, paths)))


def test_same_on_documents(spark, sf001, paths):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("n_chars < 2000")
    rows = docs.select("doc_id", "text").collect()
    got = {row[0]: tuple(row[1:]) for row in align_tokens(docs, paths).collect()}
    assert got == dict(zip([row.doc_id for row in rows], _expected([row.text for row in rows], paths)))


def test_empty_table(spark, paths):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), paths).collect() == []


@pytest.mark.parametrize("n", [0, 1, 2, 63, 64, 5000])
def test_hash_is_minimal_and_perfect(n):
    keys = np.random.default_rng(n).choice(2**62, n, replace=False)
    places = minimal_hash.places(minimal_hash.build(keys), keys)
    assert sorted(places) == list(range(n))
