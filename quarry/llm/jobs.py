"""The corpus operators applied to the tables of a data folder.

Each job takes the session and the folder that holds ``documents.parquet``,
``labels.parquet``, ``pages.parquet`` and ``embeddings.parquet``, and returns one row
for each row of its table. Vocabulary files are taken from the folder that the
environment variable TOKENIZER_DIR names, unless another is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import byte_bpe, embedding_duplicates, licenses, mixing, near_duplicates, quality_model, quality_rules, secret_scan, token_alignment, token_files, toxicity, warc, whitening
from quarry.session import new_output_dir

#: Target shares of the tokens by domain.
MIX = {"clean": 0.98, "toxic": 0.02, "low_quality": 0.0}
END_ID = 1


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _vocabulary(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _part(doc_id: Column, parts: int) -> Column:
    """A fixed part of the ids, to hold some labels out."""
    return F.crc32(doc_id.cast("string")) % parts


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document by a model fitted on three quarters of the labels; ``held_out`` marks the rest."""
    docs, held_out = _table(spark, data_dir, "documents"), F.coalesce(_part(F.col("doc_id"), 4) == 2, F.lit(False))
    known = _table(spark, data_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = quality_model.score_documents(docs, quality_model.fit(docs, known))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document by a model fitted on four fifths of the labels; ``held_out`` marks the rest."""
    docs, held_out = _table(spark, data_dir, "documents"), F.coalesce(_part(F.col("doc_id"), 5) == 0, F.lit(False))
    known = _table(spark, data_dir, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.score_documents(docs, toxicity.fit(docs, known))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near duplicates of each document."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives and list the records that are read back."""
    files = warc.write_archives(_table(spark, data_dir, "pages"), new_output_dir(spark, "archives"))
    return warc.read_archives(files).where("last").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def domain_of_labels(labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``domain`` of labelled documents."""
    domain = F.when(F.col("quality") == 0, "low_quality").when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "clean")
    return labels.select("doc_id", domain.alias("domain"))


def domain_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document should appear for the token shares in MIX."""
    docs = _table(spark, data_dir, "documents")
    model = mixing.fit_domains(docs, domain_of_labels(_table(spark, data_dir, "labels")), list(MIX))
    return mixing.mix_documents(docs, model, MIX)


def vector_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of near duplicates of each embedding."""
    return embedding_duplicates.embedding_duplicates(_table(spark, data_dir, "embeddings"))


def document_secrets(spark: SparkSession, data_dir: str, ledger: str | None = None) -> DataFrame:
    """Secrets in each document: counts by kind, and all places as ``kind:start:end``.

    ``ledger`` is the folder of an earlier run's ledger, whose contents are not scanned
    again; by default a new one is begun. ``base_sha256`` is a digest of the places of the
    three kinds that are counted.
    """
    docs = _table(spark, data_dir, "documents")
    scanned = secret_scan.update_ledger(docs, ledger or new_output_dir(spark, "secrets"))
    found, counted = F.col("findings"), ("assign", "access", "hex")
    count = lambda kind: F.size(F.filter(found, lambda x: x["kind"] == kind)).cast("long")
    places = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    return secret_scan.findings_by_path(docs, scanned).select(
        F.col("path").alias("doc_id"),
        *(count(kind).alias(f"n_{kind}") for kind in counted),
        F.sha2(places(F.filter(found, lambda x: x["kind"].isin(*counted))), 256).alias("base_sha256"),
        places(found).alias("spans"),
    )


def token_archive(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as packed token ids and describe what is read back."""
    path = _vocabulary("word_bpe_49k.json", tokenizer_dir)
    files = token_files.write_token_files(_table(spark, data_dir, "documents"), new_output_dir(spark, "tokens"), path, END_ID)
    return token_files.read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def _token_digests(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    ranks = _vocabulary("byte_bpe_50k.tiktoken", tokenizer_dir)
    encoded = byte_bpe.encode_documents(docs, ranks)
    described = encoded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"), "tokens")
    return byte_bpe.decode_tokens(described, ranks).select("doc_id", "n_tokens", "ids_sha256", F.sha2("bytes", 256).alias("decoded_sha256"))


def byte_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of each document's byte-level tokens, and the digest of their decoded text."""
    return _token_digests(_table(spark, data_dir, "documents"), tokenizer_dir)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of each document and whether the quality rules keep it."""
    return quality_rules.score_documents(_table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that each document names or quotes.

    The counted places are those of :data:`licenses.PHRASES`, word for word. ``labels`` also has the licenses of longer
    notices, and ``score`` is the share of the best notice's words that the document holds.
    """
    found = F.col("found")
    phrases = F.filter(found, lambda place: place["exact"])
    names = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda place: place["label"]))), ",")
    return licenses.find_licenses(_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(F.transform(phrases, lambda place: place["start"])).cast("long").alias("first_word"),
        F.array_max(F.transform(phrases, lambda place: place["start"])).cast("long").alias("last_word"),
        names(phrases).alias("base_labels"),
        names(found).alias("labels"),
        F.coalesce(F.array_max(F.transform(found, lambda place: place["share"])), F.lit(0.0)).alias("score"),
    )


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding along the four directions of largest variance."""
    return whitening.whiten(_table(spark, data_dir, "embeddings"), components=4)


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How byte-level tokens (a) and word pieces (b) of each document lie over each other, with a digest of the groups."""
    paths = token_alignment.Tokenizers(_vocabulary("byte_bpe_50k.json", tokenizer_dir), _vocabulary("piece_bpe_32k.model", tokenizer_dir))
    return token_alignment.align_tokens(_table(spark, data_dir, "documents"), paths).select(
        "doc_id",
        F.col("n_first").alias("n_a"),
        F.col("n_second").alias("n_b"),
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"),
    )
