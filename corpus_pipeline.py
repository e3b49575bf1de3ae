"""From raw documents to token ids: filter, deduplicate, mask, mix and encode.

Each stage takes the documents that the one before it kept and returns documents with
the same columns; the last returns token ids. Between stages the rows are written as
Parquet, so a stage that fails is repeated from there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quarry.llm import byte_bpe, jobs, mixing, near_duplicates, quality_rules, secret_scan
from quarry.session import new_output_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.keep_good_documents(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask passwords, keys and tokens in the texts."""
    ledger = secret_scan.update_ledger(docs, new_output_dir(spark, "secrets"))
    return secret_scan.mask_secrets(docs, ledger)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that clean and toxic text reach their target shares."""
    labels = jobs.domain_of_labels(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    model = mixing.fit_domains(docs, labels, list(jobs.MIX))
    return mixing.apply_mix(docs, mixing.mix_documents(docs, model, jobs.MIX))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Byte-level token ids of each document."""
    return byte_bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("secrets", mask_secrets),
    ("domain mix", mix_domains),
    ("byte-level tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    folder, docs = new_output_dir(spark, "corpus"), spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
