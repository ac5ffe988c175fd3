"""Each text operator applied to its whole table: a session and the folder of tables in, a DataFrame out."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwatch.llm.content_sort import content_groups
from claimwatch.llm.hash_tree import shard_documents
from claimwatch.llm.language_model import score_texts
from claimwatch.llm.line_frequency import judge_quality
from claimwatch.llm.packing import pack_documents
from claimwatch.llm.private_spans import find_private_spans
from claimwatch.llm.repeated_passages import remove_repeated_passages
from claimwatch.llm.signature_tree import similar_documents
from claimwatch.llm.source_mix import mix_sources
from claimwatch.llm.token_file import read_token_file, write_token_file
from claimwatch.llm.tokens import read_tokenizer
from claimwatch.session import run_dir


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def tokenizer(name: str, folder: str | None = None) -> str:
    """A tokenizer's definition from ``folder``, by default the one that TOKENIZER_DIR names."""
    return read_tokenizer(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the passages of 35 words or more that recur in the corpus."""
    return remove_repeated_passages(documents(spark, root), with_text=False)


def content_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which row stays of each group of documents that differ in white space at most."""
    return content_groups(documents(spark, root))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Which documents have enough text of their own, and the counts behind it."""
    return judge_quality(documents(spark, root))


def similar_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by sharing three quarters of their five-word shingles."""
    return similar_documents(documents(spark, root))


def private_data(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds personal data or credentials."""
    return find_private_spans(documents(spark, root))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Which piece of which document goes where in training sequences of 2,048 tokens."""
    return pack_documents(documents(spark, root), tokenizer("byte_bpe_50k.json"), with_ids=False)


def token_file(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as a compressed token file, and list what reading it back gives."""
    path = run_dir(spark, root, "token_file")
    write_token_file(documents(spark, root), path, tokenizer("word_bpe_49k.json"))
    return read_token_file(spark, path, with_ids=False)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard and the place in it of each document."""
    return shard_documents(documents(spark, root))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How often to take each document so that sources come near their target weights."""
    return mix_sources(documents(spark, root))


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is by a language model that never saw about a seventh of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(documents(spark, root), held_out, tokenizer("word_bpe_49k.json"))
