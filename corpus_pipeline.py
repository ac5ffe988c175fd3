"""From raw documents to packed training sequences, one stage after the other.

Documents without an id pass through each stage like others; only rows that are equal throughout count as one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwatch.llm.content_sort import content_groups
from claimwatch.llm.jobs import documents, tokenizer
from claimwatch.llm.line_frequency import judge_quality
from claimwatch.llm.packing import pack_documents
from claimwatch.llm.signature_tree import similar_documents
from claimwatch.llm.source_mix import mix_sources
from claimwatch.session import run_dir


def row_key(docs: DataFrame) -> Column:
    """The document's id, or a hash of its whole row if it has none."""
    return F.coalesce("doc_id", F.xxhash64(*[x for c in docs.columns for x in (F.col(c), F.col(c).isNull())]))


def with_keys(docs: DataFrame) -> DataFrame:
    return docs.withColumn("doc_id", row_key(docs))


def only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents whose key is a doc_id of ``kept``; those without an id stay without one."""
    return docs.withColumn("_key", row_key(docs)).join(kept.select(F.col("doc_id").alias("_key")), "_key", "left_semi").select(docs.columns)


def drop_poor(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or have little text of their own."""
    return only(docs, judge_quality(with_keys(docs)).where("kept"))


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row of each group of documents that differ in white space at most."""
    return only(docs, content_groups(with_keys(docs)).where("kept")).distinct()


def drop_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of similar ones."""
    return only(docs, similar_documents(with_keys(docs)).where("doc_id = component_id"))


def weigh_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or drop documents so that the sources come near their target weights."""
    copies = (mix_sources(with_keys(docs)).groupBy(F.col("doc_id").alias("_key")).agg(F.max("copies").cast("int").alias("_copies"))
              .where("_copies > 0"))
    return docs.withColumn("_key", row_key(docs)).join(copies, "_key").withColumn("_copies", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode the documents and pack them into sequences of 2,048 tokens."""
    return pack_documents(docs, tokenizer("byte_bpe_50k.json"))


STAGES = [("quality", drop_poor), ("copies", drop_copies), ("similar", drop_similar), ("mixture", weigh_sources), ("packing", pack)]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is a table below the shared folder."""
    docs, path = documents(spark, root), run_dir(spark, root, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
