"""Jobs over the training-data tables: each applies one operator to its whole table."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.llm import mixing, quality, repeated_passages, surrogates
from tablework.llm.exact_search import exact_top_k
from tablework.llm.graph_search import nearest_neighbours
from tablework.llm.near_duplicates import near_duplicates
from tablework.llm.packing import pack_documents
from tablework.llm.target_resampling import draw_like
from tablework.llm.tokens import token_counts
from tablework.llm.toxicity import toxicity
from tablework.plans.common import table


def tokenizer(name: str) -> str:
    """Path of a vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def surrogate_key(spark: SparkSession) -> str:
    """The secret behind all surrogates, from ``spark.tablework.surrogateKey``.

    A session without one gets a random key of its own: nobody can trace its surrogates, but they
    differ from those of other sessions."""
    name = "spark.tablework.surrogateKey"
    if not spark.conf.get(name, None):
        spark.conf.set(name, secrets.token_hex(32))
    return spark.conf.get(name)


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours found by graph search for every 20th vector."""
    return nearest_neighbours(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def vector_exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact 10 highest integer inner products of every 100th vector."""
    return exact_top_k(table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, to find those beyond a context window."""
    return token_counts(table(spark, data_dir, "documents"), tokenizer("word_bpe_49k.json"))


def document_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced by keyed surrogates."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, surrogate_key(spark))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates(table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that every document gives to a mix of all sources, weighted 1, 2, 3 in turn."""
    return mixing.mix_sources(table(spark, data_dir, "documents")).drop("source")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(table(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.json"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document once passages that occur elsewhere are cut."""
    cut = repeated_passages.remove_repeats(table(spark, data_dir, "documents"))
    # a cut may fall inside a character
    return cut.withColumn("kept", F.make_valid_utf8(F.col("kept").cast("string"))) \
        .withColumnRenamed("kept", "text")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance weight of every document, and whether the resampled corpus keeps it."""
    return quality.resample(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble the benchmark."""
    return draw_like(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones."""
    return toxicity(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
