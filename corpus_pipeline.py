"""From raw documents to packed training sequences, one stored stage after another.

Every stage takes the documents that the one before it kept and returns documents with the
same columns; the last returns packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.llm.mixing import mix_sources
from tablework.llm.near_duplicates import near_duplicates
from tablework.llm.packing import pack_documents
from tablework.llm.quality import resample
from tablework.llm.queries import surrogate_key, tokenizer
from tablework.llm.surrogates import replace_personal_data
from tablework.plans.common import table
from tablework.session import work_dir


def keyed(docs: DataFrame) -> DataFrame:
    """``row`` (all columns), ``key`` and ``text`` of every document.

    The key is a hash of id and text: ids may be missing or shared by different texts. Inside
    ``row`` no column can clash with those that a stage adds."""
    key = F.xxhash64("doc_id", F.isnull("doc_id"), "text", F.isnull("text"))
    return docs.select(F.struct("*").alias("row"), key.alias("key"), "text")


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that resemble labelled good ones.

    Null and empty texts stay, equal rows share one fate, and other columns pass unchanged."""
    rows = keyed(docs)
    labels = (rows.select("row.doc_id", "key").join(table(spark, data_dir, "labels"), "doc_id")
              .select(F.col("key").alias("doc_id"), "quality", "toxic"))
    drawn = resample(rows.select(F.col("key").alias("doc_id"), "text"), labels)
    rejected = drawn.where("not kept").select(F.col("doc_id").alias("key")).distinct()
    return rows.join(rejected, "key", "left_anti").select("row.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group, and one of rows with equal id and text.

    Texts without words are no copies of each other. Other columns pass unchanged."""
    rows = keyed(docs)
    groups = near_duplicates(rows.select("key", "text"), id_col="key")
    copies = groups.where("not kept").select(F.col("doc_id").alias("key")).distinct()
    return rows.join(copies, "key", "left_anti").dropDuplicates(["key"]).select("row.*")


def anonymous_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by surrogates and count ``n_chars`` anew.

    Null texts stay null. All rows stay, and other columns pass unchanged."""
    others = F.struct(*[f"`{c}`" for c in docs.columns if c != "text"])
    clean = replace_personal_data(docs.select(others.alias("row"), "text"), surrogate_key(spark))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return clean.select(*[(new[c] if c in new else F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights.

    A document that the mix takes in part stays whole if that is at least half of it. Texts without
    words are left out. A missing source is one of its own. Rows with equal id and text are taken
    alike. Other columns pass unchanged.
    """
    rows = keyed(docs)
    mix = mix_sources(rows.select("key", "text", "row.source"), id_col="key")
    copies = F.round(F.col("taken") / F.col("size")).cast("int")
    chosen = mix.where("size > 0").groupBy(F.col("doc_id").alias("key")).agg(F.max(copies).alias("copies"))
    return (rows.join(chosen.where("copies > 0"), "key")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*"))


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of 1024 tokens."""
    return pack_documents(docs, tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("personal data", anonymous_documents),
    ("source mix", mixed_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each is written as Parquet and read again."""
    docs, folder = table(spark, data_dir, "documents"), work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
