"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and returns those it keeps; the last returns sequences. A
stage's result is written before the next one reads it, so a lost executor costs one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.llm import near_duplicates, packing, quality, repeats
from draftlens.llm.tables import corpus_table, document_key, written

LEAST_QUALITY = 0.5


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier takes for bad ones. A null text is judged as an empty one."""
    model = quality.train(docs, corpus_table(spark, sf_dir, "labels"))
    # The documents may have a score of their own.
    named = docs.withColumnsRenamed({c: f"own_{c}" for c in docs.columns if c != "text"})
    scored = quality.score_texts(named, model, keep=tuple(named.columns))
    return scored.where(F.col("score") >= LEAST_QUALITY).select(*named.columns).toDF(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest doc_id, and of repeated rows one."""
    groups = near_duplicates.near_duplicate_groups(docs)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("group_id"))).select(document_key(groups).alias("__key")).distinct()
    return docs.withColumn("__key", document_key(docs)).join(first, "__key", "left_semi").dropDuplicates(["__key"]).drop("__key")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; a document that consists of nothing else goes."""
    cut = repeats.remove_repeats(docs).where("n_removed = 0 OR n_removed < n_words")
    length = F.when(F.col("n_removed") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", length.cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of all documents into sequences of one length."""
    return packing.packed_sequences(docs)


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` under ``sf_dir``."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
