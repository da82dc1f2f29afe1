"""Preparing a corpus for training: from raw documents to packed sequences.

Every stage takes all documents that the one before it kept.  The first four
return documents with the columns of the table; the last returns the pieces of
the training sequences.  Rows that repeat a doc_id share its fate: a stage that
rejects one of them drops all.  Rows without a doc_id stay.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkit.llm import fuzzy_passages, near_duplicates, packing, quality, toxicity
from feedkit.llm.frames import saved
from feedkit.llm.sampling import trained


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """All documents but the rejected ones; rows without a doc_id stay."""
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier takes for poor."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = trained(docs, labels, "quality", quality.TRAINING_ROWS, quality.train)
    return _without(docs, quality.score_quality(docs, model).where(F.col("score") < quality.THRESHOLD))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier takes for toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = trained(docs, labels, "toxic", toxicity.TRAINING_ROWS, toxicity.train)
    return _without(docs, toxicity.score_toxicity(docs, model).where(F.col("score") >= toxicity.THRESHOLD))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return _without(docs, near_duplicates.near_duplicates(docs).where("not kept"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages that an earlier document holds."""
    cut = fuzzy_passages.without_passages(docs, fuzzy_passages.repeated_passages(docs))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(packing.token_pieces(docs, vocabulary, end_token=2))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each one's result is stored before the next begins."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir))
    return docs
