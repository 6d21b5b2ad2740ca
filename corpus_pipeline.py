"""Turns raw documents into packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, sf_dir)`` and works on all documents that the step
before it kept; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekscope.llm import packing, quality, repeated_phrases, simhash, toxic_spans
from weekscope.llm.queries import IDS_FILE, TOXIC_SCORE, _table, _tokenizer, quality_grade
from weekscope.storage import checkpoint_root


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose toxicity score is 0.7 or more."""
    labels = _table(spark, sf_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = toxic_spans.fit_toxicity(docs, labels)
    return docs.where(toxic_spans.toxicity(F.col("text"), model)["score"] < TOXIC_SCORE)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are more likely than not of the lowest grade."""
    ratings = _table(spark, sf_dir, "labels").select("doc_id", quality_grade().alias("label"))
    model = quality.fit_quality(docs, ratings, top_grade=2)
    return docs.where(quality.graded(F.col("text"), model)["tail_probability"] >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates."""
    return simhash.keep_first(docs, shingle=3, max_bits=2)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes passages of 50 words or more that a document with a smaller id holds; ``n_chars`` follows the text."""
    kept = repeated_phrases.remove_repeated_passages(docs, window=50).drop("n_words", "n_removed")
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs what is left into sequences of at most 1024 tokens."""
    return packing.pack_documents(docs, _tokenizer(IDS_FILE), window=1024, end_id=0)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each result is stored in the shared folder before the next stage reads it."""
    docs = _table(spark, sf_dir, "documents")
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
