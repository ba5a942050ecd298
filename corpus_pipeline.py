"""Preparing a training corpus: drop toxic documents, near-duplicates, mix sources, tokenize.

Each stage is ``f(spark, docs, data_dir)``; its result is written as Parquet and
read again as the next stage's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import minhash, mixing, pieces, toxicity
from tidepool.session import scratch_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a toxicity below one half; the labels of ``data_dir`` train the model."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = toxicity.fit(docs, labels.filter(~toxicity.held_out(F.col("doc_id"))))
    return docs.filter(toxicity.toxicity(F.col("text"), model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of texts at least 80% alike, the one with the smallest doc_id."""
    return minhash.drop_near_duplicates(docs, similarity=80)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix takes it."""
    return mixing.apply_mix(docs, mixing.mix(docs))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with the text that they decode to."""
    return pieces.encode(docs, decoded=True)


STAGES = [("toxicity", drop_toxic), ("near-duplicates", drop_near_duplicates), ("mix", mix_sources), ("tokens", tokenize)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ``documents`` table through all stages."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_dir(spark, f"corpus-{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
