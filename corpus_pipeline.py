"""From raw documents to token ids: filter, deduplicate, decontaminate and encode a corpus.

Each stage takes (spark, docs, data_dir) and returns the documents it leaves, with the columns
of ``documents``; the last one returns token ids instead of texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterhours.llm import bpe, decontaminate, neardup, quality, substrings
from afterhours.llm.tables import read, saved


def _measured(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with ``n_chars`` counted anew from the changed texts."""
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop what the quality classifier rejects; it learns from ``labels``."""
    model = quality.train(docs, read(spark, data_dir, "labels"))
    return quality.score(docs, model).where("score >= 0.3").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group."""
    return neardup.keep_first(docs, shingle=4, distance=4)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 words and more that an earlier document has, and documents with nothing else."""
    left = substrings.remove_repeats(docs, window=50)
    return _measured(left.where("n_removed = 0 or n_removed < n_words"), docs)


def cut_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut ten-word passages of ``benchmark`` items, and documents that mostly consist of them."""
    return _measured(decontaminate.remove_leaks(docs, read(spark, data_dir, "benchmark")), docs)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each text by its BPE token ids."""
    return bpe.encode(docs, bpe.default_vocabulary())


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", cut_benchmark_leaks),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is saved before the next one reads it."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
