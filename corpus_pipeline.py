"""Prepares a document table for language-model training.

Each stage takes (session, documents, folder of the tables) and returns what it
keeps; its result is written as Parquet, read again by the next one and then deleted.  All
stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from panelwise.llm import decontamination, exact_dedup, jaccard_join, language, packing
from panelwise.llm.common import discard, table, written


def identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language the language models recognise."""
    return language.drop_unidentified(docs)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each set of equal texts, A-Z counting as a-z."""
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group linked by a Jaccard similarity of 0.8 or more
    on five-word shingles."""
    return jaccard_join.drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth repeats benchmark passages."""
    return decontamination.drop_contaminated(docs, table(spark, folder, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of up to 2,048 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", identified),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, applied to the documents of ``folder``."""
    docs, done = table(spark, folder, "documents"), []
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
        discard(spark, *done)
        done = [docs]
    return docs
