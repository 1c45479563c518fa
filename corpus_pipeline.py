"""Prepares a document corpus for training: cleans, filters, deduplicates and packs it.

Each stage takes what the one before it kept. All but the last return documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tsforge.llm.neardup import drop_near_duplicates
from tsforge.llm.packing import pack_documents
from tsforge.llm.quality import clean_documents
from tsforge.llm.substrings import drop_repeats
from tsforge.llm.toxicity import drop_toxic
from tsforge.session import materialize

#: Documents that share at least this percentage of their shingles count as copies in a training corpus.
COPY_SIMILARITY = 80


def quality_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that break the quality rules, and lines that recur across a source."""
    return clean_documents(docs)


def toxicity_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop toxic documents."""
    return drop_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs, COPY_SIMILARITY)


def repeated_passage_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out passages that occur more than once."""
    return drop_repeats(docs)


def packing_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into windows."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), keep_words=False)


STAGES = [
    ("quality rules", quality_stage),
    ("toxicity", toxicity_stage),
    ("near duplicates", near_duplicate_stage),
    ("repeated passages", repeated_passage_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in `folder`; returns the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
