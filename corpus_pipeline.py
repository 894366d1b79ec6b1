"""A cleaning pipeline for a text corpus: ``documents`` in, packed training sequences out.

Each stage takes the table that the one before it kept.  All but the last return its columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from daycast.llm.decontamination import drop_contaminated
from daycast.llm.exact_copies import drop_exact_copies
from daycast.llm.language import drop_unidentified
from daycast.llm.near_duplicates import drop_near_duplicates
from daycast.llm.packing import pack_documents
from daycast.session import write_table


def identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; those without any letter go."""
    return drop_unidentified(docs)


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, the one with the smallest id."""
    return drop_exact_copies(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles."""
    return drop_near_duplicates(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which no question of the ``benchmark`` table stands."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's pieces with their token ids and places in sequences of 2,048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # The workers have run the other stages before, so this one remembers fewer words.
    return pack_documents(docs, path, word_memory=100_000)


STAGES = [
    ("language identification", identified_languages),
    ("exact copies", without_exact_copies),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_items),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's rows are stored and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
