"""Corpus jobs over a folder of tables: ``documents``, ``pages`` and ``benchmark``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daycast.llm.decontamination import find_benchmark_items
from daycast.llm.exact_copies import mark_exact_copies
from daycast.llm.html_text import extract_main_text
from daycast.llm.language import identify_languages, learn_languages
from daycast.llm.licences import find_licences
from daycast.llm.near_duplicates import near_duplicates
from daycast.llm.ngram_model import score_texts, train
from daycast.llm.packing import pack_pieces, tokenized_pieces
from daycast.llm.passages import repeated_passages
from daycast.llm.sharding import assign_shards
from daycast.llm.simhash import simhash_groups


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, from the checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2,048 tokens, with a checksum of its ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = tokenized_pieces(_table(spark, sf_dir, "documents"), path, 2048)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"), 2048)


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the id that stays of its equal texts, the largest one."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    return mark_exact_copies(docs, keep="largest").select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in 16 shards of near-equal bytes."""
    shards = assign_shards(_table(spark, sf_dir, "documents"), 16)
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return shards.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other numbers, names or units."""
    return find_benchmark_items(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's language, learned from three of four folds."""
    docs = _table(spark, sf_dir, "documents")
    model = learn_languages(docs.filter(_fold(4) != 2))
    found = identify_languages(docs, model)
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "languages")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's group of near duplicates by two-word shingles."""
    return near_duplicates(_table(spark, sf_dir, "documents"), words=2, percent=80)


def fingerprint_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint and its group of texts with nearly the same one."""
    return simhash_groups(_table(spark, sf_dir, "documents"), words=3, radius=3)


def licence_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence families found in each document."""
    return find_licences(_table(spark, sf_dir, "documents"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(_table(spark, sf_dir, "pages"))


def passage_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages of 50 words or more that stand in several documents."""
    return repeated_passages(_table(spark, sf_dir, "documents"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's log-probability under a model that learned from six of seven folds."""
    docs = _table(spark, sf_dir, "documents")
    scores = score_texts(docs, train(docs.filter(_fold(7) != 2)))
    return scores.select("doc_id", (_fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
