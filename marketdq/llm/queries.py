"""One query per operator over the whole corpus tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketdq.llm import (byte_pairs, contamination, language_model, near_copies, neighbours, passages,
                          quality, shards, url_rules)
from marketdq.llm.sources import corpus_table


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Every page's host, path, rule and verdict, so crawls can skip blocked sites and their aliases."""
    rules = url_rules.rule_table(spark, url_rules.DEFAULT_RULES)
    return url_rules.judge_pages(corpus_table(spark, root, "pages"), rules)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Each document's place in 16 training shards of equal row counts and equal mixture."""
    return shards.shard_layout(corpus_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of each document, learnt from the labelled ones."""
    return quality.score_documents(corpus_table(spark, root, "documents"), corpus_table(spark, root, "labels"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token count of each document, with digests that prove the ids and their exact decoding."""
    return byte_pairs.round_trip_digests(corpus_table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = corpus_table(spark, root, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items, so they can be kept out of training."""
    return contamination.find_leaks(corpus_table(spark, root, "documents"), corpus_table(spark, root, "benchmark"))


def near_copies_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's group of near copies by four-word shingles, and the one to keep of each group."""
    return near_copies.near_copy_groups(corpus_table(spark, root, "documents"), size=4)


def document_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document's wording is under a model of the corpus; odd texts stand out."""
    return language_model.text_probabilities(corpus_table(spark, root, "documents"))


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without byte strings of 400 bytes that occur more than once."""
    return passages.passage_digests(corpus_table(spark, root, "documents"))
