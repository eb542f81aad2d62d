"""The operators of this package over whole tables, as functions of ``(spark, data_dir)``."""

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..sources.tables import load_table
from . import (bpe, decontaminate, licenses, lines, minhash, neighbours, pii, quality, ranking, sharding, substrings,
               urls)

URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def rank_file() -> str:
    """The byte-level BPE ranks in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of their decoding."""
    return bpe.token_digests(load_table(spark, data_dir, "documents"), bpe.read_ranks(rank_file()))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, verbatim or with other names and numbers."""
    return decontaminate.benchmark_leaks(
        load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark"))


def shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 40 shards, and in 41."""
    return sharding.shard_plan(load_table(spark, data_dir, "documents"), 40)


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in documents and their families."""
    docs = load_table(spark, data_dir, "documents")
    return licenses.find_licences(docs, licenses.train_licences(docs))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, among all."""
    return neighbours.nearest_neighbours(load_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to crawl, by rules and learned path templates."""
    return urls.page_verdicts(load_table(spark, data_dir, "pages"), URL_RULES)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data in every document."""
    return pii.span_digests(load_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by a model that a quarter of the labels is held out from."""
    docs = load_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    field = quality.train_quality(docs, load_table(spark, data_dir, "labels").where(~held_out))
    return quality.quality_scores(docs.select("doc_id", "text"), field).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one has."""
    return substrings.remove_repeats(load_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return minhash.near_duplicates(load_table(spark, data_dir, "documents"), words=3, threshold=0.85)


def lines_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without lines of 40 characters that five documents share."""
    return lines.drop_shared_lines(load_table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranking.rank_documents(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark"))
