"""From raw documents to token ids: filter, deduplicate, decontaminate, redact, encode."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from tweetscope.llm import bpe, decontaminate, minhash, pii, quality
from tweetscope.llm.queries import rank_file
from tweetscope.session import work_dir
from tweetscope.sources.tables import load_table

#: Documents below this score are rejected.
LEAST_QUALITY = 0.3


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents whose lines are mostly good."""
    field = quality.train_quality(docs, load_table(spark, data_dir, "labels"))
    return quality.quality_scores(docs, field, out="_quality").where(
        F.col("_quality") >= LEAST_QUALITY).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, and one of rows that repeat ``doc_id`` and text."""
    return minhash.drop_near_duplicates(docs)


def drop_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without benchmark items."""
    return decontaminate.drop_leaks(docs, load_table(spark, data_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with personal data replaced by its kind."""
    return pii.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with their token ids."""
    return bpe.encode_documents(docs, bpe.read_ranks(rank_file()))


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
STAGES: list[tuple[str, Stage]] = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmarks),
    ("personal data", hide_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written and read again."""
    docs, base = load_table(spark, data_dir, "documents"), work_dir(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{base}/{place}")
        docs = spark.read.parquet(f"{base}/{place}")
    return docs
