"""The report batch job: derive the topic rows once, write each chosen report."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

from .. import TOPIC_KEYWORDS
from ..sources.sinks import write_report, write_table
from . import reports
from .topic import topic_rows

# Top-level columns the topic reports read; the staged topic table keeps only these.
TOPIC_COLUMNS = ("created_at", "text", "retweet_count", "user", "place", "coordinates")

# Report name -> (reads topic rows?, report function with default parameters).
REPORTS = {
    "tweets_by_country": (True, reports.tweets_by_country),
    "tweets_by_location": (True, reports.tweets_by_location),
    "tweets_by_language": (False, reports.tweets_by_language),
    "tweets_by_minute": (True, reports.tweets_by_minute),
    "verified_split": (True, reports.verified_split),
    "top_retweets": (False, reports.top_retweets),
    "top_authors": (True, reports.top_authors),
    "top_hashtags": (False, reports.top_hashtags),
    "signup_years": (False, reports.signup_years),
    "top_by_friends": (False, reports.top_by_friends),
}


def report_batch(tweets: DataFrame, out_dir: str, names=None, keywords=TOPIC_KEYWORDS,
                 parallelism: int = 4) -> DataFrame:
    """Write the chosen reports (default: all ten) as tables under ``out_dir``.

    Unknown names fail before anything is written. The topic rows are written
    once to ``out_dir/_topic`` (only the columns topic reports read) and every
    topic report reads that table, so the archive is filtered once per run.
    The reports are independent, so up to ``parallelism`` of them are submitted
    at a time and Spark runs their jobs side by side. Each report replaces its
    own earlier output. Returns ``report, row_count`` as read back from the
    written tables, in the order requested; a repeated name counts once.
    """
    names = list(REPORTS) if names is None else list(dict.fromkeys(names))
    unknown = [n for n in names if n not in REPORTS]
    if unknown:
        raise ValueError(f"unknown reports: {', '.join(unknown)}")
    spark = tweets.sparkSession
    topic = None
    if any(REPORTS[n][0] for n in names):
        write_table(topic_rows(tweets, keywords).select(*TOPIC_COLUMNS), f"{out_dir}/_topic")
        topic = spark.read.parquet(f"{out_dir}/_topic")

    def write(name: str) -> tuple[str, int]:
        uses_topic, build = REPORTS[name]
        path = f"{out_dir}/{name}"
        write_report(build(topic if uses_topic else tweets), path)
        return name, spark.read.parquet(path).count()

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(names)))) as pool:
        counts = list(pool.map(write, names))
    return spark.createDataFrame(counts, "report string, row_count bigint")


def run_reports(tweets: DataFrame, ids, out_dir: str) -> DataFrame:
    """Write the reports named in ``ids`` under ``out_dir`` (see :func:`report_batch`)."""
    return report_batch(tweets, out_dir, ids)
