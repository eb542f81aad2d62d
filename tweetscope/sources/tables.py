"""Readers for the archive tables.

Tables are Parquet folders or files named after the table inside a data
directory; tweets can also be read from JSON Lines with the declared schema.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from .schema import TWEET_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``data_dir`` (``<dir>/<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of the archive; columns are pruned by later selects."""
    return spark.read.parquet(table_path(data_dir, name))


def read_tweets(spark: SparkSession, path: str, format: str = "json",
                schema=TWEET_SCHEMA) -> DataFrame:
    """Read tweet records.

    ``format="json"`` reads JSON Lines permissively with the declared nested
    schema (``schema=None`` infers it, at the cost of an extra pass): blank
    lines are skipped and a malformed line becomes an all-null row, which counts
    as a tweet whose values are missing. Other formats (``"parquet"``) are read with their own schema.
    """
    if format == "json":
        reader = spark.read.option("mode", "PERMISSIVE")
        if schema is not None:
            reader = reader.schema(schema)
        return reader.json(path)
    return spark.read.format(format).load(path)


def register_views(tweets: DataFrame | None = None, topic: DataFrame | None = None,
                   **frames: DataFrame) -> None:
    """Name DataFrames as temporary views so SQL can be layered on them.

    ``tweets`` and ``topic`` become the views ``tweets`` and ``topic``; any
    other keyword becomes a view of that name.
    """
    named = {"tweets": tweets, "topic": topic, **frames}
    for name, frame in named.items():
        if frame is not None:
            frame.createOrReplaceTempView(name)
