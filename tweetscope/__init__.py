"""tweetscope: analytics over archives of tweets, built on Spark DataFrames.

The package reads nested tweet records (Parquet or JSON Lines), selects tweets by
topic and place, and reports on countries, locations, languages, times of day,
verification, retweets, authors, hashtags, sign-up years, friend counts, client
apps, geographic density, account histories and the raw landing feed.

Every report is a lazy DataFrame function: the work runs on the cluster and the
result can be queried further or written as a table.

Layout:

* ``sources``   - schemas, table readers, the raw feed parser and table writers
* ``functions`` - column expressions (time parsing, text, geo, shares)
* ``operators`` - reusable relational, sketch, graph and learning operators
* ``plans``     - the reports and jobs, each a function of DataFrames
* ``streaming`` - Structured Streaming jobs over the landing feed
* ``catalog``   - every job as a function of ``(spark, data_dir)``
"""

__all__ = ["TOPIC_KEYWORDS"]

# The two case-sensitive substrings that define the topic: "coronavirus" and
# "Coronavirus" are implied by them.
TOPIC_KEYWORDS = ("Corona", "corona")
