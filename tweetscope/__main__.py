"""Command line: run one job, or the report batch, and write the result as a table.

The session comes from the environment (``spark-defaults.conf``,
``PYSPARK_SUBMIT_ARGS``), so the same command runs locally or on a cluster.

    python -m tweetscope run top_hashtags \\
        --data-dir hdfs:///archive --out hdfs:///out/top_hashtags
    python -m tweetscope reports --data-dir /data/archive --out /data/reports \\
        --reports tweets_by_country,top_hashtags
    python -m tweetscope list
"""

import argparse
import inspect
import sys

from . import catalog


def jobs() -> dict:
    """Every job of the catalog by name."""
    return {name: fn for name, fn in inspect.getmembers(catalog, inspect.isfunction)
            if fn.__module__ == catalog.__name__ and not name.startswith("_")}


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="tweetscope")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("--data-dir", required=True)
    run.add_argument("--out", required=True)
    run.add_argument("--format", default="parquet")
    rep = sub.add_parser("reports", help="write chart reports as tables")
    rep.add_argument("--data-dir", required=True)
    rep.add_argument("--out", required=True)
    rep.add_argument("--reports", default=None, help="comma-separated names (default: all)")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(jobs())))
        return 0

    from pyspark.sql import SparkSession

    from .plans.batch import report_batch
    from .sources.sinks import write_table
    from .sources.tables import load_table

    spark = SparkSession.builder.appName(f"tweetscope-{args.command}").getOrCreate()
    if args.command == "run":
        registry = jobs()
        if args.job not in registry:
            parser.error(f"unknown job {args.job!r}")
        write_table(registry[args.job](spark, args.data_dir), args.out, args.format)
    else:
        names = args.reports.split(",") if args.reports else None
        report_batch(load_table(spark, args.data_dir, "tweets"), args.out, names).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
