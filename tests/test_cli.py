"""The command line runs jobs through the active session."""

import os

from tweetscope.__main__ import jobs, main


def test_list_and_run(spark, data_root, tmp_path, capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "top_hashtags" in listed and set(listed) == set(jobs())
    out = str(tmp_path / "top_hashtags")
    assert main(["run", "top_hashtags", "--data-dir", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 9
    reports = str(tmp_path / "reports")
    assert main(["reports", "--data-dir", os.path.join(data_root, "sf0.001"), "--out", reports,
                 "--reports", "tweets_by_country,signup_years"]) == 0
    from tweetscope.plans.reports import signup_years
    from tweetscope.sources.tables import load_table
    expected = signup_years(load_table(spark, os.path.join(data_root, "sf0.001"), "tweets")).count()
    assert spark.read.parquet(reports + "/signup_years").count() == expected
