"""URL templates on deeper sites."""

from tweetscope.llm import urls


def test_branches_that_part_below_the_second_segment(spark):
    rules = [("s.net", "/en/shop/pills/1", "block"), ("s.net", "/en/shop/books/1", "allow")]
    pages = [(f"{kind}{at}", f"http://s.net/en/shop/{kind}/{at}") for kind in ("pills", "books") for at in range(100, 140)]
    asked = {"a": "http://s.net/en/shop/pills/22", "b": "http://s.net/en/shop/books/22/", "c": "http://s.net/en/shop/pills/22/x/7/y"}
    got = urls.judge_urls(spark.createDataFrame([*pages, *asked.items()], "page_id string, url string"), rules).collect()
    got = {r["page_id"]: (r["template"], r["verdict"]) for r in got}
    assert len(got) == 83 and [got[name][1] for name in asked] == ["block", "allow", "block"]
    assert got["a"][0] != got["b"][0]


def test_branches_that_counts_do_not_tell_apart_are_judged_together(spark):
    shops = [f"shop-{letter}" for letter in "abcdefghij"]
    rules = [("s.net", f"/{shop}/{end}", verdict) for shop in [*shops, "few"] for end, verdict in (("bad", "block"), ("good", "allow"))]
    pages = [f"http://s.net/{shop}/{end}" for shop in shops for end in ("bad", "good", "good")]
    pages += ["http://s.net/few/bad"] * 2 + ["http://s.net/few/other"]
    table = spark.createDataFrame(list(enumerate(pages)), "page_id long, url string")
    verdict = {apart: urls.judge_urls(table, rules, apart=apart).where("url LIKE '%other'").first()["verdict"] for apart in (0.0, 2.0)}
    assert verdict == {0.0: "block", 2.0: "allow"}


def test_deep_paths_add_no_steps_and_columns_stay(spark):
    deep = "http://s.net" + "/a/b" * 250
    rules = [("s.net", "/a/b/a/b/a", "block"), ("s.net", "/z", "allow")]
    rows = [(deep + "/x", 1, 2, 3), (deep + "/y/1", 4, 5, 6), ("http://s.net/z", 7, 8, 9), ("http://s.net/a/b/c", 1, 1, 1)]
    table = spark.createDataFrame(rows, "url string, rejected int, shape int, fit int")
    jobs = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("deep", "deep paths")
    got = urls.judge_urls(table, rules).collect()
    spark.sparkContext.setJobGroup("rest", "other work")
    assert len(jobs.getJobIdsForGroup("deep")) < 60
    assert sorted((r["url"], r["rejected"], r["shape"], r["fit"]) for r in got) == sorted(rows)
    assert {r["url"]: r["rule"] for r in got}[deep + "/x"] == "s.net/a/b/a/b/a"
    assert urls.judge_urls(table.limit(0), rules).isEmpty()
