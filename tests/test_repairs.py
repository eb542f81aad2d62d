"""Edge cases of jobs on small rows made up for the tests."""

from pyspark.sql import functions as F

from tweetscope import catalog
from tweetscope.functions.shares import rounded_pct
from tweetscope.operators.graph import connected_components
from tweetscope.operators.history import change_versions, extend_versions
from tweetscope.operators.learning import fit_text_classifier
from tweetscope.plans.learning import geo_hotspot_clusters
from tweetscope.sources.feed import classify
from tweetscope.sources.tables import load_table


def test_a_classifier_scores_unknown_and_null_labels(spark):
    rows = spark.createDataFrame([(["a"], "en"), (["b"], "fr")], "tokens array<string>, lang string")
    model = fit_text_classifier(rows, "tokens", "lang")
    later = spark.createDataFrame([(["a"], "xx"), (["b"], None)], "tokens array<string>, lang string")
    assert [r["predicted"] for r in model.transform(later).collect()] == ["en", "fr"]


def test_a_long_chain_is_one_component(spark):
    edges = spark.range(3000).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    labels = connected_components(spark.range(3002), edges)
    assert {tuple(r) for r in labels.groupBy("component").count().collect()} == {(0, 3001), (3001, 1)}


def test_what_follows_a_complete_object_makes_a_line_unparsable(spark):
    lines = ['{"id":1,"text":"x"}', '{"id":1}] junk', '{"delete":{}}]', '{"id":1} {"id":2}', '{"id":1},{"id":2}']
    kinds = classify(spark.createDataFrame([(line,) for line in lines], "line string")).select("line", "kind")
    assert {r["line"]: r["kind"] for r in kinds.collect()} == dict(zip(lines, ["tweet", *["unparsable"] * 4]))


def test_streams_read_a_table_folder(spark, data_root, tmp_path):
    whole = load_table(spark, f"{data_root}/sf0.001", "feed_lines")
    whole.repartition(3).write.parquet(str(tmp_path / "feed_lines.parquet"))
    got = catalog.feed_stream_ingest(spark, str(tmp_path))
    expected = catalog.feed_stream_ingest(spark, f"{data_root}/sf0.001")
    assert got.count() == expected.count() > 0
    assert got.exceptAll(expected).isEmpty()


def test_a_late_or_repeated_snapshot_gives_the_full_history(spark):
    def snapshots(*rows):
        return spark.createDataFrame([(1, t, v) for t, v in rows], "k int, t int, v string")

    early, late = snapshots((1, "A"), (3, "A")), snapshots((2, "B"), (3, "A"))
    extended = extend_versions(change_versions(early, "k", "t", ["v"]), early, late, "k", "t", ["v"])
    full = change_versions(snapshots((1, "A"), (2, "B"), (3, "A")), "k", "t", ["v"])
    assert sorted(map(repr, extended.collect())) == sorted(map(repr, full.collect()))


def test_a_share_of_nothing_is_zero(spark):
    assert spark.range(1).select(rounded_pct(F.lit(0), F.lit(0))).first()[0] == 0


def test_no_points_give_no_hotspots(spark, data_root):
    tweets = load_table(spark, f"{data_root}/sf0.001", "tweets").where("coordinates IS NULL")
    assert geo_hotspot_clusters(tweets).isEmpty()
