"""Graph analyses of retweets, mentions, hashtag co-use and reply threads."""

from pyspark.sql import DataFrame, functions as F

from ..functions.text import fold_case
from ..operators.graph import (checkpointed, connected_components, core_numbers, neighbour_pairs, pagerank,
                               tree_paths, triangle_counts, with_component_size)


def retweet_rank(tweets: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of accounts over retweet edges (retweeter to original author).

    Repeated rows add weight to their edge.
    """
    edges = (tweets.select(F.col("user.id").alias("src"),
                           F.col("retweeted_status.user.id").alias("dst"))
             .where(F.col("src").isNotNull() & F.col("dst").isNotNull()
                    & (F.col("src") != F.col("dst")))
             .groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("weight")))
    return pagerank(edges, damping).select(F.col("id").alias("user_id"), "rank")


def hashtag_cooccurrence_components(tweets: DataFrame) -> DataFrame:
    """Clusters of case-folded hashtags ever used in the same tweet row.

    Each row links its tags to the row's least tag: a star with the same
    connectivity as all pairs, at k - 1 edges instead of k(k - 1) / 2.
    """
    tags = F.array_distinct(F.filter(F.transform(F.col("entities.hashtags.text"), fold_case),
                                     lambda t: t.isNotNull()))
    rows = tweets.select(tags.alias("tags")).where(F.size("tags") > 0)
    hub = F.array_min("tags")
    nodes = rows.select(F.explode("tags").alias("id"))
    edges = rows.select(hub.alias("src"), F.explode("tags").alias("dst")).where(
        F.col("src") != F.col("dst"))
    labels = connected_components(nodes, edges).withColumnRenamed("id", "tag")
    return with_component_size(labels, "tag")


def mention_graph(tweets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The accounts (``id``) that write or are mentioned, and their links (``a < b``), each once."""
    mentions = tweets.select(F.col("user.id").alias("src"),
                             F.explode(F.col("entities.user_mentions.id")).alias("dst"))
    links = mentions.where(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    nodes = (tweets.select(F.col("user.id").alias("id"))
             .unionByName(mentions.select(F.col("dst").alias("id")))
             .where(F.col("id").isNotNull())).distinct()
    return nodes, links


def mention_components(tweets: DataFrame) -> DataFrame:
    """Communities of accounts linked by mentions, labelled by their least id."""
    nodes, links = mention_graph(tweets)
    labels = (connected_components(nodes, links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
              .select(F.col("id").alias("user_id"), F.col("component").alias("component_id")))
    return with_component_size(labels, "user_id", "component_id")


def mention_cores(tweets: DataFrame) -> DataFrame:
    """How deep each account lies in the mention graph: ``user_id, links, core``.

    ``core`` is the greatest k for which the account is in a group whose members are each linked
    with k others of it; 0 without links. Two accounts have one link, however often they mention
    each other.
    """
    nodes, links = mention_graph(tweets)
    return nodes.join(core_numbers(links), "id", "left").select(
        F.col("id").alias("user_id"), F.coalesce("links", F.lit(0)).cast("bigint").alias("links"),
        F.coalesce("core", F.lit(0)).alias("core"))


def mention_triangles(tweets: DataFrame) -> DataFrame:
    """How many pairs of an account's contacts are in contact: ``user_id, links, triangles, clustering``.

    ``clustering`` is the share of such pairs among all pairs of contacts, null with fewer than two.
    """
    nodes, links = mention_graph(tweets)
    degrees = neighbour_pairs(links).groupBy("id").agg(F.count(F.lit(1)).alias("links"))
    found = nodes.join(degrees, "id", "left").join(triangle_counts(links), "id", "left").select(
        F.col("id").alias("user_id"), F.coalesce("links", F.lit(0)).cast("bigint").alias("links"),
        F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles"))
    pairs = F.col("links") * (F.col("links") - 1) / 2
    return found.withColumn("clustering", F.when(F.col("links") > 1, F.col("triangles") / pairs))


def locate_accounts(tweets: DataFrame) -> DataFrame:
    """A country for accounts that never tag one, from those they are linked with: ``user_id, country, round``.

    In round 0 an account has the country tagged on most of its tweets. In each later round, accounts
    without one take the country that most of the accounts linked with them have; ties go to the least
    code. Rounds end when nobody gains a country; both values are null for accounts never reached.
    """
    nodes, links = mention_graph(tweets)

    def leading(votes: DataFrame, turn: int) -> DataFrame:
        """The country with the most votes of each ``id``."""
        counts = votes.groupBy("id", "country").agg(F.count(F.lit(1)).alias("votes"))
        best = counts.groupBy("id").agg(F.min(F.struct(-F.col("votes"), "country")).alias("best"))
        return best.select("id", F.col("best.country").alias("country"), F.lit(turn).alias("round"))

    code = F.col("place.country_code")
    tagged = tweets.where((code != "") & F.col("user.id").isNotNull()).select(
        F.col("user.id").alias("id"), code.alias("country"), F.col("id").alias("tweet_id")).distinct()
    pairs = checkpointed(neighbour_pairs(links))
    known = fresh = checkpointed(leading(tagged, 0))
    while not fresh.isEmpty():
        turn = fresh.first()["round"] + 1
        # Only accounts next to a newly placed one can gain a country in this round.
        open_ = (fresh.join(pairs, "id").select(F.col("other").alias("id")).distinct()
                 .join(known, "id", "left_anti"))
        votes = (pairs.join(open_, "id").join(known.select(F.col("id").alias("other"), "country"), "other")
                 .select("id", "country"))
        fresh = checkpointed(leading(votes, turn))
        known = checkpointed(known.unionByName(fresh))
    return nodes.join(known, "id", "left").select(F.col("id").alias("user_id"), "country", "round")


def reply_depth(tweets: DataFrame) -> DataFrame:
    """Depth below the thread root, the root id and direct replies of every tweet id.

    Ids grow with time, so a reply target that is not below the tweet's own id is ignored.
    """
    target = F.col("in_reply_to_status_id")
    ids = (tweets.where(F.col("id").isNotNull())
           .groupBy("id").agg(F.max(F.when(target < F.col("id"), target)).alias("reply_to")))
    known = ids.select(F.col("id").alias("reply_to"), F.lit(True).alias("_known"))
    # Most tweets reply to nothing; they skip the join, where null would be one huge key.
    parents = (ids.where(F.col("reply_to").isNotNull()).join(known, "reply_to", "left")
               .select("id", F.when(F.col("_known"), F.col("reply_to")).alias("parent"))
               .unionByName(ids.where(F.col("reply_to").isNull()).select("id", F.col("reply_to").alias("parent"))))
    paths = tree_paths(parents)
    replies = (parents.where(F.col("parent").isNotNull())
               .groupBy(F.col("parent").alias("id")).agg(F.count(F.lit(1)).alias("replies")))
    return (paths.join(replies, "id", "left")
            .select(F.col("id").alias("tweet_id"), F.col("depth").cast("int"),
                    F.col("root").alias("root_id"),
                    F.coalesce("replies", F.lit(0)).cast("bigint").alias("replies")))
