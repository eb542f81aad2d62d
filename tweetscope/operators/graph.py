"""Iterative graph operators as DataFrame loops.

Each round is a join plus an aggregation over the whole graph, run by Spark;
the Spark driver only reads a convergence count. Each round's state (one row per
node, small next to the edges) is written to the shared checkpoint folder
(``DataFrame.checkpoint``), which cuts the lineage: a lost executor costs one
round, not the whole history. Edge tables are partitioned once by their join
key, with the same partition count as the state, so rounds do not reshuffle
them.
Hot vertices (a giant component's label, a viral thread root) are join keys
on one side only, which adaptive execution splits as skewed partitions.
"""

from pyspark.sql import DataFrame, functions as F

from ..session import checkpoint_base

MAX_ROUNDS = 200


def checkpointed(df: DataFrame) -> DataFrame:
    """``df``, computed and saved in the shared folder, without its lineage."""
    checkpoint_base(df.sparkSession)
    return df.checkpoint(eager=True)


def _partitions(spark) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def star_components(edges: DataFrame) -> DataFrame:
    """Least id of the connected component of every node that has an edge.

    ``edges`` has ``src`` and ``dst`` and is taken as undirected. Large-star and
    small-star steps alternate: the first hangs every node's greater neighbours on
    the least node around it, the second does so with its lesser neighbours. Both
    keep components as they are and shorten paths by halves, so a chain of n nodes
    takes about log n rounds; the loop ends when every component is a star. There
    are never more edges than at the start. Returns ``id, component``.
    """
    links = edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct()
    links, seen = checkpointed(links), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen:
            break
        seen = state
        around = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = around.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        large = around.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = checkpointed(small.unionByName(least.withColumnRenamed("m", "v")).distinct())
    roots = links.select("v").distinct().select(F.col("v").alias("id"), F.col("v").alias("component"))
    return links.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(roots)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the least node id of its connected component.

    ``nodes`` has one column ``id``; ``edges`` has ``src`` and ``dst`` and is
    taken as undirected; nodes without edges are components of their own.
    Returns ``id, component``.
    """
    return (nodes.select("id").distinct().join(star_components(edges), "id", "left")
            .select("id", F.coalesce("component", "id").alias("component")))


def neighbour_pairs(links: DataFrame) -> DataFrame:
    """Both directions, ``id, other``, of undirected links ``a, b``."""
    return links.select(F.col("a").alias("id"), F.col("b").alias("other")).unionByName(
        links.select(F.col("b").alias("id"), F.col("a").alias("other")))


def core_numbers(links: DataFrame) -> DataFrame:
    """The core number of every node that has a link: ``id, links, core``.

    ``links`` has each undirected link once, as ``a, b``. A node's core number is the greatest k for
    which it lies in a set of nodes with k links each inside the set. Every node starts with its
    number of links and then takes, round by round, the greatest h for which h neighbours have h or
    more; these values fall to the core numbers. Neighbours are counted by value before they meet, so
    a hub brings no more rows to a task than it has different values around it.
    """
    parts = _partitions(links.sparkSession)
    pairs = checkpointed(neighbour_pairs(links).repartition(parts, "other"))
    cores = checkpointed(pairs.groupBy("id").agg(F.count(F.lit(1)).alias("links")).withColumn("core", F.col("links")))
    total = None
    while True:
        state = cores.agg(F.sum("core")).first()[0]
        if state == total:
            return cores.select("id", "links", F.col("core").cast("int").alias("core"))
        total = state
        around = (pairs.join(cores.select(F.col("id").alias("other"), F.col("core").alias("value")), "other")
                  .groupBy("id", "value").agg(F.count(F.lit(1)).alias("neighbours")))
        reached = F.expr("sum(neighbours) OVER (PARTITION BY id ORDER BY value DESC)")
        least = (around.withColumn("h", F.least("value", reached)).groupBy("id").agg(F.max("h").alias("h")))
        cores = checkpointed(cores.join(least, "id").select("id", "links", F.least("core", "h").alias("core")))


def triangle_counts(links: DataFrame) -> DataFrame:
    """How many triangles every node of one belongs to: ``id, triangles``.

    ``links`` has each undirected link once, as ``a, b``. A link points to its end with more links, so
    no node points to more than about the square root of twice the number of links, however many it
    has. A triangle is found once, at its link between the two lesser nodes.
    """
    degrees = neighbour_pairs(links).groupBy("id").agg(F.count(F.lit(1)).alias("links"))
    ends = [degrees.select(F.col("id").alias(end), F.struct("links", "id").alias(f"{end}_rank")) for end in "ab"]
    ranked = links.join(ends[0], "a").join(ends[1], "b")
    pointed = checkpointed(ranked.select(F.least("a_rank", "b_rank")["id"].alias("low"),
                                        F.greatest("a_rank", "b_rank")["id"].alias("high")))
    above = pointed.groupBy("low").agg(F.collect_list("high").alias("above"))
    shared = (pointed.join(above, "low").join(above.select(F.col("low").alias("high"), F.col("above").alias("further")), "high")
              .select("low", "high", F.explode(F.array_intersect("above", "further")).alias("top")))
    return (shared.select(F.explode(F.array("low", "high", "top")).alias("id"))
            .groupBy("id").agg(F.count(F.lit(1)).alias("triangles")))


def with_component_size(labels: DataFrame, node: str, component: str = "component") -> DataFrame:
    """Add ``size``, the number of nodes sharing the row's component."""
    sizes = labels.groupBy(component).agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, component).select(node, component, "size")


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-5) -> DataFrame:
    """PageRank over weighted directed edges ``src, dst, weight``.

    rank(v) = (1 - d) / N + d * (sum of rank(u) * w(u, v) / W(u) over in-edges
    + dangling rank / N), iterated from the uniform vector until the largest
    change of any node is below ``tolerance`` times its rank. Ranks sum to 1.
    Returns ``id, rank``.
    """
    edges = edges.where(F.col("src") != F.col("dst"))
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    parts = _partitions(edges.sparkSession)
    # Links stay partitioned by source and ranks by id with the same count,
    # so each round's join reads the links in place and only the (partially
    # aggregated) flow to the destinations is shuffled.
    links = checkpointed(edges.join(out_weight, "src").select(
        "src", "dst", (F.col("weight") / F.col("_out")).alias("p")).repartition(parts, "src"))
    nodes = (links.select(F.col("src").alias("id"))
             .unionByName(links.select(F.col("dst").alias("id"))).distinct())
    sources = links.select(F.col("src").alias("id")).distinct().withColumn("has_out", F.lit(True))
    nodes = checkpointed(nodes.join(sources, "id", "left")
                        .select("id", F.coalesce("has_out", F.lit(False)).alias("has_out"))
                        .repartition(parts, "id"))
    n = nodes.count()
    if n == 0:
        return nodes.select("id", F.lit(0.0).alias("rank"))
    ranks = nodes.withColumn("rank", F.lit(1.0 / n))
    dangling = ranks.where(~F.col("has_out")).agg(F.sum("rank")).first()[0] or 0.0
    for _ in range(MAX_ROUNDS):
        flow = (links.join(ranks.select(F.col("id").alias("src"), "rank"), "src")
                .groupBy("dst").agg(F.sum(F.col("rank") * F.col("p")).alias("inflow")))
        base = (1 - damping) / n + damping * dangling / n
        new = (ranks.join(flow.withColumnRenamed("dst", "id"), "id", "left")
               .select("id", "has_out", F.col("rank").alias("old"),
                       (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("rank")))
        new = checkpointed(new)
        # One pass gives both the convergence measure and the next round's dangling mass.
        worst, dangling = new.agg(
            F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")),
            F.sum(F.when(~F.col("has_out"), F.col("rank")))).first()
        dangling = dangling or 0.0
        ranks = new.drop("old")
        if worst is None or worst < tolerance:
            break
    else:
        raise RuntimeError(f"ranks still change by {worst} after {MAX_ROUNDS} rounds")
    return ranks.select("id", "rank")


def tree_paths(parents: DataFrame) -> DataFrame:
    """Depth and root of every node of a forest given ``id, parent``.

    ``parent`` is null for roots and must point to an existing ``id`` (parents
    are older, so there are no cycles). Pointer jumping doubles the distance
    each node has climbed per round, so a chain of length L needs about log2 L
    rounds. Returns ``id, depth, root``.
    """
    state = parents.select(
        "id", F.coalesce("parent", "id").alias("anc"),
        F.when(F.col("parent").isNull(), 0).otherwise(1).alias("dist"))
    state = checkpointed(state)
    for _ in range(MAX_ROUNDS):
        up = state.select(F.col("id").alias("anc"), F.col("anc").alias("anc2"),
                          F.col("dist").alias("dist2"))
        step = state.join(up, "anc").select(
            "id", F.col("anc2").alias("anc"), (F.col("dist") + F.col("dist2")).alias("dist"),
            (F.col("anc2") != F.col("anc")).alias("moved"))
        step = checkpointed(step)
        moved = step.where("moved").count()
        state = step.drop("moved")
        if moved == 0:
            break
    else:
        raise ValueError("the parents form a cycle")
    return state.select("id", F.col("dist").alias("depth"), F.col("anc").alias("root"))
