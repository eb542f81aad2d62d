"""Judging URLs by host and path rules, and by templates learned from them.

Rules settle the pages they fit. The pages that no rule fits are judged by the
company they keep: the paths of a site form a tree in which segments that vary
(numbers, or many different values in one place) become wildcards and so do branches
that their counts don't tell from the others beside them, and a branch is rejected when
the pages in it that rules have settled are mostly blocked.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from ..session import work_dir

#: (host, path prefix, verdict)
Rule = tuple[str, str, str]


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case.

    Empty for a null url or one without ``://``.
    """
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
                      F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule (host and path prefix together) that fits, as a struct, or null.

    A rule fits its host and all subdomains when the path starts with the rule's.
    """
    fitting = F.lit(None).cast("struct<rule:string,verdict:string>")
    for domain, prefix, verdict in sorted(rules, key=lambda r: (len(r[0] + r[1]), r)):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(prefix)
        fitting = F.when(fits, F.struct(F.lit(domain + prefix).alias("rule"),
                                        F.lit(verdict).alias("verdict"))).otherwise(fitting)
    return fitting


def _shape(path: Column) -> Column:
    """The path with its numbers as ``*``, without slashes at the end."""
    return F.regexp_replace(F.regexp_replace(path, "/++$", ""), "[0-9]+", "*")


def _apart(seen: Column, bad: Column, other_seen: Column, other_bad: Column, apart: float) -> Column:
    """Whether two blocked shares differ by over ``apart`` standard errors; never without settled pages on both sides."""
    both, blocked = F.greatest(seen + other_seen, F.lit(1)), bad + other_bad
    gap = bad / F.greatest(seen, F.lit(1)) - other_bad / F.greatest(other_seen, F.lit(1))
    spread = blocked / both * (1 - blocked / both) * both / F.greatest(seen * other_seen, F.lit(1))
    return (seen > 0) & (other_seen > 0) & (gap * gap > apart * apart * spread)


def judge_templates(shapes: DataFrame, variety: int, prior: float, reject_at: float, apart: float) -> DataFrame:
    """Decide every path ``host, shape`` from its counts ``seen, bad`` of settled pages.

    Returns ``host, shape, template, share, rejected``. The tree of each site is divided
    from the top. A branch with one path, or whose settled pages agree, is decided as it
    is, and segments that all paths of a branch share are passed at once. So a step is
    needed only for each place where mixed branches part, however deep the paths are.
    """
    spark, base = shapes.sparkSession, work_dir(shapes.sparkSession, "url-templates")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{base}/{name}")
        return spark.read.parquet(f"{base}/{name}")

    # The empty segment at the end keeps a page apart from the pages below it.
    tree = stored(shapes.withColumn("parts", F.concat(
        F.filter(F.split("shape", "/"), lambda part: part != ""), F.array(F.lit("")))), "shapes")
    total = tree.agg(F.sum("seen"), F.sum("bad")).first()
    overall = (total[1] or 0) / total[0] if total[0] else 0.0
    # Of the branch above: its counts and what its share is smoothed towards.
    tree = tree.withColumns({"template": F.lit(""), "above_seen": F.lit(0).cast("long"),
                             "above_bad": F.lit(0).cast("long"), "towards": F.lit(overall)})
    steps = []
    while not steps or not tree.isEmpty():
        branches = tree.groupBy("host", "template").agg(
            F.sum("seen").alias("branch_seen"), F.sum("bad").alias("branch_bad"),
            F.min("parts").alias("low"), F.max("parts").alias("high"),
            *[F.first(name).alias(name) for name in ("above_seen", "above_bad", "towards")])
        # The rest of the branch above, without this one: no page counts twice.
        rest_seen = F.greatest(F.col("above_seen") - F.col("branch_seen"), F.lit(0))
        rest_bad = F.greatest(F.col("above_bad") - F.col("branch_bad"), F.lit(0))
        # The paths of a branch share what the least and the greatest of them share.
        same = F.zip_with("low", "high", lambda one, other: one.eqNullSafe(other))
        branches = branches.select(
            "host", "template", "branch_seen", "branch_bad",
            ((rest_bad + prior * F.col("towards")) / (rest_seen + prior)).alias("towards"),
            (F.array_position(same, False) - 1).cast("int").alias("shared"),
            F.col("branch_bad").isin(0, F.col("branch_seen")).alias("agreed"))
        level = stored(tree.select("host", "shape", "seen", "bad", "parts", "template").join(
            branches, ["host", "template"]), f"step-{len(steps)}")
        ended = F.col("agreed") | (F.col("shared") < 0)
        steps.append(level.where(ended).select(
            "host", "shape", F.concat("template", F.lit("/"), F.when(
                F.col("shared") < 0, F.array_join("parts", "/")).otherwise("**")).alias("template"),
            ((F.col("branch_bad") + prior * F.col("towards")) / (F.col("branch_seen") + prior)).alias("share")))

        passed = F.slice("parts", 1, F.col("shared"))
        tree = level.where(~ended).withColumns({
            "above": F.concat_ws("/", "template", F.when(F.col("shared") > 0, F.array_join(passed, "/"))),
            "part": F.get("parts", F.col("shared")), "parts": F.slice("parts", F.col("shared") + 2, F.size("parts"))})
        below = tree.groupBy("host", "above", "part").agg(
            F.sum("seen").alias("part_seen"), F.sum("bad").alias("part_bad"),
            F.first("branch_seen").alias("all_seen"), F.first("branch_bad").alias("all_bad"))
        many = below.groupBy("host", "above").agg((F.count(F.lit(1)) > variety).alias("many"))
        own = _apart(F.col("part_seen"), F.col("part_bad"), F.col("all_seen") - F.col("part_seen"),
                     F.col("all_bad") - F.col("part_bad"), apart)
        named = below.join(many, ["host", "above"]).select(
            "host", "above", "part", F.when((F.col("part") == "") | (own & ~F.col("many")), F.col("part"))
            .otherwise("*").alias("name"))
        tree = tree.join(named, ["host", "above", "part"]).select(
            "host", "shape", "seen", "bad", "parts", F.concat("above", F.lit("/"), "name").alias("template"),
            F.col("branch_seen").alias("above_seen"), F.col("branch_bad").alias("above_bad"), "towards")
        tree = stored(tree, f"below-{len(steps)}")
    return reduce(DataFrame.unionByName, steps).select(
        "host", "shape", F.regexp_replace("template", "(?<=.)/+$", "").alias("template"), "share",
        (F.col("share") > reject_at).alias("rejected"))


def judge_urls(pages: DataFrame, rules: list[Rule], url: str = "url", variety: int = 50,
               prior: float = 4.0, reject_at: float = 0.5, apart: float = 2.0) -> DataFrame:
    """Add ``host, path, rule, template, verdict`` to every page.

    A page with a rule takes the rule's verdict. The others are judged by templates:

    * Paths are read as trees of all their segments, numbers as wildcards. A place
      with more than ``variety`` different segments becomes one wildcard.
    * Branches beside each other are merged into the wildcard too, unless the blocked
      share among the pages that rules have settled in a branch lies more than ``apart``
      standard errors from that of the others.
    * A branch's share is smoothed towards that of the rest of the branch above with the
      weight of ``prior`` pages, and so on up to the site and all pages. A branch with few
      settled pages thus follows the one above, a site without any the overall share.
      Above ``reject_at`` its pages are blocked.
    * ``**`` in a template stands for everything below a branch whose settled pages agree.

    Null urls and urls without ``://`` have an empty host and path and are judged
    with each other. Columns with these names are replaced, all others and repeated rows
    stay. Pages are counted with partial aggregation and joined with one row per path
    without numbers.
    """
    made = ("host", "path", "rule", "template", "verdict")
    link = F.col(url).cast("string")
    page = F.struct(F.lit(None).alias("host"), *[c for c in pages.columns if c not in made])
    rows = (pages.select(page.alias("page"), url_host(link).alias("host"), url_path(link).alias("path"))
            .withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
            .withColumn("shape", _shape(F.col("path"))))
    shapes = rows.groupBy("host", "shape").agg(
        F.count("fit").alias("seen"), F.count_if(F.col("fit.verdict") == "block").alias("bad"))
    decided = judge_templates(shapes, variety, prior, reject_at, apart)
    return rows.join(decided, ["host", "shape"]).select(
        *[F.col("page")[c].alias(c) for c in pages.columns if c not in made],
        "host", "path", F.col("fit.rule").alias("rule"), "template",
        F.coalesce("fit.verdict", F.when(F.col("rejected"), "block").otherwise("allow")).alias("verdict"))


def page_verdicts(pages: DataFrame, rules: list[Rule], key: str = "page_id", url: str = "url") -> DataFrame:
    """``key, host, path, rule, verdict, template`` of every page (see :func:`judge_urls`)."""
    return judge_urls(pages.select(key, url), rules, url).select(
        key, "host", "path", "rule", "verdict", "template")
