"""Personal data: fixed forms, and identifiers that keep their company.

Emails, IP addresses, card and phone numbers are found by their form. They are the
seeds of a bootstrap, with long hexadecimal numbers as seeds of a kind of their own, secrets.
The words around them become patterns, patterns are scored for each kind by how many of
all their occurrences are known, instances by the patterns they occur in, and after some
rounds the trusted patterns mark identifiers whose form alone says nothing.
Everything runs as SQL expressions, joins and aggregations.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from ..operators.relational import with_column_once
from ..session import work_dir

#: Regular expressions of each kind, in the order in which kinds are listed. Possessive
#: quantifiers and look-behinds keep them linear on very long runs of like characters.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: All kinds in the order in which they are listed; secrets are found by their company alone.
KINDS = (*FORMS, "secret")
#: Letters and digits of a token that is taken for a secret while patterns are learnt.
SECRET_SEED = "^(?=.*[0-9])(?=.*[a-f])[0-9a-f]{32,}$"
#: A word of digits and signs that is no IP address.
GROUP = r"(?![0-9]++(?:\.[0-9]++){3})[^\s\p{L}\p{N}@]*+[0-9][^\s\p{L}@]*+(?!\S)"
#: What a pattern may mark: numbers with all their groups, and words that hold a digit or an at sign.
TOKEN = rf"(?<!\S)(?:{GROUP}(?:(?<![,;:!?.])\x20++(?!\+){GROUP})*+|[^\s0-9@]*+[0-9@]\S*+)"
#: Characters of context looked at on either side.
CONTEXT = 48


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.rlike(
            "^0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})$"))
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _matches(rows: DataFrame, kind: str, form: str) -> DataFrame:
    """``id, version, kind, start, end, value, before, after`` of every match of ``form``.

    A text splits into the gaps between its matches and the matches, whose lengths add
    up to positions. Rows that repeat a text under one id give the same matches once.
    """
    hit = F.col("text").contains("@") if kind == "email" else F.col("text").rlike("[0-9@]")
    found = F.regexp_extract_all("text", F.lit(form), F.lit(0))
    gaps = F.split("text", form, -1)
    parts = (rows.where(hit).select("id", "version", F.posexplode(F.arrays_zip(
        found.alias("value"), F.transform(gaps, lambda gap: F.struct(
            F.length(gap).alias("size"), F.left(gap, F.lit(CONTEXT)).alias("head"),
            F.right(gap, F.lit(CONTEXT)).alias("tail"))).alias("gap"))).alias("place", "part"))
        .groupBy("id", "version", "place").agg(F.first("part").alias("part"))
        .select("id", "version", "place", "part.value", "part.gap"))
    order = "OVER (PARTITION BY id, version ORDER BY place)"
    return (parts.withColumns({
        "end": F.expr(f"sum(gap.size + coalesce(length(value), 0)) {order}"),
        "after": F.expr(f"lead(gap.head) {order}")})
        .where("value IS NOT NULL")
        .select("id", "version", F.lit(kind).alias("kind"), (F.col("end") - F.length("value")).alias("start"),
                "end", "value", F.col("gap.tail").alias("before"), "after"))


def known_forms(rows: DataFrame) -> DataFrame:
    """Valid emails, IP addresses, card and phone numbers of ``id, version, text``."""
    found = None
    for kind, form in FORMS.items():
        part = _matches(rows, kind, form).where(_valid(kind, F.col("value")))
        found = part if found is None else found.unionByName(part)
    return found


def _tokens(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Every match of ``TOKEN``, its patterns, and the kind of the known form it touches.

    Returns ``id, version, start, end, value, patterns, kind``. The patterns of a match
    are the two words before it, the one before it and the one after it, without signs and
    where they are plain words. A match that touches a known form takes that form's value.
    """
    found = _matches(rows, "", TOKEN)
    marks = found.unionByName(known)
    running = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    onward = f"OVER (PARTITION BY id, version ORDER BY start, kind = '', end {running})"
    backward = f"OVER (PARTITION BY id, version ORDER BY start DESC, kind != '', end DESC {running})"
    marks = marks.withColumns({
        "reach": F.expr(f"max(if(kind = '', NULL, struct(end, kind, value))) {onward}"),
        "next": F.expr(f"min(if(kind = '', NULL, struct(start, kind, value))) {backward}")}).where("kind = ''")

    def word(side: str, at: int) -> Column:
        words = F.filter(F.split(F.lower(side), r"[^\p{L}\p{N}]+"), lambda word: word != "")
        found = F.try_element_at(words, F.lit(at))
        return F.when(found.rlike(r"^\p{L}+$"), found)

    touched = F.when(F.col("reach.end") > F.col("start"), F.col("reach").dropFields("end")).when(
        F.col("next.start") < F.col("end"), F.col("next").dropFields("start"))
    plain = F.lower(F.regexp_replace("value", "[^0-9A-Za-z@]", ""))
    opening = F.length(F.regexp_extract("value", "^[\"'`]*", 0))
    closing = F.length(F.regexp_extract("value", r"[^\p{L}\p{N})]*$", 0))
    return marks.withColumn("touched", touched).select(
        "id", "version", (F.col("start") + opening).alias("start"), (F.col("end") - closing).alias("end"),
        F.coalesce("touched.value", plain).alias("value"),
        F.array_compact(F.array(F.concat(word("before", -2), F.lit(" "), word("before", -1)), word("before", -1),
                                F.concat(F.lit("_ "), word("after", 1)))).alias("patterns"),
        F.coalesce("touched.kind", F.when(plain.rlike(SECRET_SEED), "secret")).alias("kind"),
        F.col("touched").isNotNull().alias("base"))


def occurrences(rows: DataFrame, patterns: DataFrame) -> DataFrame:
    """``pattern, occurrences``: how often the words of each pattern stand in all texts, whatever is beside them."""
    words = F.array_remove(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), "")
    split = with_column_once(rows.select("text"), "words", words)
    # Pairs stay in two columns, as joining their words to one text costs more than all the rest.
    last = F.greatest(F.size("words") - 1, F.lit(1))
    pairs = F.arrays_zip(F.slice("words", 1, last).alias("word"), F.slice("words", 2, last).alias("next"))
    single = F.arrays_zip(F.col("words").alias("word"), F.array().cast("array<string>").alias("next"))
    each = split.select(F.inline(F.concat(pairs, single))).select("word", F.coalesce("next", F.lit("")).alias("next"))
    said = F.split(F.regexp_replace("pattern", "^_ ", ""), " ")
    sought = patterns.select("pattern", F.get(said, 0).alias("word"), F.coalesce(F.get(said, 1), F.lit("")).alias("next"))
    return (each.join(sought.select("word", "next").distinct(), ["word", "next"])
            .groupBy("word", "next").agg(F.count(F.lit(1)).alias("occurrences"))
            .join(sought, ["word", "next"]).select("pattern", "occurrences"))


def trusted_patterns(tokens: DataFrame, rows: DataFrame, stored: Callable[[DataFrame, str], DataFrame], rounds: int,
                     trust: float, support: int, prior: float = 1.0) -> DataFrame:
    """Score the graph of patterns and values; ``pattern, kind`` of the patterns to trust.

    A known value has belief 1 in its kind. A pattern's score for a kind is the belief in its distinct
    values, divided by their number, its occurrences beside ordinary words in ``rows`` and ``prior``.
    An unknown value then takes the score of its best pattern, and so on for ``rounds`` rounds. A
    pattern is trusted from a score of ``trust`` on if at least ``support`` different known values of
    the kind stand in it. Only patterns with that support are scored.
    """
    uses = tokens.select(F.explode("patterns").alias("pattern"), "value", "kind").groupBy("pattern", "value").agg(
        F.max("kind").alias("kind"), F.count(F.lit(1)).alias("uses"))
    backed = uses.where("kind IS NOT NULL").groupBy("pattern", "kind").agg(F.count(F.lit(1)).alias("known")).where(
        F.col("known") >= support)
    totals = uses.groupBy("pattern").agg(F.count(F.lit(1)).alias("values"), F.sum("uses").alias("uses"))
    able = stored(backed.join(totals, "pattern"), "backed-patterns")
    said = occurrences(rows, able.select("pattern").distinct())
    # What a score is divided by; words beside other words weigh as much as values do.
    able = stored(able.join(said, "pattern", "left").select(
        "pattern", "kind", (F.col("values") + F.greatest(F.coalesce("occurrences", F.lit(0)) - F.col("uses"), F.lit(0)) + prior
                            ).alias("size")), "scored-patterns")
    edges = stored(uses.withColumnRenamed("kind", "own").join(able, "pattern"), "edges")
    belief = F.when(F.col("own") == F.col("kind"), 1.0).otherwise(0.0)
    scores = edges.groupBy("pattern", "kind").agg((F.sum(belief) / F.first("size")).alias("score"))
    for _ in range(rounds - 1):
        best = edges.where("own IS NULL").join(scores, ["pattern", "kind"]).groupBy("value", "kind").agg(F.max("score").alias("best"))
        scores = edges.join(best, ["value", "kind"], "left").groupBy("pattern", "kind").agg(
            (F.sum(F.coalesce("best", belief)) / F.first("size")).alias("score"))
    return scores.where(F.col("score") >= trust).select("pattern", "kind")


def personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text", rounds: int = 3,
                  trust: float = 0.8, support: int = 5) -> DataFrame:
    """All spans of personal data: ``key, version, kind, start, end, base``.

    Positions count code points from 0, the end is exclusive. ``base`` spans have a known
    form; the others, secrets among them, stand in trusted patterns (see
    :func:`trusted_patterns`) and touch no base span. ``version`` is a hash of the text. Null and empty texts have none; rows that
    repeat key and text give their spans once. Spans of different kinds may overlap.
    """
    spark, base = docs.sparkSession, work_dir(docs.sparkSession, "personal-data")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{base}/{name}")
        return spark.read.parquet(f"{base}/{name}")

    body = F.col(text).cast("string")
    rows = docs.select(F.col(key).alias("id"), F.xxhash64(body).alias("version"), body.alias("text"))
    known = stored(known_forms(rows), "known")
    tokens = stored(_tokens(rows, known), "tokens")
    patterns = stored(trusted_patterns(tokens, rows, stored, rounds, trust, support), "patterns")
    guessed = (tokens.where("NOT base").select("id", "version", "start", "end", F.explode("patterns").alias("pattern"))
               .join(patterns, "pattern").groupBy("id", "version", "start", "end").agg(F.min("kind").alias("kind")))
    columns = ["id", "version", "kind", "start", "end"]
    return (known.select(*columns, F.lit(True).alias("base"))
            .unionByName(guessed.select(*columns, F.lit(False).alias("base"))).withColumnRenamed("id", key))


def span_digests(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One row for each document: counts of base spans by kind, their digest, and all spans.

    Returns ``key, n_email, n_ip, n_card, n_phone, base_sha256, spans``; spans are written
    ``kind:start:end``, by start and then by kind as in ``KINDS``, joined by commas.
    """
    spans = personal_data(docs, key, text, **options)
    place = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    written = F.concat_ws(":", "kind", F.col("start").cast("string"), F.col("end").cast("string"))
    entry = F.struct("start", place.alias("place"), "end", written.alias("written"), "base")
    lists = spans.groupBy(F.col(key).alias("_key"), F.col("version").alias("_version")).agg(
        F.array_sort(F.collect_list(entry)).alias("found"),
        *[F.count_if(F.col("base") & (F.col("kind") == kind)).alias(f"n_{kind}") for kind in FORMS])

    def joined(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda span: span["written"]), ",")

    rows = docs.select(key, F.xxhash64(F.col(text).cast("string")).alias("version"))
    listed = rows.join(lists, F.col(key).eqNullSafe(F.col("_key")) & (F.col("version") == F.col("_version")), "left")
    found = F.coalesce("found", F.lit([]).cast("array<struct<start:bigint,place:bigint,end:bigint,written:string,base:boolean>>"))
    return listed.select(
        key, *[F.coalesce(f"n_{kind}", F.lit(0)).cast("long").alias(f"n_{kind}") for kind in FORMS],
        F.sha2(joined(F.filter(found, lambda span: span["base"])), 256).alias("base_sha256"),
        joined(found).alias("spans"))


def redact(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind, as in ``[EMAIL]``.

    Of overlapping spans, the later one gives way to the earlier. All rows and columns stay.
    """
    spans = personal_data(docs, key, text, **options)
    reach = F.expr("max(end) OVER (PARTITION BY id, version ORDER BY start, end DESC, kind "
                   "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)")
    cuts = (spans.withColumnRenamed(key, "id").withColumn("past", F.coalesce(reach, F.lit(0)))
            .where("end > past").groupBy(F.col("id").alias("_key"), F.col("version").alias("_version")).agg(
                F.array_sort(F.collect_list(F.struct(
                    F.greatest("start", "past").alias("start"), "end", F.upper("kind").alias("kind")))).alias("_cuts")))
    body = F.col(text).cast("string")

    def piece(cut: Column, at: Column) -> Column:
        past = F.when(at > 0, F.get("_cuts", at - 1)["end"]).otherwise(0)
        return F.concat(F.substring(body, past + 1, cut["start"] - past), F.lit("["), cut["kind"], F.lit("]"))

    tail = F.substring(body, F.element_at("_cuts", -1)["end"] + 1, F.length(body))
    clean = F.when(F.col("_cuts").isNull(), body).otherwise(
        F.concat(F.array_join(F.transform("_cuts", piece), ""), tail))
    joined = docs.join(cuts, docs[key].eqNullSafe(F.col("_key")) & (F.xxhash64(body) == F.col("_version")), "left")
    return joined.withColumn(text, clean).select(*docs.columns)
