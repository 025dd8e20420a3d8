"""Personal data by fixed forms and by bootstrapped contextual extraction.

E-mail addresses, IP addresses, card numbers and phone numbers with their usual
forms are found by pattern. They then seed a search for identifiers of other
forms: the two words before a seed are a lexical pattern, and a pattern is
trusted as far as what follows it, anywhere in the corpus, is known to be
personal. Patterns and the tokens after them form a graph whose two sides score
each other in turn. What follows a trusted pattern is reported as well.

Everything is a DataFrame expression; texts are read twice and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.llm.jaccard_join import possibly_in
from courtline.llm.tables import WORD, stored, text_or_empty

KINDS = ("email", "ip", "card", "phone")

# Each form starts at the beginning of a run of its characters or where the last
# match ended, and takes runs whole, so that long runs cost linear time.
LOCAL = "[A-Za-z0-9._%+-]"
FORMS = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What every text with a match contains; other texts are not searched.
SIGNS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
# Any word with a digit or an at sign may be an identifier.
TOKEN = r"(?:\G|(?<=[\x20\x09-\x0D]))(?=[^\x20\x09-\x0D0-9@]*+[0-9@])[^\x20\x09-\x0D]++"
BLANKS = r"[\x20\x09-\x0D]+"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
PUNCTUATION = ".,;:!?()[]{}<>\"'*#&$%"


def context(gap: Column, reach: int) -> Column:
    """The last two words before a match that begins a word, in lower case with one space between; else empty."""
    near = F.lower(F.substring(gap, -reach, reach))
    words = F.regexp_extract(near, rf"{WORD}{BLANKS}{WORD}(?={BLANKS}\z)", 0)
    return F.regexp_replace(words, BLANKS, " ")


def matches(form: str, sign: str, reach: int) -> Column:
    """Matches of a form in ``text``, in order: skipped characters before each, the match and its context."""
    whole = rf"(?s)\G(.*?)({form})"
    gaps = F.regexp_extract_all("text", F.lit(whole), F.lit(1))
    hits = F.regexp_extract_all("text", F.lit(whole), F.lit(2))
    found = F.zip_with(
        gaps, hits, lambda gap, hit: F.struct(F.length(gap).alias("gap"), hit.alias("value"), context(gap, reach).alias("context"))
    )
    return F.when(F.col("text").rlike(sign), found)


def is_valid(kind: Column, value: Column) -> Column:
    """Whether a match that has its kind's form also has its range, length and check digit."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (
        F.when(kind == "ip", value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))
        .when(kind == "card", F.length(digits).between(12, 19) & F.call_function("luhn_check", digits))
        .when(kind == "phone", F.length(digits).between(9, 15))
        .otherwise(kind == "email")
    )


def located_matches(docs: DataFrame, reach: int) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs(doc_id, text)`` by number, and all matches with their places.

    Returns (row, doc_id) and (row, kind, start, end, value, context). A row has
    a number of its own, as doc_id may repeat.
    """
    forms = {**FORMS, "token": TOKEN}
    signs = {**SIGNS, "token": "[0-9@]"}
    numbered = F.monotonically_increasing_id().alias("row")
    found = stored(docs.select(numbered, "doc_id", *(matches(forms[k], signs[k], reach).alias(k) for k in forms)), "matches")
    each = None
    for kind in forms:
        own = found.select("row", F.lit(kind).alias("kind"), F.posexplode(kind).alias("n", "m"))
        each = own if each is None else each.unionByName(own)
    before = Window.partitionBy("row", "kind").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("m.gap") + F.length("m.value")).over(before)
    placed = each.select("row", "kind", "m.value", "m.context", end.alias("end"))
    return found.select("row", "doc_id"), placed.withColumn("start", F.col("end") - F.length("value"))


def trusted_patterns(docs: DataFrame, seeds: DataFrame, tokens: DataFrame, support: int, trust: float, rounds: int) -> DataFrame:
    """Contexts after which personal data of one kind stands with at least the share ``trust``.

    Every context counts that ``support`` different seeds follow. A token's score
    is that of its best pattern, a seed's is 1, and a pattern's is the sum over
    the tokens after it divided by all its occurrences in the corpus.
    """
    supported = seeds.where("context <> ''").groupBy("kind", "context")
    supported = supported.agg(F.countDistinct("value").alias("seeds"), F.count("*").alias("known"))
    words_of = F.split("context", " ")
    pair = F.xxhash64(F.element_at(words_of, 1), F.element_at(words_of, 2)).alias("pair")
    supported = stored(supported.where(F.col("seeds") >= support).select("kind", "context", "known", pair), "contexts")
    words = F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0))
    pairs = docs.select(words.alias("words")).select(
        F.explode(F.zip_with("words", F.slice("words", 2, F.size("words")), lambda a, b: F.xxhash64(a, b))).alias("pair")
    )
    # Counted before they meet the contexts, so that the work follows the words and not how many contexts there are.
    occurrences = possibly_in(pairs.groupBy("pair").agg(F.count("*").alias("occurrences")), "pair", supported)
    patterns = stored(supported.join(occurrences, "pair").drop("pair"), "patterns")

    # Counted before the join, so that a common context is not one task's work.
    unknown = possibly_in(tokens, "context", patterns).groupBy("context", "value").agg(F.count("*").alias("n"))
    unknown = stored(unknown.join(patterns.select("kind", "context"), "context"), "graph")
    scores = patterns.withColumn("score", F.least(F.lit(1.0), F.col("known") / F.col("occurrences")))
    for i in range(rounds):
        values = unknown.join(scores.select("kind", "context", "score"), ["kind", "context"])
        values = values.groupBy("kind", "value").agg(F.max("score").alias("value_score"))
        gained = unknown.join(values, ["kind", "value"]).groupBy("kind", "context")
        gained = gained.agg(F.sum(F.col("n") * F.col("value_score")).alias("gained"))
        total = (F.col("known") + F.coalesce("gained", F.lit(0.0))) / F.col("occurrences")
        scores = scores.drop("score").join(gained, ["kind", "context"], "left")
        scores = stored(scores.withColumn("score", F.least(F.lit(1.0), total)).drop("gained"), f"scores-{i}")
    return scores.where(F.col("score") >= trust).select("kind", "context", "score")


def personal_data(
    docs: DataFrame, support: int = 5, trust: float = 0.5, rounds: int = 3, reach: int = 100, shortest: int = 5
) -> DataFrame:
    """Spans of personal data in every whole text of ``docs(doc_id, text)``.

    Returns one row for each row of ``docs``: doc_id, base (spans with a known
    form) and found (spans by context only), both arrays of (start, order, kind,
    end) in code points, by start.

    A context counts if ``support`` different seeds follow it and at least the
    share ``trust`` of what follows it is personal, after ``rounds`` of scoring.
    Its two words lie within ``reach`` characters before the identifier, and
    identifiers found by context have at least ``shortest`` characters; known
    forms have neither bound.

    A null or empty text has no spans, rows that repeat are searched one by one,
    and other columns are ignored.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    rows, located = located_matches(texts, reach)
    located = stored(located, "located")
    base = located.where("kind <> 'token'").where(is_valid(F.col("kind"), F.col("value")))
    tokens = located.where("kind = 'token'")
    edge = F.length("value") - F.length(F.ltrim("value", F.lit(PUNCTUATION)))
    tokens = tokens.withColumn("start", F.col("start") + edge).withColumn("value", F.trim("value", F.lit(PUNCTUATION)))
    tokens = tokens.withColumn("end", F.col("start") + F.length("value")).where(F.length("value") >= shortest)
    overlap = (
        (base["row"] == tokens["row"]) & (base["start"] < tokens["end"]) & (base["end"] > tokens["start"])
    )
    tokens = tokens.join(base.select("row", "start", "end"), overlap, "left_anti").drop("kind")
    tokens = stored(tokens, "tokens")
    patterns = trusted_patterns(texts, base, tokens, support, trust, rounds)
    best = Window.partitionBy("context").orderBy(F.desc("score"), "kind")
    patterns = stored(patterns.withColumn("turn", F.row_number().over(best)).where("turn = 1"), "trusted")
    extra = possibly_in(tokens, "context", patterns).join(patterns, "context")
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).alias("order")
    span = F.struct("start", order, "kind", "end")
    both = base.select("row", F.lit(True).alias("base"), span.alias("span"))
    both = both.unionByName(extra.select("row", F.lit(False).alias("base"), span.alias("span")))
    spans = both.groupBy("row").agg(
        F.array_sort(F.collect_list(F.when(F.col("base"), F.col("span")))).alias("base"),
        F.array_sort(F.collect_list(F.when(~F.col("base"), F.col("span")))).alias("found"),
    )
    none = F.array().cast(spans.schema["base"].dataType)
    joined = rows.join(spans, "row", "left")
    return joined.select("doc_id", F.coalesce("base", none).alias("base"), F.coalesce("found", none).alias("found"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def count_of(kind: str) -> Column:
    return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
