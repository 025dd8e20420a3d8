"""Groups of spelling variants: words one edit apart, led by their most frequent form.

Near words are found by asymmetric chunks. A word is cut into four runs of
letters, and one edit breaks one of them at most, so the two chunks left and
right of the broken run stay whole. The shorter word of a pair contributes these
chunks for each of its four runs; the other contributes its own letters at the
places where the chunks can stand, which an inserted letter shifts by one. Both
sides meet in an equijoin, and the edit distance decides.

A chunk pair leaves only a quarter of a word open, so few words share one,
however large the vocabulary is.

Tables of words compress so well that Spark takes them for small ones and would
send them whole to every executor by way of the driver. All joins here therefore
ask for a shuffle of both sides.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.llm.tables import stored

# Letters of the Latin alphabets of Western Europe.
RUN = r"[A-Za-zÀ-ÿ]+"
PARTS = 4


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case; accented letters stay as they are."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_counts(docs: DataFrame, least_length: int, least_count: int) -> DataFrame:
    """How often each word of enough letters occurs in all texts: word, n."""
    words = docs.select(F.explode(F.regexp_extract_all("text", F.lit(RUN), F.lit(0))).alias("run"))
    words = words.where(F.length("run") >= least_length).groupBy(ascii_lower(F.col("run")).alias("word"))
    return words.agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def chunk_pairs(longer_by: int) -> Column:
    """The chunks around each run of a word, cut as for a word with ``longer_by`` letters less.

    Each is (letters, part, left, right): the length that the cuts follow, which
    run is left out, and the letters before and after it.
    """
    letters = F.length("word") - longer_by
    pairs = []
    for part in range(PARTS):
        start, end = F.floor(letters * part / PARTS).cast("int"), F.floor(letters * (part + 1) / PARTS).cast("int")
        left = F.substring(F.col("word"), F.lit(1), start)
        right = F.substring(F.col("word"), end + longer_by + 1, F.length("word"))
        pairs.append(F.struct(letters.alias("letters"), F.lit(part).alias("part"), left.alias("left"), right.alias("right")))
    return F.array(*pairs)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words(word, n)`` with edit distance one: a, n_a, b, n_b, each pair once.

    Words need at least ``PARTS`` letters.
    """
    chunks = words.select(F.col("word").alias("a"), F.col("n").alias("n_a"), F.inline(chunk_pairs(0)))
    grams = words.select(
        F.col("word").alias("b"), F.col("n").alias("n_b"), F.inline(F.concat(chunk_pairs(0), chunk_pairs(1)))
    )
    once = (F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))
    met = chunks.join(grams.hint("merge"), ["letters", "part", "left", "right"])
    # A letter inserted beside an equal one breaks either of two runs, so a pair may be met twice.
    return met.where(once & (F.levenshtein("a", "b", 1) == 1)).select("a", "n_a", "b", "n_b").distinct()


def followed(forms: DataFrame) -> DataFrame:
    """The end of the way from every word of ``forms(word, root)``, where root is at first the next word.

    Each pass doubles the steps taken. A form is at least twice as frequent as
    its word, so there are no circles and only a few passes.
    """
    while True:
        after = forms.select(F.col("word").alias("root"), F.col("root").alias("after"))
        further = forms.join(after.hint("merge"), "root", "left")
        further = further.select("word", F.coalesce("after", "root").alias("root"), F.col("after").isNotNull().alias("moved"))
        further = stored(further, "roots")
        forms = further.drop("moved")
        if further.where("moved").isEmpty():
            return forms


def spelling_variants(docs: DataFrame, least_length: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """The frequent words of ``docs(text)`` with the more usual spelling of each.

    Words are runs of Latin letters, A-Z taken as a-z, with at least
    ``least_length`` letters and ``least_count`` occurrences in all texts
    together. Returns one row a word: word, form, root, n, n_near and form_n.
    Its form is the most frequent word one edit away (the first in code-point
    order among equals), if that occurs at least ``ratio`` times as often, else
    null. Its root is where the forms lead in the end, which may be the word
    itself. n_near counts the words one edit away.

    Null and empty texts have no words, and rows that repeat count as often as
    they stand there. A table without frequent words gives no rows. Other
    columns are ignored.
    """
    if least_length < PARTS or ratio < 2:
        raise ValueError(f"words need at least {PARTS} letters and forms at least twice the occurrences")
    words = stored(word_counts(docs, least_length, least_count), "words")
    pairs = stored(near_words(words), "near-words")
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("near_n"))
    both = both.unionByName(pairs.select(F.col("b").alias("word"), F.col("a").alias("near"), F.col("n_a").alias("near_n")))
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near", "near_n")).alias("best")
    near = words.join(both.groupBy("word").agg(F.count("*").alias("n_near"), best).hint("merge"), "word", "left")
    usual = F.col("best.near_n") >= ratio * F.col("n")
    near = stored(
        near.select(
            "word",
            F.when(usual, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, F.col("best.near_n")).alias("form_n"),
        ),
        "forms",
    )
    roots = followed(near.where("form is not null").select("word", F.col("form").alias("root")))
    found = near.join(roots.hint("merge"), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
