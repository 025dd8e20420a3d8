"""Exact deduplication with a heavy-hitter split.

A text copied millions of times would send all its rows to one task. A
Misra-Gries summary of the text digests therefore names the few digests that
can be that frequent. Their groups are counted exactly with map-side partial
sums, and the winners (at most ``capacity`` rows) are broadcast, so that no row
of a frequent text is shuffled. All other digests are rare by the guarantee of
the summary and are ranked after an ordinary shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.llm.tables import WHITE_SPACE, stored, text_or_empty


def text_digest(column: str = "text") -> Column:
    """SHA-256 of a text without its white space; null counts as empty."""
    return F.unhex(F.sha2(F.translate(text_or_empty(column), WHITE_SPACE, "").cast("binary"), 256))


def trimmed_summary(counts: dict[bytes, int], capacity: int) -> dict[bytes, int]:
    """Reduce a Misra-Gries summary to ``capacity`` counters.

    All counters give up the value of the largest one that has to go, so a value
    with more than 1/(capacity + 1) of all rows always keeps a counter.
    """
    if len(counts) <= capacity:
        return counts
    cut = sorted(counts.values(), reverse=True)[capacity]
    return {value: n - cut for value, n in counts.items() if n > cut}


def frequent_digests(digests: DataFrame, capacity: int) -> DataFrame:
    """At most ``capacity`` digests, among them all with over 1/(capacity + 1) of the rows."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[bytes, int] = {}
        for batch in batches:
            seen = batch.column(0).value_counts()
            for value, n in zip(seen.field(0).to_pylist(), seen.field(1).to_pylist(), strict=True):
                counts[value] = counts.get(value, 0) + n
            counts = trimmed_summary(counts, capacity)
        yield pa.RecordBatch.from_pydict(
            {"digest": pa.array(list(counts), pa.binary()), "n": pa.array(list(counts.values()), pa.int64())}
        )

    merged = (
        digests.select("digest")
        .mapInArrow(summarise, "digest binary, n long")
        .groupBy("digest")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "digest")
        .limit(capacity + 1)
        .collect()
    )
    left = trimmed_summary({bytes(r["digest"]): r["n"] for r in merged}, capacity)
    return digests.sparkSession.createDataFrame([(bytearray(d),) for d in left], "digest binary")


def exact_duplicates(docs: DataFrame, capacity: int = 1000) -> DataFrame:
    """For every row of ``docs(doc_id, text)``, which row of its equal texts stays.

    Texts are equal when they are the same without white space. The row with the
    most code points stays, then the one with the smallest doc_id. Returns
    doc_id, keep_id, group_size, kept and text_sha256.

    A null text is an empty text, and a null doc_id sorts before all others. Rows
    that repeat doc_id and text each count in group_size and stay or go together.
    An empty table gives an empty result; other columns are ignored.
    """
    rows = stored(
        docs.select("doc_id", text_digest().alias("digest"), F.length(text_or_empty()).alias("n_chars")), "digests"
    )
    frequent = F.broadcast(frequent_digests(rows, capacity))
    best = F.struct((-F.col("n_chars")).alias("shortness"), F.col("doc_id").alias("doc_id"))
    winners = (
        rows.join(frequent, "digest", "left_semi")
        .groupBy("digest")
        .agg(F.min(best).alias("best"), F.count("*").alias("group_size"))
    )
    removed_early = rows.join(F.broadcast(winners), "digest")
    group = Window.partitionBy("digest")
    shuffled = (
        rows.join(frequent, "digest", "left_anti")
        .withColumn("best", F.min(best).over(group))
        .withColumn("group_size", F.count("*").over(group))
    )
    return removed_early.unionByName(shuffled).select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("best.doc_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def without_exact_duplicates(docs: DataFrame, capacity: int = 1000) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns.

    One row of each group of equal texts is left, also where whole rows repeat.
    """
    kept = exact_duplicates(docs, capacity).where("kept")
    stay = stored(kept.select(F.col("doc_id").alias("__stay"), F.unhex("text_sha256").alias("__text")), "stay")
    # One doc_id may stand on several texts, of which not all stay.
    same = F.col("doc_id").eqNullSafe(F.col("__stay")) & (F.col("__digest") == F.col("__text"))
    left = docs.withColumn("__digest", text_digest()).join(stay, same, "left_semi")
    if not stay.groupBy("__stay", "__text").count().where("count > 1").isEmpty():
        left = left.dropDuplicates(["doc_id", "__digest"])
    return left.drop("__digest")
