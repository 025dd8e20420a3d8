"""Sharding by proportional stratified interleaving.

Each source's rows are shuffled by a seeded hash and ranked. A row's fractional
rank says how far it lies through its own source, so ordering all rows by it
spreads every source evenly over the whole order, and equal cuts of that order
give shards with the mixture of the corpus.

Both rankings count rows in about sqrt(n) buckets first and then rank within
the bucket, so neither a large source nor the whole table passes through one
task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.llm.tables import never_null, stored, text_or_empty


def ranked(rows: DataFrame, within: list[str], bucket: str, order: list[str], name: str) -> DataFrame:
    """Add ``name``, the 1-based rank by ``order`` within the columns ``within``.

    ``bucket`` must rise with ``order``. Only the bucket counts are summed in
    order; the rows themselves are ranked bucket by bucket.
    """
    counts = rows.groupBy(*within, bucket).agg(F.count("*").alias("__n"))
    before = Window.partitionBy(*within).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*within, bucket, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    place = F.row_number().over(Window.partitionBy(*within, bucket).orderBy(*order))
    return (
        rows.withColumn("__place", place)
        .join(offsets, [*within, bucket])
        .withColumn(name, F.col("__before") + F.col("__place"))
        .drop("__before", "__place")
    )


def interleaved_shards(docs: DataFrame, shards: int = 16, seed: int = 1) -> DataFrame:
    """A shard for every row of ``docs(doc_id, text, source)``; shard sizes differ by one row at most.

    Returns doc_id, source, size (UTF-8 bytes and one for the separator),
    text_crc32, shard and slot, the place in the shard from 0.

    A null text has size 1, a null source is a source of its own, and rows with
    equal doc_id are ordered by their text's checksum. With fewer rows than
    shards some shards stay empty. Other columns are ignored.
    """
    total = docs.count()
    buckets = max(1, math.isqrt(total))
    data = text_or_empty().cast("binary")
    drawn = F.xxhash64(F.lit(seed), F.col("doc_id"))
    rows = docs.select(
        "doc_id",
        "source",
        never_null("source").alias("stratum"),
        (F.octet_length(text_or_empty()) + 1).cast("long").alias("size"),
        F.crc32(data).alias("text_crc32"),
        drawn.alias("drawn"),
        F.least(F.floor((drawn / F.lit(2.0**64) + 0.5) * buckets), F.lit(buckets - 1)).cast("int").alias("bucket"),
    )
    rows = stored(rows, "drawn")
    in_source = ranked(rows, ["stratum"], "bucket", ["drawn", "doc_id", "text_crc32", "size"], "rank").drop("bucket")
    sizes = rows.groupBy("stratum").agg(F.count("*").alias("rows"))
    way = in_source.join(sizes, "stratum").withColumn("way", (F.col("rank") - 0.5) / F.col("rows"))
    way = stored(way.withColumn("all", F.lit(0)).withColumn("bucket", F.floor(F.col("way") * buckets).cast("int")), "way")
    order = ranked(way, ["all"], "bucket", ["way", "stratum", "rank"], "rank").withColumn("at", F.col("rank") - 1)
    order = order.withColumn("shard", F.expr(f"(at * {shards}) div {max(total, 1)}"))
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return order.select(
        "doc_id",
        "source",
        "size",
        "text_crc32",
        F.col("shard").cast("int").alias("shard"),
        (F.col("at") - first).cast("long").alias("slot"),
    )
