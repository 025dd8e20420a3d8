"""Global positions in a sort order without a single-partition window.

Rows are range-partitioned, into as many partitions as their size asks for, and sorted; each partition's row count (one number
per partition) gives its starting offset, and a row's position is that offset
plus its index inside the partition. The sorted data is checkpointed first so
the partition assignment is fixed between counting and numbering.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.session import checkpoint_root


def number_in_order(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add the 1-based position of every row in ``order`` (ties keep an arbitrary but fixed order)."""
    spark = df.sparkSession
    checkpoint_root(spark)
    ranged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = {r["_pid"]: r["n"] for r in ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect()}
    pids = sorted(counts)
    starts = [0, *accumulate(counts[p] for p in pids)][:-1]
    offsets = F.create_map(*[F.lit(x) for p, s in zip(pids, starts) for x in (p, s)]) if pids else None
    if offsets is None:
        return ranged.drop("_pid", "_mid").withColumn(name, F.lit(None).cast("bigint"))
    index = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return ranged.withColumn(name, (offsets[F.col("_pid")] + index + 1).cast("bigint")).drop("_pid", "_mid")
