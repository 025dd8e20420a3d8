"""Audit trails: corrections within the landed log, and differences between two loads of the same games."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.schemas import INGEST_ORDER, MEASURES, PERCENT_MEASURES, RECORD_KEY

COUNTS = [m for m in MEASURES if m not in (*PERCENT_MEASURES, "minutes_played_seconds", "plus_minus_points")]
AUDITED = ["minutes_played_seconds", *COUNTS, "plus_minus_points"]


def correction_history(entries: DataFrame) -> DataFrame:
    """Every change of a measure between one landed entry of a player's game and the next.

    ``entries`` are typed entries with their ingest-order columns. Returns the
    place of the newer entry, the measure's name, the record key, old_value and
    new_value. An entry that repeats the values before it gives no row, and a
    value changed and changed back gives two.
    """
    measures = F.struct(*(F.col(m).cast("double").alias(m) for m in AUDITED))
    before = F.lag(measures).over(Window.partitionBy(*RECORD_KEY).orderBy(*INGEST_ORDER))
    pairs = entries.select(*INGEST_ORDER, *RECORD_KEY, measures.alias("new"), before.alias("old")).filter("old is not null")
    changes = F.array(*(
        F.struct(F.lit(m).alias("field"), F.col(f"old.{m}").alias("old_value"), F.col(f"new.{m}").alias("new_value")) for m in AUDITED
    ))
    changes = F.filter(changes, lambda c: ~c["old_value"].eqNullSafe(c["new_value"]))
    rows = pairs.select("source_file", "line_no", "row_index", *RECORD_KEY, F.inline(changes))
    return rows.select("source_file", "line_no", "row_index", "field", *RECORD_KEY, "old_value", "new_value")


def compare_record_sets(left: DataFrame, right: DataFrame, names: tuple[str, str] = ("left", "right")) -> DataFrame:
    """The records that only one of two sets has, or whose counts differ.

    Both sets have one row for each record key. Returns the key, status
    ('<name>_only' or 'different'), differing (the names of the counts that
    differ, ascending) and each side's points. Null equals only null, in keys
    too. Both sides meet in one grouping, so neither is sorted for a join.
    """
    sides = [
        df.select(*RECORD_KEY, *(F.struct(*COUNTS).alias(n) if n == name else F.lit(None).alias(n) for n in names))
        for df, name in zip((left, right), names, strict=True)
    ]
    counts = [F.max(name).alias(name) for name in names]
    both = sides[0].unionByName(sides[1]).groupBy(*RECORD_KEY).agg(*counts)
    a, b = names
    fields = [F.when(~F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")), c) for c in sorted(COUNTS)]
    one_sided = F.col(a).isNull() | F.col(b).isNull()
    differing = F.when(one_sided, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*fields)))
    status = F.when(F.col(b).isNull(), f"{a}_only").when(F.col(a).isNull(), f"{b}_only").otherwise("different")
    return both.select(
        *RECORD_KEY, status.alias("status"), differing.alias("differing"), *(F.col(f"{n}.points").alias(f"{n}_points") for n in names)
    ).filter((F.col("status") != "different") | (F.size("differing") > 0))
