"""Mixing sources to target weights by cube-method balanced sampling.

A source whose target is r times its words takes every document floor(r) times
and once more with probability r - floor(r). The cube method draws these extra
copies so that the source's words and documents both come out as expected:
three documents at a time move their probabilities along the one direction that
changes neither total, until one of them is decided. What stays undecided, two
documents a block at most, is gathered and moved on in larger blocks; only the
last two of a source are settled by choice.
"""

from __future__ import annotations

import random
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.llm.tables import WORD, never_null, stored, text_or_empty

# A probability this close to 0 or 1 is decided.
NEAR = 1e-9
# Documents of a source that wait for the landing phase, besides the two that the flight leaves.
LANDING = 10


def word_count() -> Column:
    return F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Target words of each source of ``sizes(source, source_size)``.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    ``share`` times all words. No target passes ``most`` times its source's
    words; what is over goes to the others by weight. So the targets are
    ``min(weight * level, most * size)`` for one level, read off where the
    sources that are full, smallest room for their weight first, end.
    """
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), turn.cast("int") + 1)
    weighed = sizes.withColumn("weight", weight).withColumn("room", F.col("source_size") * F.lit(float(most)))
    by_room = Window.orderBy(F.col("room") / F.col("weight"), F.asc_nulls_last("source"))
    full = F.coalesce(F.sum("room").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    others = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy())
    levels = weighed.withColumn("level", (total * share - full) / others)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("room"), F.col("level"))
    level = F.first(fits, ignorenulls=True).over(
        by_room.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    target = F.least(F.coalesce(level * F.col("weight"), F.col("room")), F.col("room"))
    return levels.select("source", "source_size", target.alias("target"))


def moved(chances: list[float], sizes: list[int], draw: random.Random) -> list[float]:
    """Flight phase: decide all but two documents at most, keeping the expected count and words."""
    chances = list(chances)
    open_: list[int] = []
    for i in range(len(chances)):
        if NEAR < chances[i] < 1 - NEAR:
            open_.append(i)
        while len(open_) == 3:
            a, b, c = open_
            u = (sizes[b] - sizes[c], sizes[c] - sizes[a], sizes[a] - sizes[b])
            if not any(u):
                u = (1, -1, 0)
            ahead = min((1 - chances[i] if d > 0 else chances[i]) / abs(d) for i, d in zip(open_, u, strict=True) if d)
            back = min((chances[i] if d > 0 else 1 - chances[i]) / abs(d) for i, d in zip(open_, u, strict=True) if d)
            step = ahead if draw.random() * (ahead + back) < back else -back
            for i, d in zip(open_, u, strict=True):
                chances[i] += step * d
            open_ = [i for i in open_ if NEAR < chances[i] < 1 - NEAR]
    return chances


def landed(chances: list[float], sizes: list[int]) -> list[float]:
    """Landing phase: decide the few documents left so that their words, then their number, come nearest."""
    last = [i for i, p in enumerate(chances) if NEAR < p < 1 - NEAR]
    if not last:
        return chances
    p, words = np.array([chances[i] for i in last]), np.array([sizes[i] for i in last], float)
    choices = np.arange(1 << len(last))[:, None] >> np.arange(len(last)) & 1
    miss = np.abs((choices - p) @ words) / max(words.mean(), 1) + 0.02 * np.abs((choices - p).sum(axis=1))
    chances = list(chances)
    for i, taken in zip(last, choices[miss.argmin()].tolist(), strict=True):
        chances[i] = float(taken)
    return chances


def block_decider(seed: int, level: int, reach: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """The step on one block of one source; a source of up to ``reach`` rows is one block and is settled."""

    def decide(group: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["drawn", "doc_id", "size"], kind="stable")
        words = part["size"].tolist()
        draw = random.Random(f"{seed} {level} {group[0]} {int(group[1])}")
        chances = part["chance"].tolist()
        settled = part["rows"].iloc[0] <= reach
        move = max(0, len(words) - LANDING) if settled else len(words)
        chances = moved(chances[:move], words[:move], draw) + chances[move:]
        if settled:
            chances = landed(chances, words)
        return part.assign(chance=chances).drop(columns=["drawn", "block"])

    return decide


def mixed_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 1,
    block_rows: int = 2000,
) -> DataFrame:
    """How often the mix takes each row of ``docs(doc_id, text, source)``.

    Returns doc_id, size (words), source_size, target (of its source, in words),
    copies and taken (size times copies). The same table gives the same mix.

    A null text has no words, a null source is a source of its own and comes
    last, and repeated rows are drawn one by one. Other columns are ignored.
    """
    rows = stored(docs.select("doc_id", "source", never_null("source").alias("stratum"), word_count().alias("size")), "sizes")
    sizes = rows.groupBy("source", "stratum").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    targets = source_targets(sizes.select("source", "source_size"), weights, share, most)
    targets = targets.withColumn("stratum", never_null("source")).drop("source")
    sources = stored(sizes.drop("source", "source_size").join(targets, "stratum"), "targets")
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    waiting = (
        rows.drop("source")
        .join(sources, "stratum")
        .withColumn("sure", F.floor(times).cast("int"))
        .withColumn("chance", times - F.floor(times))
    )
    schema = "doc_id {id}, stratum string, size long, rows long, source_size long, target double, sure int, chance double"
    schema = schema.format(id=docs.schema["doc_id"].dataType.simpleString())
    waiting = waiting.select(*(part.split()[0] for part in schema.split(", ")))

    most_rows = sources.agg(F.max("rows")).first()[0] or 0
    done, level, reach = [], 0, block_rows
    while True:
        drawn = F.xxhash64(F.lit(seed), F.lit(level), "doc_id", "size")
        block = F.pmod("drawn", F.ceil(F.col("rows") / F.lit(reach)))
        moving = waiting.withColumn("drawn", drawn).withColumn("block", block)
        after = stored(moving.groupBy("stratum", "block").applyInPandas(block_decider(seed, level, reach), schema), f"moved-{level}")
        undecided = (F.col("chance") > NEAR) & (F.col("chance") < 1 - NEAR)
        done.append(after.where(~undecided))
        waiting = after.where(undecided)
        if most_rows <= reach:
            break
        level, reach = level + 1, reach * block_rows // 4
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    copies = F.col("sure") + F.round("chance").cast("int")
    return result.select("doc_id", "size", "source_size", "target", copies.alias("copies"), (F.col("size") * copies).alias("taken"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix: each row of ``docs`` as often as ``mixed_sources`` takes it, with all its columns."""
    key = ["__id", "__size"]
    taken = mixed_sources(docs, **options).select(never_null("doc_id").alias("__id"), F.col("size").alias("__size"), "copies")
    # Rows alike in both are served in turn. Joining on just what the rows are
    # numbered within lets one shuffle of the texts do for both.
    taken = taken.groupBy(*key).agg(F.sort_array(F.collect_list("copies")).alias("__copies"))
    rows = docs.withColumn("__id", never_null("doc_id")).withColumn("__size", word_count())
    rows = rows.withColumn("__nth", F.row_number().over(Window.partitionBy(*key).orderBy(F.lit(0))))
    copies = F.element_at("__copies", F.col("__nth"))
    return rows.join(taken, key).select(*docs.columns, F.explode(F.array_repeat(F.lit(0), copies)).alias("__copy")).drop("__copy")
