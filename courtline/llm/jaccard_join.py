"""Exact Jaccard join on word shingles by T-occurrence search.

Two documents are linked if they share at least T shingles, with T following
from their sizes. The inverted lists of a document's shingles are divided as in
DivideSkip: T - c of them, the longest, are skipped, and the short ones that are
left are merged. Any partner stands on c of the short lists, whatever the order
of length, as long as it is the same for all documents. Spark's sort-based
shuffle does the merging, over all documents at once, and counts on how many lists
two documents meet; the skipped lists are then probed by binary search, but only
for the candidates found.

Long lists are those that several of some few thousand neighbouring documents are
on; a bitmap of fixed size marks the longest of them. Documents with the same
shingles are searched as one.

Meetings are counted on lists with few documents only, as all pairs of a crowded
list would be too many. Partners that meet too rarely there share a crowded list.
On those, components need links, not all pairs: each pass compares everyone on a
list with a few leaders, which joins most groups of copies with few comparisons a
member. The last step compares the rest: those that share a crowded list but are
not yet in one component. A set's place in the order of its lists bounds the size
of the partners it can meet on each, and a parity bitmap of 1,024 bits proves most
other pairs too different before their shingles are looked at.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.llm.components import connected_components
from courtline.llm.shingles import distinct_shingles, mixed
from courtline.llm.tables import map_texts, never_null, stored, text_or_empty

# 64-bit words of the parity bitmap.
BITMAP = 16
BITS = [f"bits{i}" for i in range(BITMAP)]
# Shingles of neighbouring documents that are counted together to find long lists.
COUNTED = 2_000_000
# Bits that mark long lists, by the first bits of the shingle, and how many lists are marked at most.
LENGTH_BITS = 24
MARKED_LISTS = 1 << (LENGTH_BITS - 3)
# Bits of the filters that keep rows without a partner out of shuffles.
FILTER_BITS = 1 << 24
# Documents on a list up to which all its pairs are counted.
FEW = 16
# Short lists on which partners meet beyond the first: a fixed number and one for so many shingles.
SPARE_LISTS = 3
SHINGLES_A_SPARE_LIST = 50
# Passes with a few leaders a list before all others on it are compared.
LEADER_PASSES = 2
LEADERS = 4


def set_key(shingles: np.ndarray) -> int:
    """One hash for a set of shingles."""
    return int(mixed(shingles).sum(dtype=np.uint64) ^ mixed(shingles + np.uint64(len(shingles))).sum(dtype=np.uint64)) - (1 << 63)


def parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    """Per bit, whether an odd number of shingles falls on it.

    Two sets' bitmaps differ in no more bits than the sets differ in shingles.
    """
    odd = np.bincount((shingles >> np.uint64(54)).astype(np.int64), minlength=64 * BITMAP) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def meetings(n: int, percent: int) -> int:
    """On how many short lists a set of ``n`` shingles meets each partner that is no smaller."""
    return min(-(-percent * n // 100), 1 + SPARE_LISTS + n // SHINGLES_A_SPARE_LIST)


def short_lists(shingles: np.ndarray, marks: np.ndarray, percent: int) -> np.ndarray:
    """The shingles whose lists are merged: all but the last in the order of length.

    Any partner shares at least ``percent`` of this set's shingles, so it is on as
    many of these lists as ``meetings`` says for the smaller of the two.
    """
    n = len(shingles)
    kept = n - -(-percent * n // 100) + meetings(n, percent)
    bit = shingles >> np.uint64(64 - LENGTH_BITS)
    is_long = (marks[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
    return np.concatenate([shingles[~is_long], shingles[is_long]])[:kept]


def largest_partners(n: int, places: np.ndarray, percent: int) -> np.ndarray:
    """For a set's lists by their ``places``, the most shingles of a partner whose meetings are not complete before.

    It shares less than all of its ``meetings`` before, so what is left of the set has to be enough.
    """
    missed = np.maximum(places - meetings(n, percent) + 1, 0)
    return (100 + percent) * (n - missed) // percent - n


def long_list_marks(found: DataFrame) -> np.ndarray:
    """The bitmap of long lists from ``found(list, n)``, the documents counted on each in some block."""
    lists = stored(found.groupBy("list").agg(F.least(F.sum("n"), F.lit(1000)).alias("n")), "long-lists")
    left, least = MARKED_LISTS, 1001
    for row in lists.groupBy("n").agg(F.count("*").alias("lists")).orderBy(F.desc("n")).collect():
        left -= row["lists"]
        if left < 0:
            break
        least = row["n"]
    bit = F.shiftrightunsigned("list", 64 - LENGTH_BITS)
    flag = F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))
    words = lists.where(F.col("n") >= least).select(F.floor(bit / 64).alias("word"), flag.alias("flag"))
    words = words.groupBy("word").agg(F.bit_or("flag").alias("flags")).toPandas()
    marks = np.zeros(1 << (LENGTH_BITS - 6), np.int64)
    marks[words["word"].to_numpy(np.int64)] = words["flags"].to_numpy(np.int64)
    return marks.view(np.uint64)


def probed_overlap(few: np.ndarray, many: np.ndarray) -> int:
    """How many shingles of one sorted set are in another, by binary search."""
    if not len(few) or not len(many):
        return 0
    at = np.minimum(np.searchsorted(many, few), len(many) - 1)
    return int((many[at] == few).sum())


def least_overlap(sizes: Column, percent: int) -> Column:
    """T for two sets with ``sizes`` shingles together."""
    return F.ceil(F.lit(percent) * sizes / F.lit(100 + percent))


def set_describer(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Describe each text's shingle set; rows without a key hold lists with several documents of a block."""

    def several(sets: list[np.ndarray], id_type: pa.DataType) -> pa.RecordBatch:
        values, n = np.unique(np.concatenate(sets), return_counts=True)
        values, n = values[n > 1].view(np.int64), n[n > 1]
        none = [pa.nulls(1, t) for t in (id_type, *[pa.int64()] * (3 + BITMAP))]
        lists = [pa.array([x], pa.list_(pa.int64())) for x in (values, n)]
        return pa.RecordBatch.from_arrays([*none, *lists], ["doc_id", "digest", "n_shingles", "key", *BITS, "lists", "counts"])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: list[np.ndarray] = []
        counted = 0
        for batch in batches:
            ids, digests = batch.column("doc_id"), batch.column("digest")
            sizes, keys, bitmaps = [], [], []
            for shingles in distinct_shingles(batch.column("text"), words):
                sizes.append(len(shingles))
                keys.append(set_key(shingles))
                bitmaps.append(parity_bitmap(shingles))
                seen.append(shingles)
                counted += len(shingles)
                if counted > COUNTED:
                    yield several(seen, ids.type)
                    seen, counted = [], 0
            bits = np.array(bitmaps, np.int64).reshape(-1, BITMAP)
            own = [pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), *(pa.array(bits[:, i]) for i in range(BITMAP))]
            none = [pa.nulls(len(sizes), pa.list_(pa.int64()))] * 2
            yield pa.RecordBatch.from_arrays([ids, digests, *own, *none], ["doc_id", "digest", "n_shingles", "key", *BITS, "lists", "counts"])
        if seen:
            yield several(seen, ids.type)

    return describe


def list_entries(words: int, percent: int, marks: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The entries of each text on its short lists.

    A list goes by 32 bits of its shingle. Where two share them, their documents
    meet for nothing, but none is missed: a set with both on its lists needs one
    meeting less.
    """

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, most, sets = [], [], []
            for shingles in distinct_shingles(batch.column("text"), words):
                if len(shingles):
                    n, short = len(shingles), short_lists(shingles, marks, percent).astype(np.uint32)
                    own, places = np.unique(short, return_index=True)
                    lists.append(own)
                    most.append(largest_partners(n, places, percent))
                    sets.append((set_key(shingles), n, max(meetings(n, percent) - len(short) + len(own), 1)))
            if lists:
                keys, sizes, needed = np.repeat(np.array(sets, np.int64), [len(x) for x in lists], axis=0).T
                columns = [np.concatenate(lists).view(np.int32), keys, *(x.astype(np.int32) for x in (sizes, np.concatenate(most), needed))]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["list", "key", "size", "most", "needed"])

    return enter


def sizes_near(percent: int) -> Column:
    return F.least("a.size", "b.size") * 100 >= F.greatest("a.size", "b.size") * percent


def may_be_near(percent: int) -> Column:
    """Whether sets a and b, by sizes and bitmaps, can share enough shingles."""
    both = F.col("a.size") + F.col("b.size")
    differing = reduce(lambda x, y: x + y, (F.bit_count(F.col(f"a.{i}").bitwiseXOR(F.col(f"b.{i}"))) for i in BITS))
    return sizes_near(percent) & (differing <= both - 2 * least_overlap(both, percent))


def possibly_near(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs(a, b)`` of set keys that sizes and bitmaps leave open."""
    left, right = (sets.drop("doc_id").withColumnRenamed("key", f"{side}_key").alias(side) for side in ("a", "b"))
    both = pairs.withColumnsRenamed({"a": "left", "b": "right"})
    both = both.join(left, F.col("left") == F.col("a_key")).join(right, F.col("right") == F.col("b_key"))
    return both.where(may_be_near(percent)).select(F.col("left").alias("a"), F.col("right").alias("b"))


def possibly_in(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """The rows whose ``column`` is in that of ``wanted``, and a few others.

    A bitmap of fixed size, made of hashes, is broadcast in place of the values,
    so that most other rows go before a shuffle. An exact join has to follow.
    """
    bit = F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))
    word = F.floor(bit / 64).alias("__word")
    flag = F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int")).alias("__flag")
    flags = wanted.select(word, flag).groupBy("__word").agg(F.bit_or("__flag").alias("__flags"))
    near = rows.select("*", word, flag).join(F.broadcast(flags), "__word")
    return near.where(F.col("__flags").bitwiseAND(F.col("__flag")) != 0).select(*rows.columns)


def candidate_texts(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """One text for each set in ``wanted(key, doc_id)``: key, text, size and how many shingles fall in each cell."""

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = list(distinct_shingles(batch.column("text"), words))
            keys, sizes = (pa.array([f(x) for x in own], pa.int64()) for f in (set_key, len))
            cells = pa.array([cell_counts(x).tobytes() for x in own], pa.binary())
            yield pa.RecordBatch.from_arrays([keys, batch.column("text"), sizes, cells], ["key", "text", "size", "cells"])

    texts = possibly_in(docs, "doc_id", wanted).select("text")
    found = map_texts(texts, described, "key long, text string, size long, cells binary")
    return found.join(wanted.select("key"), "key", "left_semi").dropDuplicates(["key"])


def cell_counts(shingles: np.ndarray) -> np.ndarray:
    """Shingles in each of 1,024 cells, up to 255.

    The counts of two sets differ by no more, in sum, than the sets do.
    """
    return np.minimum(np.bincount((shingles >> np.uint64(44)).astype(np.int64) & 1023, minlength=1024), 255).astype(np.uint8)


def true_links(docs: DataFrame, pairs: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of ``pairs(a, b)`` of set keys that are near enough by their shingles.

    Large sets fill the bitmaps, so pairs are tried by their cell counts before
    the texts are brought together. Texts travel in place of their shingles, as
    they take less than half the space.
    """

    def may_share(left: pd.Series, right: pd.Series, both: pd.Series) -> pd.Series:
        counts = (np.frombuffer(b"".join(x), np.uint8).reshape(-1, 1024).astype(np.int16) for x in (left, right))
        differing = np.abs(np.subtract(*counts)).sum(axis=1)
        return pd.Series(differing <= both - 2 * -(-percent * both // (100 + percent)))

    def near(left: pd.Series, right: pd.Series) -> pd.Series:
        result = []
        for sets in zip(*(distinct_shingles(pa.array(x, pa.large_string()), words) for x in (left, right)), strict=True):
            few, many = sorted(sets, key=len)
            shared = probed_overlap(few, many)
            result.append(100 * shared >= percent * (len(few) + len(many) - shared))
        return pd.Series(result, dtype=bool)

    def side(name: str, *columns: str) -> DataFrame:
        return texts.select(F.col("key").alias(name), *(F.col(c).alias(f"{name}_{c}") for c in columns))

    pairs = stored(pairs, "pairs")
    keys = pairs.select(F.col("a").alias("key")).unionByName(pairs.select(F.col("b").alias("key"))).distinct()
    texts = stored(candidate_texts(docs, sets.join(keys, "key", "left_semi").select("key", "doc_id"), words), "texts")
    may_share, near = F.pandas_udf(may_share, "boolean"), F.pandas_udf(near, "boolean")
    likely = pairs.join(side("a", "cells", "size"), "a").join(side("b", "cells", "size"), "b")
    likely = stored(likely.where(may_share("a_cells", "b_cells", F.col("a_size") + F.col("b_size"))).select("a", "b"), "likely")
    left, right = (possibly_in(side(name, "text"), name, likely) for name in ("a", "b"))
    return stored(likely.join(left, "a").join(right, "b").where(near("a_text", "b_text")).select("a", "b"), "near")


def entries_on(entries: DataFrame, lists: DataFrame) -> DataFrame:
    return possibly_in(entries, "list", lists).join(lists.select("list"), "list", "left_semi")


def often_met(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets that meet on enough of the lists ``entries(list, key, size, most, needed)``: a, b.

    Every list has at most ``FEW`` entries, so there are few pairs an entry. Equal
    texts enter one by one and make a pair count for more, which only lets it through.
    """
    on = (F.col("a.list") == F.col("b.list")) & (F.col("a.key") < F.col("b.key")) & sizes_near(percent)
    on &= (F.col("a.size") <= F.col("b.most")) & (F.col("b.size") <= F.col("a.most"))
    met = entries.alias("a").join(entries.alias("b"), on)
    met = met.select(F.col("a.key").alias("a"), F.col("b.key").alias("b"), F.least("a.needed", "b.needed").alias("needed"))
    return met.groupBy("a", "b", "needed").count().where("count >= needed").select("a", "b")


def crowded_list_links(docs: DataFrame, shared: DataFrame, links: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """``links`` and those that connect all near sets on the lists ``shared(list, key, size, most)``: a, b.

    A pass compares the members of a list with a few leaders, unless they are in
    a leader's component already. The first has the same leaders wherever it can,
    among them the smallest set, which a passage common to many documents links
    to most others. Later ones draw leaders list by list, so that members with
    links to few others meet many of them.
    Passes are repeated while comparing all others would take more pairs than
    there are entries. The last step compares all that are left, so nothing
    depends on the number of passes.
    """
    limit = shared.count()
    for turn in range(LEADER_PASSES + 1):
        groups = connected_components(links).withColumnRenamed("node", "key")
        members = shared.join(groups, "key", "left").withColumn("group", F.coalesce("component", "key")).drop("component")
        members = stored(members, "grouped")
        if turn:
            orders = [F.xxhash64(F.lit(turn), F.lit(i), "list", "key") for i in range(LEADERS)]
        else:
            orders = [F.col("size").cast("long"), F.col("key")]
        leaders = [F.min(F.struct(order.alias("order"), "key", "size", "most", "group")).alias(f"leader{i}") for i, order in enumerate(orders)]
        parts = members.groupBy("list", "group").agg(F.count("*").alias("n"), *leaders)
        lists = parts.groupBy("list").agg(
            F.array(*(F.min(f"leader{i}") for i in range(len(leaders)))).alias("leaders"),
            F.count("*").alias("groups"),
            ((F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))) / 2).alias("pairs"),
        )
        lists = stored(lists.where("groups > 1"), "open-lists")
        apart = members.join(lists.select("list", "leaders"), "list").select("list", "key", "size", "most", "group", "leaders")
        if turn == LEADER_PASSES or (lists.agg(F.sum("pairs")).first()[0] or 0) <= limit:
            # Bitmaps are compared within the join, so that pairs that cannot be near are never rows.
            apart = stored(apart.drop("leaders", "size").join(sets.drop("doc_id"), "key"), "apart")
            on = (F.col("a.list") == F.col("b.list")) & (F.col("a.key") < F.col("b.key")) & (F.col("a.group") != F.col("b.group"))
            on &= (F.col("a.size") <= F.col("b.most")) & (F.col("b.size") <= F.col("a.most")) & may_be_near(percent)
            pairs = apart.alias("a").join(apart.alias("b"), on).select(F.col("a.key").alias("a"), F.col("b.key").alias("b"))
            return links.unionByName(true_links(docs, pairs.distinct(), sets, words, percent))
        pairs = apart.withColumn("leader", F.explode("leaders"))
        pairs = pairs.where("group <> leader.group and size <= leader.most and leader.size <= most")
        pairs = pairs.select(F.least("leader.key", "key").alias("a"), F.greatest("leader.key", "key").alias("b")).distinct()
        links = links.unionByName(true_links(docs, possibly_near(pairs, sets, percent), sets, words, percent))


def text_digest() -> Column:
    """Tells the texts of rows that share a doc_id apart."""
    return F.xxhash64(text_or_empty())


def linked_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents of ``docs(doc_id, text)`` that are linked by near-equal texts.

    Two documents are linked if the Jaccard similarity of their distinct
    ``words``-word shingles is at least ``percent`` hundredths. Returns doc_id,
    n_shingles and component_id, the smallest doc_id that links lead to.

    A text with fewer words has its whole word sequence as its only shingle; an
    empty or null text has none and is linked to nothing. A null doc_id stays
    null and links to others only through an equal text that has one. Rows that
    repeat a doc_id are reported one by one, each with the links of its own text,
    and other columns are ignored.
    """
    return linked_rows(docs, words, percent).drop("digest")


def linked_rows(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``linked_documents`` with the digest of each row's text."""
    rows = docs.select("doc_id", text_or_empty().alias("text"), text_digest().alias("digest"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    columns = ", ".join(f"{name} long" for name in ("digest", "n_shingles", "key", *BITS))
    schema = f"doc_id {id_type}, {columns}, lists array<long>, counts array<long>"
    described = stored(map_texts(rows, set_describer(words), schema), "sets")
    texts = described.where("key is not null")
    sets = (
        texts.where("n_shingles > 0 and doc_id is not null")
        .groupBy("key")
        .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), *(F.first(b).alias(b) for b in BITS))
    )
    sets = stored(sets, "distinct-sets")
    marks = long_list_marks(
        described.where("key is null").select(F.inline(F.arrays_zip("lists", "counts"))).toDF("list", "n")
    )

    entries = map_texts(rows.where("doc_id is not null"), list_entries(words, percent, marks), "list int, key long, size int, most int, needed int")
    entries = stored(entries, "entries")
    # Most lists have one entry; they go by a plain count before anything else is gathered.
    lists = stored(entries.groupBy("list").count().where("count > 1"), "lists")
    few, crowded = (entries_on(entries, lists.where(x)) for x in (F.col("count") <= FEW, F.col("count") > FEW))
    pairs = possibly_near(often_met(stored(few, "few"), percent), sets, percent)
    near = true_links(rows, pairs, sets, words, percent)
    near = crowded_list_links(rows, stored(crowded.drop("needed").distinct(), "crowded"), near, sets, words, percent)

    # Nodes are texts and not ids, as one doc_id may stand on several; the smallest has the smallest doc_id.
    names = sets.select("key", F.struct("doc_id", "key").alias("name"))
    links = near.join(names.toDF("a", "from"), "a").join(names.toDF("b", "to"), "b")
    groups = connected_components(links.select(F.col("from").alias("a"), F.col("to").alias("b")))
    found = names.join(groups.withColumnRenamed("node", "name"), "name", "left")
    found = found.select("key", F.coalesce("component", "name")["doc_id"].alias("component_id"))
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    return texts.join(found, "key", "left").select("doc_id", "digest", "n_shingles", component)


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that stay when one document of each linked group does, with all their columns.

    The one with the smallest doc_id stays. Documents without words and rows
    without doc_id all stay. Where a doc_id stands on several texts, each stays
    or goes by its own links.
    """
    groups = linked_rows(docs, words, percent)
    gone = groups.where("doc_id <> component_id").select(never_null("doc_id").alias("__gone"), F.col("digest").alias("__digest"))
    same = (never_null("doc_id") == F.col("__gone")) & (text_digest() == F.col("__digest"))
    return docs.join(stored(gone.distinct(), "gone"), same, "left_anti")
