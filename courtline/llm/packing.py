"""Best-fit packing of tokenised documents into sequences of fixed length.

Bounded-space online best fit: pieces arrive one by one and go to the open
sequence whose free space they leave least of. A bitset has one bit for every
amount of free space at which a sequence is open, so the best fit is the lowest
set bit from the piece's length up. Only a fixed number of sequences is open at
a time; when one too many opens, the fullest closes.

Groups of pieces are packed side by side. The sequences still open at the end of
a group are packed again in fewer, larger groups, until one group is left, so
splitting the work costs almost no extra sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.tables import map_texts, stored, text_or_empty
from courtline.llm.tokens import token_ids

PIECE = "doc_id {id}, piece int, start long, length long, ids_crc32 long"


def piece_starts(n: int, capacity: int) -> list[int]:
    """Where the pieces of ``n`` tokens begin: all but the first are full."""
    first = n % capacity or capacity
    return [0, *range(first, n, capacity)]


def document_pieces(docs: DataFrame, vocabulary: str, capacity: int = 1024, separator: int = 2) -> DataFrame:
    """Tokenise ``docs(doc_id, text)``, end each document with ``separator`` and cut those over ``capacity`` tokens."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            row, piece, start, length, crc = [], [], [], [], []
            for i, text in enumerate(texts):
                ids = np.append(token_ids(text, vocabulary), separator).astype("<u4")
                starts = piece_starts(len(ids), capacity)
                for k, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True)):
                    row.append(i)
                    piece.append(k)
                    start.append(a)
                    length.append(b - a)
                    crc.append(zlib.crc32(ids[a:b].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                 *(pa.array(x, pa.int64()) for x in (start, length, crc))],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    schema = PIECE.format(id=docs.schema["doc_id"].dataType.simpleString())
    return map_texts(docs.select("doc_id", text_or_empty().alias("text")), cut, schema)


def best_fit(lengths: list[int], capacity: int, open_bins: int) -> tuple[list[int], list[int], set[int]]:
    """Pack pieces in the order given: the bin of each piece, its offset there, and the bins open at the end."""
    levels: list[list[int]] = [[] for _ in range(capacity + 1)]  # open bins by free space
    bits = n_open = bins = 0
    chosen, offsets = [], []
    for length in lengths:
        fits = bits >> length
        if fits:
            free = length + (fits & -fits).bit_length() - 1
            own = levels[free].pop()
            if not levels[free]:
                bits ^= 1 << free
            n_open -= 1
        else:
            own, free, bins = bins, capacity, bins + 1
        chosen.append(own)
        offsets.append(capacity - free)
        free -= length
        if free:
            levels[free].append(own)
            bits |= 1 << free
            n_open += 1
        if n_open > open_bins:
            fullest = (bits & -bits).bit_length() - 1
            levels[fullest].pop(0)
            if not levels[fullest]:
                bits ^= 1 << fullest
            n_open -= 1
    return chosen, offsets, {own for level in levels for own in level}


def group_packer(round_no: int, capacity: int, open_bins: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """The packing of one group of pieces, with sequence numbers that no other group or round uses."""

    def pack(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("drawn", kind="stable")
        own, offsets, still_open = best_fit(rows["length"].tolist(), capacity, open_bins)
        numbers = (round_no << 56) + (int(group[0]) << 24) + np.array(own, np.int64)
        is_open = [number in still_open for number in own]
        return rows.assign(sequence_id=numbers, offset=offsets, open=is_open).drop(columns=["drawn", "group"])

    return pack


def packed_sequences(
    docs: DataFrame,
    vocabulary: str,
    capacity: int = 1024,
    separator: int = 2,
    open_bins: int = 512,
    group_pieces: int = 2048,
) -> DataFrame:
    """Pack every row of ``docs(doc_id, text)`` into sequences of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32 (of its
    little-endian 32-bit ids), sequence_id and offset. The offsets of a sequence
    follow one another from 0 without gaps.

    A null or empty text is the separator alone. Rows that repeat are packed as
    often as they occur, and rows with a null doc_id like all others. Other
    columns are ignored.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"{PIECE.format(id=id_type)}, sequence_id long, offset long"
    pieces = stored(document_pieces(docs, vocabulary, capacity, separator), "pieces")
    full = pieces.where(F.col("length") == capacity)
    # Full pieces are sequences of their own, numbered below zero.
    done = [full.select("*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))]
    waiting = pieces.where(F.col("length") < capacity)
    round_no = 0
    groups = -(-waiting.count() // group_pieces)

    while groups:
        # The place in the stored table spreads repeated rows too.
        drawn = F.xxhash64(F.lit(round_no), F.monotonically_increasing_id())
        dealt = waiting.withColumn("drawn", drawn).withColumn("group", F.pmod("drawn", F.lit(groups)))
        pack = group_packer(round_no, capacity, open_bins)
        packed = stored(dealt.groupBy("group").applyInPandas(pack, f"{schema}, open boolean"), f"packed-{round_no}")
        if groups == 1:
            done.append(packed.drop("open"))
            break
        done.append(packed.where("not open").drop("open"))
        waiting = packed.where("open").drop("open", "sequence_id", "offset")
        groups = -(-groups // 16)
        round_no += 1
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result
