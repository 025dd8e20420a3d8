"""Byte-level BPE token ids of whole texts, and token counts of very long ones.

The vocabulary comes as a ``tokenizers`` JSON file with the same ranks beside it
in ``.tiktoken`` form. Ids are those that the ``tokenizers`` library gives with
``add_special_tokens=False``; the rank file gives the same ids several times
faster. The string of the end-of-text token inside a text is that token, as the
library has it by default.
"""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from courtline.llm.tables import text_or_empty

# How this vocabulary's texts are split before merging; the pattern is part of the vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"

# No piece of SPLIT and no special token holds a space after something else, so
# whatever stands around it, a token begins at such a space.
STABLE_BOUNDARY = re.compile(r"(?<=[^\s]) ")


@functools.cache
def encoding(vocabulary: str) -> tiktoken.Encoding:
    """The encoding of ``<name>.json``, read from ``<name>.tiktoken`` beside it; once per worker."""
    lines = Path(vocabulary).with_suffix(".tiktoken").read_bytes().splitlines()
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        Path(vocabulary).stem, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}
    )


@functools.cache
def library(vocabulary: str) -> Tokenizer:
    return Tokenizer.from_file(vocabulary)


def token_ids(text: str, vocabulary: str) -> np.ndarray:
    try:
        return encoding(vocabulary).encode_to_numpy(text, allowed_special="all")
    except ValueError:  # its split pattern gives up on a million blanks in a row
        return np.array(library(vocabulary).encode(text, add_special_tokens=False).ids, np.uint32)


@functools.cache
def token_lengths(vocabulary: str) -> np.ndarray:
    """Bytes of each token, by id."""
    own = encoding(vocabulary)
    return np.array([len(own.decode_single_token_bytes(i)) for i in range(own.n_vocab)])


def overlapping_chunks(text: str, chunk: int, overlap: int) -> Iterator[tuple[str, int, int]]:
    """Cut a text into overlapping chunks, with the part of each that counts.

    Neighbours share at least ``overlap`` characters on both sides of the place
    where they are spliced, which is a stable boundary near the nominal cut. The
    search for one widens until it is found; a text without any is one chunk.
    Yields the chunk, and where in it the counted part begins and ends.
    """
    splices = [0]
    while len(text) - splices[-1] > chunk + overlap:
        found = STABLE_BOUNDARY.search(text, splices[-1] + chunk)
        if not found:
            break
        splices.append(found.start())
    splices.append(len(text))
    for start, end in zip(splices, splices[1:], strict=False):
        low, high = max(0, start - overlap), min(len(text), end + overlap)
        yield text[low:high], start - low, end - low


def spliced_count(chunk: str, start: int, end: int, vocabulary: str) -> int:
    """Tokens of a chunk that begin from character ``start`` up to ``end``.

    Both ends must fall on token boundaries of the chunk's own encoding, as they
    do in its neighbour's; otherwise the two could not be spliced.
    """
    ids = token_ids(chunk, vocabulary)
    offsets = np.concatenate([[0], np.cumsum(token_lengths(vocabulary)[ids])])
    low = len(chunk[:start].encode())
    high = low + len(chunk[start:end].encode())
    first, last = np.searchsorted(offsets, [low, high])
    if offsets[first] != low or offsets[last] != high:
        raise ValueError("a chunk's tokens do not align with its splice")
    return int(last - first)


def token_counts(docs: DataFrame, vocabulary: str, chunk: int = 40_000, overlap: int = 400) -> DataFrame:
    """Number of tokens of every whole text of ``docs(doc_id, text)``.

    Texts up to ``chunk`` characters are encoded as they are. Longer ones are cut
    into overlapping chunks that spread over the cluster, encoded with their
    offsets, and spliced at boundaries that both neighbours share. Returns
    doc_id, n_bytes (UTF-8) and n_tokens, one row for each row of ``docs``.

    A null text is an empty text with no tokens. Rows that repeat a doc_id, null
    ones too, are counted row by row. Other columns are ignored.
    """
    rows = docs.select("doc_id", text_or_empty().alias("text"))
    n_bytes = F.octet_length("text").cast("long").alias("n_bytes")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = [len(token_ids(t, vocabulary)) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(n, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column("text").to_pylist()):
                own = batch.select(["row", "doc_id", "n_bytes"]).slice(i, 1)
                for piece, start, end in overlapping_chunks(text, chunk, overlap):
                    columns = [pa.array([piece]), pa.array([start], pa.int64()), pa.array([end], pa.int64())]
                    yield pa.RecordBatch.from_arrays([*own.columns, *columns], [*own.schema.names, "piece", "start", "end"])

    def spliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = zip(*(batch.column(k).to_pylist() for k in ("piece", "start", "end")), strict=True)
            n = pa.array([spliced_count(*place, vocabulary) for place in places], pa.int64())
            own = batch.select(["row", "doc_id", "n_bytes"])
            yield pa.RecordBatch.from_arrays([*own.columns, n], [*own.schema.names, "n"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    short = rows.where(F.length("text") <= chunk).select("doc_id", "text", n_bytes)
    short = short.mapInArrow(counted, f"doc_id {id_type}, n_bytes long, n_tokens long")
    # The place in the input names a row, as doc_id may repeat.
    row = f"row long, doc_id {id_type}, n_bytes long"
    long = rows.where(F.length("text") > chunk).select(F.monotonically_increasing_id().alias("row"), "doc_id", n_bytes, "text")
    parts = long.mapInArrow(cut, f"{row}, piece string, start long, end long").repartition("row", "start", "piece")
    sums = parts.mapInArrow(spliced, f"{row}, n long").groupBy("row", "doc_id", "n_bytes").agg(F.sum("n").alias("n_tokens"))
    return short.unionByName(sums.drop("row"))
