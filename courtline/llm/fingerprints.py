"""MinHash fingerprints of whole texts, and near duplicates found through them.

Every fingerprint value is the minimum of one universal hash function over the
text's five-word shingles, so two texts agree in a value with the probability
of their Jaccard similarity. All functions run over a whole block of texts at
once in numpy.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.llm.components import connected_components
from courtline.llm.shingles import blocks, distinct_shingles, shingle_hashes
from courtline.llm.tables import stored, text_or_empty

HASHES = 128
WORDS = 5

_rng = np.random.Generator(np.random.PCG64(128))
_FACTORS = _rng.integers(1, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_TERMS = _rng.integers(0, 1 << 63, HASHES, dtype=np.uint64)


def signatures(texts: pa.Array, words: int = WORDS) -> np.ndarray:
    """One row of ``HASHES`` 32-bit minima for each text; all ones for a text without words."""
    result = np.full((len(texts), HASHES), 0xFFFFFFFF, np.uint32)
    for at, block in blocks(texts):
        shingles, n = shingle_hashes(block, words)
        filled = np.flatnonzero(n)
        if not len(filled):
            continue
        starts = (np.cumsum(n) - n)[filled]
        values = np.empty_like(shingles)
        for i in range(HASHES):
            np.multiply(shingles, _FACTORS[i], out=values)
            np.add(values, _TERMS[i], out=values)
            result[at + filled, i] = np.minimum.reduceat(values, starts) >> np.uint64(32)
    return result


def fingerprints(texts: pa.Array, words: int = WORDS) -> np.ndarray:
    """The lowest byte of each minimum: fingerprints of ``HASHES`` bytes."""
    return signatures(texts, words).astype(np.uint8)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of fingerprints, row by row; bytes that agree by chance are taken off."""
    same = (a == b).mean(axis=-1)
    return np.clip((same - 1 / 256) / (1 - 1 / 256), 0, 1)


def with_tail_of(text: str, following: str) -> str:
    """The text with its last half replaced by as much of the beginning of another."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def neighbour_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text of ``docs(doc_id, text)``, beside those of an edited text and of its neighbour.

    The edited text has its last half replaced by the beginning of the next
    document's text, by doc_id; the first document follows the last. Returns
    doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint (hex),
    near_edited and near_next, the likeness of the fingerprint to the edited
    text's and to the next document's.

    A null text is empty, texts without words are alike, a null doc_id comes
    first, and rows with equal doc_id follow one another in the order of their
    texts. A single document is its own neighbour. Other columns are ignored.

    Documents are sorted into ranges, and each range is read through once. Only
    its first and last row meet those of other ranges, in a table with two rows
    for each range.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {id_type}, n_chars long, edited_sha256 string, fingerprint binary, edited_fingerprint binary, "
        "near_edited double, near_next double, range int, place int, text string"
    )

    def described(ids: list, texts: list[str]) -> pa.RecordBatch:
        """Rows for all texts but the last, which is only the neighbour of the one before."""
        edited = [with_tail_of(a, b) for a, b in zip(texts, texts[1:], strict=False)]
        own, changed = fingerprints(pa.array(texts, pa.large_string())), fingerprints(pa.array(edited, pa.large_string()))
        n = len(edited)
        return pa.RecordBatch.from_pydict({
            "doc_id": ids[:n],
            "n_chars": [len(t) for t in texts[:n]],
            "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
            "fingerprint": [x.tobytes() for x in own[:n]],
            "edited_fingerprint": [x.tobytes() for x in changed],
            "near_edited": likeness(own[:n], changed),
            "near_next": likeness(own[:n], own[1:]),
            "range": [None] * n, "place": [None] * n, "text": [None] * n,
        }, schema=arrow)

    def seam(doc_id: object, text: str, place: int) -> pa.RecordBatch:
        row = {"doc_id": doc_id, "text": text, "range": TaskContext.get().partitionId(), "place": place}
        return pa.RecordBatch.from_pylist([row], schema=arrow)

    def through(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts = [], []
        for batch in batches:
            for at, part in blocks(batch.column("text"), 1 << 22):
                if not ids:
                    yield seam(batch.column("doc_id")[0].as_py(), part[0].as_py(), 0)
                ids = ids[-1:] + batch.column("doc_id").slice(at, len(part)).to_pylist()
                texts = texts[-1:] + part.to_pylist()
                yield described(ids, texts)
        if ids:
            yield seam(ids[-1], texts[-1], 1)

    arrow = pa.schema([
        ("doc_id", _arrow_type(docs)), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
        ("fingerprint", pa.binary()), ("edited_fingerprint", pa.binary()), ("near_edited", pa.float64()),
        ("near_next", pa.float64()), ("range", pa.int32()), ("place", pa.int32()), ("text", pa.string()),
    ])
    rows = docs.select("doc_id", text_or_empty().alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    read = stored(ordered.mapInArrow(through, schema), "fingerprints")
    inner, seams = read.where("range is null"), read.where("range is not null")

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield described([row["doc_id"], None], [row["text"], row["following"]])

    # Two rows for each range, however many documents there are.
    along = Window.orderBy("range", "place")
    following = F.coalesce(F.lead("text").over(along), F.first("text").over(along))
    ends = seams.select("doc_id", "text", following.alias("following"), "place").where("place = 1").drop("place")
    both = inner.unionByName(ends.mapInArrow(joined, schema))
    return both.select(
        "doc_id", "n_chars", "edited_sha256",
        F.lower(F.hex("fingerprint")).alias("fingerprint"),
        F.lower(F.hex("edited_fingerprint")).alias("edited_fingerprint"),
        "near_edited", "near_next",
    )


def _arrow_type(docs: DataFrame) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(docs.schema["doc_id"].dataType)


def near_duplicates(docs: DataFrame, similarity: float = 0.8, bands: int = 32) -> DataFrame:
    """Pairs of near-duplicate texts of ``docs(doc_id, text)`` with their exact Jaccard similarity.

    Signatures are cut into ``bands``; in each band, every text is compared with
    the smallest doc_id that shares the band, so a group of copies gives one
    pair for each member and not all pairs. Texts that share a band but are not
    linked by these pairs are then compared with one another. Returns doc_id,
    near_id and jaccard of the five-word shingles, for pairs at or above
    ``similarity``.

    Texts without words are near nothing. Rows without doc_id are left out, as
    no pair could name them, and rows that repeat a doc_id count once.
    """
    rows = HASHES // bands

    def banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            minima = signatures(batch.column("text"))
            filled = np.flatnonzero((minima != 0xFFFFFFFF).any(axis=1))
            ids = batch.column("doc_id").take(pa.array(filled))
            for band in range(bands):
                part = np.ascontiguousarray(minima[filled, band * rows : (band + 1) * rows])
                keys = pa.array([x.tobytes() + bytes([band]) for x in part], pa.binary())
                yield pa.RecordBatch.from_arrays([ids, keys], ["doc_id", "band"])

    def compared(left: pd.Series, right: pd.Series) -> pd.Series:
        pairs = zip(*(distinct_shingles(pa.array(x, pa.large_string()), WORDS) for x in (left, right)), strict=True)
        shared = [(len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b)) for a, b in pairs]
        return pd.Series([s / (n - s) for s, n in shared], dtype="float64")

    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.where("doc_id is not null").select("doc_id", text_or_empty().alias("text")).groupBy("doc_id").agg(F.min("text").alias("text"))
    keys = stored(texts.mapInArrow(banded, f"doc_id {id_type}, band binary"), "bands")
    first = keys.groupBy("band").agg(F.min("doc_id").alias("near_id"))
    led = stored(keys.join(first, "band").where("doc_id <> near_id").select("doc_id", "near_id").distinct(), "led")
    jaccard = F.pandas_udf(compared, "double")
    other = texts.select(F.col("doc_id").alias("near_id"), F.col("text").alias("near_text"))

    def near(pairs: DataFrame) -> DataFrame:
        both = pairs.join(texts, "doc_id").join(other, "near_id")
        return both.select("doc_id", "near_id", jaccard("text", "near_text").alias("jaccard")).where(F.col("jaccard") >= similarity)

    linked = stored(near(led), "linked")
    groups = connected_components(linked.select(F.col("doc_id").alias("a"), F.col("near_id").alias("b")))
    members = keys.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    members = stored(members.select("band", "doc_id", F.coalesce("component", "doc_id").alias("group")), "members")
    split = members.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    members = stored(members.join(split.select("band"), "band", "left_semi"), "open-bands")
    on = (F.col("a.band") == F.col("b.band")) & (F.col("a.doc_id") > F.col("b.doc_id")) & (F.col("a.group") != F.col("b.group"))
    rest = members.alias("a").join(members.alias("b"), on).select("a.doc_id", F.col("b.doc_id").alias("near_id")).distinct()
    return linked.unionByName(near(rest.join(led, ["doc_id", "near_id"], "left_anti")))
