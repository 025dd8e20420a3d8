"""Toxicity of whole texts by a small convolutional network.

A text is a row of words, each with a vector from a hashed table; the beginning
of a word has a vector of its own, so that unseen endings are not unknown words.
Filters over one, two and three words run over the whole text, and each gives its
highest value anywhere, so a text of any length is judged by its worst passages.

The network learns from every labelled text. Each pass deals the texts out in
shares: a task goes through its share text by text, from the same network as all
others, and what the shares changed is averaged. Vectors begin with the log-odds of
their words. As languages differ in how far clean and toxic texts lie apart, each
gets its own threshold, found on a quarter of the texts that the network did not
see. The language is read off the words too, so that a score depends on the text
alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.shingles import blocks, hashed_runs, mixed, text_bytes
from courtline.llm.tables import map_texts, stored, text_or_empty

WIDTHS = (1, 2, 3)
# Filters of each width, and numbers in a vector; as they are as many, all parameters are rows of one table.
FILTERS = DIMENSIONS = 16
# Places in the hashed table, and the texts that a word must be in to get one.
SLOT_BITS = 18
LEAST_TEXTS = 3
# Bytes at the beginning of a word that have a vector of their own.
BEGINNING = 4
# Words that the filters run over at a time.
RUN = 1 << 15
# Texts in a share.
SHARE = 5000
# Changes are averaged as whole multiples of a small step, so that the order of the shares does not matter.
STEPS = 1 << 20
# The score at which a text counts as toxic in every language.
DECISION = 0.7

_LETTER = np.full(256, 32, np.uint8)
for _low, _high in ((65, 91), (97, 123), (128, 256)):
    _LETTER[_low:_high] = np.arange(_low, _high)


def word_parts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hashes of each word and of its beginning, one row a word, and the number of words of each text.

    Words are runs of letters; signs and digits part them. A-Z counts as a-z.
    """
    data, offsets = text_bytes(texts)
    data = np.append(_LETTER[data], np.full(BEGINNING, 32, np.uint8))
    for sign in np.flatnonzero(data == 0xE2):  # typographic quotes, dashes and bullets
        data[sign : sign + 3] = 32
    if not len(texts) or (data == 32).all():
        return np.zeros((0, 2), np.uint32), np.zeros(len(texts), np.int64)
    whole, first = hashed_runs(data, np.append(offsets, len(data)))
    begin = np.zeros(len(first), np.uint64)
    inside = np.ones(len(first), bool)
    for i in range(BEGINNING):
        letter = data[first + i]
        inside &= letter != 32
        letter = np.where((letter >= 65) & (letter <= 90), letter + 32, letter)
        begin = begin * np.uint64(256) + np.where(inside, letter, 0).astype(np.uint64)
    parts = np.stack([whole, mixed(begin)], axis=1) >> np.uint64(32)
    return parts.astype(np.uint32), np.diff(np.searchsorted(first, offsets))


class Model(NamedTuple):
    """A network with its hashed vocabulary; row 0 of each table stands for unknown words."""

    rows: np.ndarray  # row of the vocabulary by slot
    owners: np.ndarray  # hash that the row belongs to
    parameters: np.ndarray  # the vectors of the vocabulary, then filters, their biases, weights and one bias
    languages: np.ndarray  # log-likelihood of each language by row
    thresholds: np.ndarray  # by language


class Tables(NamedTuple):
    """The parts of a model's parameters, or of a table of the same shape, as views."""

    vectors: np.ndarray
    filters: list[np.ndarray]
    biases: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def tables(model: Model, parameters: np.ndarray) -> Tables:
    ends = np.cumsum([len(model.owners), *(w * DIMENSIONS for w in WIDTHS), len(WIDTHS), len(WIDTHS)])
    vectors, *filters, biases, weights, bias = np.split(parameters, ends)
    return Tables(vectors, filters, biases, weights, bias[:, :1])


def looked_up(model: Model, parts: np.ndarray) -> np.ndarray:
    """Vocabulary rows of hashes; a hash that only shares its slot with a known one is unknown."""
    rows = model.rows[parts >> np.uint32(32 - SLOT_BITS)]
    return np.where(model.owners[rows] == parts, rows, 0)


def peaks(own: Tables, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The highest value of each filter over a text's words, and where it is; one row a width.

    A filter over several words is the sum of one for each of them; nothing follows the last word.
    """
    values = np.full((len(WIDTHS), FILTERS), -np.inf, np.float32)
    places = np.zeros((len(WIDTHS), FILTERS), np.int64)
    singles = np.concatenate(own.filters).reshape(-1, DIMENSIONS, FILTERS).transpose(0, 2, 1).reshape(-1, DIMENSIONS)
    for at in range(0, len(rows), RUN):
        run = rows[at : at + RUN + max(WIDTHS) - 1]
        by_word = (singles @ (own.vectors[run[:, 0]] + own.vectors[run[:, 1]]).T).reshape(-1, FILTERS, len(run))
        first = 0
        for i, width in enumerate(WIDTHS):
            found = by_word[first]
            for j in range(1, min(width, len(run))):
                found[:, :-j] += by_word[first + j, :, j:]
            first += width
            top = found[:, :RUN].argmax(axis=1)
            highest = found[range(FILTERS), top]
            places[i] = np.where(highest > values[i], top + at, places[i])
            values[i] = np.maximum(highest, values[i])
    return values, places


def untrained(words: pd.DataFrame, toxic: int, clean: int) -> Model:
    """A network for ``words(word, texts, toxic)``, whose vectors begin with the smoothed log-odds of being toxic."""
    rng = np.random.default_rng(1)
    owners = np.append(0, words["word"]).astype(np.uint32)
    rows = np.zeros(1 << SLOT_BITS, np.int32)
    rows[owners[1:] >> np.uint32(32 - SLOT_BITS)] = np.arange(1, len(owners))
    size = len(owners) + DIMENSIONS * sum(WIDTHS) + 2 * len(WIDTHS) + 1
    model = Model(rows, owners, np.zeros((size, DIMENSIONS), np.float32), np.zeros((len(owners), 1)), np.zeros(1))
    own = tables(model, model.parameters)
    own.vectors[:] = rng.normal(0, 0.1, own.vectors.shape)
    odds = (words["toxic"] + 0.5) / (toxic + 1) / (words["texts"] - words["toxic"] + 0.5) * (clean + 1)
    own.vectors[1:, 0] = np.log(odds) / 4
    own.vectors[0] = 0
    for width, filters in zip(WIDTHS, own.filters, strict=True):
        filters[:] = rng.normal(0, 0.3, filters.shape)
        filters[::DIMENSIONS] = np.abs(filters[::DIMENSIONS]) + 1 / width
    own.weights[:] = 0.05
    own.bias[:] = -1
    return model


def learn(own: Tables, squares: Tables, rows: np.ndarray, toxic: int, rate: float) -> None:
    """One adaptive gradient step on a text's vocabulary rows."""

    def step(table: np.ndarray, sums: np.ndarray, at: object, gradient: np.ndarray) -> None:
        sums[at] += gradient * gradient
        table[at] -= rate * gradient / np.sqrt(sums[at])

    values, places = peaks(own, rows)
    raw = values + own.biases
    pooled = np.maximum(raw, 0)
    error = 1 / (1 + np.exp(-((pooled * own.weights).sum() + own.bias[0, 0]))) - toxic
    back = error * own.weights * (raw > 0)
    touched, changes = [], []
    for i, width in enumerate(WIDTHS):
        at = places[i][:, None] + np.arange(width)
        inside = at < len(rows)
        parts = rows[np.minimum(at, len(rows) - 1)]
        view = own.vectors[parts].sum(axis=2) * inside[:, :, None]
        touched.append(parts[inside])
        changes.append((own.filters[i] * back[i]).T.reshape(FILTERS, width, DIMENSIONS)[inside])
        step(own.filters[i], squares.filters[i], ..., view.reshape(FILTERS, -1).T * back[i])
    step(own.biases, squares.biases, ..., back)
    step(own.weights, squares.weights, ..., error * pooled)
    step(own.bias, squares.bias, ..., np.full((1, 1), error, np.float32))
    at, place = np.unique(np.concatenate(touched), return_inverse=True)
    total = np.zeros((len(at), DIMENSIONS), np.float32)
    np.add.at(total, place.reshape(-1, 2), np.concatenate(changes)[:, None, :])
    known = at > 0
    step(own.vectors, squares.vectors, at[known], total[known])


def raw_scores(model: Model, parts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The network's log-odds for each text and the number of its likeliest language."""
    rows, own = looked_up(model, parts), tables(model, model.parameters)
    odds, languages = np.full(len(counts), -np.inf), np.zeros(len(counts), np.int64)
    ends = np.cumsum(counts)
    for i in np.flatnonzero(counts):
        words = rows[ends[i] - counts[i] : ends[i]]
        odds[i] = (np.maximum(peaks(own, words)[0] + own.biases, 0) * own.weights).sum() + own.bias[0, 0]
        languages[i] = model.languages[words[:, 0]].sum(axis=0).argmax()
    return odds, languages


def word_counts(texts: DataFrame) -> DataFrame:
    """For each word or beginning and language: the texts it is in, the toxic ones of them, and how often it is a word."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic, names = batch.column("toxic").to_numpy(), batch.column("lang").dictionary_encode()
            of_text = names.indices.to_numpy().astype(np.uint64) << np.uint64(32)
            for at, block in blocks(batch.column("text")):
                parts, counts = word_parts(block)
                text = np.repeat(np.arange(len(block), dtype=np.uint64) << np.uint64(32), counts)
                once = np.unique(text[:, None] | parts)
                text_of = (once >> np.uint64(32)).astype(np.int64) + at
                keys = np.concatenate([of_text[text_of] | once & np.uint64(0xFFFFFFFF), np.repeat(of_text[at : at + len(block)], counts) | parts[:, 0]])
                keys, place = np.unique(keys, return_inverse=True)
                sums = [
                    np.bincount(place[: len(once)], minlength=len(keys)),
                    np.bincount(place[: len(once)], toxic[text_of], len(keys)).astype(np.int64),
                    np.bincount(place[len(once) :], minlength=len(keys)),
                ]
                lang = names.dictionary.take(pa.array(keys >> np.uint64(32)))
                word = pa.array((keys & np.uint64(0xFFFFFFFF)).astype(np.int64))
                yield pa.RecordBatch.from_arrays([word, lang, *map(pa.array, sums)], ["word", "lang", "texts", "toxic", "seen"])

    found = map_texts(texts.select("text", "lang", "toxic"), counted, "word long, lang string, texts long, toxic long, seen long")
    return found.groupBy("word", "lang").agg(*(F.sum(c).alias(c) for c in ("texts", "toxic", "seen")))


def vocabulary(counts: DataFrame) -> DataFrame:
    """The words that get a place in the hashed table; where two share one, the more frequent has it."""
    words = counts.groupBy("word").agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")).where(F.col("texts") >= LEAST_TEXTS)
    slots = words.groupBy(F.shiftright("word", 32 - SLOT_BITS)).agg(F.max(F.struct("texts", "word", "toxic")).alias("top"))
    return slots.select("top.*")


def language_table(model: Model, counts: pd.DataFrame) -> np.ndarray:
    """Smoothed log-likelihood of each vocabulary row in each language, from ``counts(word, lang, seen)``."""
    names, codes = np.unique(counts["lang"].to_numpy(str), return_inverse=True)
    table = np.ones((len(model.owners), max(1, len(names))))
    np.add.at(table, (looked_up(model, counts["word"].to_numpy(np.uint32)), codes), counts["seen"].to_numpy())
    table[0] = 1
    return np.log(table / table.sum(axis=0)).astype(np.float32)


def trained(model: Model, texts: DataFrame, epochs: int, rate: float) -> Model:
    """Fit the network to ``texts(text, toxic)``, whose files are the shares."""
    squares = np.full(model.parameters.shape, 0.01, np.float32)
    names = [f"{kind}{i}" for kind in ("change", "square") for i in range(DIMENSIONS)]

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parameters, sums = model.parameters.copy(), squares.copy()
        own, own_sums = tables(model, parameters), tables(model, sums)
        for batch in batches:
            toxic = batch.column("toxic").to_numpy()
            for at, block in blocks(batch.column("text")):
                parts, counts = word_parts(block)
                for i, rows in enumerate(np.split(looked_up(model, parts), np.cumsum(counts)[:-1])):
                    if len(rows):
                        learn(own, own_sums, rows, toxic[at + i], rate)
        changed = np.flatnonzero((sums != squares).any(axis=1))
        both = np.concatenate([(parameters - model.parameters)[changed], (sums - squares)[changed]], axis=1)
        columns = np.rint(both.astype(np.float64) * STEPS).astype(np.int64).T
        yield pa.RecordBatch.from_arrays([pa.array(changed), *map(pa.array, columns)], ["row", *names])

    for _ in range(epochs):
        changes = map_texts(texts, shared, ", ".join(f"{name} long" for name in ("row", *names)))
        mean = changes.groupBy("row").agg(*(F.avg(name).alias(name) for name in names)).toPandas()
        rows, both = mean["row"].to_numpy(), mean[names].to_numpy() / STEPS
        parameters, squares = model.parameters.copy(), squares.copy()
        parameters[rows] += both[:, :DIMENSIONS].astype(np.float32)
        squares[rows] += both[:, DIMENSIONS:].astype(np.float32)
        model = model._replace(parameters=parameters)
    return model


def best_threshold(odds: np.ndarray, toxic: np.ndarray, texts: np.ndarray | None = None) -> float:
    """The middle of the gap between two values that parts toxic and clean texts with the best F1.

    ``toxic`` and ``texts`` say how many there are at each value, by default one text.
    """
    order = np.argsort(-odds)
    taken = np.cumsum(np.ones(len(odds)) if texts is None else texts[order])
    odds, hits = odds[order], np.cumsum(toxic[order])
    f1 = 2 * hits / (taken + toxic.sum())
    f1[:-1][odds[:-1] == odds[1:]] = -1
    at = int(f1.argmax())
    return float(odds[at] + odds[min(at + 1, len(odds) - 1)]) / 2


def calibrated(model: Model, texts: DataFrame, least: int = 10) -> np.ndarray:
    """A threshold for each language; one with fewer than ``least`` toxic or clean texts takes that of all together.

    The log-odds of ``texts(text, toxic)`` are counted to a thousandth, so that any number of texts will do.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, block in blocks(batch.column("text")):
                odds, languages = raw_scores(model, *word_parts(block))
                values = [pa.array(languages), pa.array(np.round(np.clip(odds, -99, 99), 3)), batch.column("toxic").slice(at, len(block))]
                yield pa.RecordBatch.from_arrays(values, ["language", "odds", "toxic"]).filter(pa.array(np.isfinite(odds)))

    found = map_texts(texts, scored, "language long, odds double, toxic int").groupBy("language", "odds")
    found = found.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("texts")).toPandas()

    def threshold(rows: pd.DataFrame) -> float:
        rows = rows.groupby("odds", as_index=False)[["toxic", "texts"]].sum()
        return best_threshold(*(rows[c].to_numpy() for c in ("odds", "toxic", "texts")))

    thresholds = np.full(model.languages.shape[1], threshold(found) if len(found) else 0.0)
    for language, rows in found.groupby("language"):
        if min(rows["toxic"].sum(), (rows["texts"] - rows["toxic"]).sum()) >= least:
            thresholds[language] = threshold(rows)
    return thresholds


def toxicity_model(docs: DataFrame, labels: DataFrame, epochs: int = 5, rate: float = 0.05) -> Model | None:
    """Train on all of ``docs(doc_id, text, lang)`` that have a label in ``labels(doc_id, toxic)``, toxic being 0 or 1.

    Three quarters of the texts train the network, and the others give the
    thresholds; equal texts are on the same side. Documents without text, words or
    label teach nothing; those without a language count as one more language.
    Returns None if either side has no texts or the first lacks toxic or clean ones.
    """
    marks = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    texts = docs.select("doc_id", "text", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang")).where("text is not null")
    texts = texts.join(marks, "doc_id")
    shares = texts.count() // SHARE + 1
    apart = (F.pmod(F.xxhash64("text"), F.lit(4)) == 3).alias("apart")
    texts = stored(texts.repartition(shares, "doc_id").select("text", "lang", "toxic", apart), "labelled")
    sides = {(r["apart"], r["toxic"]): r["count"] for r in texts.groupBy("apart", "toxic").count().collect()}
    clean, toxic = (sides.get((False, label), 0) for label in (0, 1))
    if not clean or not toxic or len(sides) == 2:
        return None
    seen, unseen = (texts.where(x) for x in (~F.col("apart"), F.col("apart")))
    counts = stored(word_counts(seen), "word-counts")
    words = stored(vocabulary(counts), "vocabulary")
    model = untrained(words.toPandas().sort_values("word"), toxic, clean)
    spoken = counts.where("seen > 0").join(F.broadcast(words.select("word")), "word").select("word", "lang", "seen")
    model = model._replace(languages=language_table(model, spoken.toPandas()))
    model = trained(model, seen.select("text", "toxic"), epochs, rate)
    return model._replace(thresholds=calibrated(model, unseen.select("text", "toxic")))


def toxicity_scores(docs: DataFrame, model: Model | None) -> DataFrame:
    """A score from 0 to 1 for every whole text of ``docs(doc_id, text)``, and predicted, 1 from ``DECISION`` up.

    Returns doc_id, score and predicted, one row for each row of ``docs``. A null
    text, one without words and every text without a model score 0. Equal texts
    score the same. Other columns are ignored.
    """
    decision = np.log(DECISION / (1 - DECISION))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            for at, block in blocks(batch.column("text")) if model else ():
                odds, languages = raw_scores(model, *word_parts(block))
                scores[at : at + len(block)] = 1 / (1 + np.exp(model.thresholds[languages] - odds - decision))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = map_texts(docs.select("doc_id", text_or_empty().alias("text")), scored, f"doc_id {id_type}, score double")
    return found.withColumn("predicted", (F.col("score") >= DECISION).cast("int"))
