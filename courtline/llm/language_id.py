"""Language identification by cross-parsing entropy.

A suffix automaton of sample text for each language recognises exactly the
sample's substrings. A text is parsed greedily into the longest phrases that an
automaton knows; the better the sample predicts the text, the longer and fewer
its phrases. The language with the fewest phrases per letter wins.

Each automaton is laid out as a dense table in which a missing transition starts
a new phrase, so thousands of text segments advance together, one character a
step, in numpy.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtline.llm.shingles import blocks
from courtline.llm.tables import map_texts, text_or_empty

UNKNOWN = "und"
# Letters with a symbol of their own; rarer ones share one that no sample holds.
LETTERS = 250
SEGMENT = 128
# Letters from which on a text's phrases tell language from random characters.
JUDGED = 10

Sample = tuple[tuple[str, str], ...]


def suffix_automaton(symbols: list[int], width: int) -> np.ndarray:
    """Transitions of the suffix automaton of a symbol sequence: one row per state, -1 where there is none."""
    size = 2 * len(symbols) + 1
    following = np.full((size, width), -1, np.int32)
    link, longest = [-1] + [0] * (size - 1), [0] * size
    states, last = 1, 0
    for symbol in symbols:
        new, states = states, states + 1
        longest[new] = longest[last] + 1
        at = last
        while at >= 0 and following[at, symbol] < 0:
            following[at, symbol] = new
            at = link[at]
        if at >= 0:
            target = int(following[at, symbol])
            if longest[target] == longest[at] + 1:
                link[new] = target
            else:
                copy, states = states, states + 1
                following[copy] = following[target]
                longest[copy], link[copy] = longest[at] + 1, link[target]
                while at >= 0 and following[at, symbol] == target:
                    following[at, symbol] = copy
                    at = link[at]
                link[target] = link[new] = copy
        last = new
    return following[:states]


class CrossParser:
    """The phrase tables of all languages of a sample."""

    def __init__(self, sample: Sample):
        self.languages = [language for language, _ in sample]
        letters = Counter(c for _, text in sample for c in text.lower() if c.isalpha())
        self.symbol = np.zeros(0x110000, np.uint8)  # 0: anything but a letter
        other = min(len(letters), LETTERS) + 1
        self.symbol[[i for i in range(0x110000) if chr(i).isalpha()]] = other
        for i, (letter, _) in enumerate(letters.most_common(LETTERS)):
            for form in {letter, letter.upper()}:
                if len(form) == 1:
                    self.symbol[ord(form)] = i + 1
        self.padding, self.width = other + 1, other + 2
        self.tables = [self.phrase_table(text) for _, text in sample]

    def symbols(self, text: str) -> np.ndarray:
        """Letters as symbols, with everything between words as one break."""
        found = self.symbol[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
        keep = found > 0
        keep[1:] |= found[:-1] > 0
        return found[keep]

    def phrase_table(self, text: str) -> np.ndarray:
        """Per state and symbol: twice the offset of the next state's row, plus 1 if a new phrase begins."""
        known = suffix_automaton(self.symbols(text).tolist(), self.width)
        missing = known < 0
        following = np.where(missing, np.maximum(known[0], 0), known) * self.width * 2 + missing
        following[:, self.padding] = 0
        return following.astype(np.int32).ravel()

    def phrases_per_letter(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases per symbol for each text and language, and the number of letters of each text."""
        parts = [self.symbols(t) for t in texts]
        sizes = np.array([len(p) for p in parts])
        letters = np.array([np.count_nonzero(p) for p in parts])
        segments = -(-sizes // SEGMENT)
        first = np.cumsum(segments) - segments
        grid = np.full((int(segments.sum()), SEGMENT), self.padding, np.uint8)
        flat = grid.reshape(-1)
        for part, at in zip(parts, (first * SEGMENT).tolist(), strict=True):
            flat[at : at + len(part)] = part
        columns = np.ascontiguousarray(grid.T).astype(np.int32)
        rates = np.ones((len(texts), len(self.tables)))
        filled = np.flatnonzero(segments)
        if len(filled):
            for k, table in enumerate(self.tables):
                state, phrases = np.zeros(len(grid), np.int32), np.ones(len(grid), np.int32)
                for column in columns:
                    found = table[state + column]
                    phrases += found & 1
                    state = found >> 1
                rates[filled, k] = np.add.reduceat(phrases, first[filled]) / sizes[filled]
        return rates, letters


def language_sample(labelled: DataFrame, documents: int = 64, characters: int = 30_000) -> Sample:
    """Sample text of each language of ``labelled(doc_id, text, lang)``.

    Holds text of up to ``documents`` documents and ``characters`` characters a
    language, drawn by a hash of doc_id, in the order of the languages.
    """
    drawn = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = labelled.where("lang is not null").select("doc_id", "lang").withColumn("turn", F.row_number().over(drawn))
    ids = ids.where(F.col("turn") <= documents).select("doc_id", "turn")
    # A long document gives its beginning only, so that several share the sample.
    own = F.substring(text_or_empty(), 1, max(1, characters // 16)).alias("text")
    rows = labelled.where("lang is not null").select("doc_id", "lang", own).join(F.broadcast(ids), "doc_id").collect()
    texts: dict[str, str] = {}
    for row in sorted(rows, key=lambda r: (r["lang"], r["turn"], r["text"])):
        texts[row["lang"]] = (texts.get(row["lang"], "") + "\n" + row["text"])[:characters]
    return tuple(sorted(texts.items()))


def identified_languages(docs: DataFrame, sample: Sample) -> DataFrame:
    """Add lang_pred, score and phrase_rate to ``docs``, all from its column text.

    The score is 0 where two languages explain the text equally well and nears 1
    as the best one needs fewer phrases than the next. A text without letters,
    or null, is ``und`` with score 0; so is every text if the sample is empty.
    All other columns are kept, but for earlier ones of these three names.
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Built for each task, as a worker that kept it would hold its memory through all later stages.
        own = CrossParser(sample)
        for batch in batches:
            texts = batch.column("text").cast(pa.large_string()).fill_null("")
            for at, block in blocks(texts, 1 << 20):
                rates, letters = own.phrases_per_letter(block.to_pylist())
                best = rates.argmin(axis=1) if own.languages else np.zeros(len(block), int)
                order = np.sort(np.column_stack([rates, np.ones((len(block), 2))]), axis=1)
                known = (letters > 0) & bool(own.languages)
                names = [own.languages[i] if k else UNKNOWN for i, k in zip(best, known, strict=True)]
                score = np.where(known, 1 - order[:, 0] / order[:, 1], 0.0)
                rest = batch.slice(at, len(block))
                yield pa.RecordBatch.from_arrays(
                    [*rest.columns, pa.array(names, pa.string()), pa.array(score), pa.array(order[:, 0])],
                    [*rest.schema.names, "lang_pred", "score", "phrase_rate"],
                )

    docs = docs.drop("lang_pred", "score", "phrase_rate")
    schema = StructType([*docs.schema.fields])
    schema = schema.add("lang_pred", "string").add("score", "double").add("phrase_rate", "double")
    return map_texts(docs, identify, schema)


def documents_in_known_languages(docs: DataFrame, sample: Sample, most_phrases: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text is in a language of the sample, unchanged.

    Texts without letters go, and those of which no automaton knows phrases of
    two letters on average, such as keys and random characters. A text of fewer
    than ``JUDGED`` letters is too short for that average and stays.
    """
    found = identified_languages(docs, sample)
    short = ~F.col("text").rlike(rf"(?:\p{{L}}\P{{L}}*+){{{JUDGED}}}")
    known = found.where((F.col("lang_pred") != UNKNOWN) & ((F.col("phrase_rate") <= most_phrases) | short))
    return known.select(*docs.columns)
