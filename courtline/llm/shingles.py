"""Words and word shingles of many texts at once, as 64-bit hashes in numpy.

Texts arrive as Arrow string columns, so a batch is one byte buffer with
offsets; every step below runs over that buffer and not text by text. Words are
separated by the ASCII white space ``[\\x20\\x09-\\x0D]`` and A-Z counts as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Text hashed at a time; the arrays for it take some fifty times the space.
BLOCK_BYTES = 1 << 18

_rng = np.random.Generator(np.random.PCG64(20240229))
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_PLACE = _rng.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its texts; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive runs of texts of about ``block_bytes``; a longer text is a run of its own."""
    _, offsets = text_bytes(texts)
    at = 0
    while at < len(texts):
        to = int(np.searchsorted(offsets, offsets[at] + block_bytes, side="right")) - 1
        to = min(max(to, at + 1), len(texts))
        yield at, texts.slice(at, to - at)
        at = to


def next_space(data: np.ndarray, at: int) -> int:
    """The place of the first white space from ``at`` on, or the end."""
    for low in range(at, len(data), BLOCK_BYTES):
        space = _SPACE[data[low : low + BLOCK_BYTES]]
        if space.any():
            return low + int(space.argmax())
    return len(data)


def hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words in a run of bytes and where they begin; no word runs across ``offsets``."""
    word = ~_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    begins = word.copy()
    begins[1:] &= ~word[:-1] | cut[1:-1]
    ends = word.copy()
    ends[:-1] &= ~word[1:] | cut[1:-1]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    # Sum of byte value times base^position, read off between two prefix sums
    # and moved back to position zero.
    powers = np.full(len(data), _BASE)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    total = _BYTE[data]
    total *= powers
    before = total[first]
    np.add.accumulate(total, out=total)
    sums = total[last] - total[first] + before
    back = np.full(len(data), _BASE_INVERSE)
    back[0] = 1
    np.multiply.accumulate(back, out=back)
    return mixed(sums * back[first]), first


def hashed_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``hashed_words`` for bytes of any length.

    They are hashed in runs that end at white space, so only their words and not
    their number count for the memory needed.
    """
    hashes, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    at = 0
    while at < len(data):
        to = next_space(data, at + BLOCK_BYTES)
        own = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, to, side="right")]
        found, first = hashed_words(data[at:to], own - at)
        hashes.append(found)
        places.append(first + at)
        at = to
    return np.concatenate(hashes), np.concatenate(places)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of words of each text."""
    data, offsets = text_bytes(texts)
    hashes, places = hashed_runs(data, offsets)
    return hashes, np.diff(np.searchsorted(places, offsets))


def shingle_hashes(texts: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``k``-word shingles of each text, repeats included, and their number per text.

    A text with fewer words has its whole word sequence as one shingle; a text
    without words has none.
    """
    words, counts = word_hashes(texts)
    ends = np.cumsum(counts)
    starts = ends - counts
    n = np.where(counts >= k, counts - k + 1, (counts > 0).astype(np.int64))
    if not len(words):
        return words, n
    padded = np.concatenate([words, np.zeros(k - 1, np.uint64)])
    sums = np.zeros(len(words), np.uint64)
    for j in range(k):
        sums += padded[j : j + len(words)] * _PLACE[j]
    keep = np.ones(len(words), bool)
    for back in range(1, k):  # the last k-1 words of a text begin no shingle, but its first word does
        at = ends - back
        keep[at[at > starts]] = False
    for i in np.flatnonzero((counts > 0) & (counts < k)):
        own = words[starts[i] : ends[i]]
        sums[starts[i]] = (own * _PLACE[: len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
    return mixed(sums[keep]), n


def distinct_shingles(texts: pa.Array, k: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order."""
    for _, block in blocks(texts):
        hashes, n = shingle_hashes(block, k)
        at = 0
        for size in n.tolist():
            yield np.unique(hashes[at : at + size])
            at += size
