"""Word hashes of texts that are hashed in one run and in many."""

import random

import numpy as np
import pyarrow as pa

from courtline.llm import shingles


def test_runs_do_not_change_the_words(monkeypatch):
    draw = random.Random(6)
    texts = ["".join(draw.choices("abC é\n漢", k=draw.randint(0, 90))) for _ in range(60)]
    column = pa.array([*texts, None, "", "a" * 300, " "])
    whole, counts = shingles.word_hashes(column)
    assert counts.tolist() == [len((t or "").split()) for t in column.to_pylist()]
    assert len(set(whole.tolist())) == len({w.lower() for t in column.to_pylist() for w in (t or "").split()})
    for run in (1, 7, 64):
        monkeypatch.setattr(shingles, "BLOCK_BYTES", run)
        assert np.array_equal(shingles.word_hashes(column)[0], whole)
        assert np.array_equal(shingles.word_hashes(column)[1], counts)
