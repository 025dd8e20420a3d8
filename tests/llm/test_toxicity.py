import random

import numpy as np
import pyarrow as pa
import pytest

from courtline.llm.toxicity import best_threshold, toxicity_model, toxicity_scores, word_parts

# Made-up words that stand for insults and for ordinary speech in two made-up languages.
INSULTS = {"aa": ["grobbel", "snarkel", "vuddle", "mirkoff"], "bb": ["zquax", "zquint", "zquorra", "zquell"]}
SPEECH = {"aa": "lorem ipsum dolor sit amet elit sed", "bb": "unda maris venti caelum terra ignis umbra"}


def made_up(n, seed):
    rng = random.Random(seed)
    for i in range(n):
        lang, toxic = "ab"[i % 2] * 2, int(i % 5 == 0)
        words = [rng.choice(SPEECH[lang].split()) for _ in range(rng.randint(20, 200))]
        for word in rng.sample(INSULTS[lang], 2) if toxic else ():
            words[rng.randrange(len(words))] = f'"{word.upper()}!"'
        yield i, " ".join(words), lang, toxic


@pytest.fixture(scope="module")
def model(spark):
    rows = list(made_up(600, seed=1))
    docs = spark.createDataFrame([r[:3] for r in rows], "doc_id long, text string, lang string")
    return toxicity_model(docs, spark.createDataFrame([(r[0], r[3]) for r in rows], "doc_id long, toxic int"))


def test_unseen_texts(docs, model):
    rows = list(made_up(300, seed=2))
    found = {r["doc_id"]: r for r in toxicity_scores(docs(*(r[:2] for r in rows)), model).collect()}
    right = [found[i]["predicted"] == toxic for i, _, _, toxic in rows]
    assert sum(right) >= 0.98 * len(right)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7) for r in found.values())


def test_long_texts_and_odd_rows(docs, model):
    calm = "lorem ipsum dolor " * 100_000
    rows = docs((1, None), (2, ""), (3, "12 ?! 34"), (4, calm), (5, calm + "grobbel snarkel"), (None, "x"), (6, "vuddle mirkoff"), (6, "vuddle mirkoff"))
    found = [(r["doc_id"], r["score"], r["predicted"]) for r in toxicity_scores(rows, model).collect()]
    assert len(found) == 8
    assert [p for i, _, p in found if i == 4] == [0] and [p for i, _, p in found if i == 5] == [1]
    assert all(score == 0 for i, score, _ in found if i in (1, 2, 3))
    assert len({score for i, score, _ in found if i == 6}) == 1


def test_learns_from_long_texts(docs, spark):
    # Made-up texts of over 60,000 characters; only the long ones hold the made-up insults.
    rows = [(i, "lorem ipsum dolor " * (3500 + i) + ("grobbel snarkel" if i % 2 else "sit amet")) for i in range(60)]
    model = toxicity_model(docs(*rows), spark.createDataFrame([(i, i % 2) for i, _ in rows], "doc_id long, toxic int"))
    found = toxicity_scores(docs((1, "lorem grobbel snarkel ipsum"), (2, "lorem sit amet ipsum")), model).collect()
    assert {r["doc_id"]: r["predicted"] for r in found} == {1: 1, 2: 0}


def test_without_a_sample(docs, spark):
    table = docs((1, "lorem"), (2, "ipsum"))
    labels = spark.createDataFrame([(1, 0), (2, None), (3, 1)], "doc_id long, toxic int")
    model = toxicity_model(table, labels)
    assert model is None
    assert {r["score"] for r in toxicity_scores(table, model).collect()} == {0.0}
    assert toxicity_scores(table.where("false"), model).count() == 0


def test_words():
    parts, counts = word_parts(pa.array(["One, TWO-two", None, "“two” 7", "", "twofold"]))
    assert counts.tolist() == [3, 0, 1, 0, 1]
    assert (parts[1] == parts[2]).all() and (parts[1] == parts[3]).all() and (parts[0] != parts[1]).all()
    assert parts[4, 0] != parts[1, 0]


def test_threshold_parts_the_labels():
    assert best_threshold(np.array([0.0, 3.0, 1.0, 5.0]), np.array([0, 1, 0, 1])) == 2
