import itertools
from collections import Counter

from courtline.llm.spelling import near_words, spelling_variants


def one_edit(a, b):
    """Whether one inserted, deleted or replaced letter turns a into b, tried out in full."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    few, many = sorted((a, b), key=len)
    return len(many) == len(few) + 1 and any(many[:i] + many[i + 1 :] == few for i in range(len(many)))


def brute_force(counts):
    rows = {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit(w, word)]
        form = min(near, key=lambda w: (-counts[w], w), default=None)
        form = form if form and counts[form] >= 2 * n else None
        rows[word] = [form, None, n, len(near), counts.get(form)]
    for word in rows:
        root = word
        while rows[root][0]:
            root = rows[root][0]
        rows[word][1] = root
    return {word: tuple(row) for word, row in rows.items()}


def variants(docs):
    return {r["word"]: tuple(r)[1:] for r in spelling_variants(docs).collect()}


def test_equals_brute_force(docs):
    # All words of five to seven letters over two letters and one accented one, so that edits abound.
    words = ["".join(w) for n, letters in ((5, "abé"), (6, "ab"), (7, "ab")) for w in itertools.product(letters, repeat=n)]
    counts = Counter({w: 3 + (i * 7919) % 41 for i, w in enumerate(words)})
    table = docs(*((i, " ".join([w] * n)) for i, (w, n) in enumerate(counts.items())))
    assert variants(table) == brute_force(counts)


def test_forms_lead_to_the_root(docs):
    table = docs((1, "window " * 40), (2, "Windw, " * 10 + "WINDWS " * 4), (3, None), (4, ""), (5, "win windo windo Écoles écoles"))
    assert variants(table) == {
        "window": (None, "window", 40, 1, None),
        "windw": ("window", "window", 10, 2, 40),
        "windws": ("windw", "window", 4, 1, 10),
    }


def test_ties_go_to_the_first_in_order(docs):
    found = variants(docs((1, "carts " * 3 + "cards " * 6 + "carps " * 6)))
    assert found["carts"] == ("cards", "cards", 3, 2, 6)
    assert found["cards"] == (None, "cards", 6, 2, None)


def test_no_words(docs):
    assert variants(docs((1, None), (2, "a b c"))) == {}
    assert variants(docs((1, "x")).where("false")) == {}


def test_no_table_of_words_is_broadcast(docs):
    words = docs(*enumerate(["cards", "carts", "carps", "harts"])).selectExpr("text as word", "doc_id + 3 as n")
    plans = [near_words(words), spelling_variants(docs((1, "cards " * 9 + "carts " * 3)))]
    assert all("Broadcast" not in df._jdf.queryExecution().executedPlan().toString() for df in plans)
