"""Document operators against plain Python versions, on small made-up tables with odd rows."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from courtline.llm import exact_dedup, fingerprints, jaccard_join, language_id, mixing, packing, personal_data, sharding, tokens

WORDS = "a bee sea dee eel eff gee age eye jay kay ell em en oh pea cue are ess tea you vee".split()
ODD = [(None, "no id here"), (1, None), (2, ""), (3, "  \n"), (4, "Same  text"), (5, "Sametext"), (5, "Sametext"), (6, "é <|endoftext|> 漢字")]


def made_up(n, seed=1, words=60):
    draw = random.Random(seed)
    return [" ".join(draw.choices(WORDS, k=draw.randint(1, words))) for _ in range(n)]


def test_exact_duplicates(docs):
    found = exact_dedup.exact_duplicates(docs(*ODD), capacity=1).collect()
    rows = Counter((r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in found)
    assert rows == Counter({
        (None, None, 1, True): 1, (1, 3, 3, False): 1, (2, 3, 3, False): 1, (3, 3, 3, True): 1,
        (4, 4, 3, True): 1, (5, 4, 3, False): 2, (6, 6, 1, True): 1,
    })
    left = exact_dedup.without_exact_duplicates(docs(*ODD, (7, "again"), (7, "again")))
    assert sorted(r["doc_id"] or 0 for r in left.collect()) == [0, 3, 4, 6, 7]
    assert left.columns == docs().columns


def test_summary_keeps_every_frequent_value():
    draw = random.Random(2)
    values = [b"hot"] * 400 + [str(i).encode() for i in range(900)]
    draw.shuffle(values)
    counts = {}
    for v in values:
        counts = exact_dedup.trimmed_summary({**counts, v: counts.get(v, 0) + 1}, 3)
    assert b"hot" in counts
    assert len(counts) <= 3


def test_shards_hold_the_mixture(docs):
    rows = [(i, "x", None, "big" if i % 3 else None) for i in range(300)]
    found = sharding.interleaved_shards(docs(*rows), shards=7).collect()
    shards = Counter(r["shard"] for r in found)
    assert len(found) == 300
    assert max(shards.values()) - min(shards.values()) <= 1
    mixture = Counter(r["shard"] for r in found if r["source"] is None)
    assert max(mixture.values()) - min(mixture.values()) <= 1
    for shard, n in shards.items():
        assert sorted(r["slot"] for r in found if r["shard"] == shard) == list(range(n))


def test_token_counts_of_spliced_texts(docs, vocabulary):
    long = " ".join(made_up(40)) + " 'll 12 345\n\n\n  x" * 9
    texts = [*(t for _, t in ODD), long, long, "a" * 700, "b " * 300 + "<|endoftext|>" * 20 + " c" * 99]
    found = tokens.token_counts(docs(*enumerate(texts)), vocabulary, chunk=200, overlap=20).collect()
    library = Tokenizer.from_file(vocabulary)
    for row in found:
        text = texts[row["doc_id"]] or ""
        assert row["n_tokens"] == len(library.encode(text, add_special_tokens=False).ids)
        assert row["n_bytes"] == len(text.encode())
    assert len(found) == len(texts)


def test_linked_documents_equal_brute_force(docs):
    texts = made_up(60, words=80)
    draw = random.Random(3)
    for text in texts[:25]:
        words = text.split()
        for _ in range(2):
            copy = list(words)
            copy[draw.randrange(len(copy))] = "new"
            texts.append(" ".join(copy).upper())
    texts += [None, "", "one", "one", "one two"]

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()

    sets = [shingles(t) for t in texts]
    group = list(range(len(sets)))
    for b in range(len(sets)):
        for a in range(b):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = jaccard_join.linked_documents(docs(*enumerate(texts)), words=3, percent=80).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {
        i: (len(sets[i]), group[i]) for i in range(len(sets))
    }
    assert jaccard_join.without_near_duplicates(docs(*ODD)).count() == len(ODD)


def test_common_passage_does_not_link_documents(docs):
    # Every text has the same 80 words and 8 to 30 of its own; fewer of its own would link it to others.
    passage = " ".join(f"p{i}" for i in range(80))
    texts = [passage + "".join(f" w{i}x{j}" for j in range(8 + i % 23)) for i in range(300)]
    texts += [texts[0] + " more", passage, passage + " a b", texts[29]]
    found = {r["doc_id"]: r["component_id"] for r in jaccard_join.linked_documents(docs(*enumerate(texts)), words=4, percent=85).collect()}
    sets = [{tuple(w[i : i + 4]) for i in range(len(w) - 3)} for w in (t.split() for t in texts)]
    group = list(range(len(sets)))
    for b in range(len(sets)):
        for a in range(b):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert found == dict(enumerate(group))
    assert len(set(group)) > 100


def test_near_copy_leaves_other_texts_of_its_id(docs):
    text = " ".join(f"w{i}" for i in range(100))
    other = " ".join(f"v{i}" for i in range(100))
    left = jaccard_join.without_near_duplicates(docs((1, text), (5, text + " more"), (5, other), (7, other + " more")))
    assert sorted((r["doc_id"], r["text"]) for r in left.collect()) == [(1, text), (5, other)]


def test_exact_copy_goes_though_its_id_stays(docs):
    left = exact_dedup.without_exact_duplicates(docs((1, "B"), (5, "A"), (5, "B"), (5, "A"), (None, None), (None, "")))
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in left.collect()) == [(0, ""), (1, "B"), (5, "A")]


def test_very_long_white_space(docs, vocabulary):
    rows = docs((1, " " * 1_000_000), (2, "a" + "\n" * 1_200_000 + "b"))
    counts = {r["doc_id"]: r["n_tokens"] for r in tokens.token_counts(rows, vocabulary).collect()}
    library = Tokenizer.from_file(vocabulary)
    assert counts == {r["doc_id"]: len(library.encode(r["text"]).ids) for r in rows.collect()}
    packed = packing.packed_sequences(rows, vocabulary).groupBy("doc_id").agg({"length": "sum"})
    assert {r[0]: r[1] - 1 for r in packed.collect()} == counts


def test_personal_data_by_form_and_context(docs):
    # Made-up contacts; the last texts hold account numbers of a form that no pattern knows.
    rows = [(i, f"hello my account +1 555 010 {1000 + i} thanks") for i in range(12)]
    rows += [(20, "so my account QX-77-1234, fine"), (21, "mail x.y@mail.example and 10.0.0.256 or 10.0.0.1"), (22, None), (22, "")]
    found = personal_data.personal_data(docs(*rows)).collect()
    spans = {(r["doc_id"], s["kind"], s["start"], s["end"]) for r in found for s in r["base"]}
    assert (21, "email", 5, 21) in spans
    assert {s for s in spans if s[1] == "ip"} == {(21, "ip", 40, 48)}
    assert sum(s[1] == "phone" for s in spans) == 12
    assert [(r["doc_id"], s["kind"], s["start"], s["end"]) for r in found for s in r["found"]] == [(20, "phone", 14, 24)]
    assert len(found) == len(rows)


def test_contexts_are_the_same_in_wrapped_text(docs):
    # Made-up numbers; no way of spacing the label stands before five of them.
    gaps = [(" ", " "), ("  ", " "), ("\n", " "), (" ", "\n"), (" ", "\t "), ("\r\n", "  ")]
    rows = [(i, f"so my{a}account{b}+1 555 010 {1000 + i}") for i, (a, b) in enumerate(gaps)]
    found = personal_data.personal_data(docs(*rows, (20, "so my \n account\n\nQX-77-1234"))).where("size(found) > 0").collect()
    assert [(r["doc_id"], s["kind"], s["start"], s["end"]) for r in found for s in r["found"]] == [(20, "phone", 17, 27)]


def test_every_supported_context_is_followed_up(docs):
    # Made-up addresses after 10,000 different words, and a label that comes last in every order.
    rows = [(i, " ".join(f"w{i}x{j} is u{j}@mail.example" for j in range(100))) for i in range(100)]
    rows += [(200, "zz account u1@mail.example"), (201, "zz account QX-77-1234")]
    found = personal_data.personal_data(docs(*rows), support=1).where("size(found) > 0").collect()
    assert [(r["doc_id"], s["kind"], s["start"], s["end"]) for r in found for s in r["found"]] == [(201, "email", 11, 21)]


def test_languages_of_held_out_texts(docs):
    draw = random.Random(4)
    parts = {"en": "th ing and er on the".split(), "xx": "zu vr kal mo rru ix".split()}

    def say(language):
        return " ".join("".join(draw.choices(parts[language], k=3)) for _ in range(80))

    sample = language_id.language_sample(docs(*((i, say(x), x) for i in range(20) for x in parts)))
    assert [language for language, _ in sample] == ["en", "xx"]
    rows = [(i, say(x).upper(), x) for i, x in enumerate(["en", "xx"] * 20)]
    found = language_id.identified_languages(docs(*rows, (98, None), (99, "12 + 3")), sample).collect()
    assert all(r["lang_pred"] == (r["lang"] or "und") and 0 <= r["score"] <= 1 for r in found)
    kept = language_id.documents_in_known_languages(docs(*rows, (98, None), (99, "12 + 3")), sample)
    assert kept.count() == len(rows)
    # Made-up short texts and a random key.
    short = docs((1, "o"), (2, "Pfad"), (3, "qjwqzjkwqzfqjwbq"), (4, "7"))
    assert sorted(r["doc_id"] for r in language_id.documents_in_known_languages(short, sample).collect()) == [1, 2]


def test_longest_matches_of_the_automaton():
    text = [1, 2, 1, 1, 2, 3, 1, 2, 1, 2]
    known = language_id.suffix_automaton(text, 4)
    inside = {tuple(text[i:j]) for i in range(len(text)) for j in range(i + 1, len(text) + 1)}
    draw = random.Random(5)
    for _ in range(300):
        word, state = tuple(draw.choices([1, 2, 3], k=draw.randint(1, 6))), 0
        for symbol in word:
            state = known[state, symbol] if state >= 0 else -1
        assert (state >= 0) == (word in inside)


def test_mix_meets_its_targets(docs):
    texts = made_up(600, words=200)
    rows = [(i, t, None, ["a", "b", "c", None][i % 4]) for i, t in enumerate(texts)]
    found = mixing.mixed_sources(docs(*rows), block_rows=50).collect()
    for source in range(4):
        own = [r for r in found if r["doc_id"] % 4 == source]
        assert sum(r["taken"] for r in own) == pytest.approx(own[0]["target"], abs=20)
    assert all(r["taken"] == r["copies"] * r["size"] and r["copies"] <= 2 for r in found)
    assert sorted(found) == sorted(mixing.mixed_sources(docs(*rows), block_rows=50).collect())
    mix = mixing.mixed_documents(docs(*rows), block_rows=50)
    assert mix.count() == sum(r["copies"] for r in found)
    assert mix.columns == docs().columns


def test_packed_pieces_are_whole(docs, vocabulary):
    texts = [*made_up(120, words=60), *(t for _, t in ODD)]
    found = packing.packed_sequences(docs(*enumerate(texts)), vocabulary, capacity=32, open_bins=8, group_pieces=40).collect()
    for i, text in enumerate(texts):
        ids = np.append(tokens.token_ids(text or "", vocabulary), 2).astype("<u4")
        pieces = sorted((r for r in found if r["doc_id"] == i), key=lambda r: r["piece"])
        assert [r["ids_crc32"] for r in pieces] == [zlib.crc32(ids[r["start"] : r["start"] + r["length"]].tobytes()) for r in pieces]
        assert sum(r["length"] for r in pieces) == len(ids)
    bins = {}
    for r in sorted(found, key=lambda r: r["offset"]):
        assert r["offset"] == bins.get(r["sequence_id"], 0)
        bins[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(bins.values()) <= 32
    assert len(bins) <= 1.1 * sum(bins.values()) / 32 + 1


def test_fingerprints_estimate_similarity(docs):
    texts = [*made_up(30, words=400), None, ""]
    rows = fingerprints.neighbour_fingerprints(docs(*enumerate(texts))).orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    for i, row in enumerate(rows):
        text, after = texts[i] or "", texts[(i + 1) % len(texts)] or ""
        edited = fingerprints.with_tail_of(text, after)
        sets = [{tuple(t.split()[j : j + 5]) for j in range(max(1, len(t.split()) - 4))} if t.split() else {0} for t in (text, edited)]
        assert row["near_edited"] == pytest.approx(len(sets[0] & sets[1]) / len(sets[0] | sets[1]), abs=0.2)
    assert rows[-1]["fingerprint"] == rows[-2]["fingerprint"]


def test_near_duplicates_are_verified(docs):
    text = " ".join(f"w{i}" for i in range(200))
    found = fingerprints.near_duplicates(docs((1, text), (2, text + " more"), (3, text[: len(text) // 2]), (4, None), (None, text)))
    assert [(r["doc_id"], r["near_id"], round(r["jaccard"], 3)) for r in found.collect()] == [(2, 1, 0.995)]


def test_near_duplicates_behind_less_similar_texts(docs):
    draw = random.Random(7)
    words = [f"w{i}" for i in range(400)]

    def edited(name, edits):
        at = set(draw.sample(range(4, 396, 5), edits))
        return " ".join(f"{name}x{i}" if i in at else w for i, w in enumerate(words))

    # Forty earlier versions share every band of the last two, but none is near enough to them.
    rows = [*((i, edited(i, 11)) for i in range(40)), (40, " ".join(words)), (41, edited(41, 8))]
    found = fingerprints.near_duplicates(docs(*rows)).collect()
    assert [(r["doc_id"], r["near_id"]) for r in found] == [(41, 40)]


def test_empty_table(docs, vocabulary):
    none = docs((1, "x")).where("doc_id > 1")
    for result in (
        exact_dedup.exact_duplicates(none), sharding.interleaved_shards(none), tokens.token_counts(none, vocabulary),
        jaccard_join.linked_documents(none), personal_data.personal_data(none), mixing.mixed_sources(none),
        language_id.identified_languages(none, language_id.language_sample(none)),
        packing.packed_sequences(none, vocabulary), fingerprints.neighbour_fingerprints(none), fingerprints.near_duplicates(none),
    ):
        assert result.count() == 0
