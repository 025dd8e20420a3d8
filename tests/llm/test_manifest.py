from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from courtline.llm.manifest import merkle_manifest, verified_documents

FIELDS = ("doc_id", "source", "lang", "text")


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return h(*("-" if row[f] is None else f"{len(str(row[f]).encode())}:{row[f]}" for f in FIELDS))


def lead_up(nodes, fan_out):
    """Hash a list of digests up to one; returns it and each node's siblings, from left to right and up."""
    ways = [[] for _ in nodes]
    members = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), fan_out)
        for i, own in enumerate(members):
            start = i - i % fan_out
            for leaf in own:
                ways[leaf] += [n for j, n in enumerate(nodes[start : start + fan_out], start) if j != i]
        nodes = [h(*nodes[i : i + fan_out]) for i in runs]
        members = [sum(members[i : i + fan_out], []) for i in runs]
    return nodes[0], ways


def brute_force(rows, fan_out):
    sources = defaultdict(list)
    for row in rows:
        sources[row["source"]].append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        leaves = [(row["doc_id"], leaf_of(row)) for row in sorted(sources[name], key=lambda r: (r["doc_id"], leaf_of(r)))]
        trees[name] = (leaves, *lead_up([leaf for _, leaf in leaves], fan_out))
    root, tops = lead_up([trees[name][1] for name in names], fan_out)
    return sorted(
        (doc_id, leaf, subroot, root, h(*way, *top))
        for name, top in zip(names, tops, strict=True)
        for leaves, subroot, ways in [trees[name]]
        for (doc_id, leaf), way in zip(leaves, ways, strict=True)
    )


@pytest.fixture
def table(docs):
    """Sources of 1 to 30 rows, one of them null, with nulls, a long text and repeated rows."""
    sizes = {"b": 30, "a": 9, None: 4, "é": 1, "z": 3, "": 2}
    rows = [(100 * i + j, f"Text {j}", None if j % 3 else "en", name) for i, (name, n) in enumerate(sizes.items()) for j in range(n)]
    rows += [(7, None, "en", "b"), (7, "", "en", "b"), (3, "Text 3", "en", "b"), (5, "Ä" * 100_000, "de", "a")]
    return docs(*rows)


@pytest.mark.parametrize("fan_out", [2, 3, 16])
def test_equals_brute_force(table, fan_out):
    found = verified_documents(merkle_manifest(table, fan_out, FIELDS), table, FIELDS).collect()
    assert all(r["verified"] and r["folded_root"] == r["root"] for r in found)
    assert sorted(tuple(r)[:5] for r in found) == brute_force(table.collect(), fan_out)


def test_finds_the_changed_and_the_lost_row(table):
    manifest = merkle_manifest(table, fields=FIELDS)
    text = F.when(F.col("doc_id") == 102, "text 2").otherwise(F.col("text"))
    received = table.withColumn("text", text).where("doc_id <> 201")
    found = verified_documents(manifest, received, FIELDS).collect()
    assert len(found) == table.count()
    assert {r["doc_id"] for r in found if not r["verified"]} == {102, 201}
    assert {r["doc_id"] for r in found if r["folded_root"] is None} == {201}


def test_one_row_and_none(docs):
    one = docs((1, "x", "en", "s"))
    row = verified_documents(merkle_manifest(one, fields=FIELDS), one, FIELDS).first()
    assert row["leaf"] == row["subroot"] == row["root"] == row["folded_root"]
    assert row["proof_sha256"] == h()
    none = one.where("false")
    assert verified_documents(merkle_manifest(none, fields=FIELDS), none, FIELDS).count() == 0
