"""Links, components and near-duplicate classes against brute-force versions, on made-up texts."""

import random

import numpy as np
import pytest

from vigil.llm import linking, near_duplicates
from vigil.llm.shingles import signatures


def roots(links):
    root = {x: x for pair in links for x in pair}

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    return {x: top(x) for x in root}


@pytest.mark.parametrize("shape", ["random", "chain", "star", "none"])
def test_components(spark, shape):
    chance = random.Random(1)
    links = {
        "random": [(chance.randrange(300), chance.randrange(300)) for _ in range(200)],
        "chain": [(k, k + 1) for k in range(100)],
        "star": [(999, k) for k in range(50)] * 2,
        "none": [],
    }[shape]
    out = linking.components(spark.createDataFrame(links, "a long, b long")).collect()
    want = {x: r for x, r in roots(links).items() if x != r}
    assert {r.id: r.root for r in out} == want and len(out) == len(want)


def test_large_buckets_without_an_original(spark):
    chance = random.Random(5)
    sets = {}
    for group in range(6):
        first = [group * 20 + k for k in range(100)]  # groups overlap, but are not similar
        for k in range(12):
            sets[len(sets)] = {x if chance.random() > 0.1 else 1000 + chance.randrange(10**6) for x in first}
    members = spark.createDataFrame([(i, 1) for i in sets], "id long, bucket long")
    contents = spark.createDataFrame([(i, list(x)) for i, x in sets.items()], "id long, items array<int>")
    out = {r.id: r.root for r in linking.classes(members, lambda wanted: contents.join(wanted, "id", "left_semi"), 0.8).collect()}
    links = [(i, j) for i, a in sets.items() for j, b in sets.items() if j < i and len(a & b) >= 0.8 * len(a | b)]
    assert links and out == {x: r for x, r in roots(links).items() if x != r}


def test_signatures_estimate_similarity():
    one, two = np.arange(100, dtype=np.uint64), np.arange(25, 125, dtype=np.uint64)
    rows = signatures([one, two, one, one[:0]], [np.ones(100)] * 3 + [np.ones(0)], 4000)
    assert abs((rows[0] == rows[1]).mean() - 0.6) < 0.03 and (rows[0] == rows[2]).all() and not rows[3].any()


def shingles(text):
    words = text.split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))}


def test_classes(spark):
    chance = random.Random(7)
    text = lambda n: [f"w{chance.randrange(3000)}" for _ in range(n)]
    rows = []
    for size in [1] * 30 + [2, 3, 5, 40]:
        first = text(120)
        for k in range(size):
            copy = list(first)
            for _ in range(2 * (k > 0)):
                copy[chance.randrange(len(copy))] = "changed"
            rows.append(" ".join(copy))
    rows += [rows[0], rows[40], "", "", "two words", "two words", "two other", "x " * 40000, None, None]
    chance.shuffle(rows)
    docs = spark.createDataFrame([(i, t, "x", "x") for i, t in enumerate(rows)] + [(0, rows[0], "x", "x")], "doc_id long, text string, id string, class_id string")
    out = near_duplicates.near_duplicate_classes(docs).collect()
    assert len(out) == len(rows) + 1
    found = {r.doc_id: r.class_id for r in out}
    sets = {i: shingles(t) for i, t in enumerate(rows) if t is not None}
    links = [(i, j) for i, a in sets.items() for j, b in sets.items() if j < i and len(a & b) >= 0.8 * len(a | b)]
    want = roots(links + [(i, i) for i in range(len(rows))])
    assert all(found[i] is None for i, t in enumerate(rows) if t is None)
    some = [i for i, t in enumerate(rows) if t is not None]
    assert len({(found[i], want[i]) for i in some}) == len({found[i] for i in some}) == len({want[i] for i in some})
    assert near_duplicates.near_duplicate_classes(docs.limit(0)).count() == 0
