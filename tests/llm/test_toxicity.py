"""Toxic passages: the scan against a brute-force version, and held-out accuracy on words made up for the test."""

import random

import numpy as np
import pytest

from vigil.llm import toxicity


def brute(weights):
    """The best stretch first, then the same on either side of it."""
    best = max(((sum(weights[i:j]), i - j, -i) for i in range(len(weights)) for j in range(i + 1, len(weights) + 1)), default=(0, 0, 0))
    if best[0] <= 1e-12:
        return []
    start, stop = -best[2], -best[2] - best[1]
    right = [(a + stop, b + stop, s) for a, b, s in brute(weights[stop:])]
    return [*brute(weights[:start]), (start, stop, best[0]), *right]


def test_stretches():
    chance = random.Random(1)
    for _ in range(300):
        weights = [chance.choice([-3, -2, -1, 1, 2, 3]) + chance.random() / 100 for _ in range(chance.randrange(25))]
        found = toxicity.stretches(np.array(weights))
        assert [f[:2] for f in found] == [f[:2] for f in brute(weights)]
        assert np.allclose([f[2] for f in found], [f[2] for f in brute(weights)])


@pytest.fixture(scope="module")
def rows():
    """Nonsense words; a family of them with one beginning stands for insults."""
    chance = random.Random(2)
    word = lambda: "".join(chance.choices("abcdeft", k=chance.randrange(2, 9)))
    out = []
    for i in range(1200):
        words, toxic = [word() for _ in range(chance.randrange(5, 120))], int(chance.random() < 0.2)
        for _ in range(4 * toxic):
            words.insert(chance.randrange(len(words)), "zonk" + word())
        out.append((i, " ".join(words).capitalize() + ".", toxic))
    return out


def test_held_out_accuracy(spark, rows):
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, y, 1) for i, _, y in rows] + [(None, 1, 1), (0, None, 1), (7777, 1, 1)], "doc_id long, toxic int, quality int")
    model = toxicity.fit(docs.where("doc_id % 4 != 0"), labels)
    held = spark.createDataFrame([(i, t) for i, t, _ in rows if i % 4 == 0] + [(9000, None), (9001, ""), (9002, "12 !"), (9003, "abc " * 50000 + "zonkab zonkef zonkad zonkcc zonkat")], "doc_id long, text string")
    found = {r.doc_id: r.found for r in held.select("doc_id", toxicity.toxicity("text", model).alias("found")).collect()}
    right = [(found[i].score >= 0.5) == bool(y) for i, _, y in rows if i % 4 == 0]
    assert sum(right) >= 0.98 * len(right)
    assert all(0 <= f.score <= 1 for f in found.values()) and found[9000] == found[9001] == found[9002] and found[9000].score < 0.5
    assert found[9003].passages[-1].start == 200000 and found[9003].passages[-1].stop == 200034
    texts = {i: t for i, t, _ in rows}
    cut = [texts[i][p.start : p.stop].lower() for i, f in found.items() if i < 9000 for p in f.passages if f.score > 0.9]
    assert cut and sum(c.startswith("zonk") for c in cut) > 0.9 * len(cut)


def test_few_labels(spark, rows):
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows[:20]] * 3, "doc_id long, text string")
    for labels, score in (([], 0), ([(1, 0)], 0), ([(1, 1)], 1)):
        model = toxicity.fit(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        found = docs.select(toxicity.toxicity("text", model).alias("found")).collect()
        assert len(found) == 60 and all(abs(r.found.score - score) < 0.01 and r.found.passages == [] for r in found)
    assert docs.limit(0).select(toxicity.toxicity("text", model)).collect() == []
