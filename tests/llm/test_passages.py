"""Repeated passages against a brute-force version, on texts made up for the test."""

import random
import re

from pyspark.sql import functions as F

from vigil.llm import passages


def brute(rows):
    """``rows``: id, hash of id and text, text."""
    words = [((i is not None, i or 0, h), re.findall(r"[^\x20\x09-\x0D]+", t or ""), i) for i, h, t in rows]
    first = {}
    for order, w, _ in words:
        for k in range(len(w) - 19):
            run = tuple(w[k : k + 20])
            first[run] = min(first.get(run, (*order, k)), (*order, k))
    out = []
    for order, w, i in words:
        gone = {p for k in range(len(w) - 19) if first[tuple(w[k : k + 20])] < (*order, k) for p in range(k, k + 20)}
        out.append((i, len(w), len(gone), " ".join(x for p, x in enumerate(w) if p not in gone)))
    return sorted(out, key=str)


def test_without_repeats(spark):
    chance = random.Random(3)
    some = lambda n: [chance.choice("abcdefgh") * chance.randrange(1, 3) for _ in range(n)]
    shared = [some(n) for n in (19, 20, 21, 45, 300)]
    rows = []
    for i in range(80):
        parts = [some(chance.randrange(30))]
        for _ in range(chance.randrange(4)):
            whole = chance.choice(shared)
            cut = chance.randrange(len(whole) // 2)
            parts += [whole[cut:] if chance.random() < 0.3 else whole, some(chance.randrange(6))]
        rows.append((i, chance.choice([" ", "\n", "\x0b "]).join(x for p in parts for x in p)))
    rows += [(5, rows[5][1]), (6, rows[9][1]), (None, rows[10][1]), (200, None), (201, ""), (202, "a\xa0b c"), (203, "ab " * 5000)]
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, hash int, starts string").repartition(5)
    out = passages.without_repeats(table).collect()
    assert sorted([(r.doc_id, r.n_words, sum(x.stop - x.start for x in r.repeats), r.text) for r in out], key=str) == brute(table.select("doc_id", F.xxhash64("doc_id", F.coalesce("text", F.lit(""))), "text").collect())
    assert all(x.stop - x.start >= 20 for r in out for x in r.repeats)
    assert passages.without_repeats(table.limit(0)).count() == 0
