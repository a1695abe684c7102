"""The conversation trie against one built in a plain loop, on turns made up for the test."""

import random
from hashlib import sha256

from vigil.llm import prefix_trie


def brute(rows, more=()):
    talks = {c: [] for c in [*more, *(r[0] for r in rows)] if c is not None}
    for c, turn, role, text in rows:
        if c is not None:
            talks[c].append(((turn is not None, turn or 0), role or "", text or ""))
    talks = {c: [t[1:] for t in sorted(turns)] for c, turns in talks.items()}
    nodes = {}
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(c)
    out, total = [], {}
    for node in sorted(nodes, key=len, reverse=True):
        kids = [total[k] for k in nodes if len(k) == len(node) + 1 and k[:-1] == node]
        own = (len(nodes[node]) - 1) * len(node[-1][1]) if node else 0
        total[node] = (sum(k[0] for k in kids) or 1, own + sum(k[1] for k in kids))
        ends = sorted(c for c in nodes[node] if len(talks[c]) == len(node))
        parent = min(nodes[node[:-1]]) if node else None
        out.append((min(nodes[node]), len(node), parent, len(nodes[node]), len(kids), *total[node], sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(out, key=str)


def check(spark, rows, more=()):
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn int, role string, text string, id string, depth int")
    also = spark.createDataFrame([(c,) for c in more], "conv_id long") if more else None
    found = prefix_trie.prefix_trie(turns.repartition(3), also)
    assert sorted(map(tuple, found.collect()), key=str) == brute(rows, more)


def test_trie(spark):
    chance = random.Random(8)
    rows = []
    for c in range(60):
        for turn in range(chance.randrange(1, 7)):
            rows.append((c, turn, "user" if turn % 2 == 0 else "assistant", "é\U0001f600 " * chance.choice([1, 1, 1, 2]) if turn < 4 else str(chance.random())))
    rows += [(70, None, None, "late"), (70, 3, "user", None), (70, 3, "user", None), (70, 3, "a", "z"), (None, 1, "user", "nobody's")]
    rows += [(c, turn, "user", f"turn {turn}") for c, n in ((80, 70), (81, 40), (82, 41)) for turn in range(n)]
    check(spark, rows, [5, 90, 91, None])


def test_small_tries(spark):
    check(spark, [(3, 1, "user", "alone")])
    check(spark, [(3, 1, "user", "alone")], [1])
    assert prefix_trie.prefix_trie(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).collect() == []


def test_long_conversations_are_keyed_in_parts(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "CHUNK", 3)
    check(spark, [(c, t, "user", str(t if t < 8 else t * (c % 3))) for c in range(9) for t in range(11)])
