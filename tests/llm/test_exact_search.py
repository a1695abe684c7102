"""Exact search against a brute-force version on made-up vectors."""

import random

from vigil.llm import exact_search


def brute(vectors, queries, k):
    out = []
    for own in queries:
        q = vectors[own]
        scores = [(-sum(a * b for a, b in zip(q[1], v[1], strict=False)), v[0]) for i, v in enumerate(vectors) if i != own]
        out += [(q[0], rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_top_matches(spark, monkeypatch):
    monkeypatch.setattr(exact_search, "CANDIDATE_ROWS", 7)
    monkeypatch.setattr(exact_search, "QUERY_ROWS", 3)
    chance = random.Random(2)
    vectors = [(i // 2 if i < 8 else i, [chance.randrange(-2, 3) for _ in range(chance.choice([0, 3, 6]))]) for i in range(60)]
    vectors += [vectors[10], vectors[10]]  # repeated rows
    odd = [(None, [1, 2]), (99, None), (98, [1, None])]
    table = spark.createDataFrame([(i, v, "extra") for i, v in vectors + odd], "vec_id long, terms array<long>, score string").repartition(3)
    for k in (1, 5, 100):
        got = exact_search.top_matches(table, table.where("vec_id % 5 = 0"), k).collect()
        assert sorted(map(tuple, got)) == brute(vectors, [i for i, v in enumerate(vectors) if v[0] % 5 == 0], k)
    assert exact_search.top_matches(table.limit(0), table.limit(0)).count() == 0
