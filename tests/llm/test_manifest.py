"""The manifest's roots and proofs against a tree built in a plain loop."""

import random
from hashlib import sha256

import pytest

from vigil.llm import manifest


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """The root over a list of hashes, and for each the (left, right) hashes on its way up."""
    at, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for k, path in enumerate(paths):
            run = nodes[at[k] // 8 * 8 : at[k] // 8 * 8 + 8]
            path.append(("".join(run[: at[k] % 8]), "".join(run[at[k] % 8 + 1 :])))
            at[k] //= 8
        nodes = [h(*nodes[k : k + 8]) for k in range(0, len(nodes), 8)]
    return nodes[0], paths


def brute(rows):
    """rows: (group, key, hash). The row with its subroot, root and path."""
    groups = sorted({g for g, _, _ in rows}, key=lambda g: (g is not None, (g or "").encode()))
    trees = []
    for g in groups:
        leaves = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
        trees.append((leaves, *climb([r[2] for r in leaves])))
    root, upper = climb([t[1] for t in trees])
    return sorted((str(r), subroot, root, path + above) for (leaves, subroot, paths), above in zip(trees, upper, strict=True) for r, path in zip(leaves, paths, strict=True))


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 9, None: 1, "": 8, "é": 65, "zz": 700}, {f"g{k}": k % 3 + 1 for k in range(11)}])
def test_proofs(spark, sizes):
    chance = random.Random(5)
    rows = [(g, chance.choice([None, *range(3 * n)]), h(str((g, k)))) for g, n in sizes.items() for k in range(n)]
    rows.append(rows[-1])  # a repeated row is a leaf of its own
    chance.shuffle(rows)
    table = spark.createDataFrame([(*r, {"x": 1}, 2) for r in rows], "of string, key long, leaf string, row map<string,int>, rank int")
    found = manifest.proofs(table.repartition(5), "of", "key", "leaf")
    out = found.withColumns({"folded": manifest.folded("row.leaf", "path"), "changed": manifest.folded(manifest.digest("row.leaf"), "path")}).collect()
    assert sorted((str((r.row.of, r.row.key, r.row.leaf)), r.subroot, r.root, [tuple(p) for p in r.path]) for r in out) == brute(rows)
    assert all(r.folded == r.root != r.changed and r.row.row == {"x": 1} for r in out)


def test_records(spark):
    table = spark.createDataFrame([(1, "é", None), (None, "", "-")], "a long, b string, c string")
    assert [r[0] for r in table.select(manifest.record("a", "b", "c")).collect()] == [h("1:1", "2:é", "-"), h("-", "0:", "1:-")]


def test_no_rows(spark):
    none = spark.createDataFrame([], "g string, k long, leaf string")
    assert manifest.proofs(none, "g", "k", "leaf").collect() == []
