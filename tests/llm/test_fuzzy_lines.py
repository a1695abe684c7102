"""Removal of similar lines against a brute-force version, on lines made up for the test."""

import random
import re

from tests.llm.test_near_duplicates import roots
from vigil.llm import fuzzy_lines


def brute(rows):
    lines = [(i, at, line) for i, text in rows if text is not None for at, line in enumerate(text.split("\n")) if re.search(r"\S", line)]
    texts = sorted({x[2] for x in lines})
    sets = [{t[k : k + 5] for k in range(len(t) - 4)} for t in texts]
    links = [(j, k) for k, b in enumerate(sets) for j, a in enumerate(sets[:k]) if a and len(a & b) >= 0.8 * len(a | b)]
    root = roots(links + [(k, k) for k in range(len(texts))])
    number, seen, gone = {t: k for k, t in enumerate(texts)}, set(), set()
    for i, at, line in sorted(lines):
        if root[number[line]] in seen:
            gone.add((i, at))
        seen.add(root[number[line]])
    return {i: None if t is None else "\n".join(x for at, x in enumerate(t.split("\n")) if (i, at) not in gone) for i, t in rows}


def test_similar_lines(spark):
    chance = random.Random(9)
    words = lambda n: ["".join(chance.choices("abcdefghijklmnop", k=chance.randrange(2, 9))) for _ in range(n)]
    known = [words(chance.choice([1, 3, 12, 40])) for _ in range(40)]
    rows = []
    for i in range(120):
        lines = []
        for _ in range(chance.randrange(6)):
            line = list(chance.choice(known)) if chance.random() < 0.6 else words(chance.randrange(1, 30))
            if chance.random() < 0.4:
                line[chance.randrange(len(line))] = "changed"
            lines.append(" ".join(line))
        rows.append((i, "\n".join(lines)))
    rows += [(500, None), (501, ""), (502, "\n\n"), (503, "z" * 50000 + "\nshort\nshort"), (504, "日本語の長い行がここにあります\r\n" * 2)]
    docs = spark.createDataFrame([(i, t, "x", [1], 7) for i, t in rows], "doc_id long, text string, line string, lines array<int>, row int")
    out = fuzzy_lines.without_repeated_lines(docs.repartition(4), "removed")
    assert out.columns == [*docs.columns, "removed"]
    found, want = {r.doc_id: r for r in out.collect()}, brute(rows)
    assert {i: r.text for i, r in found.items()} == want
    given = dict(rows)
    assert all(r.removed == given[i].count("\n") - r.text.count("\n") for i, r in found.items() if r.text)
    assert all(r.removed == given[i].count("\n") + 1 for i, r in found.items() if r.text == "" and given[i])
    assert found[3].line == "x" and found[3].lines == [1] and found[3].row == 7
    assert fuzzy_lines.without_repeated_lines(docs.limit(0)).count() == 0


def test_lines_without_spaces(spark):
    chance = random.Random(3)
    signs = lambda first, n: "".join(chr(first + chance.randrange(2000)) for _ in range(n))
    lines = [signs(0x4E00, 120) for _ in range(20)] + ["https://example.com/" + "".join(chance.choices("abcdef0123456789/", k=150)) for _ in range(20)]
    rows = [(k, line) for k, line in enumerate(lines)] + [(100 + k, "x" + line) for k, line in enumerate(lines)]
    out = fuzzy_lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in out} == brute(rows) == {k: line if k < 100 else "" for k, line in rows}


def test_long_lines_make_few_pairs(spark, monkeypatch):
    """Long lines of common short words share hardly a bucket by chance, and those with changed letters still do."""
    chance = random.Random(5)  # the words are made up for the test
    known = ["".join(chance.choices("aeinorst", k=chance.randrange(1, 10))) for _ in range(3000)]
    line = lambda: " ".join(chance.choice(known[:30] if chance.random() < 0.4 else known) for _ in range(60))
    lines = [line() for _ in range(600)]
    changed = [t[:40] + "X" + t[41:160] + "Y" + t[161:] for t in lines[:100]]
    met, likely = [], fuzzy_lines._likely
    monkeypatch.setattr(fuzzy_lines, "_likely", lambda pairs, *more: met.append(pairs.count()) or likely(pairs, *more))
    rows = list(enumerate(lines + changed))
    out = fuzzy_lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in out} == {k: t if k < 600 else "" for k, t in rows}
    assert met[0] < 130


def test_signing_is_compiled(spark):
    """The JVM only interprets methods of more than 8,000 bytes, which takes far longer."""
    lines = spark.createDataFrame([(1, "made up for the test " * 12)], "id long, line string")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else the code isn't known before the query runs
    try:
        plan = fuzzy_lines._signed(lines)._jdf.queryExecution().executedPlan()
        code = spark._jvm.org.apache.spark.sql.execution.debug.package.codegenString(plan)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    assert len(sizes) >= 4 and max(sizes) < 8000, sizes
