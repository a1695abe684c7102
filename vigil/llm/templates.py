"""Benchmark questions in a corpus, also when their numbers, names or units were changed.

Texts become templates: numbers, names and units give way to placeholders of their kind. Windows
of a template that also occur in a benchmark item are joined on their hash. Matches with the same
distance between document and item belong together, and count only if the values behind the
placeholders were replaced consistently: each name and unit of the item by one of the document, and
different ones by different ones. Numbers are free: equal ones can part and different ones coincide.

Items that are too short for a window, or have hardly a plain word, are looked for as they are: word by
word, from the start of a sentence to the end of one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.storage import settled

#: Words of a window, and those of them that must not be placeholders.
WINDOW, LITERAL = 8, 5
#: Share of an item's windows that a document must have.
SHARE = 0.5
#: Units of measure and of money, in the forms in which texts write them.
UNITS = (
    "mm cm m km in ft yd mi mg g kg t oz lb lbs ml cl l s sec min h hr hrs kb mb gb tb w kw v hz "
    "inch inches foot feet yard yards mile miles meter meters metre metres kilometer kilometers kilometre kilometres "
    "gram grams kilogram kilograms ounce ounces pound pounds ton tons liter liters litre litres gallon gallons "
    "second seconds minute minutes hour hours day days week weeks month months year years "
    "cent cents dollar dollars euro euros percent degree degrees usd eur gbp"
)
UNIT_WORDS = frozenset(UNITS.split())
#: Words that often start a sentence and are no names.
STARTERS = frozenset(
    "a after all an and are as at because before both but by can did do does during each every find for from had has have he her his how i if in is it "
    "its many most my no not of on one or our she since so some that the their then there these they this those to two under was we were what when where "
    "which while who why with you your".split()
)
#: A unit's number follows from the number before it: 1 day, 2 days.
SINGULAR = {"inches": "inch", "feet": "foot"} | {u: u[:-1] for u in UNIT_WORDS if len(u) > 2 and u[-1] == "s" and u[:-1] in UNIT_WORDS}
TOKEN = re.compile(r"\d+(?:[.,:/]\d+)*|[^\W\d_]+(?:['’][^\W\d_]+)*|[$€£¥%°]|[.!?\n]")
#: Bits of the filter that keeps windows without a match from leaving their task: 1 MB.
FILTER_BITS = 1 << 23
_MIX = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """The code and the kind of each word."""

    def __init__(self, remembered: int = 500_000):
        self.known: dict[str, tuple[int, int]] = {}
        self.remembered = remembered

    def look_up(self, word: str) -> tuple[int, int]:
        """Kinds: 0 a plain word, 1 a number, 2 a unit (after a number), 3 a capitalised word, 4 the end of a sentence, 5 a capitalised word that starts sentences."""
        code = xxhash.xxh64_intdigest(SINGULAR.get(word.lower(), word.lower()))
        if word in ".!?\n":
            kind = 4
        elif word[0].isdigit():
            kind = 1
        elif word.lower() in UNIT_WORDS or not word[0].isalpha():
            kind = 2
        else:
            kind = 0 if not word[0].isupper() or word.isupper() else 5 if word.lower() in STARTERS else 3
        if len(self.known) > self.remembered:
            self.known.clear()
        self.known[word] = code, kind
        return code, kind


def template(words: Words, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The template of a text, as one code for each word, the codes of the values behind placeholders (0: none), and which words are plain.

    Also the codes of the words themselves, and the number of words before each start of a sentence and the end of the text.

    Codes of numbers are odd, those of names and units even. A capitalised word at the start of a
    sentence may be a name or not: it gets a placeholder, but counts as plain.
    """
    found = TOKEN.findall(text)
    known = words.known
    both = [known.get(w) or words.look_up(w) for w in found]
    codes, kinds = np.array([c for c, _ in both], np.uint64), np.array([k for _, k in both], np.int8)
    before = np.concatenate([[4], kinds[:-1]]).astype(np.int8)
    number = kinds == 1
    unit = (kinds == 2) & ((before == 1) | np.append(number[1:], False))
    inside = ((kinds == 3) | (kinds == 5)) & (before != 4)
    name = (kinds == 3) | inside
    slots = np.where(number, codes | np.uint64(1), np.where(unit | name, codes & ~np.uint64(1), np.uint64(0)))
    out = np.where(number, np.uint64(1), np.where(unit, np.uint64(2), np.where(name, np.uint64(3), codes)))
    words_only = kinds != 4
    bounds = np.unique(np.concatenate([[0], np.cumsum(words_only)[~words_only], [words_only.sum()]]))
    return out[words_only], slots[words_only], ~(number | unit | inside)[words_only], codes[words_only], bounds


def _mixed(codes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` codes."""
    n = max(len(codes) - length + 1, 0)
    hashed = np.zeros(n, np.uint64)
    for k in range(length):
        hashed = (hashed ^ codes[k : k + n]) * _MIX
        hashed ^= hashed >> np.uint64(29)
    return hashed


def whole_sentences(codes: np.ndarray, bounds: np.ndarray, lengths: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of these lengths that start and end with sentences, and where they start."""
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for length in lengths:
        at = np.intersect1d(bounds, bounds - length, assume_unique=True).astype(np.int64)
        if len(at):
            found.append((_mixed(codes, length)[at] ^ np.uint64(length), at))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def windows(codes: np.ndarray, plain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows with enough plain words, and where they start."""
    if len(codes) < WINDOW:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashed = _mixed(codes, WINDOW)
    before = np.concatenate([[0], np.cumsum(plain)])
    at = np.flatnonzero(before[WINDOW:] - before[:-WINDOW] >= LITERAL)
    return hashed[at], at


def _template_windows(texts: DataFrame, prefix: str, wanted: bytes | None, lengths: list[int] | None = None) -> DataFrame:
    """A row for each window: ``id``, where it ``start``s, its ``hash`` and ``slots``; ``windows`` of the text.

    ``wanted`` is a filter as :func:`_filter` makes it; windows that it rules out are left out. ``lengths`` are those of items
    that are looked for as they are (``whole``); without it, the texts are the items, and those without a window get a row of this kind.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, bits = Words(), None if wanted is None else np.frombuffer(wanted, np.uint8)
        for batch in batches:
            out = []
            for k, text in enumerate(batch.column(1).to_pylist()):
                codes, slots, plain, literal, bounds = template(words, text)
                hashed, at = windows(codes, plain)
                n, first = len(at), len(at)
                sizes = lengths if lengths is not None else [len(literal)] if not n and len(literal) else []
                if sizes:
                    runs, starts = whole_sentences(literal, bounds if lengths is not None else np.array([0, len(literal)]), sizes)
                    hashed, at = np.concatenate([hashed, runs]), np.concatenate([at, starts])
                whole = np.arange(len(at)) >= first
                if bits is not None:
                    place = hashed % np.uint64(FILTER_BITS)
                    keep = bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1
                    hashed, at, whole = hashed[keep], at[keep], whole[keep]
                if len(at):
                    behind = np.append(slots, np.zeros(WINDOW, np.uint64))[at[:, None] + np.arange(WINDOW)]
                    behind[whole] = 0
                    sizes = np.where(whole, len(literal) if lengths is None else 1, 0)
                    out.append((np.full(len(at), k), at, hashed.view(np.int64), behind.view(np.int64), np.full(len(at), max(n, 1)), sizes))
            if out:
                row, at, hashed, slots, n, whole = (np.concatenate(x) for x in zip(*out, strict=True))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * WINDOW, pa.int32()), pa.array(slots.reshape(-1)))
                columns = [batch.column(0).take(pa.array(row)), pa.array(at.astype(np.int32)), pa.array(hashed), lists, pa.array(n.astype(np.int32)), pa.array(whole.astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "start", "hash", "slots", "windows", "whole"])

    names = {x: f"{prefix}_{x}" for x in ("id", "start", "slots", "windows", "whole")}
    kind = texts.schema[0].dataType.simpleString()
    return texts.mapInArrow(cut, f"id {kind}, start int, hash long, slots array<long>, windows int, whole int").withColumnsRenamed(names)


def _filter(found: DataFrame) -> bytes:
    """A bit for each window hash, modulo the number of bits: all windows of a benchmark in one megabyte."""
    place = F.expr(f"CAST((CASE WHEN hash < 0 THEN 18446744073709551616 ELSE 0 END + CAST(hash AS DECIMAL(20, 0))) % {FILTER_BITS} AS BIGINT)")
    size = 1 << 15  # bits that Spark's bitmaps have; tasks fill them, and at most 256 reach the driver
    parts = found.groupBy(F.floor(place / size).alias("part")).agg(F.bitmap_construct_agg(place % size).alias("bits")).collect()
    bits = np.zeros((FILTER_BITS // size, size // 8), np.uint8)
    for r in parts:
        bits[r.part] = np.frombuffer(r.bits, np.uint8)
    return bits.tobytes()


def leaks(docs: DataFrame, benchmark: DataFrame, share: float = SHARE) -> DataFrame:
    """Documents that hold benchmark items: ``id``, ``item_id``, ``share`` of the item's windows found, ``changed``.

    The first column of ``docs`` and of ``benchmark`` is an id and the second the text. A pair is
    a leak if the document has at least ``share`` of the item's windows with consistent values;
    ``changed`` says whether values differ from the item's. Items under eight words or with hardly any plain word
    match where they stand unchanged, as whole sentences. Null texts and those without a word match nothing. Repeated
    ids count as one document.
    """
    given, against = (df.select(F.col(df.columns[0]).alias("id"), F.col(df.columns[1]).alias("text")).where("text IS NOT NULL") for df in (docs, benchmark))
    items = settled(_template_windows(against, "item", None), "benchmark-windows")
    lengths = sorted(r.item_whole for r in items.where("item_whole > 0").select("item_whole").distinct().collect())
    found = _template_windows(given, "doc", _filter(items), lengths).join(items, "hash").where("(doc_whole > 0) = (item_whole > 0)")
    slots = F.filter(F.arrays_zip(F.col("item_slots").alias("of"), F.col("doc_slots").alias("by")), lambda p: p["of"] != 0)
    aligned = found.groupBy("doc_id", "item_id", (F.col("doc_start") - F.col("item_start")).alias("distance")).agg(
        F.collect_set("item_start").alias("starts"), F.array_distinct(F.flatten(F.collect_set(slots))).alias("values"), F.max("item_windows").alias("windows")
    )
    named = "filter(values, v -> v.of % 2 = 0)"
    one_to_one = " AND ".join(f"size(array_distinct(transform({named}, v -> v.{side}))) = size({named})" for side in ("of", "by"))
    whole = aligned.where(one_to_one).groupBy("doc_id", "item_id").agg(
        (F.size(F.array_distinct(F.flatten(F.collect_list("starts")))) / F.max("windows")).alias("share"),
        F.max(F.exists("values", lambda v: v["of"] != v["by"])).alias("changed"),
    )
    return whole.where(F.col("share") >= share).withColumnRenamed("doc_id", "id")
