"""Removal of lines that nearly repeat an earlier one, in DataFrame functions only.

Lines get MinHash signatures, which put similar lines into common buckets: over the words of long lines, and over all
character shingles of short lines and those without spaces. Pairs from the buckets whose signatures are not too far apart are verified
with the exact Jaccard similarity of the same shingles, union-find joins the linked lines to components, and the earliest line of
each component stays.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.linking import classes
from vigil.llm.storage import discard, settled

#: Characters of a shingle.
SHINGLE = 5
#: Two lines with a similarity of 0.8 share one of the bands with a chance of 99.8 %. Bands of words have one place less.
BANDS, ROWS = 12, 4
SIMILARITY = 0.8
#: Lines of fewer words than the second number are signed by shingles, those of at least the first by words.
WORDS = 24, 32
#: The same for the characters of a line for each of its words: above the first number by shingles, up to the second by words.
LETTERS = 10, 12
#: A change in a word counts for the whole word, so that two lines can be less similar in words than in shingles.
WORDS_LESS = 0.1
#: Sketches compare two lines so cheaply that all pairs of buckets up to this size are looked at.
ALL_PAIRS = 256
#: Columns for the hashes of shingles that are worked on together.
HASHES = [f"shingle_{k}" for k in range(16)]


def _coded(lines: DataFrame) -> DataFrame:
    """``id``, ``coded`` and ``last``, the place of the last shingle. With four bytes for every character, shingles are found without reading the line from its start."""
    coded = lines.select("id", F.encode("line", "UTF-32").alias("coded"))
    return coded.withColumn("last", F.octet_length("coded") - 4 * SHINGLE + 1).where("last > 0")


def _hashed(lines: DataFrame) -> DataFrame:
    """``id`` and sixteen columns with hashes of successive shingles. A line's last row repeats its last shingle."""
    rows = _coded(lines).select("id", "coded", "last", F.explode(F.sequence(F.lit(1), F.col("last"), F.lit(4 * len(HASHES)))).alias("start"))
    at = lambda k: F.least(F.col("start") + 4 * k, F.col("last"))
    return rows.select("id", *(F.hash(F.substring("coded", at(k), F.lit(4 * SHINGLE))).alias(name) for k, name in enumerate(HASHES)))


def _hashed_words(lines: DataFrame) -> DataFrame:
    """``id`` and the hash of each of its ``words``. Short words are too common alone, so they count with the next one."""
    rows = lines.select("id", "words", F.posexplode("words").alias("at", "word"))
    return rows.select("id", F.hash("word", F.when(F.octet_length("word") <= SHINGLE, F.get("words", F.col("at") + 1))).alias("word"))


def _lines(docs: DataFrame) -> DataFrame:
    """A row for each line that isn't blank: ``of_doc``, ``of_text``, ``at``, ``id`` (a hash of the line) and ``line``."""
    lines = docs.select(F.col("doc_id").alias("of_doc"), F.xxhash64("text").alias("of_text"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
    return lines.where(F.col("line").rlike(r"\S")).withColumn("id", F.xxhash64("line"))


def _signed(lines: DataFrame) -> DataFrame:
    """``id``, ``buckets`` (one for each band of the signature) and ``sketch``, a bit of each of its places.

    Lines of many words are signed by their words, which are far fewer than their shingles; short lines and those with few
    spaces by their shingles. Lines near the border are signed both ways, so that similar lines always have a way in common.
    """
    lines = lines.select("id", "line", F.split("line", " ").alias("words"))
    n, length = F.size("words"), F.length("line")
    by_words = _hashed_words(lines.where((n >= WORDS[0]) & (length <= LETTERS[1] * n)))
    by_shingles = _hashed(lines.where((n < WORDS[1]) | (length > LETTERS[0] * n)))
    return _signatures(by_words, ["word"], ROWS - 1).union(_signatures(by_shingles, HASHES, ROWS))


def _signatures(hashed: DataFrame, hashes: list[str], rows: int) -> DataFrame:
    """MinHash signatures of the ids' ``hashes``, with ``rows`` places for a band.

    A place holds the element whose hash is nearest to the place's own pattern. The patterns are spread evenly, those of
    a band furthest apart, so that one hash an element serves all places.
    """
    places = BANDS * ROWS
    patterns = [(k * 2**32 // places + k * 0x9E3779B1 % 2**26) % 2**32 - 2**31 for k in range(places)]
    near = lambda pattern: reduce(F.least, [F.col(h).bitwiseXOR(F.lit(pattern)) for h in hashes])
    least = [F.min(near(pattern)).alias(f"least_{k}") for k, pattern in enumerate(patterns)]
    bands = [F.xxhash64(F.lit(f"{hashes[0]} {k}"), *(f"least_{k + BANDS * row}" for row in range(rows))) for k in range(BANDS)]
    # Each place gives another of its low bits. One shift for sixteen places keeps the generated method small enough to be compiled.
    bits = [F.col(f"least_{k}").bitwiseAND(F.lit(1 << k % 16)) for k in range(places)]
    words = [F.shiftleft(reduce(Column.bitwiseOR, bits[k : k + 16]).cast("long"), k) for k in range(0, places, 16)]
    return hashed.groupBy("id").agg(*least).select("id", F.array(*bands).alias("buckets"), reduce(Column.bitwiseOR, words).alias("sketch"))


def _likely(pairs: DataFrame, signed: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose sketches differ in no more bits than those of lines with the given similarity do.

    A bit differs with a chance of half the dissimilarity, be it that of shingles or of words. The limit is 4.5 standard deviations above the
    expected number, which fewer than one such pair in ten thousand exceeds.
    """
    places, chance = BANDS * ROWS, (1 - similarity + WORDS_LESS) / 2
    limit = math.ceil(places * chance + 4.5 * math.sqrt(places * chance * (1 - chance)))
    a, b = (signed.select(F.col("id").alias(x), F.col("sketch").alias(f"{x}_sketch")) for x in "ab")
    return pairs.join(a, "a").join(b, "b").where(F.bit_count(F.col("a_sketch").bitwiseXOR(F.col("b_sketch"))) <= limit).select("a", "b").distinct()


def repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The lines to remove: ``of_doc``, ``of_text`` (a hash of the text) and ``lines``, their positions from 0.

    Of every component of similar lines, the one in the document with the smallest id stays, and
    there the first. A row for each document that loses a line.
    """
    lines = _lines(docs.select("doc_id", "text"))
    once = lines.groupBy("id").agg(F.first("line").alias("line"))  # copies meet in their tasks before they are shuffled

    signed = settled(_signed(lines), "signatures")

    def contents(wanted: DataFrame) -> DataFrame:
        rows = _hashed(once.join(wanted.hint("shuffle_hash"), "id", "left_semi"))
        return rows.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list(F.array(*HASHES)))).alias("items"))

    buckets = signed.select("id", F.explode("buckets").alias("bucket"))

    def likely(pairs: DataFrame) -> DataFrame:
        kept = settled(_likely(pairs, signed, similarity), "likely-pairs")
        discard(signed)
        return kept

    roots = classes(buckets, contents, similarity, likely, ALL_PAIRS)
    places = settled(lines.drop("line").join(roots, "id", "left").select("of_doc", "of_text", "at", F.coalesce("root", "id").alias("root")), "places")
    discard(roots)
    first = places.groupBy("root").agg(F.min(F.struct("of_doc", "of_text", "at")).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = places.join(first, "root").where(F.struct("of_doc", "of_text", "at") > F.col("first"))
    return later.groupBy("of_doc", "of_text").agg(F.collect_set("at").alias("lines"))


def without_repeated_lines(docs: DataFrame, counted: str | None = None) -> DataFrame:
    """``docs`` with the lines removed that are similar to an earlier one in the corpus.

    ``docs`` has ``doc_id``, ``text`` and any other columns, which stay as they are. ``counted`` names a new
    column for the number of lines removed. Lines of fewer than five characters are similar only if they are equal. Blank lines stay, as do null
    texts. A document can lose all its lines; its text is then empty. Rows that agree in id and
    text count as one document.
    """
    row, removed = F.struct("*"), repeated_lines(docs)
    whole = docs.select(row.alias("row"), F.col("doc_id").alias("doc"), F.xxhash64("text").alias("text_hash"))
    joined = whole.join(removed, F.col("doc").eqNullSafe(F.col("of_doc")) & (F.col("text_hash") == F.col("of_text")), "left")
    joined = joined.withColumn("all_lines", F.when(F.col("lines").isNotNull(), F.split("row.text", "\n")))
    stay = F.array_except(F.sequence(F.lit(0), F.size("all_lines") - 1), F.col("lines"))
    left = F.array_join(F.transform(stay, lambda k: F.col("all_lines")[k]), "\n")
    text = F.when(F.col("lines").isNull(), F.col("row.text")).otherwise(left)
    extra = [] if counted is None else [F.coalesce(F.size("lines"), F.lit(0)).alias(counted)]
    return joined.select(F.col("row").withField("text", text).alias("row"), *extra).select("row.*", *([] if counted is None else [counted]))
