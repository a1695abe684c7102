"""Passages that repeat word for word in a corpus, found by seed and extend.

A window is 20 words in a row. Every window has a seed: the five words with the lowest hash in it
(winnowing), which neighbouring windows mostly share. Documents are joined on their seeds, and only
seeds that occur more than once are extended to both sides, over all windows that they stand for.
Where such a stretch is the same as an earlier one, all its windows repeat; only the first of
equal stretches is compared window by window with the others. Overlapping repeated windows make one
maximal repeat.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.shingles import WordHashes, mix, sequences
from vigil.llm.storage import discard, settled

#: Words of a window, the shortest repeat, and of a seed; the first is a multiple of the second.
LENGTH, SEED = 20, 5
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def seeds(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all runs of :data:`SEED` words, and for each window where its seed starts."""
    hashed = sequences(words, SEED)
    n = len(words) - LENGTH + 1
    lowest, at = hashed[:n].copy(), np.zeros(n, np.int64)
    for k in range(1, LENGTH - SEED + 1):
        lower = hashed[k : k + n] < lowest
        lowest[lower] = hashed[k : k + n][lower]
        at[lower] = k
    return hashed, at + np.arange(n)


def windows(hashed: np.ndarray) -> np.ndarray:
    """The hash of every window, from the hashes of the seed-long parts that make it up."""
    n = len(hashed) - LENGTH + SEED
    out = np.zeros(n, np.uint64)
    for k in range(0, LENGTH, SEED):
        out = mix(out * np.uint64(31) + hashed[k : k + n])
    return out


def _seeds(texts: DataFrame) -> DataFrame:
    """``seed`` (its hash), ``document`` and ``at`` for all seeds of all texts."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            out = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
            for k, text in enumerate(batch.column(1).to_pylist()):
                words = hashes.of(WORD.findall(text))
                if len(words) >= LENGTH:
                    hashed, at = seeds(words)
                    at = np.unique(at)
                    out.append((np.full(len(at), k), hashed[at], at))
            row, hashed, at = (np.concatenate(x) for x in zip(*out, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(hashed.view(np.int64)), batch.column(0).take(pa.array(row)), pa.array(at.astype(np.int32))], ["seed", "document", "at"])

    return texts.select("document", "text").mapInArrow(found, "seed long, document long, at int")


def _stretches(texts: DataFrame) -> DataFrame:
    """``stretch`` (its hash), ``doc_id``, ``document``, ``start`` and ``windows`` (their hashes) around each seed in ``seeds``."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            out = []
            for k, text in enumerate(batch.column(2).to_pylist()):
                hashed, at = seeds(hashes.of(WORD.findall(text)))
                every = windows(hashed)
                first = np.flatnonzero(np.diff(at, prepend=-1))
                length = np.diff(first, append=len(at))
                place = np.arange(len(at)) - np.repeat(first, length)
                stretch = np.add.reduceat(mix(every + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), first)
                wanted = np.isin(at[first], batch.column(3)[k].values.to_numpy())
                out.append((np.full(wanted.sum(), k), stretch[wanted], first[wanted], length[wanted], every[np.repeat(wanted, length)]))
            if out:
                row, stretch, start, length, every = (np.concatenate(x) for x in zip(*out, strict=True))
                lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *length]).astype(np.int32)), pa.array(every.view(np.int64)))
                row = pa.array(row)
                columns = [pa.array(stretch.view(np.int64)), batch.column(0).take(row), batch.column(1).take(row), pa.array(start.astype(np.int32)), lists]
                yield pa.RecordBatch.from_arrays(columns, ["stretch", "doc_id", "document", "start", "windows"])

    return texts.mapInArrow(found, "stretch long, doc_id long, document long, start int, windows array<long>")


def repeated_windows(texts: DataFrame) -> DataFrame:
    """``document`` and ``repeats``: where windows start whose words also start earlier (``start``, and how ``many`` in a row)."""
    all_seeds = settled(_seeds(texts), "seeds")
    shared = all_seeds.groupBy("seed").agg(F.count("*").alias("n")).where("n > 1").select("seed")
    wanted = all_seeds.join(shared, "seed").groupBy("document").agg(F.collect_set("at").alias("seeds"))
    around = texts.join(wanted.hint("shuffle_hash"), "document").select("doc_id", "document", "text", "seeds")
    stretches = settled(_stretches(around), "stretches")
    discard(all_seeds)
    place = F.struct("doc_id", "document", "start")
    first = settled(stretches.groupBy("stretch").agg(F.min(place).alias("first"), F.first("windows").alias("windows"), F.count("*").alias("n")), "first-stretches")
    again = stretches.select("stretch", "doc_id", "document", "start", F.size("windows").alias("many")).join(first.where("n > 1").select("stretch", "first"), "stretch")
    whole = again.where(place > F.col("first")).select("document", "start", "many")
    single = first.select("first.*", F.posexplode("windows").alias("k", "window")).select("window", "doc_id", "document", (F.col("start") + F.col("k")).alias("start"))
    earliest = single.groupBy("window").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").select("window", "first")
    later = single.join(earliest, "window").where(place > F.col("first")).select("document", "start", F.lit(1).alias("many"))
    found = settled(whole.union(later).groupBy("document").agg(F.collect_set(F.struct("start", "many")).alias("repeats")), "repeats")
    discard(stretches)
    discard(first)
    return found


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every document without the words of passages that start earlier in the corpus.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Words are parted by ASCII white
    space. A window is a repeat if the same words also start in a document with a smaller id, or
    earlier in the same document. Rows that agree in id and text count as one document; rows that
    agree in id only are taken in the order of a hash of their texts. Windows are judged on the given
    texts, not on what is left of them.

    Columns: ``doc_id``, ``n_words``, ``text`` (the words left, joined by single spaces) and
    ``repeats``, the maximal repeats as word positions (``start``, ``stop``). A null text counts as empty.
    """
    key = F.xxhash64("doc_id", "text").alias("document")
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).select("doc_id", key, "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, left, spans = [], [], []
            for text, given in zip(batch.column(1).to_pylist(), batch.column(2), strict=True):
                words = WORD.findall(text)
                edges = np.zeros(len(words) + 1, np.int64)
                if given.is_valid:
                    start, many = (given.values.field(x).to_numpy() for x in ("start", "many"))
                    np.add.at(edges, start, 1)
                    np.add.at(edges, start + many + LENGTH - 1, -1)
                turns = np.flatnonzero(np.diff(np.cumsum(edges) > 0, prepend=False)).tolist()
                repeats = list(zip(turns[::2], turns[1::2], strict=True))
                kept, end = [], 0
                for a, b in repeats:
                    kept += words[end:a]
                    end = b
                counts.append(len(words))
                left.append(" ".join(kept + words[end:]))
                spans.append([{"start": a, "stop": b} for a, b in repeats])
            places = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(left, pa.string()), pa.array(spans, places)], ["doc_id", "n_words", "text", "repeats"])

    joined = texts.join(repeated_windows(texts).hint("shuffle_hash"), "document", "left").select("doc_id", "text", "repeats")
    return joined.mapInArrow(cut, "doc_id long, n_words long, text string, repeats array<struct<start int, stop int>>")
