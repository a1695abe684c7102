"""Classes of nearly equal documents, by ProbMinHash.

Equal texts are handled once. Signatures over five-word shingles put texts into buckets, one for each
band; pairs from the buckets are verified with the exact Jaccard similarity of their shingles, and
linked texts make a class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.linking import classes
from vigil.llm.shingles import WORDS, WordHashes, mix, sequences, signatures
from vigil.llm.storage import discard, settled

#: A pair of texts with a similarity of 0.8 shares a band with a chance of 99.96 %.
BANDS, ROWS = 20, 5
SIMILARITY = 0.8


def _buckets(texts: DataFrame) -> DataFrame:
    """``id`` and ``bucket``: a row for each band of each text that has words."""

    def banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                part = batch.slice(k, 256)
                found = [np.unique(sequences(words.of(t.split()), WORDS), return_counts=True) for t in part.column(1).to_pylist()]
                rows = signatures([s for s, _ in found], [c for _, c in found], BANDS * ROWS).reshape(len(found), BANDS, ROWS)
                bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(found), BANDS)) + np.uint64(1)
                for row in range(ROWS):
                    bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, row])
                some = np.flatnonzero([len(s) > 0 for s, _ in found])
                ids = part.column(0).to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids[some], BANDS)), pa.array(bands[some].reshape(-1).view(np.int64))], ["id", "bucket"])

    return texts.mapInArrow(banded, "id long, bucket long")


def _shingles(texts: DataFrame) -> DataFrame:
    """``id`` and ``items``: the distinct shingles of each text, as 32-bit hashes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                part = batch.slice(k, 256)
                sets = [np.unique(sequences(words.of(t.split()), WORDS).astype(np.uint32)) for t in part.column(1).to_pylist()]
                ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).view(np.int32)))], ["id", "items"])

    return texts.mapInArrow(cut, "id long, items array<int>")


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``text_id`` (a hash of its text) and ``class_id``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``class_id`` is the ``text_id``
    of one text of the class. Equal texts are always in one class, also texts without a word; a text
    of fewer than five words is one shingle. Null texts belong to no class: ``class_id`` is null.
    """
    texts = docs.select(F.xxhash64("text").alias("id"), "text").where("text IS NOT NULL")
    once = texts.groupBy("id").agg(F.first("text").alias("text"))  # copies meet in their tasks before they are shuffled

    def contents(wanted: DataFrame) -> DataFrame:
        return _shingles(once.join(wanted.hint("shuffle_hash"), "id", "left_semi"))

    buckets = settled(_buckets(texts).distinct(), "buckets")
    found = classes(buckets, contents, similarity)
    discard(buckets)
    rows = docs.select("doc_id", F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("text_id"))
    return rows.join(found, F.col("text_id") == F.col("id"), "left").select("doc_id", "text_id", F.coalesce("root", "text_id").alias("class_id"))
