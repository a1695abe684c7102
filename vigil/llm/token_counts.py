"""Exact token counts, also of documents far too long to encode at once.

A long text is encoded in chunks that overlap. Two neighbouring chunks are spliced at a place in
their overlap where both start a token and where the vocabulary can never merge across: a visible
character followed by white space. Where an overlap has no such place it is widened, and where
even the whole chunk has none the chunk is doubled, so the count is always that of the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.tokens import WHITE, Encoder, encoder

#: Characters of a chunk, and of the overlap first tried.
CHUNK, OVERLAP = 1 << 15, 1 << 8
PLACE = re.compile(f"(?<=[^{WHITE}])(?=[{WHITE}])")


def spliced_ids(of: Encoder, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> np.ndarray:
    """The ids of ``text`` from overlapping chunks; the same as those of the whole text."""

    def encoded(start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        found = of.tokenizer.encode(text[start:stop], add_special_tokens=False)
        return np.array(found.ids, "<u4"), np.array([a for a, _ in found.offsets], np.int64) + start

    done, start, stop = [], 0, min(chunk, len(text))
    ids, at = encoded(start, stop)
    while stop < len(text):
        wide, place = overlap, None
        while place is None and wide < 2 * (stop - start):
            first = max(start + 1, stop - wide)
            shared = [m.start() for m in PLACE.finditer(text, first, stop)]
            place = max(shared, default=None)
            wide *= 2
        if place is None:
            stop = min(len(text), stop + max(chunk, stop - start))
            ids, at = encoded(start, stop)
            continue
        further = min(len(text), stop + chunk)
        next_ids, next_at = encoded(first, further)
        if place not in at or place not in next_at:
            raise ValueError(f"the tokenizer merges across white space at character {place}")
        done.append(ids[at < place])
        ids, at, start, stop = next_ids[next_at >= place], next_at[next_at >= place], place, further
    return np.concatenate([*done, ids])


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than ``limit`` tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``tokenizer`` is the path of a
    file of the ``tokenizers`` library that every executor can read. A null text counts as empty:
    0 bytes and 0 tokens. Repeated rows are counted each; an empty table gives an empty result.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = encoder(tokenizer)
        for batch in batches:
            for k in range(0, batch.num_rows, 512):
                part = batch.slice(k, 512)
                texts = [t or "" for t in part.column(1).to_pylist()]
                long = {i for i, t in enumerate(texts) if of.by_piece and len(t) > CHUNK}
                tokens = [len(x) // 4 for x in of.encode(["" if i in long else t for i, t in enumerate(texts)])]
                for i in long:
                    tokens[i] = len(spliced_ids(of, texts[i]))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), pa.array(tokens, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    rows = docs.select(F.col("doc_id").cast("long"), "text", size)
    return rows.mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
