"""Packing of documents into sequences of one length, with as little padding as possible.

Each task packs the documents it reads. It cuts what is longer than a sequence, and fills
sequences by minimum bin slack: the longest piece left is placed, then a subset-sum table, kept
as the bits of an integer, finds the multiset of remaining lengths that comes closest to the room
beside it. If a gap stays, a piece is cut to fill it. A task's last tokens go to sequences whose
lengths are powers of two, which need no padding either. Tasks need no word from each other, so
packing takes no shuffle.
"""

from __future__ import annotations

import os
from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.tokens import encoder

#: Tokens that a task holds at once, about 32 MB.
WINDOW = 1 << 23
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def closest_fill(lengths: list[int], counts: dict[int, int], room: int) -> dict[int, int]:
    """The multiset of ``lengths`` (ascending, each at most ``counts`` times) whose sum is closest to ``room``, never above."""
    reach, steps, within = 1, [], (1 << room + 1) - 1
    for length in reversed(lengths[: bisect_right(lengths, room)]):
        left, share = min(counts[length], room // length), 1
        while left:  # 1, 2, 4 ... copies: every count is a sum of some of them
            share = min(share, left)
            steps.append((length, share, reach))
            reach |= reach << share * length & within
            left, share = left - share, share * 2
        if reach >> room & 1:
            break
    best, used = reach.bit_length() - 1, defaultdict(int)
    for length, share, before in reversed(steps):
        if not before >> best & 1:
            used[length] += share
            best -= share * length
    return used


class Shelf:
    """Pieces that wait for a sequence, by length."""

    def __init__(self, size: int):
        self.size, self.tokens = size, 0
        self.pieces: dict[int, list[tuple]] = {}
        self.lengths: list[int] = []

    def put(self, piece: tuple) -> None:
        """``piece``: document, start, length."""
        if piece[2] not in self.pieces:
            self.pieces[piece[2]] = []
            insort(self.lengths, piece[2])
        self.pieces[piece[2]].append(piece)
        self.tokens += piece[2]

    def take(self, length: int) -> tuple:
        piece = self.pieces[length].pop()
        if not self.pieces[length]:
            del self.pieces[length]
            self.lengths.remove(length)
        self.tokens -= length
        return piece

    def cut(self, length: int) -> tuple:
        """The first ``length`` tokens of the longest piece; the rest goes back."""
        doc, start, whole = self.take(self.lengths[-1])
        if whole > length:
            self.put((doc, start + length, whole - length))
        return doc, start, min(length, whole)

    def full(self) -> list[tuple]:
        """The pieces of the next full sequence; at least that many tokens must wait."""
        out = [self.take(self.lengths[-1])]
        room = self.size - out[0][2]
        for length, n in closest_fill(self.lengths, {k: len(self.pieces[k]) for k in self.lengths[: bisect_right(self.lengths, room)]} if room else {}, room).items():
            out += [self.take(length) for _ in range(n)]
            room -= n * length
        while room:
            out.append(self.cut(room))
            room -= out[-1][2]
        return out

    def rest(self) -> Iterator[list[tuple]]:
        """What is left, in sequences whose lengths are powers of two."""
        while self.tokens:
            room, out = 1 << self.tokens.bit_length() - 1, []
            while room:
                out.append(self.cut(room))
                room -= out[-1][2]
            yield out


def pack(docs: DataFrame, tokenizer: str | None = None, size: int = 1024, end: int = 0) -> DataFrame:
    """The pieces of all documents with their places in sequences of ``size`` tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``tokenizer`` is the path of a
    file of the ``tokenizers`` library that every executor can read (by default
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names). Each document is its ids and then
    ``end``; a null text counts as empty, so it is one token. Every token lies in exactly one piece.
    Repeated rows are packed each; an empty table gives an empty result.

    Columns: ``doc_id``, ``start`` (tokens of the document before the piece), ``length``, ``ids``
    (little-endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset``, the
    place in the sequence. Sequences have ``size`` tokens but for a few at each task's end, whose
    lengths are smaller powers of two.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    last = end.to_bytes(4, "little")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, shelf, number = encoder(path), Shelf(size), TaskContext.get().partitionId() << 40
        waiting: list[list[tuple]] = []

        def rows() -> pa.RecordBatch:
            nonlocal number
            out = []
            for sequence in waiting:
                offset = 0
                for (doc_id, ids, first, n), start, length in sequence:
                    out.append((doc_id, start, length, ids[4 * (start - first) : 4 * (start - first + length)], n, number, offset))
                    offset += length
                number += 1
            waiting.clear()
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            return pa.RecordBatch.from_arrays([pa.array(x, pa.binary() if n == "ids" else pa.int64()) for n, x in zip(names, zip(*out, strict=True), strict=True)], names)

        for batch in batches:
            for k in range(0, batch.num_rows, 512):
                part = batch.slice(k, 512)
                for doc_id, ids in zip(part.column(0).to_pylist(), of.encode([t or "" for t in part.column(1).to_pylist()]), strict=True):
                    ids, n = ids + last, len(ids) // 4 + 1
                    waiting += [[((doc_id, ids, 0, n), start, size)] for start in range(0, n - size + 1, size)]
                    if rest := n % size:  # only the ids that still wait are kept, not the whole document's
                        shelf.put(((doc_id, ids[-4 * rest :], n - rest, n), n - rest, rest))
                if shelf.tokens >= WINDOW // 8:
                    while shelf.tokens >= WINDOW // 16:
                        waiting.append(shelf.full())
                if waiting:
                    yield rows()
        while shelf.tokens >= size:
            waiting.append(shelf.full())
        waiting += shelf.rest()
        if waiting:
            yield rows()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(packed, PIECES)
