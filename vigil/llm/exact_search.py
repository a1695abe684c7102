"""Exact search for the vectors with the highest inner products, term by term.

Vectors are rows of integer term weights. Both sides are packed into blocks of a bounded size. A
task takes one block of queries and one of candidates; for each term it scatters the products of
the queries' weights with the term's postings into an array of scores, and then selects each
query's best candidates by partition. The best of all blocks are merged by query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.storage import settled

#: Rows in a block of queries and of candidates; their scores take 64 MB.
QUERY_ROWS, CANDIDATE_ROWS = 512, 16384


def _blocks(rows: DataFrame, size: int, prefix: str) -> DataFrame:
    """``vec_id`` and ``terms`` packed into blocks of at most ``size`` rows: ids, offsets and weights as bytes."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= size:
                whole = pa.Table.from_batches(held)
                while len(whole) >= size:
                    yield block(whole.slice(0, size))
                    whole = whole.slice(size)
                held = whole.combine_chunks().to_batches()
        if held:
            yield block(pa.Table.from_batches(held))

    def block(part: pa.Table) -> pa.RecordBatch:
        terms = part.column(1).combine_chunks()
        lengths = terms.value_lengths().to_numpy().astype(np.int32)
        values = [part.column(0).to_numpy().astype(np.int64), lengths, terms.flatten().to_numpy()]
        return pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in values], [f"{prefix}_ids", f"{prefix}_lengths", f"{prefix}_weights"])

    return rows.mapInArrow(packed, ", ".join(f"{prefix}_{x} binary" for x in ("ids", "lengths", "weights")))


def _postings(lengths: np.ndarray, weights: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each term, the rows with a weight other than 0, and the weights."""
    term = np.arange(len(weights)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    row = np.repeat(np.arange(len(lengths)), lengths)
    keep = weights != 0
    order = np.argsort(term[keep], kind="stable")
    cuts = np.searchsorted(term[keep][order], np.arange(1, int(lengths.max(initial=0))))
    return list(zip(np.split(row[keep][order], cuts), np.split(weights[keep][order], cuts), strict=True))


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Each query's ``k`` rows of ``vectors`` with the highest inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` (long) and ``terms`` (array of long); ``queries`` are rows of
    ``vectors``. Ties go to the smaller ``vec_id``. A query's own row doesn't count, but another row
    with its id does, and repeated queries are answered each. A missing term weighs 0. Rows with a
    null id, null terms or a null weight take no part. No queries or no vectors give an empty result.
    """
    whole = lambda df: df.select("vec_id", "terms").where("vec_id IS NOT NULL AND terms IS NOT NULL AND NOT exists(terms, t -> t IS NULL)")
    asked = settled(_blocks(whole(queries), QUERY_ROWS, "q").withColumn("block", F.monotonically_increasing_id()), "query-blocks")
    given = settled(_blocks(whole(vectors), CANDIDATE_ROWS, "c"), "vector-blocks")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                q_ids, c_ids = (np.frombuffer(row[x], np.int64) for x in ("q_ids", "c_ids"))
                sides = [_postings(np.frombuffer(row[f"{x}_lengths"], np.int32), np.frombuffer(row[f"{x}_weights"], np.int64)) for x in "qc"]
                order = np.argsort(c_ids, kind="stable")
                place = np.argsort(order)  # candidates in the order of their ids, for ties
                scores = np.zeros((len(q_ids), len(c_ids)), np.int64)
                for (asking, weight), (found, worth) in zip(*sides, strict=False):
                    if len(found) == len(c_ids):
                        dense = np.empty(len(c_ids), np.int64)
                        dense[place[found]] = worth
                        for q, w in zip(asking.tolist(), weight.tolist(), strict=True):
                            scores[q] += w * dense
                    else:
                        at = place[found]
                        for q, w in zip(asking.tolist(), weight.tolist(), strict=True):
                            scores[q, at] += w * worth
                own = np.zeros(len(q_ids), np.int64)
                for asking, weight in sides[0]:
                    own[asking] += weight * weight
                out = [best(scores[q], k + 1) for q in range(len(q_ids))]
                n = [len(x) for x in out]
                at = np.concatenate(out)
                rows = np.repeat(np.arange(len(q_ids)), n)
                columns = [np.full(len(at), row["block"]), rows, q_ids[rows], own[rows], c_ids[order][at], scores[rows, at]]
                yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["block", "row", "query_id", "own", "vec_id", "score"])

    found = asked.crossJoin(given).mapInArrow(scored, "block long, row long, query_id long, own long, vec_id long, score long")
    by = Window.partitionBy("block", "row")
    itself = (F.col("vec_id") == F.col("query_id")) & (F.col("score") == F.col("own"))
    order = [F.desc("score"), F.asc("vec_id")]
    best_first = found.withColumn("place", F.row_number().over(by.orderBy(*order))).where(F.col("place") <= k + 1)
    own_place = F.min(F.when(itself, F.col("place"))).over(by)
    others = best_first.withColumn("own_place", own_place).where("own_place IS NULL OR place != own_place")
    rank = F.col("place") - F.when(F.col("place") > F.col("own_place"), 1).otherwise(0)
    return others.select("query_id", rank.cast("int").alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def best(scores: np.ndarray, k: int) -> np.ndarray:
    """The places of the ``k`` highest scores, ties to the earlier place."""
    if len(scores) <= k:
        return np.arange(len(scores))
    least = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > least)
    return np.concatenate([above, np.flatnonzero(scores == least)[: k - len(above)]])
