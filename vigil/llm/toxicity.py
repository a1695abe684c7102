"""Toxic passages: a scan for the stretches of a text whose words speak most for toxicity.

A word's weight is its log-odds between toxic and other labelled documents. Rare and unseen words lean on
their beginnings: each is estimated with a Dirichlet prior whose mean is the next shorter one. One linear scan
finds every maximal-scoring stretch of words. Clean documents show how high stretches score by chance
(their highest scores follow an extreme-value distribution), which turns scores into a significance, and the
significant stretches of a document into the probability that it is toxic.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.shingles import mix
from vigil.llm.storage import discard, settled

WORD = re.compile(r"[^\W\d_]+")
#: Letters of the beginnings that a word leans on. The whole word comes last.
BEGINNINGS = (3, 4, 5, 6, 7)
#: Places for the counts of words and beginnings. Those that share a place are counted together.
PLACES = 1 << 21
#: Documents that the prior counts for.
PRIOR = 10.0
#: What each word costs a passage, so that only words that clearly speak for toxicity extend it.
COST = 1.4
#: Labelled documents, of each label, from which the calibration is learned.
CALIBRATION_SAMPLE = 20_000
#: Passages up to this score say nothing and are left out.
LEAST_SCORE = 0.5


def places(words: list[str]) -> np.ndarray:
    """For each word a row with the places of its beginnings and, at the end, of the whole word."""
    low, longest = [w.lower() for w in words], BEGINNINGS[-1]
    codes = np.frombuffer("".join(w[:longest].ljust(longest, "\0") for w in low).encode("utf-32-le", "surrogatepass"), np.uint32)
    out, hashed = np.empty((len(words), len(BEGINNINGS) + 1), np.uint32), np.zeros(len(words), np.uint64)
    for k, column in enumerate(codes.reshape(-1, longest).T, 1):
        hashed = mix(hashed + column + np.uint64(1))
        if k in BEGINNINGS:
            out[:, BEGINNINGS.index(k)] = hashed % np.uint64(PLACES)
    out[:, -1] = np.fromiter(map(xxhash.xxh32_intdigest, low), np.uint32, len(low)) % PLACES
    return out


def stretches(weights: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring stretches of a row of weights: start, stop and score, in linear time.

    A stretch can't be made better by extending or cutting it. Only positive weights need a step of their own:
    each is a candidate that swallows earlier ones when together they score higher.
    """
    sums = np.concatenate([[0.0], np.cumsum(weights, dtype=float)])
    found: list[tuple[int, int, float, float]] = []  # start, stop, sum before, sum after
    links: list[int] = []  # for each candidate, the last one before it with a lower sum before
    for k in np.flatnonzero(weights > 0).tolist():
        start, before, after = k, sums[k], sums[k + 1]
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= before:
                j = links[j]
            if j < 0 or found[j][3] >= after:
                break
            start, before = found[j][0], found[j][2]
            del found[j:], links[j:]
        found.append((start, k + 1, before, after))
        links.append(j)
    return [(start, stop, after - before) for start, stop, before, after in found]


@dataclass
class Model:
    """What labelled documents say about words, and about the passages of clean documents."""

    toxic: np.ndarray  # labelled toxic documents that have a word or beginning of this place
    labelled: np.ndarray  # all labelled documents that have one
    share: float  # share of toxic documents
    slope: float = 1.0  # clean documents of n words have n * rate * exp(-slope * s) passages that score over s
    rate: float = 1.0
    verdict: tuple[float, float, float] = (0.0, 0.0, 0.0)  # weights of 1, the evidence and the length

    def weights(self, words: list[str], own: int | None = None) -> np.ndarray:
        """Log-odds of words, less the cost. ``own``: the label of the document they are from, if it was learned from."""
        at = places(words)
        odds = np.full(len(words), self.share)
        for column in at.T:
            toxic, labelled = self.toxic[column], self.labelled[column]
            if own is not None:
                toxic, labelled = toxic - own, labelled - 1
            odds = (toxic + PRIOR * odds) / (labelled + PRIOR)
        return np.log(odds / (1 - odds)) - np.log(self.share / (1 - self.share)) - COST

    def evidence(self, scores: np.ndarray, words: int) -> np.ndarray:
        """How far each score is over the highest one that a clean text of this length is expected to have."""
        return self.slope * scores - np.log(max(self.rate * words, 1.0))

    def probability(self, evidence: np.ndarray, words: np.ndarray) -> np.ndarray:
        one, strength, length = self.verdict
        return 1 / (1 + np.exp(-(one + strength * np.log1p(evidence) + length * np.log1p(words))))


class Scanner:
    """Scans texts with a model and remembers the weights of words; forgets all when it holds too many."""

    def __init__(self, model: Model, own: int | None = None, remembered: int = 500_000):
        self.model, self.own, self.remembered, self.known = model, own, remembered, {}

    def __call__(self, texts: list[str]) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
        """For each text the number of its words, and its stretches that say something."""
        for k in range(0, len(texts), 64):
            cut = [WORD.findall(text) for text in texts[k : k + 64]]
            held = set().union(*cut)
            if len(self.known) + len(held) > self.remembered:
                self.known = {}
            if new := list(held.difference(self.known)):
                self.known.update(zip(new, self.model.weights(new, self.own).tolist(), strict=True))
            for words in cut:
                yield len(words), [s for s in stretches(np.fromiter(map(self.known.__getitem__, words), float, len(words))) if s[2] > LEAST_SCORE]


def _learned_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text`` and ``toxic`` of the labelled documents; copies of a text count once, with the label of the smallest id."""
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    hashed = texts.select("doc_id", F.xxhash64("text").alias("text_id")).join(known, "doc_id")
    chosen = hashed.groupBy("text_id").agg(F.min(F.struct("doc_id", "toxic")).alias("one")).select("one.*", "text_id")
    same = (texts["doc_id"] == chosen["doc_id"]) & (F.xxhash64(texts["text"]) == chosen["text_id"])
    return texts.join(chosen, same).select(chosen["text_id"], "text", "toxic")


def _counted(texts: DataFrame) -> DataFrame:
    """For each place the toxic and all documents that have a word or beginning there."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.zeros((2, PLACES), np.int32)
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if words := set(WORD.findall(text)):
                    at = np.unique(places(list(words)))
                    sums[0, at] += toxic
                    sums[1, at] += 1
            at = np.flatnonzero(sums[1])
            yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(sums[0, at].astype(np.int64)), pa.array(sums[1, at].astype(np.int64))], ["place", "toxic", "labelled"])

    found = texts.select("text", "toxic").mapInArrow(counted, "place int, toxic long, labelled long")
    return found.groupBy("place").agg(F.sum("toxic").alias("toxic"), F.sum("labelled").alias("labelled"))


def _fitted(rows: np.ndarray, labels: np.ndarray, rounds: int = 50) -> tuple[float, ...]:
    """Weights of a logistic regression, by Newton's method with a slight pull to 0."""
    weights = np.zeros(rows.shape[1])
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-rows @ weights))
        slope = rows.T @ (chance - labels) + 0.01 * weights
        step = np.linalg.solve((rows.T * (chance * (1 - chance))) @ rows + 0.01 * np.eye(len(weights)), slope)
        weights -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return tuple(weights.tolist())


def calibrated(model: Model, words: np.ndarray, scores: list[np.ndarray], toxic: np.ndarray) -> Model:
    """The model with what chance does, and with its verdict, from documents' word counts, passage scores and labels."""
    clean = np.concatenate([[], *(s for s, t in zip(scores, toxic, strict=True) if not t)])
    if len(clean):
        model.slope = float(1 / max((clean - LEAST_SCORE).mean(), 1e-6))
        model.rate = float(len(clean) / words[toxic == 0].sum() * np.exp(model.slope * LEAST_SCORE))
    found = np.array([np.maximum(model.evidence(s, n), 0).sum() for s, n in zip(scores, words, strict=True)])
    model.verdict = _fitted(np.stack([np.ones(len(found)), np.log1p(found), np.log1p(words)], 1), toxic)
    return model


def _measured(texts: DataFrame, model: Model) -> DataFrame:
    """``toxic``, ``words`` and ``scores`` of labelled texts, each scanned as if it had not been learned from."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = [Scanner(model, own) for own in (0, 1)]
        for batch in batches:
            labels = batch.column(1).to_numpy()
            for label in (0, 1):
                found = list(scan[label](batch.column(0).filter(pa.array(labels == label)).to_pylist()))
                columns = [[label] * len(found), [n for n, _ in found], [[s[2] for s in some] for _, some in found]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.list_(pa.float64())), strict=True)], ["toxic", "words", "scores"])

    return texts.select("text", "toxic").mapInArrow(measured, "toxic int, words long, scores array<double>")


def fit(docs: DataFrame, labels: DataFrame, calibration_sample: int = CALIBRATION_SAMPLE) -> Model:
    """Learn from the texts of ``docs`` (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``toxic``: 0 or 1) marks.

    Words are counted in all labelled texts. How passages score by chance, and the verdict, are learned from
    about ``calibration_sample`` texts of each label, drawn by a hash of the text. Copies of a text count once.
    Rows with nulls take no part; of several labels of one document the highest counts. Without labels
    of both kinds, every text gets the share of toxic ones.
    """
    texts = settled(_learned_texts(docs, labels), "labelled-texts")
    number = {r.toxic: r.n for r in texts.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    share = float(np.clip(number.get(1, 0) / max(sum(number.values()), 1), 1e-6, 1 - 1e-6))
    model = Model(np.zeros(PLACES, np.float32), np.zeros(PLACES, np.float32), share, verdict=(float(np.log(share / (1 - share))), 0.0, 0.0))
    if len(number) == 2:
        counts = _counted(texts).toArrow()
        model.toxic[counts["place"]], model.labelled[counts["place"]] = counts["toxic"], counts["labelled"]
        draw = F.pmod("text_id", F.lit(1_000_003)) / 1_000_003
        drawn = texts.where(draw < F.when(F.col("toxic") == 1, calibration_sample / number[1]).otherwise(calibration_sample / number[0]))
        found = _measured(drawn, model).toArrow()
        if found.num_rows:
            scores = [np.array(s, float) for s in found["scores"].to_pylist()]
            model = calibrated(model, found["words"].to_numpy(), scores, found["toxic"].to_numpy())
    discard(texts)
    return model


def toxicity(text: str, model: Model) -> Column:
    """How toxic a text column is: a struct of ``score``, the probability from 0 to 1, and ``passages``.

    Passages are the stretches that score higher than a clean text of this length is expected to: ``start`` and ``stop``
    in characters from 0, and their ``evidence``. Whole texts count. A null text is scored as an empty one.
    """
    passage = pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("evidence", pa.float64())])

    @F.arrow_udf("score double, passages array<struct<start int, stop int, evidence double>>")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scan = Scanner(model)
        for batch in batches:
            texts = [t or "" for t in batch.to_pylist()]
            counts, sums, passages = np.zeros(len(texts)), np.zeros(len(texts)), []
            for k, (n, found) in enumerate(scan(texts)):
                evidence = model.evidence(np.array([f[2] for f in found]), n)
                high = [(start, stop, e) for (start, stop, _), e in zip(found, evidence.tolist(), strict=True) if e > 0]
                counts[k], sums[k] = n, sum(e for *_, e in high)
                at = [m.span() for m in WORD.finditer(texts[k])] if high else []
                passages.append([{"start": at[start][0], "stop": at[stop - 1][1], "evidence": e} for start, stop, e in high])
            yield pa.StructArray.from_arrays([pa.array(model.probability(sums, counts)), pa.array(passages, pa.list_(passage))], ["score", "passages"])

    return scored(F.col(text))
