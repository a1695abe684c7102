"""Language identification in two steps: the family first, then the language within it.

Texts are described by how often one, two and three letters follow each other. One linear support
vector machine for each family separates it from all others; within a family, one for each pair
of languages votes. Each machine is fitted in a task of its own on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Languages (ISO 639-1) by family. Others count as a family of their own.
FAMILIES = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "dravidian": "kn ml ta te",
    "germanic": "af da de en is lb nl no sv",
    "indo-aryan": "bn gu hi mr ne pa ur",
    "iranian": "fa ku ps tg",
    "malayic": "id ms",
    "romance": "ca es fr gl it oc pt ro",
    "semitic": "am ar he mt",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tr tk uz",
    "uralic": "et fi hu",
}
FAMILY_OF = {language: family for family, languages in FAMILIES.items() for language in languages.split()}
#: Hashed letter sequences that describe a text.
WIDTH = 1 << 13
UNKNOWN = "und"
#: Labelled texts for each language in a machine that separates two, and for all in one that separates a family.
PAIR_SAMPLE, FAMILY_SAMPLE = 1000, 4000


def family(language: str) -> str:
    """The family of a language code; regions and scripts (``en-GB``) don't matter."""
    return FAMILY_OF.get(language.lower().replace("_", "-").split("-")[0], language)


@lru_cache(maxsize=1)
def _lower_letters() -> np.ndarray:
    """For every code point its lower-case letter, or a space if it isn't a letter."""
    return np.array([ord(c.lower()[0]) if (c := chr(k)).isalpha() else 32 for k in range(0x40000)], np.uint32)


def features(texts: list[str]) -> np.ndarray:
    """A row of unit length for each text, from the square roots of its counts; zeros if it has no letter."""
    table, out = _lower_letters(), np.zeros((len(texts), WIDTH), np.float32)
    for k, text in enumerate(texts):
        codes = np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = table[np.minimum(codes, len(table) - 1)]
        codes = codes[(codes != 32) | (np.append(codes[1:], 0) != 32)]
        if len(codes) > 2:
            one = codes * np.uint32(0x9E3779B1)
            two = (one[:-1] ^ codes[1:]) * np.uint32(0x85EBCA77)
            three = (two[:-1] ^ codes[2:]) * np.uint32(0xC2B2AE3D)
            for grams in (one, two, three):
                out[k] += np.bincount(grams >> np.uint32(19), minlength=WIDTH)
            out[k] = np.sqrt(out[k])
            out[k] /= np.linalg.norm(out[k])
    return out


class Sparse:
    """The :func:`features` of many texts; only what isn't 0 is held, some hundred places of a text."""

    def __init__(self, texts: list[str], step: int = 64):
        self.rows: list[tuple[np.ndarray, np.ndarray]] = []
        for k in range(0, len(texts), step):
            for row in features(texts[k : k + step]):
                places = np.flatnonzero(row)
                self.rows.append((places, row[places]))


def separate(texts: Sparse, sides: np.ndarray, cost: float = 10.0, rounds: int = 40) -> np.ndarray:
    """Weights, and a bias at the end, of the linear support vector machine for ``sides`` of 1 and -1.

    Dual coordinate descent: each step sets one text's multiplier to its best value.
    """
    chance, multipliers = np.random.default_rng(0), np.zeros(len(texts.rows))
    weights, bias, row = np.zeros(WIDTH, np.float32), 0.0, np.zeros(WIDTH, np.float32)
    for _ in range(rounds):
        most = 0.0
        for k in chance.permutation(len(texts.rows)):
            places, values = texts.rows[k]
            row[places] = values
            slope = sides[k] * (row @ weights + bias) - 1
            row[places] = 0
            step = min(max(multipliers[k] - slope / 2, 0.0), cost) - multipliers[k]  # rows have length 1, and the bias adds 1
            if step:
                multipliers[k] += step
                weights[places] += np.float32(step * sides[k]) * values
                bias += step * sides[k]
                most = max(most, abs(step))
        if most < 1e-3:
            break
    return np.append(weights, bias)


class Model:
    """The fitted machines: for each family, and for each pair of languages within one."""

    def __init__(self, languages: list[str], machines: dict[str, np.ndarray]):
        self.families: dict[str, list[str]] = {}
        for language in sorted(languages):
            self.families.setdefault(family(language), []).append(language)
        self.names = list(machines)
        self.weights = np.array([machines[n] for n in self.names], np.float32).reshape(len(self.names), WIDTH + 1)

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The language of each text, and how sure the machines are, from 0 to 1."""
        rows = features(texts)
        sure = 1 / (1 + np.exp(-2 * (rows @ self.weights[:, :-1].T + self.weights[:, -1])))
        by = {name: sure[:, k] for k, name in enumerate(self.names)}
        scores, order = [], []
        in_family = np.array([by.get(f"family {f}", np.ones(len(texts))) for f in self.families]).reshape(len(self.families), len(texts))
        first = in_family.argmax(0) if self.families else np.zeros(len(texts), int)
        in_family = in_family / np.maximum(in_family.sum(0), 1e-9)
        for k, languages in enumerate(self.families.values()):
            for one in languages:
                duels = [by[f"{one} {two}"] if one < two else 1 - by[f"{two} {one}"] for two in languages if two != one]
                votes = np.mean([d > 0.5 for d in duels], axis=0) if duels else 1
                trust = np.mean(duels, axis=0) if duels else 1
                order.append(np.where(first == k, 1 + votes + trust / (2 * len(languages)), 0))
                scores.append(in_family[k] * trust)
        names = [x for languages in self.families.values() for x in languages]
        known = rows.any(axis=1) & bool(names)
        chosen = np.argmax(order, axis=0) if names else np.zeros(len(texts), int)
        score = np.where(known, np.array(scores)[chosen, np.arange(len(texts))], 0.0) if names else np.zeros(len(texts))
        return [names[c] if ok else UNKNOWN for c, ok in zip(chosen, known, strict=True)], np.clip(score, 0, 1).astype(float)


def fit(labelled: DataFrame, pair_sample: int = PAIR_SAMPLE, family_sample: int = FAMILY_SAMPLE) -> Model:
    """Learn from ``text`` and ``lang`` of labelled rows; rows where either is null take no part.

    The sample is bounded: on average ``pair_sample`` rows of each language for the machines that
    separate two languages, and ``family_sample`` rows in all for those that separate families.
    Rows are drawn by a hash of the text, and copies of a text count once. Without labelled rows, every text is unknown.
    """
    rows = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    counts = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    of = Model(list(counts), {}).families
    shares = {x: (min(1.0, pair_sample / n), min(1.0, family_sample / len(counts) / n)) for x, n in counts.items()}
    wanted = {x: [" ".join(sorted(p)) for f in of.values() for p in combinations(f, 2) if x in p] for x in counts}
    families = [f"family {f}" for f in of] if len(of) > 1 else []
    if not families and not any(wanted.values()):
        return Model(list(counts), {})
    machines = F.create_map(*(F.lit(x) for lang, pairs in wanted.items() for x in (lang, "\n".join(pairs))))
    share = F.create_map(*(F.lit(x) for lang, s in shares.items() for x in (lang, max(s))))
    family_share = F.create_map(*(F.lit(x) for lang, s in shares.items() for x in (lang, s[1])))
    pair_share = F.create_map(*(F.lit(x) for lang, s in shares.items() for x in (lang, s[0])))
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003
    drawn = rows.withColumns({"draw": draw, "text_id": F.xxhash64("text")}).where(F.col("draw") < share[F.col("lang")])
    drawn = drawn.groupBy("text_id", "lang", "draw").agg(F.first("text").alias("text"))  # copies of a text count once
    pairs = F.when(F.col("draw") < pair_share[F.col("lang")], machines[F.col("lang")]).otherwise("")
    all_families = F.when(F.col("draw") < family_share[F.col("lang")], "\n".join(families)).otherwise("")
    tasks = drawn.select("text", "lang", F.explode(F.split(F.concat_ws("\n", pairs, all_families), "\n")).alias("machine")).where("machine != ''")

    def fitted(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        name = key[0]
        first = group.lang.map(lambda x: f"family {family(x)}" == name if name.startswith("family ") else name.split(" ")[0] == x)
        texts = Sparse(group.text.tolist())
        return pd.DataFrame({"machine": [name], "weights": [separate(texts, np.where(first, 1.0, -1.0)).astype(np.float32).tolist()]})

    found = tasks.groupBy("machine").applyInPandas(fitted, "machine string, weights array<float>").collect()
    missing = {m: np.zeros(WIDTH + 1) for m in {*families, *(p for w in wanted.values() for p in w)}}
    return Model(list(counts), missing | {r.machine: np.array(r.weights, np.float32) for r in found})


def language(text: str, model: Model) -> Column:
    """The language of a text column: a struct of ``lang_pred`` and ``score``.

    Whole texts count. A text that is null or has no letter is ``und`` with a score of 0. The column is marked
    as nondeterministic, so that a filter on it doesn't make Spark identify every text twice, in two workers a task.
    """

    @F.pandas_udf("lang_pred string, score double")
    def identified(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts = [model.predict([t or "" for t in texts[k : k + 256]]) for k in range(0, len(texts), 256)]
            yield pd.DataFrame({"lang_pred": [x for names, _ in parts for x in names], "score": np.concatenate([s for _, s in parts] or [np.zeros(0)])})

    return identified.asNondeterministic()(F.col(text))
