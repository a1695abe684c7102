"""Hashed word shingles of texts, and ProbMinHash signatures of weighted shingles."""

from __future__ import annotations

import numpy as np
import xxhash

#: Words of a shingle.
WORDS = 5
_A, _B, _C = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers (SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * _B
    x = (x ^ (x >> np.uint64(27))) * _C
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """The hash of each word, worked out when it is first asked for; forgets all when it is full."""

    def __init__(self, remembered: int = 1_000_000):
        super().__init__()
        self.remembered = remembered

    def __missing__(self, word: str) -> int:
        if len(self) >= self.remembered:
            self.clear()
        self[word] = out = xxhash.xxh64_intdigest(word)
        return out

    def of(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def sequences(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` words; of the whole text, if it is shorter."""
    length = min(length, len(words))
    n = len(words) - length + 1 if length else 0
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out = mix(out * _A + words[k : k + n] + _A)
    return out


def signatures(shingles: list[np.ndarray], counts: list[np.ndarray], size: int) -> np.ndarray:
    """A ProbMinHash signature of ``size`` shingles for each text.

    The chance that two texts agree in a place is the probability Jaccard similarity of their
    shingles, weighted by 1 and the logarithm of their counts. Each shingle arrives at random
    places at the times of a Poisson process whose rate is its weight; the first to arrive at a
    place stays. A shingle is done when it arrives after the last place of its text was taken.
    """
    texts = len(shingles)
    text = np.repeat(np.arange(texts), [len(s) for s in shingles])
    if not len(text):
        return np.zeros((texts, size), np.uint64)
    of = np.concatenate(shingles)
    rate = 1 + np.log(np.concatenate(counts))
    first, who = np.full(texts * size, np.inf), np.zeros(texts * size, np.uint64)
    time, arrived = np.zeros(len(of)), of
    while len(of):
        arrived = arrived + _A
        drawn = mix(arrived)
        time = time - np.log(((drawn >> np.uint64(11)).astype(float) + 1) / 2**53) / rate
        place = text * size + (mix(drawn + _C) % np.uint64(size)).astype(np.int64)
        np.minimum.at(first, place, time)
        stays = time == first[place]
        who[place[stays]] = of[stays]
        left = time < first.reshape(texts, size).max(1)[text]
        of, text, rate, time, arrived = of[left], text[left], rate[left], time[left], arrived[left]
    return who.reshape(texts, size)
