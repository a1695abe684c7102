"""Token ids of many texts, each distinct word encoded once.

Byte-level vocabularies split a text into words before they merge bytes, and a word never
reaches across the place where a visible character is followed by white space. A text's ids
are therefore those of its pieces between such places, one after the other, and a worker can
remember the pieces it has seen. :func:`cuts_at_spaces` says whether a vocabulary allows this;
for others every text is encoded as it stands.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress
from operator import not_

import numpy as np

#: Unicode's white space, the characters that the split pattern of byte-level vocabularies calls ``\s``.
WHITE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECE = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
#: Marks that often follow a word. Apostrophes are left out, since some endings count as words with theirs.
MARKS = re.compile(r"[!-&(-/:-@\[-`{-~]+")
#: A word of Latin letters, with the space before it: one word for the vocabulary too. A line break before it and the marks after it are words of their own.
MARKED = re.compile(f"\n? ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+(?:{MARKS.pattern})?")
#: Bytes that no text holds: the first parts pieces, the second the words of a piece.
PART, WITHIN = 0xFF, 0xFE
#: Pieces that a worker remembers, about 100 MB.
REMEMBERED = 400_000


def byte_letters() -> dict[int, int]:
    """The letter that stands for each byte in byte-level vocabularies: itself if it is printable, else one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {b: b for b in printable} | {b: 256 + k for k, b in enumerate(others)}


def cuts_at_spaces(settings: dict) -> bool:
    """Whether a tokenizer's settings let texts be cut before any white space that follows a visible character."""
    split = settings.get("pre_tokenizer") or {}
    return (
        split.get("type") == "ByteLevel"
        and split.get("use_regex", True)
        and not any((split.get("add_prefix_space"), settings.get("normalizer"), settings.get("truncation"), settings.get("padding")))
        and not any(t["lstrip"] or t["rstrip"] or re.search(f"[{WHITE}]", t["content"]) for t in settings.get("added_tokens", []))
    )


def merges_alone(settings: dict) -> bool:
    """Whether a tokenizer's model merges bytes by its list of pairs alone, and never those that part words here."""
    model, letters = settings["model"], byte_letters()
    parting = {chr(letters[PART]), chr(letters[WITHIN])}
    return (
        model.get("type") == "BPE"
        and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
        and parting <= model["vocab"].keys()
        and all(parting.isdisjoint("".join(pair)) for pair in model["merges"])
    )


def parted(ids: list[int] | np.ndarray, end: int) -> list[bytes]:
    """The ids between those that equal ``end``, as bytes."""
    ids = np.asarray(ids, "<u4")
    ends = np.flatnonzero(ids == end) * 4
    held = ids.tobytes()
    return [held[a:b] for a, b in zip([0, *(ends + 4).tolist()], [*ends.tolist(), len(held)], strict=True)]


class Encoder:
    """Encodes texts with a tokenizer file of the ``tokenizers`` library, without added special tokens.

    Ids come as bytes, little-endian unsigned integers of 32 bits.
    """

    def __init__(self, path: str, remembered: int = REMEMBERED):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            text = file.read()
        self.tokenizer = Tokenizer.from_str(text)
        settings = json.loads(text)
        self.special = {t["content"]: t["id"] for t in settings.get("added_tokens", []) if t["special"]}
        self.by_piece = cuts_at_spaces(settings) and len(self.special) == len(settings.get("added_tokens", [])) > 0
        self.merges = Tokenizer(self.tokenizer.model) if self.by_piece and merges_alone(settings) else None
        if self.merges:
            letters = {b: chr(c) for b, c in byte_letters().items()}
            self.ends = [settings["model"]["vocab"][letters[b]] for b in (PART, WITHIN)]
            self.spelled = letters | {0: letters[PART], 1: letters[WITHIN], 10: letters[10] + letters[WITHIN]}
        self.known: dict[str, bytes] = {}
        self.remembered = remembered

    def whole(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, encoded as it stands."""
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _joined(self, pieces: list[str], step: int = 512) -> Iterator[bytes]:
        """The same for pieces without special tokens: many at a time, parted by one."""
        (mark, number), *_ = self.special.items()
        for k in range(0, len(pieces), step):
            yield from parted(self.tokenizer.encode(mark.join(pieces[k : k + step]), add_special_tokens=False).ids, number)

    def _merged(self, pieces: list[str], step: int = 128) -> Iterator[bytes]:
        """The same for pieces like :data:`MARKED`. Their words are known, so only the model is needed, which takes a fraction of the time."""
        part, within = self.ends
        for k in range(0, len(pieces), step):
            words = MARKS.sub("\1\\g<0>", "\0".join(pieces[k : k + step]))
            spelled = words.encode().decode("latin-1").translate(self.spelled)
            ids = np.array(self.merges.encode_batch_fast([spelled], add_special_tokens=False)[0].ids, "<u4")
            yield from parted(ids[ids != within], part)

    def _learned(self, pieces: set[str]) -> dict[str, bytes]:
        """The ids of each piece."""
        marked = [p for p in pieces if MARKED.fullmatch(p)] if self.merges else []
        others = list(pieces.difference(marked))
        return dict(zip(marked, self._merged(marked), strict=True)) | dict(zip(others, self._joined(others), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        if not self.by_piece:
            return self.whole(texts)
        cut = [None if any(s in text for s in self.special) else PIECE.findall(text) for text in texts]
        found = [list(map(self.known.get, pieces or ())) for pieces in cut]
        new = self._learned(set().union(*(compress(pieces, map(not_, ids)) for pieces, ids in zip(cut, found, strict=True) if pieces)))
        if len(self.known) < self.remembered:
            self.known.update(new)
        for pieces, ids in zip(cut, found, strict=True):
            for k in compress(range(len(ids)), map(not_, ids)):
                ids[k] = new[pieces[k]]
        return [self.whole([text])[0] if pieces is None else b"".join(ids) for text, pieces, ids in zip(texts, cut, found, strict=True)]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder of a tokenizer file."""
    return Encoder(path)
