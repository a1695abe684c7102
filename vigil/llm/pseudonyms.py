"""Format-preserving pseudonyms for personal data in texts.

Each value found is checked first (check digits, ranges, the calendar) and then replaced by
another valid value of the same format. The replacement is a keyed permutation: a Feistel
network over the value's digits, applied again until its result is valid too. Equal values get
equal pseudonyms in every document, different values get different ones, and whoever holds the
key can go back.
"""

from __future__ import annotations

import datetime
import hashlib
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 10
DIGITS = "0123456789"
LETTERS = "abcdefghijklmnopqrstuvwxyz"
HEX = "0123456789abcdef"


def permute(key: bytes, name: str, value: int, radix: int, places: int, back: bool = False) -> int:
    """A keyed permutation of the numbers with ``places`` digits in base ``radix``; ``back`` inverts it."""
    right = places - places // 2
    sizes = radix ** (places - right), radix**right
    a, b = divmod(value, sizes[1])

    def mixed(step: int, half: int) -> int:
        said = f"{name}|{radix}|{places}|{step}|{half}".encode()
        return int.from_bytes(hashlib.blake2b(said, key=key, digest_size=64).digest(), "little")

    for step in reversed(range(ROUNDS)) if back else range(ROUNDS):
        if back:
            a, b = (b - mixed(step, a)) % sizes[step % 2], a
        else:
            a, b = b, (a + mixed(step, b)) % sizes[step % 2]
    return a * sizes[1] + b


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a card number."""
    doubled = (int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits)))
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


#: Countries by the length of their bank account numbers (ISO 13616).
ACCOUNTS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}


def _in_fours() -> str:
    """The pattern of bank account numbers printed in groups of four."""
    forms = []
    for length, countries in ACCOUNTS.items():
        whole, rest = divmod(length - 4, 4)
        forms.append(f"(?:{countries.replace(' ', '|')})\\d\\d(?:[ \\xa0][A-Z0-9]{{4}}){{{whole}}}" + f"[ \\xa0][A-Z0-9]{{{rest}}}" * (rest > 0))
    return rf"\b(?:{'|'.join(forms)})\b"


def iban(text: str) -> bool:
    """Whether a bank account number's check digits fit (ISO 13616)."""
    text = "".join(text.split())
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1


def _characters(of: str, kept: int = 0) -> Callable:
    """Permutes the characters of an alphabet in a value, each in its place, but for the first ``kept``."""

    def change(key: bytes, name: str, text: str, back: bool) -> str:
        at = [k for k, c in enumerate(text) if c in of][kept:]
        number = 0
        for k in at:
            number = number * len(of) + of.index(text[k])
        number, out = permute(key, name, number, len(of), len(at), back), list(text)
        for k in reversed(at):
            number, digit = divmod(number, len(of))
            out[k] = of[digit]
        return "".join(out)

    return change


def _local_part(key: bytes, name: str, text: str, back: bool) -> str:
    """Permutes letters and digits before the @; capitals don't count in addresses."""
    local, _, domain = text.partition("@")
    local = _characters(LETTERS)(key, name, local.lower(), back)
    return f"{_characters(DIGITS)(key, name, local, back)}@{domain}"


def _octets(key: bytes, name: str, text: str, back: bool) -> str:
    number = int.from_bytes(bytes(map(int, text.split("."))))
    return ".".join(map(str, permute(key, name, number, 256, 4, back).to_bytes(4)))


def _day(form: str) -> Callable:
    """Permutes the days of the years 1900 to 2099, written in one form.

    A day has the same pseudonym in all forms. Days after the 12th of a month and others stay apart, so a
    pseudonym can be read day first or month first exactly as its value could.
    """
    first, days = datetime.date(1900, 1, 1).toordinal(), 73049
    late = lambda number: datetime.date.fromordinal(first + number).day > 12

    def change(key: bytes, name: str, text: str, back: bool) -> str:
        number = given = datetime.datetime.strptime(text, form).toordinal() - first
        while (number := permute(key, "day", number, 2, 17, back)) >= days or late(number) != late(given):
            pass
        return datetime.date.fromordinal(first + number).strftime(form)

    return change


def _is_day(form: str) -> Callable[[str], bool]:
    def valid(text: str) -> bool:
        try:
            return 1900 <= datetime.datetime.strptime(text, form).year < 2100
        except ValueError:
            return False

    return valid


def _day_first(text: str) -> bool:
    """Whether a date with slashes can only have its day first."""
    return _is_day("%d/%m/%Y")(text) and not _is_day("%m/%d/%Y")(text)


def _only_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def _number(last: int) -> Callable:
    """Permutes the last digits of a telephone number and keeps the country's."""

    def change(key: bytes, name: str, text: str, back: bool) -> str:
        return _characters(DIGITS, len(_only_digits(text)) - last)(key, name, text, back)

    return change


def _any(text: str) -> bool:
    return True


def _mixed(text: str) -> bool:
    return not text.isdigit() and not text.isalpha()


def _in_range(text: str) -> bool:
    return all(int(x) < 256 for x in text.split("."))


def _social(text: str) -> bool:
    """Whether a US social security number can have been given out."""
    area, group, serial = text.split("-")
    return area not in ("000", "666") and area[0] != "9" and group != "00" and serial != "0000"


def _american(text: str) -> bool:
    return re.fullmatch(r"1?[2-9]\d\d[2-9]\d{6}", _only_digits(text)) is not None


def _not_american(text: str) -> bool:
    """Numbers that are written like American ones, but that no exchange gives out."""
    return not _american(text)


def _card(text: str) -> bool:
    digits = _only_digits(text)
    return luhn(digits) and (digits[0] != "2" or len(digits) == 16 and "2221" <= digits[:4] <= "2720")


@dataclass(frozen=True)
class Kind:
    """A format: how it is found, which values are valid, and the permutation of its values."""

    name: str
    pattern: str
    valid: Callable[[str], bool]
    change: Callable[[bytes, str, str, bool], str]

    def pseudonym(self, key: bytes, text: str, back: bool = False) -> str:
        """The value's pseudonym, or with ``back`` the value of a pseudonym."""
        while not self.valid(text := self.change(key, self.name, text, back)):
            pass
        return text


AMERICAN = r"(?<![\w+])(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\w-])"
#: Where values of two formats overlap, the earlier format counts.
KINDS = [
    Kind("email", r"(?<![\w.+-])[\w.+-]{1,64}+@(?:[\w-]{1,63}\.){1,8}[a-zA-Z]{2,24}\b", _any, _local_part),
    Kind("account", r"\b[A-Z]{2}\d{2}[A-Z0-9]{11,30}\b", iban, _characters(DIGITS)),
    Kind("account", _in_fours(), iban, _characters(DIGITS)),
    Kind("access key", r"\bA[KS]IA[A-Z0-9]{16}\b", _any, _characters("ABCDEFGHIJKLMNOPQRSTUVWXYZ" + DIGITS, 4)),
    Kind("secret", r"(?<![\w.-])[0-9a-f]{16,128}+(?!\w)", _mixed, _characters(HEX)),
    Kind("secret", r"(?<![\w.-])[0-9A-F]{16,128}+(?!\w)", _mixed, _characters(HEX.upper())),
    Kind("address", r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)", _in_range, _octets),
    Kind("date", r"(?<![\d-])\d{4}-\d\d-\d\d(?![\d-])", _is_day("%Y-%m-%d"), _day("%Y-%m-%d")),
    Kind("date", r"(?<![\d/])\d\d/\d\d/\d{4}(?![\d/])", _is_day("%m/%d/%Y"), _day("%m/%d/%Y")),
    Kind("date", r"(?<![\d/])\d\d/\d\d/\d{4}(?![\d/])", _day_first, _day("%d/%m/%Y")),
    Kind("date", r"(?<![\d.])\d\d\.\d\d\.\d{4}(?!\.?\d)", _is_day("%d.%m.%Y"), _day("%d.%m.%Y")),
    Kind("social security", r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])", _social, _characters(DIGITS)),
    Kind("phone", AMERICAN, _american, _number(10)),
    Kind("phone", AMERICAN, _not_american, _number(10)),
    Kind("phone", r"(?<![\w+])\+[2-9]\d(?:[ .-]?\d){6,13}(?![\w-])", _any, _number(6)),
    Kind("card", r"(?<![\w.-])[2-6](?:[ -]?\d){12,18}(?![\w-]|\.\d)", _card, _characters(DIGITS, 1)),
]
PATTERNS = [(kind, re.compile(kind.pattern)) for kind in KINDS]
#: Every format has one of these characters.
SIGNS = re.compile("[0-9@]")


def pseudonymised(key: bytes, text: str) -> tuple[str, list[dict]]:
    """``text`` with pseudonyms, and the kind and place of each value that was replaced."""
    if not SIGNS.search(text):
        return text, []
    found: list[tuple[int, int, Kind]] = []  # in order, none over another
    for kind, pattern in PATTERNS:
        for m in pattern.finditer(text):
            at = bisect_left(found, m.start(), key=lambda f: f[0])
            free = (at == 0 or found[at - 1][1] <= m.start()) and (at == len(found) or m.end() <= found[at][0])
            if free and kind.valid(m.group()):
                found.insert(at, (*m.span(), kind))
    out, end = [], 0
    for a, b, kind in found:
        out += [text[end:a], kind.pseudonym(key, text[a:b])]
        end = b
    return "".join([*out, text[end:]]), [{"kind": k.name, "start": a, "stop": b} for a, b, k in found]


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms: ``doc_id``, ``text``, ``found``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``found`` lists the values
    replaced: their kind and their place (in characters) in the given text. A null text stays null and has
    nothing found. Repeated rows come out alike; an empty table gives an empty result. ``key`` is
    secret, 64 bytes at most; the same key gives the same pseudonyms in every run.
    """
    places = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))

    def replaced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 1024):
                part = batch.slice(k, 1024)
                out = [(None, []) if t is None else pseudonymised(key, t) for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([t for t, _ in out], pa.string()), pa.array([f for _, f in out], places)], ["doc_id", "text", "found"])

    columns = "doc_id long, text string, found array<struct<kind string, start int, stop int>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(replaced, columns)
