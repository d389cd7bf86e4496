"""Replace personal data by keyed, type-consistent surrogates.

Each value is written as a number in the space of all values of its format (the same
count of digits, letters of the same script and case, and separators) and moved along one
secret cycle through that space. Two values never get the same surrogate, a value gets
the same one everywhere, and none keeps its own; no table of replacements is needed, so a
corpus of any size is rewritten in a single pass. Steps of the cycle that break a rule of
the type (card checksums, names of the wrong gender) are walked over.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablework.session import ship_package

ALPHABETS = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "áéíóúàèùâêîôûäöüñç",
             "аеёиоуыэюя", "бвгджзйклмнпрстфхцчшщьъ", "αεηιουω", "βγδζθκλμνξπρστφχψ"]
PLACE = {c: (a, i) for a in ALPHABETS for i, c in enumerate(a)}
HEX = {c: ("0123456789abcdef", i) for i, c in enumerate("0123456789abcdef")}

#: Common given names by gender; a name is replaced by another of its own list.
GIVEN = {
    "f": ["anna", "maria", "laura", "julia", "sarah", "emma", "sophie", "claire", "carmen",
          "lucia", "elena", "katharina", "mary", "susan", "linda", "alice", "marie", "ingrid"],
    "m": ["john", "peter", "thomas", "michael", "david", "james", "paul", "pierre", "jean",
          "carlos", "jose", "juan", "hans", "klaus", "stefan", "robert", "george", "louis"],
}
FEMALE = "Mrs|Ms|Miss|Frau|Mme|Madame|Señora|Sra"
MALE = "Mr|Herr|Monsieur|Señor|Sr"
WORD = r"[^\W\d_][^\W\d_'’-]*"
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]\d|\d)",
    "secret": r"(?<![0-9A-Za-z])[0-9a-fA-F]{32,}(?![0-9A-Za-z])",
    "card": r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-])",
    "phone": r"(?<![\w(])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]\d{3,4}[ .-]\d{3,4}(?!\w)"
             r"|(?<!\w)\+\d{8,15}(?!\w)",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "name": rf"\b(?:{FEMALE}|{MALE})\.? {WORD}(?: {WORD}){{0,2}}",
}
FINDER = re.compile("|".join(f"(?P<{kind}>{p})" for kind, p in PATTERNS.items()))
#: No value spans lines, and each holds one of these; other lines need no closer look.
SIGNS = re.compile("[@0-9]"), re.compile(rf"\b(?:{FEMALE}|{MALE})\b")


class Cycle:
    """One keyed cycle through all numbers below a size given by its digits' radices."""

    def __init__(self, key: bytes, radices: tuple[int, ...]):
        half = len(radices) // 2
        self.left = self.right = 1
        for r in radices[:half]:
            self.left *= r
        for r in radices[half:]:
            self.right *= r
        self.key = hashlib.blake2b(repr(radices).encode(), key=key, digest_size=32).digest()

    def _noise(self, turn: int, half: int) -> int:
        data = turn.to_bytes(1, "big") + half.to_bytes(half.bit_length() // 8 + 1, "big")
        size = max(self.left, self.right).bit_length() // 8 + 9
        return int.from_bytes(hashlib.shake_256(self.key + data).digest(size), "big")

    def step(self, value: int) -> int:
        """The number after ``value`` on the cycle: permute, add one, permute back."""
        a, b = divmod(value, self.right)
        for turn in range(4):
            a = (a + self._noise(2 * turn, b)) % self.left
            b = (b + self._noise(2 * turn + 1, a)) % self.right
        a, b = divmod((a * self.right + b + 1) % (self.left * self.right), self.right)
        for turn in reversed(range(4)):
            b = (b - self._noise(2 * turn + 1, a)) % self.right
            a = (a - self._noise(2 * turn, b)) % self.left
        return a * self.right + b


def shift(text: str, key: bytes, valid: Callable[[str], bool] = lambda _: True,
          places: dict = PLACE) -> str:
    """The next value of the same format on the key's cycle that is ``valid``.

    Letters keep their script and their case, vowels stay vowels; all other characters
    stay. ``valid`` must hold for ``text`` itself, so the walk always ends.
    """
    small = text.lower() if len(text.lower()) == len(text) else text
    spots = [(i, *places[c]) for i, c in enumerate(small) if c in places]
    radices = tuple(len(alphabet) for _, alphabet, _ in spots)
    if not radices:
        return text
    cycle, number = Cycle(key, radices), 0
    for radix, (_, _, digit) in zip(radices, spots, strict=True):
        number = number * radix + digit
    while True:
        number, out = cycle.step(number), list(small)
        rest = number
        for i, alphabet, _ in reversed(spots):
            rest, digit = divmod(rest, len(alphabet))
            out[i] = alphabet[digit]
        found = "".join(out)
        if valid(found):
            return "".join(c.upper() if old.isupper() else c
                           for c, old in zip(found, text, strict=True))


def checksum(number: str) -> int:
    """Luhn checksum of the digits in a card number; 0 for valid ones."""
    digits = [int(c) for c in number if c.isdigit()][::-1]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10


def name_word(word: str, key: bytes) -> str:
    small = word.lower()
    for gender, names in GIVEN.items():
        if small in names:
            order = sorted(names, key=lambda n: hashlib.blake2b(n.encode(), key=key).digest())
            other = order[(order.index(small) + 1) % len(order)]
            return other.upper() if word.isupper() else other.capitalize()
    known = {n for names in GIVEN.values() for n in names}
    return shift(word, key, lambda w: w not in known)


def surrogate(kind: str, value: str, key: bytes) -> str:
    """The surrogate of one value; equal values (whatever their case) give equal ones."""
    key = hashlib.blake2b(kind.encode(), key=key, digest_size=32).digest()
    if kind == "email":  # the top-level domain stays
        at = value.rindex(".")
        return shift(value[:at], key) + value[at:]
    if kind == "ip":
        parts = [int(p) for p in value.split(".")]
        number = Cycle(key, (256,) * 4).step(int.from_bytes(bytes(parts), "big"))
        return ".".join(map(str, number.to_bytes(4, "big")))
    if kind == "secret":
        return shift(value, key, places=HEX)
    if kind == "card":  # the network's first digit and the validity stay
        sound = checksum(value) == 0
        return value[0] + shift(value[1:], key,
                                lambda v: (checksum(value[0] + v) == 0) == sound)
    if kind == "phone":  # the country code stays
        code = re.match(r"\+\d{1,3}(?=[ .(-])|\+\d{2}|", value)[0]
        return code + shift(value[len(code):], key)
    return shift(value, key)


def replace_in_text(text: str, key: bytes, known: Callable[[str, str], str]) -> tuple[str, int]:
    """Rewrite one text; also returns how many values were replaced."""
    names: dict[str, str] = {}
    count = 0

    def put(match: re.Match) -> str:
        nonlocal count
        count += 1
        kind, value = match.lastgroup, match[0]
        if kind != "name":
            return known(kind, value)
        title, *words = value.split(" ")
        names.update({w: known("word", w) for w in words if w[0].isupper()})
        return " ".join([title, *(names.get(w, w) for w in words)])

    out = "\n".join(FINDER.sub(put, line) if any(s.search(line) for s in SIGNS) else line
                    for line in text.split("\n"))
    if names:  # later mentions without a title; surrogates just written are left alone
        done = set(names.values())
        later = re.compile(r"\b(?:" + "|".join(map(re.escape, names.keys() - done)) + r")\b")
        out = later.sub(lambda m: names[m[0]], out) if names.keys() - done else out
    return out, count


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Replace e-mail addresses, IPs, phone, card and social-security numbers, long hex
    secrets and titled names in ``text_col``.

    Returns all rows and columns, with the text rewritten and ``n_replaced`` added (a
    column of that name is replaced). ``key`` selects the cycle: the same key gives the
    same surrogates in every run. Null texts stay null with 0 replaced; repeated rows are
    rewritten alike.
    """
    ship_package(docs.sparkSession)
    secret = hashlib.blake2b(key.encode(), digest_size=32).digest()
    rest = docs.drop("n_replaced")
    at = rest.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(100_000)
        def known(kind: str, value: str) -> str:
            return name_word(value, secret) if kind == "word" else surrogate(kind, value, secret)

        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                new = [(None, 0) if t is None else replace_in_text(t, secret, known)
                       for t in part.column(at).to_pylist()]
                columns = list(part.columns)
                columns[at] = pa.array([t for t, _ in new], part.schema.field(at).type)
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array([n for _, n in new], pa.int64())],
                    names=[*part.schema.names, "n_replaced"])

    return rest.mapInArrow(run, T.StructType([*rest.schema.fields,
                                              T.StructField("n_replaced", T.LongType())]))
