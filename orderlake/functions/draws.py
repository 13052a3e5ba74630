"""Deterministic pseudorandom values that depend only on a seed, a label and the row id."""

import hashlib
import json
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_add,
    from_json,
    lit,
    lpad,
    md5,
    shiftrightunsigned,
    xxhash64,
)

# Components of synthetic words, town names and street names.
_SYLLABLES = tuple(
    consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"
)
_WORD_ENDINGS = ("", "l", "m", "n", "nd", "r", "s", "st", "th", "x")
_TOWN_ENDINGS = (
    "bridge",
    "by",
    "dale",
    "field",
    "ford",
    "ham",
    "moor",
    "stead",
    "wick",
    "worth",
)
_STREET_SUFFIXES = ("Avenue", "Close", "Lane", "Road", "Row", "Square", "Street", "Way")


@dataclass(frozen=True)
class DeterministicRandom:
    """Per-row uniform random value generator. Values with different labels are independent.

    Values come from hashing the row id, whereas `rand` depends on the partitioning, so a
    retried task produces exactly the same output as the original attempt.
    """

    seed: int
    row_id: Column

    def below(self, label: str, bound: int) -> Column:
        """Generate an integer from 0 (inclusive) to `bound` (exclusive)."""
        row_hash = xxhash64(lit(self._stream(label)), self.row_id.cast("bigint"))
        return shiftrightunsigned(row_hash, 1) % bound

    def integer(self, label: str, low: int, high: int) -> Column:
        """Generate a 32-bit integer from `low` to `high`, inclusive."""
        return (self.below(label, high - low + 1) + low).cast("int")

    def choice(self, label: str, values: Sequence[str]) -> Column:
        """Choose a random element of `values`."""
        options = from_json(lit(json.dumps(list(values))), "array<string>")
        return options[self.below(label, len(values))]

    def day(self, label: str, start_date: date, end_date: date) -> Column:
        """Generate a date from `start_date` to `end_date`, inclusive."""
        return date_add(
            lit(start_date), self.integer(label, 0, (end_date - start_date).days)
        )

    def uuid(self, label: str) -> Column:
        """Generate a lowercase version 4 UUID with 122 random bits."""
        digest = md5(concat(lit(f"{self.seed}:{label}:"), self.row_id.cast("string")))
        return concat(
            digest.substr(1, 8),
            lit("-"),
            digest.substr(9, 4),
            lit("-4"),
            digest.substr(14, 3),
            self.choice(f"{label} variant", ("-8", "-9", "-a", "-b")),
            digest.substr(18, 3),
            lit("-"),
            digest.substr(21, 12),
        )

    def word(self, label: str) -> Column:
        """Generate a pronounceable lowercase word."""
        return concat(
            self.choice(f"{label} start", _SYLLABLES),
            self.choice(f"{label} middle", _SYLLABLES),
            self.choice(f"{label} ending", _WORD_ENDINGS),
        )

    def name(self, label: str, endings: Sequence[str] = _WORD_ENDINGS) -> Column:
        """Generate a capitalized name."""
        return concat(
            self.choice(
                f"{label} start", [syllable.title() for syllable in _SYLLABLES]
            ),
            self.choice(f"{label} middle", _SYLLABLES),
            self.choice(f"{label} ending", endings),
        )

    def town(self, label: str) -> Column:
        """Generate a town name."""
        return self.name(label, _TOWN_ENDINGS)

    def address(self, label: str) -> Column:
        """Generate a two-line postal address: house number and street, then town and postcode."""
        street = concat_ws(
            " ",
            self.integer(f"{label} house", 1, 9999).cast("string"),
            self.name(f"{label} street"),
            self.choice(f"{label} kind", _STREET_SUFFIXES),
        )
        postcode = lpad(
            self.integer(f"{label} postcode", 1, 99999).cast("string"), 5, "0"
        )
        return concat_ws(
            "\n", street, concat_ws(" ", self.town(f"{label} town"), postcode)
        )

    def _stream(self, label: str) -> int:
        return int.from_bytes(
            hashlib.sha256(f"{self.seed}:{label}".encode()).digest()[:7], "big"
        )
