"""Log positions (LSNs).

An LSN has 80 bits, too many for any integer type. The library stores it as 20 lower-case hex digits,
which sort in the same order as the source's ten unsigned bytes.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, lower

POSITION_BYTES = 10
POSITION_PATTERN = "[0-9a-fA-F]{20}"
ZERO_POSITION = "0" * 20


def parse_position(text: object) -> str | None:
    """Return `text` in lower case if it is exactly 20 hex digits, otherwise None."""
    return (
        text.lower()
        if isinstance(text, str) and re.fullmatch(POSITION_PATTERN, text)
        else None
    )


def require_position(text: str) -> str:
    """Validate that `text` is a normalised LSN, directly comparable with stored LSNs, and return it."""
    if text is None or parse_position(text) != text:
        raise ValueError(f"{text!r} is not a position of 20 lower-case hex digits")
    return text


def format_position(number: int) -> str:
    return number.to_bytes(POSITION_BYTES, "big").hex()


def to_hex(binary: Column | str) -> Column:
    """Encode bytes as lower-case hex without a prefix, preserving empty and null values."""
    return lower(F.hex(binary))


@dataclass(frozen=True)
class LogRange:
    """An LSN range from `after` (exclusive) to `upto` (inclusive). None means unbounded on that side."""

    after: str | None = None
    upto: str | None = None

    def __post_init__(self) -> None:
        for bound in (self.after, self.upto):
            if bound is not None:
                require_position(bound)

    @classmethod
    def starting_at(cls, start_lsn: str | None, upto: str | None = None) -> "LogRange":
        """Create a range with `start_lsn` as its inclusive lower bound."""
        return cls(
            (
                None
                if start_lsn in (None, ZERO_POSITION)
                else format_position(int(start_lsn, 16) - 1)
            ),
            upto,
        )

    def cut_at(self, *positions: str) -> list["LogRange"]:
        """Split this range into adjacent subranges at `positions`, which must be ascending and within the range."""
        return [
            LogRange(*bounds)
            for bounds in pairwise([self.after, *positions, self.upto])
        ]

    def holds(self, raw_position: Column) -> Column:
        """Build a range filter on the raw binary LSN column to allow predicate pushdown."""
        return self._between(raw_position, bytes.fromhex)

    def holds_hex(self, position: Column) -> Column:
        """Build a range filter on a normalised (hex) LSN column."""
        return self._between(position, str)

    def _between(
        self, position: Column, encode_bound: Callable[[str], bytes | str]
    ) -> Column:
        condition = lit(True)
        if self.after is not None:
            condition &= position > lit(encode_bound(self.after))
        if self.upto is not None:
            condition &= position <= lit(encode_bound(self.upto))
        return condition


WHOLE_LOG = LogRange()
