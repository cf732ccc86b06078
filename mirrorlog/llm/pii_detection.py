"""Detect PII in text using regex patterns and, for person names, a lexicon and titles."""

import ipaddress
import unicodedata
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import regex

from mirrorlog.llm.person_names import GIVEN_NAMES, Mention, NameFinder

# These scripts put no spaces around addresses or numbers, so their letters must be treated as boundaries.
_UNSPACED_SCRIPTS = regex.compile(
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Hangul}\p{Thai}ー]"
)
_OCTET = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_ALONE = r"(?<![\w+])(?<![0-9][.,-])"
_ENDS = r"(?!\w|[.,-][0-9])"
# Ten unformatted digits count as a phone number only after one of these labels.
_PHONE_LABEL = r"(?i:fax|mobile|phone|tel|telephone)\.?:? "
_PHONE_PATTERNS = (
    r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{3}\)|[0-9]{3})[ .-]?[0-9]{3}[ .-]?[0-9]{4}",
    r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\))?(?:[ .-]?[0-9]){7,12}",
    r"(?:1[ .-])?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}",
    rf"(?=[0-9])(?<=\b{_PHONE_LABEL})[0-9]{{3}} ?[0-9]{{3}} ?[0-9]{{4}}",
)
_STREET_SUFFIXES = "Avenue|Ave|Boulevard|Blvd|Drive|Lane|Road|Rd|Street|St"
_HEX_PAIR = "[0-9A-Fa-f]{2}"
_CARD_PATTERNS = (
    "[0-9]{15,16}",
    "[0-9]{4}(?:[ -][0-9]{4}){3}",
    "[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}",
)
# PII kind -> (prefilter, pattern). The prefilter runs on a linear-time engine to select texts for the full pattern.
_PII_PATTERNS = {
    "email": (
        "@",
        r"(?<![\w.%+-])[.%+-]*+\K\w[\w.%+-]*+@(?:[\w-]++\.){1,127}\p{L}{2,}",
    ),
    "iban": (
        "[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    ),
    "ipv4": (
        r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]",
        rf"(?<!\w|[0-9]\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\w|\.[0-9])",
    ),
    "ipv6": (
        ":[0-9A-Fa-f]*:",
        r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){1,6}:[0-9A-Fa-f]{1,4}(?!\w|:\w)",
    ),
    "mac": (
        f"(?:[:-]{_HEX_PAIR}){{5}}",
        rf"(?<![\w:-]){_HEX_PAIR}(?:[:-]{_HEX_PAIR}){{5}}(?![:-]?\w)",
    ),
    "phone": (
        rf"(?:\+|{_PHONE_LABEL})[0-9]|[0-9]{{3}}[.-][0-9]{{4}}",
        rf"(?<![\w+])(?:{'|'.join(_PHONE_PATTERNS)})(?![0-9])",
    ),
    "street": (
        rf" (?:{_STREET_SUFFIXES})\b",
        rf"{_ALONE}[1-9][0-9]{{0,4}}(?: \p{{Lu}}\p{{Ll}}++){{1,3}}(?= (?:{_STREET_SUFFIXES})\b)",
    ),
    "card": ("[0-9]{4}[ -]?[0-9]{4}", f"{_ALONE}(?:{'|'.join(_CARD_PATTERNS)}){_ENDS}"),
    "password": (
        "(?i)passw(?:or)?d",
        r"""(?i)passw(?:or)?d["']? ?[:=] ?["']?\K\w[\w!#$%&*+/.=?@^~-]{4,}\w""",
    ),
    "ssn": (
        "[0-9]{3}-[0-9]{2}-[0-9]{4}",
        f"{_ALONE}[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}{_ENDS}",
    ),
}


def script_of(letter: str) -> str:
    return unicodedata.name(letter, "LATIN").partition(" ")[0]


def iban_remainder(iban: str) -> int:
    """Return the IBAN's mod-97 checksum, which is 1 when the check digits are valid."""
    compact = iban.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
    )


@dataclass(frozen=True)
class Detector:
    """Detects email, network and street addresses, phone and card numbers, IBANs, SSNs, passwords and names.

    `genders` maps each known given name to its gender.
    """

    genders: Mapping[str, str]

    @classmethod
    def with_names(
        cls, names_by_gender: Mapping[str, list[str]] = GIVEN_NAMES
    ) -> "Detector":
        return cls(
            {
                name: gender
                for gender, names in names_by_gender.items()
                for name in names
            }
        )

    def mentions(self, texts: pa.Array) -> Iterator[tuple[int, str, list[Mention]]]:
        """Yield (index, text, mentions) for each text with PII. On overlap, keep the earliest, then longest, match."""
        name_finder = NameFinder(self.genders)
        matchers = [
            (prefilter, partial(_find_pattern_mentions, regex.compile(pattern), kind))
            for kind, (prefilter, pattern) in _PII_PATTERNS.items()
        ]
        candidates_by_index: dict[int, list[Mention]] = {}
        for prefilter, matcher in [*matchers, (name_finder.hint, name_finder.mentions)]:
            for index in pc.indices_nonzero(
                pc.match_substring_regex(texts, prefilter)
            ).to_pylist():
                candidates_by_index.setdefault(index, []).extend(
                    matcher(texts[index].as_py())
                )
        for index, candidates in sorted(candidates_by_index.items()):
            non_overlapping = []
            for mention in sorted(candidates, key=lambda m: (m.start, -m.end)):
                if not non_overlapping or mention.start >= non_overlapping[-1].end:
                    non_overlapping.append(mention)
            if non_overlapping:
                yield index, texts[index].as_py(), non_overlapping


def _find_pattern_mentions(
    pattern: "regex.Pattern", kind: str, text: str
) -> list[Mention]:
    matches = pattern.finditer(
        text if text.isascii() else _UNSPACED_SCRIPTS.sub("\n", text)
    )
    return [
        Mention(*match.span(), kind) for match in matches if _is_valid(kind, match[0])
    ]


def _is_valid(kind: str, value: str) -> bool:
    """Validate IPv6 and IBAN matches. Card checksums are skipped because a mistyped number is still sensitive."""
    if kind == "ipv6":
        try:
            ipaddress.IPv6Address(value)
        except ValueError:
            return False
    return kind != "iban" or iban_remainder(value) == 1
