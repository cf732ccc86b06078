"""Generate keyed surrogates for PII that preserve its kind, format, script and gender.

Mentions that differ only in case or punctuation share a canonical form and count as one entity. An entity is described
by a keyed digest and a shape. Candidates are derived from those and an attempt number, without the original value.
"""

import hashlib
import hmac
import ipaddress
import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from string import digits

from mirrorlog.llm.person_names import ANY_GENDER, FAMILY_NAME, GIVEN_NAME, NAME_KINDS
from mirrorlog.llm.pii_detection import Detector, iban_remainder, script_of

# Consonants and vowels used to generate words, by script. Unlisted scripts fall back to Latin.
_LETTERS = {
    "LATIN": ("bcdfghklmnprstvz", "aeiou"),
    "CYRILLIC": ("бвгдзклмнпрстф", "аеиоу"),
    "GREEK": ("βγδζθκλμνπρτφχ", "αεηιο"),
    "ARABIC": ("بتجحدرسفقكلمن", "اوي"),
    "HEBREW": ("בגדזחטלסקרשת", "אוי"),
    "DEVANAGARI": ("कगचजतदनपबम", "यरलवसह"),
    "HANGUL": ("김이박최정강조윤", "민서지현수영준우"),
    "HIRAGANA": ("かさたなはまやら", "きしちにみりこと"),
    "KATAKANA": ("カサタナハマヤラ", "キシチニミリコト"),
    "CJK": ("王李张刘陈杨黄赵", "伟芳敏静强磊军洋"),
}
# Scripts in which each character is a whole syllable, so names are short.
_SYLLABIC_SCRIPTS = ("CJK", "HANGUL")
# Gender-specific name endings, by script. Family names in Latin script have none.
_GIVEN_ENDINGS = {
    "LATIN": {"female": ("na", "lia", "ssa"), "male": ("n", "rt", "lo")},
    "CYRILLIC": {"female": ("на", "лия"), "male": ("н", "слав")},
    "GREEK": {"female": ("νη", "ρία"), "male": ("νος", "λης")},
}
_FAMILY_ENDINGS = {
    "CYRILLIC": {
        "female": ("ова", "ева", "ина", "ская"),
        "male": ("ов", "ев", "ин", "ский"),
    },
    "GREEK": {"female": ("ου", "η"), "male": ("ος", "ης", "ας")},
}
_COUNTRY_CODE = re.compile(r"\+(?:[17]|\d\d)")
# Number of candidates with the entity's exact shape. Later ones are longer, so collisions cannot exhaust a shape.
_ATTEMPTS_PER_LENGTH = 8
# Number of given-name candidates drawn from the lexicon before switching to synthetic names.
_LEXICON_ATTEMPTS = 4


class _KeyedRandom:
    """Pseudorandom generator determined only by a key and a seed, reproducible across machines and Python versions."""

    def __init__(self, key: bytes, seed: bytes, max_draws: int) -> None:
        self._stream = iter(
            hashlib.shake_256(hmac.digest(key, seed, "sha256")).digest(3 * max_draws)
        )

    def pick[T](self, options: Sequence[T]) -> T:
        return options[
            int.from_bytes(next(self._stream) for _ in range(3)) % len(options)
        ]


@dataclass(frozen=True)
class SurrogateGenerator:
    key: bytes = field(repr=False)
    detector: Detector

    def digest(self, kind: str, value: str) -> bytes:
        """Return the keyed entity digest of a canonical value. All name kinds share one namespace."""
        return hmac.digest(
            self.key,
            f"{'name' if kind in NAME_KINDS else kind}:{value}".encode(),
            "sha256",
        )[:16]

    def shape(self, kind: str, value: str, gender: str = ANY_GENDER) -> str:
        """Describe the properties of a canonical value that its surrogate preserves.

        For a name these are its kind, script, gender and length. Otherwise the shape is `prefix|mask|suffix`, where
        the mask has '9' for a digit, '1' for a nonzero digit, and one placeholder letter per script. A card's suffix
        flags an invalid check digit.
        """
        if kind in NAME_KINDS:
            script = script_of(value[0])
            if kind == FAMILY_NAME:
                genders = (
                    label
                    for label, endings in _FAMILY_ENDINGS.get(script, {}).items()
                    if value.endswith(endings)
                )
                gender = next(genders, ANY_GENDER)
            return f"{kind} {script} {gender} {len(value)}"
        match kind:
            case "street":
                return f"|1{_to_format_mask(value[1:])}|"
            case "email":
                address, _, tld = value.rpartition(".")
                return f"|{_to_format_mask(address)}|.{tld}"
            case "phone":
                country = code[0] if (code := _COUNTRY_CODE.match(value)) else ""
                return f"{country}|{_to_format_mask(value[len(country) :])}|"
            case "card":
                return f"{value[0]}|{_to_format_mask(value[1:-1])}|{int(_luhn_sum(value) != 0)}"
            case "iban":
                return f"{value[:2]}00|{_to_format_mask(value[4:])}|"
        return f"|{_to_format_mask(value)}|"

    def candidate(self, kind: str, digest: bytes, shape: str, attempt: int) -> str:
        """Generate an entity's candidate surrogate for the given `attempt`, in canonical form."""
        extra_length = attempt // _ATTEMPTS_PER_LENGTH
        if kind in NAME_KINDS:
            kind, script, gender, length = shape.split(" ")
            rng = _KeyedRandom(
                self.key, digest + attempt.to_bytes(4), int(length) + extra_length + 8
            )
            return self._name(kind, script, gender, int(length), attempt, rng)
        rng = _KeyedRandom(
            self.key, digest + attempt.to_bytes(4), len(shape) + extra_length
        )
        prefix, mask, suffix = shape.split("|")
        match kind:
            case "ipv4":
                return ".".join(
                    str(rng.pick(_octet_range(len(octet), extra_length)))
                    for octet in mask.split(".")
                )
            case "ipv6":
                return ":".join(
                    f"{rng.pick(range(0x1000, 0x10000)):x}" for _ in range(8)
                )
            case "mac":
                return bytes(rng.pick(range(256)) for _ in range(6)).hex()
            case "card":
                body = prefix + _fill_format_mask(mask, extra_length, rng)
                return body + str((int(suffix) - _luhn_sum(body + "0")) % 10)
            case "iban":
                body = _fill_format_mask(mask, extra_length, rng)
                return f"{prefix[:2]}{98 - iban_remainder(prefix + body):02d}{body}"
        return prefix + _fill_format_mask(mask, extra_length, rng) + suffix

    def _name(
        self,
        kind: str,
        script: str,
        gender: str,
        length: int,
        attempt: int,
        rng: _KeyedRandom,
    ) -> str:
        if kind == GIVEN_NAME and attempt < _LEXICON_ATTEMPTS:
            lexicon_names = [
                name
                for name, label in self.detector.genders.items()
                if label == gender and script_of(name[0]) == script
            ]
            if lexicon_names:
                return rng.pick(lexicon_names).lower()
        endings = _GIVEN_ENDINGS if kind == GIVEN_NAME else _FAMILY_ENDINGS
        ending = rng.pick(endings.get(script, {}).get(gender, ("",)))
        consonants, vowels = _LETTERS.get(script, _LETTERS["LATIN"])
        stem_length = max(
            1 if script in _SYLLABIC_SCRIPTS else 4, length - len(ending)
        ) + 2 * (attempt // _ATTEMPTS_PER_LENGTH)
        # End the stem with a consonant if the ending starts with a vowel, and vice versa.
        stem_length += bool(ending) and stem_length % 2 != (ending[0] in vowels)
        return _fill_format_mask(consonants[0] * stem_length, 0, rng) + ending


def canonicalise(kind: str, mention: str) -> str:
    match kind:
        case "phone":
            number = re.sub("[^+0-9]", "", mention)
            # Only North American formats are detected without a country code.
            return number if number.startswith("+") else "+1" + number[-10:]
        case "card" | "iban" | "ssn" | "mac":
            return re.sub("[ :-]", "", mention).lower()
        case "ipv4":
            return ".".join(str(int(octet)) for octet in mention.split("."))
        case "ipv6":
            return ipaddress.IPv6Address(mention).exploded
    return mention.lower()


def match_mention_format(kind: str, surrogate: str, mention: str) -> str:
    """Apply the case and punctuation of the original mention to a canonical surrogate."""
    if kind in ("phone", "card", "iban", "ssn", "mac"):
        alnum_count = sum(map(str.isalnum, mention))
        offset = len(canonicalise(kind, mention)) - alnum_count
        chars = iter(
            surrogate[offset:] if mention.islower() else surrogate[offset:].upper()
        )
        return "".join(
            next(chars) if char.isalnum() else char for char in mention
        ) + "".join(chars)
    if mention.isupper():
        return surrogate.upper()
    if kind in (*NAME_KINDS, "street"):
        return surrogate.title()
    upper_indices = {index for index, char in enumerate(mention) if char.isupper()}
    return "".join(
        char.upper() if index in upper_indices else char
        for index, char in enumerate(surrogate)
    )


def _to_format_mask(value: str) -> str:
    def mask_char(char: str) -> str:
        if char.isascii() and not char.isalnum():
            return char
        return (
            "9"
            if char.isnumeric()
            else _LETTERS.get(script_of(char), _LETTERS["LATIN"])[0][0]
        )

    return "".join(map(mask_char, value))


def _fill_format_mask(mask: str, extra_length: int, rng: _KeyedRandom) -> str:
    """Fill a mask, left-padded by `extra_length`, with random digits and alternating consonants and vowels."""

    def fill_char(index: int, char: str) -> str:
        if char.isalpha():
            return rng.pick(_LETTERS[script_of(char)][index % 2])
        return rng.pick(digits[char == "1" :]) if char.isdigit() else char

    pad_char = mask[0] if mask[0].isalnum() else "b"
    return "".join(
        fill_char(index, char)
        for index, char in enumerate(pad_char * extra_length + mask)
    )


def _octet_range(length: int, expansion: int) -> range:
    """Return same-length octets at first, then any octet, and values over 255 only if nearly all addresses are used."""
    if expansion:
        return range(256 << max(0, expansion - 4))
    return range(10 ** (length - 1) if length > 1 else 0, min(256, 10**length))


def _luhn_sum(number: str) -> int:
    """Return the Luhn checksum, which is 0 for a card number with a valid check digit."""
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(reversed(number))
        )
        % 10
    )
