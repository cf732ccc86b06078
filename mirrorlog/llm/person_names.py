"""Detect person names in text and infer their gender, using a given-name lexicon and titles."""

from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import regex

GIVEN_NAME, FAMILY_NAME = NAME_KINDS = ("given_name", "family_name")
ANY_GENDER = "any"

# Common given names by gender, in Latin, Cyrillic and Greek script. Names that are also common words are excluded.
GIVEN_NAMES = {
    "female": """
        Alice Amanda Anna Barbara Camille Carmen Catherine Charlotte Claire Elena Elizabeth Emily Emma Fatima Hannah
        Helen Ingrid Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria María Marie Mary
        Monika Nancy Nathalie Olivia Patricia Petra Priya Sabine Sandra Sarah Sofia Sophie Susan Ursula
        Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна
        Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία
    """.split(),
    "male": """
        Ahmed Andreas Andrew Antonio Brian Carlos Charles Christopher Daniel David Edward François George Hans Henry
        Jacques James Javier John José Joseph Juan Jürgen Kevin Klaus Luis Manuel Matthew Michael Miguel Mohammed
        Nicolas Paul Pedro Peter Philippe Pierre Rahul Richard Robert Stefan Steven Thomas William Wolfgang
        Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей
        Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης
    """.split(),
}
# Titles that precede a capitalised name, keyed by implied gender.
_TITLES = {
    "female": "Frau Madame Miss Mlle Mme Mrs Ms Señora Sra Госпожа Κυρία".split(),
    "male": "Herr Monsieur Mr Señor Sr Господин Κύριος".split(),
    ANY_GENDER: "Dr Prof".split(),
}
# Initials and particles, which may precede any name part except a leading known given name.
_NAME_CONNECTORS = r"(?:\p{Lu}\. ?|(?:bin|da|de|del|den|der|di|du|la|van|von) ){0,3}"
_WORD = r"(?:Ma?c|[DO]['’])?\p{Lu}[\p{Ll}\p{M}]++"
_PART = rf"(?P<part>{_WORD}(?:-{_WORD})?)\b"
# The portion of a name part to replace, preserving hyphens and prefixes such as Mc.
_STEM = regex.compile(r"\b(?:Ma?c(?=\p{Lu}))?\K\p{L}[\p{L}\p{M}]++\b")

# In caseless scripts, only an honorific identifies a name. These (honorific, name) patterns cover suffixes in
# Chinese, Japanese and Korean, and prefixes in Arabic, Hebrew and Hindi.
_HONORIFIC_SUFFIXES = (
    ("先生|女士|小姐", r"[王李张刘陈杨黄赵吴周徐孙马朱胡郭何林]\p{Han}{0,2}"),
    ("さん|様", r"(?<![\p{Han}おご])\p{Han}{2,4}"),
    (" ?씨| 님", r"\b[김이박최정강조윤장임]\p{Hangul}{1,2}"),
)
_HONORIFIC_PREFIXES = (
    ("السيد|السيدة|الدكتور|الدكتورة", r"\p{Arabic}"),
    ("מר|גברת", r"\p{Hebrew}"),
    ("श्री|श्रीमती", r"\p{Devanagari}"),
)
_CASELESS_NAME_PATTERN = regex.compile(
    "|".join(
        [f"{name}(?={honorific})" for honorific, name in _HONORIFIC_SUFFIXES]
        + [
            rf"\b(?:{honorific}) \K(?={script})\p{{L}}[\p{{L}}\p{{M}}]++"
            for honorific, script in _HONORIFIC_PREFIXES
        ]
    )
)
_SYLLABLES = regex.compile(r"[\p{Han}\p{Hangul}]{2,4}")


class Mention(NamedTuple):
    """A span of code points, end exclusive. For given names, `gender` is inferred from the lexicon or the text."""

    start: int
    end: int
    kind: str
    gender: str = ANY_GENDER


class NameFinder:
    """Detect names: a title followed by up to three capitalised parts, or a known given name followed by up to two.

    Each part is a separate mention, and is also matched elsewhere in the same text, verbatim or in upper case.
    Initials and particles are skipped. `genders` maps each known given name to its gender.
    """

    def __init__(self, genders: Mapping[str, str]) -> None:
        self._genders = genders
        given = _build_alternation(genders)
        title = _build_alternation(
            title for titles in _TITLES.values() for title in titles
        )
        titled_name = rf"(?:(?P<title>{title})\.? ){{1,3}}+{_NAME_CONNECTORS}{_PART}(?: {_NAME_CONNECTORS}{_PART}){{0,2}}"
        self._pattern = regex.compile(
            rf"\b(?:{titled_name}|(?P<part>{given}(?:-{_WORD})?)(?: {_NAME_CONNECTORS}{_PART}){{1,2}})"
        )
        honorifics = (
            honorific for honorific, _ in (*_HONORIFIC_SUFFIXES, *_HONORIFIC_PREFIXES)
        )
        # Prefilter pattern: matches every text that contains a name, and can run on a linear-time regex engine.
        self.hint = "|".join(
            [rf"(?:{title}\.? |{given}[ -]){_NAME_CONNECTORS}\p{{Lu}}", *honorifics]
        )

    def mentions(self, text: str) -> list[Mention]:
        """Return the name mentions in `text`. They are unordered and may overlap."""
        caseless_mentions = [
            Mention(*match.span(), FAMILY_NAME)
            for match in _CASELESS_NAME_PATTERN.finditer(text)
        ]
        seen_names = {
            text[mention.start : mention.end]: (FAMILY_NAME, ANY_GENDER)
            for mention in caseless_mentions
        }
        for run in _SYLLABLES.finditer(text, overlapped=True) if seen_names else ():
            lengths = (
                length
                for length in range(2, len(run[0]) + 1)
                if run[0][:length] in seen_names
            )
            caseless_mentions += [
                Mention(run.start(), run.start() + length, FAMILY_NAME)
                for length in lengths
            ]
        for match in self._pattern.finditer(text):
            for name, kind, gender in self._parts(match):
                if name not in seen_names or gender != ANY_GENDER:
                    seen_names[name] = seen_names[name.upper()] = kind, gender
        words = _STEM.finditer(text) if seen_names else ()
        return caseless_mentions + [
            Mention(*word.span(), *seen_names[word[0]])
            for word in words
            if word[0] in seen_names
        ]

    def _parts(self, match: "regex.Match") -> Iterator[tuple[str, str, str]]:
        """Yield (name, kind, gender) for each stem.

        The first of several parts is treated as a given name, and its gender defaults to the one its title implies.
        """
        parts = match.captures("part")
        titles = set(match.captures("title"))
        title_gender = next(
            (gender for gender, forms in _TITLES.items() if titles.intersection(forms)),
            ANY_GENDER,
        )
        for idx, part in enumerate(parts):
            for name in _STEM.findall(part):
                if name in self._genders or (idx == 0 and len(parts) > 1):
                    yield name, GIVEN_NAME, self._genders.get(name, title_gender)
                else:
                    yield name, FAMILY_NAME, ANY_GENDER


def _build_alternation(words: Iterable[str]) -> str:
    """Build a regex that matches any of `words`, or never matches if there are none."""
    return "(?:" + ("|".join(map(regex.escape, words)) or r"[^\s\S]") + ")"
