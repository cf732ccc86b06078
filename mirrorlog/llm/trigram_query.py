"""Convert a regular expression into a trigram query that every matching text satisfies.

Based on R. Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are lowercase ASCII, so one
index serves both case-sensitive and case-insensitive patterns. Unsupported constructs fall back to `MATCH_ALL`,
which can only add candidates.
"""

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from re import _parser

# Above this many alternatives, the cost of reading more postings outweighs the benefit of pruning candidates.
_MAX_STRINGS = 8


@dataclass(frozen=True)
class Query:
    """An AND of `terms` if `needs_all`, otherwise an OR. Each term is a trigram or a nested query."""

    needs_all: bool
    terms: frozenset["str | Query"]

    def trigrams(self) -> set[str]:
        return set().union(
            *(
                {term} if isinstance(term, str) else term.trigrams()
                for term in self.terms
            )
        )

    def evaluate[T](
        self,
        get_postings: Callable[[str], T],
        intersect: Callable = and_,
        union: Callable = or_,
    ) -> T:
        """Intersect and union the trigrams' posting lists. `MATCH_ALL` has no trigrams and cannot be evaluated."""
        postings = [
            (
                get_postings(term)
                if isinstance(term, str)
                else term.evaluate(get_postings, intersect, union)
            )
            for term in sorted(self.terms, key=str)
        ]
        return reduce(intersect if self.needs_all else union, postings)

    def __str__(self) -> str:
        return (
            "("
            + (" & " if self.needs_all else " | ").join(sorted(map(str, self.terms)))
            + ")"
        )


MATCH_ALL = Query(True, frozenset())

# Result of analysing a subpattern: either the set of all strings it can match, or a trigram query.
_MatchInfo = set[str] | Query


def build_trigram_query(pattern: str) -> Query:
    """Build the query for a Java regex. Return `MATCH_ALL` if it has no required trigram or Python lacks its syntax."""
    # Nested classes, class intersections, \v and free-spacing mode parse in both dialects, but with different meanings.
    # With Unicode case folding, an ASCII letter also matches letters that the index does not fold to it.
    if re.search(r"\[(?:\\.|[^\]\\])*(?:\[|&&)|\\[v0]|\(\?\w*[xu]", pattern):
        return MATCH_ALL
    try:
        return _as_query(_analyse_sequence(_parser.parse(pattern)))
    except re.error:
        return MATCH_ALL


def _combined(needs_all: bool, queries: Iterable[Query]) -> Query:
    terms = set()
    for query in queries:
        if query == MATCH_ALL and not needs_all:
            return MATCH_ALL
        terms |= (
            query.terms
            if query.needs_all == needs_all or len(query.terms) == 1
            else {query}
        )
    single_term = next(iter(terms)) if len(terms) == 1 else None
    return (
        single_term
        if isinstance(single_term, Query)
        else Query(needs_all, frozenset(terms))
    )


def _as_query(known: _MatchInfo) -> Query:
    if isinstance(known, Query):
        return known
    # An alternative that contains another is redundant: any text that matches it also matches the substring.
    minimal_strings = [
        text for text in known if not any(other in text for other in known - {text})
    ]
    trigram_sets = (
        frozenset(text[start : start + 3] for start in range(len(text) - 2))
        for text in minimal_strings
    )
    return _combined(False, (Query(True, trigrams) for trigrams in trigram_sets))


def _analyse_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    return _analyse_concatenation(
        _analyse_node(opcode.name, argument) for opcode, argument in nodes
    )


def _analyse_concatenation(parts: Iterable[_MatchInfo]) -> _MatchInfo:
    """Expand the cross product of adjacent parts up to `_MAX_STRINGS` strings, and AND the resulting segments."""
    required, strings = [], {""}
    for part in parts:
        if isinstance(part, Query):
            required += [strings, part]
            strings = {""}
        elif len(strings) * len(part) > _MAX_STRINGS:
            required.append(strings)
            strings = part
        else:
            strings = {prefix + suffix for prefix in strings for suffix in part}
    return (
        _combined(True, map(_as_query, [*required, strings])) if required else strings
    )


def _analyse_alternation(parts: list[_MatchInfo]) -> _MatchInfo:
    if (
        all(isinstance(part, set) for part in parts)
        and len(strings := set().union(*parts)) <= _MAX_STRINGS
    ):
        return strings
    return _combined(False, map(_as_query, parts))


def _analyse_node(opcode: str, argument) -> _MatchInfo:
    match opcode:
        case "LITERAL" if argument < 128:
            return {chr(argument).lower()}
        case "RANGE" if argument[1] - argument[0] < _MAX_STRINGS:
            return _analyse_alternation(
                [
                    _analyse_node("LITERAL", code)
                    for code in range(argument[0], argument[1] + 1)
                ]
            )
        case "IN":
            return _analyse_alternation(
                [_analyse_sequence([member]) for member in argument]
            )
        case "BRANCH":
            return _analyse_alternation(
                [_analyse_sequence(branch) for branch in argument[1]]
            )
        case "SUBPATTERN":
            return _analyse_sequence(argument[-1])
        case "AT" | "ASSERT" | "ASSERT_NOT":
            return {""}
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT":
            min_repeats, max_repeats, body = argument
            if (min_repeats, max_repeats) == (0, 1):
                return _analyse_alternation([{""}, _analyse_sequence(body)])
            # Repetitions beyond the third add no new trigrams.
            repeats = [_analyse_sequence(body)] * min(min_repeats, 3)
            return _analyse_concatenation(
                repeats if max_repeats == len(repeats) else [*repeats, MATCH_ALL]
            )
    return MATCH_ALL
