"""Build a segment of a positional inverted index and run phrase queries against it."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mirrorlog.llm.arrays import (
    binary_array,
    bounded_slices,
    lengths_to_offsets,
    concat_ranges,
    utf8_bytes,
)

# Lowercases A-Z and maps delimiter bytes to 0. Tokens consist of letters, digits and any non-ASCII bytes.
_CASE_FOLD_TABLE = bytes(
    ord(bytes([byte]).lower()) if byte >= 0x80 or chr(byte).isalnum() else 0
    for byte in range(256)
)
# Maximum number of candidate positions per batch, unless a single posting list is longer.
_CANDIDATE_BATCH_SIZE = 1 << 20
_POSITION_BITS = 32


def tokenise(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, the term id of each token, and the token offsets of the texts."""
    data, offsets = utf8_bytes(texts)
    folded = np.frombuffer(
        np.insert(data, offsets, 0).tobytes().translate(_CASE_FOLD_TABLE), np.uint8
    )
    in_token = folded != 0
    boundaries = np.flatnonzero(in_token[1:] != in_token[:-1])
    starts, ends = boundaries[::2], boundaries[1::2]
    tokens = binary_array(
        folded[in_token], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    return (
        tokens.dictionary,
        tokens.indices.to_numpy(),
        np.searchsorted(starts, offsets + np.arange(len(offsets))),
    )


def build_postings(term_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the term frequencies and all token positions, sorted by term id and then by position."""
    postings = np.sort(
        term_ids.astype(np.int64) << _POSITION_BITS | np.arange(len(term_ids))
    )
    return np.bincount(term_ids).astype(np.int32), postings.astype(np.int32)


def pack(values: np.ndarray) -> bytes:
    """Serialize 32-bit integers with byte stream splitting, lowest bytes first, to improve compression."""
    return values.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(
        np.frombuffer(packed, np.uint8).reshape(4, -1).T.tobytes(), "<i4"
    )


@dataclass(frozen=True)
class Phrases:
    """Equal-length phrases, each with a row of term ids in `words` and its source text's index in `sources`."""

    words: np.ndarray
    sources: np.ndarray


def extract_ngrams(texts: pa.Array, ngram_size: int) -> tuple[pa.Array, list[Phrases]]:
    """Return the vocabulary and each text's distinct n-grams. A text with 1 to `ngram_size` tokens is one n-gram."""
    terms, term_ids, offsets = tokenise(texts)
    token_counts = np.diff(offsets)
    lengths = np.minimum(token_counts, ngram_size)
    groups = []
    for length in np.unique(lengths[lengths > 0]):
        text_indices = np.flatnonzero(lengths == length)
        ngram_counts = token_counts[text_indices] - length + 1
        ngrams = term_ids[
            concat_ranges(offsets[text_indices], ngram_counts)[:, None]
            + np.arange(length)
        ]
        distinct = np.unique(
            np.column_stack(
                [np.repeat(text_indices, ngram_counts).astype(np.int32), ngrams]
            ),
            axis=0,
        )
        groups.append(Phrases(distinct[:, 1:], distinct[:, 0]))
    return terms, groups


class Segment:
    """Posting lists for a small batch of whole documents, with token positions running from 0 across the batch."""

    def __init__(
        self,
        terms: pa.Array,
        frequencies: np.ndarray,
        positions: np.ndarray,
        n_words: np.ndarray,
    ) -> None:
        self._terms = terms
        # Out-of-vocabulary terms have id -1, which indexes the appended frequency of 0.
        self._frequencies = np.append(frequencies, 0)
        self._first_postings = lengths_to_offsets(frequencies)
        self._positions = positions
        self._document_offsets = lengths_to_offsets(n_words)
        # Store all posting lists as one sorted array of packed (term, position) keys, with a sentinel at each end.
        postings = (
            np.repeat(np.arange(len(terms)) << _POSITION_BITS, frequencies) + positions
        )
        self._postings = np.concatenate([[-(2**62)], postings, [2**62]])

    def numbers_of(self, terms: pa.Array) -> np.ndarray:
        return pc.index_in(terms, self._terms).fill_null(-1).to_numpy().astype(np.int64)

    def find(self, phrases: np.ndarray, slop: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Match phrases given as rows of term ids, yielding batches of (phrase, document, start, end) arrays.

        A match is a minimal span within one document that contains the phrase's tokens in order, with at most `slop`
        intervening tokens. Positions are relative to the start of the document, end exclusive.
        """
        min_frequencies = self._frequencies[phrases].min(axis=1)
        candidates = np.flatnonzero(min_frequencies)
        for batch in bounded_slices(min_frequencies[candidates], _CANDIDATE_BATCH_SIZE):
            batch_phrases = phrases[candidates[batch]]
            phrase_ids, starts = self._intersect(batch_phrases, slop)
            ends = starts + batch_phrases.shape[1]
            if slop:
                phrase_ids, starts, ends = self._shortest_near(
                    batch_phrases, phrase_ids, starts, slop
                )
            doc_indices = np.searchsorted(self._document_offsets, starts, "right") - 1
            within_doc = ends <= self._document_offsets[doc_indices + 1]
            doc_starts = self._document_offsets[doc_indices]
            yield tuple(
                column[within_doc]
                for column in (
                    candidates[batch][phrase_ids],
                    doc_indices,
                    starts - doc_starts,
                    ends - doc_starts,
                )
            )

    def _intersect(
        self, phrases: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Intersect posting lists, rarest term first, after subtracting each term's offset in the phrase.

        Returns the phrase index and start of each candidate match. Positions match if they are within `slop`.
        """
        order = np.argsort(self._frequencies[phrases], axis=1)
        sorted_terms = np.take_along_axis(phrases, order, axis=1)
        counts = self._frequencies[sorted_terms[:, 0]]
        phrase_ids = np.repeat(np.arange(len(phrases)), counts)
        starts = (
            self._positions[
                concat_ranges(self._first_postings[sorted_terms[:, 0]], counts)
            ]
            - order[phrase_ids, 0]
        )
        for step in range(1, phrases.shape[1]):
            expected = starts + order[phrase_ids, step]
            is_match = (
                self._next(sorted_terms[phrase_ids, step], expected - slop)
                <= expected + slop
            )
            phrase_ids = phrase_ids[is_match]
            starts = starts[is_match]
        return phrase_ids, starts

    def _shortest_near(
        self, phrases: np.ndarray, phrase_ids: np.ndarray, starts: np.ndarray, slop: int
    ) -> np.ndarray:
        """Find minimal spans by scanning from each possible start to the earliest end, then back to the latest start."""
        cursors, phrase_ids = concat_ranges(
            starts - slop, np.full(len(starts), slop + 1)
        ), np.repeat(phrase_ids, slop + 1)
        max_ends = cursors + phrases.shape[1] + slop
        for term_ids in phrases.T:
            cursors = self._next(term_ids[phrase_ids], cursors) + 1
            phrase_ids, cursors, max_ends = (
                column[cursors <= max_ends]
                for column in (phrase_ids, cursors, max_ends)
            )
        ends = cursors
        for term_ids in phrases.T[::-1]:
            cursors = self._previous(term_ids[phrase_ids], cursors)
        return np.unique(np.stack([phrase_ids, cursors, ends]), axis=1)

    def _next(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or a value past all positions if none exists."""
        base = term_ids << _POSITION_BITS
        return self._postings[np.searchsorted(self._postings, base + positions)] - base

    def _previous(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's last position before the given one. The caller must ensure that one exists."""
        base = term_ids << _POSITION_BITS
        return (
            self._postings[np.searchsorted(self._postings, base + positions) - 1] - base
        )
