"""Vectorized detection of the offsets at which a byte-level tokenizer is guaranteed to start a new token."""

import re

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from mirrorlog.llm.bpe_vocabulary import Vocabulary

# One example per character class: letter, digit, symbol. A character that forms a word with none is whitespace.
_CLASS_EXAMPLES = "a1!"
_WHITE_SPACE = len(_CLASS_EXAMPLES)
# English contraction suffixes that byte-level tokenizers treat as separate words.
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")


def fragment_starts(
    data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Return each fragment's start offset in the concatenated UTF-8 `data`, followed by the final end offset."""
    raw_bytes = data.tobytes()
    special_spans = _special_spans(raw_bytes, offsets, vocabulary)
    # Text edges and special tokens are hard boundaries: each side is tokenized independently.
    hard_boundaries = np.zeros(len(data) + 1, bool)
    hard_boundaries[offsets] = True
    hard_boundaries[[edge for span in special_spans for edge in span]] = True

    boundaries = _word_boundaries(data, hard_boundaries)
    for match in _CONTRACTION.finditer(raw_bytes):
        start, end = match.span()
        if boundaries[start] and not hard_boundaries[start + 1 : end].any():
            boundaries[start + 1], boundaries[end] = False, True
    boundaries[1:-1] |= forced_boundaries(data, vocabulary)
    for start, end in special_spans:
        boundaries[start + 1 : end] = False
    return np.flatnonzero(boundaries)


def forced_boundaries(data: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Return a mask of the adjacent byte pairs that appear in no token and so can never be merged."""
    return ~vocabulary.joinable.take(data[:-1].astype(np.uint16) << 8 | data[1:])


def _special_spans(
    raw_bytes: bytes, offsets: np.ndarray, vocabulary: Vocabulary
) -> list[tuple[int, int]]:
    present_tokens = sorted(
        (token for token in vocabulary.specials if token in raw_bytes),
        key=len,
        reverse=True,
    )
    if not present_tokens:
        return []
    pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
    text_spans = zip(offsets[:-1], offsets[1:], strict=True)
    return [
        match.span()
        for start, end in text_spans
        for match in pattern.finditer(raw_bytes, start, end)
    ]


def _word_boundaries(data: np.ndarray, hard_boundaries: np.ndarray) -> np.ndarray:
    """Return a mask of word boundaries, where a word is a run of one character class.

    The last whitespace character before a word is attached to it if it is a space, and is split off otherwise.
    """
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    is_char_start = data & 0xC0 != 0x80
    classes = _classes(code_points)
    is_hard_boundary = hard_boundaries[:-1][is_char_start]
    is_space = classes == _WHITE_SPACE
    precedes_word = is_space[:-1] & ~is_space[1:] & ~is_hard_boundary[1:]
    is_word_start = is_hard_boundary.copy()
    is_word_start[1:] |= (classes[1:] != classes[:-1]) & (code_points[:-1] != ord(" "))
    is_word_start[:-1] |= precedes_word
    boundaries = hard_boundaries.copy()
    boundaries[:-1][is_char_start] = is_word_start
    return boundaries


def _classes(code_points: np.ndarray) -> np.ndarray:
    """Classify each distinct code point using the tokenizer's own Unicode tables, which differ from Python's."""
    class_lookup = np.zeros(int(code_points.max(initial=0)) + 1, np.uint8)
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for code in np.flatnonzero(np.bincount(code_points)):
        matches = (
            class_id
            for class_id, example in enumerate(_CLASS_EXAMPLES)
            if len(pre_tokenize(example + chr(code))) == 1
        )
        class_lookup[code] = next(matches, _WHITE_SPACE)
    return class_lookup.take(code_points)
