"""Deduplicate runs of lines across the corpus by winnowing over line hashes.

A window is a minimal run that meets the length threshold. The line with the minimum hash in each window is a
fingerprint, so identical runs always have identical fingerprints (S. Schleimer et al., "Winnowing", 2003). Each
occurrence of a fingerprint is joined to its first occurrence, and the match is extended in both directions. Windows
left uncovered, for example around a boilerplate line, are then compared with each other. The result is exact up to
64-bit hash collisions, and each position is paired with at most one other.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_position,
    array_prepend,
    coalesce,
    col,
    count,
    expr,
    flatten,
    inline,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from mirrorlog.llm.arrays import map_rows
from mirrorlog.llm.corpus import (
    DOCUMENT,
    DOCUMENT_TYPE,
    document_key,
    hint_shuffle_hash,
    let,
    merge_spans,
    text_or_empty,
    with_lookup,
)
from mirrorlog.operators.scratch import ScratchStore
from mirrorlog.operators.skew import HotKeys, salted_join

# Well below the target passage length of 50 words: a passage that starts and ends mid-line only repeats inner lines.
MIN_WORDS = 20
MIN_LINES = 2

# `before` and `after` hold the hashes of the surrounding lines within the fingerprint's windows, nearest first.
_FINGERPRINTS_SCHEMA = (
    f"{DOCUMENT} {DOCUMENT_TYPE}, line int, fingerprint long, before array<long>, after array<long>,"
    " windows array<struct<back: int, ahead: int, start: int, end: int>>"
)


def winnow(text: bytes, min_words: int, min_lines: int) -> Iterator[tuple]:
    """Yield (line, fingerprint, before, after, windows) for each line that has the minimum hash in some window."""
    lines = text.split(b"\n")
    non_blank = [
        (line_no, n_words)
        for line_no, line in enumerate(lines)
        if (n_words := len(line.split(None, min_words)))
    ]
    line_numbers = [*(line_no for line_no, _ in non_blank), len(lines)]
    hashes = [
        xxh3_64_intdigest(lines[line_no].strip()) - 2**63 for line_no, _ in non_blank
    ]
    word_offsets = [0, *accumulate(n_words for _, n_words in non_blank)]

    # Take the minimal runs starting and ending at each line, so that any longer run is a union of windows.
    windows = set()
    for boundary, offset in enumerate(word_offsets):
        windows.add(
            (
                boundary,
                min(
                    boundary + min_lines, bisect_left(word_offsets, offset + min_words)
                ),
            )
        )
        windows.add(
            (
                max(
                    boundary - min_lines,
                    bisect_right(word_offsets, offset - min_words) - 1,
                ),
                boundary,
            )
        )
    windows_by_line = defaultdict(list)
    for start, end in windows:
        if start >= 0 and end <= len(hashes):
            min_idx = hashes.index(min(hashes[start:end]), start)
            windows_by_line[min_idx].append(
                (
                    min_idx - start,
                    end - min_idx - 1,
                    line_numbers[start],
                    line_numbers[end],
                )
            )
    for min_idx, line_windows in windows_by_line.items():
        back, ahead, _, _ = map(max, zip(*line_windows, strict=True))
        before = hashes[min_idx - back : min_idx][::-1]
        after = hashes[min_idx + 1 : min_idx + 1 + ahead]
        yield line_numbers[min_idx], hashes[min_idx], before, after, line_windows


def find_repeated_runs(
    docs: DataFrame, min_words: int = MIN_WORDS, min_lines: int = MIN_LINES
) -> DataFrame:
    """Return the line `spans` (zero-based, end exclusive) that duplicate earlier runs, per affected `document`."""
    if min_words < 1 or min_lines < 1:
        raise ValueError("a run has at least one word and one line")

    def winnow_rows(rows: Iterable[tuple]) -> Iterator[tuple]:
        return (
            (document, *record)
            for document, text in rows
            for record in winnow(text, min_words, min_lines)
        )

    scratch = ScratchStore(docs.sparkSession)
    texts = docs.select(
        document_key().alias(DOCUMENT), text_or_empty().cast("binary").alias("text")
    )
    fingerprints = scratch.save(map_rows(texts, winnow_rows, _FINGERPRINTS_SCHEMA))
    matches = _match_to_first_occurrence(
        fingerprints, "fingerprint", [DOCUMENT, "line", "before", "after"], scratch
    )
    windows = scratch.save(_extend_matches_to_windows(matches))
    fallback_matches = _match_to_first_occurrence(
        windows.filter("NOT covered"), "lines", [DOCUMENT, "start"], scratch
    )
    return scratch.save(
        merge_spans(
            windows.filter("covered").unionByName(fallback_matches.drop("first"))
        )
    )


def remove_repeated_lines(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    min_lines: int = MIN_LINES,
    name: str = "removed_lines",
) -> DataFrame:
    """Remove runs of lines from `text` that also start earlier in the corpus, and add their spans as column `name`.

    A run needs at least `min_words` words or `min_lines` lines. Occurrences are ordered by `doc_id` (nulls first), then
    by text hash, then by line number, so the first occurrence of every line is kept. Lines are split on line feeds and
    compared without surrounding whitespace. Blank lines are ignored when matching, and are kept or removed with the
    preceding line. All rows are returned: a text without duplicates is unchanged, including null, and a fully
    duplicated text becomes empty. Identical input rows are not deduplicated against each other.
    """

    def build_output_columns(lookup_row: Column) -> dict[str, Column]:
        spans, text = lookup_row["spans"], col("text")
        deduplicated = when(spans.isNull(), text).otherwise(
            _remove_line_spans(text, spans)
        )
        return {"text": deduplicated, name: coalesce(spans, array())}

    repeated_runs = hint_shuffle_hash(find_repeated_runs(docs, min_words, min_lines))
    return with_lookup(
        docs, document_key(), repeated_runs, DOCUMENT, build_output_columns
    )


def _match_to_first_occurrence(
    df: DataFrame, key: str, order_cols: list[str], scratch: ScratchStore
) -> DataFrame:
    """Return the rows after the first per `key`, ordered by `order_cols`, with that row's `order_cols` as `first`."""
    sort_key = struct(*order_cols)
    first_rows = (
        df.groupBy(key)
        .agg(F.min(sort_key).alias("first"), count("*").alias("rows"))
        .filter("rows > 1")
        .drop("rows")
    )
    return salted_join(
        df, scratch.save(first_rows), [key], HotKeys.find(df, [key])
    ).filter(sort_key > col("first"))


def _extend_matches_to_windows(matches: DataFrame) -> DataFrame:
    """Extend each match in both directions and explode its windows, adding a `covered` flag and a `lines` hash."""
    before, after = col("before"), col("after")
    extended = matches.withColumns(
        {
            "left": _common_prefix_length(before, col("first.before")),
            "right": _common_prefix_length(after, col("first.after")),
        }
    )
    window_hash = xxhash64(
        "back",
        F.slice(before, 1, col("back")),
        "fingerprint",
        F.slice(after, 1, col("ahead")),
    )
    is_covered = expr("back <= left AND ahead <= right")
    windows = extended.select("*", inline("windows"))
    return windows.select(
        DOCUMENT,
        "start",
        "end",
        is_covered.alias("covered"),
        window_hash.alias("lines"),
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the common prefix of two arrays."""
    return (
        array_position(
            array_append(zip_with(left, right, lambda a, b: a.eqNullSafe(b)), False),
            False,
        )
        - 1
    )


def _remove_line_spans(text: Column, spans: Column) -> Column:
    """Remove the lines in `spans`, returning an empty string if only blank lines remain."""

    def build_range(start: Column, end: Column) -> Column:
        return when(start < end, sequence(start, end - 1)).otherwise(array())

    def join_remaining_lines(lines: Column) -> Column:
        gaps = zip_with(
            array_prepend(spans["end"], 0),
            array_append(spans["start"], size(lines)),
            build_range,
        )
        return array_join(
            transform(flatten(gaps), lambda line_no: lines[line_no]), "\n"
        )

    return regexp_replace(let(split(text, "\n"), join_remaining_lines), r"\A\s++\z", "")
