"""Filter documents by readable rules that are learned from labelled ones. Texts meet only built-in functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    concat_ws,
    get,
    greatest,
    isnull,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from mirrorlog.llm.corpus import (
    sample_labelled_documents,
    let,
    text_or_empty,
    expand_struct,
)
from mirrorlog.llm.decision_list import DecisionList, learn_decision_list

WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

_WORD = r"[^\x20\x09-\x0D]+"

# The statistics that rules may test, as (numerator, denominator), so that they mean the same at any length.
_RATIOS = {
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
    "stutter_share": ("n_stutters", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "mean_word_length": ("word_chars", "n_words"),
    "mean_line_words": ("n_words", "n_lines"),
}


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add counts over each whole text, the ratios between them, and `base_failed`.

    Words are runs of anything but ASCII white space. All figures are zero for a null or blank text.

    - `n_words`, and `word_chars`, the code points in them;
    - `n_symbols` of `#*$%&|<>`, `n_capitals` of A to Z, and `n_non_letters`, the ASCII digits and punctuation;
    - `n_lines` that have a word, and `n_dup_lines` among them that equal an earlier line;
    - `n_stutters`, the words that equal the word before;
    - `n_repeat_words`, the words in any five-word window that the text has more than once;
    - `base_failed`: there are fewer than ten words, or more than a fifth of them are repeated.
    """
    counted = expand_struct(
        docs,
        let(regexp_extract_all(text_or_empty(), lit(_WORD), 0), _compute_text_counts),
    )
    ratios = {
        name: col(part) / greatest(whole, lit(1))
        for name, (part, whole) in _RATIOS.items()
    }
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    return counted.withColumns({**ratios, "base_failed": base_failed})


def learn_rules(
    docs: DataFrame,
    labels: DataFrame,
    *,
    most_examples: int = 20_000,
    least_support: int = 3,
    least_precision: float = 0.8,
) -> DecisionList:
    """Learn which of the documents that pass the base test have `label` 0 rather than 1 in `labels`.

    Only the statistics of at most `most_examples` labelled documents leave the cluster. A rule has to reject
    `least_support` bad examples with `least_precision`. Without examples of both kinds there are no rules.
    """
    sample = with_statistics(
        sample_labelled_documents(docs, labels, most_examples)
    ).filter("NOT base_failed")
    rows = sorted(sample.select("draw", "label", *_RATIOS).collect())
    bad = [row.label == 0 for row in rows]
    return learn_decision_list(
        [row[2:] for row in rows], list(_RATIOS), bad, least_support, least_precision
    )


def apply_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the statistics, `rejected_by` (the first rule that fires, or null) and `kept`, without a shuffle.

    Each row is judged alone, so ids and repeated rows do not matter. Null and empty texts fail the base test.
    """
    judged = with_statistics(docs).withColumn("rejected_by", rules.first_match())
    return judged.withColumn("kept", ~col("base_failed") & isnull("rejected_by"))


def _compute_text_counts(words: Column) -> Column:
    def counts(lines: Column) -> Column:
        figures = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": _count_characters("[#*$%&|<>]"),
            "n_capitals": _count_characters("[A-Z]"),
            "n_non_letters": _count_characters(r"[\p{Punct}0-9]"),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_stutters": size(
                F.filter(words, lambda word, place: word == get(words, place - 1))
            ),
            "n_repeat_words": when(
                _has_duplicate_window_hash(words), _count_repeated_words(words)
            ).otherwise(0),
        }
        return struct(
            *(figure.cast("long").alias(name) for name, figure in figures.items())
        )

    return let(
        F.filter(split(text_or_empty(), "\n"), lambda line: line.rlike(_WORD)), counts
    )


def _count_characters(character_class: str) -> Column:
    return regexp_count(text_or_empty(), lit(character_class))


def _window_starts(words: Column) -> Column:
    return sequence(lit(0), size(words) - WINDOW_WORDS)


def _window(words: Column, start: Column) -> list[Column]:
    return [words[start + step] for step in range(WINDOW_WORDS)]


def _has_duplicate_window_hash(words: Column) -> Column:
    """Whether two windows have the same hash. Most texts have none, and are spared the sort of their windows."""
    hashes = transform(
        _window_starts(words), lambda start: xxhash64(*_window(words, start))
    )
    return when(
        size(words) > WINDOW_WORDS,
        size(array_distinct(hashes)) <= size(words) - WINDOW_WORDS,
    )


def _count_repeated_words(words: Column) -> Column:
    """Sort the windows so that equal ones are neighbours, and measure the union of those."""

    def window(start: Column) -> Column:
        return struct(
            concat_ws(" ", *_window(words, start)).alias("words"), start.alias("start")
        )

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(own: Column, place: Column) -> Column:
            return own["words"].isin(
                get(ordered, place - 1)["words"], get(ordered, place + 1)["words"]
            )

        return sort_array(F.filter(ordered, has_twin)["start"])

    def union_size(starts: Column) -> Column:
        added = transform(
            starts,
            lambda start, place: least(
                lit(WINDOW_WORDS), start - get(starts, place - 1)
            ),
        )
        return aggregate(added, lit(0), lambda total, count: total + count)

    return let(
        let(sort_array(transform(_window_starts(words), window)), repeated_starts),
        union_size,
    )
