import random

import pytest

from mirrorlog.llm.decontamination import (
    PositionalIndex,
    contamination_report,
    decontaminate,
)
from mirrorlog.session import create_small_df
from tests.comparing import assert_rows
from tests.llm import brute_force
from tests.llm.building import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_corpus,
    prose,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def random_text(seed: int, n_words: int) -> str:
    return " ".join(
        random.Random(seed).choices(["a", "a", "b", "C", "d,", "é"], k=n_words)
    )


def build_report(spark, docs, items, segment_bytes=200, **options):
    index = PositionalIndex.build(make_corpus(spark, docs), segment_bytes=segment_bytes)
    return contamination_report(
        index, index.search(create_small_df(spark, items, ITEMS_SCHEMA), **options)
    )


def test_matches_ignore_case_and_punctuation_but_never_span_two_documents(spark):
    docs = [
        (1, "x One, two-THREE four! y two three four"),
        (2, "x one two"),
        (3, "three É"),
        (4, "é"),
    ]
    report = build_report(
        spark,
        docs,
        [(10, "one two three four"), (9, "two three four"), (8, "é")],
        width=3,
    )
    assert sorted(report.collect()) == [
        (1, 9, [(1, 5), (6, 9)], 7, ["10", "9"]),
        (2, 3, [], 0, []),
        (3, 2, [], 0, []),
        (4, 1, [(0, 1)], 1, ["8"]),
    ]


@pytest.mark.parametrize(
    "block_bytes", [200, 1 << 20], ids=["several blocks", "one block"]
)
def test_edge_case_documents_and_items_match_brute_force(either, block_bytes):
    docs = [
        *EDGE_CASE_ROWS,
        *((doc_id, random_text(doc_id, doc_id)) for doc_id in range(60)),
        (70, "a " * 5000),
    ]
    items = [
        *((item_id, random_text(100 + item_id, 3 + item_id)) for item_id in range(8)),
        (3, prose(904, 30)),
        (None, prose(14_999, 12)),
        (20, None),
        (21, "?!"),
        *[(22, "a " * 9)] * 2,
    ]
    report = build_report(either, docs, items, width=5, block_bytes=block_bytes)
    assert_rows(
        report.drop("hit_spans"),
        brute_force.compute_ngram_overlap(docs, items, width=5),
    )


@pytest.mark.parametrize("slop", [1, 3])
def test_proximity_search_matches_minimal_spans_within_slop(spark, slop):
    phrases = [["a", "b", "a", "é"], ["d", "c", "c"]]

    def has_subsequence(words, phrase):
        remaining = iter(words)
        return all(word in remaining for word in phrase)

    def find_hit_positions(words):
        return {
            position
            for phrase in phrases
            for start in range(len(words))
            for end in range(start + 1, min(len(words), start + len(phrase) + slop) + 1)
            if has_subsequence(window := words[start:end], phrase)
            and not has_subsequence(window[1:], phrase)
            and not has_subsequence(window[:-1], phrase)
            for position in range(start, end)
        }

    docs = [(doc_id, random_text(doc_id, doc_id)) for doc_id in range(80)]
    rows = build_report(
        spark, docs, list(enumerate(map(" ".join, phrases))), slop=slop
    ).collect()
    hit_positions = {
        row.doc_id: {position for span in row.hit_spans for position in range(*span)}
        for row in rows
    }
    assert hit_positions == {
        doc_id: find_hit_positions(brute_force.terms(text)) for doc_id, text in docs
    } and any(hit_positions.values())


def test_persisted_index_can_be_reopened_and_searched(spark, tmp_path):
    PositionalIndex.build(
        make_corpus(spark, [(1, "a b c"), (2, "c b a")]), f"{tmp_path}/index"
    )
    matches = PositionalIndex.open(spark, f"{tmp_path}/index").search(
        create_small_df(spark, [(5, "b a")], ITEMS_SCHEMA)
    )
    assert_rows(
        matches.select("document.doc_id", "item_id", "start", "end"), [(2, "5", 1, 3)]
    )


def test_drops_only_contaminated_rows_even_with_duplicate_ids(either):
    items = create_small_df(
        either,
        [(1, prose(904, 10)), (2, prose(903, 10)), (3, prose(905, 9) + " other")],
        ITEMS_SCHEMA,
    )
    decontaminated = decontaminate(
        with_conflicting_columns(make_corpus(either, EDGE_CASE_ROWS)), items
    )
    assert_rows(
        decontaminated.select("doc_id", "text"),
        [
            row
            for row in EDGE_CASE_ROWS
            if row[1] not in (prose(903, 30), prose(904, 30))
        ],
    )
    assert_columns_preserved(decontaminated)


def test_empty_corpus_or_benchmark_has_no_matches(spark):
    assert build_report(spark, [], [(1, "a")]).collect() == []
    assert build_report(spark, [(1, "a")], []).collect() == [(1, 1, [], 0, [])]
