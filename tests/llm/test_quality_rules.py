import random

from mirrorlog.llm.decision_list import DecisionList, Threshold, learn_decision_list
from mirrorlog.llm.quality_rules import apply_rules, learn_rules, with_statistics
from tests.comparing import assert_rows
from tests.llm import brute_force
from tests.llm.building import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_corpus,
    make_labels,
    prose,
    with_conflicting_columns,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def test_statistics_match_hand_computed_values(spark):
    text = "a b c d e <f>\n\n \na b c d e\n \na b c d e"
    assert_rows(
        with_statistics(make_corpus(spark, [(1, text)])).select(*METRIC_COLUMNS),
        [(16, 18, 2, 1, 15, True)],
    )


def test_base_filter_word_count_and_repetition_thresholds_are_inclusive(spark):
    def make_text(num_unique_words: int) -> str:
        return "a b c d e " + " ".join(map(str, range(num_unique_words))) + " a b c d e"

    rows = [(1, prose(1, 9)), (2, prose(2, 10)), (3, make_text(40)), (4, make_text(39))]
    result_df = apply_rules(make_corpus(spark, rows), DecisionList())
    assert_rows(
        result_df.select("doc_id", "kept"),
        [(1, False), (2, True), (3, True), (4, False)],
    )


def test_statistics_match_brute_force_on_edge_cases_and_repetitive_text(spark):
    rng = random.Random(1)
    tokens = ["a ", "a ", "b ", "ab ", "\n", "\r\n", "#", "é"]
    rows = [
        *EDGE_CASE_ROWS,
        *((size, "".join(rng.choices(tokens, k=size))) for size in range(120)),
    ]
    result_df = apply_rules(
        with_conflicting_columns(make_corpus(spark, rows), "N_WORDS", "kept"),
        DecisionList(),
    )
    assert_rows(
        result_df.select("doc_id", *METRIC_COLUMNS),
        [(doc_id, *brute_force.compute_text_statistics(text)) for doc_id, text in rows],
    )
    assert_columns_preserved(result_df)


def test_sequential_covering_learns_conjunction_and_second_rule_from_noisy_labels():
    rng = random.Random(2)
    rows = [(rng.random(), rng.random(), rng.random()) for _ in range(3000)]
    is_bad = [
        ((x > 0.6 and y <= 0.5) or z > 0.9) != (rng.random() < 0.02) for x, y, z in rows
    ]
    model = learn_decision_list(
        rows, ["x", "y", "z"], is_bad, least_support=20, least_precision=0.8
    )
    actual_rules = {
        frozenset((cond.statistic, cond.above, round(cond.value, 1)) for cond in rule)
        for rule in model.rules
    }
    assert actual_rules == {
        frozenset({("x", True, 0.6), ("y", False, 0.5)}),
        frozenset({("z", True, 0.9)}),
    }


def test_learned_rules_generalise_to_unlabelled_documents(spark):
    # The low-quality documents are deliberately corrupted prose.
    transforms = [lambda text: text.replace(" ", " | "), str.upper, str, str, str]
    docs_df = make_corpus(
        spark,
        [
            (doc_id, transforms[doc_id % 5](prose(doc_id, 20 + doc_id)))
            for doc_id in range(200)
        ],
    )
    labels_df = make_labels(
        spark,
        [
            *((doc_id, int(doc_id % 5 > 1)) for doc_id in range(100)),
            (None, 0),
            (100, None),
            (0, 0),
        ],
    )
    result_df = apply_rules(docs_df, learn_rules(docs_df, labels_df, most_examples=80))
    assert_rows(
        result_df.select("doc_id", "kept"),
        [(doc_id, doc_id % 5 > 1) for doc_id in range(200)],
    )


def test_reports_first_matching_rule_without_python_udfs_or_shuffles(spark, capsys):
    many_symbols = Threshold("symbol_share", True, 0.1)
    short_words = Threshold("mean_word_length", False, 3.0)
    result_df = apply_rules(
        make_corpus(spark, [(1, "# #"), (2, "a b"), (3, "long")]),
        DecisionList(((many_symbols, short_words), (short_words,))),
    )
    expected = [
        ("symbol_share > 0.1 AND mean_word_length <= 3.0",),
        ("mean_word_length <= 3.0",),
        (None,),
    ]
    assert_rows(result_df.select("rejected_by"), expected)
    result_df.filter("kept").explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Exchange" not in plan


def test_empty_corpus_or_labels_produce_no_rules(spark):
    assert (
        learn_rules(make_corpus(spark, EDGE_CASE_ROWS), make_labels(spark, []))
        == DecisionList()
    )
    empty_df = make_corpus(spark, [])
    assert (
        apply_rules(
            empty_df, learn_rules(empty_df, make_labels(spark, [(1, 0)]))
        ).collect()
        == []
    )
