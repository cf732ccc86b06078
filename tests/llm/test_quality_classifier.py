import numpy as np
import pyarrow as pa
import pytest

from mirrorlog.llm.arrays import utf8_bytes
from mirrorlog.llm.byte_network import FILTER_BYTES, ByteNetwork, split_into_chunks
from mirrorlog.llm.quality_classifier import (
    filter_by_score,
    score_documents,
    train_classifier,
)
from tests.comparing import assert_rows
from tests.llm.building import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_corpus,
    make_labels,
    prose,
    with_conflicting_columns,
)


def junk(seed: int, words: int) -> str:
    """Generate low-quality text by uppercasing prose or inserting symbols."""
    return (
        prose(seed, words).upper()
        if seed % 2
        else prose(seed, words).replace(" ", "### ")
    )


ROWS = [
    (doc_id, (prose if doc_id % 3 else junk)(doc_id, 10 + doc_id))
    for doc_id in range(240)
]
TRAINING_LABELS = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(120)]


@pytest.fixture(scope="module")
def network(spark):
    return train_classifier(
        make_corpus(spark, ROWS), make_labels(spark, TRAINING_LABELS), steps=100
    )


def test_chunks_cover_every_filter_window_without_crossing_documents():
    texts = [bytes(range(length)) for length in (0, 1, 63, 64, 65, 125, 126, 200)]
    chunks, counts = split_into_chunks(*utf8_bytes(pa.array(texts)))
    assert counts.tolist() == [1, 1, 1, 1, 2, 2, 3, 4]
    for text, text_chunks in zip(
        texts, np.split(chunks, np.cumsum(counts)[:-1]), strict=True
    ):
        assert all(
            any(
                text[offset : offset + FILTER_BYTES] in bytes(chunk)
                for chunk in text_chunks
            )
            for offset in range(len(text))
        )
        assert set(text_chunks.ravel()) - {0xFF} == set(text)


def test_gradients_agree_with_finite_differences():
    rng = np.random.default_rng(0)
    shapes = {
        name: weights.shape
        for name, weights in vars(ByteNetwork.untrained(rng)).items()
    }
    network = ByteNetwork(
        **{name: 0.2 * rng.standard_normal(shape) for name, shape in shapes.items()}
    )
    batch = split_into_chunks(*utf8_bytes(pa.array([prose(1, 40), junk(2, 9), ""])))
    targets = np.array([1, 0, 1])

    def compute_loss(**overrides: np.ndarray) -> float:
        probabilities = ByteNetwork(**{**vars(network), **overrides}).probabilities(
            *batch
        )
        return -np.log(np.where(targets, probabilities, 1 - probabilities)).mean()

    for name, gradient in vars(network.gradients(*batch, targets)).items():
        weights, step = getattr(network, name), 1e-7 * rng.standard_normal(shapes[name])
        finite_difference = (
            compute_loss(**{name: weights + step})
            - compute_loss(**{name: weights - step})
        ) / 2
        assert finite_difference == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        ), name


def test_classifies_unlabelled_documents_correctly(spark, network):
    accepted = filter_by_score(make_corpus(spark, ROWS[120:]), network)
    assert_rows(accepted, [row for row in ROWS[120:] if row[0] % 3])


def test_score_depends_on_full_text(spark, network):
    rows = [
        (1, f"{prose(1, 3000)} {junk(2, 30_000)}"),
        (2, f"{junk(2, 3000)} {prose(1, 30_000)}"),
    ]
    assert_rows(
        filter_by_score(make_corpus(spark, rows), network).select("doc_id"), [(2,)]
    )


def test_training_ignores_row_order_duplicates_and_invalid_labels(strained, network):
    noisy_labels = make_labels(
        strained,
        [
            *TRAINING_LABELS[::-1],
            *TRAINING_LABELS[:9],
            (None, 0),
            (200, None),
            (201, 7),
            (5000, 1),
        ],
    )
    retrained = train_classifier(
        make_corpus(strained, ROWS[::-1] + ROWS[:9]).repartition(3),
        noisy_labels,
        steps=100,
    )
    assert all(
        np.array_equal(weights, getattr(retrained, name))
        for name, weights in vars(network).items()
    )


def test_batch_scores_match_individual_scores_for_edge_case_rows(spark, network):
    scored = score_documents(
        with_conflicting_columns(make_corpus(spark, EDGE_CASE_ROWS), "Score"), network
    )
    expected = [
        (
            doc_id,
            float(
                network.probabilities(
                    *split_into_chunks(*utf8_bytes(pa.array([text or ""])))
                )[0]
            ),
        )
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows(scored.select("doc_id", "score"), expected)
    assert all(0 <= score <= 1 for _, score in expected)
    assert_columns_preserved(scored)


@pytest.mark.parametrize(
    ("known", "score"), [([], 1.0), ([(900, 1)], 1.0), ([(900, 0), (906, 0)], 0.0)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, known, score):
    docs = make_corpus(spark, EDGE_CASE_ROWS)
    assert_rows(
        score_documents(docs, train_classifier(docs, make_labels(spark, known)))
        .select("score")
        .distinct(),
        [(score,)],
    )


def test_empty_corpus_returns_no_scores(spark):
    empty_df = make_corpus(spark, [])
    assert (
        score_documents(
            empty_df, train_classifier(empty_df, make_labels(spark, TRAINING_LABELS))
        ).collect()
        == []
    )
