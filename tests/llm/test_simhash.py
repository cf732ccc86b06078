import random
from itertools import combinations

import numpy as np
import pytest

from mirrorlog.llm.pigeonring import build_chains, find_close_pairs
from mirrorlog.llm.simhash import (
    drop_near_duplicates,
    hamming_components,
    find_near_duplicates,
    compress_edges,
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


def satisfies_chain(chain, diff_mask: int) -> bool:
    return not diff_mask & chain.equal and all(
        (diff_mask & mask).bit_count() <= max_bits for mask, max_bits in chain.budgets
    )


def make_near_duplicates(count: int) -> list[tuple]:
    words = prose(1, 400).split()
    return [
        (i, " ".join([*words[:i], "changed", *words[i + 1 :]])) for i in range(count)
    ]


@pytest.mark.parametrize("distance", [1, 2, 3])
@pytest.mark.parametrize("equal", [0, 0xFFFF_0000_0FFF_0000])
def test_every_close_pair_satisfies_at_least_one_chain(distance, equal):
    free_bits = [1 << bit for bit in range(64) if not equal >> bit & 1]
    chains = build_chains(equal, distance)
    assert all(
        any(satisfies_chain(chain, sum(bits)) for chain in chains)
        for bits in combinations(free_bits, distance)
    )


def test_chain_prunes_candidate_pair_with_same_bucket_key():
    first_chain = build_chains(0, 2)[0]
    next_segment_bits = 0b11 << 25
    last_segment_bits = 0b11 << 60
    fingerprints = np.array([0, next_segment_bits, last_segment_bits], np.uint64)
    assert not any(int(fp) & first_chain.equal for fp in fingerprints)
    assert np.hstack(
        list(find_close_pairs(fingerprints, np.array([3]), first_chain, 2))
    ).T.tolist() == [[0, 2]]


@pytest.mark.parametrize(
    ("distance", "bucket_size"), [(0, 256), (2, 256), (2, 3), (3, 40)]
)
def test_components_match_brute_force_regardless_of_bucket_size(
    either, distance, bucket_size
):
    rng = random.Random(distance)
    random_walk = [rng.getrandbits(64)]
    for _ in range(300):
        random_walk.append(
            random_walk[-1]
            ^ sum(
                1 << bit
                for bit in rng.sample(range(64), rng.choice([1, 2, 2, 2, 3, 4]))
            )
        )
    fingerprints = {
        *random_walk,
        *(rng.getrandbits(14) << 50 for _ in range(200)),
        *range(32),
    }
    signed_df = create_small_df(
        either, [(fp - (fp >> 63 << 64),) for fp in fingerprints], "fingerprint long"
    )
    labels = {
        node % 2**64: label
        for node, label in hamming_components(
            signed_df, distance, bucket_size
        ).collect()
    }
    min_by_label = {}
    for fp in sorted(fingerprints):
        min_by_label.setdefault(labels.get(fp, fp), fp)
    assert {
        fp: min_by_label[labels.get(fp, fp)] for fp in fingerprints
    } == brute_force.find_components(fingerprints, distance)


def test_compresses_edges_into_star_graphs_in_bounded_batches():
    path_edges = [np.array([[node + 1], [node]]) for node in range(6)]
    stars = compress_edges(iter([*path_edges, np.empty((2, 0), np.int64)]), at_once=3)
    assert [star.tolist() for star in stars] == [
        [[1, 2, 3], [0, 0, 0]],
        [[4, 5, 6], [3, 3, 3]],
        [[], []],
    ]


def test_groups_match_brute_force_on_edge_cases_and_many_duplicates(either):
    duplicates = [
        (doc_id, "Two  WORDS" if doc_id % 2 else "two words")
        for doc_id in range(300, 360)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *make_near_duplicates(80),
        *duplicates,
        (400, "a b c d"),
        (401, "É"),
        (402, "é"),
    ]
    groups_df = find_near_duplicates(
        with_conflicting_columns(make_corpus(either, rows), "leader"), bucket_size=8
    )
    result_df = groups_df.selectExpr(
        "document.doc_id", "lpad(lower(hex(fingerprint)), 16, '0')", "leader.doc_id"
    )
    assert_rows(result_df, brute_force.find_near_duplicate_groups(rows))


def test_deduplication_keeps_one_row_per_group(either):
    rows = [*EDGE_CASE_ROWS, *make_near_duplicates(30)]
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(make_corpus(either, rows), "leads")
    )
    groups = brute_force.find_near_duplicate_groups(rows)
    representatives = {
        row
        for row, (doc_id, _, min_doc_id) in zip(rows, groups, strict=True)
        if doc_id == min_doc_id
    }
    assert_rows(deduped_df.select("doc_id", "text"), representatives)
    assert len(representatives) < len(rows) - 10
    assert_columns_preserved(deduped_df)


def test_empty_corpus_returns_no_rows(spark):
    assert drop_near_duplicates(make_corpus(spark, [])).collect() == []
