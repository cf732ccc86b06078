"""The pigeonring filter for Hamming distance (J. Qin and C. Xiao, "Pigeonring", 2018).

The bits are split into a ring of m segments. If two fingerprints differ in at most d bits, there is a starting segment
from which every chain of l consecutive segments differs in at most l * d / m bits. Chains with a budget below one bit
must match exactly, which provides a grouping key. Longer chains then prune candidate pairs within each group before
the full comparison.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from operator import or_

import numpy as np

from mirrorlog.llm.arrays import concat_ranges

ALL_BITS = 2**64 - 1


@dataclass(frozen=True)
class Chain:
    """Constraints for the chains that start at one segment.

    `equal` masks the bits that must match exactly. `budgets` holds (mask, max differing bits) for longer chains.
    """

    equal: int
    budgets: tuple[tuple[int, int], ...]


def ring_size(distance: int) -> int:
    """Return the segment count 2d + 1, which guarantees that two adjacent segments match exactly.

    By comparison, the pigeonhole principle guarantees one matching segment out of d + 1.
    """
    return 2 * distance + 1


def build_chains(equal_mask: int, distance: int) -> list[Chain]:
    """Build one chain per segment of a ring over the bits outside `equal_mask`, or none if too few bits remain."""
    free_bits = [1 << bit for bit in range(64) if not equal_mask >> bit & 1]
    n_segments = ring_size(distance)
    if len(free_bits) < n_segments:
        return []
    segments = [
        sum(
            free_bits[
                i
                * len(free_bits)
                // n_segments : (i + 1)
                * len(free_bits)
                // n_segments
            ]
        )
        for i in range(n_segments)
    ]
    chains = []
    for start in range(n_segments):
        prefixes = accumulate(segments[start:] + segments[:start], or_)
        # Keep the longest chain per budget, as it implies the shorter ones. The whole ring is the full comparison.
        mask_by_budget = {
            length * distance // n_segments: mask
            for length, mask in enumerate(prefixes, 1)
        }
        budgets = tuple(
            (mask, budget)
            for budget, mask in mask_by_budget.items()
            if 0 < budget < distance
        )
        chains.append(Chain(equal_mask | mask_by_budget[0], budgets))
    return chains


def find_close_pairs(
    fingerprints: np.ndarray, sizes: np.ndarray, chain: Chain, distance: int
) -> Iterator[np.ndarray]:
    """Yield batches of index pairs, within consecutive groups of `sizes`, that pass the chain and distance checks."""
    remaining_in_group = (
        np.repeat(sizes, sizes) - 1 - concat_ranges(np.zeros_like(sizes), sizes)
    )
    indices = np.arange(len(fingerprints))
    for offset in range(1, sizes.max(initial=0)):
        left = indices = indices[remaining_in_group[indices] >= offset]
        diff_bits = fingerprints[left] ^ fingerprints[left + offset]
        for mask, budget in (*chain.budgets, (ALL_BITS, distance)):
            within_budget = np.bitwise_count(diff_bits & np.uint64(mask)) <= budget
            left = left[within_budget]
            diff_bits = diff_bits[within_budget]
        yield np.stack([left, left + offset])


def union_sets(roots: np.ndarray, pairs: np.ndarray) -> None:
    """Union the sets of each index pair in place. On entry and exit, `roots` maps each index to its set's minimum."""
    while (is_disjoint := roots[pairs[0]] != roots[pairs[1]]).any():
        pairs = roots[pairs[:, is_disjoint]]
        np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]
