"""A byte-level BPE vocabulary that applies its merges to independent text fragments."""

import heapq
import json
from collections.abc import Mapping, Sequence
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mirrorlog.llm.arrays import lengths_to_offsets, utf8_bytes

# Each fragment goes into the smallest bucket that fits it for vectorized merging. That takes one pass per merge, so
# longer fragments are merged individually using a heap.
_BUCKET_WIDTHS = (8, 12, 20, 48)
_POSITION_BITS = 6
_ID_BITS = 32
# Fibonacci hashing of pairs: log2 of the table size, and the odd number nearest to 2**64 over the golden ratio.
_SLOT_BITS = 18
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Vocabulary:
    """A BPE vocabulary built from token `ids`, `merges` (token pairs in rank order) and special token ids."""

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        specials: Mapping[bytes, int],
    ) -> None:
        id_to_token = {
            token_id: token for token, token_id in [*ids.items(), *specials.items()]
        }
        self.tokens = pa.array(
            [
                id_to_token.get(token_id, b"")
                for token_id in range(max(id_to_token) + 1)
            ],
            pa.binary(),
        )
        self.specials = dict(specials)
        # Whether each byte pair, packed into a 16-bit index, appears in any token.
        self.joinable = np.zeros(1 << 16, bool)
        self.joinable[
            list(
                {
                    token[i] << 8 | token[i + 1]
                    for token in ids
                    for i in range(len(token) - 1)
                }
            )
        ] = True

        self._byte_ids = np.array([ids[bytes([byte])] for byte in range(256)], np.int32)
        self._no_merge = len(merges)
        self._merged_ids = np.array(
            [ids[left + right] for left, right in merges], np.int32
        )
        self._part_lengths = np.array(
            [[len(merge[side]) for merge in merges] for side in (0, 1)], np.int32
        )
        # Packed id pairs in rank order, followed by a sentinel greater than any pair.
        pairs = [ids[left] << _ID_BITS | ids[right] for left, right in merges]
        self._pairs = np.array([*pairs, np.iinfo(np.int64).max])
        ranks = {pair: rank for rank, pair in enumerate(self._pairs.tolist())}
        self._sorted_pairs = np.array(sorted(ranks))
        self._sorted_ranks = np.array([ranks[pair] for pair in sorted(ranks)], np.int32)
        # On a hash collision, the slot keeps the lowest rank (most frequent pair). The rest use binary search.
        slots = _hash_to_slots(self._sorted_pairs)
        self._slot_ranks = np.full(1 << _SLOT_BITS, self._no_merge, np.int32)
        np.minimum.at(self._slot_ranks, slots, self._sorted_ranks)
        self._crowded = np.bincount(slots, minlength=1 << _SLOT_BITS) > 1
        self._byte_ranks = self._rank(
            np.repeat(self._byte_ids, 256), np.tile(self._byte_ids, 256)
        )

    @classmethod
    def from_file(cls, path: str | Path) -> "Vocabulary":
        """Load a `tokenizers` JSON file. Raise `ValueError` unless it defines a plain byte-level BPE tokenizer."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        # The file stores printable Latin-1 bytes as is and maps the rest to code points starting at 256.
        printable = [
            byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
        ]
        unicode_to_byte = dict(enumerate(sorted(set(range(256)) - set(printable)), 256))

        def to_bytes(token_text: str) -> bytes:
            return token_text.translate(unicode_to_byte).encode("latin-1")

        model = config["model"]
        specials = {token["content"]: token["id"] for token in config["added_tokens"]}
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        return cls(
            {
                to_bytes(token): token_id
                for token, token_id in model["vocab"].items()
                if token not in specials
            },
            [(to_bytes(left), to_bytes(right)) for left, right in pairs],
            {token.encode(): token_id for token, token_id in specials.items()},
        )

    def encode_fragments(self, fragments: pa.Array) -> pa.Array:
        """Return each fragment's token ids, looking up special tokens and otherwise applying merges in rank order."""
        data, offsets = utf8_bytes(fragments)
        lengths = np.diff(offsets)
        is_special = pc.is_in(fragments, pa.array(self.specials, pa.binary())).to_numpy(
            zero_copy_only=False
        )
        unbucketed = np.flatnonzero(is_special | (lengths > _BUCKET_WIDTHS[-1]))
        lengths[unbucketed] = 0
        indices = [unbucketed]
        id_lists = [
            pa.array(
                self._merge_alone(fragments.take(unbucketed).to_pylist()),
                pa.list_(pa.int32()),
            )
        ]
        for prev_width, width in pairwise((0, *_BUCKET_WIDTHS)):
            bucket_indices = np.flatnonzero((lengths > prev_width) & (lengths <= width))
            byte_matrix = data.take(
                offsets[bucket_indices] + np.arange(width)[:, None], mode="clip"
            )
            indices.append(bucket_indices)
            id_lists.append(
                self._merge_side_by_side(byte_matrix, lengths[bucket_indices])
            )
        inverse_indices = np.empty(len(fragments), np.int64)
        inverse_indices[np.concatenate(indices)] = np.arange(len(fragments))
        return pa.concat_arrays(id_lists).take(inverse_indices)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << _ID_BITS | right
        slots = _hash_to_slots(pairs)
        ranks = self._slot_ranks.take(slots)
        misses = np.flatnonzero(self._pairs.take(ranks) != pairs)
        ranks[misses] = self._no_merge
        collisions = misses[self._crowded.take(slots.take(misses))]
        positions = np.searchsorted(self._sorted_pairs, pairs[collisions])
        ranks[collisions] = np.where(
            self._sorted_pairs[positions] == pairs[collisions],
            self._sorted_ranks[positions],
            self._no_merge,
        )
        return ranks

    def _merge_side_by_side(
        self, byte_matrix: np.ndarray, lengths: np.ndarray
    ) -> pa.Array:
        """Encode fragments with vectorized merges. Fragment `i` is the first `lengths[i]` bytes of column `i`.

        Symbols stay in place, so a merge updates a constant number of cells. `ids` stores each symbol's id at its
        first and last byte, and -1 outside the fragment. At each symbol's first byte, `priorities` packs the rank of
        its merge with the previous symbol and that byte's position, so a column's minimum is its next merge.
        """
        width, count = byte_matrix.shape
        positions = np.arange(width + 2, dtype=np.int32)[:, None]
        is_start = (positions > 0) & (positions <= lengths.astype(np.int32))
        no_merge = self._no_merge << _POSITION_BITS
        ids = np.empty(is_start.shape, np.int32)
        priorities = np.empty(is_start.shape, np.int32)
        ids[1:-1] = self._byte_ids.take(byte_matrix)
        priorities[2:-1] = (
            self._byte_ranks.take(
                byte_matrix[:-1].astype(np.uint16) << 8 | byte_matrix[1:]
            )
            << _POSITION_BITS
            | positions[2:-1]
        )
        ids = np.where(is_start, ids, -1)
        priorities = np.where(is_start, priorities, no_merge)
        priorities[1] = no_merge

        flat_ids = ids.ravel()
        flat_priorities = priorities.ravel()
        flat_is_start = is_start.ravel()
        while len(
            columns := np.flatnonzero((best := priorities.min(axis=0)) < no_merge)
        ):
            best = best.take(columns)
            ranks, position = (best >> _POSITION_BITS).astype(np.int64), best & (
                1 << _POSITION_BITS
            ) - 1
            merged = self._merged_ids.take(ranks)
            start, end = position - self._part_lengths[0].take(
                ranks
            ), position + self._part_lengths[1].take(ranks)
            left_idx, right_idx, next_idx = (
                row * np.int64(count) + columns for row in (start, position, end)
            )
            flat_ids[left_idx] = flat_ids[next_idx - count] = merged
            flat_priorities[right_idx], flat_is_start[right_idx] = no_merge, False
            flat_priorities[left_idx] = (
                self._rank(flat_ids.take(left_idx - count), merged) << _POSITION_BITS
                | start
            )
            flat_priorities[next_idx] = (
                self._rank(merged, flat_ids.take(next_idx)) << _POSITION_BITS | end
            )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(is_start.sum(axis=0)), ids.T.compress(is_start.T.ravel())
        )

    def _merge_alone(self, fragments: list[bytes]) -> list[list[int]]:
        return [
            (
                [self.specials[fragment]]
                if fragment in self.specials
                else self._merge_by_heap(fragment)
            )
            for fragment in fragments
        ]

    @cached_property
    def _ranks_by_pair(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs.tolist())}

    def _merge_by_heap(self, fragment: bytes) -> list[int]:
        """Apply merges in O(n log n) using a heap and a linked list. -1 marks both ends and removed symbols."""
        ids = [-1, *self._byte_ids[list(fragment)].tolist(), -1]
        prev_idx = list(range(-1, len(ids) - 1))
        next_idx = list(range(1, len(ids) + 1))

        def get_rank(left: int) -> int | None:
            return self._ranks_by_pair.get(ids[left] << _ID_BITS | ids[next_idx[left]])

        heap = sorted(
            (rank, left)
            for left in range(1, len(fragment))
            if (rank := get_rank(left)) is not None
        )
        while heap:
            rank, left = heapq.heappop(heap)
            if get_rank(left) != rank:
                continue
            right = next_idx[left]
            ids[left], ids[right] = int(self._merged_ids[rank]), -1
            next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
            for changed in (prev_idx[left], left):
                if (rank := get_rank(changed)) is not None:
                    heapq.heappush(heap, (rank, changed))
        return [token_id for token_id in ids if token_id >= 0]


def _hash_to_slots(pairs: np.ndarray) -> np.ndarray:
    return (pairs.view(np.uint64) * _HASH_MULTIPLIER >> 64 - _SLOT_BITS).view(np.int64)


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )
