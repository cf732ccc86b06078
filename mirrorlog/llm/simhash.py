"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Fingerprints are deduplicated before the search, and candidates are bucketed with the pigeonring filter. Oversized
buckets are split by a new ring over their unconstrained bits, which keeps buckets small without losing any edges.
Each bucket emits a spanning forest instead of all its pairs, and the forests are merged into connected components.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    isnull,
    struct,
    to_json,
)
from xxhash import xxh64_intdigest

from mirrorlog.llm.arrays import make_text_udf
from mirrorlog.llm.corpus import (
    DOCUMENT,
    document_key,
    hint_shuffle_hash,
    select_documents,
    unique_column_name,
)
from mirrorlog.llm.pigeonring import (
    ALL_BITS,
    Chain,
    build_chains,
    find_close_pairs,
    ring_size,
    union_sets,
)
from mirrorlog.operators.frames import union_all
from mirrorlog.operators.graphs import label_components
from mirrorlog.operators.scratch import ScratchStore
from mirrorlog.operators.skew import HotKeys, salted_join

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
# Each task compresses its edges in batches of this size before the global connected components step.
_EDGE_BATCH_SIZE = 1 << 20


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the bits set in more than half of the XXH64 hashes of the text's shingles, counting duplicates.

    The text is split on ASCII whitespace, with A-Z lowercased. A text shorter than `shingle_words` is treated as a
    single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    n_shingles = len(words) - shingle_size + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
        shifted = (
            words[start + offset : start + offset + _SHINGLE_BATCH_SIZE]
            for offset in range(shingle_size)
        )
        hashes = np.fromiter(
            map(
                xxh64_intdigest,
                map(b" ".join, zip(*shifted, strict=False)),
                repeat(_SEED),
            ),
            "<u8",
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles), "little")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    most_bits: int = MAX_HAMMING_DISTANCE,
    bucket_size: int = 256,
) -> DataFrame:
    """Return each row's `document` key, `fingerprint` and `leader`, the key of its group's canonical document.

    Groups are the connected components of fingerprints within Hamming distance `most_bits`. The canonical document
    has the lowest id, with nulls last and ties broken by text hash. Null and blank texts have fingerprint 0 and are
    matched like any other. `bucket_size` limits the work per bucket and does not affect the result.
    """
    if shingle_words < 1 or not 0 <= most_bits < 32:
        raise ValueError(
            "a shingle needs a word, and the distance must be from 0 to 31 bits"
        )

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        hashes = [
            simhash(text, shingle_words) for text in texts.cast(pa.binary()).to_pylist()
        ]
        return pa.array(np.array(hashes, np.uint64).view(np.int64))

    scratch = ScratchStore(docs.sparkSession)
    fingerprint = make_text_udf(compute_fingerprints, "long")(col("text"))
    hashed_df = scratch.save(
        docs.select(document_key().alias(DOCUMENT), fingerprint.alias("fingerprint"))
    )
    sort_key = struct(isnull(f"{DOCUMENT}.doc_id").alias("lacks_id"), DOCUMENT)
    distinct_df = scratch.save(
        hashed_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    components_df = scratch.save(
        distinct_df.join(
            hamming_components(distinct_df, most_bits, bucket_size), "fingerprint"
        )
    )
    component_leaders_df = scratch.save(
        components_df.groupBy("component").agg(F.min("first").alias("first_linked"))
    )
    matched_df = salted_join(
        components_df,
        component_leaders_df,
        ["component"],
        HotKeys.find(components_df, ["component"]),
    )
    leaders_df = distinct_df.join(
        matched_df.select("fingerprint", "first_linked"), "fingerprint", "left"
    ).select("fingerprint", coalesce("first_linked", "first")[DOCUMENT].alias("leader"))
    groups_df = salted_join(
        hashed_df,
        scratch.save(leaders_df),
        ["fingerprint"],
        HotKeys.find(hashed_df, ["fingerprint"]),
    )
    return groups_df.select(DOCUMENT, "fingerprint", "leader")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    most_bits: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one unchanged leader row per `find_near_duplicates` group, even if that row is duplicated."""
    groups_df = find_near_duplicates(docs, shingle_words, most_bits)
    counts_df = groups_df.groupBy(
        DOCUMENT, (col(DOCUMENT) == col("leader")).alias("leads")
    ).count()
    duplicates_df = hint_shuffle_hash(
        ScratchStore(docs.sparkSession).save(counts_df.filter("NOT leads OR count > 1"))
    )
    unique_leaders_df = select_documents(docs, duplicates_df, "left_anti")
    duplicate_leaders_df = duplicates_df.filter("leads")
    if duplicate_leaders_df.isEmpty():
        return unique_leaders_df
    row_number_col = unique_column_name(docs, "copy")
    row_number = F.row_number().over(
        Window.partitionBy(document_key()).orderBy(to_json(struct("*")))
    )
    deduped_df = (
        select_documents(docs, duplicate_leaders_df, "left_semi")
        .withColumn(row_number_col, row_number)
        .filter(col(row_number_col) == 1)
    )
    return unique_leaders_df.union(deduped_df.drop(row_number_col))


def hamming_components(
    distinct_df: DataFrame, most_bits: int, bucket_size: int
) -> DataFrame:
    """Return the connected `component` id of each `fingerprint` with a near match. The input must be materialized."""
    scratch = ScratchStore(distinct_df.sparkSession)
    edges_df = _build_spanning_forests(
        *_build_buckets(distinct_df, most_bits, bucket_size, scratch), most_bits
    )
    return label_components(edges_df, scratch).selectExpr(
        "node AS fingerprint", "leader AS component"
    )


def _build_buckets(
    distinct_df: DataFrame, max_distance: int, bucket_size: int, scratch: ScratchStore
) -> tuple[DataFrame, list[Chain]]:
    """Return (`chain`, `members`) buckets and the chains by id. Each close pair shares a bucket whose chain it passes."""
    pending_df = distinct_df.selectExpr("fingerprint", "0L AS equal")
    masks = [0]
    bucket_dfs, all_chains = [], []
    while masks:
        rings = {}
        for mask in masks:
            rings[mask] = list(
                enumerate(build_chains(mask, max_distance), len(all_chains))
            )
            all_chains += [chain for _, chain in rings[mask]]
        keyed_df = pending_df.select(
            "fingerprint", inline(_build_ring_lookup(rings)[col("equal")])
        ).withColumn("key", expr("fingerprint & equal"))
        # If too few unconstrained bits remain for another ring, they already bound the bucket size.
        should_split = (col("count") > bucket_size) & (
            64 - bit_count("equal") >= ring_size(max_distance)
        )
        counts_df = (
            keyed_df.groupBy("chain", "equal", "key").count().filter("count > 1")
        )
        bucket_keys_df = scratch.save(
            counts_df.select("chain", "equal", "key", should_split.alias("crowded"))
        )
        members_df = salted_join(
            keyed_df,
            bucket_keys_df.drop("equal"),
            ["chain", "key"],
            HotKeys.find(keyed_df, ["chain", "key"]),
        )
        bucket_dfs.append(members_df.filter("NOT crowded"))
        masks = [
            mask & ALL_BITS
            for (mask,) in bucket_keys_df.filter("crowded")
            .select("equal")
            .distinct()
            .collect()
        ]
        if masks:
            pending_df = scratch.save(
                members_df.filter("crowded").select("fingerprint", "equal").distinct()
            )
    return (
        union_all(bucket_dfs)
        .groupBy("chain", "key")
        .agg(collect_list("fingerprint").alias("members")),
        all_chains,
    )


def _build_ring_lookup(rings: dict[int, list[tuple[int, Chain]]]) -> Column:
    def mask_to_sql(mask: int) -> str:
        return f"{np.uint64(mask).view(np.int64)}L"

    def ring_to_sql(ring: list[tuple[int, Chain]]) -> str:
        return ", ".join(
            f"named_struct('chain', {chain_id}, 'equal', {mask_to_sql(chain.equal)})"
            for chain_id, chain in ring
        )

    return expr(
        "map("
        + ", ".join(
            f"{mask_to_sql(mask)}, array({ring_to_sql(ring)})"
            for mask, ring in rings.items()
        )
        + ")"
    )


def _build_spanning_forests(
    buckets_df: DataFrame, all_chains: Sequence[Chain], max_distance: int
) -> DataFrame:
    """Return the (`src`, `dst`) edges of a spanning forest over each bucket's close pairs, computed per partition."""

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            chain_ids = batch["chain"].to_numpy()
            for chain_id in np.unique(chain_ids):
                members = batch["members"].filter(chain_ids == chain_id)
                nodes = members.flatten().to_numpy()
                sizes = members.value_lengths().to_numpy()
                yield _build_star_edges(
                    nodes,
                    find_close_pairs(
                        nodes.view(np.uint64), sizes, all_chains[chain_id], max_distance
                    ),
                )

    def build_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(list(edges), ["src", "dst"])
            for edges in compress_edges(generate_edges(batches))
        )

    return buckets_df.select("chain", "members").mapInArrow(
        build_forests, "src long, dst long"
    )


def compress_edges(
    edge_batches: Iterator[np.ndarray], at_once: int = _EDGE_BATCH_SIZE
) -> Iterator[np.ndarray]:
    """Rewrite about `at_once` edges at a time as star graphs with the same connectivity, to reduce later iterations."""
    for first_batch in edge_batches:
        buffer = [first_batch]
        n_edges = first_batch.shape[1]
        while (
            n_edges < at_once and (next_batch := next(edge_batches, None)) is not None
        ):
            buffer.append(next_batch)
            n_edges += next_batch.shape[1]
        nodes, node_indices = np.unique(np.hstack(buffer), return_inverse=True)
        yield _build_star_edges(nodes, [node_indices.reshape(2, -1)])


def _build_star_edges(
    nodes: np.ndarray, pair_batches: Iterable[np.ndarray]
) -> np.ndarray:
    """Run union-find on the index pairs and return 2 x N edges from each non-root node to its component's first node."""
    roots = np.arange(len(nodes))
    for pairs in pair_batches:
        union_sets(roots, pairs)
    is_non_root = roots != np.arange(len(nodes))
    return np.stack([nodes[is_non_root], nodes[roots[is_non_root]]])
