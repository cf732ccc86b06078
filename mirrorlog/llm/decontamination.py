"""Find benchmark text in training documents using a persisted positional inverted index.

The index is partitioned by document: each row is a segment holding the posting lists for about a megabyte of whole
documents. Building and searching it therefore needs no shuffle, and no posting list grows with the corpus, however
common its term. Benchmark items are queried in blocks, and only the matches are shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat_ws,
    inline,
    lit,
    octet_length,
    sort_array,
)

from mirrorlog.llm.arrays import MAX_SLICE_BYTES, text_slices
from mirrorlog.llm.corpus import (
    DOCUMENT,
    DOCUMENT_TYPE,
    broadcast_if_small,
    document_key,
    select_documents,
    total_length,
    merge_spans,
    text_or_empty,
)
from mirrorlog.llm.postings import (
    Segment,
    build_postings,
    pack,
    tokenise,
    unpack,
    extract_ngrams,
)
from mirrorlog.operators.frames import union_all
from mirrorlog.operators.scratch import ScratchStore
from mirrorlog.session import new_workspace_path

WINDOW_WORDS = 10

# `positions` holds the posting lists concatenated by term, and `frequencies` their lengths. Both are packed integers.
_SEGMENTS_SCHEMA = f"documents array<{DOCUMENT_TYPE}>, n_words array<long>, terms array<binary>, frequencies binary, positions binary"
# Parquet defaults assume small rows. These options bound reader and writer memory for megabyte-sized rows.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "4",
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class PositionalIndex:
    """A positional inverted index over the words of a corpus.

    A word is a run of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
    """

    segments: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str | None = None,
        segment_bytes: int = MAX_SLICE_BYTES,
    ) -> "PositionalIndex":
        """Index every word of every row and write to the new directory `path`, by default in the shared workspace."""

        def build_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in text_slices(batch["text"], segment_bytes):
                    terms, term_ids, offsets = tokenise(batch["text"][row_slice])
                    list_values = (
                        batch[DOCUMENT][row_slice],
                        pa.array(np.diff(offsets)),
                        terms,
                    )
                    columns = [
                        pa.ListArray.from_arrays([0, len(values)], values)
                        for values in list_values
                    ]
                    columns += [
                        pa.array([pack(values)]) for values in build_postings(term_ids)
                    ]
                    yield pa.record_batch(
                        columns,
                        ["documents", "n_words", "terms", "frequencies", "positions"],
                    )

        path = path or new_workspace_path(docs.sparkSession, "index")
        texts = docs.select(
            document_key().alias(DOCUMENT), text_or_empty().alias("text")
        )
        texts.mapInArrow(build_segments, _SEGMENTS_SCHEMA).write.options(
            **_LARGE_ROW_PARQUET_OPTIONS
        ).parquet(path, compression="zstd")
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        return cls(spark.read.schema(_SEGMENTS_SCHEMA).parquet(path))

    def documents(self) -> DataFrame:
        """Return `document` and `n_words` for each indexed row."""
        return self.segments.select(inline(arrays_zip("documents", "n_words"))).toDF(
            DOCUMENT, "n_words"
        )

    def search(
        self,
        items: DataFrame,
        width: int = WINDOW_WORDS,
        slop: int = 0,
        block_bytes: int = 4 << 20,
    ) -> DataFrame:
        """Return the word spans that match each item's n-grams, as rows of (`document`, `item_id`, `start`, `end`).

        An n-gram is `width` consecutive words of an item's `text`, or the whole text if it is shorter. It matches
        exactly or with up to `slop` intervening words. Positions are zero-based word offsets, end exclusive, and spans
        may overlap. `item_id` is cast to string. Items without words match nothing, and items with the same id,
        including null, are treated as one. Items are sent to tasks in blocks of at most `block_bytes`; an oversized
        item gets its own block.
        """
        scratch = ScratchStore(items.sparkSession)
        results = []
        for item_ids, texts in _iter_item_blocks(items, block_bytes):
            results = scratch.extended(
                results, scratch.save(self._search_block(item_ids, texts, width, slop))
            )
        return union_all(results)

    def _search_block(
        self, item_ids: pa.Array, texts: pa.Array, width: int, slop: int
    ) -> DataFrame:
        terms, ngram_groups = extract_ngrams(texts, width)

        def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_struct_array()):
                postings = (
                    unpack(row[name].as_py()) for name in ("frequencies", "positions")
                )
                segment = Segment(
                    row["terms"].values, *postings, row["n_words"].values.to_numpy()
                )
                term_ids = segment.numbers_of(terms)
                for group in ngram_groups:
                    for phrase_idx, *locations in segment.find(
                        term_ids[group.words], slop
                    ):
                        item_idx, doc_idx, starts, ends = _joined(
                            group.sources[phrase_idx], *locations
                        )
                        columns = [
                            row["documents"].values.take(doc_idx),
                            item_ids.take(item_idx),
                            starts,
                            ends,
                        ]
                        yield pa.record_batch(
                            columns, [DOCUMENT, "item_id", "start", "end"]
                        )

        return self.segments.mapInArrow(
            find_matches,
            f"{DOCUMENT} {DOCUMENT_TYPE}, item_id string, start long, end long",
        )


def contamination_report(index: PositionalIndex, matches: DataFrame) -> DataFrame:
    """Return `doc_id`, `n_words`, merged `hit_spans`, their word count `n_hit` and sorted `item_ids` per indexed row.

    A null item id is reported as an empty string. Duplicate rows are each reported, without inflating their counts.
    """
    item_ids = sort_array(collect_set(coalesce("item_id", lit("")))).alias("item_ids")
    hits = merge_spans(matches).join(matches.groupBy(DOCUMENT).agg(item_ids), DOCUMENT)
    documents = index.documents().join(
        ScratchStore(matches.sparkSession).save(hits), DOCUMENT, "left"
    )
    spans = coalesce("spans", array())
    return documents.select(
        f"{DOCUMENT}.doc_id",
        "n_words",
        spans.alias("hit_spans"),
        total_length(spans).alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def decontaminate(
    docs: DataFrame, items: DataFrame, width: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop rows that contain any benchmark n-gram. Other rows, including null and empty texts, are unchanged."""
    matches = PositionalIndex.build(docs).search(items, width, slop)
    contaminated = ScratchStore(docs.sparkSession).save(
        matches.select(DOCUMENT).distinct()
    )
    return select_documents(docs, broadcast_if_small(contaminated), "left_anti")


def _iter_item_blocks(
    items: DataFrame, block_bytes: int
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Yield at least one (ids, texts) block, fetching one roughly block-sized partition to the driver at a time."""
    sized_items = items.select(
        col("item_id").cast("string"), text_or_empty().alias("text")
    ).withColumn("size", octet_length(concat_ws(",", "item_id", "text")) + 1)
    total_bytes = sized_items.agg(F.sum("size")).first()[0] or 0
    ids, texts, buffered_bytes = [], [], 0
    for item_id, text, size in sized_items.repartition(
        1 + total_bytes // block_bytes
    ).toLocalIterator():
        if ids and buffered_bytes + size > block_bytes:
            yield pa.array(ids, pa.string()), pa.array(texts, pa.string())
            ids, texts, buffered_bytes = [], [], 0
        ids.append(item_id)
        texts.append(text)
        buffered_bytes += size
    yield pa.array(ids, pa.string()), pa.array(texts, pa.string())


def _joined(
    items: np.ndarray, documents: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge consecutive overlapping matches per item and document, so that a copied passage yields one row."""
    order = np.lexsort((starts, documents, items))
    items = items[order]
    documents = documents[order]
    starts = starts[order]
    ends = ends[order]
    is_first = np.ones(len(order), bool)
    is_first[1:] = (
        (items[1:] != items[:-1])
        | (documents[1:] != documents[:-1])
        | (starts[1:] > ends[:-1])
    )
    first_idx = np.flatnonzero(is_first)
    return (
        items[first_idx],
        documents[first_idx],
        starts[first_idx],
        np.maximum.reduceat(ends, first_idx),
    )
