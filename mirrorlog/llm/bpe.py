"""Byte-level BPE encoding and decoding that matches the `tokenizers` library for the same tokenizer file.

A token cannot span a byte pair that appears in no vocabulary token. Texts are split at those pairs and at the
pre-tokenizer's word boundaries. The resulting fragments are independent, so they are deduplicated within each batch
and encoded with vectorized operations, and their tokens are then concatenated.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, size, struct

from mirrorlog.llm.arrays import (
    MAX_SLICE_BYTES,
    binary_array,
    bounded_slices,
    lengths_to_offsets,
    make_text_udf,
    utf8_bytes,
)
from mirrorlog.llm.bpe_boundaries import fragment_starts
from mirrorlog.llm.bpe_vocabulary import Vocabulary
from mirrorlog.llm.corpus import expand_struct

# Approximate number of tokens in one slice of text.
_DECODE_BATCH_TOKENS = MAX_SLICE_BYTES // 4


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Encode the full text to token ids, including special tokens. Null or empty text gives an empty array."""
    return make_text_udf(lambda texts: encode_batch(texts, vocabulary), "array<int>")(
        text
    )


def decode(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids, including special tokens. Null and unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""

    def decode_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for batch_slice in bounded_slices(_lengths(id_lists), _DECODE_BATCH_TOKENS):
                yield decode_batch(id_lists[batch_slice], vocabulary)

    return arrow_udf(decode_in_slices, "string")(token_ids)


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `token_ids` and `n_tokens` without a shuffle. Each row is encoded independently, regardless of its id."""
    encoded_df = expand_struct(
        docs, struct(encode(col("text"), vocabulary).alias("token_ids"))
    )
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


def encode_batch(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    data, offsets = utf8_bytes(texts)
    starts = fragment_starts(data, offsets, vocabulary)
    fragments = binary_array(data, starts).dictionary_encode()
    tokens = vocabulary.encode_fragments(fragments.dictionary).take(fragments.indices)
    return pa.ListArray.from_arrays(
        tokens.offsets.take(np.searchsorted(starts, offsets)), tokens.values
    )


def decode_batch(id_lists: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    is_unknown = (ids < 0) | (ids >= len(vocabulary.tokens))
    data, offsets = utf8_bytes(
        vocabulary.tokens.take(pa.array(ids, mask=is_unknown)).fill_null(b"")
    )
    texts = binary_array(data, offsets[lengths_to_offsets(_lengths(id_lists))])
    return pa.array(
        [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
    )


def _lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()
