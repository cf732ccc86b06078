"""Score document quality with a byte-level convolutional network trained on labelled documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from mirrorlog.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    concat_ranges,
    make_text_udf,
    utf8_bytes,
)
from mirrorlog.llm.byte_network import (
    CHUNK_BYTES,
    ByteNetwork,
    split_into_chunks,
    fit_network,
)
from mirrorlog.llm.corpus import (
    sample_labelled_documents,
    unique_column_name,
    expand_struct,
)

ACCEPTANCE_THRESHOLD = 0.7


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    most_examples: int = 10_000,
    chunks_per_example: int = 24,
    steps: int = 600,
    seed: int = 0,
) -> ByteNetwork:
    """Train a binary classifier that predicts a document's `label` (0 or 1) in `labels` from its text alone.

    Training uses at most `most_examples` labelled documents and samples at most `chunks_per_example` evenly spaced
    chunks from each, so at most 15 MB is collected to the driver by default. Training is deterministic for the same
    inputs. If only one class is present, the model always predicts it. With no labels, it always predicts 1.
    """

    def sample_chunks(texts: pa.Array) -> pa.Array:
        chunks, chunk_counts = split_into_chunks(*utf8_bytes(texts))
        sample_sizes = np.minimum(chunk_counts, chunks_per_example)
        positions = (
            concat_ranges(np.zeros_like(sample_sizes), sample_sizes) + 0.5
        ) * np.repeat(chunk_counts / sample_sizes, sample_sizes)
        chunk_indices = np.repeat(
            lengths_to_offsets(chunk_counts)[:-1], sample_sizes
        ) + positions.astype(np.int64)
        return binary_array(
            chunks[chunk_indices].ravel(),
            lengths_to_offsets(sample_sizes) * CHUNK_BYTES,
        )

    sampled_chunks = make_text_udf(sample_chunks, "binary")(col("text"))
    sample_df = sample_labelled_documents(docs, labels, most_examples)
    rows = sorted(
        sample_df.select("draw", "label", sampled_chunks.alias("chunks")).collect()
    )
    chunks = np.frombuffer(b"".join(row.chunks for row in rows), np.uint8).reshape(
        -1, CHUNK_BYTES
    )
    chunk_counts = np.array([len(row.chunks) // CHUNK_BYTES for row in rows], np.int64)
    return fit_network(
        chunks, chunk_counts, np.array([row.label for row in rows]), steps, seed
    )


def score_documents(
    docs: DataFrame, network: ByteNetwork, output_col: str = "score"
) -> DataFrame:
    """Add the predicted probability of label 1 as `output_col`, using the full text as the only input.

    Rows are scored independently, without a shuffle. Null text is treated as empty.
    """

    def predict_proba(texts: pa.Array) -> pa.Array:
        return pa.array(network.probabilities(*split_into_chunks(*utf8_bytes(texts))))

    return expand_struct(
        docs,
        struct(make_text_udf(predict_proba, "double")(col("text")).alias(output_col)),
    )


def filter_by_score(
    docs: DataFrame, network: ByteNetwork, min_score: float = ACCEPTANCE_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least `min_score`, with their columns unchanged."""
    score_col = unique_column_name(docs, "score")
    return (
        score_documents(docs, network, score_col)
        .filter(col(score_col) >= min_score)
        .drop(score_col)
    )
