"""Convert raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains the `documents`, `labels` and `benchmark` tables. All
stages except the last preserve the input columns. See each operator for how it handles nulls and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from mirrorlog.llm.bpe import encode_documents
from mirrorlog.llm.corpus import unique_column_name
from mirrorlog.llm.decontamination import decontaminate
from mirrorlog.llm.jobs import load_vocabulary, read_table, training_labels
from mirrorlog.llm.line_dedup import remove_repeated_lines
from mirrorlog.llm.quality_classifier import filter_by_score, train_classifier
from mirrorlog.llm.simhash import drop_near_duplicates
from mirrorlog.operators.scratch import ScratchStore


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents. The classifier trains on the stored documents, which the labels refer to."""
    model = train_classifier(
        read_table(spark, sf_dir, "documents"), training_labels(spark, sf_dir)
    )
    return filter_by_score(docs, model)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen line sequences, update `n_chars`, and drop documents that become empty."""
    removed_col = unique_column_name(docs, "removed_lines")
    is_unchanged = size(removed_col) == 0
    cleaned_df = remove_repeated_lines(docs, name=removed_col).filter(
        is_unchanged | (col("text") != "")
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cleaned_df = cleaned_df.withColumn(
            "n_chars", when(is_unchanged, col("n_chars")).otherwise(length)
        )
    return cleaned_df.drop(removed_col)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, most_bits=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's `token_ids` and `n_tokens`."""
    return encode_documents(docs, load_vocabulary())


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", cut_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, saving each to shared storage so executor loss recomputes only part of a stage."""
    docs = read_table(spark, sf_dir, "documents")
    scratch = ScratchStore(spark)
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir))
    return docs
