"""Shared DataFrame helpers for document keys, output columns and labelled samples."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    isnotnull,
    lit,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from mirrorlog.operators.skew import estimate_size_bytes

# Name of the `document_key()` column in intermediate tables.
DOCUMENT = "document"
DOCUMENT_TYPE = "struct<doc_id: long, text_hash: long>"

# Maximum on-disk size at which a lookup table is broadcast.
_MAX_BROADCAST_BYTES = 8 << 20


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def document_key() -> Column:
    """Return a non-null key that identifies a document even with null or duplicate ids. Sorts by id, nulls first."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def unique_column_name(df: DataFrame, candidate: str) -> str:
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once instead of once per element in a higher-order function."""
    return transform(array(value), lambda bound: body(bound))[0]


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of an expensive struct expression as a column.

    Passing it through `explode` prevents the optimizer from inlining the expression into every downstream use.
    """
    temp_col = unique_column_name(df, "record")
    exploded_df = df.withColumn(temp_col, explode(array(struct_col)))
    return exploded_df.withColumns(
        {
            field: col(temp_col)[field]
            for field in exploded_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Broadcast a small materialized table to avoid shuffling the corpus.

    Falls back to a shuffle hash join if the table is too large or broadcast joins are disabled.
    """
    broadcast_enabled = (
        lookup_df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"
    )
    return (
        broadcast(lookup_df)
        if broadcast_enabled and estimate_size_bytes(lookup_df) <= _MAX_BROADCAST_BYTES
        else hint_shuffle_hash(lookup_df)
    )


def hint_shuffle_hash(lookup_df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a narrow table that grows with the corpus, so texts are shuffled but not sorted."""
    return lookup_df.hint("shuffle_hash")


def with_lookup(
    docs: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    on: str,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join `lookup_df` where its `on` column equals `join_key`, and add the columns from `build_columns`.

    `build_columns` receives the matched row as a struct, which is null if there is no match.
    """
    temp_col = unique_column_name(docs, "found")
    joined_df = docs.join(
        lookup_df.select(struct("*").alias(temp_col)),
        join_key == col(temp_col)[on],
        "left",
    )
    return joined_df.withColumns(dict(build_columns(col(temp_col)))).drop(temp_col)


def select_documents(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Return the rows whose document key is in `keys_df` ('left_semi') or is not ('left_anti')."""
    temp_col = unique_column_name(docs, "found")
    return docs.join(
        keys_df.select(col(DOCUMENT).alias(temp_col)),
        document_key() == col(temp_col),
        how,
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent [`start`, `end`) intervals into a sorted `spans` array."""
    doc_window = Window.partitionBy(DOCUMENT).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_span_start = when(
        prev_max_end.isNull() | (prev_max_end < col("start")), col("start")
    )
    return (
        spans.select(DOCUMENT, "start", "end")
        .distinct()
        .withColumn("opening", new_span_start)
        .withColumn("start", F.max("opening").over(doc_window))
        .groupBy(DOCUMENT, "start")
        .agg(F.max("end").alias("end"))
        .groupBy(DOCUMENT)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def total_length(spans: Column) -> Column:
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` rows (`draw`, `text`, `label`), one per id, selected by `draw`, a hash of the id.

    `labels` has `doc_id` and a `label` of 0 or 1. Other values and null ids are ignored, and conflicting labels
    resolve to 0. The sample does not depend on the row order or partitioning of either table.
    """
    valid_labels = labels.filter(col("label").isin(0, 1) & isnotnull("doc_id"))
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    labelled_docs = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    return labelled_docs.groupBy(xxhash64("doc_id").alias("draw"), "label").agg(
        F.min("text").alias("text")
    )
