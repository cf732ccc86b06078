"""Jobs that apply each operator to the corpus tables, with the signature `(spark, data_dir) -> DataFrame`.

The tables are `documents` (doc_id, text), `labels` (doc_id, quality), `benchmark` (item_id, text) and `conversations`
(conv_id, turn, role, text). Some jobs report counts and digests for comparing results across runs or systems.
"""

import logging
import os
from dataclasses import replace
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    substring,
    to_json,
    transform,
    xxhash64,
)

from mirrorlog.llm.bpe import decode, encode_documents
from mirrorlog.llm.bpe_vocabulary import Vocabulary
from mirrorlog.llm.chat import format_conversations, tagged_template
from mirrorlog.llm.corpus import DOCUMENT, let, total_length, text_or_empty
from mirrorlog.llm.decontamination import PositionalIndex, contamination_report
from mirrorlog.llm.line_dedup import remove_repeated_lines
from mirrorlog.llm.pii import replace_personal_data
from mirrorlog.llm.quality_classifier import (
    ACCEPTANCE_THRESHOLD,
    score_documents,
    train_classifier,
)
from mirrorlog.llm.quality_rules import apply_rules, learn_rules
from mirrorlog.llm.secret_scan import BASE_RULES, FORMAT_RULES, find_secrets
from mirrorlog.llm.sharding import assign_shards
from mirrorlog.llm.simhash import find_near_duplicates

logger = logging.getLogger(__name__)

# Spark redacts settings with "secret" in their name from its logs.
SURROGATE_KEY_SETTING = "spark.mirrorlog.surrogates.secret"
_DEMO_KEY = "for trials only"
# Storage overhead per record, in addition to its text.
_RECORD_HEADER_BYTES = 8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate that selects a deterministic quarter of the ids as the evaluation holdout."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out())
        .selectExpr("doc_id", "quality AS label")
    )


def load_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the byte-level vocabulary from `tokenizer_dir`, defaulting to the `TOKENIZER_DIR` environment variable."""
    return Vocabulary.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn interpretable quality rules from the labels, and return each document's statistics and verdict."""
    docs = read_table(spark, data_dir, "documents")
    verdicts = apply_rules(docs, learn_rules(docs, training_labels(spark, data_dir)))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return verdicts.select("doc_id", *count_cols, "base_failed", "kept", "rejected_by")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's credentials as kind:start:end, with counts and a digest for the three base kinds.

    Spans of the base kinds cover the whole match, so an assignment's span starts at the variable name.
    """
    rules = [*(replace(rule, whole_match=True) for rule in BASE_RULES), *FORMAT_RULES]
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return concat_ws(",", formatted)

    return find_secrets(read_table(spark, data_dir, "documents"), rules).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation with the default template, including the spans of the assistant messages."""
    return format_conversations(
        read_table(spark, data_dir, "conversations"), tagged_template()
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the documents, and report the matching benchmark items and overlapping word count for each."""
    index = PositionalIndex.build(read_table(spark, data_dir, "documents"))
    return contamination_report(
        index, index.search(read_table(spark, data_dir, "benchmark"))
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        sha2(concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the runs of lines that occur earlier in the corpus."""
    deduplicated = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "text", total_length(col("removed_lines")).alias("n_removed_lines")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the byte-level classifier on the training split, and score every document."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_documents(
        docs, train_classifier(docs, training_labels(spark, data_dir))
    )
    predicted = (col("score") >= ACCEPTANCE_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    vocabulary = load_vocabulary(tokenizer_dir)
    # Strip the brackets from the JSON array to get comma-separated ids without allocating a string per id.
    ids_csv = let(
        to_json("token_ids").cast("binary"),
        lambda json: substring(json, 2, length(json) - 2),
    )
    return encode_documents(
        read_table(spark, data_dir, "documents"), vocabulary
    ).select(
        "doc_id",
        "n_tokens",
        sha2(ids_csv, 256).alias("ids_sha256"),
        sha2(decode(col("token_ids"), vocabulary), 256).alias("decoded_sha256"),
    )


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give every document's text with surrogates for personal data, keyed by `spark.mirrorlog.surrogates.secret`."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, _DEMO_KEY)
    if key == _DEMO_KEY:
        logger.warning(
            "%s is not set, so anyone can test guesses against these surrogates",
            SURROGATE_KEY_SETTING,
        )
    pseudonymised = replace_personal_data(
        read_table(spark, data_dir, "documents"), key.encode()
    )
    return pseudonymised.select(
        "doc_id", "text", F.size("replaced").cast("long").alias("n_replaced")
    )


def shard_manifest(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Assign documents to `shards` shards of nearly equal byte size, mixing sources and keeping duplicates close."""
    text_bytes = text_or_empty().cast("binary")
    size = length(text_bytes).cast("long") + _RECORD_HEADER_BYTES
    sharded = assign_shards(
        read_table(spark, data_dir, "documents"),
        shards,
        F.hex(xxhash64(text_bytes)),
        size,
    )
    return sharded.withColumns(
        {"size": size, "text_crc32": crc32(text_bytes)}
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component of near duplicates."""
    return find_near_duplicates(read_table(spark, data_dir, "documents")).selectExpr(
        f"{DOCUMENT}.doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "leader.doc_id AS component_id",
    )


JOBS = {
    job.__name__: job
    for job in (
        quality_verdicts,
        secret_findings,
        formatted_conversations,
        benchmark_overlap,
        deduplicated_lines,
        quality_scores,
        token_round_trip,
        pseudonymised_texts,
        shard_manifest,
        near_duplicate_groups,
    )
}
