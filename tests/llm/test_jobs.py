"""Run each job on the sample tables and compare it with a brute-force reference or held-out labels."""

import os
import re
import zlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import concat, lit
from tokenizers import Tokenizer

from mirrorlog.llm import jobs
from mirrorlog.llm.__main__ import main
from mirrorlog.llm.chat_audit import chat_round_trip
from tests.comparing import assert_rows
from tests.llm import brute_force
from tests.llm.brute_force import sha256
from tests.llm.building import make_corpus


def table(data_dir: str, name: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{name}.parquet", columns=list(columns)
        ).to_pylist()
    ]


@pytest.fixture(scope="module")
def docs(medium_dir):
    return table(medium_dir, "documents", "doc_id", "text")


def held_out_rates(predictions: dict[int, bool], data_dir: str) -> tuple[float, float]:
    """Return the true positive and true negative rates on held-out documents, with good quality as positive."""
    confusion_matrix = Counter(
        (quality, bool(predictions[doc_id]))
        for doc_id, quality in table(data_dir, "labels", "doc_id", "quality")
        if doc_id in predictions and zlib.crc32(str(doc_id).encode()) % 4 == 2
    )
    n_positive, n_negative = (
        confusion_matrix[label, True] + confusion_matrix[label, False]
        for label in (1, 0)
    )
    return (
        confusion_matrix[1, True] / n_positive,
        confusion_matrix[0, False] / n_negative,
    )


def test_quality_statistics(spark, medium_dir, docs):
    result = jobs.quality_verdicts(spark, medium_dir).drop("kept", "rejected_by")
    assert_rows(
        result,
        [(doc_id, *brute_force.compute_text_statistics(text)) for doc_id, text in docs],
    )


def test_quality_rules_agree_with_held_out_labels(spark, large_dir):
    predictions = (
        jobs.quality_verdicts(spark, large_dir)
        .filter("NOT base_failed")
        .select("doc_id", "kept")
    )
    true_positive_rate, true_negative_rate = held_out_rates(
        dict(predictions.collect()), large_dir
    )
    assert true_positive_rate > 0.99 and true_negative_rate > 0.95


def test_quality_scores_agree_with_held_out_labels(spark, large_dir):
    rows = jobs.quality_scores(spark, large_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    true_positive_rate, true_negative_rate = held_out_rates(
        {row.doc_id: row.predicted for row in rows}, large_dir
    )
    assert true_positive_rate > 0.99 and true_negative_rate > 0.95


def test_held_out_labels_are_excluded_from_training(spark, medium_dir):
    training_labels = jobs.training_labels(spark, medium_dir).collect()
    assert {zlib.crc32(str(doc_id).encode()) % 4 for doc_id, _ in training_labels} == {
        0,
        1,
        3,
    }


def test_secret_findings(spark, medium_dir, docs):
    def summarise_secrets(text: str) -> tuple:
        spans = brute_force.find_base_secrets(text, whole_match=True)
        counts = Counter(kind for kind, _, _ in spans)
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        return (
            counts["assign"],
            counts["access"],
            counts["hex"],
            sha256(serialised_spans),
        )

    assert_rows(
        jobs.secret_findings(spark, medium_dir).drop("spans"),
        [(doc_id, *summarise_secrets(text)) for doc_id, text in docs],
    )


def test_secret_assignment_span_covers_name_and_value(spark, tmp_path):
    # These credentials are fake. The second value is below the minimum length, which excludes the name.
    texts = [
        f'😀 Token = "{"0a" * 12}"',
        "password=abcde",
        f"api_key:AKIA{'MADEUP00' * 2}",
        None,
    ]
    make_corpus(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    findings = [
        (1, 0, 1, "assign:2:35,hex:11:35"),
        (0, 0, 0, ""),
        (1, 1, 0, "assign:0:28,access:8:28"),
        (0, 0, 0, ""),
    ]
    expected = [
        (doc_id, *counts, sha256(spans), spans)
        for doc_id, (*counts, spans) in enumerate(findings)
    ]
    assert_rows(jobs.secret_findings(spark, str(tmp_path)), expected)


def test_chat_round_trip(spark, medium_dir):
    expected = brute_force.compute_chat_digests(
        table(medium_dir, "conversations", "conv_id", "turn", "role", "text")
    )
    assert_rows(
        chat_round_trip(jobs.read_table(spark, medium_dir, "conversations")).drop(
            "formatted_chars"
        ),
        expected,
    )


def test_benchmark_overlap(spark, medium_dir, docs):
    overlaps = brute_force.compute_ngram_overlap(
        docs, table(medium_dir, "benchmark", "item_id", "text")
    )
    expected = [
        (doc_id, n_words, n_hit, len(items), sha256(",".join(items)), n_hit > 0)
        for doc_id, n_words, n_hit, items in overlaps
    ]
    assert_rows(jobs.benchmark_overlap(spark, medium_dir), expected)
    assert any(row[-1] for row in expected)


def test_deduplicated_lines(spark, medium_dir, docs):
    expected = brute_force.remove_duplicate_passages(
        docs, least_words=20, least_lines=2
    )
    assert_rows(
        jobs.deduplicated_lines(spark, medium_dir).select("doc_id", "text"), expected
    )
    assert expected != sorted(docs)


def test_token_round_trip(spark, medium_dir, docs):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    encoded = [
        (doc_id, tokenizer.encode(text, add_special_tokens=False).ids)
        for doc_id, text in docs
    ]
    expected = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(tokenizer.decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in encoded
    ]
    assert_rows(jobs.token_round_trip(spark, medium_dir), expected)


def test_token_digests_for_zero_one_and_multiple_ids(spark, tmp_path):
    make_corpus(spark, enumerate([None, "", "a", "a!<|endoftext|>"])).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    digests = jobs.token_round_trip(spark, str(tmp_path)).select("doc_id", "ids_sha256")
    assert_rows(digests, list(enumerate(map(sha256, ["", "", "64", "64,0,50256"]))))


def test_pseudonymisation_replaces_all_pii_and_preserves_other_text(
    spark, medium_dir, docs
):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\b\d+\.\d+\.\d+\.\d+"
    )
    pseudonymised = dict(
        jobs.pseudonymised_texts(spark, medium_dir).select("doc_id", "text").collect()
    )
    original_pii = {value for _, text in docs for value in pii_pattern.findall(text)}
    assert original_pii and not original_pii & {
        value for text in pseudonymised.values() for value in pii_pattern.findall(text)
    }
    assert all(
        pii_pattern.sub("", text) == pii_pattern.sub("", pseudonymised[doc_id])
        for doc_id, text in docs
    )


def test_shard_manifest(spark, large_dir):
    manifest = jobs.shard_manifest(spark, large_dir)
    encoded = [
        (doc_id, text.encode())
        for doc_id, text in table(large_dir, "documents", "doc_id", "text")
    ]
    assert_rows(
        manifest.drop("shard", "slot"),
        [
            (doc_id, len(data) + 8, zlib.crc32(data), "bytes", None)
            for doc_id, data in encoded
        ],
    )
    shard_sizes = dict(manifest.groupBy("shard").sum("size").collect())
    mean_size = sum(shard_sizes.values()) / 24
    max_record_size = max(len(data) + 8 for _, data in encoded)
    assert sorted(shard_sizes) == list(range(24))
    assert all(
        abs(size - mean_size) <= max(max_record_size, mean_size / 32)
        for size in shard_sizes.values()
    )


def test_shard_manifest_is_derived_from_sharded_texts(
    spark, medium_dir, docs, monkeypatch
):
    assign_shards = jobs.assign_shards
    # Modify the sharded texts. The change only appears in the manifest if it is derived from them.
    monkeypatch.setattr(
        jobs,
        "assign_shards",
        lambda *args: assign_shards(*args).withColumn("text", concat("text", lit("!"))),
    )
    encoded = [(doc_id, f"{text}!".encode()) for doc_id, text in docs]
    manifest = jobs.shard_manifest(spark, medium_dir).select(
        "doc_id", "size", "text_crc32"
    )
    assert_rows(
        manifest,
        [(doc_id, len(data) + 8, zlib.crc32(data)) for doc_id, data in encoded],
    )


def test_near_duplicate_groups(spark, medium_dir, docs):
    assert_rows(
        jobs.near_duplicate_groups(spark, medium_dir),
        brute_force.find_near_duplicate_groups(docs),
    )


def test_job_runs_from_command_line(spark, small_dir, tmp_path):
    main(["formatted_conversations", small_dir, "--output", f"{tmp_path}/out"])
    output_df = spark.read.parquet(f"{tmp_path}/out").filter("text LIKE '<turn>%'")
    assert_rows(
        output_df.select("conv_id"), set(table(small_dir, "conversations", "conv_id"))
    )
