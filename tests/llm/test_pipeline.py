"""End-to-end pipeline tests on a synthetic corpus with one test case for each stage."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from mirrorlog.llm.bpe import decode
from mirrorlog.llm.jobs import load_vocabulary, read_table
from tests.comparing import assert_rows
from tests.llm.building import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_corpus,
    prose,
    with_conflicting_columns,
)

CLEAN_DOCS = [
    (doc_id, f"{prose(doc_id, 30)}\n{prose(1000 + doc_id, 30)}") for doc_id in range(60)
]
# Deliberately corrupted prose.
LOW_QUALITY_DOCS = [
    (doc_id, prose(doc_id, 60).replace(" ", "### ")) for doc_id in range(100, 130)
]
EXACT_DUPLICATE = (200, CLEAN_DOCS[0][1])
SHARED_PASSAGE = (201, f"{prose(201, 40)}\n{CLEAN_DOCS[1][1]}")
REWRAPPED_DUPLICATE = (202, CLEAN_DOCS[2][1].replace("\n", " "))
CONTAMINATED_DOC = (203, f"{prose(203, 40)} {prose(500, 12)} {prose(204, 40)}")
parametrize_stages = pytest.mark.parametrize(
    "stage", [stage for _, stage in corpus_pipeline.STAGES]
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    rows = [
        *CLEAN_DOCS,
        *LOW_QUALITY_DOCS,
        EXACT_DUPLICATE,
        SHARED_PASSAGE,
        REWRAPPED_DUPLICATE,
        CONTAMINATED_DOC,
    ]
    tables = {
        "documents": [
            {
                "doc_id": doc_id,
                "text": text,
                "lang": "en",
                "source": "s",
                "n_chars": len(text),
            }
            for doc_id, text in rows
        ],
        "labels": [
            {"doc_id": doc_id, "quality": int(doc_id < 100)}
            for doc_id, _ in CLEAN_DOCS[:40] + LOW_QUALITY_DOCS[:20]
        ],
        "benchmark": [{"item_id": 1, "text": prose(500, 30)}],
    }
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, records in tables.items():
        pq.write_table(pa.Table.from_pylist(records), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_pipeline_filters_deduplicates_and_encodes_documents(spark, data_dir):
    result = corpus_pipeline.run(spark, data_dir)
    decoded = result.select(
        "doc_id", decode(col("token_ids"), load_vocabulary()), "n_chars"
    )
    assert_rows(
        decoded,
        [
            (doc_id, text, len(text))
            for doc_id, text in [*CLEAN_DOCS, (201, prose(201, 40))]
        ],
    )


@parametrize_stages
def test_stage_handles_edge_case_rows_and_preserves_columns(spark, data_dir, stage):
    docs = make_corpus(spark, [*EDGE_CASE_ROWS, CLEAN_DOCS[0]]).withColumn(
        "n_chars", lit(None).cast("long")
    )
    docs = with_conflicting_columns(docs, "score", "removed_lines")
    result = stage(spark, docs, data_dir)
    assert result.drop("token_ids", "n_tokens").dtypes == docs.dtypes
    assert_rows(result.filter("doc_id = 0").select("doc_id", "text"), CLEAN_DOCS[:1])
    assert_columns_preserved(result)


@parametrize_stages
def test_stage_handles_empty_input(spark, data_dir, stage):
    assert (
        stage(
            spark, read_table(spark, data_dir, "documents").limit(0), data_dir
        ).collect()
        == []
    )
