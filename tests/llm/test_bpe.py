import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, upper
from tokenizers import Tokenizer

from mirrorlog.llm.bpe import (
    decode,
    decode_batch,
    encode,
    encode_batch,
    encode_documents,
)
from mirrorlog.llm.bpe_boundaries import forced_boundaries
from mirrorlog.llm.bpe_vocabulary import Vocabulary
from mirrorlog.llm.jobs import load_vocabulary
from mirrorlog.session import create_small_df
from tests.comparing import assert_rows
from tests.llm.building import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_corpus,
    prose,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    *"' 's 'll 're 'S t l the a 1 23 ! é ½ 麺 😀 <|endoftext|> <| |>".split(),
    *"  \n\t\x1c\x85\xa0　",
]
hypothesis_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )


def assert_matches_reference_tokenizer(texts, vocabulary, tokenizer):
    encoded = encode_batch(pa.array(texts), vocabulary)
    assert encoded.to_pylist() == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert decode_batch(encoded, vocabulary).to_pylist() == texts


@hypothesis_settings
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=6,
    )
)
def test_encode_batch_matches_reference_and_round_trips(vocabulary, library, texts):
    assert_matches_reference_tokenizer(texts, vocabulary, library)


def test_long_words_and_unicode_match_reference(vocabulary, library):
    long_texts = [
        prose(1, 3000).replace(" ", ""),
        *(char * length for char in "a=0 " for length in range(40, 70)),
    ]
    code_points = [*range(0, 0xD800, 7), *range(0xE000, 0x34000, 7)]
    assert_matches_reference_tokenizer(
        [
            *long_texts,
            "".join(f"{chr(code_point)}'s" for code_point in code_points),
            "<|endof",
            "text|>",
        ],
        vocabulary,
        library,
    )


def test_encoding_needs_few_pair_lookups(vocabulary, library, monkeypatch):
    lookups = []
    original_searchsorted = np.searchsorted
    monkeypatch.setattr(
        np,
        "searchsorted",
        lambda table, keys: lookups.extend(keys) or original_searchsorted(table, keys),
    )
    words = sorted(set(prose(2, 5000).split()))
    encoded = vocabulary.encode_fragments(pa.array(words, pa.binary()))
    assert encoded.to_pylist() == [
        library.encode(word, add_special_tokens=False).ids for word in words
    ]
    assert len(lookups) < len(words)


def test_all_vocabulary_tokens_match_reference(vocabulary, library):
    assert_matches_reference_tokenizer(
        [token.decode(errors="ignore") for token in vocabulary.tokens.to_pylist()],
        vocabulary,
        library,
    )


def test_forced_boundaries_split_words_but_not_tokens(vocabulary):
    assert forced_boundaries(
        np.frombuffer("麺a茶".encode(), np.uint8), vocabulary
    ).any()
    for token in vocabulary.tokens.to_pylist():
        assert (
            token in vocabulary.specials
            or not forced_boundaries(np.frombuffer(token, np.uint8), vocabulary).any()
        )


@hypothesis_settings
@given(ids=st.lists(st.integers(0, 300) | st.integers(50_250, 50_260)))
def test_decode_batch_matches_reference(vocabulary, library, ids):
    (text,) = decode_batch(
        pa.array([ids], pa.list_(pa.int32())), vocabulary
    ).to_pylist()
    assert text == library.decode(ids, skip_special_tokens=False)


def test_edge_case_rows_round_trip(spark, vocabulary, library):
    encoded = encode_documents(
        with_conflicting_columns(make_corpus(spark, EDGE_CASE_ROWS), "Token_Ids"),
        vocabulary,
    )
    expected = [
        (doc_id, len(library.encode(text or "").ids), text or "")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows(
        encoded.select("doc_id", "n_tokens", decode(col("token_ids"), vocabulary)),
        expected,
    )
    assert_columns_preserved(encoded)
    assert encode_documents(make_corpus(spark, []), vocabulary).collect() == []


def test_text_is_encoded_once_when_tokens_are_reused(spark, vocabulary, capsys):
    encoded = encode_documents(make_corpus(spark, [(1, "a")]), vocabulary)
    encoded.filter("n_tokens > 0").select(
        "token_ids", decode(col("token_ids"), vocabulary)
    ).explain()
    assert capsys.readouterr().out.count("coalesce(text") == 1


def test_column_functions_compose_in_one_select(spark, vocabulary):
    ids = encode(col("text"), vocabulary)
    upper_ids = encode(upper("text"), vocabulary)
    assert_rows(
        make_corpus(spark, [(1, "a")]).select(
            ids, upper_ids, decode(upper_ids, vocabulary)
        ),
        [([64], [32], "A")],
    )


def test_decode_skips_null_and_unknown_ids(spark, vocabulary):
    ids_df = create_small_df(
        spark, [(None,), ([],), ([64, None, -1, 10**6, 65],)], "ids array<int>"
    ).coalesce(1)
    assert_rows(ids_df.select(decode(col("ids"), vocabulary)), [("",), ("",), ("ab",)])


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_file(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
