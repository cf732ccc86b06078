"""Tests for PII detection and pseudonymisation. All names, addresses, numbers and keys are synthetic."""

import ipaddress
import re
import time
from pathlib import Path

import pyarrow as pa
import pytest

from mirrorlog.llm.person_names import GIVEN_NAMES
from mirrorlog.llm.pii import replace_personal_data
from mirrorlog.llm.pii_detection import Detector, iban_remainder, script_of
from tests.comparing import assert_rows
from tests.llm.building import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_corpus,
    with_conflicting_columns,
)

KEY = b"made up"


def collect_replacements(spark, texts, key=KEY) -> list[list[tuple[str, str, str]]]:
    """Return the ordered (kind, mention, surrogate) tuples for each text, asserting that other text is unchanged."""
    replacements = []
    for text, row in zip(
        texts,
        sorted(
            replace_personal_data(make_corpus(spark, enumerate(texts)), key).collect()
        ),
        strict=True,
    ):
        restored = row.text
        for span in reversed(row.replaced):
            restored = (
                restored[: span.start]
                + text[span.source_start : span.source_end]
                + restored[span.end :]
            )
        assert restored == text
        replacements.append(
            [
                (s.kind, text[s.source_start : s.source_end], row.text[s.start : s.end])
                for s in row.replaced
            ]
        )
    return replacements


def shape(text: str) -> str:
    return "".join(
        (
            "9"
            if char.isdigit()
            else f"{script_of(char)}{char.isupper()}" if char.isalpha() else char
        )
        for char in text
    )


def passes_luhn(number: str) -> bool:
    digits = [int(digit) for digit in re.findall(r"\d", number)][::-1]
    return (
        sum(digits[::2]) + sum(digit * 2 - 9 * (digit > 4) for digit in digits[1::2])
    ) % 10 == 0


def test_replacement_preserves_format_of_each_pii_type(spark):
    mentions = [
        ("email", "Made.Up+7@mail3.example.com"),
        ("email", "почта@пример.test"),
        ("phone", "+1 (017) 555-0100"),
        ("phone", "+49 30 5550100"),
        ("phone", "202-555-0101"),
        ("ipv4", "192.0.2.17"),
        ("card", "4111 1111 1111 1111"),
        ("card", "4111111111111112"),
        ("password", "Made-up_99"),
        ("ssn", "000-12-3456"),
        ("phone", "202 555 0102"),
        ("street", "120 Old Madeup"),
        ("iban", "GB82 WEST 1234 5698 7654 32"),
    ]
    text = "😀 " + "!! and (".join(f"{kind}: {value}" for kind, value in mentions) + "."
    (replacements,) = collect_replacements(
        spark, [text.replace("Old Madeup", "Old Madeup Street")]
    )
    assert [(kind, old) for kind, old, _ in replacements] == mentions
    assert all(new != old and shape(new) == shape(old) for _, old, new in replacements)
    surrogates = [surrogate for _, _, surrogate in replacements]
    assert (
        surrogates[0].endswith(".com")
        and surrogates[3].startswith("+49")
        and ipaddress.IPv4Address(surrogates[5])
    )
    assert (
        passes_luhn(surrogates[6])
        and not passes_luhn(surrogates[7])
        and iban_remainder(surrogates[-1]) == 1
    )


def test_adjacent_numbers_are_detected_separately(spark):
    mentions = [
        "4111111111111111",
        "+1 (202) 555-0100",
        "192.0.2.1",
        "+1 (202) 555-0101",
        "4111111111111112",
    ]
    assert [
        old for _, old, _ in collect_replacements(spark, [" ".join(mentions)])[0]
    ] == mentions


def test_surrogates_are_consistent_across_documents_and_formats(either):
    first, second = collect_replacements(
        either,
        [
            "ab@example.com, +1 (202) 555-0100, 2001:db8::1 and Mary Madeup. MADEUP met Mary.",
            "AB@EXAMPLE.COM, 202.555.0100, 2001:db8:0:0:0:0:0:1 and Dr. Madeup",
        ],
    )
    email, phone, address, given_name, surname, upper_surname, repeated_given_name = (
        new for _, _, new in first
    )
    assert (upper_surname, repeated_given_name) == (
        surname.upper(),
        given_name,
    ) and ipaddress.IPv6Address(address)
    assert [new for _, _, new in second] == [
        email.upper(),
        ".".join(re.findall(r"\d+", phone)[1:]),
        address,
        surname,
    ]


def test_name_surrogates_preserve_gender_and_script(spark):
    full_names = [
        "Emma Madeup",
        "Pedro Madeup",
        "Ольга Выдумкина",
        "Иван Выдумкин",
        "Ελένη Ψεύτικου",
        "Νικόλαος Ψεύτικος",
    ]
    replacements = collect_replacements(spark, full_names)
    for index, ((_, old, given_name), (_, _, surname)) in enumerate(replacements):
        assert (
            given_name in GIVEN_NAMES["male" if index % 2 else "female"]
            and given_name not in " ".join(full_names).split()
        )
        assert (
            set(map(script_of, given_name + surname)) == {script_of(old[0])}
            and surname.istitle()
        )
    assert replacements[2][1][2].endswith(("а", "я")) and replacements[3][1][
        2
    ].endswith(("в", "н", "й"))
    assert not replacements[4][1][2].endswith("ς") and replacements[5][1][2].endswith(
        "ς"
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Mrs. Ottilie Madeup wrote. Madeup left.", "Mrs. _ _ wrote. _ left."),
        ("Mary Jane Madeup and John F. Unreal", "_ _ _ and _ F. _"),
        ("Hans van der Madeup, María Falsa Inventada", "_ van der _, _ _ _"),
        (
            "Anna-Lotte Madeup-Unreal, Dr. J. O'Fake, Mr McFake",
            "_-_ _-_, Dr. J. O'_, Mr Mc_",
        ),
        ("我见过王虚构先生。王虚构和李女士", "我见过_先生。_和_女士"),
        ("架空さんとお客様、皆さん", "_さんとお客様、皆さん"),
        ("김가상 씨는 김가상의 아저씨", "_ 씨는 _의 아저씨"),
        ("قال السيد فلان", "قال السيد _"),
        ("联系made.up@example.com谢谢，电话+1 202 555 0100", "联系_谢谢，电话_"),
        ("Paul de la casa. Main Street has 202 555 0100 bricks.",) * 2,
    ],
)
def test_detects_exact_mention_spans(text, expected):
    for _, _, mentions in Detector.with_names().mentions(pa.array([text])):
        for mention in reversed(mentions):
            text = f"{text[: mention.start]}_{text[mention.end :]}"
    assert text == expected


def test_empty_lexicon_detects_names_by_title_only():
    ((_, text, mentions),) = Detector.with_names({}).mentions(
        pa.array(["the Mary Madeup met Mr Unreal"])
    )
    assert [text[mention.start : mention.end] for mention in mentions] == ["Unreal"]


def test_caseless_name_surrogates_preserve_script_and_length(spark):
    replacements = [
        replacement
        for doc_replacements in collect_replacements(
            spark, ["王虚构先生", "김가상 씨", "السيد فلان"]
        )
        for replacement in doc_replacements
    ]
    assert len(replacements) == 3 and all(
        new != old and shape(new) == shape(old) for _, old, new in replacements
    )


def test_mac_address_surrogate_is_consistent_across_formats(spark):
    (((_, old, lower), (_, _, upper)),) = collect_replacements(
        spark, ["00:00:5e:00:53:af or 00-00-5E-00-53-AF"]
    )
    assert lower != old and re.fullmatch("([0-9a-f]{2}:){5}[0-9a-f]{2}", lower)
    assert upper == lower.upper().replace(":", "-")


def test_unknown_name_gets_one_surrogate_with_majority_gender(either):
    ungendered_texts = [f"Dr. Ottilie Madeup, page {page}" for page in range(3)]
    texts = [
        *ungendered_texts,
        "Mrs Ottilie",
        "Mrs Ottilie Madeup",
        "Frau Dr. Ottilie Madeup",
        *["Mr Ottilie Madeup"] * 5,
    ]
    *female_replacements, male_replacements = collect_replacements(
        either, [*texts, "Herr Ottokar Madeup"]
    )
    (surrogate,) = {replacements[0][2] for replacements in female_replacements}
    assert (
        surrogate in GIVEN_NAMES["female"]
        and male_replacements[0][2] in GIVEN_NAMES["male"]
    )


def test_surrogates_are_unique_and_disjoint_from_originals_in_dense_value_space(either):
    addresses = [".".join(f"{number:04d}") for number in range(0, 10_000, 4)]
    texts = [" ".join([addresses[0], *addresses[start::50]]) for start in range(50)]
    pairs = {
        (old, new)
        for replacements in collect_replacements(either, texts)
        for _, old, new in replacements
    }
    surrogates = {new for _, new in pairs}
    assert len(pairs) == len(surrogates) == len(addresses) and not surrogates & set(
        addresses
    )
    assert all(map(ipaddress.IPv4Address, surrogates))


def test_generates_names_when_lexicon_is_exhausted(spark):
    names = GIVEN_NAMES["female"]
    surrogates = {
        replacements[0][2]
        for replacements in collect_replacements(
            spark, [f"{name} Madeup" for name in names]
        )
    }
    assert (
        len(surrogates) == len(names)
        and not surrogates & set(names)
        and all(name[-1] in "aаяηα" for name in surrogates)
    )


@pytest.mark.parametrize(
    "unit",
    ["a", "a.", "a@", "1.", "+1", "Aa-", "abcd:", "ab:", "Mr ", "A. ", "1 Aa ", "王"],
)
def test_detection_takes_linear_time_on_repeated_near_matches(unit):
    start_time = time.process_time()
    list(
        Detector.with_names().mentions(
            pa.array([f"Mr X St 王王先生 1.2.3.4 x@{unit * 200_000}"])
        )
    )
    assert time.process_time() - start_time < 5


def test_surrogates_are_deterministic_per_key(spark):
    texts = ["write to made.up@example.com"]
    assert (
        collect_replacements(spark, texts)
        == collect_replacements(spark, texts)
        != collect_replacements(spark, texts, b"another")
    )
    with pytest.raises(ValueError, match="key"):
        collect_replacements(spark, texts, b"")


def test_edge_case_and_pii_free_rows_are_unchanged(either):
    clean_text = "2024-01-15 12:30:45: version 1.2.3.4.5 cost 1,234,567.89; pi is 3.141592653589793. General Public, @home"
    rows = [*EDGE_CASE_ROWS, (1, clean_text)]
    docs = make_corpus(
        either, [*rows, (None, "a@example.com"), *[(904, "a@example.com")] * 2]
    )
    result = replace_personal_data(
        with_conflicting_columns(docs, "Replaced", "attempts", "entity"), KEY
    )
    assert_rows(result.filter("size(replaced) = 0").select("doc_id", "text"), rows)
    assert [
        row["count"]
        for row in result.filter("size(replaced) = 1").groupBy("text").count().collect()
    ] == [3]
    assert_columns_preserved(result)
    assert replace_personal_data(make_corpus(either, []), KEY).collect() == []


def test_no_pii_is_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    collect_replacements(spark, ["unmistakable@example.com"])
    new_files = [
        path
        for new_dir in set(checkpoint_dir.iterdir()) - existing_paths
        for path in new_dir.rglob("*.parquet")
    ]
    assert new_files and not any(
        b"unmistakable" in path.read_bytes() for path in new_files
    )
