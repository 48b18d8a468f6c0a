"""Tests for detecting plain and obfuscated personal data (PII). All addresses and numbers are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import PERSONAL_PATTERNS, summarize_matches, find_matches
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df_from_texts,
    read_texts,
    write_corpus,
)
from tests.support import assert_same_rows
from waveloom.llm.deobfuscation import DeobfuscatedText
from waveloom.llm.jobs import personal_data_findings
from waveloom.llm.personal_data import personal_spans, redact_personal_data

TEXT_FRAGMENTS = [
    *"@.+-_ ()a07é５​",
    "255",
    "256",
    "1.2",
    "b.c",
    "a@b",
    "4111 1111",
    "0000",
    "+1 ",
    " one",
    " [at] ",
]


@settings(max_examples=2500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_base_spans_match_reference_patterns(text):
    spans = personal_spans(text)
    assert [span[:3] for span in spans if span.is_base] == find_matches(
        text, PERSONAL_PATTERNS
    )
    assert all(0 <= span.start < span.end <= len(text) for span in spans)


@pytest.mark.parametrize(
    ("kind", "disguised"),
    [
        ("email", "kim [at] example [dot] org"),
        ("email", "kim(AT)mail.example.org"),
        ("email", "kim dot lee at mail dot example dot com"),
        ("email", "ｋｉｍ＠ｅｘａｍｐｌｅ．ｏｒｇ"),
        ("email", "kіm@еxаmple.org"),
        ("email", "oﬃce@exam​ple­.org"),
        ("ip", "192 dot 0 dot 2 dot 44"),
        ("ip", "one nine two[.]zero[.]two[.]four"),
        ("card", "four one one one 1111 1111 one-one-one-one"),
        ("card", "٤١١١ ١١١١ ١١١١ ١١١١"),
        ("phone", "plus one two zero two five five five zero one four three"),
        ("phone", "＋1 202 five five five 𝟎𝟏𝟒𝟑"),
    ],
)
def test_obfuscated_identifier_maps_to_source_offsets(kind, disguised):
    text = f"🙂 ﬁrst​ seven eight, then: {disguised}; nine more."
    obfuscated_matches = [
        (span.kind, text[span.start : span.end])
        for span in personal_spans(text)
        if not span.is_base
    ]
    assert obfuscated_matches == [(kind, disguised)]


@pytest.mark.parametrize(
    "text",
    [
        "Look at example.com for more.",
        "We met at noon. Someone won one or two.",
        "It began at the dot com boom.",
    ],
)
def test_ordinary_prose_has_no_false_positives(text):
    assert personal_spans(text) == []


def test_every_character_maps_to_source_through_all_transducers():
    source = "aﬁ​ ｏｎｅ two (at) b"
    deobfuscated = DeobfuscatedText(source)
    assert deobfuscated.text == "afi 12@b"
    source_slices = [
        source[slice(*deobfuscated.source_range(i, i + 1))]
        for i in range(len(deobfuscated.text))
    ]
    assert source_slices == ["a", "ﬁ", "ﬁ", " ", "ｏｎｅ ", "two", " (at) ", "b"]


def test_adversarial_inputs_run_in_linear_time():
    texts = [
        "a" * 300_000 + " @",
        "1" * 300_000,
        "1." + "0" * 9000 + "1.1.1",
        "+1" + " " * 300_000,
        "a at " * 60_000,
    ]
    assert [len(personal_spans(text)) for text in texts] == [0, 0, 1, 0, 0]


def test_redacts_obfuscated_identifiers(spark):
    redacted = redact_personal_data(
        create_documents_df_from_texts(
            spark, ["Ask kim [at] example [dot] org or 192.0.2.1.", None]
        )
    )
    assert_same_rows(redacted, [(0, "Ask [EMAIL] or [IP]."), (1, None)])


def test_job_reports_base_spans_and_adds_spans_only_for_obfuscated_text(
    spark, medium_data, tmp_path
):
    texts = [
        "kim (at) example.org",
        *EDGE_CASE_TEXTS,
        *(text for _, text in read_texts(medium_data)),
    ]
    report = personal_data_findings(spark, write_corpus(tmp_path, texts))
    assert report.columns == [
        "doc_id",
        "n_email",
        "n_ip",
        "n_card",
        "n_phone",
        "base_sha256",
        "spans",
    ]
    expected = [
        (doc_id, *summarize_matches(text, PERSONAL_PATTERNS))
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(report.drop("spans"), expected)
    assert_same_rows(
        report.filter("sha2(spans, 256) != base_sha256").select("doc_id", "spans"),
        [(0, "email:0:20")],
    )
