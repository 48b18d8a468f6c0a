"""Tests for the keyword-prefiltered secret scanner against plain regular expressions. All credentials are fake."""

import string
import zlib
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import SECRET_PATTERNS, summarize_matches, find_matches
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df_from_texts,
    read_texts,
    write_corpus,
)
from tests.support import assert_same_rows
from waveloom.llm.jobs import secret_findings
from waveloom.llm.secret_scan import SecretScanner, redact_secrets

SCANNER = SecretScanner()
TEXT_FRAGMENTS = [
    *"=:\"' \nfAé🙂-",
    "token",
    "Secre",
    "ſecret",
    "API_KEY",
    "apikey",
    "passwd",
    "AKIA",
    "akia",
]
TEXT_FRAGMENTS += ["B7" * 4, "0a" * 6, "0a" * 11, "token=", "AKIAB7B7B7B7"]


def encode_base_n(number, alphabet, width):
    return "".join(
        alphabet[number // len(alphabet) ** exponent % len(alphabet)]
        for exponent in reversed(range(width))
    )


def make_token_with_checksum(prefix):
    body = "MadeUpForTheTest".ljust(30, "x")
    return (
        prefix
        + body
        + encode_base_n(
            zlib.crc32(body.encode()), sorted(string.digits + string.ascii_letters), 6
        )
    )


def make_wallet_key():
    payload = bytes.fromhex("0488ade4") + bytes(74)
    alphabet = sorted(set(string.digits + string.ascii_letters) - set("0OIl"))
    return encode_base_n(
        int.from_bytes(payload + sha256(sha256(payload).digest()).digest()[:4]),
        alphabet,
        111,
    )


@settings(max_examples=1500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_prefiltered_scan_matches_plain_regex(text):
    assert [span[:3] for span in SCANNER(text) if span.is_base] == find_matches(
        text, SECRET_PATTERNS
    )


@pytest.mark.parametrize(
    ("kind", "token"),
    [
        ("github", make_token_with_checksum("ghp_")),
        ("npm", make_token_with_checksum("npm_")),
        ("wallet", make_wallet_key()),
    ],
)
def test_detects_only_tokens_with_valid_checksum(kind, token):
    assert SCANNER(f"é {token}.") == [(kind, 2, 2 + len(token), False)]
    assert SCANNER(f"é {token[:10]}Z{token[11:]}.") == []


def test_detects_private_key_blocks_and_url_credentials():
    key_block = (
        "-----BEGIN TEST PRIVATE KEY-----\nmade-up\n-----END TEST PRIVATE KEY-----"
    )
    text = f"{key_block} db://user:made-up@host.example https://host.example:80/a"
    assert [text[span.start : span.end] for span in SCANNER(text)] == [
        key_block,
        "://user:made-up@",
    ]


def test_scans_adversarial_input_in_linear_time():
    texts = [
        fragment * 70_000
        for fragment in (
            "ffffff",
            "token ",
            "token=",
            "-----BEGIN PRIVATE KEY-----",
            "://a",
        )
    ]
    assert [len(SCANNER(text)) for text in texts] == [1, 0, 1, 0, 0]


def test_redaction_merges_overlapping_secrets(spark):
    texts = [f"🙂 token = {'ab' * 16} and {'cd' * 12}!", "token = short", None]
    expected = ["🙂 [ASSIGN] and [HEX]!", "token = short", None]
    assert_same_rows(
        redact_secrets(create_documents_df_from_texts(spark, texts)),
        enumerate(expected),
    )


def test_secret_findings_reports_base_and_additional_spans(
    spark, medium_data, tmp_path
):
    texts = [
        f"secret:{make_token_with_checksum('ghs_')}",
        "AKIA" * 5,
        *EDGE_CASE_TEXTS,
        *(text for _, text in read_texts(medium_data)),
    ]
    report_df = secret_findings(spark, write_corpus(tmp_path, texts))
    assert report_df.columns == [
        "doc_id",
        "n_assign",
        "n_access",
        "n_hex",
        "base_sha256",
        "spans",
    ]
    expected = [
        (doc_id, *summarize_matches(text, SECRET_PATTERNS))
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(report_df.drop("spans"), expected)
    assert report_df.filter("doc_id = 0").first().spans == "assign:0:47,github:7:47"
