"""Tests for the streaming BPE encoder against whole-word merging and the ``tokenizers`` library."""

import os
import random
import struct
from itertools import cycle, islice
from pathlib import Path

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import digest
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df_from_texts,
    generate_prose,
    read_texts,
    write_corpus,
)
from tests.support import assert_same_rows
from waveloom import RequestError
from waveloom.llm.bpe import WordEncoder, compute_lookahead_bound
from waveloom.llm.jobs import TOKENIZER_FILE, token_digests, load_word_tokenizer
from waveloom.llm.tokenization import decode_tokens, encode_texts, load_tokenizer

EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
    "'S",
    "'ll",
    "ΟΔΟΣ",
    "İ",
    "é",
    "̸",
]


@pytest.fixture(scope="module")
def tokenizer():
    return load_word_tokenizer()


@pytest.fixture(scope="module")
def library(tokenizer):
    return tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE)
    )


def round_trip_reference(reference_tokenizer, text):
    ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids
    return struct.pack(f"<{len(ids)}I", *ids), reference_tokenizer.decode(
        ids, skip_special_tokens=False
    )


def round_trip(tokenizer, text):
    packed_ids = tokenizer.encode(text)
    return packed_ids, tokenizer.decode(packed_ids)


@settings(max_examples=600)
@given(
    st.lists(
        st.text(max_size=6)
        | st.sampled_from([*EDGE_CASE_FRAGMENTS, *" \n\t\x1c\x85\xa0　'1a>"])
    ).map("".join)
)
def test_round_trip_matches_reference_for_arbitrary_text(tokenizer, library, text):
    assert round_trip(tokenizer, text) == round_trip_reference(library, text)


def test_round_trip_matches_reference_for_old_and_new_unicode_characters(
    tokenizer, library
):
    characters = map(
        chr,
        [
            *range(0x900),
            *range(0x1C80, 0x2100),
            *range(0xA7C0, 0xA800),
            *range(0x10D50, 0x10D66),
        ],
    )
    text = " ".join(f"a{character}̴{character}!" for character in characters)
    assert round_trip(tokenizer, text) == round_trip_reference(library, text)


def test_round_trip_matches_reference_for_long_words_and_texts(tokenizer, library):
    text = generate_prose(random.Random(4), 1500)
    for case in (
        text,
        "".join(filter(str.isalpha, text))[:20_000],
        "a" * 5001,
        "ha" * 2000,
        "!" * 3000,
        "🙂" * 900,
    ):
        assert round_trip(tokenizer, case) == round_trip_reference(library, case)


def test_stream_yields_tokens_from_unbounded_word(tokenizer):
    assert (
        len(list(islice(tokenizer.words.stream(cycle(b"international")), 1000))) == 1000
    )


def test_lookahead_bound_accounts_for_merge_chains():
    assert (
        compute_lookahead_bound([("d", "e"), ("c", "d"), ("b", "c"), ("a", "b")]) == 4
    )
    assert (
        compute_lookahead_bound([("a", "b"), ("b", "c"), ("c", "d"), ("d", "e")]) == 1
    )
    with pytest.raises(ValueError, match="no lookahead"):
        compute_lookahead_bound([("ab", "a"), ("a", "b")])


def apply_merges_sequentially(word, merges):
    tokens = list(word)
    for left, right in merges:
        index = 0
        while index < len(tokens):
            if tokens[index : index + 2] == [left, right]:
                tokens[index : index + 2] = [left + right]
            index += 1
    return tokens


@pytest.mark.parametrize("seed", range(60))
def test_lookahead_bound_holds_for_random_merge_lists(seed):
    rng = random.Random(seed)
    tokens = list("abc")
    merges = []
    while len(merges) < 9:
        left, right = rng.choices(
            tokens, [1 / len(token) ** 2 for token in tokens], k=2
        )
        if left + right not in tokens:
            merges.append((left, right))
            tokens.append(left + right)
    word = "".join(rng.choices("abc", k=150))
    lookahead = compute_lookahead_bound(merges)
    expected_tokens = apply_merges_sequentially(word, merges)
    for prefix_length in range(lookahead, len(word)):
        stable_tokens = apply_merges_sequentially(word[:prefix_length], merges)
        while len("".join(stable_tokens)) > prefix_length - lookahead:
            stable_tokens.pop()
        assert stable_tokens == expected_tokens[: len(stable_tokens)]
    encoder = WordEncoder(
        {token: token_id for token_id, token in enumerate(tokens)},
        merges,
        [0, 1, 2],
        [0, 1, 2],
    )
    assert [
        tokens[token_id] for token_id in encoder.stream(map("abc".index, word))
    ] == expected_tokens


def test_decoder_buffers_incomplete_multibyte_characters(tokenizer):
    decoder = tokenizer.decoder(readable=True)
    chunks = [
        decoder.feed(token)
        for token in np.frombuffer(tokenizer.encode("Naïve 𐍈"), "<u4")[:, None]
    ]
    assert "" in chunks and "".join(chunks) + decoder.finish() == "naïve 𐍈 "


def test_token_id_column_decodes_to_normalized_words(spark, tokenizer):
    encoded_df = encode_texts(
        create_documents_df_from_texts(spark, ["Größe  und\nMaß!", None]), tokenizer
    )
    decoded_df = decode_tokens(encoded_df, tokenizer, readable=True)
    assert_same_rows(
        decoded_df.select("doc_id", "decoded"), [(0, "größe und maß ! "), (1, "")]
    )


def test_rejects_unsupported_tokenizer_type(tmp_path):
    (tmp_path / "other.json").write_text('{"model": {"type": "WordPiece"}}')
    with pytest.raises(RequestError, match="other.json"):
        load_tokenizer(str(tmp_path / "other.json"))


def test_token_digests_match_reference_on_sample_corpus(
    spark, library, small_data, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_FRAGMENTS,
        *(text for _, text in read_texts(small_data)),
    ]
    reference_results = (round_trip_reference(library, text) for text in texts)
    expected = [
        (doc_id, len(packed_ids) // 4, digest(packed_ids), digest(text))
        for doc_id, (packed_ids, text) in enumerate(reference_results)
    ]
    assert_same_rows(token_digests(spark, write_corpus(tmp_path, texts)), expected)
