"""Tests for suffix arrays against a naive sort, and for repeat removal against a brute-force index of all windows."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import digest, remove_repeated_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    create_documents_df_from_texts,
    generate_prose,
    create_documents_df,
    read_texts,
)
from tests.support import assert_same_rows
from waveloom.llm.jobs import repeated_passages
from waveloom.llm.repeats import remove_repeats
from waveloom.llm.suffix_array import build_lcp_array, build_suffix_array

BYTE_RUNS_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from([b"\x00", b"a", b"b", b"ab", b"cba", b"\xff"]),
        st.integers(1, 14),
    )
)


@settings(max_examples=400)
@given(BYTE_RUNS_STRATEGY, st.sampled_from([1, 8, 11, 50, 400]))
def test_suffix_and_lcp_arrays_match_naive_sort(runs, depth):
    text = b"".join(fragment * count for fragment, count in runs)
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    prefixes = [
        text[start : start + depth].ljust(depth, b"\0") for start in suffix_array
    ]
    assert sorted(suffix_array) == list(range(len(text))) and prefixes == sorted(
        prefixes
    )
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert build_lcp_array(data, suffix_array, depth).tolist() == expected_lcp


@pytest.fixture(scope="module")
def rows():
    """Return exact and near duplicates, a widely shared line, long and repetitive texts, and edge-case texts and IDs."""
    rng = random.Random(3)
    original = generate_prose(rng, 8)
    shared_line = generate_prose(rng, 1).ljust(70, "-")
    long_text = generate_prose(rng, 600)
    texts = [
        *(apply_random_edits(rng, original, rng.randint(0, 3)) for _ in range(40)),
        *(
            f"{generate_prose(rng, rng.randint(0, 2))}\n{shared_line}\n{generate_prose(rng, 1)}"
            for _ in range(120)
        ),
        *("".join(rng.choices("ab", weights=[25, 1], k=150)) for _ in range(25)),
        *(
            long_text,
            apply_random_edits(rng, long_text, 30),
            long_text[8000:8400],
            "z" * 20_000,
            "z" * 60,
            "ab " * 40,
            "\x00" * 55,
        ),
        *("\x00" * 51, "é" * 30, "aé" + "é" * 30),
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    unrelated_text = generate_prose(rng, 3)
    return [
        *enumerate(texts, -9),
        (None, original),
        (None, unrelated_text),
        (2**63 - 1, original),
        *[(500, unrelated_text)] * 2,
        (4, long_text),
    ]


@pytest.mark.parametrize(
    ("length", "task_sizes"),
    [
        (50, {}),
        (50, {"shard_bytes": 5000, "cell_bytes": 2500}),
        (9, {"cell_bytes": 20_000}),
        (120, {}),
    ],
)
def test_removal_matches_brute_force_regardless_of_partitioning(
    spark, rows, length, task_sizes
):
    result_rows = remove_repeats(
        create_documents_df(spark, rows), length, **task_sizes
    ).collect()
    actual = [
        (row.doc_id, row.text, [tuple(span) for span in row.removed], bytes(row.kept))
        for row in result_rows
    ]
    assert_same_rows(
        actual,
        [
            (*row, *result)
            for row, result in zip(rows, remove_repeated_spans(rows, length))
        ],
    )


def test_matches_require_50_bytes_and_never_cross_documents(spark):
    passage = "".join(chr(0x21 + i) for i in range(80))
    texts = [
        passage[:40],
        passage[40:],
        passage,
        f"~{passage[5:54]}~",
        f" {passage[5:55]} ",
    ]
    result_rows = (
        remove_repeats(
            create_documents_df_from_texts(spark, texts).orderBy("doc_id").coalesce(1)
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept.decode() for row in result_rows] == [*texts[:4], "  "]


def test_repeated_passages_matches_brute_force_on_sample_corpus(spark, small_data):
    rows = read_texts(small_data)
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(removed_spans),
            digest(kept_bytes),
        )
        for (doc_id, text), (removed_spans, kept_bytes) in zip(
            rows, remove_repeated_spans(rows)
        )
    ]
    report_df = repeated_passages(spark, small_data)
    assert report_df.columns == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    ]
    assert_same_rows(report_df, expected)
