"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import compute_jaccard_components
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_words,
    create_documents_df_from_texts,
    generate_prose,
    create_documents_df,
    read_texts,
)
from tests.support import assert_same_rows, get_physical_plan
from waveloom import RequestError
from waveloom.llm import join_groups
from waveloom.llm.jobs import near_duplicate_groups
from waveloom.llm.near_duplicates import drop_near_duplicates, jaccard_join
from waveloom.llm.set_index import SetSimilarityIndex
from waveloom.llm.shingles import JoinOptions

SMALL_TASK_OPTIONS = {"shard_bytes": 6000, "block_sets": 25, "block_shingles": 2000}


def build_set_index(sets, threshold):
    tokens = np.array([token for token_set in sets for token in token_set], np.uint64)
    return SetSimilarityIndex(
        tokens, np.array([len(token_set) for token_set in sets]), threshold
    )


@settings(max_examples=300)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 14), min_size=1), st.booleans()),
        min_size=1,
        max_size=25,
    ),
    st.sampled_from([Fraction(1, 3), Fraction(3, 5), Fraction(3, 4), Fraction(1)]),
)
def test_set_index_matches_brute_force(entries, threshold):
    sets, is_query = zip(*entries)
    matches = {
        probe: mask.tolist()
        for probe, mask in build_set_index(sets, threshold).answers(np.array(is_query))
    }
    assert matches == {
        probe: [
            len(query_set & other) >= threshold * len(query_set | other)
            for other in sets
        ]
        for probe, query_set in enumerate(sets)
        if is_query[probe]
    }


def test_similar_sets_reuse_a_single_index_probe(monkeypatch):
    probes = []
    original = SetSimilarityIndex._candidates
    monkeypatch.setattr(
        SetSimilarityIndex,
        "_candidates",
        lambda index, pivot: probes.append(pivot) or original(index, pivot),
    )
    index = build_set_index([[*range(40), 100 + i] for i in range(30)], Fraction(3, 4))
    assert [mask.all() for _, mask in index.answers(np.ones(30, bool))] == [True] * 30
    assert len(probes) == 1


@pytest.fixture(scope="module")
def rows():
    """Build rows with many exact and near duplicates, an edit chain, boilerplate, and edge-case texts and ids."""
    rng = random.Random(1)
    original = generate_prose(rng, 12)
    boilerplate = generate_prose(rng, 4)
    edit_chain = [generate_prose(rng, 10)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    texts = [
        *(apply_random_edits(rng, original, rng.randint(0, 4)) for _ in range(110)),
        *[generate_prose(rng, 5)] * 70,
        *edit_chain,
        *(
            f"{boilerplate} {' '.join(generate_words(rng, rng.randint(0, 14)))}"
            for _ in range(70)
        ),
        *(generate_prose(rng, rng.randint(1, 20)) for _ in range(40)),
        *EDGE_CASE_TEXTS * 2,
        *(
            "One two",
            "one\tTWO ",
            "one two three",
            "É a",
            "é a",
            "a a a a a",
            "a a a a a a a",
        ),
    ]
    rng.shuffle(texts)
    id_edge_cases = [
        (None, original),
        (None, "alone"),
        (None, None),
        (7, edit_chain[3]),
        (900, "twice"),
        (900, "twice"),
    ]
    return [*enumerate(texts, -5), *id_edge_cases]


@pytest.mark.parametrize(
    "options",
    [
        JoinOptions(),
        JoinOptions(**SMALL_TASK_OPTIONS),
        JoinOptions(words=2, threshold=0.9, **SMALL_TASK_OPTIONS),
    ],
)
def test_components_and_links_are_exact_regardless_of_partitioning(
    spark, rows, options
):
    expected = compute_jaccard_components(rows, options.words, options.exact_threshold)
    assert_same_rows(
        jaccard_join(create_documents_df(spark, rows), options).drop("is_first"),
        expected,
    )


def test_finds_all_links_between_long_texts_near_threshold(spark):
    rng, texts = random.Random(4), []
    passages = [" ".join(generate_words(rng, rng.randint(6, 60))) for _ in range(60)]
    for _ in range(12):
        base_passages = rng.sample(passages, 14)
        for _ in range(12):
            variant_passages = base_passages[rng.randint(0, 2) :] + rng.sample(
                passages, rng.randint(0, 1)
            )
            texts.append(
                apply_random_edits(rng, " ".join(variant_passages), rng.randint(0, 6))
            )
    rng.shuffle(texts)
    groups = jaccard_join(
        create_documents_df_from_texts(spark, texts), JoinOptions(**SMALL_TASK_OPTIONS)
    )
    assert_same_rows(
        groups.drop("is_first"), compute_jaccard_components(list(enumerate(texts)))
    )


@pytest.fixture
def dealt(monkeypatch):
    """Spy on ``_deal_to_cells`` to capture the DataFrames sent to the join tasks."""
    captured = []
    original = join_groups._deal_to_cells
    monkeypatch.setattr(
        join_groups,
        "_deal_to_cells",
        lambda *args: captured.append(original(*args)) or captured[-1],
    )
    return captured


def test_large_near_duplicate_cluster_scales_linearly(spark, dealt):
    rng = random.Random(5)
    original = generate_prose(rng, 16)
    docs = create_documents_df_from_texts(
        spark, (f"{apply_random_edits(rng, original, 1)} {i}" for i in range(5000))
    )
    groups = jaccard_join(docs, JoinOptions(block_sets=100))
    assert_same_rows(
        groups.groupBy("component_id", "n_links").count(), [(0, 4999, 5000)]
    )
    assert dealt[0].count() <= 2 * 5000


def test_templated_pages_scale_linearly(spark, dealt):
    template = " ".join(f"w{i}" for i in range(84))
    pages = (
        f"{template} {' '.join(f'p{page}-{word}' for word in range(20))}"
        for page in range(5000)
    )
    groups = jaccard_join(
        create_documents_df_from_texts(spark, [template, *pages]),
        JoinOptions(block_sets=100),
    )
    assert_same_rows(
        groups.groupBy("component_id", "n_links").count(), [(0, 5000, 1), (0, 1, 5000)]
    )
    assert dealt[0].count() <= 2 * 5000


def test_truncated_template_matches_extended_copy_among_templated_pages(spark):
    template = [f"w{i}" for i in range(954)]
    pages = [
        template + [f"p{page}-{word}" for word in range(250)] for page in range(400)
    ]
    truncated = template[:804]
    extended = truncated + [f"e{word}" for word in range(200)]
    texts = [" ".join(tokens) for tokens in (*pages, truncated, extended)]
    expected = compute_jaccard_components(list(enumerate(texts)))
    assert expected[-2:] == [(400, 800, 400, 1), (401, 1000, 400, 1)]
    assert_same_rows(
        jaccard_join(create_documents_df_from_texts(spark, texts)).drop("is_first"),
        expected,
    )


def test_threshold_is_inclusive(spark):
    tokens = [f"w{i}" for i in range(104)]
    texts = [" ".join(tokens[:79]), " ".join(tokens), " ".join(tokens[26:])]
    expected = [(0, 75, 0, 1, True), (1, 100, 0, 1, False), (2, 74, 2, 0, True)]
    assert_same_rows(
        jaccard_join(create_documents_df_from_texts(spark, texts)), expected
    )


def test_keeps_one_row_per_group(spark):
    text = generate_prose(random.Random(2), 20)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (8, None),
        (9, None),
        (5, "another"),
    ]
    expected = [(3, f"{text} more"), (8, None), (9, None), (5, "another")]
    assert_same_rows(drop_near_duplicates(create_documents_df(spark, rows)), expected)


def test_deduplication_uses_anti_join_with_column_pruning(spark):
    deduplicated = drop_near_duplicates(
        create_documents_df_from_texts(spark, ["one text", "one text", "another"])
    ).select("doc_id")
    assert_same_rows(deduplicated, [(0,), (2,)])
    plan = get_physical_plan(deduplicated)
    assert "LeftAnti" in plan and "InArrow" not in plan and ":string" not in plan


def test_job_groups_sample_corpus(spark, small_data):
    groups = near_duplicate_groups(spark, small_data)
    assert groups.dtypes[:4] == [
        (name, "bigint") for name in ("doc_id", "n_shingles", "component_id", "n_links")
    ]
    assert_same_rows(
        groups.drop("is_first"), compute_jaccard_components(read_texts(small_data))
    )


def test_rejects_zero_threshold():
    with pytest.raises(RequestError):
        JoinOptions(threshold=0)
