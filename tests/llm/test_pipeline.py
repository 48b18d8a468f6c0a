"""Per-stage and end-to-end tests for the corpus pipeline. The toxic text and the password are synthetic."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_prose, write_corpus
from waveloom.llm.jobs import load_word_tokenizer
from waveloom.runtime.storage import stage

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, copies string, row int"


@pytest.fixture(scope="module")
def texts():
    """Return 30 clean texts, then a toxic text, an exact duplicate, a near duplicate and a text with a password."""
    rng = random.Random(10)
    clean = [generate_prose(rng, 15) for _ in range(30)]
    toxic = f"You stupid idiot. I will kill you. {generate_prose(rng, 3)}"
    return [
        *clean,
        toxic,
        clean[4],
        f"{clean[5]} And more.",
        f"{generate_prose(rng, 9)} password = hunter2x",
    ]


def test_each_stage_transforms_previous_stage_output(spark, texts, tmp_path):
    data_dir = write_corpus(tmp_path, texts)
    rows = [
        (doc_id, text, "en", "web", len(text), "x", "x", 1)
        for doc_id, text in enumerate(texts)
    ]
    rows += [
        (doc_id, text, None, None, None, None, None, None)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS, 40)
    ]
    docs = spark.createDataFrame([*rows, rows[0], (None,) * 8], SCHEMA)
    results = {}
    for name, transform in corpus_pipeline.STAGES:
        input_docs = docs
        docs = stage(transform(spark, docs, data_dir), name)
        assert name == "bpe" or docs.dtypes == input_docs.dtypes
        results[name] = docs.collect()
    id_counts = {
        name: Counter(row.doc_id for row in stage_rows)
        for name, stage_rows in results.items()
    }

    assert id_counts["toxicity"] == Counter(
        [*(row[0] for row in rows), 0, None]
    ) - Counter([30])
    assert (
        id_counts["near_duplicates"]
        == id_counts["secrets"]
        == id_counts["toxicity"] - Counter([0, 31, 32])
    )
    masked = texts[33].replace("password = hunter2x", "[ASSIGN]")
    changed = set(results["secrets"]) - set(results["near_duplicates"])
    assert changed == {(33, masked, "en", "web", len(masked), "x", "x", 1)}
    assert set(results["mixing"]) == set(results["secrets"]) and set(
        id_counts["mixing"].values()
    ) == {1, 2}
    assert id_counts["bpe"] == id_counts["mixing"]
    assert {row.token_ids for row in results["bpe"] if row.doc_id == 33} == {
        load_word_tokenizer().encode(masked)
    }


def test_run_tokenizes_corpus_end_to_end(spark, texts, tmp_path):
    id_counts = Counter(
        row.doc_id
        for row in corpus_pipeline.run(spark, write_corpus(tmp_path, texts)).collect()
    )
    assert (
        id_counts[0] == 2
        and len(id_counts) > 20
        and not id_counts.keys() & {30, 31, 32}
    )


def test_run_on_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []
