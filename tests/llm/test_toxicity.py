"""Tests for the clause grammar and the toxicity model trained on labels. Abusive sentences are synthetic test data."""

import random
import zlib

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    apply_random_edits,
    create_documents_df_from_texts,
    generate_prose,
    write_corpus,
)
from waveloom.llm.clause_grammar import ClauseMatcher
from waveloom.llm.examples import sample_labelled_examples
from waveloom.llm.jobs import train_toxicity_model, toxicity_scores
from waveloom.llm.toxicity import score_toxicity
from waveloom.llm.transducers import Arc, Transducer, compose, build_transition_table

MATCHER = ClauseMatcher()


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_composition_chains_outputs_and_multiplies_weights():
    parity = Transducer(0, lambda state, bit: Arc(state ^ bit, state ^ bit, 2.0))
    delay = Transducer(0, lambda state, bit: Arc(bit, state, 3.0))
    expected = [{0: (0, 0, 6.0), 1: (1, 0, 6.0)}, {0: (1, 1, 6.0), 1: (0, 1, 6.0)}]
    assert build_transition_table(compose(parity, delay), [0, 1]) == expected


@pytest.mark.parametrize(
    ("text", "weights"),
    [
        ("What a stupid day", [1]),
        ("You are an IDIOT.", [4]),
        ("You, sir, are a pathetic clown!", [8]),
        ("You are not an idiot.", [0.2]),
        ("You aren’t stupid but that rule is stupid", [0.2, 1]),
        ("They said you are an idiot. Idiot!", [0.4, 1]),
        ('The note read "you moron. You loser" in red', [0.4, 0.4]),
        ('An open " quote\nyou moron', [4]),
        ("I will kill you", [6]),
        ("Kill yourself.", [6]),
        ("I will never hurt you", [0.3]),
        ("Kill the process.", [0.02]),
        ("Frost can kill your plants. Thank you.", []),
    ],
)
def test_clauses_are_weighted_by_target_negation_and_reported_speech(text, weights):
    assert MATCHER.match(text)[0] == pytest.approx(weights)


def test_long_text_is_not_truncated():
    assert MATCHER.match("word " * 100_000 + "\nyou idiot") == ([4.0], 100_003)


def test_default_model_flags_only_direct_attacks(spark):
    texts = [
        "You are an idiot.",
        "I will kill you.",
        "You are not an idiot.",
        "She said: I will kill you.",
        None,
    ]
    scored_df = score_toxicity(
        create_documents_df_from_texts(
            spark, [*texts, "Please take out the trash tonight."]
        )
    ).orderBy("doc_id")
    assert [row.predicted for row in scored_df.collect()] == [1, 1, 0, 0, 0, 0]


@pytest.fixture(scope="module")
def foreign_corpus():
    """Return texts and labels. Insults share a stem with random suffixes; one toxic text has many near duplicates."""
    rng = random.Random(5)

    def generate_toxic_text():
        words = generate_prose(rng, 12).split(" ")
        for _ in range(4):
            words.insert(
                rng.randrange(len(words)),
                "grox" + "".join(rng.choices("aeioulmnrst", k=3)),
            )
        return " ".join(words)

    duplicated_text = generate_toxic_text()
    toxic_texts = [generate_toxic_text() for _ in range(45)] + [
        apply_random_edits(rng, duplicated_text, 1) for _ in range(45)
    ]
    return [*toxic_texts, *(generate_prose(rng, 12) for _ in range(300))], [1] * 90 + [
        0
    ] * 300


def test_learns_toxic_stem_without_overfitting_to_near_duplicates(
    spark, foreign_corpus, tmp_path
):
    texts, labels = foreign_corpus
    model = train_toxicity_model(spark, write_corpus(tmp_path, texts, toxic=labels))
    assert "grox" in model.stems and all(
        term.startswith("grox") for term in model.stems + model.insults
    )


def test_held_out_labels_do_not_leak_into_training(spark, foreign_corpus, tmp_path):
    texts, labels = foreign_corpus
    corrupted_labels = [
        1 - label if is_held_out(doc_id) else label
        for doc_id, label in enumerate(labels)
    ]
    scored_rows = (
        toxicity_scores(spark, write_corpus(tmp_path, texts, toxic=corrupted_labels))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.held_out for row in scored_rows] == list(
        map(is_held_out, range(len(texts)))
    )
    assert [row.predicted for row in scored_rows] == labels


def test_examples_are_deduplicated_and_respect_size_limits(spark):
    documents_df = create_documents_df_from_texts(
        spark, ["x" * 10] * 50 + [None, "x" * 500]
    )
    label_rows = [
        *((doc_id, 0) for doc_id in range(52)),
        (3, 1),
        (4, None),
        (5, 7),
        (None, 1),
        (99, 1),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id bigint, toxic int")
    examples = sample_labelled_examples(
        documents_df.union(documents_df), labels_df, "toxic", max_bytes=1000
    ).collect()
    assert sorted((row.doc_id, row.label) for row in examples) == [
        (doc_id, doc_id == 3) for doc_id in range(51)
    ]
    assert (
        0
        < sample_labelled_examples(
            documents_df, labels_df, "toxic", max_examples=7
        ).count()
        <= 7
    )
    assert (
        sample_labelled_examples(documents_df, labels_df, "toxic", max_bytes=125)
        .where("text != ''")
        .count()
        == 12
    )


def test_classifies_held_out_sample_documents(spark, medium_data):
    labels_pdf = pq.read_table(f"{medium_data}/labels.parquet").to_pandas()
    scored_pdf = toxicity_scores(spark, medium_data).toPandas()
    held_out_pdf = scored_pdf[scored_pdf.held_out].merge(labels_pdf)
    assert (
        scored_pdf.score.between(0, 1).all()
        and scored_pdf.predicted.eq(scored_pdf.score >= 0.7).all()
    )
    assert held_out_pdf.predicted[held_out_pdf.toxic == 1].mean() >= 0.85
    assert held_out_pdf.predicted[held_out_pdf.toxic == 0].mean() <= 0.02
