"""Tests for the attention network and the quality model trained on document-level labels."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_words,
    create_documents_df_from_texts,
    generate_prose,
    write_corpus,
)
from waveloom.llm.attention import NetworkParams, forward, compute_gradient, train
from waveloom.llm.examples import sample_labelled_examples
from waveloom.llm.jobs import quality_scores
from waveloom.llm.quality_model import encode_passages, fit_quality, score_quality


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    instances = rng.normal(size=(9, 5))
    sizes = np.array([1, 5, 3])
    labels = np.array([1, 0, 1])
    network = NetworkParams(
        *(
            rng.normal(0, 0.5, param.shape)
            for param in train(instances[:0], sizes[:0], labels[:0])
        )
    )

    def compute_loss(**overrides):
        probability = forward(
            network._replace(**overrides), instances, sizes
        ).probability
        return -np.log(np.where(labels, probability, 1 - probability)).mean()

    for name, weights, gradient in zip(
        NetworkParams._fields,
        network,
        compute_gradient(network, instances, sizes, labels),
    ):
        step = 1e-6 * rng.normal(size=weights.shape)
        loss_delta = (
            compute_loss(**{name: weights + step})
            - compute_loss(**{name: weights - step})
        ) / 2
        assert loss_delta == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_encoding_covers_full_text_and_is_independent_of_batch():
    texts = [
        "same same",
        "same same same",
        *EDGE_CASE_TEXTS,
        generate_prose(random.Random(1), 40),
        "word " * 6400,
    ]
    batch = encode_passages(pa.array(texts))
    per_text_features = [
        encode_passages(pa.array([text], pa.string())).features for text in texts
    ]
    assert (
        np.array_equal(batch.features, np.vstack(per_text_features))
        and np.isfinite(batch.features).all()
    )
    assert batch.counts[-1] == 100 and batch.counts.min() == 1


@pytest.fixture(scope="module")
def spoiled():
    """Return texts with a short junk span in every other one, and the byte offset of each span's midpoint."""
    rng = random.Random(2)
    texts = []
    junk_midpoints = []
    for doc_id in range(300):
        prefix, suffix = (generate_prose(rng, rng.randint(5, 40)) for _ in range(2))
        junk = " ".join(f"{word}$$$" for word in generate_words(rng, 50)) * (doc_id % 2)
        texts.append(f"{prefix} {junk} {suffix}")
        junk_midpoints.append(len(prefix.encode()) + len(junk) // 2)
    return texts, junk_midpoints


def test_attention_locates_low_quality_passage(spark, spoiled):
    texts, junk_midpoints = spoiled
    labels_df = spark.range(200).selectExpr("id AS doc_id", "1 - id % 2 AS quality")
    model = fit_quality(
        sample_labelled_examples(
            create_documents_df_from_texts(spark, texts), labels_df, "quality"
        )
    )
    held_out_rows = score_quality(
        create_documents_df_from_texts(spark, texts).where("doc_id >= 200"), model
    ).collect()
    assert all(row.predicted == 1 - row.doc_id % 2 for row in held_out_rows)
    assert all(
        sum(passage.attention for passage in row.passages) == pytest.approx(1)
        for row in held_out_rows
    )
    for row in held_out_rows:
        if row.doc_id % 2:
            assert (
                -300
                < junk_midpoints[row.doc_id]
                - max(row.passages, key=lambda passage: passage.attention).start
                < 800
            )


def test_held_out_labels_do_not_leak_into_training(spark, spoiled, tmp_path):
    texts = spoiled[0]
    true_labels = [1 - doc_id % 2 for doc_id in range(300)]
    held_out_mask = [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in range(300)]
    corrupted_labels = [
        label ^ is_held_out for label, is_held_out in zip(true_labels, held_out_mask)
    ]
    scored_rows = (
        quality_scores(spark, write_corpus(tmp_path, texts, quality=corrupted_labels))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.held_out, row.predicted) for row in scored_rows] == list(
        zip(held_out_mask, true_labels)
    )


def test_classifies_held_out_sample_documents(spark, medium_data):
    scored_pdf = quality_scores(spark, medium_data).toPandas()
    held_out_pdf = scored_pdf[scored_pdf.held_out].merge(
        pq.read_table(f"{medium_data}/labels.parquet").to_pandas()
    )
    assert (
        scored_pdf.score.between(0, 1).all()
        and scored_pdf.predicted.eq(scored_pdf.score >= 0.3).all()
    )
    assert (
        held_out_pdf.predicted.eq(held_out_pdf.quality)
        .groupby(held_out_pdf.quality)
        .mean()
        .min()
        >= 0.9
    )
