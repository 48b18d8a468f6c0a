"""Predefined corpus jobs. Each applies one operator to a full table in a data directory and returns per-row results.

The directory contains ``documents.parquet`` (``doc_id``, ``text``, ``source``), ``labels.parquet`` (``doc_id``,
``quality``, ``toxic``) and ``embeddings.parquet`` (``vec_id``, ``embedding``). Large outputs are reported as SHA-256
digests.
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, crc32, sha2, size, transform

from waveloom.errors import RequestError
from waveloom.llm import personal_data, secret_scan
from waveloom.llm.examples import sample_labelled_examples
from waveloom.llm.mixing import mix_sources, compute_text_metrics
from waveloom.llm.near_duplicates import jaccard_join
from waveloom.llm.neighbours import find_nearest_neighbours
from waveloom.llm.quality_model import fit_quality, score_quality
from waveloom.llm.quality_rules import apply_quality_rules
from waveloom.llm.repeats import remove_repeats
from waveloom.llm.tokenization import Tokenizer, encode_texts, load_tokenizer
from waveloom.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from waveloom.runtime.storage import stage

TOKENIZER_FILE = "word_bpe_49k.json"
MIX_CONFIG = {"weights": (5, 2, 1), "budget": 1.5, "max_epochs": 2}

# (number of folds, index of the held-out fold). Documents are assigned to folds by id.
_TOXICITY_FOLD, _QUALITY_FOLD = (3, 1), (5, 0)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table_name}.parquet")


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select(
        "doc_id", col("text").cast("string")
    )


def _is_held_out(fold_count: int, held_out_fold: int) -> Column:
    return (
        (crc32(col("doc_id").cast("string")) % fold_count)
        .eqNullSafe(held_out_fold)
        .alias("held_out")
    )


def _load_training_examples(
    spark: SparkSession, data_dir: str, label_col: str, fold_spec: tuple[int, int]
) -> DataFrame:
    labels_df = read_table(spark, data_dir, "labels").filter(~_is_held_out(*fold_spec))
    return sample_labelled_examples(_texts(spark, data_dir), labels_df, label_col)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, holding out a third of the ids."""
    return fit_toxicity(
        _load_training_examples(spark, data_dir, "toxic", _TOXICITY_FOLD)
    )


def load_word_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load ``TOKENIZER_FILE`` from ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` environment variable."""
    resolved_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not resolved_dir:
        raise RequestError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    return load_tokenizer(os.path.join(resolved_dir, TOKENIZER_FILE))


def _summarize_spans(findings_df: DataFrame, kinds: Sequence[str]) -> DataFrame:
    def format_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("spans", lambda span: span.is_base)
    digest = sha2(format_spans(base_spans), 256).alias("base_sha256")
    return findings_df.select(
        "doc_id",
        *map(count_spans, kinds),
        digest,
        format_spans(col("spans")).alias("spans"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours, among all embeddings, of each embedding whose id is divisible by 100."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings_df, embeddings_df.filter(col("vec_id") % 100 == 0), count=10
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count (five-word shingles, Jaccard threshold 0.75)."""
    return jaccard_join(_texts(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was ``held_out`` from training."""
    scored_df = score_toxicity(
        _texts(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id",
        _is_held_out(*_TOXICITY_FOLD),
        "score",
        "predicted",
        "n_clauses",
        "clause_weight",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's generic secrets, plus all ``spans`` as ``kind:start:end``."""
    return _summarize_spans(
        secret_scan.find_secrets(_texts(spark, data_dir)), secret_scan.BASE_KINDS
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's unobfuscated PII, plus all ``spans``, including obfuscated ones."""
    return _summarize_spans(
        personal_data.find_personal_data(_texts(spark, data_dir)), personal_data.KINDS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled per document, with source weights cycling 5, 2, 1 and a 150% corpus budget."""
    metrics_df = read_table(spark, data_dir, "documents").select(
        "doc_id", compute_text_metrics().alias("measures")
    )
    mixed_df = mix_sources(
        stage(metrics_df, "measures"), **MIX_CONFIG, measures=col("measures")
    )
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "measures.source"
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    encoded_df = encode_texts(
        _texts(spark, data_dir), load_word_tokenizer(tokenizer_dir), decoded=True
    )
    digests = sha2("token_ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return encoded_df.select("doc_id", "n_tokens", *digests)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document and return per-document deduplication stats."""
    return remove_repeats(_texts(spark, data_dir), length=50).selectExpr(
        "doc_id",
        "bigint(nvl(octet_length(text), 0)) AS n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trained quality model and flag whether its label was ``held_out`` from training."""
    model = fit_quality(
        _load_training_examples(spark, data_dir, "quality", _QUALITY_FOLD)
    )
    scored_df = score_quality(_texts(spark, data_dir), model)
    n_passages = size("passages").cast("bigint").alias("n_passages")
    return scored_df.select(
        "doc_id", _is_held_out(*_QUALITY_FOLD), "score", "predicted", n_passages
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it is kept after line-level cleaning."""
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return apply_quality_rules(_texts(spark, data_dir)).select(
        "doc_id", *metric_cols, "base_failed", "kept", "lost_share"
    )
