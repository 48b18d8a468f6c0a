"""Convert raw documents to training tokens: filter toxic text, deduplicate, mask secrets, mix sources and tokenize.

Every stage takes a Spark session, the output of the previous stage, and the data directory. All stages except the last
preserve the input columns.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, struct, when

from waveloom.llm.jobs import (
    MIX_CONFIG,
    read_table,
    train_toxicity_model,
    load_word_tokenizer,
)
from waveloom.llm.mixing import mix_sources, explode_copies, compute_text_metrics
from waveloom.llm.near_duplicates import drop_near_duplicates
from waveloom.llm.secret_scan import redact_secrets
from waveloom.llm.shards import store
from waveloom.llm.tokenization import encode_texts
from waveloom.llm.toxicity import score_toxicity
from waveloom.session import build_session


def _pack_rows_as_struct(docs: DataFrame) -> DataFrame:
    """Pack all columns into a single ``row`` struct so that operator outputs cannot overwrite them."""
    return docs.select(struct("*").alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents predicted toxic by a model trained on the labels in ``sf_dir``. Null and empty texts are kept."""
    scored = score_toxicity(
        _pack_rows_as_struct(docs), train_toxicity_model(spark, sf_dir), text="row.text"
    )
    return scored.filter("predicted = 0").select("row.*")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. Texts without words are never grouped."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with ``[KIND]``, keeping all rows. ``n_chars`` is recomputed where the text changed."""
    masked = redact_secrets(
        _pack_rows_as_struct(docs).withColumn("text", col("row.text"))
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = when(col("text") != col("row.text"), length("text")).otherwise(
            col("row.n_chars")
        )
        row = row.withField("n_chars", n_chars)
    return masked.select(row.alias("row")).select("row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source mix. Each row is dropped, kept once, or duplicated with the same id."""
    metrics = compute_text_metrics("row.doc_id", "row.text", "row.source")
    return explode_copies(
        mix_sources(_pack_rows_as_struct(docs), **MIX_CONFIG, measures=metrics)
    ).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``source``, ``n_tokens``, packed ``token_ids``, and hashes of the tokens and decoded text."""
    encoded = encode_texts(
        docs.select("doc_id", "source", "text"), load_word_tokenizer(), decoded=True
    )
    digests = sha2("token_ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return encoded.select("doc_id", "source", "n_tokens", "token_ids", *digests)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", deduplicate),
    ("secrets", mask_secrets),
    ("mixing", mix),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = store(transform(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into training tokens."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the tokens")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
