"""Builders for small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "ba ce di fo gu ha je ki lo mu ne pi ro su ta ve wi zo ré ñu".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "\x00\x00",
    "🙂 é́ İ ß   中文",
    "a\nb\n\nb\r\nb",
]


def generate_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(rng: random.Random, sentence_count: int) -> str:
    """Generate random sentences of 6 to 14 words, with a few sentences per line."""
    sentences = (
        " ".join(generate_words(rng, rng.randint(6, 14))).capitalize() + "."
        for _ in range(sentence_count)
    )
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def apply_random_edits(rng: random.Random, text: str, edit_count: int) -> str:
    """Return ``text`` with random word substitutions, deletions and insertions."""
    words = text.split(" ")
    for _ in range(edit_count):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = generate_words(
            rng, rng.randint(0, 1)
        )
    return " ".join(words)


def create_documents_df(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    partitions: int = 3,
) -> DataFrame:
    rows = list(rows)
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    return spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).repartition(
        partitions
    )


def create_documents_df_from_texts(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return create_documents_df(spark, enumerate(texts))


def write_corpus(
    data_dir: Path, texts: Sequence[str | None], **labels: Sequence[int]
) -> str:
    """Write the documents and labels tables to ``data_dir``, assigning the texts round-robin to three sources."""
    ids = pa.array(range(len(texts)), pa.int64())
    sources = pa.array([f"site{i % 3}" for i in range(len(texts))], pa.string())
    documents = pa.table(
        {"doc_id": ids, "text": pa.array(texts, pa.string()), "source": sources}
    )
    pq.write_table(documents, data_dir / "documents.parquet")
    label_columns = {
        name: pa.array(labels.get(name, [None] * len(texts)), pa.int32())
        for name in ("quality", "toxic")
    }
    pq.write_table(
        pa.table({"doc_id": ids, **label_columns}), data_dir / "labels.parquet"
    )
    return str(data_dir)


def read_texts(data_dir: str) -> list[tuple[int, str | None]]:
    documents = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(documents["doc_id"].to_pylist(), documents["text"].to_pylist()))
