"""Sample a size-limited set of labelled texts for training the classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length, xxhash64
from pyspark.sql.window import Window

from waveloom.llm.shards import store
from waveloom.runtime.evaluation import task_count

MAX_EXAMPLES = 10_000
MAX_EXAMPLE_BYTES = 64 << 20


def sample_labelled_examples(
    documents_df: DataFrame,
    labels_df: DataFrame,
    label_col: str,
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_EXAMPLE_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``max_examples`` documents and ``max_bytes`` of total text.

    Documents are sampled by id hash, so the result is deterministic. Ids are sampled before the join, which bounds the
    broadcast and avoids shuffling the corpus. Texts are never truncated; any over a tenth of ``max_bytes`` are dropped.
    Null ids and labels other than 0 and 1 are ignored. Rows are deduplicated by id, keeping the highest label.
    """
    sample_order = xxhash64("doc_id"), col("doc_id")
    valid_labels_df = labels_df.select(
        col(id_col).alias("doc_id"), col(label_col).cast("int").alias("label")
    )
    valid_labels_df = (
        valid_labels_df.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sampled_labels_df = broadcast(
        valid_labels_df.orderBy(*sample_order).limit(max_examples)
    )

    texts_df = documents_df.select(
        col(id_col).alias("doc_id"), coalesce(col(text_col), lit("")).alias("text")
    )
    texts_df = texts_df.join(sampled_labels_df, "doc_id").filter(
        octet_length("text") <= max_bytes // 10
    )
    examples_df = store(
        texts_df.groupBy("doc_id", "label").agg(F.max("text").alias("text")), "examples"
    )

    cumulative_bytes_df = examples_df.select(
        "doc_id",
        F.sum(octet_length("text")).over(Window.orderBy(*sample_order)).alias("filled"),
    )
    within_budget_df = examples_df.join(
        broadcast(cumulative_bytes_df.filter(col("filled") > max_bytes)),
        "doc_id",
        "left_anti",
    )
    return within_budget_df.repartition(task_count(documents_df.sparkSession), "doc_id")
