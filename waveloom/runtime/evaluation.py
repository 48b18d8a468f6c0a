"""Control expression evaluation and task sizing for workloads with a higher per-row cost than Spark assumes."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, struct

TASK_INPUT_BYTES = 16 << 20
_TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": TASK_INPUT_BYTES,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_INPUT_BYTES // 2,
}
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def with_computed_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add new columns behind an optimization barrier, so that each is evaluated exactly once per row.

    With ``withColumns``, the optimizer inlines an expression into every filter that references its column and pushes
    those filters below aggregations. A generator blocks this predicate pushdown, even if it yields a single row.
    """
    values = struct(*(expr.alias(name) for name, expr in columns.items()))
    return df.select("*", inline(array(values)))


def task_count(spark: SparkSession) -> int:
    """Return the larger of the session's shuffle partition count and its default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


@contextmanager
def small_tasks(spark: SparkSession, partitions: int = 1) -> Iterator[None]:
    """Temporarily limit task input to a few megabytes and start shuffles with at least ``partitions`` partitions.

    Spark sizes tasks by compressed bytes, but survey rows are 10 to 30 times larger in a hash table or a sort.
    Settings that already produce smaller tasks are kept. Overrides apply to the whole session until the context exits.
    """
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    original = {
        key: spark.conf.get(key, None) for key in (*_TASK_BYTES, _INITIAL_PARTITIONS)
    }
    overrides = {
        key: limit
        for key, limit in _TASK_BYTES.items()
        if original[key] is None or parse_bytes(original[key]) > limit
    }
    if partitions > int(
        original[_INITIAL_PARTITIONS] or spark.conf.get("spark.sql.shuffle.partitions")
    ):
        overrides[_INITIAL_PARTITIONS] = partitions
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in overrides:
            if original[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original[key])
