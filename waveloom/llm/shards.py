"""Stage a corpus as Parquet and process it in shards of a few megabytes, for multi-pass operators.

Each row gets a unique *address*, the offset of its text in the corpus. This surrogate key distinguishes duplicate rows
and ids and is the join key for results. A shard is a range of addresses, which avoids skew by id, source or duplicates.
"""

import math
from collections.abc import Callable, Iterator
from typing import Protocol, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, lit, octet_length

from waveloom.llm.arrays import lengths_to_offsets
from waveloom.llm.exchange import REQUEST_SCHEMA, Exchange, MinByKey
from waveloom.runtime.evaluation import task_count
from waveloom.runtime.storage import stage

SHARD_BYTES = 4 << 20

# A fixed per-row overhead gives empty texts a unique address and bounds the number of rows per shard.
_ROW_BYTES = 64
_PARTITION_BYTES = 1 << 40
_TEXT_BYTES_PER_BUCKET = 12 << 20
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ShardKeys(Protocol):
    """A shard's uniformly hashed 64-bit ``keys``, and their ``holders``: the shard-local ids of the containing items."""

    keys: np.ndarray
    holders: np.ndarray


Keys = TypeVar("Keys", bound=ShardKeys)


def store(df: DataFrame, label: str) -> DataFrame:
    """Stage ``df`` in shared scratch storage and clean up its upstream shuffle files, which are no longer needed."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return stage(df, label, {"compression": "zstd"})
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def _row_addresses(text_bytes: Column) -> Column:
    """Compute row addresses as a running total per partition, avoiding the shuffle a window function would need."""

    @arrow_udf("bigint")
    def assign_addresses(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        start = TaskContext.get().partitionId() * _PARTITION_BYTES
        for sizes in batches:
            offsets = start + lengths_to_offsets(sizes.to_numpy() + _ROW_BYTES)
            start = offsets[-1]
            yield pa.array(offsets[:-1])

    return assign_addresses.asNondeterministic()(text_bytes)


def _tally_keys(
    base_address: int, shard_keys: ShardKeys, bucket_count: int
) -> MinByKey:
    """Compute the minimum holder per key. Keys are truncated to a bucket id plus 32 bits, so a few will collide."""
    buckets = (shard_keys.keys >> 32) * np.uint64(bucket_count) >> 32
    return MinByKey(
        buckets,
        buckets << 32 | shard_keys.keys & 0xFFFFFFFF,
        base_address + shard_keys.holders,
    )


class Shards:
    """A sharded corpus. ``documents`` is staged eagerly on construction.

    ``rows`` contains ``address`` and the input columns under positional aliases, because the original names may be
    duplicated or collide with internal columns. ``texts`` contains only ``address``, ``doc_id`` and ``text``.
    """

    def __init__(
        self,
        documents: DataFrame,
        doc_id: str,
        text: str,
        shard_bytes: int = SHARD_BYTES,
    ) -> None:
        self._names = {
            f"_{index}": name for index, name in enumerate(documents.columns)
        }
        self.shard_bytes = shard_bytes
        id_col, self.text = (
            col(f"_{documents.columns.index(name)}") for name in (doc_id, text)
        )
        text_size = coalesce(octet_length(self.text), lit(0)).cast("bigint")
        sized_df = documents.toDF(*self._names).withColumn("text_bytes", text_size)
        staged_df = store(
            sized_df.withColumn("address", _row_addresses(col("text_bytes"))),
            "documents",
        )
        self.text_bytes = staged_df.agg(F.sum("text_bytes")).first()[0] or 0
        self.rows = staged_df.drop("text_bytes")
        self.texts = staged_df.select(
            "address", id_col.alias("doc_id"), self.text.alias("text")
        )

    def restore(self, df: DataFrame, *result_cols: str) -> DataFrame:
        """Select the input columns under their original names, plus ``result_cols``. ``df`` must derive from ``rows``."""
        return df.select(*self._names, *result_cols).toDF(
            *self._names.values(), *result_cols
        )

    def with_leaders(
        self,
        find_keys: Callable[[pa.Table], Keys],
        process_shard: Callable[[pa.Table, Keys, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call ``process_shard`` with each shard's ``texts``, its keys and their *leaders*.

        A key's leader is its minimum holder id across the corpus, or ``UNSHARED_SENTINEL`` if it has only one holder.
        All holders of a key therefore get the same leader, and holders that share many keys usually get the same
        leader for all of them.
        """
        bucket_count = max(
            task_count(self.texts.sparkSession),
            math.ceil(self.text_bytes / _TEXT_BYTES_PER_BUCKET),
        )
        exchange = Exchange(np.uint64, bucket_count)

        def aggregate_keys(shard: pa.Table) -> tuple[pa.Table, Keys, MinByKey]:
            rows = shard.sort_by("address")
            shard_keys = find_keys(rows)
            # A shard has fewer holders than bytes, so offsetting their ids by its first address makes them globally unique.
            return (
                rows,
                shard_keys,
                _tally_keys(
                    rows["address"][0].as_py(), shard_keys, exchange.bucket_count
                ),
            )

        def build_requests(shard: pa.Table) -> pa.Table:
            _, _, min_by_key = aggregate_keys(shard)
            return exchange.ask(shard["shard"][0].as_py(), min_by_key)

        def apply_responses(shard: pa.Table, responses: pa.Table) -> pa.Table:
            rows, shard_keys, min_by_key = aggregate_keys(shard)
            return process_shard(rows, shard_keys, exchange.read(min_by_key, responses))

        shards = self.texts.withColumn(
            "shard", expr(f"address div {self.shard_bytes}")
        ).groupBy("shard")
        responses = exchange.answer(shards.applyInArrow(build_requests, REQUEST_SCHEMA))
        return shards.cogroup(responses.groupBy("asker")).applyInArrow(
            apply_responses, schema
        )
