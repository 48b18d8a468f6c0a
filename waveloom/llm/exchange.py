"""Compute the minimum value per key across groups of rows and return it to each group.

This is an aggregation followed by a join back, for keys so numerous that one Spark row per key would exceed the size of
the corpus. Each group deduplicates its keys first, so even a hot key is sent only once per group. Keys are
hash-partitioned into buckets, and each group's data for a bucket is shuffled as a single compressed row.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame

from waveloom.llm.arrays import lengths_to_offsets, find_run_offsets

REQUEST_SCHEMA = "asker bigint, bucket bigint, count bigint, keys binary, offers binary"
_RESPONSE_SCHEMA = "asker bigint, bucket bigint, lowest binary"

# Returned for a key that has no value other than the requester's own.
UNSHARED_SENTINEL = np.iinfo(np.int64).max


def pack(values: np.ndarray) -> bytes:
    """Compress fixed-width values. They are byte-shuffled first, as bytes at the same position tend to be similar."""
    return zstandard.compress(
        values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1
    )


def unpack_array(packed: bytes, dtype: DTypeLike) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return byte_planes.T.ravel().view(dtype)


class MinByKey:
    """The distinct ``keys`` of one group, each with its bucket and its minimum value from ``offers``."""

    def __init__(
        self, buckets: np.ndarray, keys: np.ndarray, offers: np.ndarray
    ) -> None:
        self._order = np.argsort(keys)
        offsets = find_run_offsets(keys[self._order])
        first_indices, self._counts, offers = (
            self._order[offsets[:-1]],
            np.diff(offsets),
            offers[self._order],
        )
        self.buckets = buckets[first_indices].astype(np.uint32)
        self.keys = keys[first_indices]
        self.offers = np.minimum.reduceat(offers, offsets[:-1])
        self._is_contested = np.maximum.reduceat(offers, offsets[:-1]) > self.offers

    def lowest(
        self, remote_minimums: np.ndarray | int = UNSHARED_SENTINEL
    ) -> np.ndarray:
        """Merge local and remote minimums per distinct key, and return one result per input key in input order."""
        min_by_key = np.minimum(
            remote_minimums,
            np.where(self._is_contested, self.offers, UNSHARED_SENTINEL),
        )
        minimums = np.empty(len(self._order), np.int64)
        minimums[self._order] = np.repeat(min_by_key, self._counts)
        return minimums


class Exchange:
    """A request/response shuffle for one key type. Equal keys must map to the same one of ``bucket_count`` buckets."""

    def __init__(self, key_type: DTypeLike, bucket_count: int) -> None:
        self._types = {"keys": key_type, "offers": np.int64}
        self.bucket_count = max(bucket_count, 1)

    def ask(self, requester_id: int, partial_agg: MinByKey) -> pa.Table:
        """Build a group's requests as one ``REQUEST_SCHEMA`` row per non-empty bucket."""
        order = np.argsort(partial_agg.buckets, kind="stable")
        offsets = find_run_offsets(partial_agg.buckets[order])
        packed = {
            name: pa.array(
                [pack(values[order[start:end]]) for start, end in pairwise(offsets)],
                pa.binary(),
            )
            for name, values in zip(self._types, (partial_agg.keys, partial_agg.offers))
        }
        requester_ids = np.full(len(offsets) - 1, requester_id, np.int64)
        buckets = partial_agg.buckets[order[offsets[:-1]]].astype(np.int64)
        return pa.table(
            {
                "asker": requester_ids,
                "bucket": buckets,
                "count": np.diff(offsets),
                **packed,
            }
        )

    def read(self, partial_agg: MinByKey, responses: pa.Table) -> np.ndarray:
        """Decode a group's responses into the minimum or ``UNSHARED_SENTINEL`` per input key of ``partial_agg``."""
        remote_minimums = np.full(len(partial_agg.keys), UNSHARED_SENTINEL)
        if responses.num_rows:
            bucket_minimums = [
                unpack_array(packed.as_py(), np.int64)
                for packed in responses.sort_by("bucket")["lowest"]
            ]
            remote_minimums[np.argsort(partial_agg.buckets, kind="stable")] = (
                np.concatenate(bucket_minimums)
            )
        return partial_agg.lowest(remote_minimums)

    def answer(self, requests_df: DataFrame) -> DataFrame:
        """Compute the responses to all requests. Group the result by ``asker`` and pass it to :meth:`read`."""

        def aggregate_bucket(requests: pa.Table) -> pa.Table:
            counts = requests["count"].to_numpy()
            columns = (
                [unpack_array(packed.as_py(), dtype) for packed in requests[name]]
                for name, dtype in self._types.items()
            )
            minimums = MinByKey(
                np.repeat(requests["bucket"].to_numpy(), counts),
                *map(np.concatenate, columns)
            ).lowest()
            responses = map(pack, np.split(minimums, lengths_to_offsets(counts)[1:-1]))
            return requests.select(["asker", "bucket"]).append_column(
                "lowest", pa.array(responses, pa.binary())
            )

        return requests_df.groupBy("bucket").applyInArrow(
            aggregate_bucket, _RESPONSE_SCHEMA
        )
