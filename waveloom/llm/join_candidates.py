"""Find similarity join candidates by prefix filtering and assign them to comparison groups.

Shingles are ordered by ascending corpus frequency. Two similar sets share several of their first few shingles, their
*prefixes*, and this ordering keeps boilerplate out of them. A set is assigned to the group of each leader in its
prefix. It may ignore the leaders of a few shingles, so a set with only incidental overlap is assigned to no group.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from waveloom.llm.arrays import mix64, lengths_to_offsets, concat_ranges
from waveloom.llm.columns import iter_text_slices
from waveloom.llm.exchange import UNSHARED_SENTINEL, pack, unpack_array
from waveloom.llm.set_index import prefix_lengths
from waveloom.llm.shards import Shards, store
from waveloom.llm.shingles import JoinOptions, shingle_sets

# Shingles are counted in a table of hashed counters. Tasks receive one byte per counter, 16 MB at most.
_MIN_COUNTER_BITS, _MAX_COUNTER_BITS = 16, 24
_COUNTER_PARTITIONS = 256

_SIGNATURE_SCHEMA = """address bigint, doc_id bigint, n_shingles bigint, digest binary, leaders array<bigint>,
    is_fringe boolean, text string"""


class _Prefixes(NamedTuple):
    keys: np.ndarray
    holders: np.ndarray
    sets: list[np.ndarray]


def _estimate_frequency_levels(shards: Shards, shingle_size: int) -> np.ndarray:
    """Estimate shingle document frequencies as one-byte log-scale levels, indexed by the hash's low bits."""
    table_size = 1 << min(
        max((shards.text_bytes >> 8).bit_length(), _MIN_COUNTER_BITS), _MAX_COUNTER_BITS
    )
    shard_bytes = shards.shard_bytes

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(table_size, np.uint32)
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch["text"], shard_bytes)
        ):
            shingles = np.concatenate(shingle_sets(chunk["text"], shingle_size))
            np.add.at(
                counters, (shingles & (table_size - 1)).astype(np.intp), np.uint32(1)
            )
        partitions = counters.reshape(_COUNTER_PARTITIONS, -1)
        non_empty_ids = np.flatnonzero(partitions.any(axis=1))
        packed = pa.array(
            [pack(partitions[partition_id]) for partition_id in non_empty_ids],
            pa.binary(),
        )
        yield pa.record_batch({"part": non_empty_ids, "counters": packed})

    def quantize_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counts = (
            unpack_array(packed.as_py(), np.uint32)
            for batch in batches
            for packed in batch["counters"]
        )
        totals = sum(counts, np.int64(0))
        # Rare shingles spread roughly evenly across the counters, so only counts above that noise floor matter.
        excess = np.maximum(totals - np.quantile(totals, 0.01), 0)
        quantized = np.minimum(8 * np.log2(1 + excess), 255).astype(np.uint8)
        yield pa.record_batch({"part": [key[0].as_py()], "levels": [pack(quantized)]})

    grouped_counts = (
        shards.texts.select("text")
        .mapInArrow(count_shingles, "part bigint, counters binary")
        .groupBy("part")
    )
    levels = np.zeros(
        (_COUNTER_PARTITIONS, table_size // _COUNTER_PARTITIONS), np.uint8
    )
    for partition_id, packed in grouped_counts.applyInArrow(
        quantize_counts, "part bigint, levels binary"
    ).collect():
        levels[partition_id] = unpack_array(packed, np.uint8)
    return levels.ravel()


def _ignorable_shingle_counts(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return how many prefix shingles each set may ignore: a small fraction of its overlap with any similar set."""
    return (sizes * float(threshold**2 / 16)).astype(np.int64)


def _extended_prefix_lengths(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return prefix lengths extended so that similar sets share more prefix shingles than the two may ignore.

    Each shingle added to the prefixes increases their guaranteed overlap by one.
    """
    max_match_sizes = sizes * threshold.denominator // threshold.numerator
    max_ignored = _ignorable_shingle_counts(
        sizes, threshold
    ) + _ignorable_shingle_counts(max_match_sizes, threshold)
    return np.minimum(prefix_lengths(sizes, threshold) + max_ignored, sizes)


def _overlap_upper_bounds(
    sizes: np.ndarray,
    row_indices: np.ndarray,
    is_shared: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Compute an upper bound on each set's overlap with any similar set, from the concatenated prefixes.

    A shingle found in no other prefix may still occur beyond a matching set's prefix. However, the first shingles that
    two similar sets have in common are in both prefixes, and there are more of them than the two may ignore combined.
    So an unshared shingle cannot be in any similar set if at most that many shared shingles precede it.
    """
    min_match_sizes = -(-sizes * threshold.numerator // threshold.denominator)
    max_ignored = _ignorable_shingle_counts(
        sizes, threshold
    ) + _ignorable_shingle_counts(min_match_sizes, threshold)
    cumulative_shared = np.cumsum(is_shared) - is_shared
    shared_before = (
        cumulative_shared
        - cumulative_shared[
            lengths_to_offsets(np.bincount(row_indices, minlength=len(sizes)))[
                row_indices
            ]
        ]
    )
    return sizes - np.bincount(
        row_indices[~is_shared & (shared_before <= max_ignored[row_indices])],
        minlength=len(sizes),
    )


def _prune_leaders(
    row_indices: np.ndarray, leaders: np.ndarray, max_ignored: np.ndarray
) -> pa.ListArray:
    """Return each row's distinct leaders, dropping the least frequent ones up to ``max_ignored`` shingles in total."""
    leader_counts = pa.table({"row": row_indices, "leader": leaders}).group_by(
        ["row", "leader"], use_threads=False
    )
    leader_counts = leader_counts.aggregate([([], "count_all")]).sort_by(
        [(name, "ascending") for name in ("row", "count_all", "leader")]
    )
    row_indices = leader_counts["row"].to_numpy()
    cumulative_counts = lengths_to_offsets(leader_counts["count_all"].to_numpy())
    is_retained = (
        cumulative_counts[1:]
        - cumulative_counts[np.searchsorted(row_indices, row_indices)]
        > max_ignored[row_indices]
    )
    retained_counts = np.bincount(row_indices[is_retained], minlength=len(max_ignored))
    return pa.ListArray.from_arrays(
        lengths_to_offsets(retained_counts),
        leader_counts["leader"].to_numpy()[is_retained],
    )


def compute_row_signatures(shards: Shards, options: JoinOptions) -> DataFrame:
    """Compute each row's shingle count. Join candidates also include a digest, their leaders and their text.

    ``is_fringe`` marks a set with so many shingles absent from any similar set that it can only match a smaller set.
    """
    shingle_size = options.words
    threshold = options.exact_threshold
    levels = _estimate_frequency_levels(shards, shingle_size)

    def find_prefixes(table: pa.Table) -> _Prefixes:
        sets = shingle_sets(table["text"], shingle_size)
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        shingles = np.concatenate(sets)
        sort_keys = (
            levels[shingles & (len(levels) - 1)].astype(np.uint64) << 56 | shingles >> 8
        )
        offsets = lengths_to_offsets(sizes)
        lengths = _extended_prefix_lengths(sizes, threshold)
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            sort_keys[start:end].sort()
        return _Prefixes(
            mix64(sort_keys[concat_ranges(offsets[:-1], lengths)]),
            np.repeat(np.arange(len(sets)), lengths),
            sets,
        )

    def build_signatures(
        table: pa.Table, prefixes: _Prefixes, leaders: np.ndarray
    ) -> pa.Table:
        is_shared = leaders != UNSHARED_SENTINEL
        sizes = np.array([len(shingle_set) for shingle_set in prefixes.sets])
        retained_leaders = _prune_leaders(
            prefixes.holders[is_shared],
            leaders[is_shared],
            _ignorable_shingle_counts(sizes, threshold),
        )
        numerator, denominator = threshold.as_integer_ratio()
        max_overlap = _overlap_upper_bounds(
            sizes, prefixes.holders, is_shared, threshold
        )
        is_candidate = (retained_leaders.value_lengths().to_numpy() > 0) & (
            max_overlap * denominator >= sizes * numerator
        )
        digests = [
            xxhash.xxh3_128_digest(shingle_set) if needs_digest else None
            for shingle_set, needs_digest in zip(prefixes.sets, is_candidate)
        ]
        return pa.table(
            {
                "address": table["address"],
                "doc_id": table["doc_id"].cast(pa.int64()),
                "n_shingles": sizes,
                "digest": pa.array(digests, pa.binary()),
                "leaders": retained_leaders,
                "is_fringe": max_overlap * (numerator + denominator)
                < 2 * sizes * numerator,
                "text": pc.if_else(is_candidate, table["text"], None),
            }
        )

    return store(
        shards.with_leaders(find_prefixes, build_signatures, _SIGNATURE_SCHEMA),
        "descriptions",
    )
