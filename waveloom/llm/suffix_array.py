"""Two-stage suffix sorting (Itoh and Tanaka, SPIRE 1999) of a byte buffer within a single task."""

import numpy as np

from waveloom.llm.arrays import (
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
)


def _sort_directly(words: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes eight bytes at a time. After the first pass, only tied groups that are out of order are re-sorted."""
    suffixes = suffixes[np.argsort(words[suffixes])]
    is_tied = np.diff(words[suffixes]) == 0
    for offset in range(8, depth, 8):
        keys = words[suffixes + offset]
        group_ids = lengths_to_offsets(~is_tied)[: len(suffixes)]
        is_unsorted = np.zeros(len(suffixes), bool)
        is_unsorted[group_ids[1:][is_tied & (keys[1:] < keys[:-1])]] = True
        indices = np.flatnonzero(is_unsorted[group_ids])
        key_order = np.argsort(keys[indices])
        # Pack the group id into the high 32 bits and the key rank into the low 32 bits, so one sort orders by both.
        ranks = (
            np.sort(group_ids[indices[key_order]] << 32 | np.arange(len(indices)))
            & 0xFFFFFFFF
        )
        sorted_indices = indices[key_order[ranks]]
        suffixes[indices], keys[indices] = (
            suffixes[sorted_indices],
            keys[sorted_indices],
        )
        is_tied &= keys[1:] == keys[:-1]
    return suffixes


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return all suffix positions, sorted by at least their first ``depth`` bytes. Bytes past the end count as zero.

    Only *S-type* suffixes, which are smaller than their successors, are sorted by comparison. *L-type* suffixes are
    placed by induced sorting: each is inserted when a scan over the first-byte buckets reaches its successor.
    """
    run_offsets = find_run_offsets(data)
    run_bytes = data[run_offsets[:-1]]
    run_lengths = np.diff(run_offsets)
    is_s_type = np.repeat(run_bytes < np.append(run_bytes[1:], 0), run_lengths)
    # Suffixes of trailing zeros equal their successors, so they would never be induced.
    is_s_type |= data == 0
    position_in_run = concat_ranges(0, run_lengths)

    s_suffixes = _sort_directly(
        sliding_uint64(data, ">", depth).astype(np.uint64),
        np.flatnonzero(is_s_type),
        depth,
    )
    bucket_offsets = lengths_to_offsets(np.bincount(data, minlength=256))
    s_counts = np.bincount(data[s_suffixes], minlength=256)
    order = np.empty(len(data), np.int64)
    order[concat_ranges(bucket_offsets[1:] - s_counts, s_counts)] = s_suffixes

    bucket_heads = bucket_offsets[:-1].copy()
    if len(data) and data[-1]:
        # The empty suffix sorts first and induces the last suffix.
        order[bucket_heads[data[-1]]] = len(data) - 1
        bucket_heads[data[-1]] += 1
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        # Lower buckets have already induced the last suffix of each L-type run of this byte. Longer suffixes sort later.
        seeds = order[bucket_offsets[byte] : bucket_heads[byte]]
        steps = concat_ranges(1, position_in_run[seeds])
        run_suffixes = np.repeat(seeds, position_in_run[seeds]) - steps
        order[bucket_heads[byte] : bucket_heads[byte] + len(steps)] = run_suffixes[
            np.argsort(steps, kind="stable")
        ]

        predecessors = order[bucket_offsets[byte] : bucket_offsets[byte + 1]] - 1
        predecessors = predecessors[(predecessors >= 0) & (data[predecessors] > byte)]
        counts = np.bincount(data[predecessors], minlength=256)
        order[concat_ranges(bucket_heads, counts)] = predecessors[
            np.argsort(data[predecessors], kind="stable")
        ]
        bucket_heads += counts
    return order


def build_lcp_array(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's common prefix length with the previous one in ``order``, capped at ``depth``; 0 for the first."""
    words = sliding_uint64(data, "<", depth).copy()
    lcp = np.zeros(len(order), np.int64)
    active_indices = np.arange(1, len(order))
    for offset in range(0, depth, 8):
        diff_bits = (
            words[order[active_indices] + offset]
            ^ words[order[active_indices - 1] + offset]
        )
        lcp[active_indices] += (
            np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        )
        active_indices = active_indices[diff_bits == 0]
    return np.minimum(lcp, depth)
