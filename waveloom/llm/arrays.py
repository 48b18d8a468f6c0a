"""Vectorized NumPy utilities for processing batches of text."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# SplitMix64 constants.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_CONSTANTS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_CONSTANTS[0]
    values = (values ^ (values >> 27)) * _MIX_CONSTANTS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the end offset of the last run."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def to_utf8_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets. Nulls are treated as empty strings."""
    combined = (
        pa.chunked_array(texts).cast(pa.large_binary()).fill_null(b"").combine_chunks()
    )
    _, offsets, data = combined.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(combined) + 1, 8 * combined.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split ``data`` into an Arrow binary array of consecutive values with the given lengths."""
    buffers = [None, pa.py_buffer(lengths_to_offsets(lengths)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def sliding_uint64(
    data: np.ndarray, byte_order: str = "<", padding: int = 0
) -> np.ndarray:
    """Return the uint64 at each byte offset and at ``padding`` extra offsets. Bytes past the end are zero."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, f"{byte_order}u8", padded, strides=(1,))


def hash_windows(hashes: np.ndarray, window_size: int, stride: int = 1) -> np.ndarray:
    """Compute one hash per sliding window of ``window_size`` elements, with the elements ``stride`` apart."""
    num_windows = max(len(hashes) - (window_size - 1) * stride, 0)
    window_hashes = np.zeros(num_windows, np.uint64)
    for offset in range(0, window_size * stride, stride):
        window_hashes += hashes[offset : offset + num_windows]
        window_hashes *= HASH_MULTIPLIER
    return window_hashes


class Words(NamedTuple):
    """Words in a batch of texts: byte ``starts``, ``lengths`` and ``hashes`` per word, and word ``counts`` per text."""

    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Split the output of :func:`to_utf8_buffer` on ASCII whitespace."""
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    can_start_word = np.append(True, is_whitespace)
    can_end_word = np.append(is_whitespace, True)
    can_start_word[offsets] = can_end_word[offsets] = True
    starts = np.flatnonzero(can_start_word[:-1] & ~is_whitespace)
    lengths = np.flatnonzero(can_end_word[1:] & ~is_whitespace) + 1 - starts

    # Hash each word in 8-byte chunks, mixing in the number of bytes remaining from the start of each chunk.
    chunk_counts = (lengths + 7) >> 3
    chunk_offsets = concat_ranges(0, chunk_counts) << 3
    remaining = (np.repeat(lengths, chunk_counts) - chunk_offsets).astype(np.uint64)
    chunks = sliding_uint64(data)[np.repeat(starts, chunk_counts) + chunk_offsets] << (
        64 - 8 * np.minimum(remaining, 8)
    )
    hashes = np.add.reduceat(
        mix64(mix64(chunks) + remaining), lengths_to_offsets(chunk_counts)[:-1]
    )
    return Words(starts, lengths, hashes, np.diff(np.searchsorted(starts, offsets)))
