"""Word shingle sets, represented as 64-bit hashes, and options for similarity joins on them."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from waveloom.errors import RequestError
from waveloom.llm.arrays import (
    to_utf8_buffer,
    hash_windows,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)
from waveloom.llm.shards import SHARD_BYTES


@dataclass(frozen=True)
class JoinOptions:
    """Documents match when the Jaccard similarity of their shingles of ``words`` words is at least ``threshold``.

    The remaining fields control task size and do not affect the result: text bytes per shard, and sets and shingles
    per block.
    """

    words: int = 5
    threshold: float = 0.75
    shard_bytes: int = SHARD_BYTES
    block_sets: int = 768
    block_shingles: int = 400_000

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise RequestError(
                "shingles need a word or more, and the threshold must be above 0 and at most 1"
            )

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


def shingle_sets(texts: pa.ChunkedArray, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text, ignoring ASCII case."""
    tokens = split_words(*to_utf8_buffer(pc.ascii_lower(texts)))
    # Zero-pad each text so that shingles never cross texts and a text shorter than one shingle still produces one.
    starts = lengths_to_offsets(tokens.counts + shingle_size - 1)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], tokens.counts)] = tokens.hashes
    hashes = mix64(hash_windows(padded, shingle_size))
    shingle_counts = np.maximum(tokens.counts - shingle_size + 1, tokens.counts > 0)
    sets = []
    for start, count in zip(starts.tolist(), shingle_counts.tolist()):
        shingles = np.sort(hashes[start : start + count])
        is_duplicate = shingles[1:] == shingles[:-1]
        sets.append(
            shingles[np.append(True, ~is_duplicate)] if is_duplicate.any() else shingles
        )
    return sets
