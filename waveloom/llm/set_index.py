"""In-memory set similarity join within a single task, sharing computation between related sets.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join" (VLDB 2017).
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from waveloom.llm.arrays import lengths_to_offsets, concat_ranges, find_run_offsets


def prefix_lengths(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the prefix filter lengths. Under any global token order, similar sets share a token in their prefixes."""
    return np.minimum(
        sizes + (-sizes * threshold.numerator) // threshold.denominator + 1, sizes
    )


class SetSimilarityIndex:
    """An inverted index over non-empty sets, given as their concatenated distinct ``tokens`` and their ``sizes``.

    Sets are identified by input position. Each prefix token's posting list is split into blocks by set size, and each
    block is sorted by the token's position in the set. Once a position leaves too few tokens to reach the required
    overlap for that size, the rest of the block is skipped.
    """

    def __init__(
        self, tokens: np.ndarray, sizes: np.ndarray, threshold: Fraction
    ) -> None:
        self._sizes = sizes
        self._offsets = lengths_to_offsets(sizes)
        self._threshold = threshold
        set_ids = np.repeat(np.arange(len(sizes)), sizes)

        # Renumber tokens by ascending frequency to keep the posting lists of prefix tokens short.
        order = np.argsort(tokens)
        run_offsets = find_run_offsets(tokens[order])
        frequency_order = np.argsort(np.diff(run_offsets), kind="stable")
        self._holders = set_ids[order]
        self._holder_starts = run_offsets[frequency_order]
        self._holder_counts = np.diff(run_offsets)[frequency_order]
        token_ids = np.repeat(np.argsort(frequency_order), np.diff(run_offsets))
        self._tokens = np.sort(self._holders << 32 | token_ids) & 0xFFFFFFFF
        self._marks = np.zeros(len(frequency_order), bool)

        self._prefixes = prefix_lengths(sizes, threshold)
        entries = concat_ranges(self._offsets[:-1], self._prefixes)
        positions = concat_ranges(0, self._prefixes)
        block_keys = self._tokens[entries] << 32 | sizes[set_ids[entries]]
        order = np.lexsort((positions, block_keys))
        self._block_offsets = find_run_offsets(block_keys[order])
        self._block_keys = block_keys[order][self._block_offsets[:-1]]
        blocks = np.repeat(
            np.arange(len(self._block_keys)), np.diff(self._block_offsets)
        )
        self._entry_keys = blocks << 32 | positions[order]
        self._entry_sets = set_ids[entries][order]

    def _tokens_of(self, set_id: int) -> np.ndarray:
        return self._tokens[self._offsets[set_id] : self._offsets[set_id + 1]]

    def _needed(self, size: int, other_sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap for sets of these sizes to meet the similarity threshold."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return -(-numerator * (size + other_sizes) // (numerator + denominator))

    def _contains(self, set_id: int, tokens: np.ndarray) -> np.ndarray:
        self._marks[self._tokens_of(set_id)] = True
        is_present = self._marks[tokens]
        self._marks[self._tokens_of(set_id)] = False
        return is_present

    def _candidates(self, probe: int) -> np.ndarray:
        """Return the ids of the sets that pass the prefix, length and position filters."""
        size = self._sizes[probe]
        prefix = self._tokens_of(probe)[: self._prefixes[probe]]
        numerator, denominator = self._threshold.as_integer_ratio()
        min_size = -(-size * numerator // denominator)
        max_size = min(size * denominator // numerator, 0xFFFFFFFF)
        first_block = np.searchsorted(self._block_keys, prefix << 32 | min_size)
        block_counts = (
            np.searchsorted(self._block_keys, prefix << 32 | max_size, "right")
            - first_block
        )
        blocks = concat_ranges(first_block, block_counts)
        tokens_left = np.repeat(size - np.arange(len(prefix)), block_counts)
        set_sizes = self._block_keys[blocks] & 0xFFFFFFFF
        min_overlaps = self._needed(size, set_sizes)
        blocks = blocks[tokens_left >= min_overlaps]
        last_positions = (set_sizes - min_overlaps)[tokens_left >= min_overlaps]
        starts = self._block_offsets[blocks]
        ends = np.searchsorted(self._entry_keys, blocks << 32 | last_positions, "right")
        return np.flatnonzero(
            np.bincount(self._entry_sets[concat_ranges(starts, ends - starts)])
        )

    def _overlaps(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        sizes = self._sizes[candidates]
        is_shared = self._contains(
            probe, self._tokens[concat_ranges(self._offsets[candidates], sizes)]
        )
        return np.add.reduceat(
            is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )

    def _difference_overlaps(self, set_id: int, excluded_id: int) -> np.ndarray:
        """Return each set's overlap with the set difference ``set_id`` minus ``excluded_id``."""
        tokens = self._tokens_of(set_id)
        tokens = tokens[~self._contains(excluded_id, tokens)]
        postings = self._holders[
            concat_ranges(self._holder_starts[tokens], self._holder_counts[tokens])
        ]
        return np.bincount(postings, minlength=len(self._sizes))

    def answers(self, query_mask: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the id of each set in ``query_mask`` with a mask of the sets similar to it, including itself.

        The smallest pending set becomes the pivot and probes the index. Sets similar to the pivot skip the probe:
        their overlaps are derived from the pivot's by adjusting for the few tokens that differ. Since they are at
        least as large as the pivot, any additional match must share a token that the pivot lacks.
        """
        is_pending = query_mask.copy()
        for pivot in np.argsort(self._sizes, kind="stable"):
            if not is_pending[pivot]:
                continue
            is_pending[pivot] = False
            overlaps = np.zeros(len(self._sizes), np.int64)
            is_computed = np.zeros(len(self._sizes), bool)
            candidates = self._candidates(pivot)
            overlaps[candidates], is_computed[candidates] = (
                self._overlaps(pivot, candidates),
                True,
            )
            is_similar = overlaps >= self._needed(self._sizes[pivot], self._sizes)
            yield pivot, is_similar

            for neighbor in np.flatnonzero(is_similar & is_pending):
                is_pending[neighbor] = False
                gained = self._difference_overlaps(neighbor, pivot)
                lost = self._difference_overlaps(pivot, neighbor)
                candidates = np.flatnonzero((gained > 0) & ~is_computed)
                overlaps[candidates], is_computed[candidates] = (
                    self._overlaps(pivot, candidates),
                    True,
                )
                yield neighbor, overlaps + gained - lost >= self._needed(
                    self._sizes[neighbor], self._sizes
                )
