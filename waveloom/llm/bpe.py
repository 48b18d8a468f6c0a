"""Byte-pair encoding as a streaming transducer with bounded lookahead, and incremental decoding.

Future input can change only the last few tokens of a word, within a bound that depends only on the merge list
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Earlier tokens are final and can be emitted, so a
word of any length is encoded with a fixed-size buffer.
"""

import codecs
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

_NO_MERGE, _END = 1 << 29, -1


def compute_lookahead_bound(merges: Sequence[Sequence[str]]) -> int:
    """Compute a lookahead bound in bytes: a token ending at least this far from the end of the buffer is final.

    Consider the boundary before which the buffer and the full word tokenize identically. It starts at the end of the
    buffer and moves left by one token whenever a merge across it applies to only one of the two. ``max_shift`` tracks
    how far the boundary can have moved when a given token is immediately to its right.
    """
    max_shift: Counter[str] = Counter()
    used_tokens: set[str] = set()
    for left, right in merges:
        if left + right in used_tokens:
            raise ValueError(
                f"the merge list makes {left + right!r} after using it, so no lookahead suffices"
            )
        used_tokens.update((left, right))
        max_shift[left] = max(max_shift[left], max_shift[right] + len(left))
        max_shift[left + right] = max(max_shift[left + right], max_shift[left])
    return max(max_shift.values(), default=0)


class WordEncoder:
    """BPE encoder for one word. ``inner`` and ``final`` map each byte to its word-internal and word-final token ID."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        inner: list[int],
        final: list[int],
    ) -> None:
        self.lookahead = compute_lookahead_bound(merges)
        self._inner, self._final = inner, final
        self._ranks: list[dict[int, int]] = [
            {} for _ in range(max(vocabulary.values()) + 1)
        ]
        for rank, (left, right) in enumerate(merges):
            self._ranks[vocabulary[left]][vocabulary[right]] = rank
        self._merged = [vocabulary[left + right] for left, right in merges]
        self._lengths = {token_id: len(token) for token, token_id in vocabulary.items()}
        self._step = self.lookahead + max(self._lengths.values())
        self._capacity = self._step + self.lookahead

    def _merge(self, buffer: bytes | bytearray, last_byte_ids: list[int]) -> list[int]:
        """Repeatedly apply the lowest-rank merge, leftmost first, until none applies."""
        inner_ids = self._inner
        pair_ranks = self._ranks
        merged_ids = self._merged
        tokens = [inner_ids[byte] for byte in buffer]
        tokens[-1] = last_byte_ids[buffer[-1]]
        tokens.append(_END)
        ranks = [
            pair_ranks[left].get(right, _NO_MERGE) for left, right in pairwise(tokens)
        ]
        while (rank := min(ranks)) != _NO_MERGE:
            index = ranks.index(rank)
            del tokens[index], ranks[index]
            token = tokens[index] = merged_ids[rank]
            ranks[index] = pair_ranks[token].get(tokens[index + 1], _NO_MERGE)
            if index:
                ranks[index - 1] = pair_ranks[tokens[index - 1]].get(token, _NO_MERGE)
        tokens.pop()
        return tokens

    def stream(self, word: Iterable[int]) -> Iterator[int]:
        """Encode a non-empty byte stream, yielding each token shortly after it becomes final."""
        buffer = bytearray()
        for byte in word:
            if len(buffer) == self._capacity:
                consumed_bytes = 0
                for token in self._merge(buffer, self._inner):
                    if consumed_bytes + self._lengths[token] > self._step:
                        break
                    consumed_bytes += self._lengths[token]
                    yield token
                del buffer[:consumed_bytes]
            buffer.append(byte)
        yield from self._merge(buffer, self._final)

    def encode(self, word: bytes) -> Iterable[int]:
        """Encode an in-memory word like :meth:`stream`, skipping the byte-by-byte copy if it fits in the buffer."""
        return (
            self._merge(word, self._final)
            if len(word) <= self._capacity
            else self.stream(word)
        )


class TextDecoder:
    """Incrementally decode token IDs to text, buffering incomplete UTF-8 sequences.

    ``token_bytes`` maps each ID to its bytes, including a leading separator of ``separator_length`` bytes that is
    stripped from the first token. Unknown IDs are skipped, and invalid UTF-8 is decoded as replacement characters.
    """

    def __init__(self, token_bytes: pa.BinaryArray, separator_length: int = 0) -> None:
        self._spellings = token_bytes
        self._unwanted = separator_length
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, token_ids: np.ndarray) -> str:
        token_bytes = self._spellings.take(token_ids[token_ids < len(self._spellings)])
        _, offsets, data = token_bytes.buffers()
        num_bytes = int(np.frombuffer(offsets, np.int32)[len(token_bytes)])
        if not num_bytes:
            return ""
        start, self._unwanted = self._unwanted, 0
        return self._characters.decode(data[start:num_bytes].to_pybytes())

    def finish(self) -> str:
        return self._characters.decode(b"", final=True)
