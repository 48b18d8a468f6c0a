"""Exact substring deduplication: use suffix arrays to remove passages that also occur in an earlier document.

A suffix array of the whole corpus would be many times its size, so only suffixes that can match are sorted:

1. Each *window* of ``length`` bytes gets an *anchor*: its minimizer, the minimum hash of its shorter substrings. Equal
   windows have equal anchors, so a window whose anchor occurs nowhere else is pruned.
2. The remaining windows are shuffled as whole passages, grouped by their anchor's leader. This co-locates equal windows.
3. Groups are packed into *cells*, partitions of bounded size, and each cell is suffix-sorted. Adjacent suffixes with a
   common prefix of ``length`` bytes are the same window; occurrences outside the lowest document id are duplicates.
4. A group too large for one cell is salted across several, which merge their sorted distinct windows so that no
   duplicate is missed.

Hashes are only used to select candidates. Window equality is always verified on the bytes.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from waveloom.errors import RequestError
from waveloom.llm.arrays import (
    to_binary_array,
    to_utf8_buffer,
    sliding_uint64,
    hash_windows,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
)
from waveloom.llm.columns import iter_text_slices, with_struct_fields
from waveloom.llm.exchange import REQUEST_SCHEMA, UNSHARED_SENTINEL, Exchange, MinByKey
from waveloom.llm.shards import SHARD_BYTES, Shards, store
from waveloom.llm.suffix_array import build_lcp_array, build_suffix_array
from waveloom.runtime.bounded import materialize_lookup

CELL_BYTES = 384 << 10

# Texts are split into sections of this many windows, so that a very long text does not produce one skewed group.
_WINDOWS_PER_SECTION = 8 << 10
_HASH_BATCH_SIZE = 32 << 10

_PASSAGE_SCHEMA = (
    "leader bigint, address bigint, doc_id bigint, start bigint, passage binary"
)
_RESULT_SCHEMA = "removed array<struct<start: bigint, end: bigint>>, kept binary"


class _Anchors(NamedTuple):
    """Runs of windows that share an anchor: the key, section, row and half-open window range of each run."""

    keys: np.ndarray
    holders: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def _compute_minimizers(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the window positions where the minimizer changes, and the minimizer hash at each."""
    word_count = max(length // 12, 1)
    hashes_per_window = length - 8 * word_count + 1
    positions = [np.empty(0, np.int64)]
    values = [np.empty(0, np.uint64)]
    for start in range(0, len(data) - length + 1, _HASH_BATCH_SIZE):
        chunk = data[start : start + _HASH_BATCH_SIZE + length - 1]
        minimizers = hash_windows(
            mix64(sliding_uint64(chunk)[:-7].copy()), word_count, stride=8
        )
        covered = 1
        while covered < hashes_per_window:
            step = min(covered, hashes_per_window - covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered = covered + step
        run_starts = find_run_offsets(minimizers)[:-1]
        positions.append(start + run_starts)
        values.append(minimizers[run_starts])
    return np.concatenate(positions), np.concatenate(values)


def _find_anchors(
    texts: pa.ChunkedArray, doc_ids: pa.ChunkedArray, length: int
) -> _Anchors:
    data, offsets = to_utf8_buffer(texts)
    window_counts = (
        np.maximum(np.diff(offsets) - length + 1, 0) * doc_ids.is_valid().to_numpy()
    )
    section_counts = -(-window_counts // _WINDOWS_PER_SECTION)
    rows = np.repeat(np.arange(len(window_counts)), section_counts)
    starts = offsets[rows] + concat_ranges(0, section_counts) * _WINDOWS_PER_SECTION
    ends = np.minimum(
        starts + _WINDOWS_PER_SECTION, offsets[rows] + window_counts[rows]
    )

    run_starts, minimizers = _compute_minimizers(data, length)
    first_run = np.searchsorted(run_starts, starts, "right") - 1
    run_counts = np.searchsorted(run_starts, ends) - first_run
    anchor_idx = concat_ranges(first_run, run_counts)
    section_idx = np.repeat(np.arange(len(rows)), run_counts)
    run_starts = np.append(run_starts, len(data))
    return _Anchors(
        keys=mix64(minimizers[anchor_idx]),
        holders=section_idx,
        rows=rows[section_idx],
        starts=np.maximum(run_starts[anchor_idx], starts[section_idx]),
        ends=np.minimum(run_starts[anchor_idx + 1], ends[section_idx]),
    )


def _find_candidate_passages(shards: Shards, length: int) -> DataFrame:
    """Return the passages whose windows may occur elsewhere, each with the leader of its anchors."""

    def extract_passages(
        rows: pa.Table, anchors: _Anchors, leaders: np.ndarray
    ) -> pa.Table:
        data, offsets = to_utf8_buffer(rows["text"])
        run_offsets = find_run_offsets(anchors.holders, leaders)
        is_shared = leaders[run_offsets[:-1]] != UNSHARED_SENTINEL
        first = run_offsets[:-1][is_shared]
        last = run_offsets[1:][is_shared] - 1
        row_idx = anchors.rows[first]
        starts = anchors.starts[first]
        sizes = anchors.ends[last] - starts + length - 1
        return pa.table(
            {
                "leader": leaders[first],
                "address": rows["address"].take(row_idx),
                "doc_id": rows["doc_id"].take(row_idx).cast(pa.int64()),
                "start": starts - offsets[row_idx],
                "passage": to_binary_array(data[concat_ranges(starts, sizes)], sizes),
            }
        )

    passages = shards.with_leaders(
        lambda rows: _find_anchors(rows["text"], rows["doc_id"], length),
        extract_passages,
        _PASSAGE_SCHEMA,
    )
    return store(passages.withColumn("size", octet_length("passage")), "passages")


def _deal_to_cells(passages: DataFrame, cell_bytes: int) -> tuple[DataFrame, int]:
    """Assign each passage a ``cell`` and count the salted cells, which split skewed groups and have negative ids."""
    parts = ceil(F.sum("size") / cell_bytes).alias("parts")
    skewed_groups = materialize_lookup(
        passages.groupBy("leader").agg(parts).filter("parts > 1")
    )
    salted_cell_count = skewed_groups.agg(F.sum("parts")).first()[0] or 0
    cell_count = math.ceil((passages.agg(F.sum("size")).first()[0] or 1) / cell_bytes)
    salted_cell = xxhash64(
        "leader", pmod(xxhash64("address", "start"), "parts")
    ).bitwiseOR(-1 << 63)
    cell = when(
        col("parts").isNull(), pmod(xxhash64("leader"), lit(cell_count))
    ).otherwise(salted_cell)
    joined = passages.join(skewed_groups, "leader", "left")
    return (
        joined.select(cell.alias("cell"), "address", "doc_id", "start", "passage"),
        salted_cell_count,
    )


class _SortedCell:
    """The distinct windows of a cell in byte order. ``earliest`` holds the minimum document id for each window."""

    def __init__(self, passages: pa.Table, length: int) -> None:
        self._passages, self._length = passages, length
        encoded = passages["passage"].combine_chunks().dictionary_encode()
        self._copy_of = encoded.indices.to_numpy()
        self._data, self._offsets = to_utf8_buffer(encoded.dictionary)
        min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, self._copy_of, passages["doc_id"].to_numpy())

        order = build_suffix_array(self._data, length)
        passage_idx = np.repeat(
            np.arange(len(min_doc_ids), dtype=np.int32), np.diff(self._offsets)
        )[order]
        is_full_window = order + length <= self._offsets[1:][passage_idx]
        self._order = order[is_full_window]
        self._firsts = np.flatnonzero(
            build_lcp_array(self._data, self._order, length) < length
        )
        self.earliest = np.minimum.reduceat(
            min_doc_ids[passage_idx[is_full_window]], self._firsts
        )

    def tally(self, bucket_count: int) -> MinByKey:
        """Return a ``MinByKey`` that maps each window's bytes to its minimum document id."""
        words = sliding_uint64(self._data)
        starts = self._order[self._firsts]
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(0, self._length, 8):
            hashes = mix64(hashes + words[starts + min(offset, self._length - 8)])
        windows = (
            sliding_window_view(self._data, self._length)[starts]
            .ravel()
            .view(f"S{self._length}")
        )
        return MinByKey(hashes % np.uint64(bucket_count), windows, self.earliest)

    def repeats(self) -> pa.Table:
        """Return the byte ranges covered by windows that also occur in an earlier document."""
        min_doc_ids = np.empty(len(self._data), np.int64)
        min_doc_ids[self._order] = np.repeat(
            self.earliest, np.diff(self._firsts, append=len(self._order))
        )
        window_counts = np.diff(self._offsets)[self._copy_of] - self._length + 1
        row_idx = np.repeat(np.arange(len(window_counts)), window_counts)
        positions = concat_ranges(0, window_counts)
        is_duplicate = (
            min_doc_ids[self._offsets[self._copy_of][row_idx] + positions]
            < self._passages["doc_id"].to_numpy()[row_idx]
        )
        run_offsets = find_run_offsets(row_idx, is_duplicate)
        first = run_offsets[:-1][is_duplicate[run_offsets[:-1]]]
        counts = np.diff(run_offsets)[is_duplicate[run_offsets[:-1]]]
        starts = self._passages["start"].to_numpy()[row_idx[first]] + positions[first]
        addresses = self._passages["address"].take(row_idx[first])
        return pa.table(
            {
                "address": addresses,
                "start": starts,
                "end": starts + counts + self._length - 1,
            }
        )


def _find_repeats(passages: DataFrame, length: int, cell_bytes: int) -> DataFrame:
    cells, salted_cell_count = _deal_to_cells(passages, cell_bytes)
    exchange = Exchange(f"S{length}", salted_cell_count)

    def build_requests(rows: pa.Table) -> pa.Table:
        return exchange.ask(
            rows["cell"][0].as_py(),
            _SortedCell(rows, length).tally(exchange.bucket_count),
        )

    def find_cell_repeats(rows: pa.Table, responses: pa.Table) -> pa.Table:
        cell = _SortedCell(rows, length)
        if responses.num_rows:
            global_min_doc_ids = exchange.read(
                cell.tally(exchange.bucket_count), responses
            )
            cell.earliest = np.minimum(cell.earliest, global_min_doc_ids)
        return cell.repeats()

    all_responses = exchange.answer(
        cells.filter("cell < 0")
        .groupBy("cell")
        .applyInArrow(build_requests, REQUEST_SCHEMA)
    )
    cogrouped = cells.groupBy("cell").cogroup(all_responses.groupBy("asker"))
    return store(
        cogrouped.applyInArrow(
            find_cell_repeats, "address bigint, start bigint, end bigint"
        ),
        "repeats",
    )


def _remove_spans(texts: pa.Array, repeats: pa.ListArray) -> tuple[pa.Array, pa.Array]:
    """Merge and remove each text's sorted duplicate ranges, returning the merged ranges and the remaining bytes."""
    data, offsets = to_utf8_buffer(texts)
    row_idx = np.repeat(
        np.arange(len(texts)), repeats.value_lengths().fill_null(0).to_numpy()
    )
    spans = repeats.flatten()
    starts = offsets[row_idx] + spans.field("start").to_numpy()
    running_max_end = np.maximum.accumulate(
        offsets[row_idx] + spans.field("end").to_numpy()
    )
    run_offsets = find_run_offsets(
        row_idx, np.cumsum(starts > np.append(-1, running_max_end)[:-1])
    )
    row_idx = row_idx[run_offsets[:-1]]
    starts = starts[run_offsets[:-1]]
    ends = running_max_end[run_offsets[1:] - 1]

    segment_sizes = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    is_kept = np.repeat(np.arange(len(segment_sizes)) % 2 == 0, segment_sizes)
    kept_sizes = np.diff(offsets) - np.bincount(
        row_idx, ends - starts, len(texts)
    ).astype(np.int64)
    merged_spans = pa.StructArray.from_arrays(
        [starts - offsets[row_idx], ends - offsets[row_idx]], names=["start", "end"]
    )
    removed = pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(row_idx, minlength=len(texts))), merged_spans
    )
    return removed, to_binary_array(data[is_kept], kept_sizes)


def remove_repeats(
    documents: DataFrame,
    length: int = 50,
    doc_id: str = "doc_id",
    text: str = "text",
    shard_bytes: int = SHARD_BYTES,
    cell_bytes: int = CELL_BYTES,
) -> DataFrame:
    """Remove every substring of ``length`` bytes that also occurs in a document with a smaller id.

    Adds ``removed``, the merged UTF-8 byte ranges that were removed, and ``kept``, the remaining bytes. A range may
    split a multi-byte character, so ``kept`` is binary. Substrings are matched against the original input and never
    cross document boundaries.

    All rows are preserved, and a null text is treated as empty. Rows with the same id, including duplicate rows, are
    not deduplicated against each other, nor is a text against itself. Rows with a null id are excluded from matching.
    Input columns that share a name with an output column are overwritten. ``shard_bytes`` and ``cell_bytes`` control
    task size and do not affect the result.
    """
    if length < 8:
        raise RequestError("repeats must be at least 8 bytes long")
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    shards = Shards(documents.drop(*result_schema.names), doc_id, text, shard_bytes)
    repeats = _find_repeats(
        _find_candidate_passages(shards, length), length, cell_bytes
    )

    @arrow_udf(result_schema)
    def remove_spans_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts, batch_repeats in (batch.flatten() for batch in batches):
            for row_slice in iter_text_slices(texts, shard_bytes):
                yield pa.StructArray.from_arrays(
                    _remove_spans(texts[row_slice], batch_repeats[row_slice]),
                    names=result_schema.names,
                )

    repeats_by_row = repeats.groupBy("address").agg(
        sort_array(collect_list(struct("start", "end"))).alias("repeats")
    )
    deduplicated = with_struct_fields(
        shards.rows.join(repeats_by_row, "address", "left"),
        remove_spans_udf(struct(shards.text, "repeats")),
    )
    return shards.restore(deduplicated, *result_schema.names)
