"""Write decoded lines to one typed Parquet table per source file, in a single pass.

Spark's writer supports one schema per job, but each source file has its own. Tasks therefore write staging files,
and only those from successful tasks are committed to their final location.

This module is pickled by value and shipped to the executors, so it imports nothing else from the package.
"""

import sys
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Per-task buffer limit for decoded lines, regardless of input size or how the source files are interleaved.
_BUFFER_BYTES = 64 << 20


def _to_typed_batch(batch: pa.RecordBatch, schema: pa.Schema) -> pa.RecordBatch:
    indices = {"_texts": count(), "_numbers": count()}
    source_columns = (
        "_texts" if field.type == pa.string() else "_numbers" for field in schema
    )
    return pa.record_batch(
        [pc.list_element(batch[name], next(indices[name])) for name in source_columns],
        schema,
    )


def _buffer_batches(
    batches: Iterable[pa.RecordBatch], buffer_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    """Yield consecutive batches in groups of about ``buffer_bytes``. The list is cleared and reused between yields."""
    buffer, size = [], 0
    for batch in batches:
        buffer.append(batch)
        size += batch.nbytes
        if size >= buffer_bytes:
            yield buffer
            buffer.clear()
            size = 0
    yield buffer


def _group_batches_by_file(
    batches: Iterable[pa.RecordBatch],
) -> dict[int, list[pa.RecordBatch]]:
    """Group contiguous rows by source file, as zero-copy slices."""
    slices_by_file = defaultdict(list)
    for batch in batches:
        file_numbers = batch["_file_no"].to_numpy()
        for start, end in pairwise(
            np.flatnonzero(np.diff(file_numbers, prepend=-1, append=-1))
        ):
            slices_by_file[int(file_numbers[start])].append(batch[start:end])
    return slices_by_file


def write_table(
    fs: FileSystem, path: str, schema: pa.Schema, batches: Sequence[pa.RecordBatch] = ()
) -> None:
    with pq.ParquetWriter(path, schema, filesystem=fs) as writer:
        if batches:
            for batch in pa.Table.from_batches(batches).combine_chunks().to_batches():
                writer.write_batch(_to_typed_batch(batch, schema))


def _read_footer_counts(fs: FileSystem, path: str) -> dict[str, int]:
    """Read the row count and non-null value count from a Parquet footer."""
    footer = pq.read_metadata(path, filesystem=fs)
    row_groups = map(footer.row_group, range(footer.num_row_groups))
    null_count = sum(
        group.column(i).statistics.null_count
        for group in row_groups
        for i in range(footer.num_columns)
    )
    return {
        "row_count": footer.num_rows,
        "value_count": footer.num_rows * footer.num_columns - null_count,
    }


def write_staging_files(
    lines: DataFrame,
    schemas: Sequence[pa.Schema],
    fs: FileSystem,
    folder: str,
    buffer_bytes: int = _BUFFER_BYTES,
) -> DataFrame:
    """Write staging files to ``folder``, returning the ``file_no``, ``path``, and row and value counts of each.

    ``lines`` has ``_file_no``, an index into ``schemas``, and that schema's values in ``_texts`` and ``_numbers``.
    Whenever a task's buffer reaches ``buffer_bytes``, it is flushed to one staging file per source file.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buffer in _buffer_batches(
            (batch.sort_by("_file_no") for batch in batches), buffer_bytes
        ):
            for file_no, slices in _group_batches_by_file(buffer).items():
                path = f"{folder}/part-{uuid.uuid4().hex}.parquet"
                write_table(fs, path, schemas[file_no], slices)
                slices.clear()
                yield pa.RecordBatch.from_pylist(
                    [
                        {
                            "file_no": file_no,
                            "path": path,
                            **_read_footer_counts(fs, path),
                        }
                    ]
                )

    schema = "file_no bigint, path string, row_count bigint, value_count bigint"
    return lines.mapInArrow(write_partition, schema)
