"""Read Stata files in parallel splits, with column pruning.

Records have a fixed length, so each file is split into byte ranges and each task extracts the selected variables or
the long strings from its own split. Spark then merges the file schemas, decodes text, converts dates and joins in
the long strings.
"""

import sys
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    expr,
    first,
    isnotnull,
    left,
    length,
    lit,
    posexplode,
    regexp_replace,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from waveloom.functions.values import format_as_string
from waveloom.runtime.bounded import collect_metadata, create_metadata_df
from waveloom.runtime.storage import Storage, to_arrow_uri, create_scratch_folder, stage
from waveloom.sources import dta
from waveloom.sources.dta import (
    FIXED_STRING,
    LONG_STRING,
    NUMBER_TYPES,
    DtaFile,
    StataFormatError,
)
from waveloom.sources.text_files import (
    StoredFile,
    decode_bytes,
    get_file_sizes,
    scan_folder,
)

# Pickle the task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(dta)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_SPLIT_BYTES = 128 << 20
_MIN_SPLIT_BYTES = 16 << 10
_SPLITS_PER_CORE = 4
RECORD_COLUMNS = ("source_file", "row_no")

_SPARK_TYPES = {
    "byte": "tinyint",
    "int": "smallint",
    "long": "int",
    "float": "float",
    "double": "double",
}

# Spark SQL templates that convert the stored integer {n} for each date format. Stata's epoch is 1960-01-01.
_DATE_FORMATS = {
    "%tc": "timestamp_ntz '1960-01-01' + {n} * interval 1 millisecond",
    "%td": "date_add(date '1960-01-01', int({n}))",
    "%tw": "date_add(make_date(int(1960 + floor({n} / 52)), 1, 1), int(7 * pmod({n}, 52)))",
    "%tm": "add_months(date '1960-01-01', int({n}))",
    "%tq": "add_months(date '1960-01-01', int(3 * {n}))",
    "%th": "add_months(date '1960-01-01', int(6 * {n}))",
    "%ty": "make_date(int({n}), 1, 1)",
}

ColumnBatch = dict[str, pa.Array | list]
SplitReader = Callable[[pa.NativeFile, int, int], Iterator[ColumnBatch]]


def _run_split_reader(
    task: SplitReader, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run ``task`` on each split in a partition and conform its output to ``schema``. Missing columns are null."""
    for batch in batches:
        for name, uri, start, end in zip(*batch.columns):
            filesystem, path = pyarrow.fs.FileSystem.from_uri(uri.as_py())
            with filesystem.open_input_file(path) as source:
                for columns in task(source, start.as_py(), end.as_py()):
                    num_rows = len(next(iter(columns.values())))
                    columns["source_file"] = pa.repeat(name, num_rows)
                    arrays = [
                        pa.array(
                            columns.get(field.name, pa.nulls(num_rows)), field.type
                        )
                        for field in schema
                    ]
                    yield pa.record_batch(arrays, schema)


def _write_files(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each ``(name, content)`` row to a file and yield its metadata. Unique file names make task retries safe."""
    filesystem, folder = pyarrow.fs.FileSystem.from_uri(folder_uri)
    for batch in batches:
        for name, content in zip(*batch.columns):
            file_name = f"{uuid.uuid4().hex}.dta"
            data = content.as_buffer() if content.is_valid else b""
            with filesystem.open_output_stream(f"{folder}/{file_name}") as stream:
                stream.write(data)
            yield pa.record_batch(
                {
                    "name": [name.as_py()],
                    "uri": [f"{folder_uri}/{file_name}"],
                    "size": [len(data)],
                }
            )


def _read_variable_metadata(
    source: pa.NativeFile, start: int, end: int
) -> Iterator[ColumnBatch]:
    try:
        variables = DtaFile(source).variables.values()
    except StataFormatError as error:
        yield {"problem": [str(error)], "place": [0]}
        return
    yield {
        "name": [variable.name for variable in variables],
        "place": list(range(len(variables))),
        "storage": [variable.storage for variable in variables],
        "display_format": [variable.display_format for variable in variables],
        "is_labelled": [bool(variable.labels) for variable in variables],
    }


def _read_record_split(
    names: Sequence[str], source: pa.NativeFile, start: int, end: int
) -> Iterator[ColumnBatch]:
    file = DtaFile(source)
    for row_offset, records in file.records(start, end):
        columns = {
            "row_no": pa.array(np.arange(len(records)) + row_offset + 1),
            "is_utf8": pa.repeat(file.is_utf8, len(records)),
        }
        for index, name in enumerate(names):
            parts = (
                file.column(records, file.variables[name])
                if name in file.variables
                else {}
            )
            columns.update(
                {f"{part}_{index}": values for part, values in parts.items()}
            )
        yield columns


def _read_long_string_split(
    source: pa.NativeFile, start: int, end: int
) -> Iterator[ColumnBatch]:
    for entries in DtaFile(source).long_strings(start, end):
        yield dict(
            zip(
                ("pointer", "long_text", "first_byte", "next_byte"),
                map(list, zip(*entries)),
            )
        )


def _find_broken_long_string_files(entries_df: DataFrame) -> list[str]:
    """Return the files whose long string entries are not contiguous, using an XOR checksum of their offsets."""
    checksum = bit_xor(xxhash64("first_byte").bitwiseXOR(xxhash64("next_byte"))).alias(
        "ring"
    )
    invalid_df = entries_df.groupBy("source_file").agg(checksum).where("ring != 0")
    return [row.source_file for row in collect_metadata(invalid_df, "Stata files")]


def _count_cells(source: pa.NativeFile, start: int, end: int) -> Iterator[ColumnBatch]:
    """Yield record, missing and labelled counts per variable and batch.

    Long string pointers are also emitted, because detecting empty long strings requires a join.
    """
    file = DtaFile(source)
    metadata = {
        "variable": list(file.variables),
        "storage": [var.storage for var in file.variables.values()],
    }
    yield dict(metadata)
    for _, records in file.records(start, end):
        missing, labelled = [], []
        for variable in file.variables.values():
            parts = file.column(records, variable)
            if "number" in parts:
                missing.append(parts["number"].null_count)
                labelled.append(
                    pc.count(parts["text"]).as_py() if "text" in parts else 0
                )
            else:
                missing.append(pc.sum(pc.equal(parts["text"], b"")).as_py())
                labelled.append(0)
            if "pointer" in parts:
                pointers = parts["pointer"].drop_null()
                yield {
                    "pointer": pointers,
                    "variable": pa.repeat(variable.name, len(pointers)),
                    "storage": pa.repeat(variable.storage, len(pointers)),
                }
        yield {
            **metadata,
            "records": [len(records)] * len(missing),
            "missing": missing,
            "labelled": labelled,
        }


@dataclass(frozen=True)
class StataVariable:
    """A variable's metadata, merged across all files."""

    name: str
    storage: frozenset[str]
    date_formats: frozenset[str]
    is_labelled: bool

    def parts(self, as_label: bool) -> dict[str, str]:
        """Return the raw columns that split readers produce for this variable, mapped to their Spark types."""
        parts = {}
        if numeric_types := [
            storage for storage in NUMBER_TYPES if storage in self.storage
        ]:
            parts["number"] = (
                "double"
                if {"long", "float"} <= self.storage
                else _SPARK_TYPES[numeric_types[-1]]
            )
        if self.storage & {FIXED_STRING, LONG_STRING} or as_label:
            parts["text"] = "binary"
        if LONG_STRING in self.storage:
            parts["pointer"] = "bigint"
        return parts

    def value(self, index: int, as_label: bool) -> Column:
        """Decode this variable's value from the raw columns suffixed with ``index``."""
        parts = self.parts(as_label)
        number = col(f"number_{index}")
        raw_text = col(f"text_{index}")
        if "text" in parts:
            text = when(col("is_utf8"), decode_bytes(raw_text, "UTF-8")).otherwise(
                decode_bytes(raw_text, "ISO-8859-1")
            )
            return (
                coalesce(
                    text, format_as_string(number, DataType.fromDDL(parts["number"]))
                )
                if "number" in parts
                else text
            )
        if len(self.date_formats) > 1:
            raise StataFormatError(
                f"the files give {self.name} different date formats: {sorted(self.date_formats)}"
            )
        for date_format in self.date_formats:
            return expr(_DATE_FORMATS[date_format].format(n=f"floor(number_{index})"))
        return number


class StataFiles:
    """A set of Stata files of formats 114, 115 and 117 to 119, read as one table.

    Variables are matched by name, so format, byte order and variable order may differ from file to file.
    """

    def __init__(
        self,
        spark: SparkSession,
        files: Sequence[StoredFile],
        split_bytes: int = MAX_SPLIT_BYTES,
    ) -> None:
        """Use splits of at most ``split_bytes``, reducing the size if cores would otherwise be idle."""
        self._spark, self._files = spark, files
        total_bytes = sum(file.size for file in files)
        num_cores = spark.sparkContext.defaultParallelism
        self._split_bytes = min(
            split_bytes,
            max(total_bytes // (_SPLITS_PER_CORE * num_cores), _MIN_SPLIT_BYTES),
        )
        self._task_count = total_bytes // MAX_SPLIT_BYTES + 1

    @classmethod
    def at(
        cls, spark: SparkSession, path: str, split_bytes: int = MAX_SPLIT_BYTES
    ) -> Self:
        """Create a reader for a single ``.dta`` file or for all ``.dta`` files under a folder."""
        sizes = get_file_sizes(scan_folder(spark, path))
        files = [
            StoredFile(uri, uri, size)
            for uri, size in sizes.items()
            if uri.lower().endswith(".dta")
        ]
        return cls(spark, files, split_bytes)

    @classmethod
    def in_table(
        cls,
        df: DataFrame,
        name: Column,
        content: Column,
        split_bytes: int = MAX_SPLIT_BYTES,
    ) -> Self:
        """Create a reader for files stored in a binary column.

        A binary value cannot be split across tasks, so each is first copied as is to a file in shared scratch space.
        """
        spark = df.sparkSession
        write_files = partial(
            _write_files,
            to_arrow_uri(Storage(spark).uri(create_scratch_folder(spark, "stata"))),
        )
        contents_df = df.select(name.alias("name"), content.alias("content"))
        staged_df = stage(
            contents_df.mapInArrow(write_files, "name string, uri string, size bigint"),
            "files",
        )
        return cls(
            spark,
            [StoredFile(*row) for row in collect_metadata(staged_df, "Stata files")],
            split_bytes,
        )

    def _map(
        self,
        task: SplitReader,
        schema: str,
        split: bool = False,
        only: Collection[str] | None = None,
    ) -> DataFrame:
        splits, total_bytes = [], 0
        for file in self._files:
            if only is None or file.name in only:
                split_size = self._split_bytes if split else file.size + 1
                file_info = {"name": file.name, "uri": to_arrow_uri(file.uri)}
                for start in range(0, file.size or 1, split_size):
                    splits.append(
                        {
                            **file_info,
                            "start": start,
                            "end": start + split_size,
                            "before": total_bytes,
                        }
                    )
                    total_bytes += min(split_size, file.size - start)
        splits_df = create_metadata_df(
            self._spark,
            splits,
            "name string, uri string, start bigint, end bigint, before bigint",
        )
        num_cores = self._spark.sparkContext.defaultParallelism
        if split:
            # File sizes vary widely, so balance partitions by bytes rather than by split count.
            num_tasks = max(min(max(self._task_count, num_cores), len(splits)), 1)
            splits_df = splits_df.repartitionById(
                num_tasks, expr(f"int(before div {total_bytes // num_tasks + 1})")
            )
        elif self._task_count > num_cores:
            splits_df = splits_df.repartition(self._task_count)
        out_schema = StructType.fromDDL(f"source_file string, {schema}")
        return splits_df.drop("before").mapInArrow(
            partial(_run_split_reader, task, to_arrow_schema(out_schema)), out_schema
        )

    @cached_property
    def variables(self) -> dict[str, StataVariable]:
        """The variables declared in the file headers, in stored order. Raises an error naming any unreadable files."""
        headers_df = self._map(
            _read_variable_metadata,
            "problem string, name string, place int, storage string, display_format string, is_labelled boolean",
        )
        # Normalize the format: older files use %d for %td, and a minus sign only affects display alignment.
        date_format = left(
            regexp_replace("display_format", "^%-?t?(?=[a-z])", "%t"), lit(3)
        )
        merged_df = headers_df.groupBy(
            concat("source_file", lit(": "), "problem").alias("problem"), "name"
        ).agg(
            F.min(struct("source_file", "place")).alias("first_seen"),
            collect_set("storage").alias("storage"),
            collect_set(when(date_format.isin(*_DATE_FORMATS), date_format)).alias(
                "date_formats"
            ),
            bool_or("is_labelled").alias("is_labelled"),
        )
        rows = sorted(
            collect_metadata(merged_df, "Stata variables"),
            key=lambda row: row.first_seen,
        )
        if errors := [row.problem for row in rows if row.problem]:
            raise StataFormatError("; ".join(errors))
        return {
            row.name: StataVariable(
                row.name,
                frozenset(row.storage),
                frozenset(row.date_formats),
                row.is_labelled,
            )
            for row in rows
        }

    @cached_property
    def _long_strings(self) -> DataFrame:
        """A lookup table of ``long_text`` by ``source_file`` and ``pointer``, read once and staged.

        A string may contain bytes that resemble an entry header, misaligning a task whose split starts inside it.
        Affected files are re-read sequentially from their first entry.
        """
        schema = "pointer bigint, long_text binary, first_byte bigint, next_byte bigint"
        entries_df = stage(
            self._map(_read_long_string_split, schema, split=True), "strings"
        )
        if retry_files := _find_broken_long_string_files(entries_df):
            retry_df = stage(
                self._map(_read_long_string_split, schema, only=set(retry_files)),
                "strings",
            )
            if corrupt_files := _find_broken_long_string_files(retry_df):
                raise StataFormatError(
                    f"the long strings are damaged in {', '.join(corrupt_files)}"
                )
            entries_df = entries_df.where(~col("source_file").isin(retry_files)).union(
                retry_df
            )
        return entries_df.where(isnotnull("pointer")).select(
            "source_file", "pointer", "long_text"
        )

    def _with_long_strings(
        self, records_df: DataFrame, indexes: Sequence[int]
    ) -> DataFrame:
        """Resolve the long string pointers of all variables at ``indexes`` with a single join."""
        pointers = array(*(col(f"pointer_{index}") for index in indexes))
        # Salt null join keys with the negated row number to avoid skewing them into a single partition.
        cells_df = records_df.select(
            "*", posexplode(pointers).alias("cell", "pointer")
        ).select(
            *RECORD_COLUMNS,
            "cell",
            coalesce("pointer", -col("row_no")).alias("pointer"),
            when(col("cell") == 0, struct(*records_df.columns)).alias("record"),
        )
        text = col("long_text")
        text_columns = {
            f"long_{index}": when(col("cell") == pos, text)
            for pos, index in enumerate(indexes)
        }
        joined_df = cells_df.join(
            self._long_strings, ["source_file", "pointer"], "left"
        ).withColumns(text_columns)
        if len(indexes) > 1:
            agg_exprs = (
                first(name, ignorenulls=True).alias(name)
                for name in ("record", *text_columns)
            )
            joined_df = joined_df.groupBy(*RECORD_COLUMNS).agg(*agg_exprs)
        resolved_columns = {
            f"text_{index}": coalesce(f"long_{index}", f"text_{index}")
            for index in indexes
        }
        return joined_df.select("record.*", *text_columns).withColumns(resolved_columns)

    def read(
        self, names: Sequence[str] | None = None, labels: bool | Collection[str] = True
    ) -> DataFrame:
        """Return one row per record: ``source_file``, 1-based ``row_no`` and the named variables (all by default).

        All missing value codes are read as null, as are variables absent from a record's file. Names not found in
        any file are ignored. Variables listed in ``labels`` (or, if it is True, those labelled in any file) are
        returned as strings: the value label from the record's own file, falling back to the numeric code.
        """
        selected = [
            self.variables[name]
            for name in dict.fromkeys(names or self.variables)
            if name in self.variables
        ]
        if isinstance(labels, bool):
            labels = {
                variable.name
                for variable in selected
                if labels and variable.is_labelled
            }
        raw_columns = [
            f"{part}_{index} {spark_type}"
            for index, variable in enumerate(selected)
            for part, spark_type in variable.parts(variable.name in labels).items()
        ]
        task = partial(_read_record_split, [variable.name for variable in selected])
        records_df = self._map(
            task,
            ", ".join(["row_no bigint", "is_utf8 boolean", *raw_columns]),
            split=True,
        )
        if indexes := [
            index
            for index, variable in enumerate(selected)
            if LONG_STRING in variable.storage
        ]:
            records_df = self._with_long_strings(records_df, indexes)
        values = (
            var.value(index, var.name in labels).alias(var.name)
            for index, var in enumerate(selected)
        )
        return records_df.select(*RECORD_COLUMNS, *values)

    def fill_counts(self) -> DataFrame:
        """Return the ``storage`` type and the record, missing and labelled counts for each file and variable."""
        counts_df = self._map(
            _count_cells,
            "variable string, storage string, records bigint, missing bigint, labelled bigint, pointer bigint",
            split=True,
        )
        empty_strings_df = self._long_strings.where(length("long_text") == 0)
        totals = {
            name: coalesce(F.sum(name), lit(0))
            for name in ("records", "missing", "labelled")
        }
        return (
            counts_df.join(empty_strings_df, ["source_file", "pointer"], "left")
            .groupBy("source_file", "variable", "storage")
            .agg(
                totals["records"].alias("records"),
                (totals["missing"] + count("long_text")).alias("missing"),
                totals["labelled"].alias("labelled"),
            )
        )
