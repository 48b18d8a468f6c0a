"""Convert a fixed-width archive to typed Parquet once, so that later reads benefit from column pruning."""

import json
from collections import defaultdict
from collections.abc import Iterable, Sequence
from pathlib import PurePosixPath
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import lit

from waveloom.errors import ArchiveError
from waveloom.operators.harmonize import harmonize, union_waves
from waveloom.request import Request
from waveloom.runtime.bounded import collect_metadata, create_metadata_df
from waveloom.runtime.concurrency import map_concurrently
from waveloom.runtime.storage import Storage, stage
from waveloom.sinks.file_tables import write_staging_files, write_table
from waveloom.sources.archive import Archive
from waveloom.sources.fixed_width import ReadOptions, decode_all_fields, is_read_as_text
from waveloom.sources.manifest import DataFile
from waveloom.sources.positions import requested_fields

SUMMARY_SCHEMA = "survey_year int, stem string, field_count int, row_count bigint, value_count bigint"


def _table_schema(file: DataFile) -> pa.Schema:
    return pa.schema(
        {
            field.name: pa.string() if is_read_as_text(field) else pa.float64()
            for field in file.fields
        }
    )


class Conversion:
    """A Parquet copy of an archive, with one table per usable file under ``folder/YEAR/STEM``.

    Each file is committed by writing a completion marker after its data. A restart converts only files without a
    marker and overwrites their partial output, so no rows are duplicated.
    """

    def __init__(
        self, archive: Archive, folder: str, options: ReadOptions = ReadOptions()
    ) -> None:
        self._archive = archive
        self._folder = folder
        self._storage = Storage(archive.spark)
        self._options = options
        self.files = archive.files(strict=options.strict)

    def _table_path(self, year: int, stem: str) -> str:
        return f"{self._folder}/{year}/{stem}"

    def _record_path(self, year: int, stem: str) -> str:
        return f"{self._table_path(year, stem)}/_FINISHED"

    def _record(self, year: int, stem: str) -> dict[str, Any] | None:
        try:
            return json.loads(
                self._storage.read_text(self._record_path(year, stem)) or ""
            )
        except json.JSONDecodeError:
            return None

    def _publish(self, file: DataFile, staged_parts: Sequence[Row]) -> None:
        """Move a file's staged parts into its table, then write the completion marker with their counts."""
        path = self._table_path(file.year.year, file.stem)
        schema = _table_schema(file)
        filesystem, table_dir = self._storage.for_arrow(path)
        filesystem.create_dir(table_dir)
        if self._storage.names(path):
            self._archive.spark.createDataFrame(schema.empty_table()).write.parquet(
                path, mode="overwrite"
            )
        elif not staged_parts:
            write_table(filesystem, f"{table_dir}/part-empty.parquet", schema)
        for part in staged_parts:
            filesystem.move(part.path, f"{table_dir}/{PurePosixPath(part.path).name}")
        counts = {
            name: sum(part[name] for part in staged_parts)
            for name in ("row_count", "value_count")
        }
        marker = {
            "survey_year": file.year.year,
            "stem": file.stem,
            "field_count": len(schema),
            **counts,
        }
        self._storage.write_text(
            self._record_path(file.year.year, file.stem), json.dumps(marker)
        )

    def _convert(self, files: Sequence[DataFile]) -> None:
        lines = decode_all_fields(self._archive.lines(files), files, self._options)
        with self._storage.work_folder(self._folder, "_drafts") as staging_dir:
            parts_df = write_staging_files(
                lines,
                [_table_schema(file) for file in files],
                *self._storage.for_arrow(staging_dir),
            )
            parts_by_file = defaultdict(list)
            for part in collect_metadata(stage(parts_df, "drafts"), "converted parts"):
                parts_by_file[files[part.file_no]].append(part)
            map_concurrently(
                self._archive.spark,
                lambda file: self._publish(file, parts_by_file.get(file, [])),
                files,
            )

    def run(self, years: Iterable[int] | None = None) -> list[DataFile]:
        """Convert and return the pending files for ``years`` (all years by default).

        Uses a single scan and no shuffle, regardless of the number of files.
        """
        selected_years = None if years is None else set(years)
        selected_files = [
            file
            for file in self.files
            if selected_years is None or file.year.year in selected_years
        ]
        pending_files = [
            file
            for file in selected_files
            if self._record(file.year.year, file.stem) is None
        ]
        if pending_files:
            self._convert(pending_files)
        return pending_files

    def summary(self) -> DataFrame:
        """Return the field, row and non-null value counts for each converted file."""
        markers = (self._record(file.year.year, file.stem) for file in self.files)
        return create_metadata_df(
            self._archive.spark,
            [marker for marker in markers if marker],
            SUMMARY_SCHEMA,
        )

    def table(self, year: int, stem: str) -> DataFrame:
        """Read the Parquet table for one converted file."""
        if self._record(year, stem.lower()) is None:
            raise ArchiveError(f"{stem} of {year} is not converted")
        return self._archive.spark.read.parquet(self._table_path(year, stem.lower()))

    def variables(self, request: Request) -> DataFrame:
        """Union all converted files that contain a requested variable, using the aliases as column names."""
        files = [file for file in self.files if requested_fields(file, request)]
        if not files:
            raise ArchiveError("no usable file holds a requested variable")
        tables = [
            (
                harmonize(self.table(file.year.year, file.stem), file.year, request),
                file.year,
            )
            for file in files
        ]
        return union_waves(
            [table.withColumn("wave", lit(year.wave)) for table, year in tables]
        )
