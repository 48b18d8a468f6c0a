"""Extract requested variables from selected archive files, line by line and without joins."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from waveloom.functions.cells import missing_reason
from waveloom.operators.selection import is_section
from waveloom.request import Request
from waveloom.sources.archive import Archive
from waveloom.sources.cell_rows import decode_requested_cells
from waveloom.sources.fixed_width import ReadOptions, decode_columns
from waveloom.sources.manifest import DataFile
from waveloom.sources.positions import requested_fields
from waveloom.study import PERSON_LEVEL


def find_files_with_fields(
    archive: Archive, request: Request, file_filter: Column | None = None
) -> list[DataFile]:
    """Return the usable files that match ``file_filter`` and contain at least one requested field."""
    return [
        file for file in archive.files(file_filter) if requested_fields(file, request)
    ]


def extract_columns(
    archive: Archive,
    files: Sequence[DataFile],
    request: Request,
    options: ReadOptions = ReadOptions(),
) -> DataFrame:
    """Return one row per line of ``files``, with one column per alias; see :func:`decode_columns`."""
    return decode_columns(archive.lines(files), files, request, options)


def extract_section(
    archive: Archive,
    request: Request,
    sections: str | Iterable[str],
    level: str = PERSON_LEVEL,
) -> DataFrame:
    """Run :func:`extract_columns` on the usable files for ``sections`` at ``level``, in all years with sections."""
    return extract_columns(archive, archive.files(is_section(sections, level)), request)


def extract_cells(
    archive: Archive, request: Request, file_filter: Column | None = None
) -> DataFrame:
    """Return one row per line and requested field of the matching files; see :func:`decode_requested_cells`."""
    files = find_files_with_fields(archive, request, file_filter)
    return decode_requested_cells(archive.lines(files), files, request)


def extract_answers(
    archive: Archive, request: Request, file_filter: Column | None = None
) -> DataFrame:
    """Filter :func:`extract_cells` to numeric values, excluding each field's refused and unknown codes."""
    value = col("num_value")
    return extract_cells(archive, request, file_filter).filter(
        value.isNotNull() & missing_reason(value, "width").isNull()
    )
