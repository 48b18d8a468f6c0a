"""Tell each fixed-width line where its fields are.

Field positions travel as data: each line is joined to a small table with its file's positions. One scan thus
serves any number of files and layouts, needs no shuffle, and works on streams as it does on tables.
"""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, exists, expr, isnull, substr, trim

from waveloom.functions.cells import decode_text, is_filled
from waveloom.request import Request, Variable
from waveloom.runtime.bounded import create_metadata_lookup
from waveloom.runtime.evaluation import with_computed_columns
from waveloom.sources.layouts import Field
from waveloom.sources.manifest import DataFile
from waveloom.study import ID_FIELDS

# What every decoded line says about where it comes from.
ORIGIN_COLUMNS = (
    "record_id",
    "file_path",
    "received_at",
    "survey",
    "survey_year",
    "wave",
    "stem",
    "section",
)

# Fields as a line sees them.
FIELDS_TYPE = "array<struct<name: string, is_text: boolean, start: int, width: int>>"

_FILE_SCHEMA = (
    "file_path string, survey string, survey_year int, wave int, stem string, section string, "
    "_hhid struct<start: int, width: int>, _pn struct<start: int, width: int>"
)

# Finding a position in text means walking up to it. An ASCII line is cut as bytes instead, whatever its length.
_ASCII_BYTES = (
    "if(octet_length(line_text) = length(line_text), binary(line_text), null)"
)


def field_record(field: Field | None) -> dict[str, Any] | None:
    """A field as an element of a :data:`FIELDS_TYPE` column."""
    return field and {
        "name": field.name,
        "is_text": field.is_text,
        "start": field.start,
        "width": field.width,
    }


def cut(field: Column) -> Column:
    """A field's range of ``line_text``, as far as the line reaches, without outer spaces."""
    start, width = field["start"], field["width"]
    return trim(
        coalesce(
            substr("_line_bytes", start, width).cast("string"),
            substr("line_text", start, width),
        )
    )


def is_blank_line(fields: Column | str) -> Column:
    """Whether a line has no ids and is blank in all of an array of ``fields``."""
    return (
        isnull("hhid")
        & isnull("pn")
        & ~exists(fields, lambda field: is_filled(cut(field)))
    )


def with_layout(
    lines: DataFrame,
    facts: Mapping[DataFile, Mapping[str, Any]],
    facts_schema: str = "",
    how: str = "inner",
) -> DataFrame:
    """Join lines to the files in ``facts``, so that they can be :func:`cut`.

    Each line gets its origin and its file's facts, which are further columns as ``facts_schema`` declares them.
    """
    records = [
        {
            "file_path": file.path,
            "survey": file.year and file.year.survey,
            "survey_year": file.year and file.year.year,
            "wave": file.year and file.year.wave,
            "stem": file.stem,
            "section": file.section,
            **{f"_{name}": field_record(file.field(name)) for name in ID_FIELDS},
            **own_facts,
        }
        for file, own_facts in facts.items()
    ]
    layouts = create_metadata_lookup(
        lines.sparkSession,
        records,
        ", ".join(filter(None, (_FILE_SCHEMA, facts_schema))),
    )
    return with_computed_columns(
        lines.join(layouts, "file_path", how), {"_line_bytes": expr(_ASCII_BYTES)}
    )


def with_ids(lines: DataFrame) -> DataFrame:
    """Add ``hhid`` and ``pn`` to the result of :func:`with_layout`."""
    return with_computed_columns(
        lines, {name: decode_text(cut(col(f"_{name}"))) for name in ID_FIELDS}
    )


def decode_ids(lines: DataFrame, files: Iterable[DataFile]) -> DataFrame:
    """Every line of ``files``, blank ones too, with its origin, ``hhid``, ``pn`` and ``line_text``."""
    return with_ids(with_layout(lines, {file: {} for file in files})).select(
        *ORIGIN_COLUMNS, *ID_FIELDS, "line_text"
    )


def requested_fields(file: DataFile, request: Request) -> list[tuple[Variable, Field]]:
    """The variables of a request that a file holds, in the request's order, each with its field."""
    variables = (
        request.only(file.year.scheme).variables if file.year else request.variables
    )
    return [
        (variable, field)
        for variable in variables
        if (field := file.field_of_code(variable.code))
    ]
