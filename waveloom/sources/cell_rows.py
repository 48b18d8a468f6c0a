"""Decode fixed-width lines into long format (one row per cell) for processing all fields at once."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    when,
)

from waveloom.functions.cells import decode_number, is_filled, trim_padding
from waveloom.request import Request
from waveloom.runtime.evaluation import with_computed_columns
from waveloom.sources.layouts import Field
from waveloom.sources.manifest import DataFile
from waveloom.sources.positions import (
    FIELDS_TYPE,
    ORIGIN_COLUMNS,
    cut,
    field_record,
    requested_fields,
    with_ids,
    with_layout,
)
from waveloom.study import ID_FIELDS


def extract_raw_cells(
    lines: DataFrame,
    fields_by_file: Mapping[DataFile, Sequence[Field]],
    ids: bool = True,
) -> DataFrame:
    """Return one undecoded row per line and selected field, including blank cells.

    Each row has the line's origin columns, ``field_name``, ``is_text``, ``width`` and the ``raw`` cell, plus
    ``hhid`` and ``pn`` if ``ids`` is set. ``field_id`` numbers the selected fields in the order given and is a cheaper
    grouping key than file and field name.
    """
    metadata_by_file, first_id = {}, 0
    for file, fields in fields_by_file.items():
        metadata_by_file[file] = {
            "_fields": [field_record(field) for field in fields],
            "_first_id": first_id,
        }
        first_id += len(fields)
    enriched_df = with_layout(
        lines, metadata_by_file, f"_fields {FIELDS_TYPE}, _first_id int"
    )
    cells = (with_ids(enriched_df) if ids else enriched_df).select(
        "*", posexplode("_fields").alias("_place", "_field")
    )
    return with_computed_columns(cells, {"raw": cut(col("_field"))}).selectExpr(
        *ORIGIN_COLUMNS,
        *(ID_FIELDS if ids else ()),
        "_first_id + _place AS field_id",
        "_field.name AS field_name",
        "_field.is_text",
        "_field.width",
        "raw",
    )


def with_decoded_values(cells: DataFrame) -> DataFrame:
    """Decode cells from their ``raw`` and ``is_text`` columns.

    Adds the trimmed ``cell`` (null if blank), ``num_value``, and the flags ``filled``, ``answered`` and ``malformed``.
    """
    raw = col("raw")
    is_text = col("is_text")
    filled = col("filled")
    decoded_df = with_computed_columns(
        cells,
        {"filled": is_filled(raw), "num_value": when(~is_text, decode_number(raw))},
    )
    return decoded_df.withColumns(
        {
            "cell": when(filled, trim_padding(raw)),
            "answered": filled & (is_text | isnotnull("num_value")),
            "malformed": filled & ~is_text & isnull("num_value"),
        }
    )


def decode_cells(
    lines: DataFrame, fields_by_file: Mapping[DataFile, Sequence[Field]]
) -> DataFrame:
    """Return one decoded row per line and selected field.

    See :func:`extract_raw_cells` and :func:`with_decoded_values` for the output columns.
    """
    return with_decoded_values(extract_raw_cells(lines, fields_by_file))


def decode_requested_cells(
    lines: DataFrame, files: Iterable[DataFile], request: Request
) -> DataFrame:
    """Apply :func:`decode_cells` to the requested fields and add each field's ``var_alias``."""
    matches_by_file = {file: requested_fields(file, request) for file in files}
    aliases = json.dumps(
        [
            variable.alias
            for matches in matches_by_file.values()
            for variable, _ in matches
        ]
    )
    cells = decode_cells(
        lines,
        {
            file: [field for _, field in matches]
            for file, matches in matches_by_file.items()
        },
    )
    return cells.withColumn(
        "var_alias", get(from_json(lit(aliases), "array<string>"), col("field_id"))
    )
