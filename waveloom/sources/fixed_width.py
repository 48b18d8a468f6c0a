"""Decode fixed-width lines into typed columns, named by requested alias or by layout field name."""

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import count
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exists,
    expr,
    format_string,
    get,
    raise_error,
    struct,
    transform,
    when,
)

from waveloom.errors import ArchiveError
from waveloom.functions.cells import (
    decode_number,
    is_filled,
    missing_reason,
    plain_decimal,
    trim_padding,
)
from waveloom.functions.sql import quote_identifier, quote_text
from waveloom.request import Request
from waveloom.sources.layouts import Field, with_fields
from waveloom.sources.manifest import DataFile
from waveloom.sources.positions import (
    FIELDS_TYPE,
    ORIGIN_COLUMNS,
    cut,
    field_record,
    is_blank_line,
    requested_fields,
    with_ids,
    with_layout,
)
from waveloom.sources.text_files import (
    StoredFile,
    decode_bytes,
    get_file_sizes,
    read_lines,
    scan_folder,
)
from waveloom.study import ID_FIELDS

CELLS = "_cells"


@dataclass(frozen=True)
class ReadOptions:
    """Options for handling malformed and missing values.

    ``strict`` raises an error on a malformed number instead of returning null. ``null_texts`` lists strings to read
    as null in any field. ``drop_sentinels`` converts the "refused" and "unknown" codes of numeric fields to null.
    """

    strict: bool = False
    null_texts: tuple[str, ...] = ()
    drop_sentinels: bool = False


def _nullify_null_texts(raw: Column, options: ReadOptions) -> Column:
    return (
        when(~trim_padding(raw).isin(*options.null_texts), raw)
        if options.null_texts
        else raw
    )


def _number_value(raw: Column, field: Column, options: ReadOptions) -> Column:
    number = decode_number(raw)
    if options.strict:
        message = format_string(
            "malformed number '%s' in field %s of %s", raw, field["name"], "file_path"
        )
        number = coalesce(number, when(is_filled(raw), raise_error(message)))
    return (
        when(missing_reason(number, field["width"]).isNull(), number)
        if options.drop_sentinels
        else number
    )


class _ValueArrays:
    """Decodes the fields listed in a line's ``_texts_fields`` and ``_numbers_fields`` into two array columns.

    Using one expression per field exceeds the JVM's compilation size limit at about a dozen fields and then runs
    several times slower. With arrays, the query plan is independent of the field count, and each line decodes only
    the fields present in its file.
    """

    KINDS = TEXTS, NUMBERS = "_texts", "_numbers"

    def __init__(self, options: ReadOptions, numbers_as_text: bool = False) -> None:
        def extract_raw_values(kind: str) -> Column:
            return transform(
                f"{kind}_fields", lambda field: _nullify_null_texts(cut(field), options)
            )

        def parse_number(raw: Column, index: Column) -> Column:
            return _number_value(raw, get(f"{self.NUMBERS}_fields", index), options)

        def parse_text(raw: Column, index: Column) -> Column:
            value = when(is_filled(raw), trim_padding(raw))
            if not numbers_as_text:
                return value
            field = get(f"{self.TEXTS}_fields", index)
            return when(field["is_text"], value).otherwise(
                plain_decimal(_number_value(raw, field, options))
            )

        self.fields = concat(*(f"{kind}_fields" for kind in self.KINDS))
        self.columns = {
            self.TEXTS: transform(extract_raw_values(self.TEXTS), parse_text),
            self.NUMBERS: transform(extract_raw_values(self.NUMBERS), parse_number),
        }


class _AliasSlots:
    """Maps each alias to its per-file indexes in :class:`_ValueArrays`.

    A slot is a column containing an array index. An alias gets one slot for each field that maps to it within a file.
    """

    def __init__(self, text_aliases: set[str]) -> None:
        self._text_aliases = text_aliases
        self._names: dict[tuple[str, int], str] = {}
        self.has_numbers_as_text = False

    def _kind(self, alias: str) -> str:
        return (
            _ValueArrays.TEXTS if alias in self._text_aliases else _ValueArrays.NUMBERS
        )

    def place(self, file: DataFile, request: Request) -> dict[str, Any]:
        """Assign a file's requested fields to slots, and return its text and numeric field lists and slot indexes."""
        metadata: dict[str, Any] = {f"{kind}_fields": [] for kind in _ValueArrays.KINDS}
        alias_counts: Counter[str] = Counter()
        for variable, field in requested_fields(file, request):
            slot = self._names.setdefault(
                (variable.alias, alias_counts[variable.alias]),
                f"_slot_{len(self._names)}",
            )
            field_records = metadata[f"{self._kind(variable.alias)}_fields"]
            metadata[slot] = len(field_records)
            field_records.append(field_record(field))
            alias_counts[variable.alias] += 1
            self.has_numbers_as_text |= (
                variable.alias in self._text_aliases and not field.is_text
            )
        return metadata

    @property
    def schema(self) -> str:
        """The DDL schema covering all metadata returned by :meth:`place` so far."""
        array_columns = (f"{kind}_fields {FIELDS_TYPE}" for kind in _ValueArrays.KINDS)
        return ", ".join(
            [*array_columns, *(f"{slot} int" for slot in self._names.values())]
        )

    def _indexes(self, alias: str) -> list[str]:
        return [
            slot for (slot_alias, _), slot in self._names.items() if slot_alias == alias
        ] or ["null"]

    def value(self, alias: str) -> Column:
        """Return the first non-null value across an alias's slots."""
        values = ", ".join(
            f"get({self._kind(alias)}, {index})" for index in self._indexes(alias)
        )
        return expr(f"coalesce({values}) AS {quote_identifier(alias)}")

    def cells(self, aliases: Sequence[str]) -> Column:
        """Return an array with the source cell of each alias whose :meth:`value` is non-null."""

        def get_source_field(alias: str) -> Column:
            kind = self._kind(alias)
            slots = ", ".join(
                f"nvl2(get({kind}, {index}), {index}, null)"
                for index in self._indexes(alias)
            )
            return expr(
                f"struct({quote_text(alias)} AS var_alias, get({kind}_fields, coalesce({slots})) AS field)"
            )

        def build_cell(source: Column) -> Column:
            name = source.field["name"]
            text = trim_padding(cut(source.field))
            return struct(
                source.var_alias.alias("var_alias"),
                name.alias("field_name"),
                text.alias("cell_text"),
            )

        # With no aliases, use a placeholder that matches no field so the empty array still has an element type.
        sources = array(*map(get_source_field, aliases or [""]))
        return transform(
            F.filter(sources, lambda source: source.field.isNotNull()), build_cell
        ).alias(CELLS)


def text_aliases(files: Iterable[DataFile], request: Request) -> set[str]:
    """Return the aliases that are declared as text in the request or stored as text in any file."""
    declared_aliases = {
        variable.alias for variable in request.variables if variable.is_text
    }
    return declared_aliases | {
        variable.alias
        for file in files
        for variable, field in requested_fields(file, request)
        if field.is_text
    }


def decode_columns(
    lines_df: DataFrame,
    files: Sequence[DataFile],
    request: Request,
    options: ReadOptions = ReadOptions(),
    include_cells: bool = False,
) -> DataFrame:
    """Decode each line of ``files`` into a row with its origin columns, ``hhid``, ``pn`` and one column per alias.

    Variable codes are resolved using each file's survey year. An alias takes the value of its first non-null field,
    or null if there is none. An alias that is text in any file is read as text in all files, with numbers formatted
    as plain decimals. Lines that are blank in every field read are dropped. ``_file_no`` is the index of the line's
    file in ``files``. ``include_cells`` adds :data:`CELLS`, which lists the ``var_alias``, ``field_name`` and raw
    ``cell_text`` of each non-null value.
    """
    slots = _AliasSlots(text_aliases(files, request))
    file_metadata = {
        file: {"_file_no": index, **slots.place(file, request)}
        for index, file in enumerate(files)
    }
    arrays = _ValueArrays(options, slots.has_numbers_as_text)
    cell_columns = [slots.cells(request.aliases)] if include_cells else []
    return (
        with_ids(with_layout(lines_df, file_metadata, f"_file_no int, {slots.schema}"))
        .filter(~is_blank_line(arrays.fields))
        .withColumns(
            arrays.columns
            | {name: _nullify_null_texts(col(name), options) for name in ID_FIELDS}
        )
        .select(
            *ORIGIN_COLUMNS,
            "_file_no",
            *ID_FIELDS,
            *map(slots.value, request.aliases),
            *cell_columns,
        )
    )


def is_read_as_text(field: Field) -> bool:
    """Return whether a field is read as text. ID fields always are, to preserve leading zeros."""
    return field.is_text or field.name in ID_FIELDS


def decode_all_fields(
    lines_df: DataFrame, files: Sequence[DataFile], options: ReadOptions = ReadOptions()
) -> DataFrame:
    """Decode each line into ``_texts`` and ``_numbers`` arrays, in layout order.

    ``_file_no`` is the index of the line's file in ``files``. Lines that are blank in every field are dropped.
    """
    file_metadata = {
        file: {
            "_file_no": index,
            "_texts_fields": [
                field_record(field) for field in file.fields if is_read_as_text(field)
            ],
            "_numbers_fields": [
                field_record(field)
                for field in file.fields
                if not is_read_as_text(field)
            ],
        }
        for index, file in enumerate(files)
    }
    arrays = _ValueArrays(options)
    return (
        with_layout(
            lines_df,
            file_metadata,
            f"_file_no int, _texts_fields {FIELDS_TYPE}, _numbers_fields {FIELDS_TYPE}",
        )
        .filter(exists(arrays.fields, lambda field: is_filled(cut(field))))
        .select(
            "_file_no", *(value.alias(kind) for kind, value in arrays.columns.items())
        )
    )


def decode_file(
    lines_df: DataFrame,
    file: DataFile,
    field_names: Iterable[str] | None = None,
    options: ReadOptions = ReadOptions(),
) -> DataFrame:
    """Decode the ID fields and ``field_names`` (all fields by default) into columns, in layout order.

    Names are case-insensitive, and names missing from the layout are ignored. Lines that are blank in every selected
    field are dropped.
    """
    selected_names = (
        None
        if field_names is None
        else {*ID_FIELDS, *(name.lower() for name in field_names)}
    )
    fields = tuple(
        field
        for field in file.fields
        if selected_names is None or field.name in selected_names
    )
    index_counters = {kind: count() for kind in _ValueArrays.KINDS}
    kinds = (
        _ValueArrays.TEXTS if is_read_as_text(field) else _ValueArrays.NUMBERS
        for field in fields
    )
    columns = [
        f"{kind}[{next(index_counters[kind])}] AS `{field.name}`"
        for kind, field in zip(kinds, fields)
    ]
    return decode_all_fields(
        lines_df, [replace(file, fields=fields)], options
    ).selectExpr(columns)


def read_fixed_width(
    spark: SparkSession,
    data_path: str,
    layout_path: str,
    field_names: Iterable[str] | None = None,
    options: ReadOptions = ReadOptions(),
    encoding: str = "UTF-8",
) -> DataFrame:
    """Read a fixed-width file using the layout at ``layout_path``. See :func:`decode_file` for the output columns."""
    layout_df = scan_folder(spark, layout_path).select(
        decode_bytes(col("content"), encoding).alias("layout_text")
    )
    layout_row = with_fields(layout_df).select("fields").first()
    if layout_row is None or layout_row.fields is None:
        raise ArchiveError(f"{layout_path} is not a valid layout")
    parts = [
        StoredFile(data_path, uri, size)
        for uri, size in get_file_sizes(scan_folder(spark, data_path)).items()
    ]
    file = DataFile(data_path, tuple(Field(*field) for field in layout_row.fields))
    return decode_file(read_lines(spark, parts, encoding), file, field_names, options)
