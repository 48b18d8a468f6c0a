"""Parse SAS layout programs with Spark expressions, so a single job handles every layout in an archive.

A layout lists its fields between the first ``INPUT`` keyword and the next semicolon, as entries of the form
``NAME [$] START[-END]``. Labels follow as ``NAME = "text"``.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_position,
    col,
    forall,
    get,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    transform,
    when,
)

_FIELD_LIST_PATTERN = r"(?is)\bINPUT\b([^;]*+);(.*)"
_ENTRY_PATTERN = (
    r"([a-z][a-z0-9_]*+)(?:\s*+(\$)\s*+|\s++)([0-9]++)(?:\s*+-\s*+([0-9]++))?+(?=\s|\z)"
)
_LABEL_PATTERN = r'\b(\w++)\s*+=\s*+"([^"]*+)"'


@dataclass(frozen=True)
class Field:
    """A field of a fixed-width file. Positions are 1-based, inclusive and measured in code points."""

    name: str
    is_text: bool
    start: int
    end: int

    @property
    def width(self) -> int:
        return self.end - self.start + 1


def _parse_entry(entry: Column) -> Column:
    name, type_marker, start = (
        regexp_extract(entry, f"(?i){_ENTRY_PATTERN}", group) for group in (1, 2, 3)
    )
    return struct(
        lower(name).alias("name"),
        (type_marker == "$").alias("is_text"),
        start.try_cast("int").alias("start"),
        regexp_extract(entry, r"[0-9]++\z", 0).try_cast("int").alias("end"),
    )


def with_fields(df: DataFrame) -> DataFrame:
    """Parse ``layout_text`` into a ``fields`` array of structs matching :class:`Field`, or null if it is invalid.

    A valid layout has only well-formed entries in its field list, valid positions, an HHID and no duplicate names.
    """
    field_list = regexp_extract("layout_text", _FIELD_LIST_PATTERN, 1)
    entries = regexp_extract_all(field_list, lit(f"(?i){_ENTRY_PATTERN}"), 0)
    unparsed_text = regexp_replace(field_list, rf"(?i)\G\s*+{_ENTRY_PATTERN}", "")
    fields = col("fields")
    names = col("fields.name")
    is_valid = (
        ~unparsed_text.rlike(r"\S")
        & array_contains(names, "hhid")
        & (size(array_distinct(names)) == size(names))
        & forall(fields, lambda field: field["start"].between(1, field["end"]))
    )
    return df.withColumn("fields", transform(entries, _parse_entry)).withColumn(
        "fields", when(is_valid, fields)
    )


def field_catalog(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per field of each valid layout, with its label and the ``keep_cols`` of its file.

    ``df`` must have ``layout_text`` and ``fields`` columns, as a manifest does.
    """
    label_block = regexp_extract("layout_text", _FIELD_LIST_PATTERN, 2)
    names, labels = (
        regexp_extract_all(label_block, lit(_LABEL_PATTERN), group) for group in (1, 2)
    )
    field_name = col("field.name")
    return (
        df.select(
            *keep_cols,
            "fields",
            transform(names, lower).alias("label_names"),
            labels.alias("label_texts"),
        )
        .select("*", posexplode("fields").alias("place", "field"))
        .select(
            *keep_cols,
            (col("place") + 1).alias("field_no"),
            field_name.alias("field_name"),
            when(col("field.is_text"), "string")
            .otherwise("double")
            .alias("field_type"),
            col("field.start").alias("start_pos"),
            col("field.end").alias("end_pos"),
            get(
                "label_texts", array_position("label_names", field_name).cast("int") - 1
            ).alias("label"),
        )
    )
