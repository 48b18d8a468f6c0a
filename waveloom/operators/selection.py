"""Prune files, fields and columns so that only the required data is read."""

from collections.abc import Iterable, Sequence
from fnmatch import fnmatchcase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, isnull, lit
from pyspark.sql.types import DataType, StringType, StructType

from waveloom.errors import RequestError
from waveloom.functions.values import format_as_string, nan_to_null
from waveloom.request import Request
from waveloom.study import HOUSEHOLD_LEVEL, ID_FIELDS, PERSON_LEVEL, Study


def is_section(sections: str | Iterable[str], level: str = PERSON_LEVEL) -> Column:
    """Return a manifest predicate for the given section or sections at ``level``."""
    section_names = [sections] if isinstance(sections, str) else sorted(sections)
    return col("section").isin(section_names) & (col("level") == level)


def has_panel_level() -> Column:
    """Return a manifest predicate for person or household files, and for years whose file names omit the level."""
    return isnull("level") | col("level").isin(PERSON_LEVEL, HOUSEHOLD_LEVEL)


def requested_sections(request: Request, study: Study) -> set[str]:
    """Derive sections from a request's codes: the first letter of each, plus the first two for two-letter sections."""
    codes = [
        variable.code
        for variable in request.only(
            *(year.scheme for year in study.years if year.has_sections)
        ).variables
    ]
    return {code[:1] for code in codes} | {
        code[:2]
        for code in codes
        if any(section in code for section in study.two_letter_sections)
    }


def has_requested_section(request: Request, study: Study) -> Column:
    """Return a manifest predicate for the requested sections, and for years whose file names omit the section."""
    sections = requested_sections(request, study)
    household_sections = sections & set(study.household_sections)
    return (
        isnull("section")
        | is_section(sections)
        | is_section(household_sections, HOUSEHOLD_LEVEL)
    )


def request_years(request: Request, study: Study) -> list[int]:
    """Return the survey years whose naming scheme has codes in the request."""
    return [year.year for year in study.years if year.scheme in request.schemes]


def matches_request(
    request: Request, study: Study, years: Iterable[int] | None = None
) -> Column:
    """Return a manifest predicate for the files that a request reads, based only on file names."""
    years = request_years(request, study) if years is None else list(years)
    return (
        col("survey_year").isin(years)
        & has_panel_level()
        & has_requested_section(request, study)
    )


def filter_levels(manifest_df: DataFrame) -> DataFrame:
    """Drop files at levels other than person or household."""
    return manifest_df.filter(has_panel_level())


def select_sections(
    manifest_df: DataFrame, request: Request, study: Study = Study()
) -> DataFrame:
    """Drop files from sections that were not requested."""
    return manifest_df.filter(has_requested_section(request, study))


def select_variables(
    catalog_df: DataFrame, request: Request, study: Study = Study()
) -> DataFrame:
    """Filter a field catalog to the ID fields and the fields requested for each ``survey_year``."""
    requested_keys = [
        f"{year.year} {year.field_name(variable.code)}"
        for year in study.years
        for variable in request.only(year.scheme).variables
    ]
    is_requested = concat_ws(" ", "survey_year", "field_name").isin(requested_keys)
    return catalog_df.filter(col("field_name").isin(*ID_FIELDS) | is_requested)


def match_names(
    names: Sequence[str], patterns: Sequence[str], ids: Sequence[str] = ()
) -> list[str]:
    """Return distinct names matching the glob patterns, excluding ``ids``, in pattern order and then input order."""
    matches = [
        name
        for pattern in patterns
        for name in names
        if fnmatchcase(name, pattern) and name not in ids
    ]
    if not matches:
        raise RequestError(f"the patterns {list(patterns)} match no column")
    return list(dict.fromkeys(matches))


def select_glob(
    table: DataFrame, ids: Sequence[str], patterns: Sequence[str]
) -> DataFrame:
    """Select the ID columns and the columns matching the glob patterns, replacing NaN with null."""
    schema = table.schema
    names = [*ids, *match_names(schema.names, patterns, ids)]
    return table.select(
        *(nan_to_null(col(name), schema[name].dataType).alias(name) for name in names)
    )


def conform_to_schema(table: DataFrame, schema: str) -> DataFrame:
    """Select and cast columns to match the exact ``schema`` that consumers expect, filling missing ones with null."""
    source_types = {field.name: field.dataType for field in table.schema}

    def conform_column(name: str, target_type: DataType) -> Column | str:
        if source_types.get(name) == target_type:
            return name
        if name not in source_types:
            return lit(None).cast(target_type).alias(name)
        value = (
            format_as_string(col(name), source_types[name])
            if target_type == StringType()
            else col(name).cast(target_type)
        )
        return value.alias(name)

    return table.select(
        *(
            conform_column(field.name, field.dataType)
            for field in StructType.fromDDL(schema)
        )
    )
