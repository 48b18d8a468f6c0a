"""Standardize the column names of decoded tables across survey years and union the tables."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col
from pyspark.sql.types import DataType, NumericType

from waveloom.functions.values import format_as_string
from waveloom.request import Request
from waveloom.study import ID_FIELDS, SurveyYear


def needs_string_cast(types: Sequence[DataType]) -> bool:
    """Return whether values of these types must be cast to string to share a column."""
    return len(set(types)) > 1 and not all(
        isinstance(data_type, NumericType) for data_type in types
    )


def coalesce_values(candidates: Sequence[tuple[Column, DataType]]) -> Column:
    """Coalesce the candidates, casting incompatible types to string so Spark does not coerce ``'010'`` to 10."""
    needs_cast = needs_string_cast([data_type for _, data_type in candidates])
    return coalesce(
        *(
            format_as_string(value, data_type) if needs_cast else value
            for value, data_type in candidates
        )
    )


def rename_variables(df: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Rename the columns in ``aliases``, matching case-insensitively. Other columns are unchanged."""
    alias_by_name = {name.lower(): alias for name, alias in aliases.items()}
    return df.toDF(*(alias_by_name.get(name.lower(), name) for name in df.columns))


def harmonize(df: DataFrame, year: SurveyYear, request: Request) -> DataFrame:
    """Select the ID columns and the requested variables available in one year's table, renamed to their aliases.

    The year determines how a code maps to a field name: with a wave letter prefix, with a year suffix, or unchanged.
    If several codes share an alias, the first non-null value is used.
    """
    types = {field.name.lower(): field.dataType for field in df.schema}
    candidates_by_alias = defaultdict(list)
    for variable in request.only(year.scheme).variables:
        if (name := year.field_name(variable.code)) in types:
            candidates_by_alias[variable.alias].append((col(name), types[name]))
    return df.toDF(*types).select(
        *(name for name in ID_FIELDS if name in types),
        *(
            coalesce_values(candidates).alias(alias)
            for alias, candidates in candidates_by_alias.items()
        ),
    )


def union_waves(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union by column name, in first-seen order. Missing columns are null and incompatible types are cast to string."""
    types_by_column = defaultdict(list)
    for df in dfs:
        for field in df.schema:
            types_by_column[field.name].append(field.dataType)
    cols_to_cast = {
        name for name, types in types_by_column.items() if needs_string_cast(types)
    }

    def align_types(df: DataFrame) -> DataFrame:
        casts = {
            name: format_as_string(col(name), df.schema[name].dataType)
            for name in df.columns
            if name in cols_to_cast
        }
        return df.withColumns(casts) if casts else df

    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        map(align_types, dfs),
    )
