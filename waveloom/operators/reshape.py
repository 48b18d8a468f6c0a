"""Reshape between wide tables, which encode the wave in their column names, and long panels."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, min_by, when

from waveloom.errors import RequestError
from waveloom.functions.names import parse_wide_name, format_wide_name
from waveloom.functions.sql import quote_identifier, quote_text, build_struct_sql
from waveloom.functions.values import format_as_string
from waveloom.operators.harmonize import needs_string_cast
from waveloom.operators.selection import select_glob


def _wave_sql_literal(wave: int | None) -> str:
    return f"int({'null' if wave is None else wave})"


def _cast_to_strings(df: DataFrame, names: Iterable[str]) -> DataFrame:
    string_cols = {
        name: format_as_string(col(name), df.schema[name].dataType) for name in names
    }
    return df.withColumns(string_cols) if string_cols else df


def wave_columns(names: Iterable[str]) -> dict[str, dict[int | None, str]]:
    """Index column names by feature and wave. Raise ``RequestError`` if two columns share a feature and wave."""
    columns: dict[str, dict[int | None, str]] = defaultdict(dict)
    for name in names:
        wave, feature = parse_wide_name(name)
        if wave in columns[feature]:
            raise RequestError(
                f"{columns[feature][wave]} and {name} collide: both are {feature} in wave {wave}"
            )
        columns[feature][wave] = name
    return dict(columns)


def feature_columns(wide: DataFrame, feature: str) -> dict[int, str]:
    """Return a mapping from wave to column name for ``feature``, sorted by wave."""
    columns = wave_columns(
        name for name in wide.columns if parse_wide_name(name).feature == feature
    )
    if not columns or None in columns[feature]:
        raise RequestError(f"{feature} is not a feature with a column per wave")
    return dict(sorted(columns[feature].items()))


def shift_feature(
    wide: DataFrame, feature: str, offset: int, output_feature: str
) -> DataFrame:
    """Add ``output_feature``, holding the value of ``feature`` from ``offset`` waves later (earlier if negative).

    A wide row contains all of a person's waves, so this acts as a ``lead`` or ``lag`` window without the shuffle.
    """
    columns = feature_columns(wide, feature)
    source_cols = {
        wave: columns[wave + offset] for wave in columns if wave + offset in columns
    }
    return wide.withColumns(
        {
            format_wide_name(output_feature, wave): col(name)
            for wave, name in source_cols.items()
        }
    )


def wide_to_long(
    wide: DataFrame, ids: Sequence[str], patterns: Sequence[str]
) -> DataFrame:
    """Reshape to one row per input row and wave, with the ``ids`` repeated and a column for each matched feature.

    Every wave in a matched column name produces a row, even if all its values are missing; names without digits map
    to a row with a null wave. Types are preserved, except that features with incompatible types across waves are cast
    to string. Rows are exploded within their partition, so there is no shuffle and only the matched columns are read.
    """
    matched_df = select_glob(wide, ids, patterns)
    feature_cols = wave_columns(matched_df.columns[len(ids) :])
    types = {field.name: field.dataType for field in matched_df.schema}
    mixed_type_groups = (
        cols.values()
        for cols in feature_cols.values()
        if needs_string_cast([types[name] for name in cols.values()])
    )
    waves = sorted(
        {wave for cols in feature_cols.values() for wave in cols},
        key=lambda wave: (wave is None, wave),
    )

    def build_row_sql(wave: int | None) -> str:
        values = {
            feature: quote_identifier(cols[wave]) if wave in cols else "null"
            for feature, cols in feature_cols.items()
        }
        return build_struct_sql({"wave": _wave_sql_literal(wave), **values})

    inline_expr = expr(f"inline(array({', '.join(map(build_row_sql, waves))}))")
    return _cast_to_strings(
        matched_df, (name for names in mixed_type_groups for name in names)
    ).select(*ids, inline_expr)


def unpivot_variables(
    wide: DataFrame, ids: Sequence[str], patterns: Sequence[str]
) -> DataFrame:
    """Unpivot the matched columns into rows of ``variable``, ``wave``, ``feature`` and ``value``, keeping nulls.

    Values are cast to string if the column types are incompatible. Column names are parsed once, not once per row.
    """
    matched_df = select_glob(wide, ids, patterns)
    fields = matched_df.schema.fields[len(ids) :]
    names = [field.name for field in fields]

    def build_row_sql(name: str) -> str:
        wave, feature = parse_wide_name(name)
        metadata = {
            "variable": quote_text(name),
            "wave": _wave_sql_literal(wave),
            "feature": quote_text(feature),
        }
        return build_struct_sql({**metadata, "value": quote_identifier(name)})

    values_df = (
        _cast_to_strings(matched_df, names)
        if needs_string_cast([field.dataType for field in fields])
        else matched_df
    )
    return values_df.select(
        *ids, expr(f"inline(array({', '.join(map(build_row_sql, names))}))")
    )


def pivot_features(
    long_df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    order_by: str = "value",
) -> DataFrame:
    """Pivot rows of ``feature`` and ``value`` into one row per key with a column per feature.

    Each feature independently takes the non-null value with the lowest ``order_by``. This uses a single
    aggregation, whereas ``DataFrame.pivot`` uses two.
    """
    has_value = isnotnull("value")
    feature_col = col("feature")
    order_col = col(order_by)
    return long_df.groupBy(*keys).agg(
        *(
            min_by("value", when(has_value & (feature_col == name), order_col)).alias(
                name
            )
            for name in features
        )
    )


def long_to_wide(
    panel_df: DataFrame,
    ids: Sequence[str],
    features: Sequence[str],
    waves: Sequence[int],
    agg_fn: Callable[[Column], Column] = F.min,
) -> DataFrame:
    """Pivot to one row per ID with a column per feature and wave. ``agg_fn`` aggregates multiple rows in a wave."""
    wave_conditions = {wave: col("wave") == wave for wave in waves}
    return panel_df.groupBy(*ids).agg(
        *(
            agg_fn(when(wave_conditions[wave], col(feature))).alias(
                format_wide_name(feature, wave)
            )
            for feature in features
            for wave in waves
        )
    )
