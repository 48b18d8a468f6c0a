"""Scalar expressions for null handling, string formatting, value labels and lookups."""

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    from_json,
    isnan,
    lit,
    shiftrightunsigned,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, DoubleType, FloatType

from waveloom.functions.cells import plain_decimal


def nan_to_null(value: Column, data_type: DataType) -> Column:
    """Replace NaN with null, since ``count`` and comparisons treat NaN as a non-missing value."""
    return (
        when(~isnan(value), value)
        if isinstance(data_type, FloatType | DoubleType)
        else value
    )


def format_as_string(value: Column, data_type: DataType) -> Column:
    """Format a value as a human-readable string: ``9`` rather than ``9.0``, and dates as ``YYYY-MM-DD``."""
    if isinstance(data_type, FloatType):
        # Cast via string, because a direct float-to-double cast introduces spurious digits.
        return plain_decimal(value.cast("string").cast("double"))
    return (
        plain_decimal(value)
        if isinstance(data_type, DoubleType)
        else value.cast("string")
    )


def map_lookup(key: Column, mapping: Mapping[Any, Any], value_type: str) -> Column:
    """Look up a string or integer key in a small constant ``mapping``, returning null if it is not found."""
    map_col = from_json(lit(json.dumps(mapping)), f"map<string, {value_type}>")
    return try_element_at(map_col, key.cast("string"))


def apply_value_label(
    code: Column, data_type: DataType, labels: Mapping[int, str]
) -> Column:
    """Return the value label for a code, falling back to the code as a string."""
    code_str = format_as_string(code, data_type)
    return coalesce(map_lookup(code_str, labels, "string"), code_str)


def deterministic_uniform(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and row keys to a uniform value in [0, 1) that is stable across retries and row ordering."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(1 << 53)
