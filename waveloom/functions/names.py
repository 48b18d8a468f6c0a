"""Parse and format wide column names, which encode the wave: ``r10agey_b`` is feature ``ragey_b`` in wave 10."""

import re
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, regexp_substr

_WAVE = "[0-9]{1,2}"
_DIGITS = "[0-9]+"


class WideName(NamedTuple):
    wave: int | None
    feature: str


def parse_wide_name(name: str) -> WideName:
    """Split a column name into its wave (first one or two digits, if any) and feature (name with all digits removed)."""
    wave_match = re.search(_WAVE, name)
    return WideName(
        int(wave_match.group()) if wave_match else None, re.sub(_DIGITS, "", name)
    )


def format_wide_name(feature: str, wave: int) -> str:
    """Build a wide column name by inserting the wave after the feature's first letter."""
    return f"{feature[0]}{wave}{feature[1:]}"


def split_variable_name(name: Column) -> tuple[Column, Column]:
    """Split a column of variable names into ``wave`` and ``feature`` columns, like :func:`parse_wide_name`."""
    return (
        regexp_substr(name, lit(_WAVE)).cast("int").alias("wave"),
        regexp_replace(name, _DIGITS, "").alias("feature"),
    )
