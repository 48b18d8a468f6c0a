"""Deduplicate household files to one row per household and join that row to the household's members."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, struct, when

from waveloom.operators.joins import join_sections
from waveloom.operators.outer_join import SkewedKeys, find_skewed_keys
from waveloom.study import COVER_SHEET_FIRST

# Put the most selective key first, because Spark's sort starts by comparing a prefix of the first key.
HOUSEHOLD_KEYS = ("hhid", "wave")


def first_line_by_priority(
    priority: Sequence[str], columns: Sequence[str], condition: Column | None = None
) -> Column:
    """Build an aggregate that selects the first row ordered by ``priority`` (nulls last), then by ``columns``.

    ``min`` is partially aggregated before the shuffle and buffers one row per group, so it is cheap for households
    of any size. It also supports streaming. The result is a struct containing the priority columns and ``columns``.
    If ``condition`` is given, only rows that satisfy it are considered.
    """
    sort_keys = [
        sort_key
        for name in priority
        for sort_key in (isnull(name).alias(f"_no_{name}"), name)
    ]
    row_struct = struct(*sort_keys, *(name for name in columns if name not in priority))
    return F.min(row_struct if condition is None else when(condition, row_struct))


def household_representative(
    df: DataFrame,
    keys: Sequence[str] = HOUSEHOLD_KEYS,
    priority: Sequence[str] = COVER_SHEET_FIRST,
    ordinal: str | None = "record_id",
) -> DataFrame:
    """Select one row per household, never mixing values from different rows. Null keys are treated as equal.

    Ties on ``priority`` are broken by the lowest ``ordinal``, the row's position in its file. Without an ordinal,
    the remaining columns break ties, so the result is still deterministic.
    """
    value_cols = [name for name in df.columns if name not in keys]
    tiebreak_cols = (
        list(dict.fromkeys([ordinal, *value_cols])) if ordinal else value_cols
    )
    deduplicated = df.groupBy(*keys).agg(
        first_line_by_priority(priority, tiebreak_cols).alias("_line")
    )
    return deduplicated.select(
        *(name if name in keys else f"_line.`{name}`" for name in df.columns)
    )


def attach_household(
    people: DataFrame,
    households: DataFrame,
    keys: Sequence[str] = HOUSEHOLD_KEYS,
    skewed_keys: SkewedKeys = None,
) -> DataFrame:
    """Full-outer-join each household's single row to all its members.

    Unmatched people and households are both kept. Shared columns are coalesced, preferring the person's value.
    Members of the households in ``skewed_keys`` are distributed across tasks.
    """
    return join_sections(
        [people, households],
        keys,
        find_skewed_keys(people, keys) if skewed_keys is None else skewed_keys,
    )
