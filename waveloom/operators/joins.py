"""Combine survey sections and panels with full outer joins."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, struct
from pyspark.sql.types import DataType

from waveloom.operators.harmonize import coalesce_values
from waveloom.operators.outer_join import SkewedKeys, full_outer_join, side_column
from waveloom.study import ID_FIELDS

PANEL_KEYS = ("hhidpn", "wave")


def _columns_by_name(
    dfs: Sequence[DataFrame],
) -> dict[str, dict[int, tuple[Column, DataType]]]:
    """Map each column name, in first-seen order, to its post-join column and data type on each side that has it."""
    columns: dict[str, dict[int, tuple[Column, DataType]]] = defaultdict(dict)
    for side, df in enumerate(dfs):
        for field in df.schema:
            columns[field.name][side] = (
                col(f"{side_column(side)}.`{field.name}`"),
                field.dataType,
            )
    return columns


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a DataFrame whose size scales with the number of people.

    Spark estimates a reshaped table's size assuming one output row per input row, so it could broadcast a large one.
    """
    return df.hint("merge")


def join_sections(
    sections: Sequence[DataFrame],
    keys: Sequence[str] = ID_FIELDS,
    crowded: SkewedKeys = None,
) -> DataFrame:
    """Full-outer-join the sections of one survey. Shared columns take the first non-null value."""
    return full_outer_join(sections, keys, crowded).select(
        *(
            (
                name
                if name in keys
                else coalesce_values(list(candidates.values())).alias(name)
            )
            for name, candidates in _columns_by_name(sections).items()
        )
    )


def join_panels(
    panels: Mapping[str, DataFrame],
    keys: Sequence[str] = PANEL_KEYS,
    shared_cols: Sequence[str] = ID_FIELDS,
    flags: bool = False,
    null_safe: bool = False,
    crowded: SkewedKeys = None,
) -> DataFrame:
    """Full-outer-join ``panels``, a mapping from source name to panel.

    Columns in ``shared_cols`` take the first non-null value. Other overlapping columns are kept for each source with
    a ``_NAME`` suffix. ``flags`` adds ``in_NAME`` columns indicating which panels contain the row. Null keys never
    match unless ``null_safe`` is set. Pass known skewed keys as ``crowded`` to skip the scan that detects them.
    """
    sources, dfs = list(panels), list(panels.values())
    if null_safe:
        # Wrap the keys in a struct: the struct itself is never null, and its null fields compare as equal.
        keyed_dfs = [df.withColumn("_keys", struct(*keys)).drop(*keys) for df in dfs]
        joined = full_outer_join(keyed_dfs, ["_keys"], crowded).select(
            "_keys.*", *map(side_column, range(len(dfs)))
        )
    else:
        joined = full_outer_join(dfs, keys, crowded)

    output_cols: list[Column | str] = []
    for name, candidates in _columns_by_name(dfs).items():
        if name in keys:
            output_cols.append(name)
        elif name in shared_cols or len(candidates) == 1:
            output_cols.append(coalesce_values(list(candidates.values())).alias(name))
        else:
            output_cols += [
                value.alias(f"{name}_{sources[side]}")
                for side, (value, _) in candidates.items()
            ]
    if flags:
        output_cols += [
            isnotnull(side_column(side)).alias(f"in_{source}")
            for side, source in enumerate(sources)
        ]
    return joined.select(output_cols)
