"""Compare two versions of a panel."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, max_by, struct, when

ADDED = "added"
REMOVED = "removed"
UNCHANGED = "unchanged"
INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"


def all_equal_null_safe(column_pairs: Iterable[tuple[str, str]]) -> Column:
    """Build a predicate that checks every column pair for null-safe equality."""
    return reduce(
        operator.and_,
        (col(left).eqNullSafe(col(right)) for left, right in column_pairs),
        lit(True),
    )


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the latest row for each key according to ``order_by``."""
    value_cols = [name for name in df.columns if name not in keys]
    return (
        df.groupBy(*keys)
        .agg(max_by(struct(*value_cols), struct(*order_by)).alias("_row"))
        .select(*keys, "_row.*")
    )


def compare_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the distinct rows of both versions with a leading ``change`` column: added, removed or unchanged."""
    combined = old_df.withColumn("_is_new", lit(False)).unionByName(
        new_df.withColumn("_is_new", lit(True))
    )
    change = (
        when(F.min("_is_new"), ADDED)
        .when(F.max("_is_new"), UNCHANGED)
        .otherwise(REMOVED)
    )
    return (
        combined.groupBy(old_df.columns)
        .agg(change.alias("change"))
        .select("change", *old_df.columns)
    )


def upsert_rows(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``source_df`` into ``target_df`` and add an ``action`` column. Both must be unique on ``keys``.

    Matched rows take all values from the source, including nulls. Target rows with no match are kept.
    """
    value_cols = [name for name in source_df.columns if name not in keys]
    old_df = target_df.select(*keys, struct(*value_cols).alias("_old"))
    new_df = source_df.select(*keys, struct(*value_cols).alias("_new"))
    action = (
        when(isnull("_old"), INSERTED)
        .when(isnull("_new"), KEPT)
        .when(
            all_equal_null_safe(
                (f"_old.{name}", f"_new.{name}") for name in value_cols
            ),
            UNCHANGED,
        )
        .otherwise(UPDATED)
    )
    merged = old_df.join(new_df, list(keys), "full").withColumn(
        "_row", coalesce("_new", "_old")
    )
    return merged.select(*keys, "_row.*", action.alias("action"))
