"""Single-shuffle, multi-way full outer join that distributes skewed keys across tasks.

Spark's built-in full outer join is a poor fit for panels. Chained joins reshuffle after every step, adaptive execution
never splits their skewed partitions, and the rows for each key are buffered in memory. This module unions the join
sides, groups by key once, and computes the Cartesian product within each group.

Rows are counted per key first to bound group size. A *skewed* key, one whose output would exceed
``spark.waveloom.maxGroupRows``, is partitioned into a grid with one axis per side. Each row is hashed to one bucket on
its own axis and replicated along the others, so every combination of rows occurs in exactly one cell (Afrati and
Ullman, "Optimizing joins in a map-reduce environment", 2010). No rows are dropped, and the result matches that of
standard joins. Only rows with skewed keys incur this overhead.
"""

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    ceil,
    col,
    collect_list,
    count,
    explode_outer,
    get,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from waveloom.runtime.bounded import materialize_lookup
from waveloom.runtime.storage import stage

MAX_GROUP_ROWS_SETTING = "spark.waveloom.maxGroupRows"
# A task holds up to 128 groups in memory before falling back to sort-based aggregation.
DEFAULT_MAX_GROUP_ROWS = 20_000

SIDE_COLUMN = "_side"
SALT_COLUMN = "_spread"

# Caller-supplied skew hint: a DataFrame of skewed keys (on some or all key columns), False if there is no skew,
# or True if most rows have a skewed key. None detects skewed keys with an initial pass over all sides.
SkewedKeys = DataFrame | bool | None


def side_column(side: int) -> str:
    """Return the name of a side's struct column, which is null after a join where that side has no matching row."""
    return f"_side_{side}"


def max_group_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def pack(columns: Sequence[str]) -> Column:
    """Pack columns into a struct, using a placeholder if there are none because Parquet cannot store empty structs."""
    return struct(*columns) if columns else struct(lit(True).alias("present"))


def _any_null(keys: Sequence[str]) -> Column:
    return reduce(operator.or_, map(isnull, keys))


def salt_null_keys(df: DataFrame, keys: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Add :data:`SALT_COLUMN`, an extra join key that distributes null-key rows by the hash of ``by``.

    Null keys never match, so salting them is safe and prevents them from all being shuffled to the same task.
    """
    return df.withColumn(SALT_COLUMN, when(_any_null(keys), xxhash64(*by)).otherwise(0))


def _with_group_keys(
    stacked_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Add a grouping key that separates null-key rows by side, since ``groupBy`` treats nulls as equal."""
    return stacked_df.withColumn("_alone", when(_any_null(keys), col(SIDE_COLUMN))), [
        *keys,
        "_alone",
    ]


def _count_rows_per_key(
    stacked_df: DataFrame, keys: Sequence[str], num_sides: int
) -> DataFrame:
    """Return each key's row count per side (``sizes``) and its output row count (``joined_rows``)."""
    stacked_df, group_keys = _with_group_keys(stacked_df, keys)
    count_exprs = [f"count_if({SIDE_COLUMN} = {side})" for side in range(num_sides)]
    return stacked_df.groupBy(group_keys).agg(
        F.expr(f"array({', '.join(count_exprs)})").alias("sizes"),
        F.expr(" * ".join(f"greatest({expr}, 1d)" for expr in count_exprs)).alias(
            "joined_rows"
        ),
    )


def _filter_oversized_groups(sizes_df: DataFrame) -> DataFrame:
    return sizes_df.filter(col("joined_rows") > max_group_rows(sizes_df.sparkSession))


def find_skewed_groups(
    stacked_df: DataFrame, keys: Sequence[str], num_sides: int, group_by: Sequence[str]
) -> DataFrame:
    """Return the values of ``group_by``, a subset of the key columns, whose total join output exceeds the row limit."""
    sizes_df = (
        _count_rows_per_key(stacked_df, keys, num_sides)
        .groupBy(*group_by)
        .agg(F.sum("joined_rows").alias("joined_rows"))
    )
    return _filter_oversized_groups(sizes_df).select(*group_by)


def find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that are skewed when ``df`` is joined to tables with unique keys."""
    return _filter_oversized_groups(
        df.groupBy(*keys).agg(count("*").alias("joined_rows"))
    ).select(*keys)


def filter_by_keys(df: DataFrame, keys_df: DataFrame, how: str = "semi") -> DataFrame:
    """Filter ``df`` with a null-safe ``semi`` or ``anti`` join on all columns of ``keys_df``."""
    lookup_df = keys_df.toDF(*(f"_wanted_{name}" for name in keys_df.columns))
    return df.join(
        lookup_df,
        [col(name).eqNullSafe(col(f"_wanted_{name}")) for name in keys_df.columns],
        how,
    )


def join_with_skew_isolation(
    dfs: Sequence[DataFrame],
    skewed_keys: DataFrame,
    join_fn: Callable[[Sequence[DataFrame], bool], DataFrame],
) -> DataFrame:
    """Run ``join_fn(dfs, is_skewed)`` separately on rows with skewed keys, if any, and the rest, then union them."""
    lookup_df = materialize_lookup(skewed_keys)
    if lookup_df.isEmpty():
        return join_fn(dfs, False)
    non_skewed_df = join_fn(
        [filter_by_keys(df, lookup_df, "anti") for df in dfs], False
    )
    return non_skewed_df.unionByName(
        join_fn([filter_by_keys(df, lookup_df) for df in dfs], True)
    )


def _cell(side: int) -> str:
    return f"_cell_{side}"


def _max_rows_per_slice(sizes: Column, num_sides: int, limit: int) -> Column:
    """Return the maximum rows per side for a grid cell to produce about ``limit`` output rows.

    Splitting an axis replicates all other sides, so small sides stay whole and large ones share the remaining budget
    evenly.
    """
    sorted_sizes = array_sort(sizes)

    def get_remaining_budget(budget: Column, index: Column) -> Column:
        return budget / least(
            greatest(get(sorted_sizes, index), lit(1)),
            F.pow(budget, 1 / (num_sides - index)),
        )

    return aggregate(
        lit(list(range(num_sides - 1))), lit(float(limit)), get_remaining_budget
    )


def _assign_grid_cells(
    stacked_df: DataFrame, keys: Sequence[str], num_sides: int
) -> DataFrame:
    """Assign rows with skewed keys to grid cells. The cell coordinate is null on any axis that is not split."""
    # Duplicate rows need a generated ID to distinguish them, and it must be materialized to be stable across retries.
    indexed_df = stage(
        stacked_df.withColumn("_row_id", monotonically_increasing_id()), "join"
    )
    limit = max_group_rows(stacked_df.sparkSession)
    rows_per_bucket = _max_rows_per_slice(col("sizes"), num_sides, limit)
    df, group_keys = _with_group_keys(indexed_df, keys)
    grids_df = _filter_oversized_groups(
        _count_rows_per_key(indexed_df, keys, num_sides)
    ).select(
        struct(*group_keys).alias("_key"),
        transform("sizes", lambda size: ceil(size / rows_per_bucket)).alias("_slices"),
    )
    df = df.withColumn("_key", struct(*group_keys)).join(
        materialize_lookup(grids_df), "_key", "left"
    )
    for side in range(num_sides):
        num_buckets = get("_slices", side)
        row_bucket = array(pmod(xxhash64("_row_id"), num_buckets))
        coordinates = when(col(SIDE_COLUMN) == side, row_bucket).otherwise(
            sequence(lit(0), num_buckets - 1)
        )
        df = df.withColumn(
            _cell(side), explode_outer(when(num_buckets > 1, coordinates))
        )
    return df


def join_stacked(
    stacked_df: DataFrame, keys: Sequence[str], num_sides: int, is_skewed: bool
) -> DataFrame:
    """Join sides that are already unioned, where each row has the keys, :data:`SIDE_COLUMN`, and its side's struct.

    Returns the keys and one struct per side. The input must not contain skewed keys unless ``is_skewed`` is set.
    """
    struct_cols = [side_column(side) for side in range(num_sides)]
    if num_sides == 1:
        return stacked_df.select(*keys, *struct_cols)
    cell_cols = [_cell(side) for side in range(num_sides)] if is_skewed else []
    if is_skewed:
        stacked_df = _assign_grid_cells(stacked_df, keys, num_sides)
    keyed_df, group_keys = _with_group_keys(stacked_df, keys)
    # The collected lists are bounded: either no key is skewed, or skewed keys have been split into grid cells.
    grouped_df = keyed_df.groupBy(*group_keys, *cell_cols).agg(
        *(collect_list(name).alias(name) for name in struct_cols)
    )
    for cell_col, name in zip(cell_cols, struct_cols):
        # An empty bucket on a split axis does not mean the side is unmatched: its rows are in other cells.
        grouped_df = grouped_df.filter(isnull(cell_col) | (F.size(name) > 0))
    for name in struct_cols:
        grouped_df = grouped_df.withColumn(name, explode_outer(name))
    return grouped_df.select(*keys, *struct_cols)


def _union_sides(sides: Sequence[DataFrame]) -> DataFrame:
    tagged_dfs = (
        side.withColumn(SIDE_COLUMN, lit(index)) for index, side in enumerate(sides)
    )
    return reduce(
        lambda acc, side: acc.unionByName(side, allowMissingColumns=True), tagged_dfs
    )


def full_outer_join(
    dfs: Sequence[DataFrame], keys: Sequence[str], skewed_keys: SkewedKeys = None
) -> DataFrame:
    """Full outer join ``dfs``, returning the keys and one struct per input, named by :func:`side_column`.

    Duplicate keys produce a Cartesian product, and null keys never match.
    """
    struct_cols = [side_column(side) for side in range(len(dfs))]
    sides = [
        df.select(
            *keys,
            pack([name for name in df.columns if name not in keys]).alias(struct_col),
        )
        for df, struct_col in zip(dfs, struct_cols)
    ]
    if len(sides) == 1:
        return sides[0]
    join_keys = list(keys)
    if SALT_COLUMN not in keys:
        sides = [
            salt_null_keys(side, keys, [struct_col])
            for side, struct_col in zip(sides, struct_cols)
        ]
        join_keys.append(SALT_COLUMN)

    def join_sides(side_dfs: Sequence[DataFrame], is_skewed: bool) -> DataFrame:
        if len(side_dfs) == 2 and not is_skewed:
            # A built-in two-way join also needs only one shuffle, and it can reuse a side's existing partitioning.
            return (
                side_dfs[0]
                .join(side_dfs[1], join_keys, "full")
                .select(*keys, *struct_cols)
            )
        return join_stacked(
            _union_sides(side_dfs), join_keys, len(side_dfs), is_skewed
        ).select(*keys, *struct_cols)

    if isinstance(skewed_keys, bool):
        return join_sides(sides, skewed_keys)
    if skewed_keys is None:
        skewed_keys = _filter_oversized_groups(
            _count_rows_per_key(_union_sides(sides), join_keys, len(sides))
        ).select(*join_keys)
    return join_with_skew_isolation(sides, skewed_keys, join_sides)
