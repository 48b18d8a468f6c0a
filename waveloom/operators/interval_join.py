"""Join two DataFrames on a key and a maximum time difference, with handling for skewed keys."""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from waveloom.operators.outer_join import join_with_skew_isolation, max_group_rows
from waveloom.runtime.bounded import materialize_lookup
from waveloom.runtime.evaluation import task_count

_SIDES = (0, 1)
_PERIODS = ["_period_0", "_period_1"]
_SLICES = ["_slice_0", "_slice_1"]


def _time_ranges_per_key(sides: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Return the candidate pair count (``_pairs``) and each side's row count and time range for keys on both sides."""
    left, right = (
        df.select(*keys, "_time", lit(side).alias("_side"))
        for side, df in enumerate(sides)
    )

    def summarize_side(side: int) -> Column:
        time = when(col("_side") == side, col("_time"))
        return struct(
            count(time).alias("rows"),
            F.min(time).alias("first"),
            F.max(time).alias("last"),
        )

    stats = (
        left.union(right)
        .groupBy(*keys)
        .agg(*(summarize_side(side).alias(f"_extent_{side}") for side in _SIDES))
    )
    return stats.withColumn(
        "_pairs", expr("double(_extent_0.rows) * _extent_1.rows")
    ).filter("_pairs > 0")


def _replicate_to_grid_cells(
    sides: Sequence[DataFrame], keys: Sequence[str], gap_micros: int
) -> list[DataFrame]:
    """Replicate rows to bounded-size grid cells so that each pair at most ``gap_micros`` apart shares exactly one.

    Time is bucketed into periods one gap wide, and each period is paired only with itself and its neighbours. Rows
    too far from the other period's time range are filtered out. The rest are salted into a grid of slices.
    """
    spark = sides[0].sparkSession
    period = expr(f"(_time - pmod(_time, {gap_micros + 1})) div {gap_micros + 1}")
    neighbour_period = explode(sequence(period - 1, period + 1))
    bucketed_sides = [
        df.withColumn(_PERIODS[side], period).withColumn(
            _PERIODS[1 - side], neighbour_period
        )
        for side, df in enumerate(sides)
    ]
    stats = materialize_lookup(_time_ranges_per_key(bucketed_sides, [*keys, *_PERIODS]))
    rows_per_slice = math.isqrt(max_group_rows(spark)) or 1

    def salt_and_replicate(side: int, df: DataFrame) -> DataFrame:
        side_stats = col(f"_extent_{side}")
        other_stats = col(f"_extent_{1 - side}")
        return (
            df.join(stats, [*keys, *_PERIODS])
            .filter(
                col("_time").between(
                    other_stats["first"] - gap_micros, other_stats["last"] + gap_micros
                )
            )
            .select(
                *df.columns,
                pmod(
                    xxhash64(*df.columns), ceil(side_stats["rows"] / rows_per_slice)
                ).alias(_SLICES[side]),
                explode(
                    sequence(lit(0), ceil(other_stats["rows"] / rows_per_slice) - 1)
                ).alias(_SLICES[1 - side]),
            )
            # Set the partition count to prevent AQE coalescing: cells cost far more to join than their size suggests.
            .repartition(task_count(spark), *keys, *_PERIODS, *_SLICES)
        )

    return [salt_and_replicate(side, df) for side, df in enumerate(bucketed_sides)]


def join_within_interval(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_cols: tuple[str, str],
    max_gap: timedelta,
) -> DataFrame:
    """Inner-join on ``keys`` where the ``time_cols`` (``timestamp_ntz``) differ by at most ``max_gap``.

    The inputs must have no other columns in common and are scanned multiple times. Null keys and timestamps never
    match. Only keys with more pairs than ``spark.waveloom.maxGroupRows`` are bucketed by time and spread across tasks.
    """
    gap_micros = max_gap // timedelta(microseconds=1)
    output_cols = list(dict.fromkeys([*keys, *left.columns, *right.columns]))
    sides = [
        df.withColumn(
            "_time",
            expr(f"timestampdiff(microsecond, timestamp_ntz '1970-01-01', {time_col})"),
        )
        for df, time_col in zip((left, right), time_cols)
    ]

    def join_sides(dfs: Sequence[DataFrame], is_skewed: bool) -> DataFrame:
        left_df, right_df = (
            _replicate_to_grid_cells(dfs, keys, gap_micros) if is_skewed else dfs
        )
        join_keys = [*keys, *_PERIODS, *_SLICES] if is_skewed else list(keys)
        joined = left_df.join(
            right_df.withColumnRenamed("_time", "_other_time"), join_keys
        )
        return joined.filter(
            F.abs(col("_time") - col("_other_time")) <= gap_micros
        ).select(output_cols)

    skewed_keys = _time_ranges_per_key(sides, keys).filter(
        col("_pairs") > max_group_rows(left.sparkSession)
    )
    return join_with_skew_isolation(sides, skewed_keys.select(*keys), join_sides)
