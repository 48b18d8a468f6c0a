"""Exact running totals and ranks within groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, spark_partition_id, struct

from waveloom.runtime.bounded import materialize_lookup
from waveloom.runtime.storage import stage


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add a cumulative sum (``running_NAME``) and a group total (``total_NAME``) for each non-null measure.

    A window over the group would send an entire wave through one task. Instead, rows are range-partitioned by
    ``group_by`` and ``order_by`` and summed in order within each partition, and only the subtotals are combined across
    the group. The partitioned rows are materialized because recomputing them could change the partition boundaries.
    Ties stay in one partition, so pre-aggregate frequent sort keys.
    """
    partitioned_df = df.repartitionByRange(*group_by, *order_by)
    staged_df = stage(
        partitioned_df.withColumn("_slice", spark_partition_id()), "slices"
    )
    join_key = struct(*group_by, "_slice").alias("_key")

    group_window = Window.partitionBy(*group_by)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        staged_df.groupBy(*group_by, "_slice")
        .agg(*(F.sum(measure).alias(f"_{name}") for name, measure in measures.items()))
        .select(
            join_key,
            *(
                F.sum(f"_{name}").over(preceding_window).alias(f"_before_{name}")
                for name in measures
            ),
            *(
                F.sum(f"_{name}").over(group_window).alias(f"total_{name}")
                for name in measures
            ),
        )
    )

    running_window = (
        Window.partitionBy("_slice", *group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sum_cols = []
    for name, measure in measures.items():
        running_total = coalesce(f"_before_{name}", lit(0)) + F.sum(measure).over(
            running_window
        )
        sum_cols += [running_total.alias(f"running_{name}"), f"total_{name}"]
    return (
        staged_df.select("*", join_key)
        .join(materialize_lookup(offsets_df), "_key")
        .select(*df.columns, *sum_cols)
    )


def with_rank(df: DataFrame, group_by: str, order_by: Sequence[str]) -> DataFrame:
    """Add each row's 1-based ``rank`` within its group, ordered by ``order_by``, and the ``group_size``."""
    ranked_df = with_running_totals(df, [group_by], order_by, {"rows": lit(1)})
    return ranked_df.withColumnsRenamed(
        {"running_rows": "rank", "total_rows": "group_size"}
    )
