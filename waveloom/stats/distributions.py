"""Exact quantiles, inequality measures and distribution distances. Equal values are aggregated before sorting."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lag, try_divide, when

from waveloom.operators.ranking import with_running_totals
from waveloom.runtime.bounded import materialize_lookup
from waveloom.runtime.storage import stage


def weighted_distribution(
    df: DataFrame,
    value_col: str,
    weight_col: str,
    quantiles: Mapping[str, float],
    keys: Sequence[str] = ("wave",),
) -> DataFrame:
    """Return the ``rows`` count, the named weighted ``quantiles`` and the ``gini`` coefficient for each group.

    A quantile is the smallest value whose cumulative weight reaches that fraction of the total.
    """
    levels_df = df.groupBy(*keys, value_col).agg(
        count("*").alias("rows"), F.sum(weight_col).alias("weight")
    )
    value, weight, cumulative, total = map(
        col, (value_col, "weight", "running_weight", "total_weight")
    )
    below_minus_above = 2 * cumulative - weight - total
    return (
        with_running_totals(levels_df, keys, [value_col], {"weight": weight})
        .groupBy(*keys)
        .agg(
            F.sum("rows").alias("rows"),
            *(
                F.min(when(cumulative >= q * total, value)).alias(name)
                for name, q in quantiles.items()
            ),
            try_divide(
                F.sum(weight * value * below_minus_above / total), F.sum(weight * value)
            ).alias("gini"),
        )
    )


def distribution_shifts(
    df: DataFrame, series_col: str, period_col: str, value_col: str
) -> DataFrame:
    """Compare each period's distribution with that of the ``previous`` non-empty period in the same series.

    ``distance`` is the Kolmogorov-Smirnov statistic, the maximum difference between the two empirical CDFs: 0 if the
    distributions are identical and 1 if they do not overlap. ``rows`` and ``previous_rows`` are the sample sizes.
    """
    histogram_df = stage(
        df.groupBy(series_col, period_col, value_col).count(), "histogram"
    )
    series_window = Window.partitionBy(series_col).orderBy(period_col)
    # Each period is the later sample in one comparison and the earlier sample in the next.
    period_pairs_df = (
        histogram_df.select(series_col, period_col)
        .distinct()
        .select(
            series_col,
            col(period_col).alias("later"),
            lag(period_col).over(series_window).alias("previous"),
        )
        .dropna(subset="previous")
        .withColumn(period_col, explode(array("later", "previous")))
    )
    is_later = col(period_col) == col("later")
    paired_df = (
        histogram_df.join(materialize_lookup(period_pairs_df), [series_col, period_col])
        .groupBy(series_col, "later", "previous", value_col)
        .agg(
            F.sum(when(is_later, col("count")).otherwise(0)).alias("now"),
            F.sum(when(~is_later, col("count")).otherwise(0)).alias("then"),
        )
    )
    cdf_diff = col("running_now") / col("total_now") - col("running_then") / col(
        "total_then"
    )
    return (
        with_running_totals(
            paired_df,
            [series_col, "later"],
            [value_col],
            {"now": col("now"), "then": col("then")},
        )
        .groupBy(series_col, col("later").alias(period_col), "previous")
        .agg(
            F.sum("now").alias("rows"),
            F.sum("then").alias("previous_rows"),
            F.max(F.abs(cdf_diff)).alias("distance"),
        )
    )
