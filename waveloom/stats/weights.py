"""Scale, rake and apply survey weights. Inputs are long-format panels with a ``wave`` column."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_set,
    count,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from waveloom.functions.values import deterministic_uniform
from waveloom.runtime.bounded import (
    collect_metadata,
    materialize_lookup,
    create_metadata_lookup,
)


def with_wave_totals(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Add per-wave aggregates to each row. Uses a join because a window would process a whole wave in one task."""
    wave_totals_df = df.groupBy("wave").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return df.join(materialize_lookup(wave_totals_df), "wave")


def scale_weights(
    df: DataFrame, weight_col: str, populations_df: DataFrame
) -> DataFrame:
    """Add ``scaled_weight``, which sums to each wave's ``population`` and is null if the population is missing."""
    sums_df = (
        df.groupBy("wave")
        .agg(F.sum(weight_col).alias("weight_sum"))
        .join(populations_df, "wave", "left")
    )
    scaled_weight = (
        col(weight_col).cast("double") * col("population") / col("weight_sum")
    )
    return df.join(materialize_lookup(sums_df), "wave").select(
        *df.columns, scaled_weight.alias("scaled_weight")
    )


def weighted_means(
    df: DataFrame, value_col: str, weight_col: str, cluster_col: str
) -> DataFrame:
    """Return ``rows``, ``clusters``, ``weight_sum``, the weighted ``mean`` and its ``std_error`` for each wave.

    The standard error uses Taylor linearisation of a ratio estimator, with clusters as the sampling units. It is
    null for a wave with a single cluster.
    """
    weights = col(weight_col).cast("double")
    values = col(value_col)
    with_mean_df = with_wave_totals(
        df, weight_sum=F.sum(weights), mean=F.sum(weights * values) / F.sum(weights)
    )
    wave_cols = ["wave", "weight_sum", "mean"]
    clusters_df = with_mean_df.groupBy(*wave_cols, cluster_col).agg(
        count("*").alias("rows"),
        (F.sum(weights * (values - col("mean"))) / col("weight_sum")).alias("score"),
    )
    cluster_count = count("*")
    return clusters_df.groupBy(wave_cols).agg(
        F.sum("rows").alias("rows"),
        cluster_count.alias("clusters"),
        sqrt(
            try_divide(cluster_count, cluster_count - 1) * F.sum(col("score") ** 2)
        ).alias("std_error"),
    )


def sample_by_weight(
    df: DataFrame, weight_col: str, keys: Sequence[str], rate: float, seed: int
) -> DataFrame:
    """Add an inclusion ``probability``, proportional to the row's weight within its wave, and a ``chosen`` flag.

    Rows are sampled independently using a hash of the seed and their ``keys``, so the sample is deterministic
    across retries and repartitioning.
    """
    probability = least(
        lit(1.0), rate * col("candidates") * col(weight_col) / col("weight_sum")
    )
    return with_wave_totals(
        df, candidates=count("*"), weight_sum=F.sum(weight_col)
    ).select(
        *df.columns,
        probability.alias("probability"),
        (deterministic_uniform(seed, *keys) < probability).alias("chosen"),
    )


def with_band(
    df: DataFrame, value_col: str, totals_df: DataFrame, margin: str
) -> DataFrame:
    """Bin ``value_col`` into a column named ``margin``.

    Each row gets the highest category of that margin in its wave that does not exceed its value.
    """
    bands_df = (
        totals_df.where(col("margin") == margin)
        .groupBy("wave")
        .agg(collect_set("category").alias("_bands"))
    )
    band = array_max(
        F.filter("_bands", lambda lower_bound: lower_bound <= col(value_col))
    )
    return (
        df.join(materialize_lookup(bands_df), "wave", "left")
        .withColumn(margin, band)
        .drop("_bands")
    )


def rake_weights(
    df: DataFrame,
    weight_col: str,
    margins: Sequence[str],
    totals_df: DataFrame,
    passes: int,
) -> DataFrame:
    """Add ``raked_weight`` by iterative proportional fitting of each wave to the control totals in ``totals_df``.

    Each name in ``margins`` is both an integer column of ``df`` and a margin in ``totals_df``. Rows whose category
    has no control total are dropped. All rows in a cell (a combination of categories) share one factor, so weights
    are summed once per cell, the passes run on those sums, and the factors are joined back. This takes two scans
    regardless of the number of passes.
    """
    keys = ["wave", *margins]
    sums_df = df.groupBy(keys).agg(F.sum(weight_col).alias("_weight"))
    for margin in margins:
        margin_totals_df = totals_df.where(col("margin") == margin).select(
            "wave", "category", "population"
        )
        sums_df = sums_df.join(
            margin_totals_df.toDF("wave", margin, f"_{margin}"), ["wave", margin]
        )
    cells = pd.DataFrame(
        collect_metadata(sums_df, "combinations of categories"), columns=sums_df.columns
    )

    factors = pd.Series(np.ones(len(cells)))
    for _ in range(passes):
        for margin in margins:
            current_totals = (
                (cells["_weight"] * factors)
                .groupby([cells["wave"], cells[margin]])
                .transform("sum")
            )
            factors *= cells[f"_{margin}"] / current_totals

    schema = ", ".join([*(f"{name} int" for name in keys), "_factor double"])
    factors_df = create_metadata_lookup(
        df.sparkSession, cells[keys].assign(_factor=factors).to_dict("records"), schema
    )
    return df.join(factors_df, keys).select(
        *df.columns, (col(weight_col) * col("_factor")).alias("raked_weight")
    )


def adjust_for_nonresponse(
    df: DataFrame, weight_col: str, responded: Column, class_cols: Sequence[str]
) -> DataFrame:
    """Return respondents with their weighting class's weighted ``response_rate`` and their ``adjusted_weight``.

    Nonrespondent weight is redistributed to respondents in the same wave and class. A class with no respondents
    falls back to the nearest coarser class that has some, found by dropping ``class_cols`` from last to first, which
    lowers those respondents' response rate. This preserves the total weight of every wave with at least one
    respondent. Null is treated as a separate class.
    """
    classified_df = df.withColumn("_class", struct("wave", *class_cols))
    sums_df = classified_df.groupBy("_class").agg(
        F.sum(weight_col).alias("eligible"),
        F.sum(when(responded, col(weight_col))).alias("responding"),
    )
    sums_df = sums_df.repartition("_class.wave").withColumns(
        {"factor": lit(0.0), "unclaimed": col("eligible")}
    )
    for depth in range(len(class_cols), -1, -1):
        class_window = Window.partitionBy(
            *(f"_class.{name}" for name in ("wave", *class_cols[:depth]))
        )
        increment = try_divide(
            F.sum("unclaimed").over(class_window),
            F.sum("responding").over(class_window),
        )
        unallocated = when(increment.isNull(), col("unclaimed")).otherwise(0.0)
        sums_df = sums_df.withColumns(
            {"factor": col("factor") + zeroifnull(increment), "unclaimed": unallocated}
        )
    rates_df = sums_df.select(
        "_class", try_divide(lit(1), "factor").alias("response_rate")
    )
    return (
        classified_df.where(responded)
        .join(materialize_lookup(rates_df), "_class")
        .select(
            *df.columns,
            "response_rate",
            (col(weight_col) / col("response_rate")).alias("adjusted_weight"),
        )
    )
