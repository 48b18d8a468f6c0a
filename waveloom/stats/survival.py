"""Life tables for left-truncated, right-censored survival data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, product, sequence, when


def fit_kaplan_meier(spells_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the Kaplan-Meier table from spells with integer ``entry_age`` and ``exit_age`` and a ``died`` flag.

    A spell is at risk at each age in ``(entry_age, exit_age]`` and is excluded if either bound is null.
    Returns ``at_risk``, ``deaths``, ``hazard`` and cumulative ``survival`` for each group and ``age`` with a
    non-empty risk set. Identical spells are aggregated before exploding by age, so later stages do not grow with
    the number of people.
    """
    entry_age = col("entry_age")
    exit_age = col("exit_age")
    spell_count = col("count")
    is_death = col("died") & (col("age") == exit_age)
    window = (
        Window.partitionBy(*group_cols)
        .orderBy("age")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        spells_df.groupBy(*group_cols, entry_age, exit_age, "died")
        .count()
        .withColumn(
            "age",
            explode(when(exit_age > entry_age, sequence(entry_age + 1, exit_age))),
        )
        .groupBy(*group_cols, "age")
        .agg(
            F.sum(spell_count).alias("at_risk"),
            F.sum(when(is_death, spell_count).otherwise(0)).alias("deaths"),
        )
        .withColumn("hazard", col("deaths") / col("at_risk"))
        .withColumn("survival", product(1 - col("hazard")).over(window))
    )
