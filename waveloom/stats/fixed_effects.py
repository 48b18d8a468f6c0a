"""Least squares with two-way (person and wave) fixed effects."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    get,
    isnotnull,
    size,
    when,
)

from waveloom.runtime.bounded import collect_metadata, create_metadata_df


def _connected_waves(start: int, adjacency: np.ndarray) -> np.ndarray:
    """Return a mask of the connected component of wave index ``start``. Waves are adjacent if they share a person."""
    connected = np.arange(len(adjacency)) == start
    for _ in adjacency:
        connected |= adjacency[connected].any(axis=0)
    return connected


def _pair_sums(wide_df: DataFrame, outcomes: Sequence[Column]) -> DataFrame:
    """Aggregate the people observed in both waves of each pair. ``first`` and ``second`` index into ``outcomes``.

    ``people`` is their count and ``total`` the sum of their second-wave outcomes. ``overlap`` and ``mean_part`` are
    the same sums with each person weighted by 1 / their wave count. People are pre-aggregated by response pattern.
    """
    names = [f"outcome_{i}" for i in range(len(outcomes))]
    patterns_df = (
        wide_df.select(*(outcome.alias(name) for outcome, name in zip(outcomes, names)))
        .groupBy(
            array(*(when(isnotnull(name), i) for i, name in enumerate(names))).alias(
                "seen"
            )
        )
        .agg(count("*").alias("people"), array(*map(F.sum, names)).alias("totals"))
        .withColumn("seen", array_compact("seen"))
    )
    total = get("totals", "second")
    wave_count = size("seen")
    return (
        patterns_df.withColumn("first", explode("seen"))
        .withColumn("second", explode("seen"))
        .groupBy("first", "second")
        .agg(
            F.sum("people").alias("people"),
            F.sum(total).alias("total"),
            F.sum(col("people") / wave_count).alias("overlap"),
            F.sum(total / wave_count).alias("mean_part"),
        )
    )


def fit_wave_effects(wide_df: DataFrame, outcomes: Mapping[int, Column]) -> DataFrame:
    """Fit ``outcome = person effect + wave effect``, given one row per person and a nullable outcome per wave.

    Returns ``wave``, ``observations`` and ``effect`` for each wave with observations. The first is the reference wave,
    with effect 0. The effect is null for waves not connected to it, directly or transitively, by shared people.

    Demeaning within each person removes the person effects exactly. A single aggregation then gives the normal
    equations, with one unknown per wave, so there is no iteration and person-level rows are never shuffled.
    """
    waves = sorted(outcomes)
    counts, totals, overlap, weighted_totals = sums = np.zeros(
        (4, len(waves), len(waves))
    )
    pairs_df = _pair_sums(wide_df, [outcomes[wave] for wave in waves])
    for i, j, *values in collect_metadata(pairs_df, "pairs of waves"):
        sums[:, i, j] = values
    observations = counts.diagonal()
    demeaned_totals = totals.diagonal() - weighted_totals.sum(axis=1)

    effects: dict[int, float] = {}
    if observations.any():
        i, *others = np.flatnonzero(
            _connected_waves(np.flatnonzero(observations)[0], overlap > 0)
        )
        normal_matrix = (np.diag(observations) - overlap)[np.ix_(others, others)]
        effects = {
            i: 0.0,
            **dict(
                zip(others, np.linalg.solve(normal_matrix, demeaned_totals[others]))
            ),
        }
    return create_metadata_df(
        wide_df.sparkSession,
        [
            {
                "wave": wave,
                "observations": int(observations[wave_idx]),
                "effect": effects.get(wave_idx),
            }
            for wave_idx, wave in enumerate(waves)
            if observations[wave_idx]
        ],
        "wave int, observations bigint, effect double",
    )
