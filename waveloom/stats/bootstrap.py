"""Standard errors of weighted medians using a stratified cluster bootstrap (Rao, Wu and Yue, 1992).

Each replicate samples n - 1 of a stratum's n clusters with replacement, then scales each cluster's weights in all
waves by its draw count times n / (n - 1). Weights in single-cluster strata are unchanged.

Replicate weights are never stored or shuffled. Clusters are grouped into blocks, and each block derives its draws
from the seed. Replicate medians are exact and need two passes over the blocks: the first finds a narrow bin around
each median, and the second resolves individual values only within that bin.
"""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    expr,
    first,
    isnull,
    lit,
    stddev,
    when,
    xxhash64,
)

from waveloom.errors import RequestError
from waveloom.operators.joins import disable_broadcast
from waveloom.operators.ranking import with_rank
from waveloom.runtime.bounded import collect_metadata, create_metadata_df
from waveloom.runtime.evaluation import task_count
from waveloom.runtime.storage import stage
from waveloom.stats.distributions import weighted_distribution

# Number of draws a task holds in memory at once: clusters per block times replicates.
DRAWS_PER_BLOCK = 2_000_000

# Quantiles used as bin edges. Bins halve in size towards the median, where large-sample replicates concentrate.
_BIN_QUANTILES = [
    0.5,
    *(0.5 + sign * 0.5**exponent for exponent in range(2, 20) for sign in (-1, 1)),
]

# Maps a wave's sorted values to fewer distinct sorted values, shared by all replicates or in one row per replicate.
Coarsening = Callable[[int, np.ndarray], np.ndarray]


def weight_factors(
    stratum_seed: int, clusters: int, block: int, block_size: int, replicates: int
) -> np.ndarray:
    """Return the weight multipliers for one block of a stratum, with a row per replicate and a column per cluster.

    The stratum's draws are split binomially between its two halves, recursively down to the block. Each split has
    its own seed, so all blocks under it see the same result and the stratum's draws sum to exactly n - 1.
    """
    if clusters == 1:
        return np.ones((replicates, 1))

    def count_clusters(start: int, end: int) -> int:
        return min(end * block_size, clusters) - start * block_size

    def make_rng(start: int, end: int) -> np.random.Generator:
        return np.random.default_rng([stratum_seed % 2**64, start, end])

    draws, start, end = np.full(replicates, clusters - 1), 0, -(-clusters // block_size)
    while end - start > 1:
        mid = (start + end) // 2
        left_draws = make_rng(start, end).binomial(
            draws, count_clusters(start, mid) / count_clusters(start, end)
        )
        draws, start, end = (
            (left_draws, start, mid) if block < mid else (draws - left_draws, mid, end)
        )
    size = count_clusters(start, end)
    return make_rng(start, end).multinomial(draws, np.full(size, 1 / size)) * (
        clusters / (clusters - 1)
    )


def _sum_weights_by_level(
    wave: int, levels: np.ndarray, weights: np.ndarray
) -> pd.DataFrame:
    """Sum each replicate's row of ``weights`` over runs of equal ``levels``."""
    levels = np.broadcast_to(levels, weights.shape)
    is_run_start = np.ones(weights.shape, bool)
    is_run_start[:, 1:] = levels[:, 1:] != levels[:, :-1]
    run_starts = np.flatnonzero(is_run_start)
    sums = np.add.reduceat(weights.ravel(), run_starts)
    runs = {
        "wave": wave,
        "replicate": run_starts // weights.shape[1],
        "value": levels[is_run_start],
        "weight": sums,
    }
    return pd.DataFrame(runs)[sums > 0]


class BootstrapResampler:
    """Bootstrap resampler for ``rows`` with non-null ``cluster``, ``wave``, ``value`` and positive ``weight``.

    ``clusters`` lists each ``cluster`` once with its ``stratum``, including clusters with no rows. Null counts as one
    stratum. Draws depend only on the seed and the clusters, so they are deterministic across task retries and reruns.
    """

    def __init__(
        self,
        rows: DataFrame,
        clusters: DataFrame,
        replicates: int,
        seed: int,
        draws_per_block: int = DRAWS_PER_BLOCK,
    ) -> None:
        if replicates < 2:
            raise RequestError(
                f"a standard error takes at least 2 replicates, not {replicates}"
            )
        self._replicates = replicates
        self._block_size = max(draws_per_block // replicates, 1)
        cluster_blocks_df = with_rank(clusters, "stratum", ["cluster"]).select(
            "cluster",
            "stratum",
            xxhash64(lit(seed), "stratum").alias("stratum_seed"),
            col("group_size").alias("clusters"),
            expr(f"(rank - 1) div {self._block_size} AS block"),
            expr(f"(rank - 1) % {self._block_size} AS place"),
        )
        weights_df = rows.groupBy("cluster", "wave", "value").agg(
            F.sum("weight").alias("weight")
        )
        self.rows = stage(
            disable_broadcast(weights_df).join(cluster_blocks_df, "cluster"),
            "resampled",
        )

    def _coarse_medians(self, coarsen: Coarsening) -> DataFrame:
        replicates = self._replicates
        block_size = self._block_size

        def reweight_block(
            key: tuple, batches: Iterator[pd.DataFrame]
        ) -> Iterator[pd.DataFrame]:
            factors = weight_factors(*map(int, key[1:]), block_size, replicates)
            for batch in batches:
                for wave, wave_pdf in batch.sort_values("value").groupby("wave"):
                    weights = (
                        factors.take(wave_pdf["place"], axis=1)
                        * wave_pdf["weight"].to_numpy()
                    )
                    yield _sum_weights_by_level(
                        wave, coarsen(wave, wave_pdf["value"].to_numpy()), weights
                    )

        keys = "stratum", "stratum_seed", "clusters", "block"
        blocks = (
            self.rows.drop("cluster")
            .repartition(task_count(self.rows.sparkSession), *keys)
            .groupBy(*keys)
        )
        levels_df = blocks.applyInPandas(
            reweight_block, "wave int, replicate int, value double, weight double"
        )
        medians_df = weighted_distribution(
            levels_df, "value", "weight", {"median": 0.5}, ["wave", "replicate"]
        )
        return medians_df.select("wave", "replicate", "median")

    def medians(self, cut_points: Mapping[int, np.ndarray]) -> DataFrame:
        """Return the ``median`` for each ``wave`` and ``replicate`` with nonzero total weight.

        ``cut_points`` holds the bin edges for each wave. They affect performance but not the result.
        """
        edges = {
            wave: np.unique([-np.inf, *points, np.inf])
            for wave, points in cut_points.items()
        }
        upper_edges_df = self._coarse_medians(
            lambda wave, values: edges[wave][edges[wave].searchsorted(values)]
        )
        bounds = {wave: np.zeros((2, self._replicates, 1)) for wave in edges}
        for wave, replicate, upper in collect_metadata(
            upper_edges_df, "replicates of all waves"
        ):
            bounds[wave][:, replicate, 0] = (
                edges[wave][max(edges[wave].searchsorted(upper) - 1, 0)],
                upper,
            )
        return self._coarse_medians(lambda wave, values: np.clip(values, *bounds[wave]))


def _median_change(series: Column | str) -> Column:
    """Return the change in median from the immediately preceding wave of the same series."""
    return col("median") - first("median").over(
        Window.partitionBy(series).orderBy("wave").rangeBetween(-1, -1)
    )


def median_standard_errors(resampler: BootstrapResampler) -> DataFrame:
    """Return each wave's ``clusters`` count, weighted ``median`` and its ``change``, with both standard errors.

    The median is the smallest value whose cumulative weight reaches half of the total. A standard error is the
    standard deviation over the replicates where the statistic is defined. The change and its standard error are null
    if the preceding wave is missing.
    """
    df = resampler.rows
    quantiles = {f"cut_{i}": q for i, q in enumerate(_BIN_QUANTILES)}
    quantiles_df = weighted_distribution(df, "value", "weight", quantiles).select(
        "wave", array(*quantiles)
    )
    cut_points = {
        wave: np.array(points, float)
        for wave, points in collect_metadata(quantiles_df, "waves")
    }
    estimates = [
        {"wave": wave, "median": points[0]} for wave, points in cut_points.items()
    ]
    medians_df = resampler.medians(cut_points).unionByName(
        create_metadata_df(df.sparkSession, estimates, "wave int, median double"),
        allowMissingColumns=True,
    )
    is_estimate, aggs = isnull("replicate"), []
    for name in ("median", "change"):
        aggs.append(F.max(when(is_estimate, col(name))).alias(name))
        aggs.append(stddev(when(~is_estimate, col(name))).alias(f"{name}_error"))
    size_df = df.groupBy("wave").agg(count_distinct("cluster").alias("clusters"))
    return size_df.join(
        medians_df.withColumn("change", _median_change("replicate"))
        .groupBy("wave")
        .agg(*aggs),
        "wave",
    )
