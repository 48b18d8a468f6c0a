"""Tests for bootstrap draw distributions, exact replicate medians and standard errors against a NumPy reference."""

import numpy as np
import pandas as pd
import pytest

from tests.support import assert_same_rows
from waveloom import RequestError
from waveloom.jobs.weighting import bootstrap_errors
from waveloom.stats.bootstrap import (
    BootstrapResampler,
    median_standard_errors,
    weight_factors,
)

ROWS = "cluster bigint, wave int, value double, weight double"
CLUSTERS = "cluster bigint, stratum string"


def weighted_medians(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the weighted median of ``values`` for each row of ``weights``."""
    order = np.argsort(values)
    cumulative_weights = np.atleast_2d(weights)[:, order].cumsum(axis=1)
    return values[order][
        (cumulative_weights >= cumulative_weights[:, -1:] / 2).argmax(axis=1)
    ]


def test_draws_across_stratum_blocks_are_jointly_multinomial():
    draws = (
        np.hstack([weight_factors(-5, 23, block, 5, 20_000) for block in range(5)])
        * 22
        / 23
    )
    assert np.allclose(draws.sum(axis=1), 22) and np.allclose(draws, draws.round())
    assert np.allclose(draws.mean(axis=0), 22 / 23, atol=0.03)
    assert np.allclose(np.cov(draws.T), 22 * (np.eye(23) / 23 - 1 / 23**2), atol=0.05)


@pytest.mark.parametrize("cuts", [[], [3.0, 20.0, 21.0, 90.0]])
def test_replicate_medians_are_exact_regardless_of_bin_edges(spark, cuts):
    rng = np.random.default_rng(1)
    replicates = 30
    block_size = 16
    # A third of the values are tied, and one cluster has a third of the rows.
    rows = [
        (
            i % 3 and i % 100,
            i % 2,
            float(rng.choice([20, *rng.integers(50, size=2)])),
            rng.random(),
        )
        for i in range(600)
    ]
    clusters_df = spark.createDataFrame(
        [(cluster, "a" if cluster % 4 else None) for cluster in range(110)], CLUSTERS
    )
    resampler = BootstrapResampler(
        spark.createDataFrame(rows, ROWS),
        clusters_df,
        replicates,
        7,
        replicates * block_size,
    )
    expected = []
    for wave, wave_pdf in resampler.rows.toPandas().groupby("wave"):
        weights = [
            weight_factors(
                row.stratum_seed, row.clusters, row.block, block_size, replicates
            )[:, row.place]
            * row.weight
            for row in wave_pdf.itertuples()
        ]
        medians = weighted_medians(wave_pdf["value"].to_numpy(), np.transpose(weights))
        expected += [(wave, *replicate) for replicate in enumerate(medians.tolist())]
    assert_same_rows(resampler.medians({0: cuts, 1: cuts}), expected)


def test_singleton_clusters_have_zero_error_and_change_requires_previous_wave(spark):
    rows = [
        (1, 1, 10.0, 1.0),
        (2, 1, 30.0, 1.0),
        (1, 2, 25.0, 1.0),
        (2, 4, 5.0, 2.0),
        (3, 5, 7.0, 1.0),
    ]
    clusters_df = spark.createDataFrame(
        [(1, "a"), (2, "A"), (3, None), (4, None)], CLUSTERS
    )
    assert_same_rows(
        median_standard_errors(
            BootstrapResampler(spark.createDataFrame(rows, ROWS), clusters_df, 50, 0)
        ),
        [
            (1, 2, 10.0, 0.0, None, None),
            (2, 1, 25.0, 0.0, 15.0, 0.0),
            (4, 1, 5.0, 0.0, None, None),
            (5, 1, 7.0, 0.0, 2.0, 0.0),
        ],
    )


def test_empty_input_returns_no_rows_and_single_replicate_is_rejected(spark):
    empty_df = spark.createDataFrame([], ROWS)
    clusters_df = spark.createDataFrame([], CLUSTERS)
    assert (
        median_standard_errors(
            BootstrapResampler(empty_df, clusters_df, 2, 0)
        ).collect()
        == []
    )
    with pytest.raises(RequestError, match="at least 2"):
        BootstrapResampler(empty_df, clusters_df, 1, 0)


def test_standard_errors_match_reference_bootstrap(spark, medium_data):
    wide_pdf = pd.read_parquet(f"{medium_data}/wide_core.parquet").sort_values("hhidpn")
    wide_pdf["household"] = pd.factorize(wide_pdf["hhidpn"] // 1000)[0]
    rng, replicates = np.random.default_rng(2), 4000
    factors = np.ones((replicates, wide_pdf["household"].nunique()))
    for _, households in wide_pdf.drop_duplicates("household").groupby(
        "racohort", dropna=False
    )["household"]:
        if (size := len(households)) > 1:
            draws = rng.integers(size, size=(replicates, size - 1))
            factors[:, households] = [
                np.bincount(row, minlength=size) * size / (size - 1) for row in draws
            ]

    previous = None
    for row in bootstrap_errors(spark, medium_data).orderBy("wave").collect():
        wave_pdf = wide_pdf[
            (wide_pdf[f"r{row.wave}wtresp"] > 0) & wide_pdf[f"h{row.wave}itot"].notna()
        ]
        values = wave_pdf[f"h{row.wave}itot"].to_numpy()
        weights = wave_pdf[f"r{row.wave}wtresp"].to_numpy(float)
        (median,) = weighted_medians(values, weights)
        replicate_medians = weighted_medians(
            values, factors[:, wave_pdf["household"]] * weights
        )
        assert (row.households, row.median_income) == (
            wave_pdf["household"].nunique(),
            median,
        )
        assert row.median_error == pytest.approx(replicate_medians.std(), rel=0.2)
        if previous:
            assert row.median_change == median - previous[0]
            assert row.change_error == pytest.approx(
                (replicate_medians - previous[1]).std(), rel=0.2
            )
        previous = median, replicate_medians
    assert row.wave == 13
