"""Test weights, fixed effects, ranks and connected components against brute-force reference implementations."""

import math
import random

import numpy as np
import pandas as pd
from pyspark.sql.functions import col, desc

from tests.support import assert_same_rows, settings, run_specification
from waveloom.jobs import longitudinal, weighting
from waveloom.operators.components import connected_components
from waveloom.operators.ranking import with_rank
from waveloom.stats.distributions import distribution_shifts, weighted_distribution
from waveloom.stats.fixed_effects import fit_wave_effects
from waveloom.stats.weights import (
    rake_weights,
    sample_by_weight,
    scale_weights,
    weighted_means,
)

TOTALS_SCHEMA = "wave int, margin string, category int, population bigint"


def test_raking_matches_per_person_reference(spark, messy_data):
    demographics_pdf = pd.read_parquet(f"{messy_data}/wide_core.parquet").set_index(
        "hhidpn"
    )
    population_rows = pd.read_parquet(f"{messy_data}/population_totals.parquet").values
    totals = {
        (wave, margin, category): population
        for wave, margin, category, population in population_rows
    }
    people = []
    for row in run_specification("long_core", messy_data):
        wave, demographics = row["wave"], demographics_pdf.loc[row["hhidpn"]]
        age_bands = [
            key
            for key in totals
            if key[:2] == (wave, "age") and key[2] <= (row["ragey_b"] or -1)
        ]
        cells = [
            (wave, "gender", demographics.ragender),
            (wave, "race", demographics.raracem),
            max(age_bands, default=None),
        ]
        if (row["rwtresp"] or 0) > 0 and all(cell in totals for cell in cells):
            people.append(
                {
                    "key": (row["hhidpn"], wave, row["rwtresp"]),
                    "cells": cells,
                    "weight": row["rwtresp"],
                }
            )
    for margin in [0, 1, 2] * 20:
        for cell in {person["cells"][margin] for person in people}:
            members = [person for person in people if person["cells"][margin] == cell]
            factor = totals[cell] / sum(person["weight"] for person in members)
            for person in members:
                person["weight"] *= factor
    expected = [(*person["key"], person["weight"]) for person in people]
    assert_same_rows(weighting.rake_person_weights(spark, messy_data), expected)


def test_waves_without_totals_or_with_one_household(spark):
    schema = "wave int, kind int, weight double, value double"
    df = spark.createDataFrame([(1, 1, 2.0, 10.0), (1, 1, 6.0, 20.0)], schema)
    totals_df = spark.createDataFrame([(2, "kind", 1, 100)], TOTALS_SCHEMA)
    assert rake_weights(df, "weight", ["kind"], totals_df, passes=2).count() == 0
    scaled_df = scale_weights(df, "weight", totals_df.select("wave", "population"))
    assert {row.scaled_weight for row in scaled_df.collect()} == {None}
    assert weighted_means(df, "value", "weight", "kind").select(
        "mean", "std_error"
    ).collect() == [(17.5, None)]


def test_sampling_probability_is_proportional_to_weight(spark, medium_data):
    sample_pdf = weighting.weighted_sample(spark, medium_data).toPandas()
    assert len(sample_pdf) == sum(
        (row["rwtresp"] or 0) > 0 for row in run_specification("long_core", medium_data)
    )
    for _, wave_pdf in sample_pdf.groupby("wave"):
        assert np.allclose(
            wave_pdf.probability,
            (0.1 * wave_pdf.weight / wave_pdf.weight.mean()).clip(upper=1),
        )
        for subset in (wave_pdf, wave_pdf[wave_pdf.weight > wave_pdf.weight.mean()]):
            assert (
                abs(subset.chosen.sum() - subset.probability.sum())
                <= 5 * math.sqrt(subset.probability.sum()) + 1
            )


def test_seeded_sampling_is_independent_of_partitioning(spark):
    df = spark.range(2000).selectExpr(
        "id", "int(id % 2) AS wave", "if(id = 0, 1e6d, 1d + id % 5) AS weight"
    )

    def get_sampled_ids(input_df, seed):
        return {
            row.id
            for row in sample_by_weight(input_df, "weight", ["id"], 0.3, seed)
            .where("chosen")
            .collect()
        }

    assert (
        get_sampled_ids(df, 1)
        == get_sampled_ids(df.repartition(5).orderBy(desc("id")), 1)
        != get_sampled_ids(df, 2)
    )
    assert 0 in get_sampled_ids(df, 2)


def test_wave_effects_match_least_squares_with_person_dummies(spark, messy_data):
    income_pdf = pd.DataFrame(
        row
        for row in run_specification("long_core", messy_data)
        if (row["hitot"] or 0) > 0
    )
    design_matrix = np.hstack(
        [
            pd.get_dummies(income_pdf.wave, drop_first=True),
            pd.get_dummies(income_pdf.hhidpn),
        ]
    ).astype(float)
    effects = [0.0, *np.linalg.lstsq(design_matrix, np.log(income_pdf.hitot))[0]]
    counts = income_pdf.groupby("wave").size()
    expected = [
        (wave, count, math.exp(effect))
        for (wave, count), effect in zip(counts.items(), effects)
    ]
    assert_same_rows(longitudinal.person_wave_effects(spark, messy_data), expected)


def test_waves_disconnected_from_baseline_have_null_effects(spark):
    rows = [
        (None, 1.0, 3.0, None, None, None),
        (None, None, 5.0, 4.0, None, None),
        (None, None, None, None, 1.0, 2.0),
        (None, 9.0, None, None, None, None),
    ]
    wide_df = spark.createDataFrame(
        rows, ", ".join(f"w{wave} double" for wave in range(1, 7))
    )
    outcomes = {wave: col(f"w{wave}") for wave in range(1, 7)}
    assert_same_rows(
        fit_wave_effects(wide_df, outcomes),
        [(2, 2, 0.0), (3, 2, 2.0), (4, 1, 1.0), (5, 1, None), (6, 1, None)],
    )
    assert fit_wave_effects(wide_df.where("w2 = 9"), outcomes).collect() == [
        (2, 1, 0.0)
    ]
    assert fit_wave_effects(wide_df.limit(0), outcomes).collect() == []


def test_ranks_are_exact_across_partitions_and_ties(spark):
    rows = [(i % 3 // 2, i * 7 % 5, i) for i in range(600)]
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        ranked_df = with_rank(
            spark.createDataFrame(rows, "wave int, income int, id int"),
            "wave",
            ["income", "id"],
        )
    wave_groups = [sorted(row for row in rows if row[0] == wave) for wave in (0, 1)]
    assert_same_rows(
        ranked_df,
        [
            (*row, rank, len(group))
            for group in wave_groups
            for rank, row in enumerate(group, start=1)
        ],
    )


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = random.Random(5).sample(range(120), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(501, 560)),
        (900, 901),
        (901, 900),
        (7000, 7000),
    ]
    components_pdf = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    ).toPandas()
    groups = sorted(
        sorted(group) for _, group in components_pdf.groupby("component").node
    )
    assert groups == [list(range(120)), list(range(500, 560)), [900, 901]]


def test_weighted_quantiles_and_gini_match_numpy_across_partitions(spark):
    rng = random.Random(4)
    rows = [
        (float(rng.choice([0, 50, rng.randrange(999)])), float(rng.randrange(1, 9)))
        for _ in range(300)
    ]
    df = spark.createDataFrame(
        [*((1, *row) for row in rows), (2, 0.0, 1.0)], "wave int, x double, w double"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        actual = weighted_distribution(
            df, "x", "w", {"median": 0.5, "top": 0.9}
        ).collect()
    values, weights = np.array(rows).T
    quantiles = np.quantile(values, [0.5, 0.9], weights=weights, method="inverted_cdf")
    mean_abs_diff = (
        weights @ np.abs(values[:, None] - values) @ weights / weights.sum() ** 2
    )
    gini = mean_abs_diff / (2 * np.average(values, weights=weights))
    assert_same_rows(actual, [(1, 300, *quantiles, gini), (2, 1, 0.0, 0.0, None)])


def test_shift_is_zero_for_identical_and_one_for_disjoint_distributions(spark):
    answers = {2002: [1, 2], 2004: [1, 1, 2, 2], 2010: [2, 3], 2012: [300]}
    rows = [
        ("a", year, value) for year, values in answers.items() for value in values
    ] + [("asked once", 2004, 1)]
    shifts_df = distribution_shifts(
        spark.createDataFrame(rows, "name string, year int, x int"), "name", "year", "x"
    )
    assert_same_rows(
        shifts_df,
        [
            ("a", 2004, 2002, 4, 2, 0.0),
            ("a", 2010, 2004, 2, 4, 0.5),
            ("a", 2012, 2010, 1, 2, 1.0),
        ],
    )
