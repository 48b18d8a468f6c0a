"""Tests that evaluate trained models on held-out data."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import coalesce, col, count, lit, when

from tests.support import (
    assert_same_rows,
    get_physical_plan,
    capture_physical_plans,
    settings,
    run_specification,
)
from waveloom.jobs import models
from waveloom.stats.imputation import impute, pool_means
from waveloom.stats.regression import (
    collect_categories,
    fit_logistic_regression,
    fit_ridge_regression,
    model_terms,
    with_category_effect,
)
from waveloom.stats.segments import with_segment

KEYS = ["hhidpn", "wave"]


def test_attrition_is_predicted_in_held_out_waves(spark, medium_data):
    scored_pdf = models.attrition_model(spark, medium_data).toPandas()
    statuses = {
        (row["hhidpn"], row["wave"]): row["riwstat"]
        for row in run_specification("long_core", medium_data)
    }
    holdout_keys = [
        (key, wave)
        for (key, wave), status in statuses.items()
        if status == 1 and wave in (11, 12)
    ]
    expected = [
        (key, wave, statuses[key, wave + 1] != 1)
        for key, wave in holdout_keys
        if statuses[key, wave + 1] is not None
    ]
    assert_same_rows(scored_pdf[[*KEYS, "lost"]].values, expected)
    lost_scores = scored_pdf.probability[scored_pdf.lost].values
    retained_scores = scored_pdf.probability[~scored_pdf.lost].values
    assert (lost_scores[:, None] > retained_scores).mean() >= 0.62
    assert scored_pdf.probability.between(0, 1).all()
    assert abs(scored_pdf.probability.mean() - scored_pdf.lost.mean()) <= 0.06


def test_income_predictions_outperform_wave_median_baseline(spark, medium_data):
    pdf = models.impute_income(spark, medium_data).toPandas()
    assert len(pdf) == sum(
        row["riwstat"] == 1 for row in run_specification("long_core", medium_data)
    )
    assert np.isfinite(pdf.predicted).all() and (pdf.predicted >= 0).all()
    assert pdf.imputed.equals(pdf.observed.isna()) and pdf.income.equals(
        pdf.observed.fillna(pdf.predicted)
    )
    observed_pdf = pdf[pdf.observed >= 0]
    predictions = (
        observed_pdf.predicted,
        observed_pdf.groupby("wave")["observed"].transform("median"),
    )
    model_error, baseline_error = (
        (np.log1p(pred) - np.log1p(observed_pdf.observed)).abs().mean()
        for pred in predictions
    )
    assert model_error <= 0.8 * baseline_error


def test_income_predictions_have_no_target_leakage(spark, medium_data, tmp_path):
    wide_table = pq.read_table(f"{medium_data}/wide_core.parquet")
    is_masked = wide_table["hhidpn"].to_numpy() // 1000 % 4 == 0
    masked_income = pa.array(wide_table["h8itot"].to_numpy(), mask=is_masked)
    pq.write_table(
        wide_table.drop("h8itot").append_column("h8itot", masked_income),
        tmp_path / "wide_core.parquet",
    )
    original_pdf, masked_pdf = (
        models.impute_income(spark, str(folder))
        .where("wave = 8")
        .orderBy("hhidpn")
        .toPandas()
        for folder in (medium_data, tmp_path)
    )
    assert masked_pdf.imputed.sum() > original_pdf.imputed.sum() + 100
    assert np.allclose(original_pdf.predicted, masked_pdf.predicted, rtol=0.1)


def test_income_model_handles_high_cardinality_cohorts(spark, medium_data, tmp_path):
    wide_table = pq.read_table(f"{medium_data}/wide_core.parquet")
    cohorts = pa.array(
        [f"cohort {i % 600}" if i % 50 else None for i in range(len(wide_table))]
    )
    pq.write_table(
        wide_table.drop("racohort").append_column("racohort", cohorts),
        tmp_path / "wide_core.parquet",
    )
    predicted = models.impute_income(spark, str(tmp_path)).toPandas().predicted
    assert np.isfinite(predicted).sum() == sum(
        row["riwstat"] == 1 for row in run_specification("long_core", medium_data)
    )


def test_category_effect_excludes_current_wave(spark):
    rows = [
        ("a", 1, 3.0),
        ("a", 1, 5.0),
        ("a", 2, 6.0),
        ("a", 3, None),
        (None, 1, 9.0),
        (None, 2, None),
    ]
    df = spark.createDataFrame(rows, "kind string, wave int, residual double")
    effects_df = with_category_effect(df, "kind", col("residual"), prior_rows=2)
    assert_same_rows(
        effects_df,
        [(*row, effect) for row, effect in zip(rows, [2.0, 2.0, 2.0, 2.8, 0.0, 3.0])],
    )


@pytest.mark.parametrize("people", [0, 2])
def test_models_handle_empty_and_tiny_inputs(spark, messy_data, tmp_path, people):
    for table in ("wide_core", "wide_mail"):
        pq.write_table(
            pq.read_table(f"{messy_data}/{table}.parquet").slice(0, people),
            tmp_path / f"{table}.parquet",
        )
    for job, column in (
        (models.attrition_model, "probability"),
        (models.impute_income, "predicted"),
        (models.spending_segments, "segment"),
    ):
        assert np.isfinite(
            job(spark, str(tmp_path)).toPandas()[column].astype(float)
        ).all()


def test_segments_explain_most_of_the_variance(spark, medium_data):
    pdf = models.spending_segments(spark, medium_data).toPandas()
    shares = pdf.filter(like="_share")
    assert set(pdf.segment) == {0, 1, 2, 3}
    assert np.allclose(shares.sum(axis=1), 1)
    within_segment_sse = (
        (shares - shares.groupby(pdf.segment).transform("mean")) ** 2
    ).values.sum()
    assert within_segment_sse <= 0.4 * ((shares - shares.mean()) ** 2).values.sum()


def test_segmentation_separates_closely_spaced_clusters(spark):
    group = col("id") % 4
    jitter = col("id") * 1e-7
    df = spark.range(2000).select(
        group.alias("group"),
        (0.501 + 0.005 * group + jitter).alias("x"),
        jitter.alias("y"),
    )
    assignments_df = (
        with_segment(df, ["x", "y"], 4).select("group", "segment").distinct()
    )
    assert_same_rows(assignments_df, [(i, i) for i in range(4)])


def test_fewer_distinct_points_than_segments(spark):
    df = spark.createDataFrame(
        [(0.0, 1.0), (0.0, 1.0), (1.0, 0.0)], "x double, y double"
    )
    assert_same_rows(
        with_segment(df, ["x", "y"], 4), [(0.0, 1.0, 0), (0.0, 1.0, 0), (1.0, 0.0, 1)]
    )


@pytest.fixture(scope="module")
def truth():
    """Generate a ground-truth panel in which wealthier respondents are more likely to have missing income."""
    rng, num_rows = np.random.default_rng(2), 4000
    wealth = rng.normal(size=num_rows)
    panel_pdf = pd.DataFrame(
        {
            "hhidpn": [f"{i:06}010" for i in range(num_rows)],
            "wave": np.arange(num_rows, dtype="int32") % 2 + 1,
            "income": np.exp(10 + 0.5 * wealth + rng.normal(0, 0.2, num_rows)).round(),
            "spending": (1000 + 200 * wealth + rng.normal(0, 50, num_rows))
            .round()
            .astype("int64"),
            "home": np.where(
                wealth + rng.normal(0, 0.7, num_rows) > 0, "owns", "rents"
            ),
        }
    )
    return panel_pdf.assign(
        hide_income=rng.random(num_rows)
        < np.where(panel_pdf.spending > 1000, 0.5, 0.05),
        hide_home=rng.random(num_rows) < 0.2,
    )


def imputed(spark, truth, **options):
    masked_df = spark.createDataFrame(truth).withColumns(
        {
            "income": when(~col("hide_income"), col("income")),
            "home": when(~col("hide_home") & (col("wave") == 1), col("home")),
            "never": lit(None).cast("double"),
        }
    )
    eligibility = dict.fromkeys(["income", "spending", "never"], lit(True)) | {
        "home": col("hhidpn") >= "000400"
    }
    return impute(masked_df, eligibility, ["home"], **options)


def test_imputation_recovers_masked_values_and_estimates_uncertainty(spark, truth):
    imputed_df = imputed(spark, truth)
    pdf = imputed_df.toPandas().merge(truth, on=KEYS, suffixes=("", "_true"))
    assert len(pdf) == 5 * len(truth)
    assert pdf.spending.equals(pdf.spending_true) and pdf.never.isna().all()
    assert pdf.income[~pdf.hide_income].equals(pdf.income_true[~pdf.hide_income])
    assert pdf.imputed.str.contains("income").equals(pdf.hide_income)
    assert pdf.home.isna().equals(
        (pdf.wave == 2) | (pdf.hide_home & (pdf.hhidpn < "000400"))
    )

    imputed_income_pdf = pdf[pdf.hide_income]
    assert (
        np.corrcoef(
            np.log(imputed_income_pdf.income), np.log(imputed_income_pdf.income_true)
        )[0, 1]
        > 0.6
    )
    assert (imputed_income_pdf.groupby(KEYS).income.nunique() > 1).all()
    imputed_home_pdf = pdf[pdf.imputed.str.contains("home")]
    assert (imputed_home_pdf.home == imputed_home_pdf.home_true).mean() > 0.62

    for pooled in pool_means(imputed_df, ["income"]).collect():
        wave_pdf = truth[truth.wave == pooled.wave]
        assert abs(pooled["mean"] - wave_pdf.income.mean()) < 2 * pooled.std_error
        assert (
            abs(wave_pdf.income[~wave_pdf.hide_income].mean() - wave_pdf.income.mean())
            > 4 * pooled.std_error
        )
        assert 0 < pooled.missing_share < 1


def test_imputations_depend_on_seed_but_not_partitioning(spark, truth):
    sample_pdf = truth[:600]
    baseline_rows = imputed(spark, sample_pdf, imputations=2, sweeps=2).collect()
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 31,
        },
    ):
        assert_same_rows(
            imputed(spark, sample_pdf, imputations=2, sweeps=2), baseline_rows
        )
    assert set(
        imputed(spark, sample_pdf, imputations=2, sweeps=2, seed=1).collect()
    ) != set(baseline_rows)


def test_preprocessing_is_not_recomputed_per_sweep(spark, truth):
    plans = capture_physical_plans(
        spark, lambda: imputed(spark, truth[:200], imputations=2, sweeps=2).collect()
    )
    map_plans = [plan for plan in plans if "MapIn" in plan]
    assert len(map_plans) == 3
    assert not any(
        expr in plan
        for plan in map_plans
        for expr in ("xxhash64", "array_position", "concat_ws")
    )


def test_imputed_values_preserve_heavy_tail(spark):
    num_rows = 30_000
    income = np.random.default_rng(3).pareto(1.2, num_rows) * 1000
    income[::2] = np.nan
    panel_pdf = pd.DataFrame(
        {"hhidpn": [f"{i:06}010" for i in range(num_rows)], "wave": 1, "income": income}
    )
    imputed_df = impute(
        spark.createDataFrame(pa.table(panel_pdf)),
        {"income": lit(True)},
        imputations=8,
        sweeps=1,
    )
    imputed_income = (
        imputed_df.where("imputed != ''").select("income").toPandas().income
    )
    assert (imputed_income.min(), imputed_income.max()) == (
        np.nanmin(income),
        np.nanmax(income),
    )
    assert (imputed_income > np.nanquantile(income, 0.9995)).mean() == pytest.approx(
        0.0005, rel=0.5
    )


def test_pooled_means_summarize_the_imputed_panel(spark, small_data, monkeypatch):
    imputed_df = models.multiple_imputation(spark, small_data, imputations=3, sweeps=1)
    monkeypatch.setattr(models, "multiple_imputation", lambda *args, seed: imputed_df)
    pooled_pdf = (
        models.pooled_wave_means(spark, small_data)
        .where("variable = 'hitot'")
        .toPandas()
        .set_index("wave")
    )
    means = (
        imputed_df.toPandas()
        .groupby(["wave", "imputation"])
        .hitot.mean()
        .dropna()
        .groupby("wave")
    )
    assert np.allclose(pooled_pdf["mean"].sort_index(), means.mean())
    assert np.allclose(
        (pooled_pdf.missing_share * pooled_pdf.std_error**2).sort_index(),
        means.var() * 4 / 3,
    )


def test_pools_variables_with_different_missingness_without_unpivoting_before_shuffle(
    spark,
):
    answers = [
        ("1010", 1, 2.0, None),
        ("1020", 1, float("nan"), 5),
        ("2010", 1, 4.0, 7),
        ("2010", 2, 1.0, None),
    ]
    rows = [
        (imputation, *answer)
        for imputation in (1, 2)
        for answer in [*answers, (None, 1, 9.0, 9)]
    ]
    imputed_df = spark.createDataFrame(
        rows, "imputation int, hhidpn string, wave int, x double, y int"
    )
    pooled_df = pool_means(imputed_df, ["x", "y"])
    pre_shuffle_plan = get_physical_plan(pooled_df).rpartition("Exchange")[2]
    assert "Expand" not in pre_shuffle_plan and "Generate" not in pre_shuffle_plan
    assert_same_rows(
        pooled_df,
        [
            (1, "x", 2, 3.0, 1.0, 0.0),
            (1, "y", 2, 6.0, 1.0, 0.0),
            (2, "x", 1, 1.0, None, None),
        ],
    )


def test_pooling_follows_rubins_rules(spark):
    imputations = {1: [1.0, 3.0, 8.0], 2: [1.0, 3.0, 14.0]}
    keys = ["1010", "1020", "2010"]
    rows = [
        (imputation, key, 1, value)
        for imputation, values in imputations.items()
        for key, value in zip(keys, values)
    ]
    pooled_df = pool_means(
        spark.createDataFrame(
            rows, "imputation int, hhidpn string, wave int, x double"
        ),
        ["x"],
    )
    within_var = (4 * (4 / 3) ** 2 + 4 * (8 / 3) ** 2) / 2
    between_var = 1.5 * 2
    assert_same_rows(
        pooled_df,
        [
            (
                1,
                "x",
                3,
                5.0,
                (within_var + between_var) ** 0.5,
                between_var / (within_var + between_var),
            )
        ],
    )


def test_assembled_panel_is_imputed_only_for_eligible_respondents(spark, small_data):
    imputed_pdf = models.multiple_imputation(
        spark, small_data, imputations=2, sweeps=2
    ).toPandas()
    assert not imputed_pdf.duplicated(["imputation", *KEYS]).any()
    assert imputed_pdf.rpr_lose_job.dropna().between(0, 100).all()
    source_pdf = pd.DataFrame(run_specification("wide_core_panel", small_data)).dropna(
        subset="ragey_b"
    )
    interviewed_pdf = source_pdf.merge(imputed_pdf, on=KEYS, suffixes=("_source", ""))
    assert len(interviewed_pdf) == 2 * len(source_pdf)
    assert (
        interviewed_pdf.hitot_source.isna().any()
        and interviewed_pdf.hitot.notna().all()
    )
    assert interviewed_pdf.hitot_source.fillna(interviewed_pdf.hitot).equals(
        interviewed_pdf.hitot
    )
    assert imputed_pdf.hctots[imputed_pdf.wave < 5].isna().all()


def test_regression_scoring_works_in_session_with_observed_metrics(spark):
    # Calling observe() makes the session unserializable, along with any fitted model that references it.
    spark.range(1).observe(Observation(), count("*")).collect()
    df = spark.range(200).selectExpr(
        "id", "if(id % 10 = 0, null, id) AS x", "id % 2 AS kind"
    )
    terms = model_terms([col("x")], collect_categories(df, ["kind"]))
    target = coalesce(2 * col("x"), lit(77)) + 30 * col("kind")
    scored_df = df.select(
        target,
        fit_ridge_regression(df, target, terms),
        "x",
        fit_logistic_regression(df, col("x") > 100, terms),
    )
    for actual, predicted, x, probability in scored_df.collect():
        assert predicted == pytest.approx(actual, abs=0.1)
        assert x is None or (probability > 0.5) == (x > 100)
