"""Models fitted on the panels: attrition prediction, missing value imputation and spending segmentation."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    avg,
    bool_or,
    coalesce,
    col,
    expm1,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log1p,
    size,
    try_divide,
    when,
)

from waveloom.functions.names import format_wide_name
from waveloom.jobs.assemblies import build_study_spec
from waveloom.jobs.defaults import (
    CORE_PATTERNS,
    EXPLORE,
    INTERVIEWED,
    SPENDING_PATTERNS,
)
from waveloom.operators.joins import PANEL_KEYS
from waveloom.operators.reshape import feature_columns, shift_feature, wide_to_long
from waveloom.plans.assembly import Assembly
from waveloom.runtime.evaluation import with_computed_columns
from waveloom.runtime.storage import stage
from waveloom.sources.fixed_width import ReadOptions
from waveloom.sources.tables import WIDE_CORE, WIDE_MAIL, StudyData
from waveloom.stats.imputation import impute, pool_means
from waveloom.stats.regression import (
    collect_categories,
    fit_logistic_regression,
    fit_ridge_regression,
    model_terms,
    with_category_effect,
)
from waveloom.stats.segments import with_segment

_DEMOGRAPHIC_COLUMNS = ("ragender", "raracem", "racohort", "raedyrs")
_SPENDING_SHARES = {
    "hcdurs": "durables_share",
    "hcndur": "nondurables_share",
    "hctrans": "transport_share",
    "hchous": "housing_share",
}
_PURCHASE_COLUMNS = (
    "rauto_pur_f",
    "rrefrig_pur_f",
    "rwasherdrier_pur_f",
    "rdishwasher_pur_f",
    "rtv_pur_f",
)
_ANSWERS_BY_SURVEY = {
    "core": (
        "rpr_lose_job",
        "rrisk_financial",
        "rhosp_cost_oop",
        "rmstat",
        "ragey_b",
        "hitot",
    ),
    "mail": ("hctots", "hcdurs", "hcndur", "hctotc", *_PURCHASE_COLUMNS),
}

# Exponentiating a value much larger than this overflows a double.
_MAX_LOG_AMOUNT = 700.0


def _log_amount(amount: Column) -> Column:
    """Return ``ln(1 + amount)`` for finite positive amounts, else null. Incomes are roughly normal on this scale."""
    return when((amount > 0) & (amount < float("inf")), log1p(amount))


def attrition_model(
    spark: SparkSession, data_dir: str, *, last_training_wave: int = 10
) -> DataFrame:
    """Predict the probability that a respondent is not interviewed in the next wave, for waves after the training set.

    Features are limited to time-invariant traits, current-wave answers and the previous wave's status to avoid leakage.
    """
    wide = StudyData(spark, data_dir).spread_table(WIDE_CORE, "hhidpn")
    wide = shift_feature(
        shift_feature(wide, "riwstat", 1, "next"), "riwstat", -1, "before"
    )
    patterns = [
        "r*iwstat",
        "n*ext",
        "b*efore",
        "r*agey_b",
        "r*shlt",
        "r*mood",
        "r*mstat",
        "h*itot",
    ]
    interviews = wide_to_long(wide, ["hhidpn", *_DEMOGRAPHIC_COLUMNS], patterns).filter(
        col("riwstat") == INTERVIEWED
    )
    outcomes = stage(
        interviews.withColumn("lost", col("next") != INTERVIEWED).dropna(subset="lost"),
        "outcomes",
    )
    age = col("ragey_b")
    is_training = col("wave") <= last_training_wave
    numeric_features = [
        age - 65,
        greatest(age - 75, lit(0)),
        col("rshlt") - 3,
        col("rmood"),
        col("raedyrs") - 12,
        _log_amount(col("hitot")) - 10,
    ]
    train_df = outcomes.filter(is_training)
    terms = model_terms(
        numeric_features,
        collect_categories(train_df, ["ragender", "raracem", "rmstat", "before"]),
    )
    probability = fit_logistic_regression(train_df, col("lost"), terms)
    return outcomes.filter(~is_training).select(
        *PANEL_KEYS, "lost", probability.alias("probability")
    )


def _with_centred_log_income(wide: DataFrame) -> DataFrame:
    """Add the ``standing`` feature: log income centred on each wave's mean, or null if unknown."""
    incomes = {
        wave: _log_amount(col(name))
        for wave, name in feature_columns(wide, "hitot").items()
    }
    means = wide.agg(*map(avg, incomes.values())).first()
    return wide.withColumns(
        {
            format_wide_name("standing", wave): incomes[wave] - mean
            for wave, mean in zip(incomes, means)
        }
    )


def _with_income_history(wide: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Reshape to long format and add centred log income features computed from *other* waves.

    ``before`` is the lag, ``after`` is the lead and ``overall`` is the leave-one-out mean.
    """
    wide = _with_centred_log_income(wide)
    observed = array_compact(array(*feature_columns(wide, "standing").values()))
    sums = {
        "standing_sum": aggregate(observed, lit(0.0), lambda acc, x: acc + x),
        "standing_count": size(observed),
    }
    wide = shift_feature(
        shift_feature(with_computed_columns(wide, sums), "standing", -1, "before"),
        "standing",
        1,
        "after",
    )
    long = wide_to_long(
        wide,
        ["hhidpn", *_DEMOGRAPHIC_COLUMNS, *sums],
        [*patterns, "s*tanding", "b*efore", "a*fter"],
    )
    other_wave_count = col("standing_count") - isnotnull("standing").cast("int")
    other_wave_mean = try_divide(
        col("standing_sum") - coalesce("standing", lit(0.0)), other_wave_count
    )
    return long.withColumns(
        {"other_waves": other_wave_count, "overall": other_wave_mean}
    ).drop("standing", *sums)


def impute_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict household income for every interview, and use the prediction to impute missing values.

    The features are demographics, age, marital status and the person's centred log income in *other* waves. Income
    from the same wave is never a feature. Zero incomes are excluded from training: they are rare, and such extreme
    outliers on the log scale that a few would distort the fit.
    """
    wide = StudyData(spark, data_dir).spread_table(WIDE_CORE, "hhidpn")
    long = _with_income_history(wide, ["r*iwstat", "h*itot", "r*agey_b", "r*mstat"])
    interviews = stage(long.filter(col("riwstat") == INTERVIEWED), "incomes")

    # The mean of fewer other waves is less reliable, so interaction terms let the model rely more on education.
    uncertainty = 1 / (col("other_waves") + 1)
    other_wave_mean = col("overall")
    education = col("raedyrs") - 12
    history_features = [
        col("before"),
        col("after"),
        other_wave_mean,
        other_wave_mean * uncertainty,
    ]
    numeric_features = [
        *history_features,
        education,
        education * uncertainty,
        col("ragey_b") - 65,
    ]
    categories = collect_categories(
        interviews, ["wave", "ragender", "raracem", "rmstat"]
    )
    log_income = _log_amount(col("hitot"))
    fitted = fit_ridge_regression(
        interviews, log_income, model_terms(numeric_features, categories)
    )
    with_cohort = with_category_effect(interviews, "racohort", log_income - fitted)
    predicted = expm1(
        least(greatest(fitted + col("effect"), lit(0.0)), lit(_MAX_LOG_AMOUNT))
    )
    return with_cohort.withColumn("predicted", predicted).select(
        *PANEL_KEYS,
        col("hitot").alias("observed"),
        "predicted",
        coalesce("hitot", "predicted").alias("income"),
        isnull("hitot").alias("imputed"),
    )


def spending_segments(
    spark: SparkSession, data_dir: str, *, segments: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster complete mail responses by their spending shares on durables, non-durables, transport and housing."""
    patterns = [f"h*{feature[1:]}" for feature in _SPENDING_SHARES]
    total = sum(col(feature) for feature in _SPENDING_SHARES)
    responses = (
        wide_to_long(StudyData(spark, data_dir).table(WIDE_MAIL), ["hhidpn"], patterns)
        .filter((total > 0) & (total < float("inf")) & (least(*_SPENDING_SHARES) >= 0))
        .select(
            *PANEL_KEYS,
            *(
                (col(feature) / total).alias(share)
                for feature, share in _SPENDING_SHARES.items()
            ),
        )
    )
    return with_segment(responses, list(_SPENDING_SHARES.values()), segments, seed)


def multiple_imputation(
    spark: SparkSession,
    data_dir: str,
    *,
    imputations: int = 5,
    sweeps: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Run multiple imputation on the four-source panel, drawing each missing answer from a model of the others.

    The result has one row per imputation, person and wave in which that person participated. If a wave has several
    rows, the minimum answer is used. Refused and unknown codes are treated as missing. Unasked questions stay null.
    """
    spec = build_study_spec(
        StudyData(spark, data_dir), EXPLORE, CORE_PATTERNS, SPENDING_PATTERNS
    )
    assembled = Assembly(
        spark, replace(spec, options=ReadOptions(drop_sentinels=True))
    ).panel(flags=True)
    agg_exprs, in_survey = [], {}
    for survey, names in _ANSWERS_BY_SURVEY.items():
        agg_exprs += [F.min(name).alias(name) for name in names]
        in_survey[survey] = greatest(f"in_{survey}", *map(isnotnull, names))
    # A wide release has a row for every person and wave. Rows in neither survey have no answers to aggregate.
    participants = (
        assembled.filter(isnotnull("hhidpn") & greatest(*in_survey.values()))
        .groupBy(*PANEL_KEYS)
        .agg(
            *agg_exprs,
            *(bool_or(flag).alias(survey) for survey, flag in in_survey.items()),
        )
    )
    eligibility = {
        name: col(survey)
        for survey, names in _ANSWERS_BY_SURVEY.items()
        for name in names
    }
    return impute(
        participants,
        eligibility,
        ["rmstat", *_PURCHASE_COLUMNS],
        imputations,
        sweeps,
        seed,
    )


def pooled_wave_means(
    spark: SparkSession,
    data_dir: str,
    *,
    variables: Sequence[str] = ("hitot", "hctots", "rpr_lose_job"),
    seed: int = 0,
) -> DataFrame:
    """Pool per-wave means across imputations, with standard errors that include the uncertainty from non-response."""
    return pool_means(multiple_imputation(spark, data_dir, seed=seed), variables)
