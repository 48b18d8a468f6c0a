"""Longitudinal and cross-source analyses."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    exp,
    expr,
    isnotnull,
    isnull,
    lag,
    last,
    lit,
    ln,
    min_by,
    nanvl,
    try_divide,
    when,
)

from waveloom.functions.keys import household_of_id, person_key
from waveloom.functions.waves import year_of_wave
from waveloom.jobs.defaults import ALIVE_WITHOUT_INTERVIEW, BATCH, DEAD, INTERVIEWED
from waveloom.jobs.panels import core_panel
from waveloom.operators import participation
from waveloom.operators.joins import PANEL_KEYS, disable_broadcast
from waveloom.operators.labels import apply_value_labels
from waveloom.operators.ranking import with_rank
from waveloom.operators.reshape import feature_columns, shift_feature, wide_to_long
from waveloom.plans.extract import extract_answers
from waveloom.plans.panel import plan_survey
from waveloom.request import Request
from waveloom.sources.tables import WIDE_CORE, WIDE_MAIL, StudyData
from waveloom.stats.fixed_effects import fit_wave_effects
from waveloom.stats.survival import fit_kaplan_meier
from waveloom.study import CORE

# "Unknown" and "refused" codes for the background questions that are asked only once.
_BACKGROUND_NONRESPONSE_CODES = {"hispanic": (8, 9), "race": (98, 99)}


def participation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each person's core survey participation: first and last wave, spells, and a binary pattern."""
    data = StudyData(spark, data_dir)
    last_wave = max(year.wave for year in data.study.years if year.survey == CORE)
    person_waves = plan_survey(data.archive, data.request(BATCH), CORE).person_waves(
        data.archive
    )
    return participation.participation_history(person_waves, last_wave)


def carry_forward_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each person's background answers across waves, recording the source wave of each value."""
    data = StudyData(spark, data_dir)
    answers = plan_survey(data.archive, data.request(BATCH), CORE).answers(
        data.archive, list(_BACKGROUND_NONRESPONSE_CODES)
    )
    agg_exprs = (
        F.min(when(~col(name).isin(*codes), col(name))).alias(name)
        for name, codes in _BACKGROUND_NONRESPONSE_CODES.items()
    )
    # Aggregating to one row per person and wave keeps the window partitions small.
    by_wave = answers.groupBy(*PANEL_KEYS).agg(*agg_exprs)
    window = (
        Window.partitionBy("hhidpn")
        .orderBy("wave")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled_columns = []
    for name in _BACKGROUND_NONRESPONSE_CODES:
        filled_columns.append(last(name, ignorenulls=True).over(window).alias(name))
        filled_columns.append(
            F.max(when(isnotnull(name), col("wave"))).over(window).alias(f"{name}_wave")
        )
    return by_wave.select(*PANEL_KEYS, *filled_columns)


def home_value_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and exact median reported odds of a home value change, by wave, tenure and question wording.

    The odds have low cardinality, so the median is computed from a histogram without collecting any group's values.
    """
    keys = ["wave", "own_or_rent_home", "home_value_change_fill"]
    odds = col("rpr_home_value_change")
    answers = (
        core_panel(spark, data_dir)
        .dropna(subset=["hhidpn", *keys])
        .filter(odds.between(0, 100))
    )
    summary = answers.groupBy(keys).agg(
        count("*").alias("answers"),
        count_distinct("hhidpn").alias("people"),
        avg(odds).alias("mean_odds"),
    )
    window = Window.partitionBy(keys)
    excess = 2 * F.sum("count").over(window.orderBy(odds)) - F.sum("count").over(window)
    lower = F.min(when(col("excess") >= 0, odds))
    upper = F.min(when(col("excess") > 0, odds))
    histogram = answers.groupBy(*keys, odds).count().withColumn("excess", excess)
    return summary.join(
        histogram.groupBy(keys).agg(((lower + upper) / 2).alias("median_odds")), keys
    )


def _first_matching_wave(
    statuses: Iterable[tuple[int, str]], predicate: Callable[[int, Column], Column]
) -> Column:
    """Return the first wave that satisfies ``predicate``, given (wave, status column name) pairs."""
    return coalesce(
        *(when(predicate(wave, col(name)), wave) for wave, name in statuses)
    )


def _entry_wave(wide: DataFrame) -> Column:
    return _first_matching_wave(
        feature_columns(wide, "riwstat").items(),
        lambda _, status: status == INTERVIEWED,
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people interviewed, dead or lost to follow-up by entry cohort and wave, with retention among survivors."""
    wide = StudyData(spark, data_dir).table(WIDE_CORE)
    status = col("riwstat")
    size = count("*")
    interviewed = count_if(status == INTERVIEWED)
    dead = count_if(status.isin(*DEAD))
    return (
        wide_to_long(
            wide.withColumn("entry_wave", _entry_wave(wide)),
            ["entry_wave"],
            ["r*iwstat"],
        )
        .filter(col("wave") >= col("entry_wave"))
        .groupBy("entry_wave", "wave")
        .agg(
            size.alias("cohort_size"),
            interviewed.alias("interviewed"),
            dead.alias("dead"),
            (size - interviewed - dead).alias("lost"),
            try_divide(interviewed, size - dead).alias("retention"),
        )
    )


def life_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unweighted mortality and survival by gender and age, allowing for delayed entry and right censoring.

    Follow-up runs from the first interview to the first later wave that reports a death, or else is censored at the
    last wave in which the person is known to be alive. People missing an interview, gender or birth year are excluded.
    """
    wide = (
        StudyData(spark, data_dir)
        .table(WIDE_CORE)
        .dropna(subset=["ragender", "rabyear"])
    )
    statuses = feature_columns(wide, "riwstat").items()
    death_wave = _first_matching_wave(
        statuses, lambda wave, status: status.isin(*DEAD) & (col("entry_wave") < wave)
    )
    last_alive = _first_matching_wave(
        reversed(statuses),
        lambda _, status: status.isin(INTERVIEWED, ALIVE_WITHOUT_INTERVIEW),
    )
    people = wide.withColumn("entry_wave", _entry_wave(wide)).withColumn(
        "death_wave", death_wave
    )
    spells = people.select(
        col("ragender").cast("int").alias("gender"),
        (year_of_wave(col("entry_wave")) - col("rabyear"))
        .cast("int")
        .alias("entry_age"),
        (year_of_wave(coalesce("death_wave", last_alive)) - col("rabyear"))
        .cast("int")
        .alias("exit_age"),
        isnotnull("death_wave").alias("died"),
    )
    return fit_kaplan_meier(spells, ["gender"])


def marital_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count marital status transitions between consecutive waves, with each one's share of its origin status."""
    data = StudyData(spark, data_dir)
    states = wide_to_long(
        shift_feature(data.table(WIDE_CORE), "rmstat", 1, "next"),
        [],
        ["r*mstat", "n*ext"],
    )
    counts = (
        states.selectExpr("wave", "int(rmstat) AS from_code", "int(next) AS to_code")
        .dropna()
        .groupBy("wave", "from_code", "to_code")
        .agg(count("*").alias("people"))
        .withColumns(
            {
                "from_label": col("from_code").cast("string"),
                "to_label": col("to_code").cast("string"),
            }
        )
    )
    labelled = apply_value_labels(
        counts,
        data.table("value_labels"),
        {"from_label": "rmstat", "to_label": "rmstat"},
    )
    share = col("people") / F.sum("people").over(
        Window.partitionBy("wave", "from_code")
    )
    return labelled.select(
        "wave",
        "from_code",
        "to_code",
        "from_label",
        "to_label",
        "people",
        share.alias("share"),
    )


def longitudinal_conflicts(
    spark: SparkSession, data_dir: str, *, year_tolerance: float = 2
) -> DataFrame:
    """Find time-invariant traits that differ from a person's previous answer, indicating a coding error or reused ID.

    The traits are the two background answers and the birth year implied by the reported age, which may vary by up to
    ``year_tolerance`` because of the length of the fieldwork period. If a wave has several values, the minimum is used.
    """
    request = Request.of({"a019": "birth_year", "b028": "hispanic", "b089m1m": "race"})
    answers = extract_answers(StudyData(spark, data_dir).archive, request).withColumn(
        "hhidpn", person_key()
    )
    is_age = col("trait") == "birth_year"
    answer = col("num_value")
    window = Window.partitionBy("hhidpn", "trait").orderBy("wave")
    return (
        answers.dropna(subset="hhidpn")
        .withColumnRenamed("var_alias", "trait")
        .groupBy(*PANEL_KEYS, "trait")
        .agg(
            F.min(when(is_age, col("survey_year") - answer).otherwise(answer)).alias(
                "value"
            )
        )
        .withColumns(
            {f"previous_{name}": lag(name).over(window) for name in ("wave", "value")}
        )
        .filter(
            F.abs(col("value") - col("previous_value"))
            > when(is_age, year_tolerance).otherwise(0)
        )
    )


def spouse_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each person's age and health to the spouse's answers in the same wave, and report if the link is mutual."""
    long = wide_to_long(
        StudyData(spark, data_dir).table(WIDE_CORE),
        ["hhidpn"],
        ["s*hhidpn", "r*agey_b", "r*shlt"],
    )
    answers = long.select(
        *PANEL_KEYS, "shhidpn", col("ragey_b").cast("int"), col("rshlt").cast("int")
    )
    married = answers.toDF(*PANEL_KEYS, "spouse_hhidpn", "age", "health").filter(
        isnotnull("spouse_hhidpn")
    )
    spouses = answers.toDF(
        "spouse_hhidpn", "wave", "names", "spouse_age", "spouse_health"
    )
    spouses = disable_broadcast(spouses.withColumn("found", lit(True)))
    link = (
        when(isnull("found"), "absent")
        .when(col("names") == col("hhidpn"), "mutual")
        .otherwise("one_sided")
    )
    return married.join(spouses, ["spouse_hhidpn", "wave"], "left").select(
        *married.columns, "spouse_age", "spouse_health", link.alias("link")
    )


def spending_by_income_quintile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare household spending (mail survey) with income (core survey), by wave and income quintile."""
    data = StudyData(spark, data_dir)
    joined = data.table(WIDE_CORE).join(data.table(WIDE_MAIL), "hhidpn")
    households = (
        wide_to_long(joined, ["hhidpn"], ["h*itot", "h*ctots"])
        .dropna()
        .groupBy("wave", household_of_id(col("hhidpn")).alias("household"))
        .agg(
            min_by("hitot", "hhidpn").alias("income"),
            min_by("hctots", "hhidpn").alias("spending"),
        )
    )
    return (
        with_rank(households, "wave", ["income", "household"])
        .groupBy("wave", expr("int(5 * (rank - 1) div group_size + 1) AS quintile"))
        .agg(
            count("*").alias("households"),
            avg("income").alias("mean_income"),
            avg("spending").alias("mean_spending"),
            try_divide(F.sum("spending"), F.sum("income")).alias("spending_ratio"),
        )
    )


def person_wave_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate an income index (first wave = 1), using person fixed effects to control for sample composition."""
    wide = StudyData(spark, data_dir).table(WIDE_CORE)
    # The logarithm is null for non-positive incomes.
    log_incomes = {
        wave: ln(nanvl(name, lit(None)))
        for wave, name in feature_columns(wide, "hitot").items()
    }
    return fit_wave_effects(wide, log_incomes).select(
        "wave", "observations", exp("effect").alias("income_index")
    )
