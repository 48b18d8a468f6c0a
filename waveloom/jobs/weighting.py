"""Scale, rake and adjust the wide core release's survey weights, and use them for estimation and sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, min_by

from waveloom.functions.keys import household_of_id
from waveloom.jobs.defaults import DEAD, INTERVIEWED
from waveloom.operators.joins import PANEL_KEYS
from waveloom.operators.reshape import shift_feature, wide_to_long
from waveloom.sources.tables import WIDE_CORE, StudyData
from waveloom.stats import weights
from waveloom.stats.bootstrap import BootstrapResampler, median_standard_errors
from waveloom.stats.distributions import weighted_distribution


def _get_weighted_people(
    wide: DataFrame, id_columns: Sequence[str] = (), patterns: Sequence[str] = ()
) -> DataFrame:
    """Return person-wave rows with a positive person ``weight``, including any additional requested columns."""
    long = wide_to_long(wide, ["hhidpn", *id_columns], ["r*wtresp", *patterns])
    return (
        long.filter(col("rwtresp") > 0)
        .withColumn("weight", col("rwtresp").cast("double"))
        .drop("rwtresp")
    )


def _read_weighted_incomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _get_weighted_people(
        StudyData(spark, data_dir).table(WIDE_CORE), patterns=["h*itot"]
    ).dropna(subset="hitot")


def scale_household_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale household weights to population totals. If members' weights differ, use the lowest ``hhidpn``'s."""
    data = StudyData(spark, data_dir)
    households = (
        wide_to_long(data.table(WIDE_CORE), ["hhidpn"], ["h*wthh"])
        .filter(col("hwthh") > 0)
        .groupBy("wave", household_of_id(col("hhidpn")).alias("household"))
        .agg(min_by("hwthh", "hhidpn").alias("raw_weight"))
    )
    totals = data.table("population_totals").filter(
        (col("margin") == "households") & (col("category") == 0)
    )
    return weights.scale_weights(
        households, "raw_weight", totals.select("wave", "population")
    )


def weighted_wave_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute person-weighted mean household income per wave, with standard errors clustered by household."""
    incomes = _read_weighted_incomes(spark, data_dir).withColumn(
        "household", household_of_id(col("hhidpn"))
    )
    return (
        weights.weighted_means(incomes, "hitot", "weight", "household")
        .select("wave", "rows", "clusters", "weight_sum", "mean", "std_error")
        .withColumnsRenamed(
            {"rows": "people", "clusters": "households", "mean": "mean_income"}
        )
    )


def income_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact person-weighted percentiles and the Gini coefficient of household income per wave."""
    quantiles = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}
    distribution = weighted_distribution(
        _read_weighted_incomes(spark, data_dir), "hitot", "weight", quantiles
    )
    return distribution.withColumnRenamed("rows", "people")


def bootstrap_errors(
    spark: SparkSession, data_dir: str, *, replicates: int = 500, seed: int = 0
) -> DataFrame:
    """Compute person-weighted median household income per wave and its change, with bootstrap standard errors.

    Households are resampled as clusters, stratified by their first member's cohort, with the same draws for all
    waves. The standard errors therefore account for members sharing an income, and for the same people contributing
    to both medians in a between-wave change.
    """
    household = household_of_id(col("hhidpn")).alias("cluster")
    wide = StudyData(spark, data_dir).table(WIDE_CORE)
    households = wide.groupBy(household).agg(
        min_by("racohort", "hhidpn").alias("stratum")
    )
    incomes = _read_weighted_incomes(spark, data_dir).select(
        household, "wave", col("hitot").alias("value"), "weight"
    )
    renames = {
        "clusters": "households",
        "median": "median_income",
        "change": "median_change",
    }
    return median_standard_errors(
        BootstrapResampler(incomes, households, replicates, seed)
    ).withColumnsRenamed(renames)


def weighted_sample(
    spark: SparkSession, data_dir: str, *, rate: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return each weighted person-wave row with its inclusion probability and whether it is sampled for ``seed``."""
    people = _get_weighted_people(StudyData(spark, data_dir).table(WIDE_CORE))
    return weights.sample_by_weight(people, "weight", PANEL_KEYS, rate, seed)


def rake_person_weights(
    spark: SparkSession, data_dir: str, *, passes: int = 20
) -> DataFrame:
    """Rake person weights so each wave matches the population margins for gender, race and age band."""
    data = StudyData(spark, data_dir)
    totals = data.table("population_totals")
    people = _get_weighted_people(
        data.table(WIDE_CORE), ["ragender", "raracem"], ["r*agey_b"]
    )
    categorized = people.withColumns(
        {"gender": col("ragender").cast("int"), "race": col("raracem").cast("int")}
    )
    banded = weights.with_band(categorized, "ragey_b", totals, "age")
    raked = weights.rake_weights(
        banded, "weight", ["gender", "race", "age"], totals, passes
    )
    return raked.select(*PANEL_KEYS, col("weight").alias("base_weight"), "raked_weight")


def nonresponse_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust weights for next-wave nonresponse by redistributing nonrespondents' weight to re-interviewed people.

    Weighting classes are defined by gender, age decade and health. Deceased people have left the population, so
    their weight is not redistributed.
    """
    wide = shift_feature(
        StudyData(spark, data_dir).table(WIDE_CORE), "riwstat", 1, "next"
    )
    people = _get_weighted_people(wide, ["ragender"], ["n*ext", "r*agey_b", "r*shlt"])
    next_status = col("next")
    survivors = people.filter(~next_status.isin(*DEAD)).withColumn(
        "decade", floor(col("ragey_b") / 10)
    )
    class_columns = ["ragender", "decade", "rshlt"]
    adjusted = weights.adjust_for_nonresponse(
        survivors, "weight", next_status == INTERVIEWED, class_columns
    )
    return adjusted.select(*PANEL_KEYS, "weight", "response_rate", "adjusted_weight")
