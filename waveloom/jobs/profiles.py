"""Profile the archive's fields, using exact statistics where feasible and fixed-size sketches otherwise."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from waveloom.functions.cells import plain_decimal
from waveloom.functions.keys import person_key
from waveloom.operators import profiling
from waveloom.sources.cell_rows import with_decoded_values
from waveloom.sources.positions import decode_ids
from waveloom.sources.tables import StudyData

# 2 ** 14 registers give a standard error of 0.8%.
_HLL_PRECISION_BITS = 14


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank, malformed, valid and distinct values per field, with the range and mean of numeric fields."""
    archive = StudyData(spark, data_dir).archive
    return profiling.profile_fields(archive, profiling.all_fields(archive.files()))


def unusual_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-canonical values in numeric fields, such as ``07``, ``1e1`` or ``NA``, and show how each decodes."""
    archive = StudyData(spark, data_dir).archive
    raw_counts = (
        profiling.read_raw_cells(archive, profiling.numeric_fields(archive.files()))
        .groupBy("raw", "is_text")
        .count()
    )
    return (
        with_decoded_values(raw_counts)
        .filter(col("malformed") | (col("cell") != plain_decimal(col("num_value"))))
        .groupBy("cell", "num_value", "malformed")
        .agg(F.sum("count").alias("cells"))
    )


def approx_field_quantiles(
    spark: SparkSession, data_dir: str, *, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the quartiles and 99th percentile of each numeric field to detect outliers and unit changes."""
    archive = StudyData(spark, data_dir).archive
    quantiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
    return profiling.field_quantiles(
        archive, profiling.numeric_fields(archive.files()), quantiles, rank_error
    )


def approx_frequent_codes(
    spark: SparkSession, data_dir: str, *, share: float = 0.05, tolerance: float = 0.01
) -> DataFrame:
    """Estimate each numeric field's most frequent values to reveal answer codes, heaping and refusal codes."""
    archive = StudyData(spark, data_dir).archive
    return profiling.frequent_values(
        archive, profiling.numeric_fields(archive.files()), share, tolerance
    )


def approx_people_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct person and household counts per survey and year. Year 0 is the rollup across all years."""
    archive = StudyData(spark, data_dir).archive
    files = archive.files()
    yearly_sketches = (
        decode_ids(archive.lines(files), files)
        .groupBy("survey", "survey_year")
        .agg(
            count("*").alias("lines"),
            hll_sketch_agg(person_key(), _HLL_PRECISION_BITS).alias("people"),
            hll_sketch_agg("hhid", _HLL_PRECISION_BITS).alias("households"),
        )
    )
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("people", "households")
    )
    return (
        yearly_sketches.withColumn("survey_year", explode(array("survey_year", lit(0))))
        .groupBy("survey", "survey_year")
        .agg(F.sum("lines").alias("line_count"), *estimates)
    )
