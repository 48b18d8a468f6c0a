"""Data quality checks for the archive and consistency checks across sources."""

import logging
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)

from waveloom.functions.keys import household_of_key, pad_key, person_key
from waveloom.functions.waves import align_wave, wave_of_year
from waveloom.jobs.defaults import BATCH, EXPLORE
from waveloom.jobs.panels import core_panel
from waveloom.operators.coverage import panel_spine
from waveloom.operators.joins import PANEL_KEYS, disable_broadcast
from waveloom.operators.reshape import wide_to_long
from waveloom.operators.selection import is_section
from waveloom.operators.validation import (
    validate_lines,
    find_path_problems,
    find_duplicate_keys,
)
from waveloom.plans.extract import extract_answers
from waveloom.plans.panel import plan_survey
from waveloom.plans.provenance import trace_answer_lineage
from waveloom.plans.wide import release_waves, wide_keys, wide_panel
from waveloom.request import Request
from waveloom.runtime.storage import (
    Storage,
    read_parquet_like,
    create_scratch_folder,
    stage,
)
from waveloom.sources.positions import decode_ids
from waveloom.sources.tables import WIDE_CORE, StudyData
from waveloom.stats.distributions import distribution_shifts
from waveloom.study import CORE, MAIL

logger = logging.getLogger(__name__)


def validate_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unexpected, unpaired, invalid, empty and unlisted files. Warn about each year with no usable file."""
    archive = StudyData(spark, data_dir).archive
    covered_years = {file.year for file in archive.files(isnull("problem"))}
    for year in archive.study.years:
        if year not in covered_years:
            logger.warning(
                "the %s survey of %d has no usable file", year.survey, year.year
            )
    return find_path_problems(archive)


def quarantine_lines(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Validate each line against its layout, quarantine invalid lines, and return them with the failure reason.

    A single write produces the ``status=accepted`` and ``status=quarantined`` partitions, so each line is in exactly
    one. Output goes to ``output/run-N``. The number increments on every run, so reruns never modify earlier output.
    """
    archive, output = StudyData(
        spark, data_dir
    ).archive, output or create_scratch_folder(spark, "checked")
    run_ids = [
        int(match[1])
        for name in Storage(spark).names(output)
        if (match := re.fullmatch(r"run-([0-9]+)", name))
    ]
    run_dir = f"{output}/run-{max(run_ids, default=0) + 1}"
    validated = validate_lines(archive.lines(), archive.files())
    status = when(isnull("reason"), "accepted").otherwise("quarantined")
    lines_with_status = validated.withColumn("status", status)
    lines_with_status.write.parquet(run_dir, partitionBy="status")
    quarantined = read_parquet_like(lines_with_status, run_dir).filter(
        col("status") == "quarantined"
    )
    return quarantined.select(
        "record_id", "file_path", "reason", "field_name", "cell_text"
    )


def trace_panel_answers(
    spark: SparkSession,
    data_dir: str,
    *,
    request: Request | str = BATCH,
    years: Iterable[int] | None = None,
) -> DataFrame:
    """Trace each core panel answer to its source file, line, field and raw text to audit unexpected values."""
    data = StudyData(spark, data_dir)
    return trace_answer_lineage(
        plan_survey(data.archive, data.request(request), CORE, years), data.archive
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate person keys within a file, which would cause join fan-out. One variant means exact duplicates."""
    archive = StudyData(spark, data_dir).archive
    files = [file for file in archive.files() if file.has_people]
    return find_duplicate_keys(archive.lines(files), files)


def person_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first year, last year and line count for each person key in the archive."""
    archive = StudyData(spark, data_dir).archive
    files = [file for file in archive.files() if file.has_people]
    return (
        decode_ids(archive.lines(files), files)
        .groupBy(person_key().alias("hhidpn"))
        .agg(
            F.min("survey_year").alias("first_year"),
            F.max("survey_year").alias("last_year"),
            count("*").alias("line_count"),
        )
        .filter(isnotnull("hhidpn"))
    )


def mail_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each mail survey year to its core wave, counting its respondents and those also present in that wave."""
    archive = StudyData(spark, data_dir).archive
    files = [file for file in archive.files() if file.has_people]
    survey = col("survey")
    wave = align_wave(wave_of_year(col("survey_year")))
    return (
        decode_ids(archive.lines(files), files)
        .groupBy(person_key().alias("hhidpn"), wave.alias("wave"))
        .agg(
            F.min(when(survey == MAIL, col("survey_year"))).alias("survey_year"),
            bool_or(survey == CORE).alias("in_core"),
        )
        .dropna(subset=["hhidpn", "survey_year"])
        .groupBy("survey_year", "wave")
        .agg(count("*").alias("people"), count_if("in_core").alias("in_core"))
    )


def fieldwork_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count interviews per wave and calendar year. ``waves_late`` > 0 means fieldwork ran past the wave's year."""
    interviews = wide_to_long(
        StudyData(spark, data_dir).table(WIDE_CORE), [], ["r*iwend"]
    ).dropna(subset="riwend")
    return (
        interviews.groupBy("wave", F.year("riwend").alias("interview_year"))
        .agg(count("*").alias("interviews"))
        .withColumn("waves_late", wave_of_year(col("interview_year")) - col("wave"))
    )


def source_overlap(
    spark: SparkSession, data_dir: str, *, request: Request | str = BATCH
) -> DataFrame:
    """Reconcile core panel and wide release row counts with their inner and outer join counts, per wave."""
    core_keys = core_panel(spark, data_dir, request=request).select(
        *PANEL_KEYS, lit("core").alias("source")
    )
    release_keys = wide_keys(StudyData(spark, data_dir).table(WIDE_CORE)).withColumn(
        "source", lit("wide")
    )
    core_rows = col("core_rows")
    wide_rows = col("wide_rows")
    is_null_key = isnull("hhidpn")
    count_exprs = {
        "core_rows": core_rows,
        "wide_rows": wide_rows,
        "matched_rows": when(wide_rows > 0, core_rows),
        "null_key_rows": when(is_null_key, core_rows),
        "core_only_rows": when((wide_rows == 0) & ~is_null_key, core_rows),
        "wide_only_rows": when(core_rows == 0, wide_rows),
        "outer_rows": greatest(core_rows, wide_rows),
    }
    return (
        panel_spine(core_keys.unionByName(release_keys), ["core", "wide"])
        .groupBy("wave")
        .agg(
            *(
                coalesce(F.sum(expr), lit(0)).alias(name)
                for name, expr in count_exprs.items()
            )
        )
    )


def unmatched_core_keys(
    spark: SparkSession, data_dir: str, *, request: Request | str = BATCH
) -> DataFrame:
    """Return the core person-wave keys that an inner join with the wide release would drop, with the reason."""
    wide = StudyData(spark, data_dir).table(WIDE_CORE)
    release_keys = wide.select(pad_key(col("hhidpn")).alias("hhidpn"))
    household = household_of_key(col("hhidpn")).alias("household")
    # Materialize so Spark can split a skewed join partition if many unmatched people share one household.
    release_households = stage(
        release_keys.select(household, lit("person_absent").alias("reason")).distinct(),
        "households",
    )
    unmatched_keys = (
        core_panel(spark, data_dir, request=request)
        .filter(isnotnull("hhidpn") & col("wave").isin(release_waves(wide)))
        .groupBy(*PANEL_KEYS)
        .agg(count("*").alias("core_rows"))
        .join(release_keys, "hhidpn", "anti")
    )
    return (
        unmatched_keys.select("*", household)
        .join(release_households, "household", "left")
        .select(
            *PANEL_KEYS,
            coalesce("reason", lit("household_absent")).alias("reason"),
            "core_rows",
        )
    )


def cross_source_age_check(
    spark: SparkSession, data_dir: str, *, tolerance: float = 1
) -> DataFrame:
    """Check keys and waves by finding interview ages that differ from the wide release by more than ``tolerance``."""
    data = StudyData(spark, data_dir)
    core_ages = extract_answers(
        data.archive, Request.of({"a019": "age"}), is_section("a")
    ).select(
        "record_id",
        person_key().alias("hhidpn"),
        "wave",
        col("num_value").alias("core_age"),
    )
    wide_ages = wide_panel(data.table(WIDE_CORE), ["r*agey_b"]).withColumnRenamed(
        "ragey_b", "wide_age"
    )
    age_diff = col("core_age") - col("wide_age")
    return (
        core_ages.join(disable_broadcast(wide_ages), list(PANEL_KEYS))
        .filter(F.abs(age_diff) > tolerance)
        .select(*core_ages.columns, "wide_age", age_diff.alias("gap"))
    )


def answer_drift(
    spark: SparkSession, data_dir: str, *, request: Request | str = EXPLORE
) -> DataFrame:
    """Measure distribution drift per alias between consecutive survey years, on a scale from 0 to 1.

    High drift suggests that a code's meaning or unit changed, or that a crosswalk maps different questions to the
    same alias. Refused and unknown codes are excluded.
    """
    data = StudyData(spark, data_dir)
    answers = extract_answers(data.archive, data.request(request))
    shifts = distribution_shifts(answers, "var_alias", "survey_year", "num_value")
    return shifts.toDF(
        "var_alias",
        "survey_year",
        "previous_year",
        "answers",
        "previous_answers",
        "distance",
    )
