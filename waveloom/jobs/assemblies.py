"""End-to-end panel assembly jobs. Jobs that export data return the rows read back from the export."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, count_if, isnull

from waveloom.jobs.defaults import (
    BATCH,
    CODED_FEATURES,
    CORE_PATTERNS,
    EXPLORE,
    HOUSING,
    RACE_PATTERNS,
    SPENDING_PATTERNS,
)
from waveloom.operators.coverage import compute_join_coverage
from waveloom.plans.assembly import Assembly, AssemblySpec, WideSource, assemble
from waveloom.plans.panel import core_panel, mail_panel
from waveloom.plans.wide import stata_panel
from waveloom.request import Request
from waveloom.runtime.concurrency import map_concurrently
from waveloom.runtime.storage import create_scratch_folder
from waveloom.sources.fixed_width import ReadOptions
from waveloom.sources.tables import WIDE_CORE, WIDE_MAIL, StudyData
from waveloom.study import CORE, ID_FIELDS


def build_study_spec(
    study_data: StudyData,
    request: Request | str,
    core_patterns: Sequence[str] = (),
    mail_patterns: Sequence[str] = (),
    archive: str | None = None,
    strict: bool = False,
) -> AssemblySpec:
    """Build an assembly spec for the sources in a data folder. ``archive`` overrides the fixed-width archive path."""
    return AssemblySpec(
        archive=archive or study_data.folder,
        request=study_data.request(request),
        wide_core=WideSource(
            study_data.path(WIDE_CORE),
            tuple(core_patterns),
            study_data.path("value_labels"),
            CODED_FEATURES,
        ),
        wide_mail=WideSource(study_data.path(WIDE_MAIL), tuple(mail_patterns)),
        options=ReadOptions(strict),
        study=study_data.study,
    )


def _export_assembly(
    spark: SparkSession, spec: AssemblySpec, output: str | None
) -> DataFrame:
    return assemble(spark, spec, output or create_scratch_folder(spark, "export")).rows


def assemble_core_only(
    spark: SparkSession,
    data_dir: str,
    *,
    archive: str | None = None,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Export the housing request, which spans several household files, using only the core interviews."""
    return _export_assembly(
        spark,
        build_study_spec(StudyData(spark, data_dir), HOUSING, (), (), archive, strict),
        output,
    )


def assemble_two_sources(
    spark: SparkSession,
    data_dir: str,
    *,
    archive: str | None = None,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Export the batch request's core panel joined with the race variables of the wide core release."""
    return _export_assembly(
        spark,
        build_study_spec(
            StudyData(spark, data_dir), BATCH, RACE_PATTERNS, (), archive, strict
        ),
        output,
    )


def assemble_core_and_mail(
    spark: SparkSession,
    data_dir: str,
    *,
    archive: str | None = None,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Export the core panel joined with both mail sources, without reading the wide core release."""
    spec = build_study_spec(
        StudyData(spark, data_dir), EXPLORE, (), SPENDING_PATTERNS, archive, strict
    )
    return _export_assembly(spark, spec, output)


def assemble_four_sources(
    spark: SparkSession,
    data_dir: str,
    *,
    archive: str | None = None,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Export core, wide core, wide mail and mail data as one person-by-wave table."""
    spec = build_study_spec(
        StudyData(spark, data_dir),
        EXPLORE,
        CORE_PATTERNS,
        SPENDING_PATTERNS,
        archive,
        strict,
    )
    return _export_assembly(spark, spec, output)


def assemble_downloads(
    spark: SparkSession,
    data_dir: str,
    *,
    request: Request | str = EXPLORE,
    core_patterns: Sequence[str] = CORE_PATTERNS,
    mail_patterns: Sequence[str] = SPENDING_PATTERNS,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Export all four sources from the raw downloads: fixed-width files, plus Stata files for both wide releases.

    All input is read from ``data_dir``, so no preprocessed wide table is needed. The patterns select variables from
    each wide release; a release with no patterns is skipped.
    """
    study_data = StudyData(spark, data_dir)
    wide_sources = {
        source: WideSource(
            study_data.folder,
            tuple(patterns),
            coded=CODED_FEATURES,
            stata_source=source,
        )
        for source, patterns in ((WIDE_CORE, core_patterns), (WIDE_MAIL, mail_patterns))
    }
    return _export_assembly(
        spark,
        replace(build_study_spec(study_data, request, strict=strict), **wide_sources),
        output,
    )


def resume_assembly(
    spark: SparkSession,
    data_dir: str,
    *,
    first_sources: Sequence[str] = (CORE, WIDE_CORE),
    output: str | None = None,
) -> DataFrame:
    """Run part of the four-source assembly, resume it, and summarize the export per wave.

    The first run stops after ``first_sources``. The second reuses their output and builds only the remaining sources.
    """
    spec = build_study_spec(
        StudyData(spark, data_dir), EXPLORE, CORE_PATTERNS, SPENDING_PATTERNS
    )
    output = output or create_scratch_folder(spark, "export")
    work_folder = f"{output}/sources"
    Assembly(spark, spec, work_folder).build_sources(first_sources)
    exported_df = assemble(spark, spec, output, work_folder).rows
    return exported_df.groupBy("wave").agg(
        F.count("*").alias("row_count"),
        count_distinct("hhidpn").alias("people"),
        count_if(isnull("hhidpn")).alias("null_keys"),
        F.count("rmonth_survey").alias("with_month"),
        F.count("hitot").alias("with_income"),
        F.count("hctots").alias("with_spending"),
        F.count("rauto_pur_f").alias("with_car"),
    )


def assemble_stage_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    request: Request | str = EXPLORE,
    core_years: Sequence[int] = range(1992, 2017, 2),
) -> DataFrame:
    """Count non-missing values per wave and column in each source built from raw files, and after each join."""
    study_data = StudyData(spark, data_dir)
    archive, request = study_data.archive, study_data.request(request)
    builders = {
        "core": lambda: core_panel(archive, request, core_years),
        "stata_core": lambda: stata_panel(
            study_data.stata(WIDE_CORE), CORE_PATTERNS, CODED_FEATURES
        ),
        "stata_mail": lambda: stata_panel(
            study_data.stata(WIDE_MAIL), SPENDING_PATTERNS, CODED_FEATURES
        ),
        "mail": lambda: mail_panel(archive, request),
    }
    sources = list(builders)
    panels = map_concurrently(
        spark, lambda build: build().drop(*ID_FIELDS), builders.values()
    )
    stages = {source: [source] for source in sources} | {
        f"join{count}": sources[:count] for count in (2, 3, 4)
    }
    return compute_join_coverage(dict(zip(sources, panels)), stages)
