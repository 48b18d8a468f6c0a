"""Jobs that incrementally update a stored table.

Each job initializes the table if it does not exist at ``output`` yet, and otherwise resumes from the stored state.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from waveloom.jobs.defaults import BATCH, CODED_FEATURES, CORE_PATTERNS, EXPLORE
from waveloom.jobs.panels import wide_core_panel
from waveloom.operators.changes import get_latest_rows
from waveloom.operators.selection import conform_to_schema
from waveloom.plans.conversion import Conversion
from waveloom.plans.panel import plan_survey, survey_years
from waveloom.plans.panel_join import stage_decoded_lines
from waveloom.plans.updates import (
    merge_decoded,
    merge_lines,
    init_release_table,
    write_panel_years,
    upsert_release,
)
from waveloom.plans.wide import read_matching_variables, wide_panel
from waveloom.request import Request
from waveloom.runtime.storage import create_scratch_folder
from waveloom.sinks.wave_table import WaveTable, is_initialized, stored_waves
from waveloom.sources.positions import decode_ids
from waveloom.sources.stata import RECORD_COLUMNS
from waveloom.sources.tables import WIDE_CORE, StudyData, stata_file_id
from waveloom.study import CORE


def append_new_wave(
    spark: SparkSession,
    data_dir: str,
    *,
    request: Request | str = EXPLORE,
    releases: Sequence[int] = (2018, 2018),
    output: str | None = None,
) -> DataFrame:
    """Load each released year into a stored core panel, reading only that year's files, and return the table.

    A re-released year overwrites its wave, so rows are not duplicated. Earlier years are backfilled only if they are
    missing from the table.
    """
    data = StudyData(spark, data_dir)
    request, path = data.request(request), output or create_scratch_folder(
        spark, "panel"
    )
    earlier_years = [
        year
        for year in survey_years(data.archive, request, CORE)
        if year < min(releases)
    ]
    existing_waves = stored_waves(spark, path) if is_initialized(spark, path) else []
    if missing_years := [
        year
        for year in earlier_years
        if data.study.year(year).wave not in existing_waves
    ]:
        write_panel_years(data.archive, request, missing_years, path)
    for year in releases:
        table = write_panel_years(data.archive, request, [year], path)
    return table.read()


def merge_late_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    request: Request | str = BATCH,
    output: str | None = None,
) -> DataFrame:
    """Merge late-arriving lines into the stored core panel built from on-time lines, and return the changed rows.

    A line is late if it was received on or after 1 July of the year after its survey year.
    """
    data = StudyData(spark, data_dir)
    archive = data.archive
    path = output or create_scratch_folder(spark, "panel")
    plan = plan_survey(archive, data.request(request), CORE)
    is_late = expr("received_at >= make_date(survey_year + 1, 7, 1)").eqNullSafe(True)
    if is_initialized(spark, path):
        lines = archive.lines(plan.files)
        empty_panel = plan.of_waves([]).join(archive)
        late_lines = decode_ids(lines, plan.files).filter(is_late).select(lines.columns)
        return merge_lines(
            WaveTable(spark, path, empty_panel.schema), plan, archive, late_lines
        )

    # The first run needs every line anyway, so decode once and reuse the result for the initial panel and the merge.
    decoded = stage_decoded_lines(plan.decode(archive).withColumn("_is_late", is_late))
    initial_panel = plan.join_decoded(decoded.filter("NOT _is_late"), distinct=True)
    table = WaveTable(spark, path, initial_panel.schema)
    table.replace(initial_panel, table.waves())
    return merge_decoded(table, plan, decoded, col("_is_late"))


def upsert_wide_release(
    spark: SparkSession,
    data_dir: str,
    *,
    patterns: Sequence[str] = CORE_PATTERNS,
    output: str | None = None,
) -> DataFrame:
    """Upsert the current release into the table built from the earlier (Stata) one, and return it with merge actions.

    Stata records are deduplicated per person, keeping the last record of the highest-numbered file.
    """
    records = read_matching_variables(
        StudyData(spark, data_dir).stata(WIDE_CORE), patterns, CODED_FEATURES
    )
    latest = get_latest_rows(
        records, ["hhidpn"], [stata_file_id(), *RECORD_COLUMNS]
    ).drop(*RECORD_COLUMNS)
    current = wide_core_panel(spark, data_dir, patterns=patterns)
    earlier = conform_to_schema(wide_panel(latest, patterns), current.schema.toDDL())
    table = init_release_table(
        earlier, output or create_scratch_folder(spark, "release")
    )
    upsert_release(table, current)
    return table.read()


def convert_archive(
    spark: SparkSession,
    data_dir: str,
    *,
    pause_after: int = 2006,
    output: str | None = None,
) -> DataFrame:
    """Convert every usable file to typed Parquet in two runs, and return a summary of the output.

    The first run stops after the year ``pause_after``. The second resumes, skipping the files already converted.
    """
    archive = StudyData(spark, data_dir).archive
    folder = output or create_scratch_folder(spark, "converted")
    Conversion(archive, folder).run(
        year.year for year in archive.study.years if year.year <= pause_after
    )
    conversion = Conversion(archive, folder)
    conversion.run()
    return conversion.summary()
