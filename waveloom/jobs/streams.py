"""Jobs that read the archive's lines as a stream, with layouts and requests as static tables.

Each job processes all available data, stops, and returns its output table. Rerun it with the same ``output`` to
process new data incrementally; ``files_per_batch`` limits the micro-batch size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    isnotnull,
    isnull,
    weekday,
)

from waveloom.functions.keys import person_key
from waveloom.jobs.defaults import EXPLORE
from waveloom.jobs.households import read_tenure_lines
from waveloom.plans.extract import (
    extract_cells,
    extract_columns,
    extract_section,
    find_files_with_fields,
)
from waveloom.request import Request
from waveloom.runtime.storage import create_scratch_folder
from waveloom.sources.archive import LINES_TABLE, Archive, TableArchive
from waveloom.sources.positions import decode_ids
from waveloom.sources.tables import StudyData
from waveloom.streaming import panels
from waveloom.streaming.tables import append_stream, read_line_stream, overwrite_stream
from waveloom.study import CORE, COVER_SHEET_FIRST, ID_FIELDS, LEGACY


def _open_streaming_archive(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> Archive:
    archive = StudyData(spark, data_dir).archive
    lines = read_line_stream(spark, f"{data_dir}/{LINES_TABLE}", files_per_batch)
    return TableArchive(archive.listing(), lines, archive.study)


def _folder(spark: SparkSession, output: str | None) -> str:
    return output or create_scratch_folder(spark, "stream")


def stream_ingest_sections(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Decode incoming interview lines and append each exactly once to a table partitioned by wave."""
    request = Request.of(
        {"a500": "rmonth_survey", "a501": "ryear_survey", "a019": "age"}
    )
    lines = extract_section(
        _open_streaming_archive(spark, data_dir, files_per_batch), request, "a"
    )
    rows = lines.select(
        "record_id", *ID_FIELDS, person_key().alias("hhidpn"), "wave", *request.aliases
    )
    return append_stream(rows, _folder(spark, output), "wave").catch_up()


def stream_wave_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    request: Request | str = EXPLORE,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain running counts of cells, answers and malformed cells per survey year and requested variable."""
    archive = _open_streaming_archive(spark, data_dir, files_per_batch)
    cells = extract_cells(archive, StudyData(spark, data_dir).request(request))
    counts = cells.groupBy("survey_year", "var_alias").agg(
        count("*").alias("cells"),
        count_if("answered").alias("answers"),
        count_if("malformed").alias("malformed"),
    )
    return overwrite_stream(counts, _folder(spark, output)).catch_up()


def stream_delivery_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count lines received per week (starting Monday) and survey year to detect volume drops and missing IDs."""
    archive = _open_streaming_archive(spark, data_dir, files_per_batch)
    files = archive.files()
    received_date = col("received_at").cast("date")
    counts = (
        decode_ids(archive.lines(files), files)
        .groupBy(
            date_sub(received_date, weekday(received_date)).alias("week_start"),
            "survey_year",
        )
        .agg(
            count("*").alias("line_count"),
            count(person_key()).alias("person_lines"),
            count_if(isnull("hhid")).alias("keyless_lines"),
        )
    )
    return overwrite_stream(counts, _folder(spark, output)).catch_up()


def stream_distinct_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate lines within each file, regardless of how late a duplicate arrives."""
    lines = read_line_stream(spark, f"{data_dir}/{LINES_TABLE}", files_per_batch)
    return panels.deduplicate_lines(lines, _folder(spark, output)).catch_up()


def stream_household_representative(
    spark: SparkSession,
    data_dir: str,
    *,
    priority: Sequence[str] = COVER_SHEET_FIRST,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain one representative housing line per household, replacing it when a higher-ranked line arrives."""
    lines = read_tenure_lines(_open_streaming_archive(spark, data_dir, files_per_batch))
    return panels.maintain_household_representatives(
        lines, priority, _folder(spark, output)
    ).catch_up()


def stream_join_sections(
    spark: SparkSession,
    data_dir: str,
    *,
    max_days: int = 90,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Join each person's interview and expectation lines that arrived at most ``max_days`` apart."""
    request = Request.of({"a500": "rmonth_survey", "p014": "rpr_lose_job"})
    sections = ("a", "p")
    lines = extract_section(
        _open_streaming_archive(spark, data_dir, files_per_batch), request, sections
    ).select(
        "wave", *ID_FIELDS, "section", "record_id", "received_at", *request.aliases
    )
    pairs = panels.maintain_section_pairs(
        lines, sections, max_days, _folder(spark, output)
    ).catch_up()
    record_ids = (
        col(f"{section}.record_id").alias(f"{section}_record_id")
        for section in sections
    )
    return pairs.select(
        *record_ids,
        person_key().alias("hhidpn"),
        "wave",
        "a.rmonth_survey",
        "p.rpr_lose_job",
    )


def stream_panel_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    request: Request | str = EXPLORE,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert into a stored core panel keyed by person and wave, keeping the latest answer for each variable."""
    archive = _open_streaming_archive(spark, data_dir, files_per_batch)
    request = StudyData(spark, data_dir).request(request).only(CORE, LEGACY)
    lines = extract_columns(archive, find_files_with_fields(archive, request), request)
    person_lines = lines.withColumn("hhidpn", person_key()).filter(isnotnull("hhidpn"))
    return panels.maintain_latest_answers(
        person_lines, request.aliases, _folder(spark, output)
    ).catch_up()
