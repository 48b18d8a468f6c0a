"""Decode and rename variables from raw files, before any panel is built."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, isnull, when
from pyspark.sql.types import StructType

from waveloom.errors import ArchiveError
from waveloom.functions.cells import missing_reason
from waveloom.functions.keys import person_key
from waveloom.jobs.defaults import EXPLORE
from waveloom.operators import coverage, reshape
from waveloom.operators.harmonize import rename_variables
from waveloom.operators.selection import conform_to_schema, has_panel_level, is_section
from waveloom.plans.extract import (
    extract_cells,
    extract_columns,
    extract_section,
    find_files_with_fields,
)
from waveloom.plans.panel_join import PanelPlan
from waveloom.request import Request
from waveloom.runtime.bounded import create_metadata_df
from waveloom.runtime.storage import create_scratch_folder
from waveloom.sinks import csv
from waveloom.sources.archive import Archive
from waveloom.sources.cell_rows import decode_cells
from waveloom.sources.fixed_width import ReadOptions, decode_file
from waveloom.sources.manifest import DataFile
from waveloom.sources.positions import requested_fields
from waveloom.sources.tables import WIDE_CORE, StudyData, stata_file_id
from waveloom.study import ID_FIELDS, LEGACY, MAIL, PERSON_LEVEL

BACKGROUND_FIELDS = ("qb028", "qb047s", "qb089m1m", "qb999")
BACKGROUND_SCHEMA = (
    "hhid string, pn string, qb028 double, qb047s string, qb089m1m double"
)
PERSON_RECORD_SCHEMA = (
    "hhidpn bigint, raracem string, rabdate date, ralastiw timestamp_ntz, raheight float, ranote string, "
    "r12agey_b smallint, h12itot double"
)


def read_fixed_width(
    spark: SparkSession, data_dir: str, *, options: ReadOptions = ReadOptions()
) -> DataFrame:
    """Read the 2018 background variables under their original names. Return no rows if the file is unusable."""
    archive = StudyData(spark, data_dir).archive
    files = archive.files(
        (col("survey_year") == 2018) & (col("stem") == "h18b_r"), options.strict
    )
    if not files:
        return create_metadata_df(spark, [], BACKGROUND_SCHEMA)
    return conform_to_schema(
        decode_file(archive.lines(files), files[0], BACKGROUND_FIELDS, options),
        BACKGROUND_SCHEMA,
    )


def renamed_file(
    spark: SparkSession,
    data_dir: str,
    *,
    section: str = "a",
    request: Request | str = EXPLORE,
) -> DataFrame:
    """Read all fields of a section's latest person-level file, renaming the requested ones to their aliases."""
    data = StudyData(spark, data_dir)
    files = data.archive.files(is_section(section))
    if not files:
        raise ArchiveError(
            f"the archive has no usable person file of section {section}"
        )
    file = files[-1]
    aliases = {
        field.name: variable.alias
        for variable, field in requested_fields(file, data.request(request))
    }
    return rename_variables(decode_file(data.archive.lines([file]), file), aliases)


def read_stata(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str = WIDE_CORE,
    variables: str = PERSON_RECORD_SCHEMA,
) -> DataFrame:
    """Read selected variables from every Stata record, resolving labels, dates, long strings and missing codes.

    ``variables`` is a Spark DDL schema string with the variable names and their target types.
    """
    records = (
        StudyData(spark, data_dir)
        .stata(source)
        .read(StructType.fromDDL(variables).names)
    )
    return conform_to_schema(
        records.select(stata_file_id(), "*"),
        f"file_id bigint, row_no bigint, {variables}",
    )


def decode_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the whole archive into a long table of typed answers, usable without layouts. Blank cells are dropped."""
    archive = StudyData(spark, data_dir).archive
    fields = {
        file: [field for field in file.fields if field.name not in ID_FIELDS]
        for file in archive.files()
    }
    text_value = when(isnull("num_value"), col("cell")).alias("text_value")
    return (
        decode_cells(archive.lines(fields), fields)
        .filter("filled")
        .select(
            "record_id",
            "field_name",
            "survey_year",
            "stem",
            *ID_FIELDS,
            "num_value",
            text_value,
            "malformed",
        )
    )


def clean_sentinel_codes(
    spark: SparkSession, data_dir: str, *, request: Request | str = EXPLORE
) -> DataFrame:
    """Replace width-dependent sentinel codes (e.g. 9999) in requested numeric values with null and a missing reason."""
    data = StudyData(spark, data_dir)
    value = col("num_value")
    reason = missing_reason(value, col("width"))
    return (
        extract_cells(data.archive, data.request(request))
        .filter(value.isNotNull())
        .select(
            "record_id",
            "field_name",
            "survey_year",
            person_key().alias("hhidpn"),
            "var_alias",
            value.alias("raw_value"),
            when(reason.isNull(), value).alias("clean_value"),
            reason.alias("missing_reason"),
        )
    )


def write_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    single_file: bool = False,
    sort_by: Sequence[str] = (),
) -> DataFrame:
    """Export the free-text place of schooling and ID columns to CSV, and return the rows read back from the export."""
    request = Request.of(
        {"b047s": "school_place", "b028": "hispanic"}, text=["school_place"]
    )
    lines = extract_section(StudyData(spark, data_dir).archive, request, "b")
    export_df = lines.select(*ID_FIELDS, "wave", *request.aliases)
    path = output or f"{create_scratch_folder(spark, 'export')}/schooling.csv"
    csv.write_csv(export_df, path, single_file, sort_by)
    return csv.read_csv(spark, path, export_df.schema)


def harmonize_prefixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harmonize expectation variable names across the years whose field names have a wave-specific letter prefix."""
    request = Request.of(
        {
            "p014": "rpr_lose_job",
            "p166": "rpr_home_value_change",
            "p170": "home_value_x_percent_fill_pre_2016",
            "p197": "home_value_x_percent_fill_2016",
        }
    )
    lines = extract_section(StudyData(spark, data_dir).archive, request, "p")
    return lines.select("record_id", "survey_year", *ID_FIELDS, *request.aliases)


def _harmonize_files(
    archive: Archive, files: Sequence[DataFile], request: Request
) -> DataFrame:
    lines = extract_columns(archive, files, request)
    return lines.select(
        "record_id", "survey_year", "stem", *ID_FIELDS, *request.aliases
    )


def harmonize_legacy(
    spark: SparkSession, data_dir: str, *, request: Request | str = EXPLORE
) -> DataFrame:
    """Map the year-specific variable codes of 1992 to 2000 to common names via the request's many-to-one crosswalk."""
    data = StudyData(spark, data_dir)
    crosswalk = data.request(request).only(LEGACY)
    return _harmonize_files(
        data.archive, find_files_with_fields(data.archive, crosswalk), crosswalk
    )


def harmonize_suffixed(
    spark: SparkSession, data_dir: str, *, request: Request | str = EXPLORE
) -> DataFrame:
    """Map mail survey fields, which have a two-digit year suffix, to common names across years."""
    data = StudyData(spark, data_dir)
    codes = data.request(request).only(MAIL)
    return _harmonize_files(
        data.archive,
        find_files_with_fields(data.archive, codes, has_panel_level()),
        codes,
    )


def distinct_rows(
    spark: SparkSession, data_dir: str, *, request: Request | str = EXPLORE
) -> DataFrame:
    """Deduplicate identical legacy records and count the copies. Records that share a key but differ are kept."""
    records = harmonize_legacy(spark, data_dir, request=request).drop(
        "record_id", "stem"
    )
    return coverage.distinct_rows(records, count_as="copies")


def union_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the background section across years. The marital code is read as a string, as it is text in some years."""
    request = Request.of(
        {"b028": "hispanic", "b089m1m": "race", "b063": "marital_code"},
        text=["marital_code"],
    )
    lines = extract_section(StudyData(spark, data_dir).archive, request, "b")
    return lines.select(*ID_FIELDS, "wave", *request.aliases)


def join_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the interview, health cost and expectation sections, with a presence flag for each section."""
    archive = StudyData(spark, data_dir).archive
    sections = ("a", "n", "p")
    request = Request.of(
        {"a500": "rmonth_survey", "n106": "rhosp_cost_oop", "p014": "rpr_lose_job"}
    )
    joined = PanelPlan(request, archive.files(is_section(sections))).join(
        archive, list_sections=True
    )
    flags = (
        array_contains("sections", section).alias(f"in_{section}")
        for section in sections
    )
    return joined.select(*ID_FIELDS, "wave", *request.aliases, *flags)


def pivot_features(
    spark: SparkSession,
    data_dir: str,
    *,
    codes: Sequence[str] = ("a019", "c001", "c139", "n106", "lb032_2"),
) -> DataFrame:
    """Pivot answers from several sections to one row per person and wave, keeping each code's first non-null value."""
    cells = extract_cells(
        StudyData(spark, data_dir).archive,
        Request.of({code: code for code in codes}),
        col("level") == PERSON_LEVEL,
    )
    answers = cells.select(person_key(), "wave", "record_id", "var_alias", "num_value")
    answers = answers.toDF("hhidpn", "wave", "record_id", "feature", "value").dropna(
        subset=["hhidpn", "value"]
    )
    return reshape.pivot_features(
        answers, ["hhidpn", "wave"], codes, order_by="record_id"
    )
