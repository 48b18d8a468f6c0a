"""Catalog jobs that describe the archive's contents and the files and fields a request would read."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    length,
    lit,
    lower,
    split,
    struct,
    substr,
    transform,
    when,
)

from waveloom.functions.values import map_lookup
from waveloom.jobs.defaults import BATCH
from waveloom.operators import selection
from waveloom.operators.profiling import answer_counts, with_line_counts
from waveloom.request import Request
from waveloom.runtime.bounded import collect_metadata, create_metadata_df
from waveloom.sources.dta import FIXED_STRING, LONG_STRING
from waveloom.sources.layouts import field_catalog
from waveloom.sources.tables import StudyData, stata_source_name
from waveloom.study import ID_FIELDS, YEARS_PER_WAVE, Study

logger = logging.getLogger(__name__)

_FILE_KEYS = ("survey_year", "stem")


def _filter_valid_files(manifest_df: DataFrame) -> DataFrame:
    return manifest_df.filter(isnull("problem"))


def _extract_field_code(study: Study) -> Column:
    """Strip the year's prefix and suffix from a field name to get its code; null for IDs or if either is missing."""
    affixes_by_year = {
        year.year: {"prefix": year.prefix, "suffix": year.suffix}
        for year in study.years
    }
    affixes = map_lookup(
        col("survey_year"), affixes_by_year, "struct<prefix: string, suffix: string>"
    )
    name = col("field_name")
    prefix = affixes["prefix"]
    suffix = affixes["suffix"]
    code = substr(
        name, length(prefix) + 1, length(name) - length(prefix) - length(suffix)
    )
    return when(
        name.startswith(prefix) & name.endswith(suffix) & ~name.isin(*ID_FIELDS), code
    )


def survey_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive manifest: each layout with its data file, wave and line count."""
    archive = StudyData(spark, data_dir).archive
    files_df = archive.manifest.select(
        *_FILE_KEYS,
        "survey",
        "section",
        "level",
        "raw_wave",
        "wave",
        "layout_path",
        "data_path",
    )
    return with_line_counts(files_df, archive, "data_path")


def layout_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields of all valid layouts with their position, type and label. Warn about each invalid layout."""
    layouts_df = StudyData(spark, data_dir).archive.manifest.dropna(
        subset="layout_path"
    )
    for (path,) in sorted(
        collect_metadata(
            layouts_df.filter(isnull("fields")).select("layout_path"), "invalid layouts"
        )
    ):
        logger.warning("%s is not a valid layout", path)
    return field_catalog(layouts_df, "layout_path").withColumnRenamed(
        "layout_path", "file_path"
    )


def select_files(
    spark: SparkSession, data_dir: str, *, study: Study | None = None
) -> DataFrame:
    """List the valid files that match each saved request by name. Pass a ``study`` to extend the section rules."""
    study_data = StudyData(spark, data_dir, study)
    match_exprs = (
        when(selection.matches_request(request, study_data.study), name)
        for name, request in study_data.requests.items()
    )
    request_name = explode(array_compact(array(*match_exprs).cast("array<string>")))
    return _filter_valid_files(study_data.archive.manifest).select(
        request_name.alias("request_name"), *_FILE_KEYS, "data_path"
    )


def panel_level_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid files and lines per year and level, for the person and household levels that panels can use."""
    archive = StudyData(spark, data_dir).archive
    files_df = selection.filter_levels(_filter_valid_files(archive.manifest)).select(
        "survey_year", "level", "data_path"
    )
    grouped = with_line_counts(files_df, archive, "data_path").groupBy(
        "survey_year", "level"
    )
    return grouped.agg(
        count("*").alias("file_count"), F.sum("line_count").alias("line_count")
    )


def section_savings(
    spark: SparkSession, data_dir: str, *, request: Request | str = BATCH
) -> DataFrame:
    """Compare the counts of valid files and lines in a request's sections with the totals for each year."""
    study_data = StudyData(spark, data_dir)
    is_requested = selection.has_requested_section(
        study_data.request(request), study_data.study
    )
    files_df = _filter_valid_files(study_data.archive.manifest).select(
        "survey_year", "data_path", is_requested.alias("wanted")
    )
    return (
        with_line_counts(files_df, study_data.archive, "data_path")
        .groupBy("survey_year")
        .agg(
            count("*").alias("file_count"),
            count_if("wanted").alias("selected_files"),
            F.sum("line_count").alias("line_count"),
            F.sum(when(col("wanted"), col("line_count")).otherwise(0)).alias(
                "selected_lines"
            ),
        )
    )


def selected_fields(
    spark: SparkSession, data_dir: str, *, request: Request | str = BATCH
) -> DataFrame:
    """List the character ranges a request reads from each matching file, including ID fields, with line counts."""
    study_data = StudyData(spark, data_dir)
    request = study_data.request(request)
    files_df = _filter_valid_files(study_data.archive.manifest).filter(
        selection.matches_request(request, study_data.study)
    )
    fields_df = selection.select_variables(
        field_catalog(files_df, *_FILE_KEYS, "data_path"), request, study_data.study
    )
    return with_line_counts(fields_df, study_data.archive, "data_path").drop(
        "data_path", "field_no", "label"
    )


def variable_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files containing each field and their answers, per saved request, variable code and year."""
    study_data = StudyData(spark, data_dir)
    requested_rows = [
        {
            "request_name": name,
            "survey_year": year.year,
            "var_code": variable.code,
            "var_alias": variable.alias,
            "field_name": year.field_name(variable.code),
        }
        for name, request in study_data.requests.items()
        for year in study_data.study.years
        for variable in request.only(year.scheme).variables
    ]
    field_keys = {(row["survey_year"], row["field_name"]) for row in requested_rows}
    fields_by_file = {
        file: [
            field for field in file.fields if (file.year.year, field.name) in field_keys
        ]
        for file in study_data.archive.files()
    }
    counts_df = (
        answer_counts(study_data.archive, fields_by_file)
        .groupBy("survey_year", "field_name")
        .agg(
            count("*").cast("int").alias("file_count"),
            F.min("stem").alias("first_stem"),
            F.sum("answers").alias("answers"),
        )
    )
    requested_df = create_metadata_df(
        spark,
        requested_rows,
        "request_name string, survey_year int, var_code string, var_alias string, field_name string",
    )
    return (
        requested_df.join(counts_df, ["survey_year", "field_name"], "left")
        .select(*requested_df.columns, "file_count", "first_stem", "answers")
        .fillna(0, ["file_count", "answers"])
    )


def codebook_search(
    spark: SparkSession, data_dir: str, *, terms: Sequence[str] = ("home", "value")
) -> DataFrame:
    """Find fields whose label contains every term as a whole word, with their variable codes and answer counts."""
    archive = StudyData(spark, data_dir).archive
    label_tokens = transform(split("label", r"[^\p{L}\p{N}]+"), lower)
    unmatched_terms = array_except(lit([term.lower() for term in terms]), label_tokens)
    matches_df = (
        field_catalog(_filter_valid_files(archive.manifest), *_FILE_KEYS)
        .filter(array_size(unmatched_terms) == 0)
        .select(
            *_FILE_KEYS,
            "field_name",
            coalesce(_extract_field_code(archive.study), "field_name").alias("code"),
            "label",
        )
    )
    rows = collect_metadata(matches_df, "matching fields")
    field_keys = {(row.survey_year, row.stem, row.field_name) for row in rows}
    fields_by_file = {
        file: [
            field
            for field in file.fields
            if (file.year.year, file.stem, field.name) in field_keys
        ]
        for file in archive.files()
    }
    metadata_df = create_metadata_df(
        spark, [row.asDict() for row in rows], matches_df.schema.toDDL()
    )
    return metadata_df.join(
        answer_counts(archive, fields_by_file), [*_FILE_KEYS, "field_name"]
    )


def layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift between consecutive core waves: variables added, removed, or changed in type or width."""
    archive = StudyData(spark, data_dir).archive
    layouts_df = archive.manifest.dropna(subset=["section", "fields"]).withColumn(
        "series", substr("stem", lit(4))
    )
    field_spec = struct(
        "field_type", (col("end_pos") - col("start_pos") + 1).alias("width")
    )
    fields_df = (
        field_catalog(layouts_df, *_FILE_KEYS)
        .select(
            *_FILE_KEYS,
            _extract_field_code(archive.study).alias("code"),
            field_spec.alias("field"),
        )
        .dropna(subset="code")
    )

    next_year = (col("survey_year") + YEARS_PER_WAVE).alias("survey_year")
    previous_layouts_df = layouts_df.groupBy(next_year, "series").agg(
        F.min("stem").alias("old_stem")
    )
    layout_pairs_df = layouts_df.join(
        previous_layouts_df, ["survey_year", "series"]
    ).select(*_FILE_KEYS, "old_stem")
    new_fields_df = layout_pairs_df.join(fields_df, list(_FILE_KEYS)).select(
        *_FILE_KEYS, "code", col("field").alias("new")
    )
    old_fields_df = layout_pairs_df.join(
        fields_df.select(
            next_year, col("stem").alias("old_stem"), "code", col("field").alias("old")
        ),
        ["survey_year", "old_stem"],
    )
    change_type = (
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .when(col("old.field_type") != col("new.field_type"), "type_changed")
        .when(col("old.width") != col("new.width"), "width_changed")
    )
    width_cols = (
        col(f"{side}.width").alias(f"{side}_width") for side in ("old", "new")
    )
    return (
        new_fields_df.join(old_fields_df, [*_FILE_KEYS, "code"], "full")
        .select(*_FILE_KEYS, "code", change_type.alias("change"), *width_cols)
        .dropna(subset="change")
    )


def stata_codebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the Stata release's variables with storage types and missing-value counts, to help choose patterns."""
    storage = col("storage")
    storage_type = when(storage.isin(FIXED_STRING, LONG_STRING), "string").otherwise(
        storage
    )
    return (
        StudyData(spark, data_dir)
        .stata()
        .fill_counts()
        .groupBy(stata_source_name(), "variable", storage_type.alias("storage_type"))
        .agg(
            count("*").alias("file_count"),
            F.sum("records").alias("record_count"),
            F.sum("missing").alias("missing_count"),
            F.sum("labelled").alias("labelled_count"),
        )
    )
