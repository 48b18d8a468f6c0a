"""Validate an archive's paths against its naming conventions, and its lines against their layouts."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    octet_length,
    sha2,
    substr,
    transform,
    when,
)

from waveloom.functions.cells import (
    decode_number,
    is_filled,
    rtrim_padding,
    trim_padding,
)
from waveloom.sources.archive import Archive
from waveloom.sources.manifest import DataFile, classify_paths
from waveloom.sources.positions import (
    FIELDS_TYPE,
    cut,
    decode_ids,
    field_record,
    is_blank_line,
    with_ids,
    with_layout,
)

_DIGEST_LENGTH = 64

# Fast path: skip per-cell validation when the concatenated cells are all digits and too short to overflow a double.
_PLAIN_DIGITS = r"^[0-9]{0,308}+\z"


def find_path_problems(archive: Archive) -> DataFrame:
    """Return one row per ``file_path`` and ``problem``, with the file's ``line_count``."""
    paths_df = classify_paths(archive.listing(), archive.study).select(
        "file_path", "survey_year", "stem", "is_layout"
    )
    manifest_df = archive.manifest.select(
        "survey_year", "stem", "layout_path", "data_path", "fields"
    )
    counts_df = archive.lines().groupBy("file_path").agg(count("*").alias("line_count"))
    is_listed = isnotnull("is_layout")
    is_recognized = isnotnull("survey_year")
    is_layout = is_recognized & col("is_layout")
    is_data = is_recognized & ~col("is_layout")
    checks = {
        "stray": is_listed & ~is_recognized,
        "missing_data": is_layout & isnull("data_path"),
        "missing_layout": is_data & isnull("layout_path"),
        "invalid_layout": is_layout & isnull("fields"),
        "empty_data": is_data & isnull("line_count"),
        "unlisted": ~is_listed,
    }
    problems = array_compact(
        array(*(when(condition, problem) for problem, condition in checks.items()))
    )
    return (
        paths_df.join(manifest_df, ["survey_year", "stem"], "left")
        .join(counts_df, "file_path", "full")
        .select(
            "file_path",
            explode(problems).alias("problem"),
            coalesce("line_count", lit(0)).alias("line_count"),
        )
    )


def validate_lines(lines_df: DataFrame, files: Iterable[DataFile]) -> DataFrame:
    """Add each line's first failure ``reason`` (or null), plus ``field_name`` and ``cell_text`` for malformed numbers.

    ``files`` lists the usable files. Short or duplicate lines are not in themselves invalid.
    """
    layouts_by_file = {
        file: {
            "_fields": [field_record(field) for field in file.fields],
            "_numbers": [
                field_record(field) for field in file.fields if not field.is_text
            ],
            "_end": max(field.end for field in file.fields),
        }
        for file in files
    }
    with_layout_df = with_layout(
        lines_df,
        layouts_by_file,
        f"_fields {FIELDS_TYPE}, _numbers {FIELDS_TYPE}, _end int",
        how="left",
    )
    malformed_flags = transform(
        "_cells", lambda raw: is_filled(raw) & isnull(decode_number(raw))
    )
    needs_cell_validation = ~concat_ws("", "_cells").rlike(_PLAIN_DIGITS)
    first_malformed_pos = col("_first_malformed")
    reason = (
        when(isnull("_fields"), "unusable_file")
        .when(is_blank_line("_fields"), "blank")
        .when(isnull("hhid") | (isnotnull("_pn") & isnull("pn")), "missing_key")
        .when(first_malformed_pos > 0, "malformed_number")
        .when(is_filled(substr("line_text", col("_end") + 1)), "overlong")
    )
    malformed_field = when(
        col("reason") == "malformed_number", get("_numbers", first_malformed_pos - 1)
    )
    return (
        with_ids(with_layout_df)
        .withColumn("_cells", transform("_numbers", cut))
        .withColumn(
            "_first_malformed",
            when(
                needs_cell_validation, array_position(malformed_flags, True).cast("int")
            ),
        )
        .withColumn("reason", reason)
        .withColumns(
            {
                "field_name": malformed_field["name"],
                "cell_text": trim_padding(cut(malformed_field)),
            }
        )
        .select(*lines_df.columns, "reason", "field_name", "cell_text")
    )


def line_fingerprint(line: Column) -> Column:
    """Return a compact key for comparing lines: the line itself, or its SHA-256 digest if that is shorter."""
    return when(octet_length(line) < _DIGEST_LENGTH, line).otherwise(sha2(line, 256))


def find_duplicate_keys(lines_df: DataFrame, files: Iterable[DataFile]) -> DataFrame:
    """Find duplicate person keys per file, with their line count, number of text ``variants`` and first ``record_id``."""
    key_cols = ["survey_year", "stem", "hhid", "pn"]
    return (
        decode_ids(lines_df, files)
        .dropna(subset=["hhid", "pn"])
        .groupBy(*key_cols, line_fingerprint(rtrim_padding(col("line_text"))))
        .agg(count("*").alias("copies"), F.min("record_id").alias("record_id"))
        .groupBy(*key_cols)
        .agg(
            F.sum("copies").alias("line_count"),
            count("*").alias("variants"),
            F.min("record_id").alias("first_record_id"),
        )
        .filter(col("line_count") > 1)
    )
