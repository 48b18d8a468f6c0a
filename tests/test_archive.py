"""Tests for layout parsing, manifests, and the folder and table archive formats."""

import pytest
from pyspark.sql.functions import size

from tests.archives import (
    ID_LAYOUT,
    REQUEST,
    SAMPLE,
    make_core_files,
    layout,
    write_archive_folder,
    write_tables,
)
from tests.support import assert_same_rows, collect_sorted_rows, settings
from waveloom import (
    ArchiveError,
    Request,
    RequestError,
    Study,
    core_years,
    filter_levels,
    mail_years,
    open_archive,
    select_sections,
)
from waveloom.jobs import catalog, panels, quality
from waveloom.sources.layouts import field_catalog, with_fields


def parse_layout_texts(spark, texts):
    return with_fields(
        spark.createDataFrame(list(enumerate(texts)), "number int, layout_text string")
    )


def test_parses_layout_syntax_variants_and_labels(spark):
    text = (
        "/* RAW_INPUTS */ data x;\r\nInput\r\n\r\n\tHHID$1-6\r\n pn $ 7 - 9 Q1 10\n Q11 11- 12;\r\n"
        'LABEL Q11 = "ELEVEN; INPUT" q1="first" Q1 = "second" PN = "" XHHID = "other";'
    )
    assert field_catalog(parse_layout_texts(spark, [text])).orderBy(
        "field_no"
    ).collect() == [
        (1, "hhid", "string", 1, 6, None),
        (2, "pn", "string", 7, 9, ""),
        (3, "q1", "double", 10, 10, "first"),
        (4, "q11", "double", 11, 12, "ELEVEN; INPUT"),
    ]


def test_invalid_layouts_have_no_fields(spark):
    invalid_specs = [
        "",
        "PN $ 1-3",
        "HHID 1 hhid 2",
        "HHID 0-3",
        "HHID 4-3",
        "HHID 1 @5 X 2.",
        "HHID 1-6X 7",
        "HHID 1 _X 2",
    ]
    invalid_specs += ["HHID 1-", "HHID 1 X", "HHID 1-99999999999", "HHID 1 É 2"]
    texts = [
        None,
        "",
        "INPUT HHID $ 1-6",
        "MY_INPUT HHID $ 1-6;",
        *map(layout, invalid_specs),
    ]
    assert parse_layout_texts(spark, texts).dropna(subset="fields").collect() == []


def test_parses_layout_with_thousands_of_fields(spark):
    text = layout(
        "HHID $ 1-6 "
        + " ".join(f"V{position} {position}" for position in range(7, 5000))
    )
    assert parse_layout_texts(spark, [text]).select(size("fields")).first()[0] == 4994


def test_folder_and_table_archives_are_equivalent(spark, tmp_path):
    unusable_files = {
        "core/h14sas/H14A_R.sas": "",
        "core/h14da/H14A_R.da": ["a\rb", ""],
    }
    files = {**SAMPLE, **make_core_files(2016, "H16A_R", ID_LAYOUT), **unusable_files}
    folder = write_archive_folder(tmp_path / "folder", files)
    tables = write_tables(tmp_path / "tables", files)
    for job in (catalog.survey_manifest, quality.validate_archive):
        assert_same_rows(job(spark, folder), job(spark, tables))
    sorted_lines = [
        open_archive(spark, location)
        .lines()
        .sort("file_path", "record_id")
        .select("file_path", "line_text")
        .collect()
        for location in (folder, tables)
    ]
    assert sorted_lines[0] == sorted_lines[1]


def test_record_ids_preserve_line_order_across_splits_and_part_files(spark, tmp_path):
    lines = [f"{i:09}" for i in range(3000)]
    part_files = {
        "core/h18da/H18A_R.da/part-0": lines[:700],
        "core/h18da/H18A_R.da/part-1": lines[700:],
    }
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 2500,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        lines_df = open_archive(
            spark, write_archive_folder(tmp_path, part_files)
        ).lines()
        assert lines_df.rdd.getNumPartitions() > 10
        rows = sorted(lines_df.collect())
    assert [row.line_text for row in rows] == lines
    assert len({row.record_id for row in rows}) == len(lines)
    assert {row.file_path for row in rows} == {"core/h18da/H18A_R.da"}


def test_level_and_section_filters_prune_manifest(spark, sample_folder):
    selected_df = select_sections(
        filter_levels(open_archive(spark, sample_folder).manifest), REQUEST
    )
    stems = {stem for (stem,) in selected_df.select("stem").collect()}
    assert stems == {
        "health",
        "h98a_r",
        "h98f_h",
        "h04a_r",
        "h18a_r",
        "h18p_r",
        "h18h_h",
        "mail01_r",
        "mail09_r",
    }


def test_section_rules_can_be_extended(spark, tmp_path):
    files = {**SAMPLE, **make_core_files(2018, "H18TN_R", ID_LAYOUT)}
    folder = write_tables(
        tmp_path, files, {"own": Request.of({"a100": "first", "tn001": "second"})}
    )
    extended_study = Study(household_sections=("a",), two_letter_sections=("tn",))
    selected_stems = [
        collect_sorted_rows(
            catalog.select_files(spark, folder, study=study).select("stem")
        )
        for study in (Study(), extended_study)
    ]
    assert selected_stems == [
        [("h04a_r",), ("h18a_r",)],
        [("h04a_r",), ("h18a_h",), ("h18a_r",), ("h18tn_r",)],
    ]


def test_folder_names_are_configurable(spark, tmp_path):
    renamed_files = {
        path.replace("core/", "Main/").replace("mail/mail", "Post/diary"): text
        for path, text in SAMPLE.items()
    }
    study = Study(core_years("Main") + mail_years("Post", "diary"))
    assert (
        len(
            open_archive(
                spark, write_archive_folder(tmp_path, renamed_files), study
            ).files()
        )
        == len(SAMPLE) // 2
    )


def test_invalid_layouts_and_empty_years_are_logged(spark, messy_data, caplog):
    catalog.layout_catalog(spark, messy_data)
    quality.validate_archive(spark, messy_data)
    assert "core/h12sas/H12A_R.sas is not a valid layout" in caplog.text
    assert "the mail survey of 2003 has no usable file" in caplog.text
    assert "2018 has no usable file" not in caplog.text


def test_every_line_is_either_accepted_or_quarantined(spark, messy_data, tmp_path):
    invalid_df = quality.quarantine_lines(spark, messy_data, output=str(tmp_path))
    accepted_df = spark.read.parquet(f"{tmp_path}/run-1/status=accepted")
    quarantined_df = spark.read.parquet(f"{tmp_path}/run-1/status=quarantined")
    lines_df = open_archive(spark, messy_data).lines()
    assert_same_rows(
        accepted_df.union(quarantined_df).select(lines_df.columns), lines_df
    )
    assert (
        quarantined_df.dropna(subset="reason").count()
        == quarantined_df.count()
        == invalid_df.count()
    )


def test_missing_archive_error_includes_path(spark, tmp_path):
    with pytest.raises(ArchiveError, match="nowhere"):
        open_archive(spark, str(tmp_path / "nowhere"))


def test_loads_study_config_from_data_folder(spark, tmp_path):
    files = make_core_files(2020, "H20A_R", f"{ID_LAYOUT} RA500 10", "0000030106")
    files = {path.replace("core/", "main/"): content for path, content in files.items()}
    folder = write_archive_folder(
        tmp_path, {**files, "study.toml": "core_folder = 'main'\nlast_core_year = 2020"}
    )
    wave_df = panels.read_wave(
        spark, folder, year=2020, request=Request.of({"a500": "month"})
    )
    assert wave_df.collect() == [("000003", "010", 15, 6.0)]
    with pytest.raises(RequestError, match="study.toml"):
        catalog.survey_manifest(
            spark, write_archive_folder(tmp_path, {"study.toml": "colour = 1"})
        )
