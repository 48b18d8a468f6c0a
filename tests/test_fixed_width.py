"""Tests for reading a single fixed-width file by path."""

import pytest

from tests.archives import ID_LAYOUT, REQUEST, layout, write_archive_folder
from tests.support import assert_same_rows
from waveloom import ArchiveError, ReadOptions, read_fixed_width
from waveloom.jobs import extracts

LINES = [
    "é😀 000003010 4x",
    "NA 000003020NA",
    "   000003   99\r",
    "   010001010",
    "",
    "              x",
]


@pytest.fixture
def paths(tmp_path):
    field_specs = "PLACE $ 1-3 HHID $ 4-9 PN $ 10-12 MONTH 13-14 OTHER $ 15"
    write_archive_folder(tmp_path, {"a.sas": layout(field_specs), "a.da": LINES})
    return str(tmp_path / "a.da"), str(tmp_path / "a.sas")


def test_selected_fields_follow_layout_order_and_blank_lines_are_dropped(spark, paths):
    df = read_fixed_width(spark, *paths, ["Month", "absent", "PLACE"])
    assert df.dtypes == [
        ("place", "string"),
        ("hhid", "string"),
        ("pn", "string"),
        ("month", "double"),
    ]
    expected = [
        ("é😀", "000003", "010", 4.0),
        ("NA", "000003", "020", None),
        (None, "000003", None, 99.0),
    ]
    assert_same_rows(df, [*expected, (None, "010001", "010", None)])


def test_all_fields_are_read_by_default(spark, paths):
    assert read_fixed_width(spark, *paths).filter("other = 'x'").count() == 2


def test_strict_mode_error_reports_value_field_and_file(spark, paths):
    with pytest.raises(
        Exception, match=r"malformed number 'NA' in field month of .*a\.da"
    ):
        read_fixed_width(spark, *paths, ["month"], ReadOptions(strict=True)).collect()


def test_null_markers_and_sentinels_are_read_as_null_in_strict_mode(spark, paths):
    options = ReadOptions(strict=True, null_texts=("NA",), drop_sentinels=True)
    df = read_fixed_width(spark, *paths, ["place", "month"], options).select(
        "place", "month"
    )
    assert_same_rows(df, [("é😀", 4.0), (None, None), (None, None), (None, None)])


def test_latin_1_field_positions_are_character_offsets(spark, tmp_path):
    files = {
        "a.sas": layout(f"{ID_LAYOUT} PLACE $ 10-12 N 13") + 'LABEL N = "é";',
        "a.da": ["000003010åéñ7"],
    }
    write_archive_folder(tmp_path, files, "latin-1")
    df = read_fixed_width(
        spark, str(tmp_path / "a.da"), str(tmp_path / "a.sas"), encoding="ISO-8859-1"
    )
    assert df.collect() == [("000003", "010", "åéñ", 7.0)]


def test_empty_file_keeps_columns_and_invalid_layout_error_reports_filename(
    spark, tmp_path
):
    write_archive_folder(
        tmp_path, {"a.sas": layout(ID_LAYOUT), "bad.sas": "INPUT;", "a.da": []}
    )
    df = read_fixed_width(spark, str(tmp_path / "a.da"), str(tmp_path / "a.sas"))
    assert (df.columns, df.count()) == (["hhid", "pn"], 0)
    with pytest.raises(ArchiveError, match="bad.sas"):
        read_fixed_width(spark, str(tmp_path / "a.da"), str(tmp_path / "bad.sas"))


def test_renaming_preserves_unmapped_column_names(spark, sample_folder):
    df = extracts.renamed_file(spark, sample_folder, request=REQUEST)
    assert df.columns == ["hhid", "pn", "month", "qa019"]
    assert_same_rows(
        df,
        [
            ("000003", "010", 4.0, 71.0),
            ("000003", "020", 11.0, 68.0),
            ("010001", "010", None, 80.0),
        ],
    )
