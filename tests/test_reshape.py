"""Test reshaping, harmonizing and labelling tables."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from tests.archives import REQUEST
from tests.support import assert_same_rows
from waveloom import (
    RequestError,
    Study,
    harmonize,
    long_to_wide,
    pivot_features,
    rename_variables,
    select_glob,
    union_waves,
    unpivot_variables,
    wide_panel,
    wide_to_long,
)


@pytest.fixture
def wide(spark):
    return spark.createDataFrame(
        [(3010, 1, 1, 7, 100.5, 2), (10001010, None, 8, None, float("nan"), None)],
        "hhidpn bigint, r1mstat tinyint, r2mstat tinyint, r10mstat tinyint, h2itot double, raracem tinyint",
    )


@pytest.mark.parametrize("coded", [None, ["rmstat"]])
def test_wide_panel_has_every_person_in_every_wave(spark, wide, coded):
    labels_df = spark.createDataFrame(
        [("rmstat", 1, "married"), ("rmstat", 7, "widowed"), ("other", 8, "unused")],
        "feature string, label_code int, label_text string",
    )
    panel = wide_panel(wide, ["r*mstat", "h*itot"], labels_df, coded)
    assert panel.columns == ["hhidpn", "wave", "rmstat", "hitot"]
    first_person_rows = [
        ("000003010", 1, "married", None),
        ("000003010", 2, "married", 100.5),
        ("000003010", 10, "widowed", None),
    ]
    second_person_rows = [
        ("010001010", 1, None, None),
        ("010001010", 2, "8", None),
        ("010001010", 10, None, None),
    ]
    assert_same_rows(panel, first_person_rows + second_person_rows)


def test_column_name_without_digits_produces_null_wave(wide):
    long_df = wide_to_long(wide, ["hhidpn"], ["h*itot", "r*racem"]).filter(
        "hhidpn = 3010"
    )
    assert_same_rows(long_df, [(3010, 2, 100.5, None), (3010, None, None, 2)])


def test_wide_to_long_matches_unpivot_then_pivot_and_round_trips(wide):
    long_df = wide_to_long(wide, ["hhidpn"], ["r*mstat", "r1*"])
    assert dict(long_df.dtypes)["rmstat"] == "tinyint"
    unpivoted_df = unpivot_variables(wide, ["hhidpn"], ["r*mstat"])
    assert_same_rows(
        pivot_features(unpivoted_df, ["hhidpn", "wave"], ["rmstat"]), long_df
    )
    round_trip_df = long_to_wide(long_df, ["hhidpn"], ["rmstat"], [1, 2, 10])
    assert_same_rows(round_trip_df, wide.select(round_trip_df.columns))


def test_mixed_types_are_cast_to_string_and_numeric_types_are_widened(spark):
    df = spark.createDataFrame(
        [(1, "010", 2.0, date(2000, 1, 2), 3, 0.5)],
        "id int, r1x string, r2x double, r3x date, r1y tinyint, r2y double",
    )
    expected = [(1, 1, "010", 3.0), (1, 2, "2", 0.5), (1, 3, "2000-01-02", None)]
    assert_same_rows(wide_to_long(df, ["id"], ["r*"]), expected)


def test_globs_preserve_pattern_order_and_require_a_match(wide):
    selected_df = select_glob(wide, ["hhidpn"], ["h*", "r?mstat", "r[12]*"])
    assert selected_df.columns == ["hhidpn", "h2itot", "r1mstat", "r2mstat", "r10mstat"]
    for reshape in (select_glob, wide_to_long):
        with pytest.raises(RequestError, match="match no column"):
            reshape(wide, ["hhidpn"], ["x*", "mstat"])


def test_colliding_columns_are_rejected(wide):
    with pytest.raises(RequestError, match="r1liv75 and r1liv85 collide"):
        wide_to_long(
            wide.withColumns({"r1liv75": lit(1), "r1liv85": lit(2)}),
            ["hhidpn"],
            ["r*liv*"],
        )


def test_all_naming_schemes_harmonize_to_same_columns(spark):
    tables = {
        2018: ("QA500 double, PA500 double", (4.0, 9.0)),
        1992: ("V999 double, V128 double", (5.0, None)),
        1998: ("F704 string, F1 double", ("06", 9.0)),
        2011: ("B11_11 double, B1_11 double", (9.0, 1.0)),
    }
    unioned_df = union_waves(
        [
            harmonize(
                spark.createDataFrame([("1", *row)], f"HHID string, {schema}"),
                Study().year(year),
                REQUEST,
            )
            for year, (schema, row) in tables.items()
        ]
    )
    assert unioned_df.columns == ["hhid", "month", "car"]
    assert_same_rows(
        unioned_df,
        [("1", "4", None), ("1", "5", None), ("1", "06", None), ("1", None, 1.0)],
    )


def test_renaming_ignores_case_and_unknown_names(wide):
    renamed_df = rename_variables(
        wide.select("hhidpn", "h2itot"), {"H2ITOT": "income", "x": "y"}
    )
    assert renamed_df.columns == ["hhidpn", "income"]
