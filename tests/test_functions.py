"""Tests for cell decoding and the key, wave, variable name and value label helpers."""

import re
from itertools import product

from pyspark.sql.functions import col, floor, lit, struct
from pyspark.sql.types import DoubleType, FloatType

from waveloom.functions.cells import (
    PADDING_CHARS,
    decode_number,
    decode_text,
    is_filled,
    missing_reason,
    plain_decimal,
)
from waveloom.functions.keys import (
    household_of_id,
    household_of_key,
    pad_key,
    person_key,
)
from waveloom.functions.names import (
    parse_wide_name,
    split_variable_name,
    format_wide_name,
)
from waveloom.functions.sql import isin_strings, quote_text
from waveloom.functions.values import (
    format_as_string,
    apply_value_label,
    deterministic_uniform,
)
from waveloom.functions.waves import align_wave, wave_of_year


def assert_column_mapping(spark, column_fn, input_type, cases):
    df = spark.createDataFrame([(value,) for value in cases], f"value {input_type}")
    assert [row[0] for row in df.select(column_fn(col("value"))).collect()] == list(
        cases.values()
    )


def test_decode_number_accepts_only_finite_decimals(spark):
    valid = {
        "07": 7.0,
        "+5": 5.0,
        "2.": 2.0,
        ".5": 0.5,
        "1e1": 10.0,
        " \t-3.5E-1\r": -0.35,
        "9999": 9999.0,
    }
    invalid = [
        "",
        "  ",
        ".",
        "NA",
        "NaN",
        "Inf",
        "1d",
        "1f",
        "1,5",
        "0x1p1",
        "1e999",
        "1 2",
        "１",
        "1 ",
        "\x0b1",
        None,
    ]
    assert_column_mapping(
        spark, decode_number, "string", valid | dict.fromkeys(invalid)
    )


def test_fast_paths_match_number_regex_on_all_short_strings(spark):
    number_regex = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
    strings = [
        "".join(chars)
        for length in range(5)
        for chars in product("09.-e/: \t\x01é", repeat=length)
    ]
    trimmed = {text: text.strip(PADDING_CHARS) for text in strings}
    expected_numbers = {
        text: float(cell) if number_regex.fullmatch(cell) else None
        for text, cell in trimmed.items()
    }
    assert_column_mapping(spark, decode_number, "string", expected_numbers)
    assert_column_mapping(
        spark, is_filled, "string", {text: bool(cell) for text, cell in trimmed.items()}
    )


def test_decode_text_strips_only_padding(spark):
    cases = {
        " 010\r": "010",
        "NA": "NA",
        "\t a  b \t ": "a  b",
        " x ": " x ",
        " \t\r\n": None,
    }
    assert_column_mapping(spark, decode_text, "string", cases)


def test_plain_decimals_have_no_exponent_or_trailing_zeros(spark):
    cases = {
        1.0: "1",
        120.0: "120",
        0.5: "0.5",
        -0.0: "0",
        1e21: "1" + "0" * 21,
        -2.5e-7: "-0.00000025",
        None: None,
    }
    assert_column_mapping(spark, plain_decimal, "double", cases)
    assert_column_mapping(
        spark,
        lambda value: format_as_string(value, FloatType()),
        "float",
        {0.1: "0.1", 3.0: "3"},
    )


def test_sentinels_depend_on_field_width(spark):
    assert_column_mapping(
        spark,
        lambda value: missing_reason(value, lit(2)),
        "double",
        {99.0: "refused", 98.0: "unknown"},
    )
    assert_column_mapping(
        spark,
        lambda value: missing_reason(value, lit(3)),
        "double",
        {98.0: None, 998.0: "unknown"},
    )


def test_derives_person_and_household_keys(spark):
    assert_column_mapping(
        spark,
        pad_key,
        "double",
        {3010.0: "000003010", 4999227010.0: "4999227010", None: None},
    )
    assert_column_mapping(
        spark,
        lambda pn: person_key(lit("000003"), pn),
        "string",
        {"010": "000003010", None: None},
    )
    assert_column_mapping(
        spark,
        household_of_id,
        "bigint",
        {3010: 3, 10: 0, -1: -1, 2**62 + 1: (2**62 + 1) // 1000},
    )
    assert_column_mapping(
        spark, household_of_key, "string", {"000003010": "000003", "10": ""}
    )


def test_mail_years_between_waves_align_to_previous_wave(spark):
    assert_column_mapping(
        spark, wave_of_year, "int", {1992: 1.0, 2001: 5.5, 2018: 14.0}
    )
    assert_column_mapping(
        spark,
        lambda year: align_wave(wave_of_year(year)),
        "int",
        {1992: 1, 2001: 5, 2017: 13},
    )


def test_wide_names_parse_identically_in_python_and_spark(spark):
    cases = {
        "r10agey_b": (10, "ragey_b"),
        "r1liv75": (1, "rliv"),
        "raracem": (None, "raracem"),
        "h123x": (12, "hx"),
    }
    assert {name: parse_wide_name(name) for name in cases} == cases
    assert_column_mapping(
        spark, lambda name: struct(*split_variable_name(name)), "string", cases
    )
    assert format_wide_name("ragey_b", 10) == "r10agey_b"


def test_unlabelled_code_falls_back_to_string_value(spark):
    labels = {1: ' a "b", é ', -2: "minus"}
    cases = {1.0: ' a "b", é ', -2.0: "minus", 9.0: "9", 1.5: "1.5", None: None}
    assert_column_mapping(
        spark,
        lambda code: apply_value_label(code, DoubleType(), labels),
        "double",
        cases,
    )


def test_deterministic_uniform_covers_unit_interval_evenly(spark):
    bucket_counts = (
        spark.range(20_000)
        .groupBy(floor(deterministic_uniform(1, "id") * 10))
        .count()
        .collect()
    )
    assert sorted(bucket for bucket, _ in bucket_counts) == list(range(10))
    assert all(1800 < count < 2200 for _, count in bucket_counts)


def test_quoted_identifiers_and_literals_round_trip_through_sql_parser(spark):
    strings = ["it's", "a\\b\\", "`", "${spark.app.name}", "100%_", "é\n", ""]
    assert list(spark.range(1).selectExpr(*map(quote_text, strings)).first()) == strings
    df = spark.createDataFrame(
        [(text,) for text in [*strings, "other"]], ["odd `name`"]
    )
    assert [
        text for (text,) in df.filter(isin_strings("odd `name`", strings)).collect()
    ] == strings
    assert df.filter(isin_strings("odd `name`", [])).isEmpty()
