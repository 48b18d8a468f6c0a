"""Tests for the multi-way outer join against a nested-loop reference, and for the operators built on it."""

import random
from itertools import product

import pytest

from tests.support import (
    assert_same_rows,
    get_physical_plan,
    count_rows_per_partition,
    settings,
)
from waveloom import (
    attach_household,
    distinct_rows,
    household_representative,
    join_panels,
    join_sections,
    wave_coverage,
)
from waveloom.operators.coverage import compute_join_coverage
from waveloom.operators.outer_join import MAX_GROUP_ROWS_SETTING


def generate_join_inputs(num_sides):
    """Generate (hhidpn, wave, value) rows for each side, with a hot key, null keys, null values and duplicates."""
    rng = random.Random(num_sides)
    keys = ["hot"] * 4 + ["a", "b", "c", "d", "e", "f", None, None]
    return [
        [
            (rng.choice(keys), rng.choice([1, 1, 2, None]), rng.choice([1, 2, None]))
            for _ in range(size)
        ]
        for size in (60, 25, 0, 12)[:num_sides]
    ]


def create_panel_dfs(spark, sides):
    return {
        f"s{index}": spark.createDataFrame(
            rows, f"hhidpn string, wave int, v{index} int"
        )
        for index, rows in enumerate(sides)
    }


def nested_loop_join(sides):
    joined_rows = []
    for key in {row[:2] for rows in sides for row in rows}:
        values_by_side = [[row[2] for row in rows if row[:2] == key] for rows in sides]
        if None not in key:
            joined_rows += [
                key + combination
                for combination in product(
                    *(values or [None] for values in values_by_side)
                )
            ]
            continue
        for side, values in enumerate(values_by_side):
            joined_rows += [
                key + tuple(value if i == side else None for i in range(len(sides)))
                for value in values
            ]
    return joined_rows


@pytest.mark.parametrize(
    ("count", "limit"), [(1, 3), (2, 3), (2, 100_000), (3, 1), (4, 7), (4, 100_000)]
)
def test_join_matches_nested_loop_reference_for_any_skew_threshold(spark, count, limit):
    sides = generate_join_inputs(count)
    with settings(spark, {MAX_GROUP_ROWS_SETTING: limit}):
        assert_same_rows(
            join_panels(create_panel_dfs(spark, sides)), nested_loop_join(sides)
        )


def test_hot_keys_over_broadcast_limit_use_shuffle_join(spark, monkeypatch):
    monkeypatch.setattr("waveloom.runtime.bounded.MAX_LOOKUP_BYTES", 1)
    sides = generate_join_inputs(2)
    with settings(
        spark, {MAX_GROUP_ROWS_SETTING: 2, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        joined_df = join_panels(create_panel_dfs(spark, sides))
        assert_same_rows(joined_df, nested_loop_join(sides))
    assert "Broadcast" not in get_physical_plan(joined_df)


@pytest.mark.parametrize("hot_key", ["'hot'", "null"])
def test_hot_key_is_balanced_across_partitions(spark, hot_key):
    skewed_df = spark.range(30_000).selectExpr(
        f"if(id % 3 = 0, {hot_key}, string(id)) AS hhidpn", "1 AS wave", "0 AS copy"
    )
    single_row_df = spark.createDataFrame(
        [("hot", 1, 5)], "hhidpn string, wave int, value int"
    )
    with settings(
        spark, {MAX_GROUP_ROWS_SETTING: 100, "spark.sql.adaptive.enabled": False}
    ):
        partition_sizes = count_rows_per_partition(
            join_panels({"a": skewed_df, "b": single_row_df})
        )
    assert sum(partition_sizes) == 30_000 + (hot_key == "null")
    assert max(partition_sizes) < 1.5 * sum(partition_sizes) / len(partition_sizes)


def test_four_way_join_uses_single_shuffle(spark):
    assert (
        get_physical_plan(
            join_panels(create_panel_dfs(spark, generate_join_inputs(4)))
        ).count("Exchange")
        == 1
    )


def test_id_columns_are_coalesced_and_conflicting_columns_are_suffixed(spark):
    schema = "hhid string, hhidpn string, wave int, age int"
    old_df = spark.createDataFrame([(None, "1010", 1, 50), ("2", None, 1, 60)], schema)
    new_df = spark.createDataFrame([("1", "1010", 1, 51), ("3", None, 1, 61)], schema)
    joined_df = join_panels({"old": old_df, "new": new_df}, flags=True)
    assert joined_df.columns == [
        "hhid",
        "hhidpn",
        "wave",
        "age_old",
        "age_new",
        "in_old",
        "in_new",
    ]
    unmatched_rows = [
        ("2", None, 1, 60, None, True, False),
        ("3", None, 1, None, 61, False, True),
    ]
    assert_same_rows(joined_df, [("1", "1010", 1, 50, 51, True, True), *unmatched_rows])
    null_safe_df = join_panels({"old": old_df, "new": new_df}, null_safe=True)
    assert_same_rows(null_safe_df, [("1", "1010", 1, 50, 51), ("2", None, 1, 60, 61)])


def test_join_sections_coalesces_shared_columns_and_keeps_id_only_rows(spark):
    section_dfs = [
        spark.createDataFrame(
            [("1", "010", None), ("1", "020", "01")],
            "hhid string, pn string, state string",
        ),
        spark.createDataFrame(
            [("1", "010", 2.0), ("1", "020", 3.0)],
            "hhid string, pn string, state double",
        ),
        spark.createDataFrame([("2", "010")], "hhid string, pn string"),
    ]
    assert_same_rows(
        join_sections(section_dfs),
        [("1", "010", "2"), ("1", "020", "01"), ("2", "010", None)],
    )


def test_representative_household_row_is_joined_intact_to_members(spark):
    household_df = spark.createDataFrame(
        [
            ("1", None, "010", 1),
            ("1", "020", None, None),
            ("1", "030", "010", 3),
            ("2", "010", "010", 5),
            ("2", "010", "010", 4),
        ],
        "hhid string, first string, second string, answer int",
    )
    representative_df = household_representative(
        household_df, ["hhid"], ["first", "second"], ordinal=None
    ).drop("second")
    people_df = spark.createDataFrame(
        [("1", "010"), ("1", "020"), ("3", "010")], "hhid string, pn string"
    )
    expected = [
        ("1", "010", "020", None),
        ("1", "020", "020", None),
        ("2", None, "010", 4),
        ("3", "010", None, None),
    ]
    assert_same_rows(attach_household(people_df, representative_df, ["hhid"]), expected)


def test_join_coverage_matches_coverage_of_joined_rows(spark):
    panels = create_panel_dfs(spark, generate_join_inputs(4))
    stages = {
        "alone": ["s1"],
        "empty": ["s2"],
        "pair": ["s0", "s3"],
        "all": list(panels),
    }
    expected = [
        (stage, row.wave, name, count)
        for stage, sources in stages.items()
        for row in wave_coverage(
            join_panels({source: panels[source] for source in sources})
        ).collect()
        for name, count in row.asDict().items()
        if name != "wave"
    ]
    assert_same_rows(compute_join_coverage(panels, stages), expected)


def test_coverage_treats_nan_as_missing_and_deduplication_is_null_safe(spark):
    rows = [(1, float("nan")), (1, None), (1, None), (1, 2.0), (None, 2.0)]
    df = spark.createDataFrame(rows, "wave int, value double")
    assert wave_coverage(df).collect() == [(1, 1)]
    assert (1, None, 2) in distinct_rows(df, count_as="copies").collect()


def test_many_to_many_hot_key_is_balanced_across_partitions(spark):
    left_df, right_df = (
        spark.range(300).selectExpr("'hot' AS hhidpn", "1 AS wave", f"id AS {name}")
        for name in "ab"
    )
    with settings(
        spark, {MAX_GROUP_ROWS_SETTING: 400, "spark.sql.adaptive.enabled": False}
    ):
        joined_df = join_panels({"a": left_df, "b": right_df})
        partition_sizes = count_rows_per_partition(joined_df)
        assert sum(partition_sizes) == joined_df.distinct().count() == 300 * 300
    assert max(partition_sizes) < 1.5 * sum(partition_sizes) / len(partition_sizes)


def test_join_materializes_only_hot_key_rows(spark):
    skewed_df = spark.range(1000).selectExpr(
        "if(id < 50, 'hot', string(id)) AS hhidpn", "1 AS wave", "id"
    )
    with settings(spark, {MAX_GROUP_ROWS_SETTING: 10}):
        joined_df = join_panels({"a": skewed_df, "b": skewed_df.filter("id >= 49")})
    assert joined_df.count() == 1000
    assert (
        spark.read.parquet(
            *(uri for uri in joined_df.inputFiles() if "-lookup-" not in uri)
        ).count()
        == 51
    )
