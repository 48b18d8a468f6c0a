"""Test that exact profiles scale parallelism with archive size and approximate profiles meet their error bounds."""

import re
from collections import Counter, defaultdict

import pytest

from tests.archives import ID_LAYOUT, make_core_files, write_archive_folder
from tests.support import (
    assert_same_rows,
    capture_physical_plans,
    settings,
    run_specification,
)
from waveloom.jobs import profiles


@pytest.fixture(params=["medium_data", "messy_data"], scope="module")
def data_and_cells(request):
    folder = request.getfixturevalue(request.param)
    return folder, run_specification("cells", folder)


def group_numbers_by_field(cells):
    numbers_by_field = defaultdict(list)
    for cell in cells:
        if cell["number"] is not None:
            numbers_by_field[
                cell["survey_year"], cell["stem"], cell["field_name"]
            ].append(cell["number"])
    return numbers_by_field


def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_and_cells
):
    folder, cells = data_and_cells
    numbers_by_field = group_numbers_by_field(
        cell for cell in cells if cell["missing_reason"] is None
    )
    rows = profiles.approx_field_quantiles(spark, folder).collect()
    assert sorted(row[:4] for row in rows) == sorted(
        (*field, len(values)) for field, values in numbers_by_field.items()
    )
    for row in rows:
        values = numbers_by_field[row[:3]]
        for quantile, estimate in zip((0.25, 0.5, 0.75, 0.99), row[4:]):
            assert estimate in values
            assert (
                sum(value < estimate for value in values)
                <= (quantile + 0.005) * len(values) + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (quantile - 0.005) * len(values) - 1
            )


def test_approx_frequent_codes_includes_frequent_and_excludes_rare_values(
    spark, data_and_cells
):
    folder, cells = data_and_cells
    reported = {
        row[:4]: row for row in profiles.approx_frequent_codes(spark, folder).collect()
    }
    for field, values in group_numbers_by_field(cells).items():
        for value, count in Counter(values).items():
            if row := reported.pop((*field, value), None):
                assert count >= 0.04 * len(values) and row.value_count == len(values)
                assert abs(row.estimate - count) <= 0.01 * len(values)
            else:
                assert count < 0.05 * len(values)
    assert not reported


def test_people_and_households_are_counted_once_across_files_and_years(
    spark, data_and_cells
):
    folder, cells = data_and_cells
    groups = defaultdict(dict)
    for cell in cells:
        for year in (cell["survey_year"], 0):
            groups[cell["survey"], year][cell["record_id"]] = (cell["hhid"], cell["pn"])
    rows = profiles.approx_people_per_year(spark, folder).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(records)) for key, records in groups.items()
    )
    for row in rows:
        ids = groups[row[:2]].values()
        assert row.people == pytest.approx(
            len({hhid + pn for hhid, pn in ids if hhid and pn}), rel=0.05, abs=2
        )
        assert row.households == pytest.approx(
            len({hhid for hhid, _ in ids if hhid}), rel=0.05, abs=2
        )


def test_distinct_count_shuffle_matches_input_partition_count(spark, tmp_path):
    lines = [f"{hhid:06}010" for hhid in range(2000)]
    folder = write_archive_folder(
        tmp_path, make_core_files(2018, "H18A_R", ID_LAYOUT, *lines)
    )
    rows = []
    with settings(
        spark,
        {"spark.sql.files.maxPartitionBytes": 1000, "spark.sql.shuffle.partitions": 2},
    ):
        plans = capture_physical_plans(
            spark, lambda: rows.extend(profiles.field_profile(spark, folder).collect())
        )
    assert re.findall(
        r"hashpartitioning\(field_id.*raw#\d+, (\d+)\)", "\n".join(plans)
    ) == ["20"]
    counts = [(row.field_name, row.value_count, row.distinct_count) for row in rows]
    assert_same_rows(counts, [("hhid", 2000, 2000), ("pn", 2000, 1)])
