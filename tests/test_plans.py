"""Test physical plans and runtime safeguards for cluster execution."""

import re
from types import SimpleNamespace

import pytest

from tests.archives import REQUEST
from tests.support import get_physical_plan, capture_physical_plans, settings
from waveloom import MetadataLimitError, RequestError, core_panel, open_archive
from waveloom.jobs.registry import discover_jobs
from waveloom.operators.outer_join import MAX_GROUP_ROWS_SETTING
from waveloom.runtime.bounded import (
    MAX_METADATA_ROWS_SETTING,
    collect_metadata,
    materialize_lookup,
)
from waveloom.runtime.evaluation import TASK_INPUT_BYTES, small_tasks
from waveloom.runtime.storage import CHECKPOINT_SETTING, create_scratch_folder, stage

EXPECTED_SHUFFLES = {
    "decode_answers": 0,
    "harmonize_legacy": 0,
    "union_waves": 0,
    "wide_to_long": 0,
    "wide_core_panel": 0,
    "weighted_sample": 0,
    "household_representative": 1,
    "join_sections": 1,
    "pivot_features": 1,
    "panel_spine": 1,
    "cohort_retention": 1,
    "mail_panel": 2,
}


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_jobs_run_in_jvm_with_expected_shuffle_count(spark, small_data, name):
    plan = get_physical_plan(discover_jobs()[name](spark, small_data))
    assert len(re.findall(r"\bExchange ", plan)) == EXPECTED_SHUFFLES[name]
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)


def test_all_years_are_read_in_one_scan_with_path_filter_pushdown(spark, small_data):
    plan = get_physical_plan(discover_jobs()["union_waves"](spark, small_data))
    assert plan.count("FileScan") == 1
    assert "PushedFilters: [In(file_path" in plan


@pytest.mark.parametrize(
    "group_rows", [20_000, 1], ids=["ordinary keys", "crowded keys"]
)
def test_single_scan_across_spark_jobs_reads_only_selected_files(
    spark, sample_folder, group_rows
):
    archive = open_archive(spark, sample_folder)
    with settings(spark, {MAX_GROUP_ROWS_SETTING: group_rows}):
        plans = capture_physical_plans(
            spark, lambda: core_panel(archive, REQUEST, [2018]).collect()
        )
    (scan,) = re.findall("FileScan text.*", "\n".join(plans))
    assert sorted(re.findall(r"(\w+)\.da\b", scan)) == ["H18A_R", "H18H_H", "H18P_R"]


def test_merge_late_lines_scans_survey_lines_once(spark, messy_data):
    plans = capture_physical_plans(
        spark, lambda: discover_jobs()["merge_late_lines"](spark, messy_data).collect()
    )
    assert len(re.findall("FileScan.*survey_lines", "\n".join(plans))) == 1


def test_lookup_is_broadcast_only_if_small(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        for row_count, expected_join in (
            (10, "BroadcastHashJoin"),
            (100, "SortMergeJoin"),
        ):
            lookup_df = materialize_lookup(
                spark.range(row_count).selectExpr("id", "repeat('x', 100000) AS text")
            )
            assert expected_join in get_physical_plan(
                spark.range(5).join(lookup_df, "id")
            )


def test_unmatched_wide_columns_are_pruned(spark, small_data):
    plan = get_physical_plan(
        discover_jobs()["wide_core_panel"](spark, small_data, patterns=["h[12]itot"])
    )
    assert "ReadSchema: struct<hhidpn:bigint,h1itot:double,h2itot:double>" in plan


def test_household_lines_are_partially_aggregated_before_shuffle(spark, small_data):
    plan = get_physical_plan(
        discover_jobs()["household_representative"](spark, small_data)
    )
    assert (
        "partial_min" in plan.partition("Exchange hashpartitioning")[2]
        and "Window" not in plan
    )


def test_metadata_over_row_limit_is_rejected(spark):
    with settings(spark, {MAX_METADATA_ROWS_SETTING: 3}), pytest.raises(
        MetadataLimitError, match="more than 3 things"
    ):
        collect_metadata(spark.range(4), "things")


def test_file_count_limit_is_configurable(spark, sample_folder):
    with settings(spark, {MAX_METADATA_ROWS_SETTING: 5}), pytest.raises(
        MetadataLimitError, match="5 files"
    ):
        open_archive(spark, sample_folder)


def test_stage_writes_to_checkpoint_directory(spark):
    assert all(
        spark.conf.get(CHECKPOINT_SETTING) in path
        for path in stage(spark.range(3), "test").inputFiles()
    )


def test_cluster_requires_checkpoint_directory():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RequestError, match=CHECKPOINT_SETTING):
        create_scratch_folder(
            SimpleNamespace(sparkContext=mock_context, conf={}), "test"
        )


@pytest.mark.parametrize("name", ["spouse_answers", "cross_source_age_check"])
def test_reshaped_tables_are_not_broadcast_despite_small_size_estimates(
    spark, small_data, name
):
    assert "SortMergeJoin" in get_physical_plan(
        discover_jobs()[name](spark, small_data)
    )


def test_cell_is_extracted_and_decoded_once_when_filtered(spark, small_data):
    plan = get_physical_plan(
        discover_jobs()["decode_answers"](spark, small_data).where(
            "num_value > 3 AND hhid IS NOT NULL"
        )
    )
    assert plan.count("substr(line_text") == len(["hhid", "pn", "cell"])
    assert plan.count("as double) % Infinity") == 1


def test_small_tasks_only_lowers_partition_sizes_and_restores_them_on_error(spark):
    scan_size_key = "spark.sql.files.maxPartitionBytes"
    shuffle_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    with settings(spark, {scan_size_key: "1g", shuffle_size_key: "1k"}):
        with pytest.raises(RequestError), small_tasks(spark):
            assert (
                spark.conf.get(scan_size_key),
                spark.conf.get(shuffle_size_key),
            ) == (str(TASK_INPUT_BYTES), "1k")
            raise RequestError("stopped")
        assert (spark.conf.get(scan_size_key), spark.conf.get(shuffle_size_key)) == (
            "1g",
            "1k",
        )
