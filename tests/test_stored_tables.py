"""Tests for wave appends, late-arriving line merges, release upserts and archive conversion, including recovery."""

import re
import shutil
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow.fs import LocalFileSystem

from tests.archives import ID_LAYOUT, REQUEST, SAMPLE, make_core_files, write_tables
from tests.support import (
    assert_matches_specification,
    assert_same_rows,
    count_spark_jobs,
    connect_duckdb,
    capture_physical_plans,
    run_specification,
)
from waveloom import ArchiveError, Request, RequestError, open_archive
from waveloom.jobs import maintenance, quality
from waveloom.jobs.specifications import build_specification_sql
from waveloom.plans.conversion import Conversion
from waveloom.plans.panel import plan_panel
from waveloom.plans.updates import (
    merge_lines,
    init_release_table,
    write_panel_years,
    upsert_release,
)
from waveloom.runtime.storage import stage
from waveloom.sinks.file_tables import write_staging_files
from waveloom.sinks.wave_table import WaveTable
from waveloom.sources.archive import TableArchive

RELEASE_SCHEMA = "hhidpn string, wave int, income double"


def get_parquet_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")}


def test_overwriting_wave_leaves_other_partitions_unchanged(spark, tmp_path):
    def make_release(name, layout, *lines):
        files = {**SAMPLE, **make_core_files(2016, "H16A_R", layout, *lines)}
        return open_archive(spark, write_tables(tmp_path / name, files))

    request = Request.of({"a500": "month"})
    path = str(tmp_path / "panel")
    numeric_layout = f"{ID_LAYOUT} PA500 10"
    write_panel_years(
        make_release("first", numeric_layout, "0000030101"), request, [2004, 2016], path
    )
    initial_mtimes = get_parquet_mtimes(f"{path}/wave=7")
    table = write_panel_years(
        make_release("second", numeric_layout, "0000030102"), request, [2016], path
    )
    assert_same_rows(table.read().select("wave", "month"), [(7, 12.0), (13, 2.0)])
    with pytest.raises(RequestError, match="do not fit"):
        write_panel_years(
            make_release("text", f"{ID_LAYOUT} PA500 $ 10", "000003010x"),
            request,
            [2016],
            path,
        )
    write_panel_years(make_release("emptied", numeric_layout), request, [2016], path)
    assert table.read().count() == 1
    assert get_parquet_mtimes(f"{path}/wave=7") == initial_mtimes


def test_late_merge_changes_match_diff_of_full_builds(spark, messy_data, tmp_path):
    on_time_dir = shutil.copytree(messy_data, tmp_path / "on_time")
    with connect_duckdb(messy_data) as conn:
        is_late = "received_at >= make_date(survey_year + 1, 7, 1)"
        late_ids_sql = f"SELECT record_id FROM ({build_specification_sql('decoded_lines')}) WHERE {is_late}"
        conn.execute(
            f"COPY (FROM survey_lines WHERE record_id NOT IN ({late_ids_sql})) TO '{on_time_dir}/survey_lines.parquet'"
        )
    old_rows, new_rows = (
        {tuple(row.values()) for row in run_specification("core_panel", folder)}
        for folder in (on_time_dir, messy_data)
    )
    assert old_rows - new_rows and new_rows - old_rows

    changes_df = maintenance.merge_late_lines(
        spark, messy_data, output=str(tmp_path / "panel")
    )
    assert_same_rows(
        changes_df,
        [("added", *row) for row in new_rows - old_rows]
        + [("removed", *row) for row in old_rows - new_rows],
    )
    stored_df = spark.read.parquet(str(tmp_path / "panel"))
    assert_matches_specification(
        stored_df.select(changes_df.columns[1:]), "core_panel", messy_data
    )


def test_late_household_line_updates_all_members_idempotently(spark, tmp_path):
    archive = open_archive(spark, write_tables(tmp_path, SAMPLE))
    is_late = archive.lines().line_text == "0000030100200201"
    plan = plan_panel(archive, REQUEST, [2004, 2018])
    initial_df = plan.join(
        TableArchive(archive.listing(), archive.lines().filter(~is_late)), distinct=True
    )
    table = WaveTable(spark, str(tmp_path / "panel"), initial_df.schema)
    table.replace(initial_df, [])
    initial_mtimes = get_parquet_mtimes(f"{table.path}/wave=7")

    changes_df = merge_lines(table, plan, archive, archive.lines().filter(is_late))
    expected = [
        (change, pn, tenure)
        for change, tenure in (("added", 1.0), ("removed", 2.0))
        for pn in ("010", "020")
    ]
    assert_same_rows(changes_df.select("change", "pn", "tenure"), expected)
    merged_mtimes = get_parquet_mtimes(table.path)
    assert initial_mtimes.items() < merged_mtimes.items()
    assert (
        merge_lines(table, plan, archive, archive.lines().filter(is_late)).count() == 0
    )
    assert get_parquet_mtimes(table.path) == merged_mtimes


def test_late_merge_reads_only_files_of_affected_wave(spark, sample_folder, tmp_path):
    archive = open_archive(spark, sample_folder)
    plan = plan_panel(archive, REQUEST, [2004, 2018])
    table = write_panel_years(archive, REQUEST, [2018], str(tmp_path))
    late_df = stage(archive.lines().filter("line_text = '12000003010'"), "late")
    physical_plans = capture_physical_plans(
        spark, lambda: merge_lines(table, plan, archive, late_df)
    )
    assert re.findall(r"(\w+)\.da\b", "".join(physical_plans)) == ["H04A_R"]
    assert_same_rows(table.read(), plan.join(archive, distinct=True))


def test_repeated_upsert_leaves_values_unchanged(spark, tmp_path):
    previous_df = spark.createDataFrame(
        [("a", 1, 1.0), ("b", 1, None), ("c", 1, 3.0), ("a", 2, 4.0)], RELEASE_SCHEMA
    )
    current_df = spark.createDataFrame(
        [("a", 1, None), ("b", 1, None), ("d", 1, 5.0), ("a", 3, 6.0)], RELEASE_SCHEMA
    )
    expected_rows = [
        ("a", 1, None),
        ("b", 1, None),
        ("c", 1, 3.0),
        ("d", 1, 5.0),
        ("a", 2, 4.0),
        ("a", 3, 6.0),
    ]
    expected_actions = ["updated", "unchanged", "kept", "inserted", "kept", "inserted"]
    table = init_release_table(previous_df, str(tmp_path))
    upsert_release(table, current_df)
    assert_same_rows(
        table.read(),
        [(*row, action) for row, action in zip(expected_rows, expected_actions)],
    )
    upsert_release(table, current_df)
    assert_same_rows(table.read().drop("action"), expected_rows)


def test_interrupted_upsert_is_recovered_by_next_upsert(spark, tmp_path, monkeypatch):
    table = init_release_table(
        spark.createDataFrame([("a", 1, 1.0)], RELEASE_SCHEMA), str(tmp_path)
    )

    def delete_partition_and_fail(*args):
        shutil.rmtree(tmp_path / "wave=1")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(WaveTable, "_overwrite", delete_partition_and_fail)
        upsert_release(table, spark.createDataFrame([("b", 1, 2.0)], RELEASE_SCHEMA))
    upsert_release(table, spark.createDataFrame([("c", 1, 3.0)], RELEASE_SCHEMA))
    assert sorted(row.hhidpn for row in table.read().collect()) == ["a", "b", "c"]


def test_conversion_stores_every_decoded_cell(spark, messy_data, tmp_path):
    summary_df = maintenance.convert_archive(spark, messy_data, output=str(tmp_path))
    field_counts = Counter(
        (row["survey_year"], row["stem"])
        for row in run_specification("usable_fields", messy_data)
    )
    cells = run_specification("cells", messy_data)
    expected = []
    non_blank_ids = {cell["record_id"] for cell in cells if cell["cell"] is not None}
    for (year, stem), field_count in field_counts.items():
        rows = {}
        for cell in sorted(cells, key=lambda cell: cell["field_no"]):
            if (cell["survey_year"], cell["stem"]) == (year, stem) and cell[
                "record_id"
            ] in non_blank_ids:
                rows.setdefault(cell["record_id"], []).append(
                    cell["cell"] if cell["is_text"] else cell["number"]
                )
        with connect_duckdb(messy_data) as conn:
            assert_same_rows(
                conn.sql(f"FROM '{tmp_path}/{year}/{stem}/*.parquet'").fetchall(),
                rows.values(),
            )
        value_count = sum(value is not None for row in rows.values() for value in row)
        expected.append((year, stem, field_count, len(rows), value_count))
    assert_same_rows(summary_df, expected)


def test_restarted_conversion_reprocesses_only_incomplete_files(
    spark, sample_folder, tmp_path
):
    archive = open_archive(spark, sample_folder)
    converted_files = Conversion(archive, str(tmp_path)).run([1992, 1998])
    assert [file.stem for file in converted_files] == ["health", "h98a_r", "h98f_h"]
    (tmp_path / "1992" / "health" / "_FINISHED").write_text('{"survey_year": 19')
    (tmp_path / "1992" / "health" / "._FINISHED.crc").unlink()
    initial_mtimes = get_parquet_mtimes(tmp_path / "1998")

    restarted = Conversion(archive, str(tmp_path))
    with pytest.raises(ArchiveError):
        restarted.table(1992, "health")
    assert [file.stem for file in restarted.run([1992, 1998, 2001])] == [
        "health",
        "mail01_r",
    ]
    assert get_parquet_mtimes(tmp_path / "1998") == initial_mtimes
    assert restarted.table(1992, "HEALTH").columns == ["hhid", "pn", "v999", "v128"]
    variables_df = restarted.variables(REQUEST.only("legacy")).select("wave", "month")
    assert_same_rows(variables_df, [(1, 7.0), (1, 7.0), (1, 5.0), (4, 2.0)])


def test_conversion_job_count_is_independent_of_file_count(spark, small_data, tmp_path):
    conversion = Conversion(open_archive(spark, small_data), str(tmp_path))
    assert (
        count_spark_jobs(spark, lambda: conversion.run([2001]))
        == count_spark_jobs(spark, conversion.run)
        <= 5
    )
    assert conversion.summary().count() > 100


def test_conversion_writes_without_sort_or_shuffle(spark, sample_folder, tmp_path):
    conversion = Conversion(open_archive(spark, sample_folder), str(tmp_path))
    (write_plan,) = (
        plan
        for plan in capture_physical_plans(spark, conversion.run)
        if "MapInArrow" in plan
    )
    assert not re.search(r"\b(Sort|Exchange) ", write_plan)


def test_interleaved_files_are_written_in_bounded_batches(spark, tmp_path):
    columns = (
        "int(id % 3) AS _file_no",
        "array(string(id)) AS _texts",
        "array(double(id)) AS _numbers",
    )
    lines_df = spark.range(45_000, numPartitions=1).selectExpr(*columns)
    schemas = [pa.schema({"text": pa.string(), "number": pa.float64()})] * 3
    staged_parts = write_staging_files(
        lines_df, schemas, LocalFileSystem(), str(tmp_path), buffer_bytes=400_000
    ).collect()
    assert max(part.row_count for part in staged_parts) < 7000
    for file_no in range(3):
        stored = pa.concat_tables(
            pq.read_table(part.path) for part in staged_parts if part.file_no == file_no
        )
        assert stored.to_pylist() == [
            {"text": str(row_id), "number": row_id}
            for row_id in range(file_no, 45_000, 3)
        ]


def test_quarantine_can_rerun_with_same_output_folder(spark, messy_data, tmp_path):
    results = [
        quality.quarantine_lines(spark, messy_data, output=str(tmp_path))
        for _ in range(2)
    ]
    assert_same_rows(*results)
    assert sorted(path.name for path in tmp_path.iterdir()) == ["run-1", "run-2"]


def test_incremental_jobs_resume_from_existing_output(spark, messy_data, tmp_path):
    panel_path, merged_path, release_path = (
        str(tmp_path / name) for name in ("panel", "merged", "release")
    )
    maintenance.append_new_wave(spark, messy_data, releases=[2016], output=panel_path)
    initial_mtimes = get_parquet_mtimes(panel_path)
    appended_df = maintenance.append_new_wave(
        spark, messy_data, releases=[2018], output=panel_path
    )
    assert_matches_specification(appended_df, "append_new_wave", messy_data)
    assert initial_mtimes.items() < get_parquet_mtimes(panel_path).items()

    change_counts = [
        maintenance.merge_late_lines(spark, messy_data, output=merged_path).count()
        for _ in range(2)
    ]
    assert change_counts[0] > 0 == change_counts[1]

    maintenance.upsert_wide_release(spark, messy_data, output=release_path)
    rerun_df = maintenance.upsert_wide_release(spark, messy_data, output=release_path)
    assert {row.action for row in rerun_df.collect()} <= {"unchanged", "kept"}
