"""Tests that streaming results are independent of batching, arrival order, restarts and batch replays."""

import random
import shutil
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_specification,
    assert_same_rows,
    count_rows_per_partition,
    settings,
)
from waveloom.jobs.registry import discover_jobs
from waveloom.operators.interval_join import join_within_interval
from waveloom.operators.outer_join import MAX_GROUP_ROWS_SETTING
from waveloom.runtime.storage import stage
from waveloom.streaming.tables import upsert_stream

STREAMING_JOBS = {
    name: job for name, job in discover_jobs().items() if name.startswith("stream_")
}


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_handles_out_of_order_input_restart_and_replay(
    spark, messy_data, tmp_path, name
):
    input_dir = shutil.copytree(
        messy_data,
        tmp_path / "inbox",
        ignore=shutil.ignore_patterns("survey_lines.parquet"),
    )
    (input_dir / "survey_lines.parquet").mkdir()
    lines = pq.read_table(Path(messy_data) / "survey_lines.parquet")
    row_order = random.Random(3).sample(range(len(lines)), len(lines))

    def write_batch(batch_id):
        pq.write_table(
            lines.take(row_order[batch_id::3]),
            input_dir / "survey_lines.parquet" / f"delivery-{batch_id}.parquet",
        )

    def run_stream():
        with settings(spark, {"spark.sql.shuffle.partitions": 2}):
            return STREAMING_JOBS[name](
                spark, str(input_dir), output=str(tmp_path / "out"), files_per_batch=1
            )

    assert run_stream().count() == 0
    write_batch(0)
    write_batch(1)
    run_stream()
    # Delete the last batch's commit log entry to force a replay, simulating a crash between write and commit.
    for commit_file in ("1", ".1.crc"):
        (tmp_path / "out" / "checkpoint" / "commits" / commit_file).unlink()
    write_batch(2)
    assert_matches_specification(run_stream(), name, messy_data)


def test_upsert_writes_incrementally_and_compacts_periodically(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    table_dir = tmp_path / "out" / "table"
    expected = {}
    input_dir.mkdir()
    stream_df = spark.readStream.schema("key bigint, value bigint").parquet(
        str(input_dir)
    )
    table = upsert_stream(
        stream_df,
        str(tmp_path / "out"),
        lambda df: df.groupBy("key").agg(F.max("value").alias("value")),
        fan_in=3,
    )
    for batch_id, keys in enumerate([range(500), [1], [2], [1], [600]]):
        pq.write_table(
            pa.table({"key": keys, "value": [batch_id] * len(keys)}),
            input_dir / f"{batch_id}.parquet",
        )
        expected |= dict.fromkeys(keys, batch_id)
        assert_same_rows(table.catch_up(), expected.items())
    row_counts = {
        part.name.removeprefix("batches-"): len(pq.read_table(part))
        for part in table_dir.glob("batches-*")
    }
    assert row_counts == {"0-0": 500, "1-1": 1, "0-2": 500, "3-3": 1, "4-4": 1}


def join_within_90_days(left_df, right_df):
    return join_within_interval(
        left_df, right_df, ["key"], ("left_time", "right_time"), timedelta(days=90)
    )


@pytest.mark.parametrize(
    "group_rows", [20_000, 9], ids=["ordinary keys", "crowded keys"]
)
def test_interval_join_bounds_are_inclusive_and_exact(spark, group_rows):
    rng = random.Random(1)
    start = datetime(1969, 9, 1)
    times = [
        start + timedelta(days=45 * rng.randrange(9), microseconds=rng.randrange(2))
        for _ in range(60)
    ]
    rows = [
        (rng.choice(["busy", "busy", "busy", "calm", None]), time)
        for time in [*times, None]
    ]
    left_df, right_df = (
        spark.createDataFrame(rows, f"key string, {side}_time timestamp_ntz")
        for side in ("left", "right")
    )
    expected = [
        (left_key, left_ts, right_ts)
        for left_key, left_ts in rows
        for right_key, right_ts in rows
        if left_key
        and left_ts
        and right_ts
        and left_key == right_key
        and abs(left_ts - right_ts) <= timedelta(days=90)
    ]
    with settings(spark, {MAX_GROUP_ROWS_SETTING: group_rows}):
        assert_same_rows(join_within_90_days(left_df, right_df), expected)


def test_skewed_key_is_pruned_by_time_and_spread_across_partitions(spark):
    def make_skewed_df(side, row_count, day_offset):
        time_expr = f"timestamp_ntz '2020-01-01' + make_dt_interval({day_offset}, 0, 0, id / 10)"
        return stage(
            spark.range(row_count).selectExpr(
                "1 AS key", f"{time_expr} AS {side}_time"
            ),
            side,
        )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert (
            join_within_90_days(
                make_skewed_df("left", 200_000, 0), make_skewed_df("right", 200_000, 91)
            ).count()
            == 0
        )
        partition_sizes = count_rows_per_partition(
            join_within_90_days(
                make_skewed_df("left", 1000, 0), make_skewed_df("right", 1000, 89)
            )
        )
    assert sum(partition_sizes) == 1000**2 and max(partition_sizes) < 0.3 * sum(
        partition_sizes
    )
