"""Tests for the min-by-key exchange with small and large bucket counts."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import get_physical_plan
from waveloom.llm.exchange import REQUEST_SCHEMA, UNSHARED_SENTINEL, Exchange, MinByKey


@pytest.mark.parametrize("bucket_count", [5000, 26, 6, 3])
def test_each_group_receives_min_per_key_with_bounded_request_rows(spark, bucket_count):
    exchange = Exchange(np.int64, bucket_count)
    input_df = spark.range(6000).selectExpr(
        "id % 40 - 20 AS asker",
        "if(id % 3 = 0, 7, pmod(xxhash64(id), 3000)) AS key",
        "id AS offer",
    )

    def aggregate_group(rows):
        keys = rows["key"].to_numpy()
        return rows["asker"][0].as_py(), MinByKey(
            keys % exchange.bucket_count, keys, rows["offer"].to_numpy()
        )

    def append_min_column(rows, responses):
        return rows.append_column(
            "lowest", pa.array(exchange.read(aggregate_group(rows)[1], responses))
        )

    requests = input_df.groupBy("asker").applyInArrow(
        lambda rows: exchange.ask(*aggregate_group(rows)), REQUEST_SCHEMA
    )
    cogrouped = input_df.groupBy("asker").cogroup(
        exchange.answer(requests).groupBy("asker")
    )
    rows = cogrouped.applyInArrow(
        append_min_column, "asker bigint, key bigint, offer bigint, lowest bigint"
    ).toPandas()
    by_key = rows.groupby("key").offer
    assert rows.lowest.equals(
        by_key.transform("min").where(by_key.transform("size") > 1, UNSHARED_SENTINEL)
    )
    assert (
        requests.groupBy("asker").count().agg(F.max("count")).first()[0] <= bucket_count
    )


def test_requests_are_shuffled_once_regardless_of_bucket_count(spark):
    responses = Exchange(np.int64, 100_000).answer(
        spark.createDataFrame([], REQUEST_SCHEMA)
    )
    assert get_physical_plan(responses).count("Exchange hashpartitioning") == 1
