"""Size-checked collect and broadcast helpers. All collects and broadcasts go through this module."""

from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from waveloom.errors import MetadataLimitError
from waveloom.runtime.storage import Storage, read_parquet_like, write_scratch

MAX_METADATA_ROWS_SETTING = "spark.waveloom.maxMetadataRows"
DEFAULT_MAX_METADATA_ROWS = 5_000_000
MAX_BROADCAST_BYTES = 32 << 20
MAX_LOOKUP_BYTES = 8 << 20

# Disable compression and dictionary encoding so that the size on disk reflects the broadcast size.
_PLAIN_PARQUET = {"compression": "none", "parquet.enable.dictionary": "false"}


def collect_metadata(df: DataFrame, description: str) -> list[Row]:
    """Collect metadata to the driver, raising an error if it exceeds the row limit.

    Intended for rows that do not scale with the number of respondents, such as files, requests and model summaries.
    """
    limit = int(
        df.sparkSession.conf.get(
            MAX_METADATA_ROWS_SETTING, str(DEFAULT_MAX_METADATA_ROWS)
        )
    )
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise MetadataLimitError(
            f"more than {limit:,} {description}; raise {MAX_METADATA_ROWS_SETTING} if memory allows"
        )
    return rows


def create_metadata_df(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame of planning metadata via Arrow, so that reading it starts no Python workers."""
    return spark.createDataFrame(*_to_arrow(records, schema))


def create_metadata_lookup(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a lookup table of planning metadata. Joins broadcast it if it is small enough and shuffle it otherwise."""
    arrow_table, spark_schema = _to_arrow(records, schema)
    df = spark.createDataFrame(arrow_table, spark_schema)
    return broadcast(df) if arrow_table.nbytes <= MAX_BROADCAST_BYTES else df


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a narrow derived lookup table for a join with a larger table whose keys may be skewed.

    The lookup is computed once, written to scratch storage, and broadcast only if its stored size is small. Otherwise
    it is shuffled, and materializing it lets adaptive query execution split the join's skewed partitions, which is
    not possible when the join is adjacent to an aggregation.
    """
    path = write_scratch(df, "lookup", _PLAIN_PARQUET)
    lookup_df = read_parquet_like(df, path)
    return (
        broadcast(lookup_df)
        if Storage(df.sparkSession).size(path) <= MAX_LOOKUP_BYTES
        else lookup_df
    )


def _to_arrow(
    records: Sequence[Mapping[str, Any]], schema: str
) -> tuple[pa.Table, StructType]:
    spark_schema = StructType.fromDDL(schema)
    return (
        pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema)),
        spark_schema,
    )
