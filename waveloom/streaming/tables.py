"""The streaming source for survey lines, and exactly-once append, overwrite and upsert sinks."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from waveloom.runtime.bounded import create_metadata_df
from waveloom.runtime.storage import Storage
from waveloom.sources.text_files import LINES_SCHEMA, escape_glob

BATCHES_PER_MERGE = 16


def read_line_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read lines from a Parquet folder or a single file as a stream with an explicit schema."""
    reader = spark.readStream.schema(LINES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if Storage(spark).is_folder(path):
        return reader.parquet(escape_glob(path))
    # The file source requires a folder or a glob, so use a glob that matches only this file.
    return reader.parquet(f"{escape_glob(path[:-1])}[{path[-1]}]")


@dataclass(frozen=True)
class StreamingTable:
    """A stream that writes to ``folder/table`` and checkpoints to ``folder/checkpoint``."""

    writer: DataStreamWriter
    folder: str
    read: Callable[[], DataFrame]

    def start(self, **trigger_options: str | bool) -> StreamingQuery:
        """Start or resume the stream, passing ``trigger_options`` to ``DataStreamWriter.trigger``."""
        return (
            self.writer.option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger_options)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the table."""
        self.start(availableNow=True).awaitTermination()
        return self.read()


def table_path(folder: str) -> str:
    return f"{folder}/table"


def table_reader(
    spark: SparkSession, folder: str, schema: StructType
) -> Callable[[], DataFrame]:
    """Return a function that reads the table in ``folder``. The table is empty until the first batch is written."""

    def read_table() -> DataFrame:
        if not Storage(spark).exists(table_path(folder)):
            return create_metadata_df(spark, [], schema.toDDL())
        return (
            spark.read.schema(schema).parquet(table_path(folder)).select(schema.names)
        )

    return read_table


def append_stream(df: DataFrame, folder: str, *partition_cols: str) -> StreamingTable:
    """Append every row. Spark's file sink commits each batch atomically, so replays do not create duplicates."""
    writer = (
        df.writeStream.format("parquet")
        .option("path", table_path(folder))
        .partitionBy(*partition_cols)
    )
    return StreamingTable(
        writer, folder, table_reader(df.sparkSession, folder, df.schema)
    )


def overwrite_stream(aggregated_df: DataFrame, folder: str) -> StreamingTable:
    """Overwrite the table after every batch. Intended for aggregates whose group count does not grow with the input."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.parquet(table_path(folder), mode="overwrite")

    writer = aggregated_df.writeStream.outputMode("complete").foreachBatch(write_batch)
    return StreamingTable(
        writer,
        folder,
        table_reader(aggregated_df.sparkSession, folder, aggregated_df.schema),
    )


def _spans(batch_count: int, fan_in: int) -> list[range]:
    """Split ``range(batch_count)`` into consecutive spans, each sized to the largest power of ``fan_in`` that fits."""
    spans, length = [], 1
    while batch_count:
        while batch_count % (length * fan_in) == 0:
            length *= fan_in
        spans.append(range(batch_count - length, batch_count))
        batch_count -= length
    return spans[::-1]


def upsert_stream(
    df: DataFrame,
    folder: str,
    merge: Callable[[DataFrame], DataFrame],
    fan_in: int = BATCHES_PER_MERGE,
) -> StreamingTable:
    """Upsert into a merge-on-read table, with an amortised write cost that scales with batch size, not table size.

    ``merge`` must reduce rows to one per key, preserve the columns and be associative. Each batch writes one new
    part. Every ``fan_in``-th batch also compacts the preceding parts, in tiers at each power of ``fan_in``, which
    keeps the number of active parts and write amplification low. Reads merge the active parts. A batch never modifies
    another batch's part, so replays are idempotent and the table can be read while the stream is writing.
    """
    spark, path = df.sparkSession, table_path(folder)

    def get_part_path(span: range) -> str:
        return f"{path}/batches-{span.start}-{span[-1]}"

    def read_parts(session: SparkSession, spans: list[range]) -> DataFrame:
        if not spans:
            return create_metadata_df(session, [], df.schema.toDDL())
        return session.read.schema(df.schema).parquet(
            *(escape_glob(get_part_path(span)) for span in spans)
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_span = _spans(batch_id + 1, fan_in)[-1]
        prior_df = read_parts(
            batch_df.sparkSession,
            [s for s in _spans(batch_id, fan_in) if s.start in new_span],
        )
        merge(batch_df.unionByName(prior_df)).write.parquet(
            get_part_path(new_span), mode="overwrite"
        )
        Storage(spark).write_text(f"{path}/_BATCHES", str(batch_id + 1))

    def read_table() -> DataFrame:
        spans = _spans(int(Storage(spark).read_text(f"{path}/_BATCHES") or 0), fan_in)
        return (
            merge(read_parts(spark, spans))
            if len(spans) > 1
            else read_parts(spark, spans)
        )

    return StreamingTable(
        df.writeStream.outputMode("update").foreachBatch(write_batch),
        folder,
        read_table,
    )
