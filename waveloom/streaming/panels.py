"""Streaming versions of the panel steps: deduplication, household representatives, section pairs and latest answers."""

from collections.abc import Iterator, Sequence
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    isnotnull,
    max_by,
    struct,
    when,
)

from waveloom.functions.cells import rtrim_padding
from waveloom.operators.households import HOUSEHOLD_KEYS, first_line_by_priority
from waveloom.operators.interval_join import join_within_interval
from waveloom.operators.joins import PANEL_KEYS
from waveloom.operators.validation import line_fingerprint
from waveloom.runtime.storage import read_parquet_like
from waveloom.streaming.tables import (
    StreamingTable,
    append_stream,
    table_path,
    table_reader,
    upsert_stream,
)
from waveloom.study import ID_FIELDS


def deduplicate_lines(lines_df: DataFrame, folder: str) -> StreamingTable:
    """Store the distinct non-empty lines of each file, ignoring trailing padding, however late duplicates arrive.

    The state holds a short fingerprint of each line instead of its text. It grows with the number of distinct lines,
    so use the RocksDB state store on a cluster.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct = (
                pa.table(batch)
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([])
            )
            yield from distinct.to_batches()

    text_df = lines_df.select(
        "file_path", rtrim_padding(col("line_text")).alias("line_text")
    ).filter("line_text != ''")
    # Streaming deduplication has no map-side combine, so every copy of a heavily repeated line would go to one task.
    locally_deduped_df = text_df.mapInArrow(deduplicate_batches, text_df.schema)
    deduped_df = locally_deduped_df.withColumn(
        "identity", line_fingerprint(col("line_text"))
    ).dropDuplicates(["file_path", "identity"])
    return append_stream(deduped_df.drop("identity"), folder)


def maintain_household_representatives(
    lines_df: DataFrame, priority: Sequence[str], folder: str
) -> StreamingTable:
    """Upsert the first line per wave and ``hhid``, ordered by ``priority`` and ``record_id``, with ``lines_seen``."""
    keys = list(HOUSEHOLD_KEYS)
    value_cols = [name for name in lines_df.columns if name not in keys]
    representatives_df = lines_df.groupBy(keys).agg(
        first_line_by_priority(
            priority, list(dict.fromkeys(["record_id", *value_cols]))
        ).alias("line"),
        count("*").alias("lines_seen"),
    )

    def flatten_line(df: DataFrame) -> DataFrame:
        return df.select(
            *(name if name in keys else f"line.{name}" for name in lines_df.columns),
            "lines_seen",
        )

    def get_latest_versions(versions_df: DataFrame) -> DataFrame:
        latest_line = max_by(struct(*value_cols), "lines_seen").alias("line")
        return flatten_line(
            versions_df.groupBy(keys).agg(
                latest_line, F.max("lines_seen").alias("lines_seen")
            )
        )

    return upsert_stream(flatten_line(representatives_df), folder, get_latest_versions)


def maintain_latest_answers(
    lines_df: DataFrame, aliases: Sequence[str], folder: str
) -> StreamingTable:
    """Upsert one row per person and wave with the most recently received non-null value of each alias.

    Each value is stored with the ``received_at`` and ``record_id`` of its line, so merging is a max aggregation.
    The result is independent of ordering, batching and replays, and the stream is stateless.
    """
    versioned_cols = (
        when(
            isnotnull(alias),
            struct("received_at", "record_id", col(alias).alias("value")),
        ).alias(alias)
        for alias in aliases
    )
    table = upsert_stream(
        lines_df.select(*PANEL_KEYS, *versioned_cols),
        folder,
        lambda df: df.groupBy(*PANEL_KEYS).agg(
            *(F.max(alias).alias(alias) for alias in aliases)
        ),
    )
    value_cols = [col(alias)["value"].alias(alias) for alias in aliases]
    return StreamingTable(
        table.writer, folder, lambda: table.read().select(*PANEL_KEYS, *value_cols)
    )


def maintain_section_pairs(
    lines_df: DataFrame, sections: tuple[str, str], max_days: int, folder: str
) -> StreamingTable:
    """Store pairs of lines from two sections that match on person and wave and arrived at most ``max_days`` apart.

    The table contains the join keys and each full line as a struct named after its section. A stream-stream join
    would either drop late pairs because of a watermark or keep every line in state, with each key in a single task.
    Instead, the line history is stored as Parquet, and each micro-batch is joined to the relevant time range with a
    skew-aware interval join. Each batch overwrites only its own partitions, so replays are idempotent.
    """
    join_keys = [*ID_FIELDS, "wave"]
    value_cols = [name for name in lines_df.columns if name not in join_keys]
    line_structs = [struct(*value_cols).alias(section) for section in sections]

    def join_sections(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        section_dfs = (
            df.filter(col("section") == section).select(*join_keys, line_struct)
            for df, section, line_struct in zip(
                (left_df, right_df), sections, line_structs
            )
        )
        timestamp_cols = tuple(f"{section}.received_at" for section in sections)
        return join_within_interval(
            *section_dfs, join_keys, timestamp_cols, timedelta(days=max_days)
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_path = f"{folder}/lines/batch={batch_id}"
        # Parquet predicate pushdown can skip row groups by date, but not by a timestamp without time zone.
        dated_df = batch_df.withColumn("day", col("received_at").cast("date"))
        dated_df.write.parquet(batch_path, mode="overwrite")
        new_df = read_parquet_like(dated_df, batch_path)
        if batch_id == 0:
            pairs_df = join_sections(new_df, new_df)
        else:
            date_range = new_df.agg(
                date_sub(F.min("day"), max_days), date_add(F.max("day"), max_days)
            ).first()
            seen_df = read_parquet_like(dated_df, f"{folder}/lines").filter(
                col("day").between(*date_range)
            )
            pairs_df = join_sections(new_df, seen_df).union(
                join_sections(seen_df.filter(col("batch") < batch_id), new_df)
            )
        pairs_df.write.parquet(
            f"{table_path(folder)}/batch={batch_id}", mode="overwrite"
        )

    writer = lines_df.dropna(subset=join_keys).writeStream.foreachBatch(write_batch)
    schema = lines_df.select(*join_keys, *line_structs).schema
    return StreamingTable(
        writer, folder, table_reader(lines_df.sparkSession, folder, schema)
    )
