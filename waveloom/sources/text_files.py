"""List files in a folder and read text files in parallel as numbered lines."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    decode,
    expr,
    make_valid_utf8,
    monotonically_increasing_id,
    shiftleft,
)

from waveloom.runtime.bounded import (
    collect_metadata,
    create_metadata_lookup,
    create_metadata_df,
)

LINES_SCHEMA = (
    "record_id bigint, file_path string, line_text string, received_at timestamp_ntz"
)

# A record ID stores the split position in the upper bits and Spark's per-partition row number in the lower 33 bits.
_ROW_BITS = 33
_SPLIT_POSITIONS = 1 << 29


@dataclass(frozen=True)
class StoredFile:
    """A physical file and its logical name. All parts of a multipart file share the same name."""

    name: str
    uri: str
    size: int


def uri_path(uri: str) -> str:
    """Return the decoded path component of a percent-encoded URI."""
    return unquote(urlsplit(uri).path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def decode_bytes(raw: Column, encoding: str) -> Column:
    """Decode the bytes of a file or line. For UTF-8, invalid bytes become replacement characters."""
    if encoding.upper() == "UTF-8":
        return make_valid_utf8(raw.cast("string"))
    return decode(raw.cast("binary"), encoding)


def scan_folder(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list the non-empty files under ``path``. Files are opened only if ``content`` is selected."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(escape_glob(path))
    )


def get_file_sizes(scan_df: DataFrame) -> dict[str, int]:
    """Return file sizes by URI for a :func:`scan_folder` result, adding empty files from its file index."""
    sizes = dict(
        collect_metadata(
            scan_df.select("_metadata.file_path", "length"), "files in the folder"
        )
    )
    # Compare paths because the file index and the scan format URIs differently (file:///a vs. file:/a).
    scanned_paths = set(map(uri_path, sizes))
    return sizes | {
        uri: 0 for uri in scan_df.inputFiles() if uri_path(uri) not in scanned_paths
    }


def read_lines(
    spark: SparkSession, files: Sequence[StoredFile], encoding: str = "UTF-8"
) -> DataFrame:
    """Read ``files`` as lines, with a unique ``record_id`` that increases within each file and across its parts.

    IDs are derived from split offsets, which avoids a shuffle or a second pass. LF is the only line separator.
    ``received_at`` is the file's modification time.
    """
    files = sorted((file for file in files if file.size), key=lambda file: file.uri)
    if not files:
        return create_metadata_df(spark, [], LINES_SCHEMA)
    bytes_per_position = sum(file.size for file in files) // _SPLIT_POSITIONS + 1
    start_positions = accumulate(
        (file.size // bytes_per_position + 1 for file in files), initial=0
    )
    file_lookup_df = create_metadata_lookup(
        spark,
        [
            {"uri": file.uri, "file_path": file.name, "first": start}
            for file, start in zip(files, start_positions)
        ],
        "uri string, file_path string, first bigint",
    )
    lines_df = spark.read.text(
        [escape_glob(unquote(file.uri)) for file in files], lineSep="\n"
    ).select(
        "value",
        col("_metadata.file_path").alias("uri"),
        expr(f"_metadata.file_block_start div {bytes_per_position}").alias("position"),
        monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1).alias("row"),
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("received_at"),
    )
    return lines_df.join(file_lookup_df, "uri").select(
        (shiftleft(col("first") + col("position"), _ROW_BITS) + col("row")).alias(
            "record_id"
        ),
        "file_path",
        decode_bytes(col("value"), encoding).alias("line_text"),
        "received_at",
    )
