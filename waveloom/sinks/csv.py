"""Write and read portable CSV exports that round-trip without data loss."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, when
from pyspark.sql.types import StructType

from waveloom.errors import RequestError
from waveloom.functions.cells import plain_decimal
from waveloom.functions.sql import quote_identifier
from waveloom.runtime.storage import Storage, create_scratch_folder
from waveloom.sources.text_files import escape_glob

# UTF-8, quotes escaped by doubling, and whitespace preserved. Null is an empty field and an empty string is "".
_DIALECT = {
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Matches the entries Spark leaves in the output folder of a completed or interrupted export.
_EXPORT_FILE = re.compile(r"part-.*\.csv|_SUCCESS|_temporary|\..*\.crc")


def _list_part_files(storage: Storage, folder: str) -> list[str]:
    names = [name for name in storage.names(folder) if name.startswith("part-")]
    return [
        f"{folder}/{name}"
        for name in sorted(names, key=lambda name: int(name.split("-")[1]))
    ]


def _check_replaceable(storage: Storage, path: str, single_file: bool) -> None:
    """Raise if ``path`` is a folder that is unsafe to overwrite, since overwriting deletes all of its contents."""
    if not storage.is_folder(path):
        return
    if single_file:
        raise RequestError(
            f"{path} is a folder and cannot be replaced by a single file"
        )
    if unexpected_files := [
        name for name in storage.names(path) if not _EXPORT_FILE.fullmatch(name)
    ]:
        raise RequestError(
            f"{path} holds {unexpected_files[0]}, which is not part of an earlier export"
        )


def _without_scientific_notation(df: DataFrame) -> DataFrame:
    """Format doubles of magnitude 1e7 to 1e16, such as large incomes, as plain decimals instead of ``1.5E7``."""

    def format_double(value: Column) -> Column:
        return when(F.abs(value).between(1e7, 1e16), plain_decimal(value)).otherwise(
            value.cast("string")
        )

    return df.withColumns(
        {
            name: format_double(col(quote_identifier(name)))
            for name, dtype in df.dtypes
            if dtype == "double"
        }
    )


def write_csv(
    df: DataFrame, path: str, single_file: bool = False, sort_by: Sequence[str] = ()
) -> None:
    """Write ``df`` as CSV with a header, overwriting any previous export.

    By default ``path`` is a folder of part files, each with a header, written in parallel. With ``single_file``
    it is one file, intended for desktop tools: the parts are still sorted and formatted in parallel, and then
    concatenated. ``sort_by`` orders the rows, nulls last.
    """
    storage = Storage(df.sparkSession)
    _check_replaceable(storage, path, single_file)
    output_df = df.orderBy(*map(asc_nulls_last, sort_by)) if sort_by else df
    output_df = _without_scientific_notation(output_df)
    if not single_file:
        output_df.write.options(header=True, **_DIALECT).csv(path, mode="overwrite")
        return
    scratch = create_scratch_folder(df.sparkSession, "csv")
    df.limit(0).write.options(header=True, **_DIALECT).csv(f"{scratch}/header")
    output_df.write.options(header=False, **_DIALECT).csv(f"{scratch}/rows")
    storage.concatenate(
        [
            *_list_part_files(storage, f"{scratch}/header"),
            *_list_part_files(storage, f"{scratch}/rows"),
        ],
        path,
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export. The schema is required because inference would strip leading zeros from IDs."""
    # A sentinel nullValue that never occurs in the data distinguishes "" from an empty field, which is always null.
    reader = spark.read.schema(schema).options(
        header=True, multiLine=True, mode="FAILFAST", nullValue="\0null\0"
    )
    return reader.options(**_DIALECT).csv(escape_glob(path))
