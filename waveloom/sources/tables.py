"""Access a study's data folder: the archive, the wide releases and their metadata tables."""

import tomllib
from collections import defaultdict
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, regexp_extract

from waveloom.errors import RequestError
from waveloom.request import MEMBER_CODE_PREFIX, Request, Variable
from waveloom.runtime.bounded import collect_metadata
from waveloom.runtime.storage import Storage
from waveloom.sources.archive import Archive, open_archive
from waveloom.sources.stata import StataFiles
from waveloom.study import Study

WIDE_CORE, WIDE_MAIL = "wide_core", "wide_mail"
STATA_FOLDER, STUDY_FILE = "stata", "study.toml"

# Typical size of a Parquet row group, the smallest unit a task can read.
_ROW_GROUP_BYTES = 128 << 20

# Explicit schemas avoid a schema inference job on each read. The wide releases' schemas are still inferred.
_SCHEMAS = {
    "variable_requests": "request_name string, scheme string, var_code string, var_alias string, seq_no int",
    "value_labels": "feature string, label_code int, label_text string",
    "population_totals": "wave int, margin string, category int, population bigint",
    "stata_files": "file_id bigint, source_name string, file_bytes binary",
}


class StudyData:
    """Lazily loads a study's inputs, each stored as ``NAME.parquet`` in one folder.

    The archive and the Stata release may be tables or plain files; see :func:`open_archive` and :meth:`stata`.
    """

    def __init__(
        self, spark: SparkSession, folder: str, study: Study | None = None
    ) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._given_study = study

    @cached_property
    def study(self) -> Study:
        """The study configuration passed to the constructor, or else built from ``study.toml`` by :meth:`Study.of`."""
        if self._given_study:
            return self._given_study
        path = f"{self.folder}/{STUDY_FILE}"
        try:
            return Study.of(**tomllib.loads(Storage(self.spark).read_text(path) or ""))
        except (tomllib.TOMLDecodeError, TypeError) as error:
            raise RequestError(f"wrong settings in {path}: {error}") from error

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def table(self, name: str) -> DataFrame:
        reader = (
            self.spark.read.schema(_SCHEMAS[name])
            if name in _SCHEMAS
            else self.spark.read
        )
        return reader.parquet(self.path(name))

    def spread_table(self, name: str, unique_key: str) -> DataFrame:
        """Read a table for expensive per-row work, repartitioning by ``unique_key`` if too small to use all cores."""
        num_cores = self.spark.sparkContext.defaultParallelism
        is_small = (
            Storage(self.spark).size(self.path(name)) < num_cores * _ROW_GROUP_BYTES
        )
        return (
            self.table(name).repartition(num_cores, unique_key)
            if is_small
            else self.table(name)
        )

    @cached_property
    def archive(self) -> Archive:
        return open_archive(self.spark, self.folder, self.study)

    @cached_property
    def requests(self) -> dict[str, Request]:
        """The saved requests, keyed by name."""
        variables_by_request = defaultdict(list)
        rows = collect_metadata(self.table("variable_requests"), "requested variables")
        for row in sorted(rows, key=lambda row: (row.scheme, row.seq_no)):
            code = row.var_code.lower()
            variables_by_request[row.request_name].append(
                Variable(
                    row.scheme,
                    code,
                    row.var_alias,
                    is_text=code.startswith(MEMBER_CODE_PREFIX),
                )
            )
        return {
            name: Request(tuple(variables))
            for name, variables in variables_by_request.items()
        }

    def request(self, request: Request | str) -> Request:
        """Look up a saved request by name. A :class:`Request` instance is returned unchanged."""
        if isinstance(request, Request):
            return request
        if request not in self.requests:
            raise RequestError(
                f"there is no saved request {request!r}; there are {sorted(self.requests)}"
            )
        return self.requests[request]

    def stata(self, source: str | None = None) -> StataFiles:
        """Return the Stata release for one wide source (all sources by default).

        Files are read from the ``stata_files`` table if it exists, otherwise from ``stata/SOURCE/ID.dta``.
        """
        if not Storage(self.spark).exists(self.path("stata_files")):
            return StataFiles.at(
                self.spark, f"{self.folder}/{STATA_FOLDER}/{source or ''}"
            )
        df = self.table("stata_files")
        if source:
            df = df.filter(col("source_name") == source)
        return StataFiles.in_table(
            df, format_string("%s/%d.dta", "source_name", "file_id"), col("file_bytes")
        )


def stata_source_name() -> Column:
    """Extract the wide source name from the path of a record read through :meth:`StudyData.stata`."""
    return regexp_extract("source_file", r"([^/]+)/[^/]+$", 1).alias("source_name")


def stata_file_id() -> Column:
    """Extract the file ID from the path of a record read through :meth:`StudyData.stata`."""
    return (
        regexp_extract("source_file", r"(?i)([^/]+)\.dta$", 1)
        .try_cast("bigint")
        .alias("file_id")
    )
