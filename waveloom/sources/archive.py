"""Read a fixed-width archive stored either as a folder of files or as two tables."""

import re
from abc import ABC, abstractmethod
from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lower

from waveloom.errors import ArchiveError
from waveloom.functions.sql import isin_strings
from waveloom.runtime.bounded import create_metadata_df
from waveloom.runtime.storage import Storage
from waveloom.sources.manifest import (
    DATA_EXTENSION,
    LAYOUT_EXTENSION,
    DataFile,
    build_manifest,
    usable_files,
)
from waveloom.sources.text_files import (
    LINES_SCHEMA,
    StoredFile,
    decode_bytes,
    get_file_sizes,
    read_lines,
    scan_folder,
    uri_path,
)
from waveloom.study import Study

LISTING_TABLE = "archive_files.parquet"
LINES_TABLE = "survey_lines.parquet"
LISTING_SCHEMA = "file_path string, file_text string"

_PART_OF_DATA_FILE = re.compile(rf"(?<=\.{DATA_EXTENSION})/part-[^/]*\Z", re.IGNORECASE)


class Archive(ABC):
    """Base class for accessing a study's layouts and data lines."""

    def __init__(self, spark: SparkSession, study: Study) -> None:
        self.spark = spark
        self.study = study

    @abstractmethod
    def listing(self) -> DataFrame:
        """Return the relative ``file_path`` of every file, with ``file_text`` populated for layouts."""

    @abstractmethod
    def lines(self, files: Iterable[DataFile] | None = None) -> DataFrame:
        """Return the lines of ``files``, or of all data files by default. Other files are not read."""

    @cached_property
    def manifest(self) -> DataFrame:
        return build_manifest(self.listing(), self.study)

    def files(
        self, condition: Column | None = None, strict: bool = False
    ) -> list[DataFile]:
        """Return the usable files whose manifest row matches ``condition``. If ``strict``, raise on unusable ones."""
        return usable_files(
            self.manifest if condition is None else self.manifest.filter(condition),
            self.study,
            strict,
        )


class TableArchive(Archive):
    """An archive ingested into two tables: a file listing, and one row per line of every data file."""

    def __init__(
        self, listing: DataFrame, lines: DataFrame, study: Study = Study()
    ) -> None:
        super().__init__(listing.sparkSession, study)
        self._listing = listing
        self._lines = lines

    def listing(self) -> DataFrame:
        return self._listing

    def lines(self, files: Iterable[DataFile] | None = None) -> DataFrame:
        if files is None:
            return self._lines
        return self._lines.filter(
            isin_strings("file_path", (file.path for file in files))
        )


class FolderArchive(Archive):
    """An archive stored as a folder of raw downloaded files.

    Large data files are split across tasks. A data file may also be a folder of ``part-*`` files, whose lines are
    ordered by part name. Following Spark's convention, names starting with ``_`` or ``.`` are ignored.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        study: Study = Study(),
        encoding: str = "UTF-8",
    ) -> None:
        super().__init__(spark, study)
        self._root = uri_path(Storage(spark).uri(folder)).rstrip("/") + "/"
        self._scan = scan_folder(spark, folder)
        self._encoding = encoding
        self._stored = [
            StoredFile(self._name(uri), uri, size)
            for uri, size in get_file_sizes(self._scan).items()
        ]

    def _name(self, uri: str) -> str:
        return _PART_OF_DATA_FILE.sub("", uri_path(uri).removeprefix(self._root))

    def listing(self) -> DataFrame:
        uris = {file.name: file.uri for file in self._stored}
        paths_df = create_metadata_df(
            self.spark,
            [{"file_path": name, "uri": uri} for name, uri in uris.items()],
            "file_path string, uri string",
        )
        layouts_df = self._scan.filter(
            lower("_metadata.file_name").endswith(f".{LAYOUT_EXTENSION}")
        ).select(
            col("_metadata.file_path").alias("uri"),
            decode_bytes(col("content"), self._encoding).alias("file_text"),
        )
        return paths_df.join(layouts_df, "uri", "left").select("file_path", "file_text")

    def lines(self, files: Iterable[DataFile] | None = None) -> DataFrame:
        if files is None:
            names = {
                file.name
                for file in self._stored
                if file.name.lower().endswith(f".{DATA_EXTENSION}")
            }
        else:
            names = {file.path for file in files}
        return read_lines(
            self.spark,
            [file for file in self._stored if file.name in names],
            self._encoding,
        )


def open_archive(
    spark: SparkSession, location: str, study: Study = Study(), encoding: str = "UTF-8"
) -> Archive:
    """Open the archive at ``location`` from its two tables if present, otherwise from its raw files."""
    storage = Storage(spark)
    if storage.exists(f"{location}/{LISTING_TABLE}"):
        return TableArchive(
            spark.read.schema(LISTING_SCHEMA).parquet(f"{location}/{LISTING_TABLE}"),
            spark.read.schema(LINES_SCHEMA).parquet(f"{location}/{LINES_TABLE}"),
            study,
        )
    if not storage.is_folder(location):
        raise ArchiveError(f"there is no archive folder at {location}")
    return FolderArchive(spark, location, study, encoding)
