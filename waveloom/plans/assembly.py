"""Assemble up to four sources into one person-by-wave table and export it."""

import hashlib
import json
import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from waveloom.operators.coverage import wave_coverage
from waveloom.operators.joins import join_panels
from waveloom.plans.panel import core_panel, mail_panel
from waveloom.plans.wide import stata_panel, wide_panel
from waveloom.request import Request
from waveloom.runtime.bounded import collect_metadata
from waveloom.runtime.concurrency import map_concurrently
from waveloom.runtime.evaluation import TASK_INPUT_BYTES, small_tasks
from waveloom.runtime.storage import Storage, create_scratch_folder
from waveloom.sinks.csv import read_csv, write_csv
from waveloom.sources.archive import Archive, open_archive
from waveloom.sources.fixed_width import ReadOptions
from waveloom.sources.stata import StataFiles
from waveloom.sources.tables import WIDE_CORE, WIDE_MAIL, StudyData
from waveloom.study import CORE, LEGACY, MAIL, Study

logger = logging.getLogger(__name__)

EXPORT_NAME = "all_data.csv"


@dataclass(frozen=True)
class WideSource:
    """A wide-format release and the glob patterns that select its columns.

    If ``location`` ends in ``.parquet``, it is read as a table and ``labels`` may point to a table of value labels.
    Otherwise it is a ``.dta`` file or a folder of them. If ``stata_source`` is set, it is a data folder containing the
    Stata release of that name. ``coded`` lists the features to return as strings, defaulting to those with labels.
    """

    location: str
    patterns: tuple[str, ...]
    labels: str | None = None
    coded: tuple[str, ...] | None = None
    stata_source: str | None = None

    def panel(self, spark: SparkSession) -> DataFrame:
        if self.stata_source:
            return stata_panel(
                StudyData(spark, self.location).stata(self.stata_source),
                self.patterns,
                self.coded,
            )
        if not self.location.rstrip("/").endswith(".parquet"):
            return stata_panel(
                StataFiles.at(spark, self.location), self.patterns, self.coded
            )
        labels_df = spark.read.parquet(self.labels) if self.labels else None
        return wide_panel(
            spark.read.parquet(self.location), self.patterns, labels_df, self.coded
        )


@dataclass(frozen=True)
class AssemblySpec:
    """Source configuration for an assembly run.

    The core interviews are always read. The mail survey is read if the request has mail codes, and a wide source
    if it has patterns. By default, all years for which the request has codes are included.
    """

    archive: str
    request: Request
    wide_core: WideSource | None = None
    wide_mail: WideSource | None = None
    core_years: tuple[int, ...] | None = None
    mail_years: tuple[int, ...] | None = None
    options: ReadOptions = ReadOptions()
    encoding: str = "UTF-8"
    study: Study = Study()

    @property
    def sources(self) -> list[str]:
        """The requested sources, in output column order."""
        enabled_by_source = {
            CORE: True,
            WIDE_CORE: self.wide_core and self.wide_core.patterns,
            WIDE_MAIL: self.wide_mail and self.wide_mail.patterns,
            MAIL: MAIL in self.request.schemes,
        }
        return [
            source for source, is_enabled in enabled_by_source.items() if is_enabled
        ]

    def fingerprint(self, source: str) -> str:
        """Return a hash of the settings that determine a source's panel."""
        archive_settings = (self.archive, self.options, self.encoding, self.study)
        settings = {
            CORE: (archive_settings, self.request.only(CORE, LEGACY), self.core_years),
            WIDE_CORE: self.wide_core,
            WIDE_MAIL: self.wide_mail,
            MAIL: (archive_settings, self.request.only(MAIL), self.mail_years),
        }
        return hashlib.sha256(repr(settings[source]).encode()).hexdigest()[:16]


@dataclass(frozen=True)
class AssemblyResult:
    """The export path, the rows read back from it, and the core panel's non-null counts per wave and column."""

    path: str
    rows: DataFrame
    core_coverage: DataFrame


class Assembly:
    """A resumable assembly run.

    Each source's panel is checkpointed in ``work_folder`` under a name derived from its settings, followed by a
    completion marker. A later run with the same folder builds only the sources without a marker. Use a new folder
    when the input data has changed.
    """

    def __init__(
        self, spark: SparkSession, spec: AssemblySpec, work_folder: str | None = None
    ) -> None:
        self._spark = spark
        self._storage = Storage(spark)
        self.spec = spec
        self.work_folder = work_folder or create_scratch_folder(spark, "assembly")
        self._opened: Archive | None = None
        self._opening = Lock()

    @property
    def _archive(self) -> Archive:
        """The lazily opened archive, listed only once even when the core and mail panels are built concurrently."""
        with self._opening:
            if self._opened is None:
                self._opened = open_archive(
                    self._spark, self.spec.archive, self.spec.study, self.spec.encoding
                )
        return self._opened

    def _folder(self, source: str) -> str:
        return f"{self.work_folder}/{source}-{self.spec.fingerprint(source)}"

    def is_finished(self, source: str) -> bool:
        return self._storage.exists(f"{self._folder(source)}/_FINISHED")

    def _build(self, source: str) -> None:
        spec = self.spec
        if source == CORE:
            panel_df = core_panel(
                self._archive, spec.request, spec.core_years, spec.options
            )
        elif source == MAIL:
            panel_df = mail_panel(
                self._archive, spec.request, spec.mail_years, spec.options
            )
        else:
            panel_df = (
                spec.wide_core if source == WIDE_CORE else spec.wide_mail
            ).panel(self._spark)
        folder = self._folder(source)
        # Limit the row group size, since a row group is the smallest unit that a downstream join task can read.
        panel_df.write.option("parquet.block.size", TASK_INPUT_BYTES // 2).parquet(
            folder, mode="overwrite"
        )
        self._storage.write_text(f"{folder}/_SCHEMA", panel_df.schema.json())
        self._storage.write_text(f"{folder}/_FINISHED", "")
        logger.info("finished the %s panel in %s", source, folder)

    def build_sources(self, sources: Iterable[str] | None = None) -> list[str]:
        """Build and checkpoint any unfinished ``sources`` (all by default) concurrently, and return their names."""
        pending_sources = [
            source
            for source in sources or self.spec.sources
            if not self.is_finished(source)
        ]
        with small_tasks(self._spark):
            map_concurrently(self._spark, self._build, pending_sources)
        return pending_sources

    def source_panel(self, source: str) -> DataFrame:
        """Read the checkpointed panel of a finished source."""
        folder = self._folder(source)
        schema = StructType.fromJson(
            json.loads(self._storage.read_text(f"{folder}/_SCHEMA"))
        )
        return self._spark.read.schema(schema).parquet(folder)

    def panel(self, flags: bool = False) -> DataFrame:
        """Join all requested sources on person and wave. ``flags`` adds an ``in_SOURCE`` column for each source."""
        self.build_sources()
        with small_tasks(self._spark):
            return join_panels(
                {source: self.source_panel(source) for source in self.spec.sources},
                flags=flags,
            )

    def export(
        self, path: str, single_file: bool = False, sort_by: Sequence[str] = ()
    ) -> AssemblyResult:
        """Write the joined panel as CSV, overwriting any existing export, and log the core panel's coverage."""
        panel_df = self.panel()
        coverage_df = wave_coverage(self.source_panel(CORE))
        for row in collect_metadata(coverage_df, "waves"):
            logger.info(
                "core coverage: %s",
                ", ".join(f"{name}={count}" for name, count in row.asDict().items()),
            )
        with small_tasks(self._spark):
            write_csv(panel_df, path, single_file, sort_by)
        return AssemblyResult(
            path, read_csv(self._spark, path, panel_df.schema), coverage_df
        )


def assemble(
    spark: SparkSession,
    spec: AssemblySpec,
    output_path: str,
    work_folder: str | None = None,
    single_file: bool = False,
    sort_by: Sequence[str] = (),
) -> AssemblyResult:
    """Assemble the sources of ``spec`` and export them.

    ``output_path`` is used as is if it ends in ``.csv``, and otherwise as the parent folder of ``all_data.csv``.
    Pass a ``work_folder`` to allow resuming without rebuilding finished sources.
    """
    csv_path = (
        output_path
        if output_path.lower().endswith(".csv")
        else f"{output_path.rstrip('/')}/{EXPORT_NAME}"
    )
    return Assembly(spark, spec, work_folder).export(csv_path, single_file, sort_by)
