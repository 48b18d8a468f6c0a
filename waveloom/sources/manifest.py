"""Build the archive manifest, which pairs layouts with data files and records whether each pair is usable."""

import logging
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    length,
    lower,
    min_by,
    regexp_extract,
    regexp_replace,
    substring,
    when,
)

from waveloom.errors import ArchiveError
from waveloom.functions.values import map_lookup
from waveloom.functions.waves import align_wave, wave_of_year
from waveloom.runtime.bounded import collect_metadata
from waveloom.sources.layouts import Field, with_fields
from waveloom.study import Study, SurveyYear

logger = logging.getLogger(__name__)

LAYOUT_EXTENSION, DATA_EXTENSION = "sas", "da"
_FILE_NAME_PATTERN = r"/([^./]+)\.([a-z]+)\z"


@dataclass(frozen=True)
class DataFile:
    """A readable data file and its layout fields. ``year`` is None for files outside an archive."""

    path: str
    fields: tuple[Field, ...]
    year: SurveyYear | None = None
    stem: str | None = None
    section: str | None = None

    @cached_property
    def _by_name(self) -> dict[str, Field]:
        return {field.name: field for field in self.fields}

    def field(self, name: str) -> Field | None:
        return self._by_name.get(name.lower())

    def field_of_code(self, code: str) -> Field | None:
        """Resolve a variable code to a field using this file's survey year."""
        return self.field(self.year.field_name(code) if self.year else code)

    @property
    def has_people(self) -> bool:
        """Whether records have a person number (``pn``) in addition to a household ID."""
        return "pn" in self._by_name


def classify_paths(listing_df: DataFrame, study: Study) -> DataFrame:
    """Add ``survey_year``, ``stem`` and ``is_layout`` to a file listing.

    Matching is case-insensitive. Unrecognized paths get a null year.
    """
    year_by_pattern = {
        f"{folder}/*.{extension}".lower(): year.year
        for year in study.years
        for folder, extension in (
            (year.layout_folder, LAYOUT_EXTENSION),
            (year.data_folder, DATA_EXTENSION),
        )
    }
    path = lower("file_path")
    return listing_df.withColumns(
        {
            "survey_year": map_lookup(
                regexp_replace(path, _FILE_NAME_PATTERN, "/*.$2"),
                year_by_pattern,
                "int",
            ),
            "stem": regexp_extract(path, _FILE_NAME_PATTERN, 1),
            "is_layout": path.endswith(f".{LAYOUT_EXTENSION}"),
        }
    )


def build_manifest(listing_df: DataFrame, study: Study) -> DataFrame:
    """Return one row per year and stem, with both file paths, the parsed layout and ``problem`` (null if usable)."""
    is_layout = col("is_layout")
    path = col("file_path")
    year = col("survey_year")
    stem = col("stem")
    paired_df = (
        classify_paths(listing_df, study)
        .filter(year.isNotNull())
        .groupBy(year, stem)
        .agg(
            F.min(when(is_layout, path)).alias("layout_path"),
            F.min(when(~is_layout, path)).alias("data_path"),
            min_by("file_text", when(is_layout, path)).alias("layout_text"),
        )
    )
    year_config = map_lookup(
        year,
        {
            config.year: {
                "survey": config.survey,
                "has_levels": config.has_levels,
                "has_sections": config.has_sections,
            }
            for config in study.years
        },
        "struct<survey: string, has_levels: boolean, has_sections: boolean>",
    )
    return with_fields(paired_df).withColumns(
        {
            "survey": year_config["survey"],
            "section": when(
                year_config["has_sections"], substring(stem, 4, length(stem) - 5)
            ),
            "level": when(year_config["has_levels"], substring(stem, -1, 1)),
            "raw_wave": wave_of_year(year),
            "wave": align_wave(wave_of_year(year)),
            "problem": when(isnull("layout_path"), "missing_layout")
            .when(isnull("data_path"), "missing_data")
            .when(isnull("fields"), "invalid_layout"),
        }
    )


def usable_files(
    manifest_df: DataFrame, study: Study, strict: bool = False
) -> list[DataFile]:
    """Return the usable files in a manifest, sorted by year and stem.

    Logs a warning for each unusable file, or raises :class:`ArchiveError` on the first one if ``strict`` is set.
    """
    metadata_df = manifest_df.select(
        "survey_year",
        "stem",
        "section",
        "layout_path",
        "data_path",
        "fields",
        "problem",
    )
    files = []
    for row in sorted(
        collect_metadata(metadata_df, "files in the archive"), key=lambda row: row[:2]
    ):
        if row.problem is None:
            fields = tuple(Field(*field) for field in row.fields)
            files.append(
                DataFile(
                    row.data_path,
                    fields,
                    study.year(row.survey_year),
                    row.stem,
                    row.section,
                )
            )
        elif strict:
            raise ArchiveError(
                f"{row.layout_path or row.data_path} is wanted but unusable: {row.problem}"
            )
        else:
            logger.warning(
                "%s is unusable and left out: %s",
                row.layout_path or row.data_path,
                row.problem,
            )
    return files
