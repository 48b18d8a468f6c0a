"""Build a person-by-wave panel from the fixed-width files of an archive.

This module selects files using only their names and layouts. :class:`PanelPlan` then reads and joins them.
"""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from waveloom.errors import ArchiveError, RequestError
from waveloom.operators.selection import matches_request, request_years
from waveloom.plans.panel_join import PanelPlan
from waveloom.request import Request
from waveloom.runtime.bounded import collect_metadata
from waveloom.sources.archive import Archive
from waveloom.sources.fixed_width import ReadOptions, text_aliases
from waveloom.sources.manifest import DataFile
from waveloom.sources.positions import requested_fields
from waveloom.study import CORE, MAIL

logger = logging.getLogger(__name__)


def _priority_aliases(request: Request, priority: Sequence[str]) -> list[str | None]:
    """Resolve each priority field to its alias. A request may name it by code or, in legacy years, by alias."""
    return [
        next(
            (
                var.alias
                for var in request.variables
                if name in (var.code, var.alias.lower())
            ),
            None,
        )
        for name in priority
    ]


def filter_rankable_files(
    files: Iterable[DataFile], request: Request, priority: Sequence[str]
) -> list[DataFile]:
    """Return the household files whose requested fields cover ``priority``. Log a warning for each skipped file."""
    required_aliases = set(_priority_aliases(request, priority))
    rankable_files = []
    for file in files:
        if required_aliases <= {
            variable.alias for variable, _ in requested_fields(file, request)
        }:
            rankable_files.append(file)
        else:
            logger.warning(
                "%s is skipped: a file without PN needs requested fields %s",
                file.path,
                ", ".join(priority),
            )
    return rankable_files


def plan_files(
    files: Sequence[DataFile],
    request: Request,
    priority: Sequence[str],
    options: ReadOptions = ReadOptions(),
) -> PanelPlan:
    """Build a panel plan from ``files``. Household files missing a priority field are skipped with a warning."""
    priority_aliases = _priority_aliases(request, priority)
    person_files = [file for file in files if file.has_people]
    household_files = filter_rankable_files(
        (file for file in files if not file.has_people), request, priority
    )

    # A column must have the same type across all source files.
    string_aliases = text_aliases([*person_files, *household_files], request)
    typed_request = Request(
        tuple(
            replace(var, is_text=var.alias in string_aliases)
            for var in request.variables
        )
    )
    return PanelPlan(
        typed_request,
        person_files,
        household_files,
        priority_aliases if household_files else (),
        options,
    )


def plan_panel(
    archive: Archive,
    request: Request,
    years: Iterable[int],
    options: ReadOptions = ReadOptions(),
) -> PanelPlan:
    """Select the files that a request needs for the given years of a single survey.

    Unusable files and years without files are logged as warnings. In strict mode they raise errors, as do years
    whose files are all empty.
    """
    study, years = archive.study, list(years)
    surveys = {study.year(year).survey for year in years}
    if len(surveys) != 1:
        raise RequestError(
            f"a panel takes the years of exactly one survey, not {years}"
        )
    request = request.only(
        *(year.scheme for year in study.years if year.survey in surveys)
    )
    files = archive.files(matches_request(request, study, years), options.strict)
    plan = plan_files(files, request, study.household_priority, options)

    available_files = plan.files
    if options.strict:
        rows = collect_metadata(
            archive.lines(available_files).select("file_path").distinct(),
            "files in the archive",
        )
        non_empty_paths = {row.file_path for row in rows}
        available_files = [
            file for file in available_files if file.path in non_empty_paths
        ]
    if missing_years := sorted(
        set(years) - {file.year.year for file in available_files}
    ):
        if options.strict:
            raise ArchiveError(
                f"the archive has nothing to read for this request in the years {missing_years}"
            )
        logger.warning(
            "the archive has nothing to read for this request in the years %s",
            missing_years,
        )
    return plan


def survey_years(archive: Archive, request: Request, survey: str) -> list[int]:
    """Return the years of ``survey`` for which the request has codes."""
    return [
        year
        for year in request_years(request, archive.study)
        if archive.study.year(year).survey == survey
    ]


def plan_survey(
    archive: Archive,
    request: Request,
    survey: str,
    years: Iterable[int] | None = None,
    options: ReadOptions = ReadOptions(),
) -> PanelPlan:
    """Run :func:`plan_panel` for one survey, defaulting to all of its years for which the request has codes."""
    return plan_panel(
        archive,
        request,
        survey_years(archive, request, survey) if years is None else years,
        options,
    )


def read_wave(
    archive: Archive, request: Request, year: int, options: ReadOptions = ReadOptions()
) -> DataFrame:
    """Read a single core or mail year without deduplication."""
    return plan_panel(archive, request, [year], options).join(archive).drop("hhidpn")


def core_panel(
    archive: Archive,
    request: Request,
    years: Iterable[int] | None = None,
    options: ReadOptions = ReadOptions(),
) -> DataFrame:
    """Build a deduplicated panel of core interviews, defaulting to all years for which the request has codes."""
    return plan_survey(archive, request, CORE, years, options).join(
        archive, distinct=True
    )


def mail_panel(
    archive: Archive,
    request: Request,
    years: Iterable[int] | None = None,
    options: ReadOptions = ReadOptions(),
) -> DataFrame:
    """Build a deduplicated panel of the mail survey, assigning each year to the preceding core wave."""
    return plan_survey(archive, request, MAIL, years, options).join(
        archive, distinct=True
    )
