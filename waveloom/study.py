"""Study conventions: the file locations and field naming rules for each survey year.

Operators take these as configuration, so supporting a different archive layout only requires another :class:`Study`.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from waveloom.errors import RequestError

CORE, LEGACY, MAIL = "core", "legacy", "mail"
PERSON_LEVEL, HOUSEHOLD_LEVEL = "r", "h"

# ID fields included in every read: household number and person number within the household.
ID_FIELDS = ("hhid", "pn")

# Waves are two years apart, starting with wave 1 in 1992.
BASE_YEAR, YEARS_PER_WAVE = 1990, 2

# The last years read by default. A study can specify later ones.
LAST_CORE_YEAR, LAST_MAIL_YEAR = 2018, 2017

# Variable code prefix for each core year from 2002 onwards. The letter "i" is skipped.
WAVE_LETTERS = dict(zip(range(2002, 2037, YEARS_PER_WAVE), "hjklmnopqrstuvwxyz"))

# Priority orders for selecting a household's representative line: the cover sheet, financial or family respondent.
COVER_SHEET_FIRST = ("pn_cs", "pn_fin", "pn_fam")
FINANCIAL_FIRST = ("pn_fin", "pn_fam", "pn_cs")


@dataclass(frozen=True)
class SurveyYear:
    """File locations and naming conventions for one year of a survey.

    ``scheme`` selects which of a request's code lists applies. ``has_levels`` and ``has_sections`` indicate whether
    the year's file names encode the level and section, which allows a request to prune files.
    """

    survey: str
    year: int
    scheme: str
    layout_folder: str
    data_folder: str
    prefix: str = ""
    suffix: str = ""
    has_levels: bool = True
    has_sections: bool = False

    @property
    def wave(self) -> int:
        """The core wave number for this year, or the preceding wave if the year falls between waves."""
        return (self.year - BASE_YEAR) // YEARS_PER_WAVE

    def field_name(self, code: str) -> str:
        """Return the field name for a variable code in this year's layouts."""
        return f"{self.prefix}{code}{self.suffix}"


def core_years(
    folder: str = "core", last_year: int = LAST_CORE_YEAR
) -> tuple[SurveyYear, ...]:
    """Return the core interview years from 1992 through ``last_year``, stored under ``folder``."""
    return tuple(
        SurveyYear(
            survey=CORE,
            year=year,
            scheme=CORE if year in WAVE_LETTERS else LEGACY,
            layout_folder=f"{folder}/h{year % 100:02}sas",
            data_folder=f"{folder}/h{year % 100:02}da",
            prefix=WAVE_LETTERS.get(year, ""),
            has_levels=year >= 1996,
            has_sections=year in WAVE_LETTERS,
        )
        for year in range(1992, last_year + 1, YEARS_PER_WAVE)
    )


def mail_years(
    folder: str = "mail", name: str = "mail", last_year: int = LAST_MAIL_YEAR
) -> tuple[SurveyYear, ...]:
    """Return the mail survey years from 2001 through ``last_year``.

    Their files are stored in the subfolders of ``folder`` prefixed with ``name``.
    """
    # Layout and data folder suffixes for years that do not use the plain four-digit year.
    suffix_overrides = {2001: ("01", "01"), 2009: ("2009/sas", "2009/data")}

    def build_survey_year(year: int) -> SurveyYear:
        layout_folder, data_folder = (
            f"{folder}/{name}{suffix}"
            for suffix in suffix_overrides.get(year, (year, year))
        )
        return SurveyYear(
            MAIL, year, MAIL, layout_folder, data_folder, suffix=f"_{year % 100:02}"
        )

    return tuple(
        build_survey_year(year) for year in range(2001, last_year + 1, YEARS_PER_WAVE)
    )


@dataclass(frozen=True)
class Study:
    """A study's survey years and its rules for selecting files and deduplicating household lines.

    ``household_sections`` lists the sections whose household files a request may select, and
    ``two_letter_sections`` lists those identified by a code's first two letters. ``household_priority`` ranks the
    lines within a household; the first one is kept.
    """

    years: tuple[SurveyYear, ...] = core_years() + mail_years()
    household_sections: tuple[str, ...] = ("h", "q", "r", "u")
    two_letter_sections: tuple[str, ...] = ("lb",)
    household_priority: tuple[str, ...] = COVER_SHEET_FIRST

    @classmethod
    def of(
        cls,
        core_folder: str = "core",
        mail_folder: str = "mail",
        mail_name: str = "mail",
        last_core_year: int = LAST_CORE_YEAR,
        last_mail_year: int = LAST_MAIL_YEAR,
        **rules: Sequence[str],
    ) -> Self:
        """Create a study from the defaults, overriding folder names, last years or ``rules`` (fields of this class)."""
        years = core_years(core_folder, last_core_year) + mail_years(
            mail_folder, mail_name, last_mail_year
        )
        return cls(years, **{name: tuple(values) for name, values in rules.items()})

    def year(self, year: int) -> SurveyYear:
        """Return the conventions for ``year``, or raise ``RequestError`` if the study has no survey that year."""
        for survey_year in self.years:
            if survey_year.year == year:
                return survey_year
        raise RequestError(
            f"no survey was held in {year}; the years are {sorted(entry.year for entry in self.years)}"
        )
