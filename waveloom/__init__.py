"""Assemble longitudinal survey panels from fixed-width and Stata archives on Apache Spark."""

from waveloom.errors import (
    ArchiveError,
    MetadataLimitError,
    RequestError,
    WaveloomError,
)
from waveloom.operators.coverage import distinct_rows, wave_coverage
from waveloom.operators.harmonize import harmonize, rename_variables, union_waves
from waveloom.operators.households import attach_household, household_representative
from waveloom.operators.joins import join_panels, join_sections
from waveloom.operators.reshape import (
    long_to_wide,
    pivot_features,
    unpivot_variables,
    wide_to_long,
)
from waveloom.operators.selection import (
    filter_levels,
    select_glob,
    select_sections,
    select_variables,
)
from waveloom.plans.assembly import Assembly, AssemblySpec, WideSource, assemble
from waveloom.plans.panel import core_panel, mail_panel, read_wave
from waveloom.plans.wide import stata_panel, wide_panel
from waveloom.request import Request
from waveloom.sinks.csv import read_csv, write_csv
from waveloom.sources.archive import open_archive
from waveloom.sources.dta import StataFormatError
from waveloom.sources.fixed_width import ReadOptions, read_fixed_width
from waveloom.sources.stata import StataFiles
from waveloom.study import Study, core_years, mail_years

__all__ = [
    "ArchiveError",
    "Assembly",
    "AssemblySpec",
    "MetadataLimitError",
    "ReadOptions",
    "Request",
    "RequestError",
    "StataFiles",
    "StataFormatError",
    "Study",
    "WaveloomError",
    "WideSource",
    "assemble",
    "attach_household",
    "core_panel",
    "core_years",
    "distinct_rows",
    "filter_levels",
    "harmonize",
    "household_representative",
    "join_panels",
    "join_sections",
    "long_to_wide",
    "mail_panel",
    "mail_years",
    "open_archive",
    "pivot_features",
    "read_csv",
    "read_fixed_width",
    "read_wave",
    "rename_variables",
    "select_glob",
    "select_sections",
    "select_variables",
    "stata_panel",
    "union_waves",
    "unpivot_variables",
    "wave_coverage",
    "wide_panel",
    "wide_to_long",
    "write_csv",
]
