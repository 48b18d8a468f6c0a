"""Convert between calendar years and survey waves."""

from pyspark.sql import Column
from pyspark.sql.functions import floor

from waveloom.study import BASE_YEAR, YEARS_PER_WAVE


def wave_of_year(year: Column) -> Column:
    """Convert a year to a fractional wave number: 1992 is 1, 2018 is 14, and the mail year 2001 is 5.5."""
    return (year - BASE_YEAR) / YEARS_PER_WAVE


def year_of_wave(wave: Column) -> Column:
    """Return the year of a wave's core interviews."""
    return BASE_YEAR + YEARS_PER_WAVE * wave


def align_wave(raw_wave: Column) -> Column:
    """Round ``raw_wave`` down to the core wave that a mail survey is joined to."""
    return floor(raw_wave).cast("int")
