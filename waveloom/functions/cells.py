"""Decode the cells of fixed-width lines."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    call_function,
    lit,
    nanvl,
    nullif,
    octet_length,
    rtrim,
    when,
)

# Whitespace trimmed from cell values: spaces, tabs and line endings.
PADDING_CHARS = " \t\r\n"

# Stricter than Spark's cast, which also accepts NaN, Infinity, 1d and hexadecimal.
_NUMBER_PATTERN = r"^[ \t\r\n]*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+[ \t\r\n]*+\z"

# Enough optional decimal places to represent the smallest double.
_PLAIN_DECIMAL_FORMAT = "0." + "#" * 340


def is_filled(raw: Column) -> Column:
    """Return whether the string contains any non-padding character."""
    # All padding characters sort before "!", so the two comparisons short-circuit the regex for nearly every cell.
    return (raw >= "!") | ((raw != "") & raw.rlike(r"[^ \t\r\n]"))


def trim_padding(raw: Column) -> Column:
    """Trim leading and trailing padding."""
    return btrim(raw, lit(PADDING_CHARS))


def rtrim_padding(raw: Column) -> Column:
    """Trim trailing padding."""
    return rtrim(raw, lit(PADDING_CHARS))


def decode_text(raw: Column) -> Column:
    """Trim padding and convert empty strings to null. Leading zeros and ``NA`` are preserved."""
    return nullif(trim_padding(raw), lit(""))


def decode_number(raw: Column) -> Column:
    """Parse a decimal string as a finite double, returning null if it is blank, malformed or overflows.

    Most values are blank or a single digit, so those take a fast path that skips the regex.
    """
    is_digit = (octet_length(raw) == 1) & raw.between("0", "9")
    # x % inf is x for finite values and NaN if the cast overflowed.
    finite_value = nanvl(raw.try_cast("double") % math.inf, lit(None))
    return when(is_digit, raw.try_cast("int")).when(
        (raw != "") & raw.rlike(_NUMBER_PATTERN), finite_value
    )


def plain_decimal(number: Column) -> Column:
    """Format a floating-point number without an exponent or trailing decimal zeros: ``1``, ``12``, ``0.5``."""
    without_negative_zero = number + 0.0
    return call_function(
        "format_number", without_negative_zero, lit(_PLAIN_DECIMAL_FORMAT)
    )


def missing_reason(number: Column, width: Column | str) -> Column:
    """Map missing-value codes to reasons: a field of all nines is ``refused``, and that value minus 1 is ``unknown``."""
    refused_code = F.pow(lit(10.0), width) - 1
    return when(number == refused_code, "refused").when(
        number == refused_code - 1, "unknown"
    )
