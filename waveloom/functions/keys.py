"""Person and household join keys that are consistent across sources."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    greatest,
    left,
    length,
    lit,
    lpad,
    pmod,
)

PERSON_KEY_DIGITS = 9
PERSON_NUMBER_DIGITS = 3


def person_key(hhid: Column | str = "hhid", pn: Column | str = "pn") -> Column:
    """Concatenate the household ID and person number, returning null if either is null."""
    return concat(hhid, pn)


def pad_key(number: Column, width: int = PERSON_KEY_DIGITS) -> Column:
    """Zero-pad a numeric person ID to a string key of ``width`` digits. Longer IDs are not truncated."""
    digits = number.cast("long").cast("string")
    return lpad(digits, greatest(length(digits), lit(width)), "0")


def household_of_id(hhidpn: Column) -> Column:
    """Extract the household ID from a numeric person ID. Integer arithmetic avoids precision loss on long IDs."""
    divisor = lit(10**PERSON_NUMBER_DIGITS)
    return call_function("div", hhidpn - pmod(hhidpn, divisor), divisor)


def household_of_key(hhidpn: Column) -> Column:
    """Extract the household ID from a string person key."""
    return left(hhidpn, length(hhidpn) - PERSON_NUMBER_DIGITS)
