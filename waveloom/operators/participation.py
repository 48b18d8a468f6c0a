"""Track participation by wave. Each person's waves are aggregated into a bitmask, so duplicate lines add no overhead."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    explode,
    getbit,
    instr,
    length,
    lit,
    regexp_extract_all,
    reverse,
    rpad,
    sequence,
    size,
    substring,
    when,
)

from waveloom.runtime.storage import stage


def _wave_bit(wave: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), wave)


def _last_wave(wave_mask: Column) -> Column:
    """Return the highest wave in a bitmask, or null if no bits are set."""
    return when(wave_mask > 0, length(F.bin(wave_mask)) - 1)


def build_wave_bitmasks(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a ``waves`` bitmask per key, with bit n set if the key has a row in wave n. Waves must be from 1 to 62."""
    return df.groupBy(*keys).agg(bit_or(_wave_bit(col("wave"))).alias("waves"))


def participation_history(df: DataFrame, last_wave: int) -> DataFrame:
    """Return the first and last wave, wave count, spell count and longest spell for each ``hhidpn``.

    A spell is a run of consecutive waves. ``pattern`` contains a 1 or 0 for each wave up to ``last_wave``.
    """
    pattern = substring(rpad(reverse(F.bin("waves")), last_wave + 1, "0"), 2, last_wave)
    spells = regexp_extract_all("pattern", lit("1+"), 0)
    return (
        build_wave_bitmasks(df, ["hhidpn"])
        .withColumn("pattern", pattern)
        .select(
            "hhidpn",
            instr("pattern", "1").alias("first_wave"),
            _last_wave(col("waves")).alias("last_wave"),
            bit_count("waves").alias("wave_count"),
            size(spells).alias("spell_count"),
            length(array_max(spells)).alias("longest_spell"),
            "pattern",
        )
    )


def people_in_every_wave(df: DataFrame) -> DataFrame:
    """Return the ``hhidpn`` of each person who appears in every wave present in ``df``."""
    people_df = stage(build_wave_bitmasks(df, ["hhidpn"]), "people")
    (all_waves_mask,) = people_df.agg(bit_or("waves")).first()
    return people_df.filter(col("waves") == all_waves_mask).select("hhidpn")


def membership_changes(df: DataFrame) -> DataFrame:
    """Count ``members`` per ``hhid`` and wave, and how many ``joined`` or ``departed`` since its ``previous_wave``.

    Members are pre-aggregated by wave bitmask, so even large households have few rows.
    """
    wave = col("wave")
    household_mask = col("household_waves")
    is_member = getbit("waves", wave) == 1
    was_member = getbit("waves", "previous_wave").eqNullSafe(1)
    conditions = {
        "members": is_member,
        "joined": is_member & ~was_member,
        "departed": was_member & ~is_member,
    }
    return (
        build_wave_bitmasks(df, ["hhid", "pn"])
        .groupBy("hhid", "waves")
        .agg(count("*").alias("people"))
        .withColumn("household_waves", bit_or("waves").over(Window.partitionBy("hhid")))
        .withColumn("wave", explode(sequence(lit(1), _last_wave(household_mask))))
        .filter(getbit(household_mask, wave) == 1)
        .withColumn("previous_wave", _last_wave(household_mask % _wave_bit(wave)))
        .groupBy("hhid", "wave", "previous_wave")
        .agg(
            *(
                F.sum(when(condition, col("people")).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
