"""Reshape a wide release, stored as a table or as Stata files, into a panel that can be joined to the core panel."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit
from pyspark.sql.types import ByteType, ShortType

from waveloom.functions.keys import pad_key
from waveloom.functions.names import parse_wide_name
from waveloom.operators.joins import PANEL_KEYS
from waveloom.operators.labels import apply_value_labels, labelled_features
from waveloom.operators.reshape import wide_to_long
from waveloom.operators.selection import match_names
from waveloom.sources.stata import RECORD_COLUMNS, StataFiles

# Features whose values are categorical codes. Exactly these are converted to strings, regardless of which labels a
# release includes. None selects all features that have value labels.
CodedVariables = Collection[str] | None


def wide_panel(
    wide_df: DataFrame,
    patterns: Sequence[str],
    labels: DataFrame | None = None,
    coded: CodedVariables = None,
) -> DataFrame:
    """Unpivot to one row per person key and wave, applying ``labels`` to the ``coded`` features.

    Byte and short columns are widened to ``int`` to keep the schema consistent across releases.
    """
    long_df = wide_to_long(
        wide_df.withColumn("hhidpn", pad_key(col("hhidpn"))), ["hhidpn"], patterns
    )
    features = [field for field in long_df.schema if field.name not in PANEL_KEYS]
    small_int_columns = [
        field.name
        for field in features
        if isinstance(field.dataType, ByteType | ShortType)
    ]
    long_df = long_df.withColumns(
        {name: col(name).cast("int") for name in small_int_columns}
    )
    if coded is None:
        coded = () if labels is None else labelled_features(labels)
    return apply_value_labels(
        long_df,
        labels,
        {field.name: field.name for field in features if field.name in coded},
    )


def release_waves(wide_df: DataFrame) -> list[int]:
    """Return the waves for which a wide release has columns."""
    return sorted({parse_wide_name(name).wave for name in wide_df.columns} - {None})


def wide_keys(wide_df: DataFrame) -> DataFrame:
    """Return a wide release's panel keys (every person and wave combination), reading only the ID column."""
    person_ids = wide_df.select(pad_key(col("hhidpn")).alias("hhidpn"))
    return person_ids.withColumn("wave", explode(lit(release_waves(wide_df))))


def read_matching_variables(
    files: StataFiles, patterns: Sequence[str], coded: CodedVariables = None
) -> DataFrame:
    """Read Stata files, decoding only ``hhidpn`` and the variables that match ``patterns``."""
    names = match_names(list(files.variables), patterns, ["hhidpn"])
    labelled = (
        True
        if coded is None
        else [name for name in names if parse_wide_name(name).feature in coded]
    )
    return files.read(["hhidpn", *names], labelled)


def stata_panel(
    files: StataFiles, patterns: Sequence[str], coded: CodedVariables = None
) -> DataFrame:
    """Run :func:`wide_panel` on Stata files using their embedded labels. Records are not deduplicated by person."""
    return wide_panel(
        read_matching_variables(files, patterns, coded).drop(*RECORD_COLUMNS), patterns
    )
