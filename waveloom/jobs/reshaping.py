"""Jobs that select from, unpivot, reshape and describe the wide core release."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, right

from waveloom.functions.keys import PERSON_NUMBER_DIGITS, household_of_key, pad_key
from waveloom.functions.names import parse_wide_name, split_variable_name
from waveloom.operators import reshape, selection
from waveloom.operators.labels import join_label
from waveloom.sources.tables import WIDE_CORE, StudyData

_TIME_INVARIANT_COLUMNS = ("hhidpn", "racohort", "ragender", "raracem")
_WAVE_PATTERNS = (
    *(
        "r*iwstat",
        "r*iwend",
        "r*mstat",
        "r1*mstat",
        "r*agey_b",
        "r*shlt",
        "r*mood",
        "r*wtresp",
    ),
    *("h*wthh", "h*itot", "s*hhidpn", "s*racem"),
)
_CODED_FEATURES = ("ragender", "raracem", "riwstat", "rmstat", "rshlt", "sracem")


def select_glob(
    spark: SparkSession,
    data_dir: str,
    *,
    patterns: Sequence[str] = ("r1?mstat", "h[1-3]itot", "r13*mstat", "x*"),
) -> DataFrame:
    """Select the ID column and the columns matching the glob patterns, in pattern order."""
    return selection.select_glob(
        StudyData(spark, data_dir).table(WIDE_CORE), ["hhidpn"], patterns
    )


def unpivot_variables(
    spark: SparkSession,
    data_dir: str,
    *,
    patterns: Sequence[str] = ("r*liv*", "r*iwend", "r*racem", "racohort"),
) -> DataFrame:
    """Unpivot to one row per person and matched column, splitting the column name into wave and feature."""
    return reshape.unpivot_variables(
        StudyData(spark, data_dir).table(WIDE_CORE), ["hhidpn"], patterns
    )


def wide_to_long(
    spark: SparkSession,
    data_dir: str,
    *,
    ids: Sequence[str] = _TIME_INVARIANT_COLUMNS,
    patterns: Sequence[str] = _WAVE_PATTERNS,
) -> DataFrame:
    """Reshape most of the release to long format, preserving types and repeating time-invariant columns per wave."""
    long = reshape.wide_to_long(
        StudyData(spark, data_dir).table(WIDE_CORE), ids, patterns
    )
    return long.select(*dict.fromkeys([ids[0], "wave", *long.columns]))


def apply_value_labels(
    spark: SparkSession, data_dir: str, *, features: Sequence[str] = _CODED_FEATURES
) -> DataFrame:
    """Build a labelled frequency table for each coded column. Labels are joined after aggregation."""
    data = StudyData(spark, data_dir)
    wide = data.table(WIDE_CORE)
    coded_columns = [
        name for name in wide.columns if parse_wide_name(name).feature in features
    ]
    cells = reshape.unpivot_variables(wide, [], coded_columns).dropna(subset="value")
    counts = cells.groupBy(
        "variable", "feature", col("value").cast("int").alias("code")
    ).count()
    labelled = join_label(
        counts, data.table("value_labels"), col("feature"), "code", "label"
    )
    return labelled.select("variable", "code", "label", col("count").alias("people"))


def wide_codebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each column with its wave, feature and non-null count to help choose glob patterns."""
    wide = selection.select_glob(StudyData(spark, data_dir).table(WIDE_CORE), [], ["*"])
    counts = wide.selectExpr(*(f"count(`{name}`) AS `{name}`" for name in wide.columns))
    return counts.unpivot([], wide.columns, "variable", "people").select(
        "variable", *split_variable_name(col("variable")), "people"
    )


def key_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each numeric ID to its person key and to the ``hhid`` and ``pn`` used in the archive."""
    key = pad_key(col("hhidpn"))
    return (
        StudyData(spark, data_dir)
        .table(WIDE_CORE)
        .select(
            col("hhidpn").alias("numeric_id"),
            key.alias("hhidpn"),
            household_of_key(key).alias("hhid"),
            right(key, lit(PERSON_NUMBER_DIGITS)).alias("pn"),
        )
    )
