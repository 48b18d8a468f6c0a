"""Jobs that resolve duplicate or conflicting answers within households and find links between households."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    min_by,
    struct,
)

from waveloom.functions.keys import household_of_id, person_key
from waveloom.operators import households
from waveloom.operators.components import connected_components
from waveloom.operators.households import HOUSEHOLD_KEYS
from waveloom.operators.participation import membership_changes
from waveloom.operators.reshape import feature_columns
from waveloom.operators.selection import is_section
from waveloom.plans.extract import extract_columns, extract_section
from waveloom.plans.panel import filter_rankable_files
from waveloom.request import Request
from waveloom.runtime.storage import stage
from waveloom.sources.archive import Archive
from waveloom.sources.positions import decode_ids
from waveloom.sources.tables import WIDE_CORE, StudyData
from waveloom.study import (
    CORE,
    COVER_SHEET_FIRST,
    FINANCIAL_FIRST,
    HOUSEHOLD_LEVEL,
    ID_FIELDS,
)

_MEMBER_ALIASES = {code: code for code in COVER_SHEET_FIRST}
_TENURE_COLUMN = "own_or_rent_home"


def read_tenure_lines(archive: Archive) -> DataFrame:
    """Read the respondent fields and tenure (own or rent) from housing section lines with a non-null household ID."""
    request = Request.of({**_MEMBER_ALIASES, "h004": _TENURE_COLUMN})
    lines = extract_section(archive, request, "h", HOUSEHOLD_LEVEL).filter(
        isnotnull("hhid")
    )
    return lines.select("wave", "hhid", "record_id", *request.aliases)


def household_representative(
    spark: SparkSession, data_dir: str, *, priority: Sequence[str] = COVER_SHEET_FIRST
) -> DataFrame:
    """Keep one whole housing record per household and wave: the first by ``priority``, then by file order."""
    return households.household_representative(
        read_tenure_lines(StudyData(spark, data_dir).archive), priority=priority
    )


def household_priority_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find households whose selected record depends on whether the cover-sheet or financial respondent has priority."""
    priorities = {"default": COVER_SHEET_FIRST, "financial": FINANCIAL_FIRST}
    agg_exprs = (
        households.first_line_by_priority(order, ["record_id", _TENURE_COLUMN]).alias(
            name
        )
        for name, order in priorities.items()
    )
    record_ids = {name: col(f"{name}.record_id") for name in priorities}
    answers = {name: col(f"{name}.{_TENURE_COLUMN}") for name in priorities}
    return (
        read_tenure_lines(StudyData(spark, data_dir).archive)
        .groupBy(*HOUSEHOLD_KEYS)
        .agg(*agg_exprs)
        .filter(record_ids["default"] != record_ids["financial"])
        .select(
            "wave",
            "hhid",
            *(column.alias(f"{name}_record_id") for name, column in record_ids.items()),
            *(column.alias(f"{name}_answer") for name, column in answers.items()),
            (~answers["default"].eqNullSafe(answers["financial"])).alias(
                "answer_differs"
            ),
        )
    )


def household_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find households whose members gave conflicting tenure answers, and report the most frequent answer."""
    by_answer = read_tenure_lines(StudyData(spark, data_dir).archive).groupBy(
        *HOUSEHOLD_KEYS, _TENURE_COLUMN
    )
    return (
        by_answer.agg(count(_TENURE_COLUMN).alias("votes"))
        .filter(col("votes") > 0)
        .groupBy("wave", "hhid")
        .agg(
            F.sum("votes").alias("answers"),
            count("*").alias("distinct_answers"),
            min_by(_TENURE_COLUMN, struct(-col("votes"), _TENURE_COLUMN)).alias(
                "top_answer"
            ),
            F.max("votes").alias("top_count"),
        )
        .filter(col("distinct_answers") > 1)
    )


def attach_household(
    spark: SparkSession, data_dir: str, *, priority: Sequence[str] = COVER_SHEET_FIRST
) -> DataFrame:
    """Join each respondent's record to the household's housing answers. Households without members are kept."""
    archive = StudyData(spark, data_dir).archive
    people = extract_section(archive, Request.of({"a019": "age"}), "a").select(
        "hhid", "pn", "wave", "age"
    )
    request = Request.of(
        {"h004": _TENURE_COLUMN, "h020": "home_value", **_MEMBER_ALIASES}
    )
    files = filter_rankable_files(
        archive.files(is_section("h", HOUSEHOLD_LEVEL)), request, priority
    )
    lines = extract_columns(archive, files, request).select(
        *HOUSEHOLD_KEYS, "record_id", *request.aliases
    )
    joined = households.attach_household(
        people, households.household_representative(lines, priority=priority)
    )
    return joined.select(
        "hhid", "pn", person_key().alias("hhidpn"), "wave", "age", *request.aliases
    )


def household_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each household's members per core wave, and how many joined or left since its last observed wave."""
    archive = StudyData(spark, data_dir).archive
    files = [file for file in archive.files(col("survey") == CORE) if file.has_people]
    return membership_changes(
        decode_ids(archive.lines(files), files).dropna(subset=ID_FIELDS)
    )


def linked_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster people connected by a shared household or a spouse link in any wave.

    The clusters are independent units for standard errors and data splits. The graph's nodes are households, which
    avoids generating pairwise edges between members of the same household.
    """
    wide = StudyData(spark, data_dir).table(WIDE_CORE)
    people = wide.select("hhidpn", household_of_id(col("hhidpn")).alias("node"))
    spouse_ids = array_distinct(array(*feature_columns(wide, "shhidpn").values()))
    edges = (
        wide.select(
            household_of_id(col("hhidpn")).alias("a"),
            explode(spouse_ids).alias("spouse"),
        )
        .withColumn("b", household_of_id(col("spouse")))
        .filter(col("a") != col("b"))
        .join(people.select(col("hhidpn").alias("spouse")), "spouse", "semi")
    )
    # Materialize both aggregates so Spark can split join partitions skewed by a very large cluster or household.
    household_stats = stage(
        people.groupBy("node")
        .agg(F.min("hhidpn").alias("first_member"), count("*").alias("members"))
        .join(connected_components(edges), "node", "left")
        .withColumn("component", coalesce("component", "node")),
        "households",
    )
    cluster_stats = stage(
        household_stats.groupBy("component").agg(
            F.min("first_member").alias("cluster_id"),
            F.sum("members").alias("cluster_people"),
            count("*").alias("cluster_households"),
        ),
        "clusters",
    )
    return people.join(household_stats.join(cluster_stats, "component"), "node").select(
        "hhidpn", "cluster_id", "cluster_people", "cluster_households"
    )
