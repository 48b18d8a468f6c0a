"""Jobs that build a person-by-wave panel for each source, and the tables derived directly from those panels."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from waveloom.functions.keys import pad_key, person_key
from waveloom.jobs.defaults import (
    BATCH,
    CODED_FEATURES,
    CORE_PATTERNS,
    EXPLORE,
    SPENDING_PATTERNS,
)
from waveloom.operators import coverage, reshape
from waveloom.operators.changes import all_equal_null_safe
from waveloom.operators.joins import PANEL_KEYS, join_panels
from waveloom.operators.outer_join import find_skewed_keys
from waveloom.operators.participation import people_in_every_wave
from waveloom.plans import panel, wide
from waveloom.request import Request
from waveloom.sources.fixed_width import ReadOptions
from waveloom.sources.positions import decode_ids
from waveloom.sources.tables import WIDE_CORE, WIDE_MAIL, StudyData
from waveloom.study import CORE, MAIL


def core_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    request: Request | str = BATCH,
    years: Iterable[int] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build the core interview panel, with harmonized variable names and household answers joined to each member."""
    data = StudyData(spark, data_dir)
    return panel.core_panel(
        data.archive, data.request(request), years, ReadOptions(strict)
    )


def mail_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    request: Request | str = EXPLORE,
    years: Iterable[int] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build the mail survey panel, assigning each year to the preceding core wave."""
    data = StudyData(spark, data_dir)
    return panel.mail_panel(
        data.archive, data.request(request), years, ReadOptions(strict)
    )


def read_wave(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = 2018,
    request: Request | str = EXPLORE,
    strict: bool = False,
) -> DataFrame:
    """Read the sections of one core or mail year into a single table, without deduplication."""
    data = StudyData(spark, data_dir)
    return panel.read_wave(
        data.archive, data.request(request), year, ReadOptions(strict)
    )


def balanced_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    request: Request | str = EXPLORE,
    years: Iterable[int] | None = None,
) -> DataFrame:
    """Filter the core panel to people present in every wave, so sample turnover does not affect comparisons."""
    data = StudyData(spark, data_dir)
    plan = panel.plan_survey(data.archive, data.request(request), CORE, years)
    balanced_ids = people_in_every_wave(plan.person_waves(data.archive))
    panel_df = plan.join(data.archive, distinct=True)
    return panel_df.join(balanced_ids, "hhidpn", "semi").select(panel_df.columns)


def wide_core_panel(
    spark: SparkSession, data_dir: str, *, patterns: Sequence[str] = CORE_PATTERNS
) -> DataFrame:
    """Reshape the current wide core release into a labelled panel, with a row for every person in every wave."""
    data = StudyData(spark, data_dir)
    return wide.wide_panel(
        data.table(WIDE_CORE), patterns, data.table("value_labels"), CODED_FEATURES
    )


def wide_mail_panel(
    spark: SparkSession, data_dir: str, *, patterns: Sequence[str] = SPENDING_PATTERNS
) -> DataFrame:
    """Reshape the current wide mail release into a spending panel, with a row for every person in every wave."""
    return wide.wide_panel(StudyData(spark, data_dir).table(WIDE_MAIL), patterns)


def stata_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str = WIDE_CORE,
    patterns: Sequence[str] = CORE_PATTERNS,
) -> DataFrame:
    """Build a panel from a wide release's Stata files, applying each file's own value labels."""
    return wide.stata_panel(
        StudyData(spark, data_dir).stata(source), patterns, CODED_FEATURES
    )


def wave_coverage(
    spark: SparkSession, data_dir: str, *, request: Request | str = BATCH
) -> DataFrame:
    """Count non-missing values per core panel column and wave, as a first data quality check after assembly."""
    return coverage.wave_coverage(core_panel(spark, data_dir, request=request))


def join_wide_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the wide core and mail panels on person and wave, with a presence flag for each source."""
    panels = {
        WIDE_CORE: wide_core_panel(spark, data_dir),
        WIDE_MAIL: wide_mail_panel(spark, data_dir),
    }
    # A wide table has one row per person, so the join keys are unique and need no skew handling.
    return join_panels(panels, flags=True, crowded=False)


def join_release_panels(
    spark: SparkSession, data_dir: str, *, patterns: Sequence[str] = CORE_PATTERNS
) -> DataFrame:
    """Join the earlier (Stata) and current wide core releases, with a status column that identifies revisions."""
    files = StudyData(spark, data_dir).stata(WIDE_CORE)
    earlier = wide.stata_panel(files, patterns, CODED_FEATURES)
    current = wide_core_panel(spark, data_dir, patterns=patterns)
    skewed_keys = find_skewed_keys(
        files.read(["hhidpn"]).withColumn("hhidpn", pad_key(col("hhidpn"))), ["hhidpn"]
    )
    shared_columns = [
        name
        for name in earlier.columns
        if name in current.columns and name not in PANEL_KEYS
    ]
    status = (
        when(~col("in_current"), "earlier_only")
        .when(~col("in_earlier"), "current_only")
        .when(
            all_equal_null_safe(
                (f"{name}_earlier", f"{name}_current") for name in shared_columns
            ),
            "same",
        )
        .otherwise("revised")
    )
    joined = join_panels(
        {"earlier": earlier, "current": current}, flags=True, crowded=skewed_keys
    )
    return joined.withColumn("status", status).drop("in_earlier", "in_current")


def panel_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every person-wave key found in any of the four sources, with a presence flag for each source."""
    data = StudyData(spark, data_dir)
    files = data.archive.files()
    lines = decode_ids(data.archive.lines(files), files)
    keys = lines.select(
        person_key().alias("hhidpn"), "wave", col("survey").alias("source")
    ).dropna(subset="hhidpn")
    for source in (WIDE_CORE, WIDE_MAIL):
        keys = keys.unionByName(
            wide.wide_keys(data.table(source)).withColumn("source", lit(source))
        )
    sources = (CORE, MAIL, WIDE_CORE, WIDE_MAIL)
    flags = ((col(f"{source}_rows") > 0).alias(f"in_{source}") for source in sources)
    return coverage.panel_spine(keys, sources).select(*PANEL_KEYS, *flags)


def long_to_wide(
    spark: SparkSession,
    data_dir: str,
    *,
    features: Sequence[str] = ("rauto_pur_f", "rtv_pur_f"),
) -> DataFrame:
    """Pivot the mail panel to one row per person with wide-release column names, taking the minimum value per wave."""
    waves = [
        year.wave
        for year in StudyData(spark, data_dir).study.years
        if year.survey == MAIL
    ]
    return reshape.long_to_wide(
        mail_panel(spark, data_dir).dropna(subset="hhidpn"), ["hhidpn"], features, waves
    )
