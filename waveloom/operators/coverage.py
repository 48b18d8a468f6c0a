"""Compute panel coverage: non-missing values per wave, distinct rows and row counts per key and source."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    when,
)

from waveloom.functions.sql import quote_identifier, quote_text, build_struct_sql
from waveloom.functions.values import nan_to_null
from waveloom.operators.harmonize import union_waves
from waveloom.operators.joins import PANEL_KEYS


def wave_coverage(panel: DataFrame) -> DataFrame:
    """Count non-missing values per column and wave, ordered by wave. Rows with a null wave are excluded."""
    counts = (
        F.count(nan_to_null(col(field.name), field.dataType)).alias(field.name)
        for field in panel.schema
        if field.name != "wave"
    )
    return panel.filter(isnotnull("wave")).groupBy("wave").agg(*counts).orderBy("wave")


def distinct_rows(df: DataFrame, count_as: str | None = None) -> DataFrame:
    """Deduplicate rows, treating nulls as equal. ``count_as`` names an optional column of occurrence counts."""
    return (
        df.groupBy(df.columns).agg(F.count("*").alias(count_as))
        if count_as
        else df.distinct()
    )


def panel_spine(
    df: DataFrame, sources: Sequence[str], keys: Sequence[str] = PANEL_KEYS
) -> DataFrame:
    """Return one row per key with a ``SOURCE_rows`` count for each source. ``df`` must have a ``source`` column."""
    counts = (
        count_if(col("source") == source).alias(f"{source}_rows") for source in sources
    )
    return df.groupBy(*keys).agg(*counts)


def _count_column_name(source: str, column: str = "") -> str:
    """Return the :func:`_counts_per_key` column name for a source's row count, or its non-null count in ``column``."""
    return f"{source}:{column}"


def _counted_columns(panel: DataFrame) -> list[str]:
    return [name for name in panel.columns if name not in PANEL_KEYS]


def _counts_per_key(panels: Mapping[str, DataFrame]) -> DataFrame:
    """Count each panel's rows and non-null values per key. Null keys from different panels are grouped separately."""
    indicator_dfs = [
        panel.filter(isnotnull("wave")).select(
            *PANEL_KEYS,
            when(isnull("hhidpn"), source).alias("_alone"),
            lit(True).alias(_count_column_name(source)),
            *(
                isnotnull(name).alias(_count_column_name(source, name))
                for name in _counted_columns(panel)
            ),
        )
        for source, panel in panels.items()
    ]
    combined = union_waves(indicator_dfs)
    keys = [*PANEL_KEYS, "_alone"]
    return combined.groupBy(keys).agg(
        *(count_if(name).alias(name) for name in combined.columns if name not in keys)
    )


def _joined_counts_sql(panels: Mapping[str, DataFrame]) -> tuple[str, dict[str, str]]:
    """Build SQL expressions for a key's row count and per-column non-null counts after joining the panels."""
    row_count_cols = {
        source: quote_identifier(_count_column_name(source)) for source in panels
    }

    def build_product_sql(sources: Iterable[str]) -> str:
        return " * ".join(
            ["1L", *(f"greatest({row_count_cols[source]}, 1)" for source in sources)]
        )

    row_count_sql = (
        f"if({' + '.join(row_count_cols.values())} > 0, {build_product_sql(panels)}, 0)"
    )
    counts = {"hhidpn": f"if(hhidpn IS NULL, 0, {row_count_sql})"}
    for source, panel in panels.items():
        fanout = build_product_sql(other for other in panels if other != source)
        counts |= {
            name: f"{quote_identifier(_count_column_name(source, name))} * {fanout}"
            for name in _counted_columns(panel)
        }
    return row_count_sql, counts


def compute_join_coverage(
    panels: Mapping[str, DataFrame], stages: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute the coverage of full outer joins between panels without executing the joins.

    Each stage lists the panels it joins on ``hhidpn`` and ``wave``. The result has ``stage``, ``wave``,
    ``column_name`` and ``non_missing``, for ``hhidpn`` and every other column of those panels. A join repeats each
    value once per combination of matching rows in the other panels, so per-key counts are sufficient and any
    number of stages can be computed in a single pass.
    """
    entries = []
    for stage, sources in stages.items():
        row_count_sql, counts = _joined_counts_sql(
            {source: panels[source] for source in sources}
        )
        stage_fields = {
            "stage": quote_text(stage),
            "stage_rows": f"sum({row_count_sql})",
        }
        for name, count in counts.items():
            entries.append(
                build_struct_sql(
                    {
                        **stage_fields,
                        "column_name": quote_text(name),
                        "non_missing": f"sum({count})",
                    }
                )
            )
    return (
        _counts_per_key(panels)
        .groupBy("wave")
        .agg(expr(f"array({', '.join(entries)})").alias("entries"))
        .select("wave", inline("entries"))
        .filter(col("stage_rows") > 0)
        .select("stage", "wave", "column_name", "non_missing")
    )
