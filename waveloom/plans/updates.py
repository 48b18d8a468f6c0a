"""Update stored panels incrementally, without a full rebuild."""

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from waveloom.errors import RequestError
from waveloom.operators.changes import (
    KEPT,
    REMOVED,
    UNCHANGED,
    compare_rows,
    upsert_rows,
)
from waveloom.operators.households import HOUSEHOLD_KEYS
from waveloom.operators.joins import PANEL_KEYS
from waveloom.operators.outer_join import filter_by_keys
from waveloom.plans.panel import plan_panel
from waveloom.plans.panel_join import PanelPlan, stage_decoded_lines
from waveloom.request import Request
from waveloom.runtime.storage import stage
from waveloom.sinks.wave_table import (
    WaveTable,
    is_initialized,
    stored_types,
    collect_waves,
)
from waveloom.sources.archive import Archive
from waveloom.sources.fixed_width import ReadOptions
from waveloom.sources.positions import decode_ids


def write_panel_years(
    archive: Archive,
    request: Request,
    years: Iterable[int],
    path: str,
    options: ReadOptions = ReadOptions(),
) -> WaveTable:
    """Build the waves for ``years`` from only their source files and write them to the panel at ``path``.

    Matching waves are overwritten and all others are left unchanged. The schema must match the stored schema.
    """
    years = list(years)
    dtypes = stored_types(archive.spark, path)
    variables = (
        replace(var, is_text=var.is_text or dtypes.get(var.alias) == "string")
        for var in request.variables
    )
    panel = plan_panel(archive, Request(tuple(variables)), years, options).join(
        archive, distinct=True
    )
    if dtypes and dtypes != dict(panel.dtypes):
        raise RequestError(
            f"the columns of {years} do not fit {path}: {sorted(dtypes.items() ^ set(panel.dtypes))}"
        )
    table = WaveTable(archive.spark, path, panel.schema)
    table.replace(panel, [archive.study.year(year).wave for year in years])
    return table


def _stage_household_keys(lines: DataFrame) -> DataFrame:
    return stage(lines.select(*HOUSEHOLD_KEYS).distinct(), "households")


def merge_lines(
    table: WaveTable, plan: PanelPlan, archive: Archive, new_lines: DataFrame
) -> DataFrame:
    """Merge ``new_lines``, which must already be in ``archive``, into a stored panel.

    Each panel row depends only on lines from its own wave and household, so only the files of affected waves are read,
    only affected households are rebuilt, and only waves that actually change are rewritten. Returns the added and
    removed rows with a leading ``change`` column. The merge is idempotent: repeating it with the same lines returns
    no rows and writes nothing.
    """
    affected_keys = _stage_household_keys(decode_ids(new_lines, plan.files))
    plan = plan.of_waves(collect_waves(affected_keys))
    return _rebuild_households(
        table,
        plan,
        stage_decoded_lines(filter_by_keys(plan.decode(archive), affected_keys)),
        affected_keys,
    )


def merge_decoded(
    table: WaveTable, plan: PanelPlan, decoded: DataFrame, is_new: Column
) -> DataFrame:
    """Like :func:`merge_lines`, for callers that have already decoded and staged all existing and new lines."""
    affected_keys = _stage_household_keys(decoded.filter(is_new))
    return _rebuild_households(
        table, plan, filter_by_keys(decoded, affected_keys), affected_keys
    )


def _rebuild_households(
    table: WaveTable, plan: PanelPlan, decoded: DataFrame, affected_keys: DataFrame
) -> DataFrame:
    table.finish_interrupted_update()
    rebuilt = plan.join_decoded(decoded, distinct=True)
    diff = stage(
        compare_rows(filter_by_keys(table.read(), affected_keys), rebuilt), "changes"
    )
    changes = diff.filter(col("change") != UNCHANGED)
    current = diff.filter(col("change") != REMOVED).drop("change")
    if changed_waves := collect_waves(changes):
        current = current.filter(col("wave").isin(changed_waves))
        table.update(
            changed_waves,
            lambda target: filter_by_keys(target, affected_keys, "anti").unionByName(
                current
            ),
        )
    return changes


def init_release_table(release: DataFrame, path: str) -> WaveTable:
    """Initialize a release table at ``path`` if none exists. ``release`` must be unique by person and wave."""
    initial_df = release.withColumn("action", lit(KEPT))
    table = WaveTable(release.sparkSession, path, initial_df.schema)
    if not is_initialized(release.sparkSession, path):
        table.replace(initial_df, table.waves())
    return table


def upsert_release(table: WaveTable, release: DataFrame) -> None:
    """Upsert a release into a table created by :func:`init_release_table`. ``action`` records each row's outcome."""
    table.finish_interrupted_update()
    table.update(table.waves(), lambda target: upsert_rows(target, release, PANEL_KEYS))
