"""Trace the lineage of panel values back to their source cells.

Lineage is computed without building the panel. Panel rows are the cross product of a person's lines across files, so a
cell appears in some row unless an earlier file has a value for its alias on all of that person's lines. A per-person
aggregate identifies those cases, so the cost scales with the number of lines even where the join would fan out. The
layouts determine which files share an alias; cells from all other person files are emitted without a shuffle.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_and,
    coalesce,
    col,
    collect_list,
    create_map,
    flatten,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    try_element_at,
    when,
)

from waveloom.operators.households import HOUSEHOLD_KEYS, household_representative
from waveloom.operators.joins import disable_broadcast
from waveloom.plans.panel_join import PanelPlan
from waveloom.runtime.concurrency import map_concurrently
from waveloom.runtime.storage import stage
from waveloom.sources.archive import Archive
from waveloom.sources.fixed_width import CELLS
from waveloom.sources.positions import requested_fields

_PERSON_KEYS = ["hhid", "pn", "wave"]
_SOURCE_COLUMNS = ["record_id", "file_path", "field_name", "cell_text"]
_LINE_COLUMNS = ["_file_no", "record_id", "file_path", CELLS]

# Maps (alias, wave) to the numbers of the files that contain the alias, in order of precedence.
_FileNumbersByAlias = Mapping[tuple[str, int], Sequence[int]]


def _holders(plan: PanelPlan) -> _FileNumbersByAlias:
    alias_files = defaultdict(list)
    for file_no, file in enumerate(plan.files):
        for alias in dict.fromkeys(
            variable.alias for variable, _ in requested_fields(file, plan.request)
        ):
            alias_files[alias, file.year.wave].append(file_no)
    return alias_files


def _household_members(
    person_lines: DataFrame, alias_files: _FileNumbersByAlias, num_person_files: int
) -> DataFrame:
    """Return one row per household member and wave, with a ``_last_file`` map.

    The map gives, for each alias, the file number by which all of the person's rows have a value. It includes only
    aliases for which a person file can take precedence over a later file.
    """
    candidates: dict[str, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
    for (alias, _), file_nos in alias_files.items():
        for rank, file_no in enumerate(file_nos[:-1]):
            if file_no < num_person_files:
                candidates[alias][rank].append(file_no)

    def last_file_expr(alias: str) -> Column:
        file_col = col("_file_no")
        has_value = array_contains(f"{CELLS}.var_alias", alias)
        # Each wave has one file per precedence rank. Any line without a value disqualifies that file.
        by_rank = (
            F.min(when(file_col.isin(files), when(has_value, file_col).otherwise(-1)))
            for files in candidates[alias].values()
        )
        first_complete = coalesce(
            *(when(candidate >= 0, candidate) for candidate in by_rank)
        )
        # A line with a null pn becomes its own row, so only household lines can fill its missing values.
        return when(isnotnull("pn"), first_complete).when(
            bool_and(has_value), F.max(file_col)
        )

    last_files = create_map(
        *(expr for alias in candidates for expr in (lit(alias), last_file_expr(alias)))
    )
    by_person = person_lines.dropna(subset="hhid").groupBy(_PERSON_KEYS)
    return by_person.agg(last_files.cast("map<string, int>").alias("_last_file"))


def _select_household_lines(household_lines: DataFrame, plan: PanelPlan) -> DataFrame:
    """Select each household's highest-priority line per file, keeping only the household's first cell per alias.

    Cells on lines with a null ``hhid`` are not deduplicated across files.
    """
    top_lines = household_representative(
        household_lines, [*HOUSEHOLD_KEYS, "_file_no"], plan.priority
    )
    if len({file.year.wave for file in plan.household_files}) < len(
        plan.household_files
    ):
        window = (
            Window.partitionBy(*HOUSEHOLD_KEYS)
            .orderBy("_file_no")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        first_cells = F.filter(
            CELLS,
            lambda cell: isnull("hhid") | ~array_contains("_answered", cell.var_alias),
        )
        seen_aliases = flatten(collect_list(f"{CELLS}.var_alias").over(window))
        top_lines = top_lines.withColumn("_answered", seen_aliases).withColumn(
            CELLS, first_cells
        )
    return top_lines.select(*HOUSEHOLD_KEYS, *_LINE_COLUMNS)


def trace_answer_lineage(plan: PanelPlan, archive: Archive) -> DataFrame:
    """Return one row per ``hhid``, ``pn``, ``wave``, ``var_alias`` and source line that supplies a panel value.

    ``record_id`` and ``file_path`` identify the line; ``field_name`` and the raw ``cell_text`` describe the cell.
    A household value is listed for each member who inherits it, and duplicate lines are listed individually.
    """
    decoded = plan.decode(archive, cells=True)
    lines = stage(
        decoded.select(
            *_PERSON_KEYS, "_file_no", "record_id", "file_path", *plan.priority, CELLS
        ),
        "traced",
    )
    alias_files = _holders(plan)
    is_person_line = col("_file_no") < len(plan.person_files)
    # Staging lets adaptive query execution split partitions for skewed person or household keys in the joins below.
    summaries = {
        "members": _household_members(
            lines.filter(is_person_line), alias_files, len(plan.person_files)
        ),
        "households": _select_household_lines(lines.filter(~is_person_line), plan),
    }
    members, household_lines = map_concurrently(
        archive.spark, lambda label: stage(summaries[label], label), summaries
    )

    is_fallback = col("_file_no").isin(
        sorted({file_no for files in alias_files.values() for file_no in files[1:]})
    )
    person_lines = lines.filter(is_person_line & (size(CELLS) > 0)).select(
        *_PERSON_KEYS, *_LINE_COLUMNS
    )
    join_keys = list(HOUSEHOLD_KEYS)
    parts = [
        person_lines.filter(~is_fallback),
        person_lines.filter(is_fallback).join(
            disable_broadcast(members), _PERSON_KEYS, "left"
        ),
        household_lines.join(disable_broadcast(members), join_keys),
        household_lines.join(
            disable_broadcast(members.select(join_keys).distinct()), join_keys, "anti"
        ),
    ]
    # Explode lines into cells only after the joins.
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts
    )
    cells = combined.select("*", inline(CELLS))
    last_file = try_element_at("_last_file", col("var_alias"))
    return cells.filter(isnull(last_file) | (col("_file_no") <= last_file)).select(
        *_PERSON_KEYS, "var_alias", *_SOURCE_COLUMNS
    )
