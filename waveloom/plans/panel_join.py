"""Join the selected files of an archive into a panel.

All years are read in one scan and joined in one shuffle, with the wave as part of the join key. The join makes several
passes over its input, so the required columns are staged first to avoid rereading the raw files.
"""

from collections import Counter, defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from waveloom.functions.keys import person_key
from waveloom.operators.households import (
    HOUSEHOLD_KEYS,
    attach_household,
    first_line_by_priority,
)
from waveloom.operators.outer_join import (
    SIDE_COLUMN,
    SALT_COLUMN,
    find_skewed_groups,
    join_with_skew_isolation,
    join_stacked,
    pack,
    side_column,
    salt_null_keys,
)
from waveloom.request import Request
from waveloom.runtime.storage import stage
from waveloom.sources.archive import Archive
from waveloom.sources.fixed_width import ReadOptions, decode_columns, text_aliases
from waveloom.sources.manifest import DataFile
from waveloom.sources.positions import decode_ids, requested_fields

_HOUSEHOLD_JOIN_KEYS = (*HOUSEHOLD_KEYS, SALT_COLUMN)
_PERSON_JOIN_KEYS = (*_HOUSEHOLD_JOIN_KEYS, "pn")


@dataclass(frozen=True)
class _JoinSides:
    """A mapping of files to join sides. The n-th file of each year goes to side n, so all years share one join."""

    of_file: list[int]
    aliases: list[list[str]]
    list_sections: bool

    @classmethod
    def assign(
        cls,
        files: Sequence[DataFile],
        request: Request,
        distinct: bool = False,
        list_sections: bool = False,
    ) -> Self:
        """Assign each file to a join side.

        If only ``distinct`` values are needed, a year's files with no requested fields share a single side.
        """
        file_aliases = [
            {variable.alias for variable, _ in requested_fields(file, request)}
            for file in files
        ]
        next_side_by_year: Counter = Counter()
        file_sides = [0] * len(files)
        key_only = {
            file_no
            for file_no in range(len(files))
            if distinct and not list_sections and not file_aliases[file_no]
        }
        for file_no, file in enumerate(files):
            if file_no not in key_only:
                file_sides[file_no] = next_side_by_year[file.year]
                next_side_by_year[file.year] += 1
        for file_no in key_only:
            file_sides[file_no] = next_side_by_year[files[file_no].year]
        side_aliases = [set() for _ in range(max(file_sides, default=0) + 1)]
        for side, aliases in zip(file_sides, file_aliases):
            side_aliases[side] |= aliases
        return cls(
            file_sides,
            [
                [alias for alias in request.aliases if alias in names]
                for names in side_aliases
            ],
            list_sections,
        )

    def __len__(self) -> int:
        return len(self.aliases)

    def of_line(self) -> Column:
        """Return an expression for the join side of a decoded line."""
        return expr(f"array({', '.join(map(str, self.of_file or [0]))})[_file_no]")

    def stack(self, decoded: DataFrame) -> DataFrame:
        """Pack decoded person lines into the format expected by :func:`join_stacked`."""
        side = self.of_line()
        extra_columns = ["section"] if self.list_sections else []
        structs = (
            when(side == side_no, pack([*aliases, *extra_columns])).alias(
                side_column(side_no)
            )
            for side_no, aliases in enumerate(self.aliases)
        )
        return decoded.select(*_PERSON_JOIN_KEYS, side.alias(SIDE_COLUMN), *structs)

    def values(self) -> list[Column]:
        """Return each available alias coalesced in join side order, followed by ``sections`` if requested."""
        candidates = defaultdict(list)
        for side, aliases in enumerate(self.aliases):
            for alias in aliases:
                candidates[alias].append(f"{side_column(side)}.`{alias}`")
        columns = [
            expr(f"coalesce({', '.join(sources)}) AS `{alias}`")
            for alias, sources in candidates.items()
        ]
        if self.list_sections:
            sections = (f"{side_column(side)}.section" for side in range(len(self)))
            columns.append(array_compact(array(*sections)).alias("sections"))
        return columns


def _join_lines(
    sides: _JoinSides, distinct: bool, tables: Sequence[DataFrame], crowded: bool
) -> DataFrame:
    """Join the stacked person lines, then join the household lines if ``tables`` includes them."""
    lines, *household_lines = tables
    if crowded and distinct:
        # Deduplicate skewed groups first to limit join fan-out.
        lines = lines.distinct()
    elif household_lines and not crowded:
        # Partition by household so that both joins share one shuffle.
        lines = lines.repartition(*_HOUSEHOLD_JOIN_KEYS)
    people = join_stacked(lines, _PERSON_JOIN_KEYS, len(sides), crowded).select(
        *_PERSON_JOIN_KEYS, *sides.values()
    )
    return (
        attach_household(people, *household_lines, _HOUSEHOLD_JOIN_KEYS, crowded)
        if household_lines
        else people
    )


def stage_decoded_lines(decoded: DataFrame) -> DataFrame:
    """Stage decoded lines, dropping the source metadata columns that the joins do not need."""
    return stage(
        decoded.drop("file_path", "received_at", "survey", "survey_year", "stem"),
        "decoded",
    )


@dataclass(frozen=True)
class PanelPlan:
    """The source files of a panel and the columns to read from them.

    ``priority`` lists the aliases used to rank the lines within a household.
    """

    request: Request
    person_files: Sequence[DataFile]
    household_files: Sequence[DataFile] = ()
    priority: Sequence[str] = ()
    options: ReadOptions = ReadOptions()

    @property
    def files(self) -> list[DataFile]:
        return [*self.person_files, *self.household_files]

    def of_waves(self, waves: Collection[int]) -> Self:
        """Return a plan restricted to the files for ``waves``, with the same output columns."""
        person_files, household_files = (
            [file for file in files if file.year.wave in waves]
            for files in (self.person_files, self.household_files)
        )
        return replace(self, person_files=person_files, household_files=household_files)

    def decode(self, archive: Archive, cells: bool = False) -> DataFrame:
        """Decode all files into the input for :meth:`join_decoded`; see :func:`decode_columns` for the schema."""
        available_variables = {
            variable
            for file in self.files
            for variable, _ in requested_fields(file, self.request)
        }
        request = Request(
            tuple(
                variable
                for variable in self.request.variables
                if variable in available_variables
            )
        )
        return decode_columns(
            archive.lines(self.files), self.files, request, self.options, cells
        )

    def _household_lines(self, decoded: DataFrame) -> DataFrame:
        """Return one row per household, combining its highest-priority line from each file."""
        sides = _JoinSides.assign(self.household_files, self.request)
        household_df = decoded.withColumn(
            "_file_no", col("_file_no") - len(self.person_files)
        ).filter("_file_no >= 0")
        lines = household_df.withColumn(SIDE_COLUMN, sides.of_line())
        top_lines = (
            first_line_by_priority(
                self.priority, ["record_id", *aliases], col(SIDE_COLUMN) == side
            ).alias(side_column(side))
            for side, aliases in enumerate(sides.aliases)
        )
        # Salt lines with a null hhid so that they form one group per file and never match in the join.
        salt = (
            when(isnull("hhid"), col(SIDE_COLUMN))
            .otherwise(0)
            .cast("long")
            .alias(SALT_COLUMN)
        )
        return (
            lines.groupBy(*HOUSEHOLD_KEYS, salt)
            .agg(*top_lines)
            .select(*_HOUSEHOLD_JOIN_KEYS, *sides.values())
        )

    def _alias_columns(self, df: DataFrame) -> list[Column | str]:
        """Return a column per alias in request order, using typed nulls for aliases missing from all files."""
        existing = set(df.columns)
        string_aliases = text_aliases([], self.request)
        return [
            (
                alias
                if alias in existing
                else lit(None)
                .cast("string" if alias in string_aliases else "double")
                .alias(alias)
            )
            for alias in self.request.aliases
        ]

    def join(
        self, archive: Archive, distinct: bool = False, list_sections: bool = False
    ) -> DataFrame:
        """Join each year's files, returning ``hhid``, ``pn``, ``hhidpn``, ``wave`` and one column per alias.

        Person files are full-outer-joined on their IDs, then with each household's highest-priority lines on ``hhid``.
        Duplicate keys fan out and null keys never match. Each alias takes its first non-null value, checking person
        files before household files, each in stem order. ``distinct`` drops duplicate rows. ``list_sections`` adds a
        ``sections`` column listing the sections of the person lines that contributed to the row.
        """
        decoded = self.decode(archive)
        if (
            self.household_files
            or len(
                _JoinSides.assign(
                    self.person_files, self.request, distinct, list_sections
                )
            )
            > 1
        ):
            decoded = stage_decoded_lines(decoded)
        return self.join_decoded(decoded, distinct, list_sections)

    def join_decoded(
        self, decoded: DataFrame, distinct: bool = False, list_sections: bool = False
    ) -> DataFrame:
        """Like :meth:`join`, for any lines from :meth:`decode`. Stage them first with :func:`stage_decoded_lines`."""
        sides = _JoinSides.assign(
            self.person_files, self.request, distinct, list_sections
        )
        person_lines = decoded.filter(col("_file_no") < len(self.person_files))
        lines = sides.stack(salt_null_keys(person_lines, ["hhid"], by=["record_id"]))
        tables = (
            [lines, self._household_lines(decoded)] if self.household_files else [lines]
        )
        join_fn = partial(_join_lines, sides, distinct)
        if len(sides) == len(tables) == 1:
            df = join_fn(tables, False)
        else:
            # A person never has more rows than their household, so one count per household detects skew for both joins.
            skewed = find_skewed_groups(
                lines.filter(isnotnull("hhid")),
                _PERSON_JOIN_KEYS,
                len(sides),
                HOUSEHOLD_KEYS,
            )
            df = join_with_skew_isolation(tables, skewed, join_fn)
        df = df.drop(SALT_COLUMN).distinct() if distinct else df
        extra_columns = ["sections"] if list_sections else []
        return df.select(
            "hhid",
            "pn",
            person_key().alias("hhidpn"),
            "wave",
            *self._alias_columns(df),
            *extra_columns,
        )

    def person_waves(self, archive: Archive) -> DataFrame:
        """Return the non-null ``hhidpn`` and ``wave`` keys of :meth:`join`, decoding only IDs. Duplicates are kept."""
        lines = decode_ids(archive.lines(self.person_files), self.person_files)
        return lines.select(person_key().alias("hhidpn"), "wave").dropna(
            subset="hhidpn"
        )

    def answers(self, archive: Archive, aliases: Sequence[str]) -> DataFrame:
        """Return the distinct ``hhidpn``, ``wave`` and ``aliases`` values for the people in :meth:`join`.

        Only the required fields are decoded.
        """
        alias_request = self.request.with_aliases(aliases)
        household_files = [
            file
            for file in self.household_files
            if requested_fields(file, alias_request)
        ]
        request = self.request.with_aliases([*aliases, *self.priority])
        panel = replace(self, request=request, household_files=household_files).join(
            archive, distinct=True
        )
        return (
            panel.select("hhidpn", "wave", *aliases).dropna(subset="hhidpn").distinct()
        )
