"""Variable requests: the codebook variables to read and their output column aliases."""

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from typing import Self

from waveloom.errors import RequestError
from waveloom.study import CORE, LEGACY, MAIL

# Codes with this prefix hold a household member's person number, which is a string.
MEMBER_CODE_PREFIX = "pn_"

# Columns that are added automatically on read.
RESERVED_NAMES = frozenset(
    "hhid pn hhidpn wave survey survey_year stem section file_path record_id received_at line_text".split()
)


@dataclass(frozen=True)
class Variable:
    """A variable code in one naming scheme and its output alias.

    A column is a string if a layout declares it as text. ``is_text`` forces the string type even when no input file
    contains the field.
    """

    scheme: str
    code: str
    alias: str
    is_text: bool = False

    def __post_init__(self) -> None:
        if self.alias.lower() in RESERVED_NAMES:
            raise RequestError(
                f"the alias {self.alias!r} is the name of a column that every read adds"
            )
        if not self.alias or self.alias.startswith("_") or {".", "`"} & set(self.alias):
            raise RequestError(
                f"the alias {self.alias!r} is empty, starts with _ or holds a dot or a backtick"
            )


@dataclass(frozen=True)
class Request:
    """Variables in order of precedence. If several codes share an alias, the first non-null value is used."""

    variables: tuple[Variable, ...]

    @classmethod
    def of(
        cls,
        core: Mapping[str, str] | None = None,
        legacy: Mapping[str, str] | None = None,
        mail: Mapping[str, str] | None = None,
        text: Iterable[str] = (),
    ) -> Self:
        """Build a request from ``{code: alias}`` mappings. ``text`` lists aliases that must be string columns."""
        text_aliases = set(text)
        return cls(
            tuple(
                Variable(
                    scheme,
                    code.lower(),
                    alias,
                    alias in text_aliases
                    or code.lower().startswith(MEMBER_CODE_PREFIX),
                )
                for scheme, codes in ((CORE, core), (LEGACY, legacy), (MAIL, mail))
                for code, alias in (codes or {}).items()
            )
        )

    @property
    def schemes(self) -> set[str]:
        return {variable.scheme for variable in self.variables}

    @property
    def aliases(self) -> list[str]:
        """The distinct aliases, in order of first occurrence."""
        return list(dict.fromkeys(variable.alias for variable in self.variables))

    def with_aliases(self, aliases: Collection[str]) -> Self:
        """Return a request filtered to the given aliases."""
        return type(self)(
            tuple(variable for variable in self.variables if variable.alias in aliases)
        )

    def only(self, *schemes: str) -> Self:
        """Return a request filtered to the given naming schemes."""
        return type(self)(
            tuple(variable for variable in self.variables if variable.scheme in schemes)
        )
