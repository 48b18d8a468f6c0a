"""Transducers that deobfuscate text and map each output character back to its source offsets."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from typing import NamedTuple

# Cyrillic and Greek homoglyphs of Latin letters, and Unicode variants of the ASCII hyphen and full stop.
_HOMOGLYPH_MAP = {
    **dict(zip("асԁеһіјорԛѕԝху", "acdehijopqswxy")),
    **dict(zip("АВСЕНІЈКМОРЅТХУ", "ABCEHIJKMOPSTXY")),
    **dict(zip("αικνορυ", "aikvopu")),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX")),
    **dict.fromkeys("‐‑‒–−", "-"),
    **dict.fromkeys("․﹒", "."),
}
_DIGIT_NAMES = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)
_COMMON_TLD_PATTERN = (
    "com|org|net|edu|gov|info|biz|io|eu|uk|us|ca|au|de|fr|nl|ru|cn|jp|br"
)

_DIGIT_NAME_PATTERN = "|".join(_DIGIT_NAMES)
_DOMAIN_LABEL_PATTERN = "[a-z0-9-]{1,63}+"
_DELIMITED_AT_PATTERN = r" ?[\[({<] ?(?:at|@) ?[\])}>] ?| @ |_at_"
_DELIMITED_DOT_PATTERN = r" ?[\[({<] ?(?:dot|\.) ?[\])}>] ?|_dot_"
_OBFUSCATED_DOT_PATTERN = rf"(?: dot |{_DELIMITED_DOT_PATTERN})"
_OBFUSCATED_DOMAIN_PATTERN = rf"{_DOMAIN_LABEL_PATTERN}(?:(?:\.|{_OBFUSCATED_DOT_PATTERN}){_DOMAIN_LABEL_PATTERN}){{0,4}}{_OBFUSCATED_DOT_PATTERN}(?:{_COMMON_TLD_PATTERN})\b"
# Treat a bare "at" as "@" only before a domain whose last dot is also obfuscated, and never before an article.
_BARE_AT_PATTERN = rf" at (?!(?:the|an?) )(?={_OBFUSCATED_DOMAIN_PATTERN})"


class Rewriter(NamedTuple):
    """A transducer that replaces each match of ``pattern`` with ``replace(match)`` and leaves other text unchanged."""

    pattern: re.Pattern
    replace: Callable[[re.Match], str]


def _normalize_homoglyph(match: re.Match) -> str:
    character = match[0]
    if unicodedata.category(character) == "Cf":
        return ""
    if character.isdecimal():
        return str(int(character))
    normalized = _HOMOGLYPH_MAP.get(character) or unicodedata.normalize(
        "NFKC", character
    )
    return normalized if normalized.isascii() else character


HOMOGLYPH_REWRITER = Rewriter(
    re.compile(r"[^\x00-\x7f\xb0-\u024f]"), _normalize_homoglyph
)
SPELLED_DIGIT_REWRITER = Rewriter(
    re.compile(
        rf"(?ai)\b(?:({_DIGIT_NAME_PATTERN})\b(?:[ -](?=(?:{_DIGIT_NAME_PATTERN})\b))?|plus (?=[0-9]|(?:{_DIGIT_NAME_PATTERN})\b))"
    ),
    lambda match: str(_DIGIT_NAMES.index(match[1].lower())) if match[1] else "+",
)
SEPARATOR_REWRITER = Rewriter(
    re.compile(
        rf"(?ai)(?=[ _\[({{<])(?<=[a-z0-9])(?:({_DELIMITED_AT_PATTERN}|{_BARE_AT_PATTERN})|{_OBFUSCATED_DOT_PATTERN})(?=[a-z0-9])"
    ),
    lambda match: "@" if match[1] else ".",
)


class _Edit(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int


def _get_source_span(edits: list[_Edit], position: int) -> tuple[int, int]:
    """Return the span of a transducer's input that produced the output character at ``position``."""
    edit_count = bisect_right(edits, position, key=lambda edit: edit.start)
    if not edit_count:
        return position, position + 1
    edit = edits[edit_count - 1]
    if position < edit.end:
        return edit.source_start, edit.source_end
    source_position = position - edit.end + edit.source_end
    return source_position, source_position + 1


class DeobfuscatedText:
    """The ``text`` produced by a chain of transducers, with an offset mapping back to the source."""

    def __init__(
        self,
        source: str,
        rewriters: tuple[Rewriter, ...] = (
            HOMOGLYPH_REWRITER,
            SPELLED_DIGIT_REWRITER,
            SEPARATOR_REWRITER,
        ),
    ) -> None:
        self.text = source
        self._edits = [self._rewrite(rewriter) for rewriter in rewriters]

    def _rewrite(self, rewriter: Rewriter) -> list[_Edit]:
        edits: list[_Edit] = []

        def replace_and_record(match: re.Match) -> str:
            replacement = rewriter.replace(match)
            if not len(replacement) == len(match[0]) == 1:
                start = match.start() + (
                    edits[-1].end - edits[-1].source_end if edits else 0
                )
                edits.append(_Edit(start, start + len(replacement), *match.span()))
            return replacement

        self.text = rewriter.pattern.sub(replace_and_record, self.text)
        return edits

    def source_range(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty range of ``text`` to the corresponding range in the source."""
        for edits in reversed(self._edits):
            start = _get_source_span(edits, start)[0]
            end = _get_source_span(edits, end - 1)[1]
        return start, end
