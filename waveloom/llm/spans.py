"""Text spans as code point ranges, with helpers shared by the secret and PII scanners."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from waveloom.llm.columns import map_texts, make_temp_column_name

_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: bigint, end: bigint, is_base: boolean>>"
)


class Span(NamedTuple):
    """A matched range with exclusive ``end``. ``is_base`` distinguishes base pattern matches from extended detections."""

    kind: str
    start: int
    end: int
    is_base: bool


SpanFinder = Callable[[str], list[Span]]


def sort_spans(spans: list[Span], kinds: Sequence[str]) -> list[Span]:
    """Sort spans by start, then by the index of their kind in ``kinds``, then by end."""
    return sorted(
        spans, key=lambda span: (span.start, kinds.index(span.kind), span.end)
    )


def mask_spans(text: str, spans: list[Span]) -> str:
    """Replace each of the sorted ``spans`` in ``text`` with ``[KIND]``. Overlapping spans merge under the first's kind."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def with_spans(
    documents: DataFrame, text_col: str, find_spans: SpanFinder
) -> DataFrame:
    return map_texts(
        documents, text_col, _SPANS_SCHEMA, lambda text: (find_spans(text),)
    )


def redact(documents: DataFrame, text_col: str, find_spans: SpanFinder) -> DataFrame:
    """Mask detected spans in ``text_col``, preserving nulls. Only modified texts are sent back from the Python workers."""

    def redact_text(text: str) -> tuple[str | None]:
        spans = find_spans(text)
        return (mask_spans(text, spans) if spans else None,)

    redacted_col = make_temp_column_name()
    redacted_df = map_texts(documents, text_col, f"{redacted_col} string", redact_text)
    return redacted_df.withColumn(text_col, coalesce(redacted_col, text_col)).drop(
        redacted_col
    )
