"""Detect PII: email addresses, IP addresses, card numbers and phone numbers, including obfuscated ones.

The same detectors scan both the original text and the output of :mod:`waveloom.llm.deobfuscation`, which normalizes
homoglyphs, spelled-out digits and obfuscated at-signs and dots. Matches in the latter are mapped back to source offsets.
"""

from bisect import bisect_right
from collections.abc import Callable
from typing import NamedTuple

import regex
from pyspark.sql import DataFrame

from waveloom.llm.deobfuscation import DeobfuscatedText
from waveloom.llm.spans import Span, sort_spans, redact, with_spans

_DIGITS = "0123456789"


class Detector(NamedTuple):
    """A regex and validator for one PII type. Texts with none of the ``needed`` characters cannot match and are skipped."""

    kind: str
    needed: str
    pattern: "regex.Pattern"
    is_valid: Callable[[str], bool]

    def find(self, text: str) -> list[tuple[int, int]]:
        """Return the spans of the leftmost non-overlapping matches. Invalid matches are dropped, not retried."""
        if not any(character in text for character in self.needed):
            return []
        return [
            match.span()
            for match in self.pattern.finditer(text)
            if self.is_valid(match[0])
        ]


def _digits(found: str) -> list[int]:
    return [int(character) for character in found if character in _DIGITS]


def _is_ip(found: str) -> bool:
    octets = [octet.lstrip("0") for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(found: str) -> bool:
    digits = _digits(found)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


# A match that fails at the start of a run fails anywhere in it, so (*SKIP) avoids quadratic time without losing matches.
DETECTORS = (
    Detector(
        "email",
        "@",
        regex.compile(
            r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        bool,
    ),
    Detector("ip", _DIGITS, regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"), _is_ip),
    Detector(
        "card", _DIGITS, regex.compile(r"[0-9]++(?:[\x20-][0-9]++)*+"), _is_card_number
    ),
    Detector(
        "phone",
        "+",
        regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
        lambda found: 9 <= len(_digits(found)) <= 15,
    ),
)

KINDS = tuple(detector.kind for detector in DETECTORS)


def personal_spans(text: str) -> list[Span]:
    """Return the PII spans in the original text, plus any additional spans found after deobfuscation."""
    deobfuscated, spans = DeobfuscatedText(text), []
    for detector in DETECTORS:
        base_spans = detector.find(text)
        spans += [Span(detector.kind, start, end, True) for start, end in base_spans]
        for match_span in (
            detector.find(deobfuscated.text) if deobfuscated.text != text else []
        ):
            start, end = deobfuscated.source_range(*match_span)
            insertion_point = bisect_right(base_spans, (start, len(text)))
            if not insertion_point or base_spans[insertion_point - 1][1] < end:
                spans.append(Span(detector.kind, start, end, False))
    return sort_spans(spans, KINDS)


def find_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add a sorted ``spans`` column with the ``kind`` and the ``start`` and ``end`` code point offsets of each PII match.

    ``is_base`` is false for obfuscated matches. Each row is scanned independently and in full, and is returned exactly
    once. A null or empty text has no spans. An existing ``spans`` column is overwritten.
    """
    return with_spans(documents, text, personal_spans)


def redact_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """Replace each PII match in the text with ``[KIND]``, preserving all rows and columns. A null text stays null."""
    return redact(documents, text, personal_spans)
