"""Detect and redact credentials in text.

A single Aho-Corasick pass searches for the keywords of all rules. Each rule's regular expression runs only where one
of its keywords starts, anchored at that position. Formats that include a checksum must also pass checksum validation.
"""

import re
import string
import zlib
from collections import defaultdict
from collections.abc import Callable, Sequence
from hashlib import sha256
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame

from waveloom.llm.spans import Span, sort_spans, redact, with_spans

# Base62 and Base58 alphabets, ordered by digit value.
_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"

# Fold case and map every hex digit to "0", so that the automaton can also match a run of hex digits as a keyword.
_CASE_HEX_FOLD_TABLE = bytes(
    ord("0") if chr(byte) in string.hexdigits else byte
    for byte in bytes(range(256)).lower()
)


class SecretRule(NamedTuple):
    """A secret detection rule. Every valid match of ``pattern`` must start with one of the ASCII ``keywords``."""

    kind: str
    keywords: tuple[str, ...]
    pattern: re.Pattern
    is_valid: Callable[[re.Match], bool] = bool
    is_base: bool = False


def _number(digits: str, alphabet: str) -> int:
    return sum(
        alphabet.index(digit) * len(alphabet) ** exponent
        for exponent, digit in enumerate(reversed(digits))
    )


def _has_valid_crc32(match: re.Match) -> bool:
    return zlib.crc32(match["body"].encode()) == _number(match["check"], _BASE62)


def _has_valid_base58_checksum(match: re.Match) -> bool:
    value = _number(match[0], _BASE58)
    data = value.to_bytes((value.bit_length() + 7) // 8)
    return sha256(sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


_CHECKSUM_TOKEN_PATTERN = (
    r"(?P<body>[A-Za-z0-9]{30})(?P<check>[A-Za-z0-9]{6})(?![A-Za-z0-9])"
)

RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        re.compile(
            r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        lambda match: len(match[2]) >= 6,
        is_base=True,
    ),
    SecretRule(
        "access",
        ("AKIA",),
        re.compile(r"AKIA[A-Z0-9]+"),
        lambda match: len(match[0]) >= 20,
        is_base=True,
    ),
    SecretRule("hex", ("0" * 24,), re.compile(r"[0-9a-f]{24,}"), is_base=True),
    SecretRule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        re.compile(f"gh[pousr]_{_CHECKSUM_TOKEN_PATTERN}"),
        _has_valid_crc32,
    ),
    SecretRule(
        "npm", ("npm_",), re.compile(f"npm_{_CHECKSUM_TOKEN_PATTERN}"), _has_valid_crc32
    ),
    SecretRule(
        "wallet",
        ("xprv", "yprv", "zprv"),
        re.compile(f"[xyz]prv[{_BASE58}]{{107}}"),
        _has_valid_base58_checksum,
    ),
    SecretRule(
        "slack",
        ("xoxb-", "xoxp-"),
        re.compile(r"xox[bp]-[0-9]{8,14}-[A-Za-z0-9-]{16,}"),
    ),
    SecretRule(
        "url_password", ("://",), re.compile(r"://[^\s:/@]{1,128}:[^\s/@]{3,128}@")
    ),
    SecretRule(
        "private_key",
        ("-----BEGIN ",),
        re.compile(
            r"-----BEGIN ([A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?)-----(?:[^-]++|-(?!----))*+-----END \1-----"
        ),
    ),
)

BASE_KINDS = tuple(rule.kind for rule in RULES if rule.is_base)


def _fold_to_ascii(text: str) -> str:
    """Normalize text for keyword matching, mapping each code point to one ASCII character to preserve offsets."""
    return (
        text.encode("ascii", "replace").translate(_CASE_HEX_FOLD_TABLE).decode("ascii")
    )


class SecretScanner:
    """Finds the leftmost non-overlapping matches of each rule. Invalid matches are dropped, not retried."""

    def __init__(self, rules: Sequence[SecretRule] = RULES) -> None:
        self._rules = rules
        self._kinds = [rule.kind for rule in rules]
        rule_indices_by_keyword = defaultdict(set)
        for rule_idx, rule in enumerate(rules):
            for keyword in rule.keywords:
                rule_indices_by_keyword[_fold_to_ascii(keyword)].add(rule_idx)
        self._automaton = ahocorasick.Automaton()
        for keyword, rule_indices in rule_indices_by_keyword.items():
            self._automaton.add_word(keyword, (len(keyword), tuple(rule_indices)))
        self._automaton.make_automaton()

    def __call__(self, text: str) -> list[Span]:
        spans = []
        last_match_ends = [0] * len(self._rules)
        for end_idx, (length, rule_indices) in self._automaton.iter(
            _fold_to_ascii(text)
        ):
            start = end_idx + 1 - length
            for rule_idx in rule_indices:
                rule = self._rules[rule_idx]
                if start >= last_match_ends[rule_idx] and (
                    match := rule.pattern.match(text, start)
                ):
                    last_match_ends[rule_idx] = match.end()
                    if rule.is_valid(match):
                        spans.append(Span(rule.kind, *match.span(), rule.is_base))
        return sort_spans(spans, self._kinds)


def find_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = RULES, text: str = "text"
) -> DataFrame:
    """Add a sorted ``spans`` array with the ``kind``, ``start``, ``end`` and ``is_base`` of every secret.

    Offsets are in code points, and spans of different kinds may overlap. Each row is scanned independently and in
    full, and is returned exactly once; a null or empty text has no spans. An existing ``spans`` column is overwritten.
    """
    return with_spans(documents, text, SecretScanner(rules))


def redact_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = RULES, text: str = "text"
) -> DataFrame:
    """Replace every secret in the text column with ``[KIND]``, preserving all rows, columns and null texts."""
    return redact(documents, text, SecretScanner(rules))
