"""Brute-force reference implementations that compute the expected output of the operators."""

import re
import string
from collections import Counter
from collections.abc import Sequence
from fractions import Fraction
from hashlib import sha256
from itertools import combinations, groupby

Rows = Sequence[tuple[int | None, str | None]]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def digest(value: str | bytes) -> str:
    return sha256(value.encode() if isinstance(value, str) else value).hexdigest()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None, size: int = 5) -> set[tuple[str, ...]]:
    tokens = words((text or "").translate(_LOWER))
    return {
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, bool(tokens)))
    }


def compute_jaccard_components(
    rows: Rows, size: int = 5, threshold: Fraction = Fraction(3, 4)
) -> list[tuple]:
    """Return each row's id, shingle count, connected component id and link count."""
    sets = [shingles(text, size) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    link_counts = Counter()
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(sets[left] & sets[right])
        if overlap and overlap >= threshold * (
            len(sets[left]) + len(sets[right]) - overlap
        ):
            link_counts.update((left, right))
            if components[left] is not components[right]:
                merged = components[left] | components[right]
                for member in merged:
                    components[member] = merged
    min_ids = [
        min({rows[member][0] for member in component} - {None}, default=None)
        for component in components
    ]
    return [
        (doc_id, len(sets[i]), min_ids[i], link_counts[i])
        for i, (doc_id, _) in enumerate(rows)
    ]


def remove_repeated_spans(
    rows: Rows, length: int = 50
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return each row's removed byte ranges and remaining bytes."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_window = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for start in range(len(data) - length + 1):
            min_id_by_window.setdefault(data[start : start + length], doc_id)
    results = []
    for doc_id, data in encoded:
        is_removed = [False] * len(data)
        for start in range(len(data) - length + 1):
            if (
                doc_id is not None
                and min_id_by_window[data[start : start + length]] < doc_id
            ):
                is_removed[start : start + length] = [True] * length
        runs = [
            list(offsets)
            for removed, offsets in groupby(range(len(data)), is_removed.__getitem__)
            if removed
        ]
        remaining = bytes(
            byte for byte, removed in zip(data, is_removed) if not removed
        )
        results.append(([(run[0], run[-1] + 1) for run in runs], remaining))
    return results


def _digits(match: re.Match) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def _passes_luhn(digits: list[int]) -> bool:
    doubled = "".join(
        str(digit * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
    )
    return sum(map(int, doubled)) % 10 == 0


SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 24),
}
PERSONAL_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 12 <= len(_digits(match)) <= 19 and _passes_luhn(_digits(match)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(_digits(match)) <= 15,
    ),
}


def find_matches(text: str | None, patterns: dict) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in patterns.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])


def summarize_matches(text: str | None, patterns: dict) -> tuple:
    """Return the match count for each kind, followed by a digest of all matched spans."""
    spans = find_matches(text, patterns)
    counts = Counter(kind for kind, _, _ in spans)
    return *(counts[kind] for kind in patterns), digest(
        ",".join("{}:{}:{}".format(*span) for span in spans)
    )


def compute_text_metrics(text: str | None) -> tuple:
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams, and flag rule failure."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(tokens) < 50 or 100 * len(repeated) > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def compute_capped_targets(
    sizes: dict[str | None, int], weights: Sequence[int] = (5, 2, 1)
) -> dict[str | None, float]:
    """Allocate 150% of the total size by weight, redistributing the excess until no source exceeds twice its size."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    active_weights = {
        source: weights[i % len(weights)] for i, source in enumerate(sorted_sources)
    }
    capped = {}
    while True:
        budget = Fraction(3, 2) * sum(sizes.values()) - sum(capped.values())
        shares = {
            source: budget * weight / sum(active_weights.values())
            for source, weight in active_weights.items()
        }
        over_cap = [
            source for source, share in shares.items() if share > 2 * sizes[source]
        ]
        if not over_cap:
            return {
                source: float(target) for source, target in (capped | shares).items()
            }
        for source in over_cap:
            capped[source] = 2 * sizes[source]
            del active_weights[source]
