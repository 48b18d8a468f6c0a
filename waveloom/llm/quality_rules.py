"""Clean documents line by line and reject those that lose too much text, using only column expressions.

No shuffle is needed: each text is split, filtered and reassembled within its own row.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    flatten,
    greatest,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from waveloom.llm.columns import WORD_PATTERN, with_struct_fields, extract_words

SYMBOL_PATTERN = "[#*$%&|<>]"
LINE_RULES = ("navigation", "boilerplate", "punctuation")

# Match whole-line menu entries and boilerplate phrases that sites repeat on every page.
_MENU_ENTRY_PATTERN = (
    r"(?i)^\W*+(home|menu|search|next|previous|back to top|skip to( main)? content|read more|share( this)?|print"
    r"|log ?(in|out)|sign ?(in|up|out)|register|subscribe|contact( us)?|about( us)?|page \d+( of \d+)?)\W*+$"
)
_BOILERPLATE_PATTERN = (
    r"(?i)©|\b(all rights reserved|copyright (\(c\) )?\d{4}|licensed under|spdx-license-identifier|privacy policy"
    r"|terms of (use|service)|cookie (policy|settings)|(uses?|accept( all)?) cookies|enable javascript|lorem ipsum)"
)
_MENU_SEPARATOR_PATTERN = r" [|>»›·•/] "
_NOISE_PATTERN = r"[#*$%&|<>{}~^=\\]|[!?]{2}"
_SENTENCE_END_PATTERN = r"""[.!?…:]["'”’»)\]]{0,3}(\s|$)|[。！？]"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for line-level and document-level quality checks.

    A line is *navigation* if it is a menu entry, or has at least two menu separators and at most ``menu_entry_chars``
    characters per separator. It is *boilerplate* if it contains a boilerplate phrase and has at most ``notice_chars``
    characters. It fails the *punctuation* rule if it has no sentence terminator, or if its ratio of symbols and doubled
    punctuation marks to characters exceeds ``max_noise``.

    A document is rejected outright if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent`` of
    them are in repeated trigrams. Otherwise it is rejected if cleaning removes more than ``max_loss`` of the characters
    in its lines.
    """

    menu_entry_chars: int = 30
    notice_chars: int = 200
    max_noise: float = 0.08
    min_words: int = 50
    max_repeat_percent: int = 50
    max_loss: float = 0.5


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it."""
    return transform(array(value), func)[0]


def _named_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _characters(strings: Column) -> Column:
    return F.length(concat_ws("", strings)).cast("bigint")


def first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the first rule in ``LINE_RULES`` that the line fails, or null if it passes all of them."""
    length = F.length(line)
    is_menu = regexp_count(line, lit(_MENU_SEPARATOR_PATTERN)) >= greatest(
        lit(2), length / rules.menu_entry_chars
    )
    is_noisy = regexp_count(line, lit(_NOISE_PATTERN)) > length * rules.max_noise
    return (
        when(
            is_menu
            | ((length <= rules.menu_entry_chars) & line.rlike(_MENU_ENTRY_PATTERN)),
            "navigation",
        )
        .when(
            (length <= rules.notice_chars) & line.rlike(_BOILERPLATE_PATTERN),
            "boilerplate",
        )
        .when(is_noisy | ~line.rlike(_SENTENCE_END_PATTERN), "punctuation")
    )


def count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once. Sorting makes duplicate trigrams adjacent."""
    trigram_count = size(words) - 2
    shifted = [
        F.slice(words, start, trigram_count).alias(f"word{start}")
        for start in (1, 2, 3)
    ]
    trigrams = sort_array(
        arrays_zip(*shifted, sequence(lit(0), trigram_count - 1).alias("start"))
    )

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def equals_next(index: Column) -> Column:
            current = sorted_trigrams[index]
            following = sorted_trigrams[index + 1]
            first, second, third = (
                current[f"word{start}"] == following[f"word{start}"]
                for start in (1, 2, 3)
            )
            return third & second & first

        def get_word_positions(index: Column) -> Column:
            return array(
                *(
                    sorted_trigrams[index + step]["start"] + offset
                    for step in (0, 1)
                    for offset in (0, 1, 2)
                )
            )

        duplicate_indices = F.filter(
            sequence(lit(0), size(sorted_trigrams) - 2), equals_next
        )
        return size(
            array_distinct(flatten(transform(duplicate_indices, get_word_positions)))
        )

    return (
        when(trigram_count >= 2, _bind_once(trigrams, count_covered_words))
        .otherwise(0)
        .cast("bigint")
    )


def _compute_word_metrics(words: Column) -> Column:
    n_words = size(words).cast("bigint")
    return _named_struct(
        n_words=n_words,
        word_chars=_characters(words),
        n_repeat_words=count_repeated_words(words),
    )


def _compute_line_metrics(lines: Column, rules: QualityRules) -> Column:
    def summarize(labeled_lines: Column) -> Column:
        def filter_by_rule(rule: str | None) -> Column:
            return F.filter(
                labeled_lines, lambda entry: entry["rule"].eqNullSafe(rule)
            )["line"]

        return _named_struct(
            n_dup_lines=(size(lines) - size(labeled_lines)).cast("bigint"),
            **{
                f"n_{rule}_lines": size(filter_by_rule(rule)).cast("bigint")
                for rule in LINE_RULES
            },
            lost_share=coalesce(
                1 - try_divide(_characters(filter_by_rule(None)), _characters(lines)),
                lit(0.0),
            ),
            clean_text=concat_ws("\n", filter_by_rule(None)),
        )

    labeled_lines = transform(
        array_distinct(lines),
        lambda line: _named_struct(line=line, rule=first_failed_rule(line, rules)),
    )
    return _bind_once(labeled_lines, summarize)


def apply_quality_rules(
    documents: DataFrame, rules: QualityRules = QualityRules(), text: str = "text"
) -> DataFrame:
    """Add quality metrics, ``clean_text`` and a ``kept`` flag to each document.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_repeat_words``, ``n_dup_lines`` and, for each of
    ``LINE_RULES``, ``n_RULE_lines``. ``clean_text`` excludes blank lines, lines that fail a rule and duplicates of
    earlier lines; ``lost_share`` is the fraction of characters removed from non-blank lines. ``base_failed`` flags
    documents that are too short or too repetitive, regardless of the line rules.

    Each row is evaluated independently on its full text and returned exactly once. A null or blank text has zero for
    every metric and an empty ``clean_text``, and fails as too short. Input columns that share a name with an output
    column are overwritten.
    """
    full_text = coalesce(col(text), lit(""))
    lines = F.filter(split(full_text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    metrics = _named_struct(
        words=_bind_once(extract_words(full_text), _compute_word_metrics),
        lines=_bind_once(
            lines, lambda bound_lines: _compute_line_metrics(bound_lines, rules)
        ),
        n_symbols=regexp_count(full_text, lit(SYMBOL_PATTERN)).cast("bigint"),
    )

    def apply_thresholds(bound_metrics: Column) -> Column:
        word_metrics = bound_metrics["words"]
        line_metrics = bound_metrics["lines"]
        is_repetitive = (
            100 * word_metrics["n_repeat_words"]
            > rules.max_repeat_percent * word_metrics["n_words"]
        )
        base_failed = (word_metrics["n_words"] < rules.min_words) | is_repetitive
        line_fields = [
            "n_dup_lines",
            *(f"n_{rule}_lines" for rule in LINE_RULES),
            "lost_share",
            "clean_text",
        ]
        return _named_struct(
            **{
                name: word_metrics[name]
                for name in ("n_words", "word_chars", "n_repeat_words")
            },
            n_symbols=bound_metrics["n_symbols"],
            **{name: line_metrics[name] for name in line_fields},
            base_failed=base_failed,
            kept=~base_failed & (line_metrics["lost_share"] <= rules.max_loss),
        )

    return with_struct_fields(documents, _bind_once(metrics, apply_thresholds))
