"""Score document toxicity from the clauses matched by :mod:`waveloom.llm.clause_grammar`.

Labelled examples are used to learn additional insult words and stems, and to calibrate clause weights to
probabilities. Without labels, the built-in English cues and default coefficients are used.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    desc,
    explode,
    inline,
    lit,
    substring,
    when,
)

from waveloom.llm.clause_grammar import ClauseMatcher, iter_tokens
from waveloom.llm.columns import map_texts
from waveloom.llm.shards import store
from waveloom.runtime.bounded import collect_metadata

THRESHOLD = 0.7
MAX_TERMS = 20_000

_SHORTEST_STEM, _LONGEST_STEM = 3, 8
_LEAST_LOG_LIKELIHOOD = 12.0
_LEAST_ODDS_RATIO = 30.0
_PRIOR_STRENGTH = 0.2


class ToxicityModel(NamedTuple):
    """Learned ``insults``, ``stems`` and logistic regression ``coefficients``. All fields are JSON-serializable."""

    insults: tuple[str, ...] = ()
    stems: tuple[str, ...] = ()
    coefficients: tuple[float, float, float] = (-4.0, 2.0, 4.0)


def _features(weight: float, n_tokens: int) -> list[float]:
    """Return the feature vector: intercept, log-scaled clause weight and square root of the capped weight per token."""
    return [1.0, float(np.log1p(weight)), min(weight / max(n_tokens, 1), 1.0) ** 0.5]


def _sigmoid(logit: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logit / 2)


def _first_word_contexts(text: str) -> tuple[list[tuple[str, str]]]:
    """Return each distinct word with the tokens immediately before and after its first occurrence."""
    tokens = ["", *iter_tokens(text), ""]
    contexts = {}
    for prev_token, word, next_token in zip(tokens, tokens[1:], tokens[2:]):
        if word not in contexts and word[0].isalpha():
            contexts[word] = f"{prev_token} {next_token}"
    return (list(contexts.items()),)


def _count_word_contexts(examples: DataFrame) -> DataFrame:
    """Count distinct first-occurrence contexts per word and label, so duplicate texts do not inflate the counts."""
    occurrences = map_texts(
        examples,
        "text",
        "uses array<struct<word: string, context: string>>",
        _first_word_contexts,
    )
    by_context = occurrences.select("doc_id", "label", inline("uses")).groupBy(
        "word", "label", F.hash("context")
    )
    by_word = by_context.agg(F.min("doc_id").alias("doc_id")).groupBy("word")
    toxic_doc_id = when(col("label") == 1, col("doc_id"))
    return by_word.agg(
        F.sum("label").alias("toxic"),
        F.sum(1 - col("label")).alias("clean"),
        F.min(toxic_doc_id).alias("first_id"),
        F.max(toxic_doc_id).alias("last_id"),
    )


def _has_toxic_odds_ratio(n_toxic: int, n_clean: int, base_rate: float) -> bool:
    return (
        n_toxic >= 2
        and n_toxic * (1 - base_rate) >= _LEAST_ODDS_RATIO * n_clean * base_rate
    )


def _is_significant(n_toxic: int, n_clean: int, base_rate: float) -> bool:
    """Run a likelihood-ratio test against the base rate, with a threshold strict enough for millions of terms."""
    class_stats = (n_toxic, base_rate), (n_clean, 1 - base_rate)
    log_likelihood = sum(
        count * np.log(count / (n_toxic + n_clean) / rate)
        for count, rate in class_stats
        if count
    )
    return log_likelihood >= _LEAST_LOG_LIKELIHOOD


def _learn_vocabulary(
    examples: DataFrame, max_terms: int
) -> tuple[tuple[str, ...], tuple[str, ...]]:
    """Return the words and stems that predict toxicity. Stems must still qualify without longer selected terms."""
    word_counts = store(_count_word_contexts(examples), "words")
    total_toxic, total_clean = word_counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not total_toxic or not total_clean:
        return (), ()
    base_rate = total_toxic / (total_toxic + total_clean)

    # Mark stems with a trailing hyphen, which never appears in a word.
    stems = (
        when(F.length("word") > length, concat(substring("word", 1, length), lit("-")))
        for length in range(_SHORTEST_STEM, _LONGEST_STEM + 1)
    )
    terms = word_counts.withColumn(
        "term", explode(array_compact(array("word", *stems)))
    ).groupBy("term")
    in_multiple_docs = (F.min("first_id") < F.max("last_id")).alias("in_several")
    terms = terms.agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), in_multiple_docs
    )
    has_high_odds = (
        col("toxic") / total_toxic >= _LEAST_ODDS_RATIO * col("clean") / total_clean
    )
    is_frequent = col("toxic") >= float(_LEAST_LOG_LIKELIHOOD / -np.log(base_rate))
    candidates = (
        terms.filter(col("in_several") & has_high_odds & is_frequent)
        .orderBy(desc("toxic"), "term")
        .limit(max_terms)
    )

    significant_rows = (
        row
        for row in candidates.collect()
        if _is_significant(row.toxic, row.clean, base_rate)
    )
    residual_counts = {
        row.term: np.array([row.toxic, row.clean]) for row in significant_rows
    }
    selected = []
    for term in sorted(
        residual_counts, key=lambda term: (term.endswith("-"), -len(term), term)
    ):
        if _has_toxic_odds_ratio(*residual_counts[term], base_rate):
            selected.append(term)
            for length in range(
                _SHORTEST_STEM, min(len(term.rstrip("-")), _LONGEST_STEM + 1)
            ):
                if (stem := f"{term[:length]}-") in residual_counts:
                    residual_counts[stem] -= residual_counts[term]
    return tuple(term for term in selected if term[-1] != "-"), tuple(
        term[:-1] for term in selected if term[-1] == "-"
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression, L2-regularized towards ``prior``, using Newton's method with a capped step size."""
    coefficients = prior.copy()
    for _ in range(200):
        probs = _sigmoid(features @ coefficients)
        gradient = features.T @ (probs - labels) + _PRIOR_STRENGTH * (
            coefficients - prior
        )
        hessian = (
            features.T * (probs * (1 - probs))
        ) @ features + _PRIOR_STRENGTH * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(np.abs(step).max(), 1.0)
    return coefficients


def fit_toxicity(examples: DataFrame, max_terms: int = MAX_TERMS) -> ToxicityModel:
    """Fit a model on the output of :func:`waveloom.llm.examples.sample_labelled_examples`.

    Sampling bounds the data collected to the driver. At most ``max_terms`` words and stems are learned. If either
    class is missing from the examples, the default model is returned.
    """
    insults, stems = _learn_vocabulary(examples, max_terms)
    matcher = ClauseMatcher(insults, stems)

    def extract_features(text: str) -> tuple[list[float]]:
        weights, n_tokens = matcher.match(text)
        return (_features(sum(weights), n_tokens),)

    features_df = map_texts(
        examples, "text", "features array<double>", extract_features
    ).select("label", "features")
    rows = sorted(collect_metadata(features_df, "examples of toxicity"))
    if len({row.label for row in rows}) < 2:
        return ToxicityModel()
    labels, features = map(np.array, zip(*rows))
    coefficients = _fit_logistic_regression(
        features, labels, np.array(ToxicityModel().coefficients)
    )
    return ToxicityModel(insults, stems, tuple(coefficients.tolist()))


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel = ToxicityModel(),
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if ``score >= threshold``), ``n_clauses`` matched and ``clause_weight``.

    The score depends only on the text, which is never truncated, and there is one output row per input row. Null or
    empty text scores the same as text with no matches. Existing columns with the output names are overwritten.
    """
    matcher = ClauseMatcher(model.insults, model.stems)

    def score(value: str) -> tuple[float, int, int, float]:
        weights, n_tokens = matcher.match(value)
        probability = float(
            _sigmoid(np.dot(model.coefficients, _features(sum(weights), n_tokens)))
        )
        return (
            probability,
            int(probability >= threshold),
            len(weights),
            sum(weights, 0.0),
        )

    return map_texts(
        documents,
        text,
        "score double, predicted int, n_clauses bigint, clause_weight double",
        score,
    )
