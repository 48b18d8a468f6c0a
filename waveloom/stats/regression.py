"""Regressions on panel columns with missing values.

Spark ML fits the coefficients, and the fitted model is returned as a column expression. Scoring then runs in
generated code, and the model object, which holds a reference to its session, is never sent to the executors.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exp,
    isnull,
    lit,
    posexplode,
    struct,
    zeroifnull,
)

from waveloom.runtime.bounded import collect_metadata, materialize_lookup


def collect_categories(df: DataFrame, names: Sequence[str]) -> dict[str, list[str]]:
    """Collect each column's sorted distinct values as strings.

    Use :func:`with_category_effect` instead for high-cardinality columns.
    """
    if not names:
        return {}
    long_df = df.select(
        posexplode(array(*(col(name).cast("string") for name in names)))
    )
    distinct_values = collect_metadata(long_df.dropna().distinct(), "categories")
    return {
        name: sorted(value for i, value in distinct_values if names[i] == name)
        for name in names
    }


def model_terms(
    numeric: Sequence[Column], categories: Mapping[str, Sequence[str]]
) -> list[Column]:
    """Build model features from the ``numeric`` columns and a one-hot encoding of the categorical columns.

    Numeric nulls are filled with zero and flagged by a missing indicator, so no rows are dropped.
    """
    terms = [
        term for value in numeric for term in (coalesce(value, lit(0)), isnull(value))
    ]
    for name, values in categories.items():
        terms += map(col(name).cast("string").eqNullSafe, values)
    return [term.cast("double") for term in terms]


def _fit_linear_predictor(
    estimator: LinearRegression | LogisticRegression,
    df: DataFrame,
    label: Column,
    terms: Sequence[Column],
) -> Column:
    """Fit on the labelled rows and return the linear predictor over ``terms``, or zero if no rows are labelled."""
    labelled_df = df.filter(label.isNotNull())
    if labelled_df.isEmpty():
        return lit(0.0)
    features = array_to_vector(array(*terms))
    model = estimator.fit(
        labelled_df.select(
            features.alias("features"), label.cast("double").alias("label")
        )
    )
    coefs = model.coefficients.toArray().tolist()
    return sum(
        (term * coef for term, coef in zip(terms, coefs) if coef), lit(model.intercept)
    )


def fit_logistic_regression(
    df: DataFrame, label: Column, terms: Sequence[Column], penalty: float = 0.01
) -> Column:
    """Fit a ridge logistic regression on ``terms`` and return the predicted probability that ``label`` is true."""
    log_odds = _fit_linear_predictor(
        LogisticRegression(family="binomial", regParam=penalty, tol=1e-4),
        df,
        label,
        terms,
    )
    return 1 / (1 + exp(-log_odds))


def fit_ridge_regression(
    df: DataFrame, label: Column, terms: Sequence[Column], penalty: float = 0.001
) -> Column:
    """Fit a ridge regression on ``terms`` and return the predicted ``label``."""
    return _fit_linear_predictor(
        LinearRegression(solver="normal", regParam=penalty), df, label, terms
    )


def with_category_effect(
    df: DataFrame, category_col: str, residual: Column, prior_rows: float = 20.0
) -> DataFrame:
    """Add ``effect``, the mean ``residual`` of the row's category in *other* waves. Supports any cardinality.

    The mean is smoothed with ``prior_rows`` pseudo-observations of zero, which shrinks rare categories towards zero.
    """
    keyed_df = df.withColumn("_cell", struct(category_col, "wave"))
    sums_df = keyed_df.groupBy("_cell").agg(
        zeroifnull(F.sum(residual)).alias("total"), F.count(residual).alias("rows")
    )
    category_window = Window.partitionBy(f"_cell.{category_col}")
    total, count = (
        F.sum(name).over(category_window) - col(name) for name in ("total", "rows")
    )
    effects_df = sums_df.select("_cell", (total / (count + prior_rows)).alias("effect"))
    return keyed_df.join(materialize_lookup(effects_df), "_cell").drop("_cell")
