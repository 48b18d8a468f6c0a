"""Tests for all operators on nulls, duplicate rows, very long text, column name conflicts, bad UTF-8 and empty input."""

import random

import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.corpora import EDGE_CASE_TEXTS, generate_prose, create_documents_df
from tests.support import assert_same_rows, settings
from waveloom.llm.examples import sample_labelled_examples
from waveloom.llm.jobs import load_word_tokenizer
from waveloom.llm.mixing import mix_sources
from waveloom.llm.near_duplicates import drop_near_duplicates
from waveloom.llm.personal_data import find_personal_data
from waveloom.llm.quality_model import fit_quality, score_quality
from waveloom.llm.quality_rules import apply_quality_rules
from waveloom.llm.repeats import remove_repeats
from waveloom.llm.secret_scan import find_secrets
from waveloom.llm.tokenization import encode_texts
from waveloom.llm.toxicity import fit_toxicity, score_toxicity

# Names of output and intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "SCORE spans kept removed size target copies n_words n_tokens label key shard address leader row a.b".split()


def make_labelled_examples(df):
    return sample_labelled_examples(
        df, df.selectExpr("doc_id", "doc_id % 2 AS mark"), "mark"
    )


OPERATORS = {
    "toxicity": lambda df: score_toxicity(df, fit_toxicity(make_labelled_examples(df))),
    "quality_model": lambda df: score_quality(
        df, fit_quality(make_labelled_examples(df))
    ),
    "quality_rules": apply_quality_rules,
    "secrets": find_secrets,
    "personal_data": find_personal_data,
    "tokens": lambda df: encode_texts(df, load_word_tokenizer(), decoded=True),
    "mixing": lambda df: mix_sources(df, [2, 1]),
    "repeats": remove_repeats,
}


@pytest.fixture(scope="module")
def odd_table(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "No id."),
        (None, None),
        *[(20, "Twice.")] * 2,
    ]
    df = create_documents_df(
        spark, [*rows, (21, generate_prose(random.Random(9), 5000))]
    )
    # Add a synthetic row containing invalid UTF-8.
    df = df.union(spark.sql("SELECT 22L, string(X'61FF20C3')"))
    extra_columns = (lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    return df.select(
        "*",
        when(col("doc_id") > 2, "web").alias("source"),
        lit(None).alias("nothing"),
        *extra_columns
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_adds_results_and_preserves_rows_and_other_columns(odd_table, name):
    result = OPERATORS[name](odd_table)
    assert len({column.lower() for column in result.columns}) == len(result.columns)
    added_columns = [
        column
        for column, dtype in result.dtypes
        if (column, dtype) not in odd_table.dtypes
    ]
    rows = result.collect()
    assert added_columns and all(
        row[column] is not None for row in rows for column in added_columns
    )
    passthrough = [
        column for column in odd_table.columns if column.lower() not in added_columns
    ]
    assert_same_rows(
        *(
            [[row[column] for column in passthrough] for row in records]
            for records in (rows, odd_table.collect())
        )
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(odd_table, name):
    assert OPERATORS[name](odd_table.limit(0)).collect() == []


def test_drop_near_duplicates_preserves_all_columns(odd_table):
    assert_same_rows(drop_near_duplicates(odd_table), odd_table.distinct())
    assert drop_near_duplicates(odd_table.limit(0)).collect() == []


@pytest.mark.parametrize("large_types", [False, True])
def test_sharding_preserves_columns_of_any_type(spark, large_types):
    df = spark.sql(
        """SELECT 1 AS doc_id, 'a' AS text, timestamp '2020-03-29 02:30' AS zoned, timestamp_ntz '2020-01-01' AS plain,
        1.50 AS amount, map('k', array(timestamp '2020-01-01')) AS nested, struct(1 AS a, X'00' AS b) AS pair,
        interval 2 days AS gap, 1 AS twice, 2 AS twice"""
    )
    conf = {
        "spark.sql.session.timeZone": "Asia/Tokyo",
        "spark.sql.execution.arrow.useLargeVarTypes": large_types,
    }
    with settings(spark, conf):
        assert remove_repeats(df).drop("removed", "kept").collect() == df.collect()
