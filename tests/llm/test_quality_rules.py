"""Tests for line-level quality rules and document metrics against their reference definitions."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql.functions import col

from tests.llm.brute_force import compute_text_metrics
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df_from_texts,
    generate_prose,
    read_texts,
    write_corpus,
)
from tests.support import assert_same_rows, get_physical_plan
from waveloom.llm.jobs import quality_verdicts
from waveloom.llm.quality_rules import (
    QualityRules,
    apply_quality_rules,
    first_failed_rule,
)

# Lines from a synthetic web page.
EXPECTED_RULE_BY_LINE = {
    "Home | News | Sport | About us": "navigation",
    "Shop > Garden > Tools": "navigation",
    "» Sign in": "navigation",
    "© 2020 Example. All rights reserved.": "boilerplate",
    "This site uses cookies to improve your visit.": "boilerplate",
    "A heading without an end": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
    "win$$$ big### today%%%.": "punctuation",
    "She asked, “Is it home?”": None,
    "It rained. Then the line was cut": None,
    "The price rose by 5% to $20 in a year, far more than anyone had expected.": None,
    "雨が降った。": None,
    f"The privacy policy was debated at length{', and then again' * 12}.": None,
}


def test_each_line_fails_expected_rule(spark):
    failed_rules_df = create_documents_df_from_texts(
        spark, EXPECTED_RULE_BY_LINE
    ).select("text", first_failed_rule(col("text"), QualityRules()))
    assert dict(failed_rules_df.collect()) == EXPECTED_RULE_BY_LINE


def test_removes_bad_lines_and_rejects_only_on_high_lost_share(spark):
    rng = random.Random(6)
    first_line = generate_prose(rng, 1)
    menu = " | ".join(generate_prose(rng, 12).split())
    body = f"{first_line}\n{generate_prose(rng, 9)}"
    texts = [
        body,
        f"Home | News | Sport\n\n{body}\n{first_line}\n© Example",
        f"{body}\n{menu}",
    ]
    rows = (
        apply_quality_rules(create_documents_df_from_texts(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.clean_text, row.base_failed, row.kept) for row in rows] == [
        (body, False, is_kept) for is_kept in (1, 1, 0)
    ]
    assert (
        rows[1].n_navigation_lines,
        rows[1].n_boilerplate_lines,
        rows[1].n_dup_lines,
    ) == (1, 1, 1)
    assert rows[0].lost_share == 0 < rows[1].lost_share < 0.5 < rows[2].lost_share


def test_metrics_match_reference_implementation(spark, small_data, tmp_path):
    rng = random.Random(7)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "é\t", "\n", "#\r\n", "🙂"], k=size % 40))
        for size in range(200)
    ]
    distinct_words = [f"w{i}" for i in range(50)]
    boundary_texts = [
        " ".join(distinct_words[:49]),
        " ".join(distinct_words),
        *(" ".join(distinct_words + ["x"] * n_extra) for n_extra in (50, 51)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *boundary_texts,
        "x " * 100_000,
        *(text for _, text in read_texts(small_data)),
    ]
    verdicts_df = quality_verdicts(spark, write_corpus(tmp_path, texts))
    expected = [
        (doc_id, *compute_text_metrics(text)) for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(verdicts_df.drop("kept", "lost_share"), expected)
    assert verdicts_df.where("base_failed AND kept").isEmpty()


def test_keeps_high_quality_sample_documents_without_python_udfs_or_shuffle(
    spark, medium_data
):
    verdicts_df = quality_verdicts(spark, medium_data)
    assert not re.search("Python|Pandas|Arrow|Exchange", get_physical_plan(verdicts_df))
    labels_pdf = pq.read_table(f"{medium_data}/labels.parquet").to_pandas()
    labelled_pdf = verdicts_df.where("NOT base_failed").toPandas().merge(labels_pdf)
    assert (
        labelled_pdf.kept[labelled_pdf.quality == 1].mean() >= 0.98
        and labelled_pdf.kept[labelled_pdf.quality == 0].mean() <= 0.1
    )
