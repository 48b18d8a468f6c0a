"""Tests for source mixing: targets compared with an iterative reference allocation, and sampling properties."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import struct

from tests.llm.brute_force import compute_capped_targets, words
from tests.llm.corpora import EDGE_CASE_TEXTS, read_texts
from tests.support import assert_same_rows, get_physical_plan, settings
from waveloom import RequestError
from waveloom.llm.jobs import MIX_CONFIG, source_mix
from waveloom.llm.mixing import mix_sources, explode_copies


def assert_meets_targets(rows):
    sizes = Counter()
    sampled = Counter()
    max_sizes = Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled[row.source] += row.taken
        max_sizes[row.source] = max(max_sizes[row.source], row.size)
    targets = compute_capped_targets(dict(sizes))
    for row in rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        epochs = row.target // max(row.source_size, 1)
        assert row.taken == row.copies * row.size and epochs <= row.copies <= min(
            epochs + 1, 2
        )
    assert all(
        abs(sampled[source] - target) <= max_sizes[source] / 2 + 1e-6
        for source, target in targets.items()
    )


def test_edge_case_and_skewed_sources_meet_targets_regardless_of_partitioning(spark):
    rng = random.Random(8)
    sources = rng.choices(
        ["big", "Zed", "é", "￿", "🙂", "", None, "a"],
        [40, 1, 9, 2, 20, 3, 8, 15],
        k=700,
    )
    rows = [
        (doc_id, "w " * rng.randint(0, 30), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [*((None, text, "a") for text in EDGE_CASE_TEXTS), (800, None, "wordless")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mixed = mix_sources(df, **MIX_CONFIG).collect()
    assert len(mixed) == len(rows) and all(
        row.size == len(words(row.text)) for row in mixed
    )
    assert_meets_targets(mixed)
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        assert_same_rows(mix_sources(df.repartition(5), **MIX_CONFIG), mixed)


def test_sampling_favours_high_quality_and_excludes_unlisted_sources(spark):
    df = spark.range(4400).selectExpr(
        "id AS identity",
        "if(id < 4000, 'web', 'other') AS source",
        "10 AS size",
        "if(id < 100, double('nan'), if(id % 2 = 0, 4, 1)) AS quality",
    )
    sampled = explode_copies(
        mix_sources(df, {"web": 1}, budget=0.1, measures=struct("*"))
    ).collect()
    by_quality = Counter(row.quality for row in sampled)
    assert len(sampled) == 440 == by_quality[4] + by_quality[1] and {
        row.source for row in sampled
    } == {"web"}
    assert 2.8 < by_quality[4] / by_quality[1] < 4.8


def test_job_mixes_sample_data_without_python_udfs(spark, medium_data):
    mixed = source_mix(spark, medium_data)
    assert mixed.columns[:5] == ["doc_id", "size", "source_size", "target", "taken"]
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(mixed))
    rows = mixed.collect()
    sizes = {doc_id: len(words(text)) for doc_id, text in read_texts(medium_data)}
    assert {row.doc_id: row.size for row in rows} == sizes
    assert_meets_targets(rows)


def test_rejects_negative_weights(spark):
    with pytest.raises(RequestError):
        mix_sources(spark.range(0), [1, -1])
