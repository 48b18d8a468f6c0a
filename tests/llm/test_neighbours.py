"""Tests for the projection-based nearest neighbour search against exact brute-force distances."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows
from waveloom.llm.jobs import embedding_neighbours
from waveloom.llm.kd_tree import KdTree, RegionPartitioner
from waveloom.llm.neighbours import SearchOptions, find_nearest_neighbours
from waveloom.llm.projections import ProjectedIndex, Projection, chi_square_quantile

SCHEMA = "vec_id bigint, embedding array<double>"


def compute_recall(neighbours, ids, vectors):
    """Return the recall@10 of ``neighbours``, also asserting that its scores and ranks are correct."""
    hits = []
    for query_id, group in neighbours.sort_values("rank").groupby("query_id"):
        distances = dict(
            zip(ids, np.linalg.norm(vectors - vectors[ids == query_id], axis=1))
        )
        del distances[query_id]
        assert (
            group["rank"].tolist() == list(range(1, 11))
            and group.score.is_monotonic_increasing
        )
        assert np.allclose(group.score, group.vec_id.map(distances), rtol=1e-12)
        hits += group.vec_id.isin(sorted(distances, key=distances.get)[:10]).tolist()
    return np.mean(hits)


@pytest.mark.parametrize("count", [1, 7, 500])
def test_kd_tree_yields_all_points_in_distance_order(count):
    points = np.random.default_rng(count).integers(0, 6, (count, 4)).astype(float)
    query = np.array([2.2, 0.1, 7.0, 3.0])
    indices, distances = map(
        np.concatenate, zip(*KdTree(points, leaf_size=5).nearest_first(query))
    )
    assert sorted(indices) == list(range(count)) and (np.diff(distances) >= 0).all()
    assert np.allclose(distances, ((points[indices] - query) ** 2).sum(axis=1))


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.95, 6) == pytest.approx(12.592, abs=1e-3)
    assert chi_square_quantile(0.5, 2) == pytest.approx(2 * math.log(2))


def test_early_termination_skips_most_clustered_vectors():
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.normal(size=(100, 48)), 40, axis=0) + rng.normal(
        0, 0.1, (4000, 48)
    )
    index = ProjectedIndex(
        np.arange(4000), vectors, Projection(12, confidence=0.98, seed=0)
    )
    (nearest_id, *ids), _ = index.search(vectors[0], 11)
    assert (
        nearest_id == 0
        and len(ids) == 10
        and set(ids) <= set(range(1, 40))
        and index.verified < 200
    )


def test_regions_are_balanced_and_cover_all_points_within_radius():
    rng = np.random.default_rng(2)
    points = rng.normal(size=(20_000, 4))
    queries = rng.normal(size=(100, 4))
    partitioner = RegionPartitioner(points[:4000], depth=6)
    region_ids = partitioner.of(points)
    assert (
        len(set(region_ids)) == 64
        and np.bincount(region_ids).max() < 1.5 * len(points) / 64
    )
    probes = {
        (query, region)
        for region, nearby in partitioner.within(queries, np.full(100, 0.2))
        for query in nearby
    }
    query_indices, point_indices = np.nonzero(
        np.square(queries[:, None] - points).sum(axis=2) <= 0.2
    )
    assert set(zip(query_indices, region_ids[point_indices])) <= probes and len(
        probes
    ) < 10 * len(queries)


def test_recall_holds_on_clustered_data_with_one_third_duplicates(spark):
    rng = np.random.default_rng(3)
    vectors = np.repeat(rng.normal(size=(60, 24)), 50, axis=0) + rng.normal(
        0, 0.05, (3000, 24)
    )
    vectors[::3] = vectors[0]
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    options = SearchOptions(shard_rows=100, block_rows=8, sample_rows=600)
    neighbours = find_nearest_neighbours(
        df, df.where("vec_id % 20 = 0"), options=options
    ).toPandas()
    assert (
        neighbours.query_id.nunique() == 150
        and compute_recall(neighbours, np.arange(3000), vectors) >= 0.95
    )


def test_recall_holds_across_shards_and_blocks(spark):
    vectors = np.random.default_rng(1).normal(size=(1500, 32))
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    options = SearchOptions(shard_rows=600, block_rows=25)
    neighbours = find_nearest_neighbours(
        df, df.where("vec_id % 25 = 0"), options=options
    ).toPandas()
    assert (
        neighbours.query_id.nunique() == 60
        and compute_recall(neighbours, np.arange(1500), vectors) >= 0.95
    )


def test_breaks_ties_between_duplicates_by_smallest_id(spark):
    df = spark.createDataFrame(
        [(vec_id, [0.1, 0.7, 0.3]) for vec_id in range(400, 0, -1)], SCHEMA
    )
    neighbours = find_nearest_neighbours(
        df, df.where("vec_id = 2"), 3, SearchOptions(shard_rows=150)
    )
    assert_same_rows(neighbours, [(2, 1, 1, 0.0), (2, 2, 3, 0.0), (2, 3, 4, 0.0)])


def test_ignores_invalid_vectors(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [-math.inf, 1.0]]
    valid = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [4.0, 4.0]),
        (1, [9.0, 9.0]),
        (2, [1.0, 1.0]),
        (3, [1.0, 0.0, 0.0]),
    ]
    df = spark.createDataFrame(
        [*valid, (None, [1.0, 0.0]), *enumerate(invalid, 10)], SCHEMA
    )
    df = df.selectExpr("*", "'x' AS score", "'x' AS id", "'x' AS shard")
    assert_same_rows(
        find_nearest_neighbours(df, df.where("vec_id NOT IN (1, 2)")),
        [(0, 1, 2, 1.0), (0, 2, 1, 5.0)],
    )
    assert (
        find_nearest_neighbours(df.limit(0), df).count()
        == find_nearest_neighbours(df, df.limit(0)).count()
        == 0
    )


def test_job_meets_recall_target_on_sample_data(spark, medium_data):
    table = pq.read_table(f"{medium_data}/embeddings.parquet")
    ids = table["vec_id"].to_numpy()
    vectors = np.array(table["embedding"].to_pylist())
    result = embedding_neighbours(spark, medium_data)
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    neighbours = result.toPandas()
    assert (
        set(neighbours.query_id) == set(ids[ids % 100 == 0])
        and compute_recall(neighbours, ids, vectors) >= 0.9
    )
