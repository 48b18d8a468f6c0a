"""Approximate Euclidean nearest neighbour search, using :mod:`waveloom.llm.projections` over a distributed kd-tree.

The top levels of the tree partition the projected vectors into *regions*, and tasks hold the subtrees. A query first
searches its home region to bound the distance to its neighbours, then searches only the other regions that the
chi-square test cannot prune. Queries with identical vectors are deduplicated into one *probe* and searched once.

A large region's vectors are split into shards, and its probes into blocks. Each task searches one shard for one block,
so task size stays bounded regardless of data skew.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    exists,
    explode,
    forall,
    lit,
    md5,
    pmod,
    row_number,
    sequence,
    size,
    unhex,
    xxhash64,
)
from pyspark.sql.window import Window

from waveloom.errors import RequestError
from waveloom.llm.kd_tree import RegionPartitioner
from waveloom.llm.projections import ProjectedIndex, Projection
from waveloom.llm.shards import store
from waveloom.runtime.bounded import materialize_lookup
from waveloom.runtime.evaluation import task_count

_SAMPLES_PER_REGION = 16
_REGION_KEYS = ["dimensions", "region"]
_NEIGHBOUR_SCHEMA = pa.schema(
    {"probe": pa.binary(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class SearchOptions:
    """Search settings. Each true neighbour is found with probability at least ``confidence``, regardless of the data.

    More ``projections`` let a search terminate earlier but weaken kd-tree pruning. ``shard_rows`` and ``block_rows``
    control task size. Region boundaries are fitted on at most ``sample_rows`` vectors, but all vectors are indexed.
    """

    projections: int = 12
    confidence: float = 0.98
    seed: int = 0
    shard_rows: int = 8192
    block_rows: int = 4096
    sample_rows: int = 1 << 18

    def __post_init__(self) -> None:
        if self.projections < 2 or self.projections % 2 or not 0 < self.confidence < 1:
            raise RequestError(
                "the number of projections must be even, and the confidence between 0 and 1"
            )

    def projection(self) -> Projection:
        return Projection(self.projections, self.confidence, self.seed)


def _filter_valid_vectors(rows: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """Keep rows with a non-null id and a finite, non-zero vector, and add the vector length as ``dimensions``."""
    vectors = rows.select(
        col(vec_id).cast("bigint").alias("id"), col(vector).alias("vector")
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    vectors = vectors.filter(
        col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    )
    return vectors.withColumn("dimensions", size("vector"))


def _to_matrix(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return (
        pc.list_flatten(rows["vector"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(rows), -1)
    )


def _split_by_dimensions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch["dimensions"].to_numpy()
        yield from (batch.filter(lengths == length) for length in np.unique(lengths))


def _fit_region_partitioner(
    vectors: DataFrame, rows: int, options: SearchOptions
) -> RegionPartitioner:
    """Fit a partitioner with up to about one shard per region. The sample size limits the number of regions."""
    project = options.projection()
    num_regions = min(
        math.ceil(rows / options.shard_rows), options.sample_rows // _SAMPLES_PER_REGION
    )

    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"point": list(project(_to_matrix(batch)))})
            for batch in _split_by_dimensions(batches)
        )

    # Sample half of sample_rows on average, so the limit almost never determines which rows are included.
    sampled = vectors.filter(
        pmod(xxhash64("id", "vector"), lit(max(rows, 1))) < options.sample_rows // 2
    )
    sample_table = (
        sampled.mapInArrow(project_batches, "point array<double>")
        .limit(options.sample_rows)
        .toArrow()
    )
    points = (
        pc.list_flatten(sample_table["point"])
        .to_numpy()
        .reshape(-1, options.projections)
    )
    return RegionPartitioner(points, depth=max(num_regions - 1, 0).bit_length())


def _select_top_k(candidates: DataFrame, query_col: str, count: int) -> DataFrame:
    """Return the ``count`` nearest distinct ids per ``query_col``, with their ``rank``."""
    # Spark applies the rank limit within each task first, so only each task's top k per query are shuffled.
    window = Window.partitionBy(query_col).orderBy("score", "vec_id")
    deduplicated = candidates.groupBy(query_col, "vec_id").agg(
        F.min("score").alias("score")
    )
    ranked = deduplicated.select(
        query_col, row_number().over(window).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(col("rank") <= count)


class VectorIndex:
    """A reusable index of a table's distinct valid vectors, materialized with their regions."""

    def __init__(
        self,
        rows: DataFrame,
        options: SearchOptions = SearchOptions(),
        vec_id: str = "vec_id",
        vector: str = "embedding",
    ) -> None:
        self._options = options
        self._columns = (vec_id, vector)
        vectors = _filter_valid_vectors(rows, vec_id, vector)
        self._regions = _fit_region_partitioner(vectors, rows.count(), options)
        self._vectors = store(self._with_region(vectors.distinct()), "vectors")

    def _with_region(self, rows: DataFrame) -> DataFrame:
        project = self._options.projection()
        partitioner = self._regions

        def assign_regions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _split_by_dimensions(batches):
                yield batch.append_column(
                    "region", pa.array(partitioner.of(project(_to_matrix(batch))))
                )

        return rows.mapInArrow(assign_regions, rows.withColumn("region", lit(0)).schema)

    def _further_visits(self, probes: DataFrame) -> DataFrame:
        """Replicate each probe to every non-home region that may contain a vector within its ``radius``."""
        project = self._options.projection()
        partitioner = self._regions

        def route_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _split_by_dimensions(batches):
                queries = _to_matrix(batch)
                home_regions = batch["region"].to_numpy()
                bounds = project.reach(queries, batch["radius"].to_numpy())
                col_index = batch.column_names.index("region")
                for region, nearby_indices in partitioner.within(
                    project(queries), bounds
                ):
                    if len(
                        probe_indices := nearby_indices[
                            home_regions[nearby_indices] != region
                        ]
                    ):
                        region_ids = pa.array(
                            np.full(len(probe_indices), region, np.int32)
                        )
                        yield batch.take(probe_indices).set_column(
                            col_index, "region", region_ids
                        )

        return probes.mapInArrow(route_probes, probes.schema)

    def _search_regions(self, probes: DataFrame, count: int) -> DataFrame:
        """Search every shard of each probe's assigned ``region``. Regions without probes are not shuffled."""
        options = self._options
        project = self._options.projection()

        def count_buckets(
            rows: DataFrame, bucket_size: int, output_col: str
        ) -> DataFrame:
            return rows.groupBy(_REGION_KEYS).agg(
                ceil(F.count("*") / bucket_size).alias(output_col)
            )

        def group_by_cell(
            rows: DataFrame, id_col: str, salt_col: str, replica_col: str
        ) -> GroupedData:
            salted = rows.join(grid, _REGION_KEYS).select(
                *rows.columns,
                pmod(xxhash64(id_col, "vector"), f"{salt_col}s").alias(salt_col),
                explode(sequence(lit(0), col(f"{replica_col}s") - 1)).alias(
                    replica_col
                ),
            )
            # Grid cells are compute-heavy for their byte size, so their partitions must not be coalesced by size.
            cell_keys = *_REGION_KEYS, "shard", "block"
            return salted.repartition(
                task_count(rows.sparkSession), *cell_keys
            ).groupBy(*cell_keys)

        def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
            if not shard.num_rows or not block.num_rows:
                return _NEIGHBOUR_SCHEMA.empty_table()
            shard = shard.sort_by("id")
            index = ProjectedIndex(shard["id"].to_numpy(), _to_matrix(shard), project)
            queries = zip(_to_matrix(block), block["radius"].to_pylist())
            ids, distances = zip(
                *(index.search(query, count, radius) for query, radius in queries)
            )
            probe_ids = block["probe"].take(
                np.repeat(np.arange(len(block)), [len(matches) for matches in ids])
            )
            return pa.table(
                [probe_ids, np.concatenate(ids), np.concatenate(distances)],
                _NEIGHBOUR_SCHEMA,
            )

        shards = count_buckets(self._vectors, options.shard_rows, "shards")
        blocks = count_buckets(probes, options.block_rows, "blocks")
        grid = materialize_lookup(shards.join(blocks, _REGION_KEYS))
        cogrouped = group_by_cell(self._vectors, "id", "shard", "block").cogroup(
            group_by_cell(probes, "probe", "block", "shard")
        )
        return cogrouped.applyInArrow(
            search_shard, "probe binary, vec_id bigint, score double"
        )

    def search(self, queries: DataFrame, count: int = 10) -> DataFrame:
        """Search as in :func:`find_nearest_neighbours`. ``queries`` must use the indexed table's column names."""
        if count < 1:
            raise RequestError("at least one neighbour must be asked for")
        digest = unhex(md5(col("vector").cast("string")))
        queries = store(
            _filter_valid_vectors(queries, *self._columns).withColumn("probe", digest),
            "queries",
        )
        probes = store(self._with_region(queries.drop("id").distinct()), "probes")
        # Fetch one extra neighbour, because the results may include the query's own id.
        k = count + 1
        home_matches = self._search_regions(
            probes.withColumn("radius", lit(math.inf)), k
        )
        home_matches = store(_select_top_k(home_matches, "probe", k), "nearby")
        radii = home_matches.filter(col("rank") == k).select(
            "probe", col("score").alias("radius")
        )
        bounded_probes = probes.join(radii, "probe", "left").fillna(math.inf, "radius")
        other_matches = self._search_regions(self._further_visits(bounded_probes), k)
        # Materialize both join sides so AQE can split partitions skewed by a probe with many queries.
        nearest = store(
            _select_top_k(
                home_matches.drop("rank").unionByName(other_matches), "probe", k
            ),
            "nearest",
        )
        query_matches = queries.select(col("id").alias("query_id"), "probe").join(
            nearest, "probe"
        )
        return _select_top_k(
            query_matches.filter("vec_id != query_id"), "query_id", count
        )


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 10,
    options: SearchOptions = SearchOptions(),
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return each query's ``count`` nearest vectors as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    ``score`` is the exact distance in double precision, with ties broken by the smaller id. A query never matches its
    own id, and returns fewer rows if there are too few candidates. Rows with a null id are ignored, as are vectors that
    are null, empty or all zero, or that contain a null or non-finite value. Only vectors of equal length are compared.
    Duplicate ids count once, at their smallest distance. Other columns are not read.
    """
    return VectorIndex(vectors, options, vec_id, vector).search(queries, count)
