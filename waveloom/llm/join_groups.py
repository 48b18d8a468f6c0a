"""Self-join groups of candidate sets in bounded-size tasks, producing link counts and a spanning forest.

A group too large for one task is split into blocks, and each block pair is joined independently. A large cluster of
near-duplicates would still take quadratic work, so its results are derived in bulk: all sets close enough to the
cluster's centre, its *core*, are pairwise similar and are never compared. Sets on its *fringe*, such as pages that share
a template but have a lot of unique text, are not compared with each other either, because no two can be similar.

Input rows have ``node``, ``copies``, ``n_shingles``, ``is_fringe``, ``text`` and ``leaders`` (primary leader last).
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    element_at,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
)

from waveloom.llm.arrays import lengths_to_offsets, find_run_offsets
from waveloom.llm.columns import iter_text_slices
from waveloom.llm.set_index import SetSimilarityIndex
from waveloom.llm.shards import store
from waveloom.llm.shingles import JoinOptions, shingle_sets
from waveloom.runtime.bounded import materialize_lookup
from waveloom.runtime.evaluation import task_count

# The centre is only an optimization and never affects results, so a sample of about this many members is enough.
_CENTRE_SAMPLE_SIZE = 16

_FOREST_SCHEMA = pa.schema(
    {"node": pa.int64(), "root": pa.int64(), "links": pa.int64()}
)


def _block_fill_fraction(options: JoinOptions) -> Column:
    """Return the fraction of a block's capacity that a set uses."""
    return least(
        lit(1.0),
        greatest(
            col("n_shingles") / options.block_shingles, lit(1 / options.block_sets)
        ),
    )


def is_near_centre(
    shingles: np.ndarray, centre: np.ndarray, threshold: Fraction
) -> bool:
    """Check whether a set is close enough to ``centre`` to be similar to every other set that passes this check.

    The overlap of two sets is at least the centre minus the shingles that either is missing from it. At threshold
    ``t``, that overlap is sufficient if each set satisfies ``missing + t * extra <= (1 - t) * len(centre) / 2``.
    """
    overlap = len(np.intersect1d(shingles, centre, assume_unique=True))
    return 2 * (len(centre) - overlap + threshold * (len(shingles) - overlap)) <= (
        1 - threshold
    ) * len(centre)


def _find_cores(sets: DataFrame, options: JoinOptions) -> DataFrame:
    """Return ``node``, ``copies`` and ``core`` for each set in a core. Centre shingles are chosen by majority vote."""
    shingle_size = options.words
    threshold = options.exact_threshold

    def compute_centre(sample: pa.Table) -> pa.Table:
        shingles, counts = np.unique(
            np.concatenate(shingle_sets(sample["text"], shingle_size)),
            return_counts=True,
        )
        return pa.table(
            {
                "core": sample["core"][:1],
                "centre": [shingles[2 * counts > len(sample)].tobytes()],
            }
        )

    def filter_core_members(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for members in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch["text"])
        ):
            pairs = zip(
                shingle_sets(members["text"], shingle_size),
                members["centre"].to_pylist(),
            )
            is_near = [
                is_near_centre(shingle_set, np.frombuffer(centre, np.uint64), threshold)
                for shingle_set, centre in pairs
            ]
            yield members.select(["node", "copies", "core"]).filter(is_near)

    clustered_df = sets.withColumn("core", element_at("leaders", -1))
    cluster_stats_df = clustered_df.groupBy("core").agg(
        count("*").alias("members"), F.sum(_block_fill_fraction(options)).alias("load")
    )
    sample_df = clustered_df.join(
        materialize_lookup(cluster_stats_df.filter("load > 1")), "core"
    )
    sample_df = sample_df.filter(
        pmod(xxhash64("node"), "members") < _CENTRE_SAMPLE_SIZE
    )
    centres_df = materialize_lookup(
        sample_df.groupBy("core").applyInArrow(
            compute_centre, "core bigint, centre binary"
        )
    )
    return clustered_df.join(centres_df, "core").mapInArrow(
        filter_core_members, "node bigint, copies bigint, core bigint"
    )


def _compute_block_counts(members: DataFrame) -> DataFrame:
    """Return each large group's ``leader``, ``largest_core`` and block counts for core, regular and fringe members."""
    loads_df = members.groupBy("leader", "core", "is_fringe").agg(
        F.sum("load").alias("load")
    )
    largest_core = F.max(when(isnotnull("core"), struct("load", "core"))).over(
        Window.partitionBy("leader")
    )
    in_core = expr("nvl(core = largest_core, false)")
    is_fringe = col("is_fringe")
    conditions = {
        "core_blocks": in_core,
        "fringe_start": ~in_core & ~is_fringe,
        "fringe_blocks": ~in_core & is_fringe,
    }
    block_counts = (
        ceil(F.sum(col("load") * condition.cast("int"))).alias(name)
        for name, condition in conditions.items()
    )
    grouped_loads = loads_df.withColumn("largest_core", largest_core["core"]).groupBy(
        "leader", "largest_core"
    )
    return materialize_lookup(
        grouped_loads.agg(*block_counts, F.sum("load").alias("total")).filter(
            "total > 1"
        )
    )


def _deal_to_cells(sets: DataFrame, options: JoinOptions) -> DataFrame:
    """Assign each set to a ``cell`` for each of its leaders. Small groups share cells.

    In a large group, a set is replicated to one cell per block that its own block is joined with. The largest core uses
    negative block ids and the fringe uses ids from ``fringe_start`` up; core-core and fringe-fringe pairs are skipped.
    ``side`` is 0 for a block's self-join and otherwise distinguishes the two blocks.
    """
    members_df = sets.withColumns(
        {"leader": explode("leaders"), "load": _block_fill_fraction(options)}
    )
    cell_count = math.ceil(members_df.agg(F.sum("load")).first()[0] or 1)
    node_hash = xxhash64("node")
    is_small_group = isnull("fringe_start")
    block_id = (
        when(is_small_group, 0)
        .when(col("core") == col("largest_core"), -1 - pmod(node_hash, "core_blocks"))
        .when(col("is_fringe"), col("fringe_start") + pmod(node_hash, "fringe_blocks"))
        .otherwise(pmod(node_hash, "fringe_start"))
    )
    first_partner = when(is_small_group | (block_id < 0), 0).otherwise(
        -col("core_blocks")
    )
    fringe_partner_count = when(
        block_id < col("fringe_start"), col("fringe_blocks")
    ).otherwise(0)
    last_partner = when(is_small_group, 0).otherwise(
        col("fringe_start") + fringe_partner_count - 1
    )
    pair_hash = xxhash64(
        "leader", least(block_id, "partner"), greatest(block_id, "partner")
    )
    cell_id = when(is_small_group, pmod(pair_hash, lit(cell_count))).otherwise(
        pair_hash
    )
    return (
        members_df.join(_compute_block_counts(members_df), "leader", "left")
        .withColumn(
            "partner",
            explode(
                when(
                    first_partner <= last_partner, sequence(first_partner, last_partner)
                )
            ),
        )
        .select(
            cell_id.alias("cell"),
            "leader",
            signum(block_id - col("partner")).alias("side"),
            *sets.columns
        )
        # Cells are compute-heavy relative to their byte size, so their partitions must not be coalesced by size.
        .repartition(task_count(sets.sparkSession), "cell")
    )


def _join_group(
    members: pa.Table, sets: list[np.ndarray], threshold: Fraction
) -> np.ndarray:
    """Return the node, lowest reachable node and linked document count of each member with links in this group.

    To avoid double counting, a link counts only under its endpoints' lowest common leader, and never within a core.
    """
    leader = members["leader"][0].as_py()
    nodes, sides, copies = (
        members[name].to_numpy() for name in ("node", "side", "copies")
    )
    cores = members["core"].fill_null(-1).to_numpy()
    lower_leaders = [
        [other_leader for other_leader in member_leaders if other_leader < leader]
        for member_leaders in members["leaders"].to_pylist()
    ]
    member_mask_by_leader = defaultdict(lambda: np.zeros(len(nodes), bool))
    for member, member_leaders in enumerate(lower_leaders):
        for other_leader in member_leaders:
            member_mask_by_leader[other_leader][member] = True

    def get_candidate_mask(member: int) -> np.ndarray:
        """Return a mask of the members whose link with ``member``, if any, is counted here and from this endpoint."""
        is_candidate = sides > sides[member] if sides[member] else nodes > nodes[member]
        is_candidate &= (cores < 0) | (cores != cores[member])
        for other_leader in lower_leaders[member]:
            is_candidate &= ~member_mask_by_leader[other_leader]
        return is_candidate

    roots = nodes.copy()
    link_counts = np.zeros(len(nodes), np.int64)
    has_candidates = np.array(
        [get_candidate_mask(member).any() for member in range(len(nodes))]
    )
    if has_candidates.any():
        index = SetSimilarityIndex(
            np.concatenate(sets),
            np.array([len(shingle_set) for shingle_set in sets]),
            threshold,
        )
        for member, is_similar in index.answers(has_candidates):
            matches = np.flatnonzero(is_similar & get_candidate_mask(member))
            link_counts[member] += copies[matches].sum()
            link_counts[matches] += copies[member]
            if (roots[matches] != roots[member]).any():
                roots_to_merge = np.append(roots[matches], roots[member])
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return np.stack([nodes, roots, link_counts])[:, link_counts > 0]


def link_similar_sets(sets: DataFrame, options: JoinOptions) -> DataFrame:
    """Return edges from each linked ``node`` to a ``root`` in its connected component.

    Summing ``links`` over a node's rows gives its number of links to documents in other sets.
    """
    shingle_size = options.words
    threshold = options.exact_threshold

    def join_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("leader")
        group_sizes = np.diff(find_run_offsets(cell["leader"].to_numpy()))
        cell, offsets = (
            cell.filter(np.repeat(group_sizes > 1, group_sizes)),
            lengths_to_offsets(group_sizes[group_sizes > 1]).tolist(),
        )
        if not cell.num_rows:
            return _FOREST_SCHEMA.empty_table()
        shingles = shingle_sets(cell["text"], shingle_size)
        group_results = [
            _join_group(cell[start:end], shingles[start:end], threshold)
            for start, end in zip(offsets, offsets[1:])
        ]
        return pa.table(list(np.hstack(group_results)), _FOREST_SCHEMA)

    cores_df = materialize_lookup(_find_cores(sets, options))
    core_stats_df = materialize_lookup(
        cores_df.groupBy("core").agg(
            F.min("node").alias("root"), F.sum("copies").alias("documents")
        )
    )
    core_links_df = cores_df.join(core_stats_df, "core").selectExpr(
        "node", "root", "documents - copies AS links"
    )
    grouped_cells = _deal_to_cells(
        sets.join(cores_df.drop("copies"), "node", "left"), options
    ).groupBy("cell")
    return store(
        grouped_cells.applyInArrow(
            join_cell, "node bigint, root bigint, links bigint"
        ).union(core_links_df),
        "forest",
    )
