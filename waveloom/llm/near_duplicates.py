"""Cluster near-duplicate documents with an exact Jaccard similarity join on their word shingle sets.

1. :mod:`waveloom.llm.join_candidates` finds candidate documents and groups them with their potential matches.
2. Identical shingle sets are deduplicated.
3. :mod:`waveloom.llm.join_groups` joins each group using the skipping index in :mod:`waveloom.llm.set_index`.
4. The join tasks return link counts and spanning forests rather than pairs, and the forests are merged into connected
   components.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col, count, struct, xxhash64

from waveloom.llm.join_candidates import compute_row_signatures
from waveloom.llm.join_groups import link_similar_sets
from waveloom.llm.shards import Shards, store
from waveloom.llm.shingles import JoinOptions
from waveloom.operators.components import connected_components


def _deduplicate_sets(candidates: DataFrame) -> DataFrame:
    """Return one row per shingle set, with its graph ``node``, number of ``copies`` and ``first`` document by id."""
    sort_key = struct(
        col("doc_id").isNull().alias("lacks_id"),
        "doc_id",
        xxhash64("text").alias("tie"),
        "address",
    )
    distinct_sets = candidates.groupBy("digest").agg(
        F.min("address").alias("node"),
        count("*").alias("copies"),
        F.min(sort_key).alias("first"),
        *(
            any_value(name).alias(name)
            for name in ("n_shingles", "leaders", "is_fringe", "text")
        ),
    )
    return store(distinct_sets, "sets")


def _assign_components(shards: Shards, options: JoinOptions) -> DataFrame:
    signatures = compute_row_signatures(shards, options)
    candidates = signatures.filter("digest IS NOT NULL")
    singletons = signatures.filter("digest IS NULL")
    distinct_sets = _deduplicate_sets(candidates)
    forest = link_similar_sets(distinct_sets.drop("digest", "first"), options)
    components = connected_components(forest.selectExpr("node AS a", "root AS b"))
    linked_sets = (
        distinct_sets.join(components, "node", "left")
        .join(forest.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .selectExpr(
            "digest",
            "first",
            "nvl(component, node) AS component",
            "copies - 1 + nvl(links, 0) AS n_links",
        )
    )
    # Materialize both join sides so AQE can split partitions skewed by a large component or duplicate group.
    linked_sets = store(linked_sets, "linked")
    representatives = store(
        linked_sets.groupBy("component").agg(F.min("first").alias("keeper")), "keepers"
    )
    common_cols = "address", "doc_id", "n_shingles"
    clustered = candidates.join(
        linked_sets.join(representatives, "component"), "digest"
    ).selectExpr(
        *common_cols,
        "keeper.doc_id AS component_id",
        "n_links",
        "address = keeper.address AS is_first",
    )
    return clustered.union(
        singletons.selectExpr(
            *common_cols, "doc_id AS component_id", "0L AS n_links", "true AS is_first"
        )
    )


def jaccard_join(
    documents: DataFrame,
    options: JoinOptions = JoinOptions(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``n_links`` and ``is_first`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, ``n_links`` is the number of other rows
    similar to it, and ``is_first`` flags the single row with the smallest id in each component.

    A text shorter than the shingle size forms a single shingle. A text that is null or has no words has no shingles and
    matches nothing. Each row is a separate document: duplicate rows match each other, but a shared id alone is not a
    match. Rows with a null id sort last in their component. Other columns are not read.
    """
    shards = Shards(documents.select(doc_id, text), doc_id, text, options.shard_bytes)
    return _assign_components(shards, options).drop("address")


def drop_near_duplicates(
    documents: DataFrame,
    options: JoinOptions = JoinOptions(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the one row per component that :func:`jaccard_join` flags as ``is_first``, preserving all columns."""
    shards = Shards(documents, doc_id, text, options.shard_bytes)
    duplicates = (
        _assign_components(shards, options).filter("NOT is_first").select("address")
    )
    return shards.restore(shards.rows.join(duplicates, "address", "left_anti"))
