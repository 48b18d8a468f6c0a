"""Mix sources to target weights using only DataFrame operations.

Each source is first repeated for as many full epochs as fit in its target. The remainder is filled by weighted sampling
without replacement (Efraimidis and Spirakis, 2006): each document gets an exponential sampling key divided by its
quality, and documents are selected in key order until their cumulative size reaches the remainder.

Planning the mix shuffles only sizes and keys. All running totals are computed over ordered slices, so neither a large
source nor a large number of sources is processed by a single task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    nanvl,
    octet_length,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from waveloom.errors import RequestError
from waveloom.llm.columns import (
    make_temp_column_name,
    with_struct_fields,
    extract_words,
)
from waveloom.operators.ranking import with_running_totals
from waveloom.runtime.bounded import materialize_lookup
from waveloom.runtime.storage import stage

Weights = Mapping[str | None, float] | Sequence[float]

_MIN_QUALITY = 1e-6


def compute_text_metrics(
    doc_id: str = "doc_id", text: str = "text", source: str = "source"
) -> Column:
    """Build the per-document struct used for mixing: ``source``, ``size``, ``quality`` and an ``identity`` hash.

    Size is the word count. Quality is 1 for plain prose and halves for every 3% of bytes that are symbols.
    """
    content = coalesce(col(text), lit(""))
    symbol_ratio = regexp_count(content, lit("[#*$%&|<>!]")) / greatest(
        octet_length(content), lit(1)
    )
    return struct(
        col(source).cast("string").alias("source"),
        F.size(extract_words(content)).alias("size"),
        F.pow(0.5, symbol_ratio / 0.03).alias("quality"),
        xxhash64(doc_id, content).alias("identity"),
    )


def _assign_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = [
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    flagged = sources.withColumn("is_unnamed", col("source").isNull())
    ranked = with_running_totals(
        flagged, [], ["is_unnamed", "source"], {"sources": lit(1)}
    )
    weight = lit([float(weight) for weight in weights])[
        (col("running_sources") - 1) % len(weights)
    ]
    return ranked.select(*sources.columns, weight.alias("weight"))


def compute_source_targets(
    sources: DataFrame, weights: Weights, budget: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``target``: its weighted share of the budget, capped at ``max_epochs * source_size``.

    Redistributing the excess until no target exceeds its cap converges to a single allocation per unit of weight.
    Sources reach their caps in order of cap-to-weight ratio. Treating each prefix of that order as capped gives a
    candidate allocation, and the largest candidate is the solution.
    """
    weighted = stage(
        _assign_source_weights(sources, weights).withColumn(
            "cap", col("source_size") * float(max_epochs)
        ),
        "sources",
    )
    total_budget = budget * (weighted.agg(F.sum("source_size")).first()[0] or 0)
    active = weighted.filter("weight > 0").withColumn(
        "room", col("cap") / col("weight")
    )
    totals = with_running_totals(
        active, [], ["room", "source"], {"cap": col("cap"), "weight": col("weight")}
    )
    remaining = total_budget - (col("running_cap") - col("cap"))
    per_weight = totals.agg(
        F.max(remaining / (col("total_weight") - col("running_weight") + col("weight")))
    )
    target = least("cap", col("weight") * (per_weight.first()[0] or 0.0))
    return weighted.select("source", "source_size", target.alias("target"))


def _build_sampling_plan(
    sizes_by_key: DataFrame, weights: Weights, budget: float, max_epochs: float
) -> DataFrame:
    """Compute each source's size, target, full ``epochs`` and ``last_key``, the largest key that gets an extra copy."""
    sources = sizes_by_key.groupBy("source").agg(F.sum("size").alias("source_size"))
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    targets = compute_source_targets(sources, weights, budget, max_epochs).withColumn(
        "epochs", epochs
    )
    # Wrap the join key in a struct to make the join null-safe.
    targets = targets.withColumn("source", struct("source"))

    totals = with_running_totals(
        sizes_by_key, ["source"], ["key"], {"size": col("size")}
    )
    remainder = col("target") - col("epochs") * col("source_size")
    last_keys = (
        totals.withColumn("source", struct("source"))
        .join(materialize_lookup(targets), "source")
        .filter(col("running_size") - col("size") / 2 < remainder)
        .groupBy("source")
        .agg(F.max("key").alias("last_key"))
    )
    return targets.join(last_keys, "source", "left")


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 2,
    measures: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, the source's ``target``, the row's ``copies`` and their total size, ``taken``.

    The total budget is ``budget`` times the corpus size. ``weights`` is either a mapping from source to weight, with
    omitted sources weighted 0, or a list assigned cyclically to the sources in code point order, nulls last. Each
    target is capped at ``max_epochs`` times the source size and is met to within half a document. ``measures`` defaults
    to :func:`compute_text_metrics`; pass a struct with the same fields to mix by token count or a learned quality score.

    All input rows are returned. A row's random draw depends only on ``seed`` and its identity, so reruns are
    deterministic and duplicate rows are sampled together as one document. Null is treated as a regular source. A null
    text or size counts as 0 words, and rows with a null, NaN or non-positive quality are sampled last. Existing columns
    with the same names as the outputs are overwritten.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, budget, max_epochs) < 0:
        raise RequestError(
            "a mix needs weights, and no weight, budget or number of epochs may be negative"
        )
    metrics_col = make_temp_column_name()
    plan_col = make_temp_column_name()
    metrics = col(metrics_col)
    plan = col(plan_col)
    with_metrics = with_struct_fields(
        documents,
        struct(
            (compute_text_metrics() if measures is None else measures).alias(
                metrics_col
            )
        ),
    )
    size = coalesce(metrics["size"].cast("bigint"), lit(0))
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), metrics["identity"]), 12) + 0.5
    ) / float(1 << 52)
    key = -log(uniform) / greatest(
        nanvl(metrics["quality"], lit(0.0)), lit(_MIN_QUALITY)
    )

    sizes_by_key = with_metrics.groupBy(
        metrics["source"].alias("source"), key.alias("key")
    ).agg(F.sum(size).alias("size"))
    plans = materialize_lookup(
        _build_sampling_plan(
            stage(sizes_by_key, "draws"), weights, budget, max_epochs
        ).select(struct("*").alias(plan_col))
    )
    copies = plan["epochs"] + when(key <= plan["last_key"], 1).otherwise(0)
    output_columns = {
        "size": size,
        "source_size": plan["source_size"],
        "target": plan["target"],
        "copies": copies,
        "taken": copies * size,
    }
    joined = with_metrics.join(
        plans, metrics["source"].eqNullSafe(plan["source"]["source"])
    )
    return (
        joined.drop(*output_columns)
        .withColumns(output_columns)
        .drop(metrics_col, plan_col)
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Build the mixed dataset by repeating each row from :func:`mix_sources` ``copies`` times."""
    copy_col = make_temp_column_name()
    return mixed.withColumn(
        copy_col, explode(array_repeat(lit(0), col("copies").cast("int")))
    ).drop(copy_col)
