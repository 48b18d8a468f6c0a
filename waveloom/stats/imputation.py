"""Multiple imputation by chained equations (van Buuren and Groothuis-Oudshoorn, 2011), and Rubin's rules.

Each variable is regressed on all the others, the wave, and the person's response in a nearby wave. A sweep is one
pass over the panel for all variables and imputations: tasks redraw the missing values in their rows and sum the
cross-products used to fit the next models. Imputed rows are not persisted between sweeps. Draws are derived from
hashes of the row keys, so each task can replay the chain for its rows and task retries are deterministic.

Numeric variables are modelled as normal scores and back-transformed through their empirical distribution, which
preserves skew, heaping and tails. Categories are drawn from linear probability models. Each imputation weights
households with its own Bayesian bootstrap, so between-imputation variance also reflects model uncertainty.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import replace

import numpy as np
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    covar_samp,
    first,
    floor,
    get,
    inline,
    isnan,
    last,
    lit,
    log,
    max_by,
    posexplode,
    signum,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType

from waveloom.functions.keys import household_of_key
from waveloom.operators.joins import PANEL_KEYS
from waveloom.runtime.bounded import collect_metadata
from waveloom.runtime.evaluation import small_tasks, task_count
from waveloom.runtime.storage import stage
from waveloom.stats import chain as task_code
from waveloom.stats.chain import (
    PASSTHROUGH_COLUMNS,
    ImputationChain,
    VariableScale,
    Variable,
)
from waveloom.stats.regression import collect_categories

cloudpickle.register_pickle_by_value(task_code)

# Relative width of the bins used to group similar numeric values.
_RESOLUTION = 0.002


def _build_chain_inputs(
    panel_df: DataFrame,
    participation: Mapping[str, Column],
    categorical: Sequence[str],
    seed: int,
) -> DataFrame:
    """Precompute the per-row inputs of an :class:`ImputationChain`, so each sweep only has to scan them.

    Each variable is cast to string or double and paired with a nearby-wave response and a participation flag.
    """
    person_window = Window.partitionBy("hhidpn").orderBy("wave")
    preceding = person_window.rowsBetween(Window.unboundedPreceding, -1)
    following = person_window.rowsBetween(1, Window.unboundedFollowing)
    response_cols, nearby_cols = [], []
    for name, is_participant in participation.items():
        response_cols.append(
            col(name).cast("string" if name in categorical else "double").alias(name)
        )
        response_cols.append(
            coalesce(is_participant, lit(False)).alias(f"_took_part_{name}")
        )
        before = last(name, ignorenulls=True).over(preceding)
        after = first(name, ignorenulls=True).over(following)
        nearby_cols.append(coalesce(before, after).alias(f"_nearby_{name}"))
    # Sweeps are compute-heavy relative to their input size, so these partitions must not be coalesced by size.
    partitioned_df = panel_df.select(*PANEL_KEYS, *response_cols).repartition(
        task_count(panel_df.sparkSession), "hhidpn"
    )
    return partitioned_df.select(
        "*",
        *nearby_cols,
        xxhash64(lit(seed), *PANEL_KEYS).alias("_row_hash"),
        xxhash64(lit(seed), household_of_key(col("hhidpn"))).alias("_household_hash"),
    )


def _amount_scales(df: DataFrame, names: Sequence[str]) -> dict[str, VariableScale]:
    """Compute the empirical distribution of each numeric variable over all rows.

    Values are binned on a log scale, so the tails have the same relative precision as the centre at any row count.
    Each bin's minimum and maximum are counted once, and its remaining observations are assigned to its mode.
    """
    long_df = df.select(
        posexplode(array(*(col(name).cast("double") for name in names)))
    ).toDF("place", "amount")
    bin_keys = signum("amount"), floor(log(F.abs("amount")) / _RESOLUTION)
    mode_expr = max_by("amount", struct("count", xxhash64("amount")))
    counts_df = long_df.dropna().groupBy("place", "amount").count()
    bins_df = counts_df.groupBy("place", *bin_keys).agg(
        F.min("amount"), mode_expr, F.max("amount"), F.sum("count")
    )
    histograms: dict[str, Counter[float]] = defaultdict(Counter)
    for i, _, _, minimum, mode, maximum, count in collect_metadata(
        bins_df, "bands of amounts"
    ):
        for value, frequency in ((minimum, 1), (maximum, 1), (mode, count - 2)):
            histograms[names[i]][value] += frequency

    def build_scale(counts: Counter[float]) -> VariableScale:
        levels, frequencies = np.array(sorted(counts.items())).T
        return VariableScale(
            levels, np.append(0, frequencies.cumsum()) / frequencies.sum()
        )

    return {name: build_scale(counts) for name, counts in histograms.items()}


def _describe_variables(
    df: DataFrame, names: Sequence[str], categorical: Sequence[str]
) -> list[Variable]:
    """Return each variable's waves and scale. Variables with no observed values cannot be modelled and are skipped."""
    categories = collect_categories(df, categorical)
    numeric = [name for name in names if name not in categorical]
    scales = {
        name: VariableScale(np.arange(len(codes), dtype=float))
        for name, codes in categories.items()
        if codes
    }
    scales |= _amount_scales(df, numeric) if numeric else {}
    wave_counts = collect_metadata(
        df.dropna(subset="wave").groupBy("wave").agg(array(*map(F.count, names))),
        "waves",
    )
    waves = {
        name: [wave for wave, counts in wave_counts if counts[i]]
        for i, name in enumerate(names)
    }
    return [
        Variable(name, waves[name], categories.get(name, []), scales[name])
        for name in names
        if name in scales
    ]


def _decode_imputed_value(
    variable: Variable, value: Column, data_type: DataType
) -> Column:
    """Map a category index back to its original value. Numeric values are returned unchanged."""
    return (
        get(lit(variable.categories).cast(ArrayType(data_type)), value)
        if variable.categories
        else value
    )


def _run_sweep(chain: ImputationChain, df: DataFrame) -> ImputationChain:
    """Fit models to the chain's current imputations and return a new chain with that sweep appended."""
    sums_df = (
        df.mapInArrow(
            chain.cross_products,
            "imputation bigint, number bigint, products array<double>",
        )
        .groupBy("imputation", "number")
        .agg(Summarizer.sum(array_to_vector("products")))
    )
    scales = [variable.scale for variable in chain.variables]
    models = {
        (imputation, i): scales[i].fit(
            total.toArray().reshape(math.isqrt(len(total)), -1)
        )
        for imputation, i, total in collect_metadata(sums_df, "imputation models")
    }
    return replace(chain, sweeps=(*chain.sweeps, models))


def impute(
    panel_df: DataFrame,
    participation: Mapping[str, Column],
    categorical: Sequence[str] = (),
    imputations: int = 5,
    sweeps: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Run multiple imputation on a panel with one row per person and wave.

    ``participation`` maps each variable to a predicate selecting the rows in its survey. Values are imputed only in
    those rows, and only in waves with at least one response, so questions that were never asked stay null. Observed
    values are never changed. Returns ``imputation`` (1-based), the keys, the variables, and ``imputed``, a
    comma-separated list of the variables imputed in that row.
    """
    with small_tasks(panel_df.sparkSession):
        staged_df = stage(
            _build_chain_inputs(panel_df, participation, categorical, seed),
            "imputation",
        )
        chain = ImputationChain(
            _describe_variables(staged_df, list(participation), categorical),
            imputations,
        )
        arrays = (
            array(*names).alias(array_col) for array_col, names in chain.packed.items()
        )
        packed_df = staged_df.select(
            *PASSTHROUGH_COLUMNS, "_row_hash", "_household_hash", *arrays
        )
        for _ in range(sweeps):
            chain = _run_sweep(chain, packed_df.drop("hhidpn"))

    types = {
        name: field.dataType
        for name, field in zip(participation, panel_df.select(*participation).schema)
    }
    schema = [
        packed_df.select(*PASSTHROUGH_COLUMNS).schema.toDDL(),
        "imputed string, imputation int",
    ]
    output_cols = dict.fromkeys(participation, lit(None))
    for i, variable in enumerate(chain.variables):
        schema.append(f"drawn_{i} {'int' if variable.categories else 'double'}")
        output_cols[variable.name] = _decode_imputed_value(
            variable, col(f"drawn_{i}"), types[variable.name]
        )
    return packed_df.mapInArrow(chain.completed_rows, ", ".join(schema)).select(
        "imputation",
        *PANEL_KEYS,
        *(value.cast(types[name]).alias(name) for name, value in output_cols.items()),
        "imputed",
    )


def pool_means(imputed_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Pool the per-wave mean of each ``variable`` across the imputations from :func:`impute` using Rubin's rules.

    ``std_error`` combines the between- and within-imputation variances, the latter with households as the sampling
    units. ``missing_share`` is the fraction of the variance attributable to non-response.
    """
    group_cols = ["wave", "variable", "imputation"]

    def sum_and_count(name: str) -> Column:
        value = when(~isnan(name), col(name))
        total = F.sum(value).cast("double").alias("total")
        count = F.count(value).alias("people")
        return struct(lit(name).alias("variable"), total, count)

    # Unpivot after aggregating, so the shuffle moves one row for all variables instead of one per variable.
    households_df = (
        imputed_df.dropna(subset=["imputation", *PANEL_KEYS])
        .groupBy(household_of_key(col("hhidpn")), "wave", "imputation")
        .agg(array(*map(sum_and_count, names)).alias("sums"))
        .select("wave", "imputation", inline("sums"))
        .filter(col("people") > 0)
    )
    mean = F.sum("total") / F.sum("people")
    residual_var = (
        var_samp("total")
        - 2 * mean * covar_samp("total", "people")
        + mean**2 * var_samp("people")
    )
    estimates_df = households_df.groupBy(group_cols).agg(
        F.sum("people").alias("people"),
        mean.alias("mean"),
        (F.count("*") * F.abs(residual_var) / F.sum("people") ** 2).alias("variance"),
    )
    between_var = (1 + 1 / F.count("*")) * var_samp("mean")
    total_var = avg("variance") + between_var
    return estimates_df.groupBy("wave", "variable").agg(
        F.max("people").alias("people"),
        avg("mean").alias("mean"),
        sqrt(total_var).alias("std_error"),
        try_divide(between_var, total_var).alias("missing_share"),
    )
