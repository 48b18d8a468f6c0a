"""Segment rows by running k-means clustering on their share columns."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_min, array_position, col, lit, var_pop

from waveloom.runtime.concurrency import map_concurrently
from waveloom.runtime.storage import stage

_RESTARTS = 4
_MAX_ITERATIONS = 30

# A run converges when no centroid moves by more than this fraction of the square root of the total variance.
_TOLERANCE = 0.005


def with_segment(
    df: DataFrame, share_cols: Sequence[str], k: int, seed: int = 0
) -> DataFrame:
    """Add a zero-based ``segment`` label from the lowest-cost of several k-means runs on ``share_cols``.

    Each run is fitted on all rows. There are fewer than ``k`` segments only if there are fewer distinct rows.
    """
    df = stage(df, "shares")
    variance = df.agg(sum(map(var_pop, share_cols))).first()[0]
    if not variance or k < 2:
        return df.withColumn("segment", lit(0))
    features_df = df.select(array_to_vector(array(*share_cols)).alias("features"))

    def fit(restart: int) -> tuple[float, list[list[float]]]:
        tolerance = _TOLERANCE * math.sqrt(variance)
        model = KMeans(
            k=k, seed=seed * _RESTARTS + restart, maxIter=_MAX_ITERATIONS, tol=tolerance
        ).fit(features_df)
        return model.summary.trainingCost, sorted(
            centroid.tolist() for centroid in model.clusterCenters()
        )

    _, centroids = min(map_concurrently(df.sparkSession, fit, range(_RESTARTS)))
    distances = array(
        *(
            sum((col(c) - x) ** 2 for c, x in zip(share_cols, centroid))
            for centroid in centroids
        )
    )
    return df.withColumn(
        "segment", (array_position(distances, array_min(distances)) - 1).cast("int")
    )
