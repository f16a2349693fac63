"""Segment buyers by recency, frequency and monetary value (RFM) using k-means.

Each buyer has three standardised features. Spark first bins buyers into the cells of a fine grid,
whose size depends on the range of the values rather than the number of buyers. K-means then
iterates over the weighted cells instead of over all buyers, and always starts from the same
cells in the same order, so the result does not depend on how the input is partitioned.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import safe_log1p
from tillbook.sources.scratch import materialize

_MEASURES = ("recency_days", "order_rows", "spend")
_CELLS_PER_STDDEV = 10


def segment_buyers(
    buyers: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Add a ``segment`` column, with segments numbered in descending order of spend."""
    features = _standardize(buyers, [safe_log1p(F.col(name)) for name in _MEASURES])
    cell = [
        F.round(value * _CELLS_PER_STDDEV) / _CELLS_PER_STDDEV for value in features
    ]
    grid = buyers.groupBy(F.array(*cell).alias("cell")).count()
    grid = materialize(grid.repartition(1).sortWithinPartitions("cell"), "grid")

    centres = [row.cell for row in grid.take(num_segments + 1)] or [
        [0.0] * len(_MEASURES)
    ]
    if len(centres) > num_segments:
        k_means = KMeans(
            k=num_segments, seed=seed, weightCol="count", maxIter=50, tol=0.005
        )
        model = k_means.fit(grid.withColumn("features", array_to_vector(F.col("cell"))))
        centres = [centre.tolist() for centre in model.clusterCenters()]
    centres.sort(key=lambda centre: centre[::-1], reverse=True)
    distances = F.array(
        *[
            sum((value - coord) ** 2 for value, coord in zip(features, centre))
            for centre in centres
        ]
    )
    return buyers.withColumn(
        "segment", F.array_position(distances, F.array_min(distances))
    )


def _standardize(df: DataFrame, values: list[Column]) -> list[Column]:
    """Scale each column to mean 0 and variance 1; constant columns become 0.

    The moments are rounded, since their last digits depend on the order of summation.
    """
    moments = [
        F.array(F.round(F.avg(value), 8), F.round(F.stddev_pop(value), 8))
        for value in values
    ]
    return [
        (value - mean) / stddev if stddev else F.lit(0.0)
        for value, (mean, stddev) in zip(values, df.agg(*moments).first())
    ]
