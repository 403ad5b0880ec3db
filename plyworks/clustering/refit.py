"""Warm-start k-means that updates a saved model while preserving its cluster numbers.

Spark ML does not accept initial centres, so each iteration is implemented as one aggregation.
Ratings, evaluations and seconds are discrete, so a large table contains many duplicate points.
These are pre-aggregated into counts, and the iterations scan only the distinct points.
"""

import math
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyworks.clustering.kmeans import MAX_ITERATIONS, centre_shift, cluster_totals
from plyworks.clustering.model import ClusterModel
from plyworks.operators.lineage import materialized
from plyworks.sources.tables import literal_table


def refit(
    df: DataFrame,
    model: ClusterModel,
    tolerance: float = 1e-4,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Run k-means from a model's centres until no centre shifts by more than `tolerance`.

    Features must be finite. Returns the final centres, with the number of `moves` assigned to each
    in the last iteration and the iteration count as `rounds`. Use `ClusterModel.from_tables` to
    build a model from the result.
    """
    clusters, iterations, shift = [], 0, math.inf
    with materialized(df.groupBy(*model.scaling.bounds).count()) as points:
        while shift > tolerance and iterations < max_iterations:
            clusters = (
                cluster_totals(points, model, F.col("count")).drop("cost").collect()
            )
            shift = max(
                (centre_shift(model, cluster) for cluster in clusters), default=0.0
            )
            means = {
                cluster["cluster_no"]: tuple(cluster["mean"]) for cluster in clusters
            }
            model = replace(model, centres={**model.centres, **means})
            iterations += 1

    spark = df.sparkSession
    sizes = [(cluster["cluster_no"], cluster["size"]) for cluster in clusters]
    return (
        model.centres_table(spark)
        .join(
            literal_table(spark, sizes, "cluster_no long, moves long"),
            "cluster_no",
            "left",
        )
        .fillna(0, ["moves"])
        .withColumn("rounds", F.lit(iterations))
    )
