"""Split-half validation of how stable clusters are across samples."""

from collections import Counter
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyworks.clustering import kmeans
from plyworks.clustering.features import complete_moves
from plyworks.functions.presence import is_non_empty
from plyworks.moves.sampling import in_hash_sample
from plyworks.sources.tables import literal_table


def split_half_stability(moves: DataFrame, k: int = kmeans.MOVE_CLUSTERS) -> DataFrame:
    """Fit one model on each `half` of the games, label all moves with both, and compare labels.

    Returns one row per half and centre. `moves` is the cluster's size and `overlap` is its maximum
    Jaccard similarity with a non-empty cluster of the other model, or null if there is none.
    """
    moves = complete_moves(moves.filter(is_non_empty("game_id")))
    in_first_half = in_hash_sample(F.col("game_id"), 0.5)
    models = [
        kmeans.fit(moves.filter(in_half), k)
        for in_half in (in_first_half, ~in_first_half)
    ]
    for half, model in enumerate(models):
        moves = model.label(moves).withColumnRenamed("cluster_no", f"label_{half}")
    pair_counts = {
        tuple(pair): n
        for *pair, n in moves.groupBy("label_0", "label_1").count().collect()
    }
    sizes = Counter(), Counter()
    for pair, count in pair_counts.items():
        for half, label in enumerate(pair):
            sizes[half][label] += count

    def build_report(half: int) -> DataFrame:
        def jaccard(cluster: int, other: int) -> float:
            intersection = pair_counts.get(
                (other, cluster) if half else (cluster, other), 0
            )
            return intersection / (
                sizes[half][cluster] + sizes[1 - half][other] - intersection
            )

        other_clusters = sizes[1 - half].keys() & models[1 - half].centres.keys()
        metric_rows = [
            (
                cluster,
                sizes[half][cluster],
                max(
                    (jaccard(cluster, other) for other in other_clusters), default=None
                ),
            )
            for cluster in models[half].centres
        ]
        metrics = literal_table(
            spark, metric_rows, "cluster_no long, moves long, overlap double"
        )
        centres = models[half].centres_table(spark).join(metrics, "cluster_no")
        return centres.select(F.lit(half).alias("half"), "*")

    spark = moves.sparkSession
    return reduce(DataFrame.unionByName, map(build_report, (0, 1)))
