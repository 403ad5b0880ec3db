"""Cluster diagnostics: profiles, transitions, silhouette scores and label audits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyworks.clustering.features import complete_moves
from plyworks.clustering.model import ClusterModel
from plyworks.functions.chess import COLORS, has_won
from plyworks.functions.presence import is_non_empty, all_not_null
from plyworks.operators.distributions import distribution
from plyworks.operators.groups import share_within
from plyworks.operators.sequences import adjacent_values


def cluster_profiles(moves: DataFrame, model: ClusterModel) -> DataFrame:
    """Return the size, feature statistics and mover win rate of each cluster, including empty ones.

    Grouping sets aggregate each cluster by thinking time and by game in a single pass.
    """
    labelled = model.label(complete_moves(moves))
    sum_exprs = {
        "ratings": F.col("white_elo"),
        "evals": F.col("eval"),
        "with_mover": F.col("color").isin(*COLORS).cast("int"),
        "won": has_won(F.col("result"), F.col("color")).cast("int"),
    }
    grouping_sets = [("cluster_no", "thinking_s"), ("cluster_no", "game_id")]
    totals = labelled.groupingSets(
        grouping_sets, "cluster_no", "thinking_s", "game_id"
    ).agg(
        F.count("*").alias("moves"),
        *(F.sum(expr).alias(name) for name, expr in sum_exprs.items())
    )
    extra_sums = {
        name: F.when(all_not_null("thinking_s"), F.col(name)) for name in sum_exprs
    }
    extra_sums["games"] = is_non_empty("game_id").cast("int")
    profiles = distribution(
        totals, ["cluster_no"], "thinking_s", [50], extra_sums, F.col("moves")
    )
    return (
        model.centres_table(moves.sparkSession)
        .join(profiles, "cluster_no", "left")
        .fillna(0, ["n", "games"])
        .select(
            "cluster_no",
            F.col("n").alias("moves"),
            "games",
            F.try_divide("ratings", "n").alias("mean_white_elo"),
            F.try_divide("evals", "n").alias("mean_eval"),
            F.col("mean").alias("mean_thinking_s"),
            F.col("p50").alias("median_thinking_s"),
            F.try_divide("won", "with_mover").alias("mover_win_rate"),
        )
    )


def cluster_transitions(moves: DataFrame, model: ClusterModel) -> DataFrame:
    """Compute cluster transition counts and probabilities over each player's consecutive moves."""
    keyed_moves = moves.filter(all_not_null("move_number")).filter(
        is_non_empty("game_id") & F.col("color").isin(*COLORS)
    )
    labelled = model.label(complete_moves(keyed_moves))
    return (
        adjacent_values(labelled, ["game_id", "color"], "move_number", "cluster_no")
        .groupBy(
            F.col("before").alias("from_cluster"), F.col("after").alias("to_cluster")
        )
        .agg(F.count("*").alias("transitions"))
        .withColumn("probability", share_within("transitions", "from_cluster"))
    )


def cluster_silhouette(moves: DataFrame, model: ClusterModel) -> DataFrame:
    """Compute the mean silhouette score of each non-empty cluster, using squared distances.

    A point's mean squared distance to the members of a cluster equals its squared distance to their
    mean plus their variance, so two passes give the exact score without pairwise comparisons.
    """
    labelled = model.label(complete_moves(moves))
    scaled_cols = model.scaling.columns
    cluster_stats = (
        labelled.groupBy("cluster_no")
        .agg(
            F.count("*").alias("size"),
            F.array(*map(F.avg, scaled_cols)).alias("mean"),
            sum(map(F.var_pop, scaled_cols)).alias("variance"),
        )
        .collect()
    )

    distances = F.array(
        *(model.squared_distance(c["mean"]) + c["variance"] for c in cluster_stats)
    )
    null_double = F.lit(None).cast("double")
    intra_dists = [null_double]
    inter_dists = [null_double]
    for index, cluster in enumerate(cluster_stats):
        is_member = F.col("cluster_no") == cluster["cluster_no"]
        size = cluster["size"]
        inter_dists.append(F.when(~is_member, F.get("to_each", index)))
        if size > 1:
            intra_dists.append(
                F.when(is_member, F.get("to_each", index) * (size / (size - 1)))
            )

    # In a singleton cluster, a falls back to b, which gives a silhouette score of 0.
    a, b = F.coalesce("a", "b"), F.col("b")
    return (
        labelled.withColumn("to_each", distances)
        .withColumns(
            {"a": F.coalesce(*intra_dists), "b": F.array_min(F.array(*inter_dists))}
        )
        .groupBy("cluster_no")
        .agg(
            F.count("*").alias("moves"),
            F.avg(F.try_divide(b - a, F.greatest(a, b))).alias("mean_silhouette"),
        )
    )


def label_audit(points: DataFrame, model: ClusterModel) -> DataFrame:
    """Compare the stored label of each scaled point with its nearest centroid.

    Returns one row per centroid, in scaled and original units, counting its nearest `points` whose
    stored label matches it (`confirmed`), belongs to another centroid (`mislabelled`), or is null
    or unknown (`unlabelled`).
    """
    stored_label = F.col("stored")
    scaled_cols = model.scaling.columns
    valid_points = points.filter(all_not_null(*scaled_cols)).withColumnRenamed(
        "cluster_no", "stored"
    )
    is_known_label = F.coalesce(stored_label.isin(*model.centres), F.lit(False))
    counts = {
        "points": F.count("*"),
        "confirmed": F.count_if(stored_label == F.col("cluster_no")),
        "mislabelled": F.count_if(
            is_known_label & (stored_label != F.col("cluster_no"))
        ),
        "unlabelled": F.count_if(~is_known_label),
    }
    by_cluster = model.label_scaled(valid_points).groupBy("cluster_no")
    return (
        model.scaling.invert(model.centres_table(points.sparkSession))
        .join(
            by_cluster.agg(*(n.alias(name) for name, n in counts.items())),
            "cluster_no",
            "left",
        )
        .fillna(0, list(counts))
    )
