"""Plot data for cluster charts, independent of any plotting library."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plyworks.clustering.features import (
    MOVE_KEY,
    SCALED_FEATURES,
    complete_moves,
    scaled_name,
)
from plyworks.clustering.model import ClusterModel
from plyworks.functions.numbers import floor_div
from plyworks.operators.groups import with_overall_share
from plyworks.sources import schemas
from plyworks.sources.tables import write_table

# The 2D projections to plot, as (x feature, y feature).
FEATURE_PAIRS = (
    ("eval", "white_elo"),
    ("eval", "thinking_s"),
    ("thinking_s", "white_elo"),
)

# Density grid cell width per feature, in unscaled units.
CELL_WIDTHS = {"white_elo": 50, "eval": 0.5, "thinking_s": 5}

# Positive and negative outliers compress nearly all scaled thinking times into this range.
PLOTTED_THINKING_RANGE = (0.45, 0.55)


def _explode_feature_pairs(
    coordinate: Callable[[str], Column], x_name: str, y_name: str
) -> Column:
    """Generate one row per feature pair, with both feature names and coordinates."""
    pair_structs = (
        F.struct(
            F.lit(x_feature).alias("x_feature"),
            F.lit(y_feature).alias("y_feature"),
            coordinate(x_feature).alias(x_name),
            coordinate(y_feature).alias(y_name),
        )
        for x_feature, y_feature in FEATURE_PAIRS
    )
    return F.inline(F.array(*pair_structs))


def labelled_points(moves: DataFrame, model: ClusterModel) -> DataFrame:
    """Return the key, scaled features (as floats) and cluster of each complete move."""
    features = (F.col(name).cast("float") for name in SCALED_FEATURES)
    return model.label(complete_moves(moves)).select(*MOVE_KEY, *features, "cluster_no")


def project_clusters(points: DataFrame, centres: DataFrame) -> DataFrame:
    """Project the centres and their member points onto each feature pair."""
    projection = _explode_feature_pairs(
        lambda feature: F.col(scaled_name(feature)), "x", "y"
    )

    def project(df: DataFrame, kind: str) -> DataFrame:
        return df.select(F.lit(kind).alias("kind"), "cluster_no", projection)

    members = points.join(centres, "cluster_no", "left_semi")
    return project(members, "point").unionByName(project(centres, "centre"))


def write_cluster_members(
    points: DataFrame, centres: DataFrame, output_dir: str
) -> DataFrame:
    """Write the points of known clusters, partitioned by cluster_no for single-cluster reads."""
    members = points.join(centres, "cluster_no", "left_semi")
    return write_table(
        members.hint("rebalance", "cluster_no"), output_dir, "cluster_no"
    )


def read_cluster_members(
    spark: SparkSession, members_dir: str, cluster_no: int
) -> DataFrame:
    """Read one cluster from the output of `write_cluster_members`, using partition pruning."""
    members = spark.read.schema(schemas.CENTRES).parquet(members_dir)
    return members.filter(F.col("cluster_no") == cluster_no)


def summarize_cluster_members(members: DataFrame, centres: DataFrame) -> DataFrame:
    """Return each cluster's size, count in the plotted range and mean, including empty clusters."""
    in_plotted_range = F.col("scaled_thinking_s").between(*PLOTTED_THINKING_RANGE)
    cluster_stats = members.groupBy("cluster_no").agg(
        F.count("*").alias("members"),
        F.count_if(in_plotted_range).alias("members_in_view"),
        *(F.avg(name).alias(f"mean_{name}") for name in SCALED_FEATURES),
    )
    summary = centres.select("cluster_no").join(cluster_stats, "cluster_no", "left")
    return summary.fillna(0, ["members", "members_in_view"])


def density_grid(moves: DataFrame) -> DataFrame:
    """Build a 2D histogram of all complete moves per feature pair, so plots need no sampling."""
    cells = (
        floor_div(F.col(name), width).alias(name) for name, width in CELL_WIDTHS.items()
    )
    cell_counts = complete_moves(moves).groupBy(*cells).agg(F.count("*").alias("moves"))
    return (
        with_overall_share(cell_counts, "moves")
        .select(_explode_feature_pairs(F.col, "x_cell", "y_cell"), "moves", "share")
        .groupBy("x_feature", "y_feature", "x_cell", "y_cell")
        .agg(F.sum("moves").alias("moves"), F.sum("share").alias("share"))
    )
