"""Graph-based player metrics computed from game results, independent of server ratings.

Games are pre-aggregated per player pair, so repeated games between a pair add no extra edges.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyworks.functions.chess import DRAW
from plyworks.functions.presence import is_non_empty
from plyworks.operators.components import connected_components
from plyworks.operators.graphs import Graph
from plyworks.operators.lineage import as_lookup, materialize
from plyworks.players.sides import distinct_finished_games, named_sides, with_pair


def pairings(games: DataFrame, *period_cols: str) -> DataFrame:
    """Aggregate `games` and the player's `points` per player and opponent, in both directions."""
    pairs = (
        with_pair(games)
        .groupBy("player_a", "player_b", *period_cols)
        .agg(F.count("*").alias("games"), F.sum("a_score").alias("a_points"))
    )
    a_points = F.col("a_points")
    stack_cols = (
        "player_a",
        "player_b",
        a_points,
        "player_b",
        "player_a",
        F.col("games") - a_points,
    )
    both_directions = F.stack(F.lit(2), *stack_cols).alias(
        "player", "opponent", "points"
    )
    return pairs.select(both_directions, "games", *period_cols)


def _build_result_graph(games: DataFrame, initial_value: float) -> Graph:
    edges = pairings(games).withColumnsRenamed({"player": "node", "opponent": "other"})
    return Graph(edges, initial_value, games=F.sum("games"), points=F.sum("points"))


def win_graph_rank(
    headers: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Run PageRank over decisive games, with edges directed from loser to winner.

    Edges are weighted by the number of games lost. Unbeaten players are dangling nodes whose score
    is redistributed uniformly, so the scores always sum to 1.
    """
    other_losses = F.col("other_games") - F.col("other_points")
    edge_weight = F.coalesce(F.try_divide("points", other_losses), F.lit(0.0))
    incoming_score = F.sum(F.col("other_value") * edge_weight)

    # A node's value is its incoming score. Mass not propagated along edges is spread uniformly.
    with _build_result_graph(
        distinct_finished_games(headers.filter(F.col("result") != DRAW)), 0.0
    ) as graph:
        propagated_mass = 0.0

        def score() -> Column:
            return damping * F.col("value") + (1 - damping * propagated_mass) / max(
                graph.node_count, 1
            )

        for _ in range(iterations):
            propagated_mass = graph.update(graph.links(score()), incoming_score)

    return graph.nodes().select(
        F.col("node").alias("player"),
        F.col("points").cast("long").alias("wins"),
        (F.col("games") - F.col("points")).cast("long").alias("losses"),
        score().alias("score"),
    )


def player_strength(headers: DataFrame, iterations: int = 20) -> DataFrame:
    """Fit Bradley-Terry strengths on the Elo scale by minorisation-maximisation (Hunter, 2004).

    A prior of one virtual win and one virtual loss against a 1500-rated opponent keeps the
    estimate finite for players with no wins or no losses.
    """
    strength = F.col("own_value")
    weighted_games = F.sum(F.col("games") / (strength + F.col("other_value")))
    next_strength = (F.sum("points") + 1) / (2 / (F.max(strength) + 1) + weighted_games)
    with _build_result_graph(distinct_finished_games(headers), 1.0) as graph:
        for _ in range(iterations):
            graph.update(graph.links(both_ends=True), next_strength)

    rating = (1500 + 400 * F.log10("value")).alias("rating")
    return graph.nodes().select(
        F.col("node").alias("player"), "games", "points", rating
    )


def rating_pools(headers: DataFrame) -> DataFrame:
    """Assign each player to a pool: their connected component, labeled by its minimum name."""
    games = headers.select("white", "black")
    edges = games.filter(is_non_empty("white") & is_non_empty("black"))
    components = connected_components(edges.toDF("a", "b")).toDF("player", "component")
    members = materialize(
        named_sides(games)
        .select("player")
        .distinct()
        .join(components, "player", "left")
        .withColumn("component", F.coalesce("component", "player"))
    )
    pools = members.groupBy("component").agg(
        F.min("player").alias("pool_name"), F.count("*").alias("pool_size")
    )
    return members.join(as_lookup(pools), "component").drop("component")
