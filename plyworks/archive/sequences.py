"""Move sequences that recur across games: opening lines, frequent n-grams and duplicate games."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyworks.functions.chess import BLACK_WINS, DRAW, FINISHED, WHITE_WINS
from plyworks.functions.plies import bare_moves
from plyworks.operators.frequent import frequent_items
from plyworks.operators.lineage import as_lookup, materialize


def opening_tree(
    games: DataFrame, max_depth: int = 10, min_games: int = 2
) -> DataFrame:
    """Count finished games and their results for each opening line.

    `share` is a line's game count divided by that of its parent, the line one ply shorter.
    Transpositions are not merged.
    """
    opening = F.col("opening")
    depth = F.col("depth")
    result = F.col("result")
    openings = games.filter(result.isin(*FINISHED)).select(
        result, F.slice(bare_moves(F.col("movetext")), 1, max_depth).alias("opening")
    )
    # Depth 0 is the root: the parent of all first moves.
    depths = F.when(F.size(opening) > 0, F.sequence(F.lit(0), F.size(opening)))
    line_stats = materialize(
        openings.withColumn("depth", F.explode(depths))
        .groupBy(
            depth, F.array_join(F.slice(opening, 1, depth), " ").alias("opening_line")
        )
        .agg(
            F.count("*").alias("games"),
            F.count_if(result == WHITE_WINS).alias("white_wins"),
            F.count_if(result == DRAW).alias("draws"),
            F.count_if(result == BLACK_WINS).alias("black_wins"),
        )
        .filter(F.col("games") >= min_games)
    )
    parents = line_stats.select(
        (depth + 1).alias("depth"),
        F.col("opening_line").alias("parent_line"),
        F.col("games").alias("parent_games"),
    )
    return (
        line_stats.withColumn(
            "parent_line", F.expr("substring_index(opening_line, ' ', depth - 1)")
        )
        .join(parents, ["depth", "parent_line"])
        .select(
            *line_stats.columns, (F.col("games") / F.col("parent_games")).alias("share")
        )
    )


def replayed_games(games: DataFrame, min_plies: int = 20) -> DataFrame:
    """Return the records whose full move sequence also appears under a different game id.

    Games are grouped by the SHA-256 hash of their moves, which avoids pairwise comparison and
    shuffling the movetext. Redelivery of the same game id does not count as a match.
    """
    game_moves = games.filter(F.col("game_id") != "").withColumn(
        "moves", bare_moves(F.col("movetext"))
    )
    digests = materialize(
        game_moves.select(
            "record_id",
            "game_id",
            F.size("moves").alias("plies"),
            F.unhex(F.sha2(F.array_join("moves", " "), 256)).alias("digest"),
        )
    ).filter(F.col("plies") >= min_plies)
    duplicate_groups = (
        digests.groupBy("digest")
        .agg(
            F.count_distinct("game_id").alias("games"),
            F.min("game_id").alias("first_game_id"),
        )
        .filter(F.col("games") > 1)
    )
    return digests.join(as_lookup(duplicate_groups), "digest").drop("digest")


def frequent_sequences(
    games: DataFrame, length: int = 3, support: float = 0.0002
) -> DataFrame:
    """Return the n-grams of `length` plies that account for at least `support` of all n-grams.

    `occurrences` may be undercounted by up to `support * total / 4`, and n-grams that fall short
    of the threshold by no more than that margin may also be returned. `total` is exact.
    """
    game_moves = games.select(bare_moves(F.col("movetext")).alias("moves"))
    ply_cols = [f"ply_{start}" for start in range(1, length + 1)]
    shifted_moves = (
        F.slice("moves", start, F.size("moves")).alias(name)
        for start, name in enumerate(ply_cols, 1)
    )
    ngrams = (
        game_moves.select(F.inline(F.arrays_zip(*shifted_moves)))
        .filter(F.col(ply_cols[-1]).isNotNull())
        .select(F.concat_ws(" ", *ply_cols).alias("move_sequence"))
    )
    return frequent_items(ngrams, "move_sequence", support, error=support / 4)
