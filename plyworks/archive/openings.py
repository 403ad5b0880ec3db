"""Opening analysis: where games leave the opening book, and which lines provoke blunders."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyworks.functions import chess, plies
from plyworks.operators.groups import latest_per_key, top_per_group
from plyworks.operators.lineage import as_lookup, materialize, observe_metrics

# Additive smoothing: rank each line with this many extra blunder-free games to damp small samples.
_SMOOTHING_GAMES = 10

# Most games are out of book by this ply. For the rest, the search depth doubles each iteration.
_INITIAL_DEPTH = 16


def _latest_versions(games: DataFrame, *columns: Column | str) -> DataFrame:
    """Return `game_id` and `columns` from the latest received record per non-empty game id."""
    order_cols = ["received_at", "record_id"]
    games_with_id = games.filter(F.col("game_id") != "").select(
        "game_id", *order_cols, *columns
    )
    return latest_per_key(games_with_id, ["game_id"], order_cols).drop(*order_cols)


def _strip_move_suffix(ply: Column) -> Column:
    return F.rtrim(plies.ply_move_text(ply), F.lit("?!"))


def opening_traps(games: DataFrame, top_n: int = 10, min_games: int = 2) -> DataFrame:
    """Return the opening lines most often followed by a blunder, per rating bucket.

    A reply is counted only if the previous ply has an evaluation and the reply has an evaluation
    or a mate score. Allowing a forced mate is a blunder. Buckets use the replying player's rating.
    """
    opening = F.slice(
        plies.plies_with_comments(F.col("movetext")), 1, 2 * chess.LAST_OPENING_MOVE
    )
    latest_games = _latest_versions(
        games, "white_elo", "black_elo", opening.alias("plies")
    )

    index, reply = F.col("index"), F.col("reply")
    color = chess.color_of_ply(index + 1)
    rating = chess.by_color(color, F.col("white_elo"), F.col("black_elo"))
    eval_before, eval_after = (
        plies.comment_eval(ply, plies.EXACT_EVAL)
        for ply in (F.get("plies", index - 1), reply)
    )
    is_blunder = F.coalesce(
        chess.to_player_perspective(eval_before - eval_after, color)
        >= chess.BLUNDER_PAWNS,
        chess.to_player_perspective(plies.comment_mate(reply), color) < 0,
    )
    line_stats = (
        latest_games.withColumn("moves", F.transform("plies", _strip_move_suffix))
        .select("*", F.posexplode("plies").alias("index", "reply"))
        .filter((rating > 0) & eval_before.isNotNull())
        .groupBy(
            chess.rating_bucket(rating).alias("elo_bucket"),
            F.array_join(F.slice("moves", 1, index), " ").alias("opening_line"),
        )
        .agg(
            F.count(is_blunder).alias("games"), F.count_if(is_blunder).alias("blunders")
        )
        .filter((F.col("games") >= min_games) & (F.col("blunders") > 0))
    )
    smoothed_rate = F.col("blunders") / (F.col("games") + _SMOOTHING_GAMES)
    ranked = top_per_group(
        line_stats, ["elo_bucket"], [smoothed_rate.desc(), "opening_line"], top_n
    )
    blunder_rate = (F.col("blunders") / F.col("games")).alias("blunder_rate")
    return ranked.select(
        "elo_bucket", "place", "opening_line", "games", "blunders", blunder_rate
    )


def _book_lengths(games: DataFrame, min_games: int) -> DataFrame:
    """Compute `book_plies`, each game's longest `moves` prefix found in at least `min_games` games.

    Games with no such prefix are omitted.
    """
    results, prev_depth, depth = [], 0, _INITIAL_DEPTH
    while True:
        ply_nos = F.sequence(
            F.lit(prev_depth + 1), F.least(F.size("moves"), F.lit(depth))
        )
        prefix_hash = F.unhex(
            F.md5(F.array_join(F.slice("moves", 1, F.col("ply_no")), " "))
        )
        prefixes = (
            games.filter(F.size("moves") > prev_depth)
            .select("game_id", "moves", F.explode(ply_nos).alias("ply_no"))
            .select("game_id", "ply_no", prefix_hash.alias("line"))
        )
        book = as_lookup(
            prefixes.groupBy("line").count().filter(F.col("count") >= min_games)
        )
        in_book = prefixes.join(book, "line", "left_semi")
        book_depths = in_book.groupBy("game_id").agg(F.max("ply_no").alias("ply_no"))
        book_depths, observation = observe_metrics(book_depths, ply_no=F.max("ply_no"))
        results.append(materialize(book_depths))
        if observation.get["ply_no"] != depth:
            by_game = reduce(DataFrame.union, results).groupBy("game_id")
            return by_game.agg(F.max("ply_no").alias("book_plies"))
        remaining = games.join(
            results[-1].filter(F.col("ply_no") == depth), "game_id", "left_semi"
        )
        games = materialize(remaining.select("game_id", "moves"))
        prev_depth = depth
        depth = 2 * depth


def book_exits(games: DataFrame, min_games: int = 10) -> DataFrame:
    """Return each game's number of book plies and its first move out of book.

    A line is in book if at least `min_games` games share it. Thinking time and evaluation loss are
    reported for the exit move, and averaged over the book moves and over all moves after the exit.
    They are null where the required annotations are missing.
    """

    def parse_annotation(ply: Column) -> Column:
        clock_s = plies.clock_seconds(plies.comment_clock(ply))
        return F.struct(plies.comment_eval(ply).alias("eval"), clock_s.alias("clock_s"))

    def thinking_seconds(annotation: Column, index: Column) -> Column:
        prev_clock = F.when(index < 2, F.col("base_s")).otherwise(
            F.get("notes", index - 2)["clock_s"]
        )
        return prev_clock + F.col("increment_s") - annotation["clock_s"]

    def eval_loss(annotation: Column, index: Column) -> Column:
        delta = annotation["eval"] - F.get("notes", index - 1)["eval"]
        return F.when(
            delta.isNotNull(), chess.move_loss(delta, chess.color_of_ply(index + 1))
        )

    def array_mean(values: Column) -> Column:
        non_null = F.array_compact(values)
        return F.try_divide(
            F.aggregate(non_null, F.lit(0.0), lambda acc, x: acc + x), F.size(non_null)
        )

    ply_texts = plies.plies_with_comments(F.col("movetext")).alias("plies")
    game_moves = materialize(
        _latest_versions(games, "base_s", "increment_s", ply_texts)
        .filter(F.size("plies") > 0)
        .withColumn("notes", F.transform("plies", parse_annotation))
        .select(
            "game_id",
            F.transform("plies", _strip_move_suffix).alias("moves"),
            F.transform("notes", thinking_seconds).alias("thinking_s"),
            F.transform("notes", eval_loss).alias("loss"),
        )
    )
    book_len = F.col("book_plies")
    game_len = F.size("moves")
    metrics = ("thinking_s", "loss")
    return (
        game_moves.join(_book_lengths(game_moves, min_games), "game_id", "left")
        .fillna(0, ["book_plies"])
        .select(
            "game_id",
            book_len,
            F.when(book_len < game_len, chess.color_of_ply(book_len + 1)).alias(
                "exit_color"
            ),
            F.get("moves", book_len).alias("exit_move"),
            *(F.get(name, book_len).alias(f"exit_{name}") for name in metrics),
            *(
                array_mean(F.slice(name, 1, book_len)).alias(f"book_{name}")
                for name in metrics
            ),
            *(
                array_mean(F.slice(name, book_len + 1, game_len)).alias(f"later_{name}")
                for name in metrics
            ),
        )
    )
