"""Explicit schemas. Skipping inference saves a scan and keeps IDs such as `007` as strings."""

# One raw PGN record per row; a valid record contains exactly one game.
PGN_RECORDS = "record_id long, archive_name string, received_at timestamp, pgn string"

# Text files stored as one row per line.
FILE_LINES = "file_name string, line_no long, line_text string"

# Text files stored as one row per file.
WHOLE_FILES = "file_name string, file_text string"

# A game's typed PGN tags. Rows with the same game_id are duplicates.
GAME_HEADERS = """
    game_id string, played_at timestamp, white string, black string, result string,
    white_elo int, black_elo int, white_rating_diff int, black_rating_diff int,
    time_control string, eco string, termination string
"""

# A parsed game: its tags, derived columns and movetext.
GAMES = f"""
    {GAME_HEADERS}, white_bucket int, black_bucket int, base_s int, increment_s int,
    speed string, movetext string
"""

# The move table: one row per analysed ply, denormalized with game-level columns.
MOVES = """
    game_id string, white string, black string, result string, white_elo int, black_elo int,
    speed string, base_s int, increment_s int, thinking_s int, clock_s int, move_number int,
    san string, color string, eval float, eval_gain float
"""

# Live events, one per ply played.
PLY_FEED = """
    game_id string, ply_no int, move_label string, san string, eval_text string,
    clock_text string, time_control string, played_at timestamp, received_at timestamp
"""

# The thinking-time distribution per move number, color and base time.
THINKING_STATS = """
    move_number int, color string, base_s int, moves long, mean_s double, p90_s int, p10_s int,
    stddev_s double
"""

# A saved move clustering model: feature scaling bounds and cluster centres.
BOUNDS = "feature string, lo double, hi double"
CENTRES = "cluster_no long, scaled_white_elo double, scaled_eval double, scaled_thinking_s double"


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema string like those above."""
    return [column.split()[0] for column in schema.split(",")]
