"""Thirteen synthetic games covering the cohort rules' boundary cases, with expected results."""

from tests.support.tables import timestamp_at, table


def format_ply(label: str, move: str, evaluation, clock: str) -> str:
    return f"{label} {move} {{ [%eval {evaluation}] [%clk {clock}] }}"


ONE_PLY = format_ply("1.", "e4", 0.2, "0:05:00")


def build_game_text(
    game_id="A",
    players=("ann", "bob"),
    ratings=(1500, 1550),
    result="1-0",
    white_rating_diff=6,
    time_control="600+5",
    movetext=ONE_PLY,
    **extra_tags,
) -> str:
    tags = {
        "Event": "Rated game",
        "Site": f"https://example.org/{game_id}",
        "White": players[0],
        "Black": players[1],
        "Result": result,
        "WhiteElo": ratings[0],
        "BlackElo": ratings[1],
        "TimeControl": time_control,
    }
    if white_rating_diff is not None:
        tags |= {
            "WhiteRatingDiff": f"{white_rating_diff:+}",
            "BlackRatingDiff": f"{-white_rating_diff:+}",
        }
    lines = (
        f'[{name} "{value}"]\n' for name, value in (tags | extra_tags).items() if value
    )
    return f"{''.join(lines)}\n{movetext} {result}\n\n"


_MOVETEXTS = {
    "A": [
        format_ply("1.", "e4", 0.2, "0:10:00"),
        format_ply("1...", "e5", 0.3, "0:10:00"),
        format_ply("2.", "Nf3", 0.1, "0:09:55"),
        format_ply("2...", "f6?!", 1.5, "0:09:40"),
    ],
    "B": [
        format_ply("1.", "d4", 0.0, "0:15:00"),
        format_ply("1...", "d5", 0.25, "0:15:00"),
        format_ply("2.", "c4", "#-3", "0:14:50"),
        format_ply("2...", "e6", -0.5, "0:15:25"),
        format_ply("3.", "Nc3", -1, "0:14:30"),
    ],
    "C": [
        format_ply("1.", "c4", 0.1, "1:00:00"),
        format_ply("1...", "c5", 0.15, "0:59:58"),
    ],
    "G": ["1. e4 e5"],
    "H": ["1. e4 { [%clk 0:30:00] } 1... e5 { [%clk 0:30:00] }"],
    "K": [],
    "L": [
        format_ply("1.", "e4", 0.2, "0:09:56"),
        format_ply("1...", "c5", 0.35, "0:10:00"),
    ],
    "M": [format_ply("1.", "g3", 0.05, "0:30:00")],
}

_HEADERS = [
    ("A", ("ann", "bob"), (1500, 1550), "1-0", 6, "600+5"),
    ("B", ("bob", "ann"), (1544, 1506), "0-1", -7, "900+10"),
    ("C", ("cy", "dee"), (1900, 2100), "1/2-1/2", 3, "3600+0"),
    ("D", ("ann", "eve"), (1500, 1701), "0-1", -3, "600+0"),
    ("E", ("fay", "gus"), (999, 1000), "1-0", None, "600+0"),
    ("F", ("ann", "bob"), (1490, 1460), "1-0", 7, "300+3"),
    ("G", ("cy", "dee"), (1903, 2097), "*", None, "-"),
    ("H", ("bob", "ann"), (1537, 1513), "1-0", 5, "1800+0"),
    ("I", ("hal", "ivy"), (2300, 2350), "1-0", 6, "600+0"),
    ("J", ("ann", "eve"), (1499, 1700), "0-1", -3, "600+0"),
    ("K", ("ann", "bob"), (1500, 1500), "0-1", -6, "600+0"),
    ("L", ("dee", "cy"), (2001, 2000), "0-1", -6, "600+5"),
    ("M", ("gus", "fay"), (1000, 1000), "1-0", 6, "1800+20"),
]

GAMES = [
    build_game_text(*header, " ".join(_MOVETEXTS.get(header[0], [ONE_PLY])))
    for header in _HEADERS
]

# elo_bucket, total_games, total_wins
WIN_TOTALS = [
    (9, 1, 1),
    (10, 3, 1),
    (14, 2, 1),
    (15, 7, 3),
    (17, 1, 1),
    (19, 2, 0),
    (20, 3, 1),
    (21, 1, 0),
]


def build_record_rows(texts, archive_name="may", first_id=0) -> list[tuple]:
    """Build `pgn_records` rows from PGN texts, with `received_at` increasing by `record_id`."""
    return [
        (n, archive_name, timestamp_at(minutes=n), text)
        for n, text in enumerate(texts, first_id)
    ]


def create_records_df(spark, texts, archive_name="may", first_id=0):
    return table(spark, "pgn_records", build_record_rows(texts, archive_name, first_id))
