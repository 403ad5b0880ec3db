"""Synthetic test tables covering every kind of malformed data the real tables may contain.

All games, names and corrupted texts in this module are fictional.
"""

import math
from random import Random

from plyworks.moves.legacy_csv import FIELDS
from tests.support.tables import timestamp_at

INT_MAX = 2**31 - 1

PLAYER_NAMES = ["bot"] * 6 + [
    "ann",
    "Ann",
    "ann ",
    "bob",
    "cy, J",
    "zoë",
    "ｚ",
    "\U0001d56b",
    "007",
]
RESULTS = ["1-0"] * 4 + ["0-1"] * 4 + ["1/2-1/2"] * 2
EDGE_CASE_RESULTS = ["*", "1-0 ", "", "½-½"]
TIME_CONTROLS = ["600+0", "600+5", "900+10", "900+10", "1800+0", "180+2"]
EDGE_CASE_TIME_CONTROLS = [
    "-",
    "?",
    "600",
    "40/7200:3600",
    "900+",
    "+5",
    "900+-3",
    "600+5+1",
    " 600+0",
    "",
]
MOVES = ["e4", "e5", "Nf3", "Nc6", "Bb5", "O-O", "exd5", "Qh5+", "Rxe1#", "Ke2", "e8=Q"]
EDGE_CASE_MOVES = [
    "f6?!",
    "g4??",
    "??",
    "!a!",
    "0-0",
    "--",
    "$1",
    "12",
    'N"f3',
    "N,f3",
    "}",
    "♞f3",
]
EVALS = ["0.3", "2.3", "-1.7", "0.0", "-0.0", "4", "0.15", "-3.25"]
EDGE_CASE_EVALS = [
    "#3",
    "#-2",
    "#+1",
    "+0.3",
    ".5",
    "1.",
    "1e2",
    "",
    "NaN",
    "1234567890",
    "0.3 ",
    "٣",
]
EDGE_CASE_DATES = ["2024.02.30", "2024.1.1", "????.??.??", "2024.02.29"]
EDGE_CASE_CLOCKS = [
    "0:09:55.5",
    "9:55",
    "12345:00:00",
    "9999:9999:9999",
    "0:0:7",
    "",
    "0:09:55\n",
]


class _RandomDataGenerator(Random):
    def mostly(self, typical, edge_cases, edge_case_rate: float = 0.08):
        """Return a random edge case with probability `edge_case_rate`, otherwise `typical`.

        If `typical` is a list, a random element of it is used.
        """
        if self.random() < edge_case_rate:
            return self.choice(edge_cases)
        return self.choice(typical) if isinstance(typical, list) else typical

    def clock(self) -> str:
        return self.mostly(
            f"0:{self.randrange(16):02}:{self.randrange(60):02}", EDGE_CASE_CLOCKS, 0.04
        )

    def rating(self) -> int:
        return self.choice([1400, 1450, 1499, 1500, 1549, 1600, 1700, 1701])


def _generate_movetext(rng: _RandomDataGenerator) -> str:
    # Draw moves from a small pool of seeds so that openings and entire games repeat.
    move_rng = _RandomDataGenerator(rng.randrange(25))
    tokens = []
    for index in range(rng.choice([0, 1, 2, 3, 11, 19, 20, 20, 24])):
        label = f"{index // 2 + 1}{'...' if index % 2 else '.'}"
        evaluation = f"[%eval {rng.mostly(EVALS, EDGE_CASE_EVALS)}]"
        clock = f"[%clk {rng.clock()}]"
        edge_case_comments = [
            "",
            f"{{ {clock} }}",
            f"{{ {clock} {evaluation} }}",
            f"{{{evaluation}{clock}}}",
            f"{{ 3. d4 1-0 {evaluation} [%eval 9] }} {{ {clock} }}",
            f"{{ quoted: 7... a6 {{ {evaluation} {clock} }}",
            f"{{ [%eval {clock} }}",
        ]
        tokens += [
            rng.mostly(label, ["", "1234567890.", "0..", "1.e4"], 0.03),
            move_rng.mostly(MOVES[: 2 + index], EDGE_CASE_MOVES),
            rng.mostly(f"{{ {evaluation} {clock} }}", edge_case_comments),
        ]
    tokens = " ".join([*tokens, rng.mostly(RESULTS, EDGE_CASE_RESULTS)]).split(" ")
    return "".join(
        token + rng.mostly(" ", ["\n", "  ", "\t", "\f", "\v"], 0.05)
        for token in tokens
    )


def _generate_game_text(rng: _RandomDataGenerator) -> str:
    edge_case_ratings = [
        "?",
        "",
        "+1500",
        "-150",
        "1500.0",
        "1234567890",
        "999999999",
        "799",
        "2299",
        "2001",
    ]
    tags = {
        "Site": rng.mostly(
            f"https://example.org/g{rng.randrange(150)}", ["", "x/", "G1", "007"]
        ),
        "EventDate": "2024.01.01",
        "White": rng.mostly(PLAYER_NAMES, ["", 'a"b', "a\\", "a\rb"]),
        "WhiteTitle": "BOT",
        "Black": rng.mostly(PLAYER_NAMES, ["", " ", "a\u2028b"]),
        "Result": rng.mostly(RESULTS, EDGE_CASE_RESULTS),
        "UTCDate": rng.mostly("2024.01.01", EDGE_CASE_DATES),
        "UTCTime": rng.mostly(
            f"0{rng.randrange(4)}:30:00", ["24:00:00", "23:59:60", "1:02:03"]
        ),
        "WhiteElo": rng.mostly(rng.rating(), edge_case_ratings),
        "BlackElo": rng.mostly(rng.rating(), edge_case_ratings),
        "WhiteRatingDiff": rng.mostly(["+6", "-7", "0"], ["", "?", "+-3", " 5"]),
        "BlackRatingDiff": rng.mostly(["+6", "-7", "0"], ["", "?", "999999999"]),
        "ECO": rng.choice(["A00", "B01", "?"]),
        "TimeControl": rng.mostly(TIME_CONTROLS, EDGE_CASE_TIME_CONTROLS, 0.2),
        "Termination": rng.choice(["Normal", "Time forfeit"]),
    }
    lines = [
        rng.mostly(
            '[Event "Rated game"]', ["[Event ?]", "[Event ", '[Event "cut'], 0.04
        )
    ]
    for name, value in tags.items():
        line = f'[{name} "{value}"]'
        malformed_lines = [
            "",
            f'{line}\n[{name} "again"]',
            f'[{name} "open\n{line}',
            f" {line}",
            line[:-1],
        ]
        lines.append(rng.mostly(line, malformed_lines, 0.02))
    suffix = rng.mostly("\n\n", ["", '\n[Annotator "late"]\n', " "])
    text = "\n".join([*lines, "", _generate_movetext(rng)]) + suffix
    truncated = text[: rng.randrange(7, len(text))]
    text = rng.mostly(text, [text.replace("\n", "\r\n"), truncated], 0.2)
    return rng.mostly(
        text, [None, "", " \n", "retry later\n", f" {text}"[:30], "[Event"], 0.05
    )


def _generate_pgn_records(rng: _RandomDataGenerator) -> list[tuple]:
    texts = [_generate_game_text(rng) for _ in range(260)]
    texts += rng.choices(texts, k=40)
    archives = ["2024-01-01", "games 2024/02%+", ""]
    records = [
        (
            record_id,
            rng.choice(archives),
            timestamp_at(hours=rng.randrange(6, 11), minutes=30),
            text,
        )
        for record_id, text in zip(
            rng.sample(range(-50, 1000), len(texts)), texts, strict=True
        )
    ]
    return [*records, (2**40, "junk only", timestamp_at(), None)]


def _generate_pgn_lines(rng: _RandomDataGenerator) -> list[tuple]:
    rows = []
    for file_name, gaps in [
        ("a.pgn", [1]),
        ("b.pgn", [1, 1, 900, 20_000]),
        ("", [2**40]),
    ]:
        text = "\n".join(_generate_game_text(rng) or "" for _ in range(15))
        line_no = -3
        for line in text.replace("\r\n", "\n").split("\n")[5:-4]:
            line_no += rng.choice(gaps)
            rows.append((file_name, line_no, line))
    return [*rows, ("notes.txt", 1, "no games here")]


def _generate_game_headers(rng: _RandomDataGenerator) -> list[tuple]:
    def generate_header(game_id: str, white, black) -> tuple:
        day = rng.choice([-1, 0, 0, 28, 29, 30, 31, 59, 130])
        played_at = timestamp_at(
            days=day, minutes=rng.choice([0, 0, 60, 120, 181, 1400])
        )
        edge_case_ratings = [None, 0, -150, 799, 2300, 70_000, INT_MAX]
        return (
            game_id,
            rng.mostly(
                played_at,
                [
                    None,
                    timestamp_at(hours=3, microseconds=1),
                    timestamp_at(days=-20_000),
                ],
            ),
            white,
            black,
            rng.mostly(RESULTS, [None, *EDGE_CASE_RESULTS]),
            *(rng.mostly(rng.rating(), edge_case_ratings) for _ in range(2)),
            *(rng.mostly([50, -50, 1, 0, 100], [None, INT_MAX]) for _ in range(2)),
            rng.mostly(TIME_CONTROLS, [None, *EDGE_CASE_TIME_CONTROLS], 0.2),
            rng.mostly([f"A0{n}" for n in range(8)], [None, "", "?", "a00"]),
            rng.mostly(["Normal", "Time forfeit"], [None, "time forfeit"]),
        )

    player_pairs = [
        [rng.mostly(PLAYER_NAMES, [None, ""]) for _ in range(2)] for _ in range(500)
    ]
    player_pairs += [(f"link{n:02}", f"link{n + 1:02}") for n in range(40)]
    player_pairs += [("solo", "solo"), ("shy", None), ("", "shy too")]
    games = [
        generate_header(f"g{100 + n}", *pair) for n, pair in enumerate(player_pairs)
    ]
    games += [
        generate_header("", "ann", "bob"),
        generate_header("007", "only once", "bob"),
    ]
    return games + rng.choices(games, k=60)


def _generate_move_rows(rng: _RandomDataGenerator) -> list[tuple]:
    edge_case_floats = [math.nan, math.inf, -math.inf, -0.0, 320.0]
    rows = []
    for game_index in range(90):
        game_fields = (
            rng.mostly(f"g{80 + game_index}", ["", "", "007", "G81", "g81"], 0.15),
            *(
                rng.mostly(PLAYER_NAMES, ["", 'a"b', "two\nlines", "back\\"])
                for _ in range(2)
            ),
            rng.mostly(RESULTS, EDGE_CASE_RESULTS),
            *(rng.mostly(rng.rating(), [0, -150, 2900]) for _ in range(2)),
            rng.mostly(["Rapid", "Classical", ""], ["Other", "a/b=c", "10"]),
            rng.mostly([900, 900, 900, 600], [0, -5, INT_MAX]),
            rng.choice([0, 10]),
        )
        for ply in range(rng.choice([1, 2, 30, 50])):
            move_fields = (
                rng.mostly(rng.randrange(12), [-15, 40, 63, 64, 700], 0.06),
                rng.choice([-1, 9, 10, 59, 60, 599, 600, 900]),
                ply // 2 + 1,
                rng.mostly(MOVES, ["", " e4", "i4", *EDGE_CASE_MOVES]),
                rng.mostly(
                    ["White", "Black"][ply % 2], ["", "white", "Black ", "a\r\nb"], 0.02
                ),
                *(
                    rng.mostly(rng.randrange(-16, 17) / 4, edge_case_floats, 0.03)
                    for _ in range(2)
                ),
            )
            rows.append(
                tuple(
                    rng.mostly(value, [None], 0.01)
                    for value in game_fields + move_fields
                )
            )
    return rng.sample(rows, len(rows) - 50) + rng.choices(rows, k=150)


def _generate_move_csv_lines(rng: _RandomDataGenerator) -> list[tuple]:
    values_by_type = {
        "string": (["007", "ann", '"cy, J"'], ["", '""', " ", '","', "true"]),
        "boolean": (["false"], ["FALSE", "True", "", "0", "f", '"false"']),
        "int": (
            ["15", "-3"],
            ["", '"7"', "+7", "0" * 30, "?", " 5", "1.0", str(INT_MAX + 1)],
        ),
        "float": (
            ["0.15", "-2"],
            ["", "1E-4", "1e-60", "1e39", "NaN", ".5", "1f", "#3", "9" * 25],
        ),
    }
    rows = [("header only.csv", 1, ",".join(field.header_name for field in FIELDS))]
    for line_no in range(1, 400):
        line = ",".join(
            rng.mostly(*values_by_type[field.data_type], 0.06) for field in FIELDS
        )
        malformed_lines = [
            "",
            line[:20],
            f"{line},",
            f'{line}"',
            f'"a"b{line}',
            f'"{line}',
            "," * 16,
        ]
        rows.append(("moves.csv", line_no, rng.mostly(line, malformed_lines, 0.15)))
    return rows


def _generate_ply_feed(rng: _RandomDataGenerator) -> list[tuple]:
    rows = []
    start_plies = [1] * 12 + [-4, 495, 65_520, INT_MAX - 29]
    for game_index, start_ply in enumerate(start_plies):
        for ply_no in rng.sample(range(start_ply, start_ply + 30), 27):
            label = f"{abs(ply_no) // 20 + 1}{'.' if ply_no % 2 else '...'}"
            rows.append(
                (
                    f"live{game_index}" if start_ply == 1 else "",
                    ply_no,
                    rng.mostly(label, [None, "3", "3..", "3.", "3. "]),
                    rng.mostly(MOVES, [None, ""]),
                    rng.mostly(EVALS, [None, *EDGE_CASE_EVALS]),
                    rng.mostly(rng.clock(), [None]),
                    rng.mostly(TIME_CONTROLS, [None, *EDGE_CASE_TIME_CONTROLS]),
                    rng.mostly(
                        timestamp_at(),
                        [
                            timestamp_at(hours=1),
                            timestamp_at(hours=1, microseconds=1),
                            timestamp_at(hours=-2),
                        ],
                    ),
                    timestamp_at(days=1),
                )
            )
    return rows + rng.choices(rows, k=80)


def _generate_point_files(rng: _RandomDataGenerator) -> list[tuple]:
    def generate_csv() -> str:
        columns = [
            "scaled_WhiteElo",
            "scaled_Centipawns",
            "scaled_ThinkingTime",
            "prediction",
        ]
        header = rng.sample(columns, rng.mostly(4, [3], 0.2)) + rng.choice(
            [[], ["prediction"]]
        )
        edge_cases = [
            "",
            "NaN",
            " 0.5",
            '"0.5"',
            "1e400",
            "1e-2",
            "3.0",
            "+3",
            "9" * 20,
            "99",
        ]
        lines = [",".join(header)]
        typical_values = [
            ["0", "3", "12"] if column == "prediction" else ["0.45", "0.55", "1"]
            for column in header
        ]
        for _ in range(rng.choice([0, 12, 12])):
            line = ",".join(rng.mostly(values, edge_cases) for values in typical_values)
            lines.append(rng.mostly(line, ["", " ", line[:4], f"{line},1"], 0.15))
        return rng.choice(["\n", "\r\n"]).join(lines) + rng.choice(["", "\n"])

    file_names = [f"part-{n}.csv" for n in range(12)] + [
        "my part+1 %41.csv",
        "_part.csv",
    ]
    file_names += ["PART-1.csv", ".part-9.csv", "part.csv.tmp", "x.csv"]
    return [
        *((name, generate_csv()) for name in file_names),
        ("part-empty.csv", ""),
        ("_SUCCESS", ""),
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for each table in random order. Output is deterministic for a given seed."""
    rng = _RandomDataGenerator(seed)
    tables = {
        "pgn_records": _generate_pgn_records(rng),
        "pgn_lines": _generate_pgn_lines(rng),
        "game_headers": _generate_game_headers(rng),
        "move_rows": _generate_move_rows(rng),
        "move_csv_lines": _generate_move_csv_lines(rng),
        "ply_feed": _generate_ply_feed(rng),
        "point_files": _generate_point_files(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
