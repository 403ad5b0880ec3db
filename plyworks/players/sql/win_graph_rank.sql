-- uses: contest_sides
WITH RECURSIVE players AS (
    SELECT player, count(*) FILTER (score = 1) AS wins, count(*) FILTER (score = 0) AS losses,
        count(*) OVER () AS n
    FROM contest_sides
    WHERE score <> 0.5
    GROUP BY player
), steps AS (
    SELECT 0 AS step, *, 1 / n AS score FROM players
    UNION ALL
    SELECT s.step + 1, s.player, s.wins, s.losses, s.n,
        0.15 / s.n + 0.85 * (
            coalesce(sum(loser.score / loser.losses), 0)
            + (SELECT coalesce(sum(score), 0) FROM steps WHERE losses = 0) / s.n
        )
    FROM steps s
    LEFT JOIN contest_sides won ON won.player = s.player AND won.score = 1
    LEFT JOIN steps loser ON loser.player = won.opponent
    WHERE s.step < 20
    GROUP BY s.step, s.player, s.wins, s.losses, s.n
)
SELECT player, wins, losses, score FROM steps WHERE step = 20
