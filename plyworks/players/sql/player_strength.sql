-- uses: contest_sides
WITH RECURSIVE steps AS (
    SELECT 0 AS step, player, count(*) AS games, sum(score) AS points, 1::DOUBLE AS strength
    FROM contest_sides
    GROUP BY player
    UNION ALL
    SELECT s.step + 1, s.player, s.games, s.points,
        (s.points + 1) / (2 / (s.strength + 1) + sum(1 / (s.strength + other.strength)))
    FROM steps s
    JOIN contest_sides g ON g.player = s.player
    JOIN steps other ON other.player = g.opponent
    WHERE s.step < 20
    GROUP BY s.step, s.player, s.games, s.points, s.strength
)
SELECT player, games, points, 1500 + 400 * log10(strength) AS rating FROM steps WHERE step = 20
