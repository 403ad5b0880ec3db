-- uses: stored_games
WITH gaps AS (
    SELECT white_score, white_elo::BIGINT - black_elo AS gap,
        1 / (1 + pow(10, -gap / 400)) AS expected
    FROM stored_games
    WHERE white_score IS NOT NULL AND gap IS NOT NULL
)
SELECT (floor(gap / 50) * 50)::BIGINT AS gap_from, count(*) AS games,
    avg(white_score) AS actual_score, avg(expected) AS expected_score,
    avg((white_score - expected) ** 2) AS squared_error
FROM gaps
GROUP BY gap_from
