WITH usable AS (
    SELECT base_s, [clock_s, eval::DOUBLE, eval_gain, move_number, thinking_s, white_elo] AS x
    FROM move_rows
    WHERE isfinite(COLUMNS('^(base_s|clock_s|eval.*|move_number|thinking_s|white_elo)$')::DOUBLE)
), measures AS (
    SELECT unnest(range(1, 7)) AS i,
        unnest(['clock_s', 'eval', 'eval_gain', 'move_number', 'thinking_s', 'white_elo']) AS name
)
SELECT base_s, a.name AS measure_a, b.name AS measure_b, count(*) AS moves,
    CASE WHEN min(x[a.i]) < max(x[a.i]) AND min(x[b.i]) < max(x[b.i]) THEN corr(x[a.i], x[b.i]) END
        AS correlation
FROM usable, measures a JOIN measures b ON a.i < b.i
GROUP BY base_s, a.name, b.name
