-- The move table that the archive's games give, with each ply's record and position.
-- uses: cohort_verdicts, annotated_plies
SELECT record_id, match_no, game_id, white, black, result, white_elo, black_elo, speed, base_s,
    increment_s,
    coalesce(lag(clock_s) OVER side, base_s) + increment_s - clock_s AS thinking_s,
    clock_s, move_number, san, color, p.eval::FLOAT AS eval,
    (p.eval - coalesce(lag(p.eval) OVER side, 0))::FLOAT AS eval_gain
FROM annotated_plies p JOIN cohort_verdicts USING (record_id, game_id)
WHERE move_verdict = 'kept'
WINDOW side AS (PARTITION BY record_id, color ORDER BY match_no)
