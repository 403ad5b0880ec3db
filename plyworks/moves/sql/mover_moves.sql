-- The moves of a known color as their player saw them, with non-finite values made null.
SELECT *,
    CASE color WHEN 'White' THEN white ELSE black END AS player,
    CASE color WHEN 'White' THEN white_elo ELSE black_elo END AS rating,
    CASE color WHEN 'White' THEN 1 ELSE -1 END AS direction,
    CASE WHEN isfinite(eval) THEN eval::DOUBLE * direction END AS own_eval,
    CASE WHEN isfinite(eval_gain) THEN eval_gain::DOUBLE * direction END AS own_gain,
    CASE WHEN own_gain < 0 THEN -own_gain WHEN own_gain >= 0 THEN 0 END AS loss
FROM move_rows
WHERE color IN ('White', 'Black')
