-- Each stored game once, with its time as a UTC wall clock and White's score if it finished.
SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(played_at)) AS played_at),
    CASE result WHEN '1-0' THEN 1 WHEN '1/2-1/2' THEN 0.5 WHEN '0-1' THEN 0 END::DOUBLE
        AS white_score,
    coalesce(try_cast(regexp_extract(time_control, '^(-?\d{1,9})(\+|$)', 1) AS INT), 0) AS base_s,
    coalesce(try_cast(regexp_extract(time_control, '^[^+]*\+(-?\d{1,9})(\+|$)', 1) AS INT), 0)
        AS increment_s,
    CASE base_s WHEN 600 THEN 'Rapid' WHEN 900 THEN 'Rapid' WHEN 1800 THEN 'Classical' ELSE '' END
        AS speed
FROM game_headers
