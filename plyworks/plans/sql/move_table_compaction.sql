SELECT coalesce(nullif(speed, ''), 'Other') AS speed_group, sum(times)::BIGINT AS rows_in,
    count(*) AS rows_out, count(DISTINCT nullif(game_id, '')) AS games
FROM (SELECT *, count(*) AS times FROM move_rows GROUP BY ALL)
GROUP BY speed_group
