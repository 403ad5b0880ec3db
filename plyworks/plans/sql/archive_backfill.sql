-- uses: derived_moves
WITH kept AS (
    SELECT record_id, count(*) AS plies, sum(thinking_s) AS seconds
    FROM derived_moves
    GROUP BY record_id
)
SELECT archive_name, count(*) AS records, count(*) FILTER (starts_with(pgn, '[Event ')) AS games,
    count(plies) AS kept_games, coalesce(sum(plies), 0)::BIGINT AS moves,
    coalesce(sum(seconds), 0)::BIGINT AS thinking_total_s
FROM pgn_records LEFT JOIN kept USING (record_id)
GROUP BY archive_name
