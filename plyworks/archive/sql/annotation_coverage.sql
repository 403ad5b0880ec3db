-- uses: parsed_games, annotated_plies, all_plies
WITH counted AS (
    SELECT base_s,
        (SELECT count(*) FROM all_plies p WHERE p.record_id = g.record_id) AS ply_count,
        (SELECT count(*) FROM annotated_plies p WHERE p.record_id = g.record_id) AS annotated,
        len(string_split(movetext, '[%eval #')) - 1 AS mates
    FROM parsed_games g
    WHERE movetext <> ''
)
SELECT base_s, count(*) AS games, count(*) FILTER (annotated > 0) AS annotated_games,
    sum(ply_count)::BIGINT AS plies, sum(annotated)::BIGINT AS annotated_plies,
    sum(mates)::BIGINT AS mate_scores, sum(annotated) / nullif(sum(ply_count), 0) AS coverage
FROM counted
GROUP BY base_s
