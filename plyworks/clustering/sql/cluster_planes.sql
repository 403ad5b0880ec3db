-- uses: stored_points
WITH drawn AS (
    SELECT 'point' AS kind, * FROM stored_points SEMI JOIN saved_centres USING (cluster_no)
    UNION ALL BY NAME
    SELECT 'centre' AS kind, * FROM saved_centres
)
SELECT kind, cluster_no,
    unnest(['eval', 'eval', 'thinking_s']) AS x_feature,
    unnest(['white_elo', 'thinking_s', 'white_elo']) AS y_feature,
    unnest([scaled_eval, scaled_eval, scaled_thinking_s]) AS x,
    unnest([scaled_white_elo, scaled_thinking_s, scaled_white_elo]) AS y
FROM drawn
