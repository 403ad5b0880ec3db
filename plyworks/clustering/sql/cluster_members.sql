-- uses: stored_points
SELECT cluster_no, count(p.file_name) AS members,
    count(*) FILTER (p.scaled_thinking_s BETWEEN 0.45 AND 0.55) AS members_in_view,
    avg(p.scaled_white_elo) AS mean_scaled_white_elo, avg(p.scaled_eval) AS mean_scaled_eval,
    avg(p.scaled_thinking_s) AS mean_scaled_thinking_s
FROM saved_centres LEFT JOIN stored_points p USING (cluster_no)
GROUP BY cluster_no
