-- uses: predicted_sides
SELECT player, opponent, count(*) AS games, sum(score) AS points, sum(expected) AS expected_points,
    sum(score - expected) / sqrt(sum(greatest(expected * (1 - expected), 0.01))) AS results_z
FROM predicted_sides
GROUP BY player, opponent
HAVING games >= 5 AND results_z >= 3
