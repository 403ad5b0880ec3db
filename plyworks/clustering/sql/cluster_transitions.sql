-- uses: labelled_moves
WITH plies AS (
    SELECT game_id, color, move_number, min(cluster_no) AS cluster
    FROM labelled_moves
    WHERE game_id <> '' AND color IN ('White', 'Black') AND move_number IS NOT NULL
    GROUP BY game_id, color, move_number
    HAVING count(DISTINCT cluster_no) = 1
)
SELECT a.cluster AS from_cluster, b.cluster AS to_cluster, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY a.cluster) AS probability
FROM plies a
JOIN plies b
    ON b.game_id = a.game_id AND b.color = a.color AND b.move_number = a.move_number::BIGINT + 1
GROUP BY a.cluster, b.cluster
