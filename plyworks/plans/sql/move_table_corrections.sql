-- uses: latest_deliveries, derived_moves
SELECT *, 'stored' AS origin
FROM move_rows ANTI JOIN latest_deliveries USING (game_id)
UNION ALL
SELECT * EXCLUDE (record_id, match_no),
    CASE WHEN game_id IN (SELECT game_id FROM move_rows) THEN 'replaced' ELSE 'inserted' END
FROM derived_moves SEMI JOIN latest_deliveries USING (record_id)
