WITH texts AS (
    FROM (SELECT game_id, white, black, result, speed, san, color FROM move_rows)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), numbers AS (
    FROM (
        SELECT COLUMNS(* EXCLUDE (game_id, white, black, result, speed, san, color))::DOUBLE
        FROM move_rows
    )
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), cells AS (
    SELECT column_name, cell AS text, NULL AS number FROM texts
    UNION ALL
    SELECT column_name, NULL, CASE WHEN isfinite(cell) THEN cell END FROM numbers
)
SELECT column_name, count(cells.column_name) AS row_count,
    count(cells.column_name) - count(text) - count(number) AS missing,
    count(*) FILTER (text = '') AS blank,
    count(DISTINCT text) + count(DISTINCT number) AS distinct_values,
    min(number) AS min_value, max(number) AS max_value
FROM (DESCRIBE move_rows) LEFT JOIN cells USING (column_name)
GROUP BY column_name
