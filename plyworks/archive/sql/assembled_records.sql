-- The lines of each file gathered into games.
WITH placed AS (
    SELECT *,
        max(line_no) FILTER (starts_with(line_text, '[Event '))
            OVER (PARTITION BY file_name ORDER BY line_no) AS first_line_no
    FROM pgn_lines
)
SELECT file_name, first_line_no, count(*) AS line_count,
    string_agg(line_text, chr(10) ORDER BY line_no) AS pgn
FROM placed
WHERE first_line_no IS NOT NULL
GROUP BY file_name, first_line_no
