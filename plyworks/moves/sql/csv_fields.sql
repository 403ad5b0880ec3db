-- The 17 unquoted fields of each well-formed data line.
SELECT file_name, line_no,
    [
        trim(field, '"')
        FOR field IN regexp_extract_all(line_text || ',', '("[^"]*"|[^",]*),', 1)
    ] AS f
FROM move_csv_lines
WHERE line_no <> 1 AND regexp_full_match(line_text || ',', '(("[^"]*"|[^",]*),){17}')
