-- The records that are games, each with the list of its tag lines as (name, value).
SELECT *,
    [
        regexp_extract(line, '^\[(\w+) "([^"]*)"', ['name', 'value'])
        FOR line IN string_split(pgn, chr(10))
        IF regexp_matches(line, '^\[\w+ "[^"]*"')
    ] AS tags
FROM pgn_records
WHERE starts_with(pgn, '[Event ')
