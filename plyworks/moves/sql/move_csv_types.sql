-- uses: csv_fields
WITH names AS (
    SELECT unnest(range(1, 18))::INT AS field_no, unnest([
        'ID', 'MarkAsDeleted', 'White', 'Black', 'Result', 'WhiteElo', 'BlackElo', 'Type',
        'StartingTime', 'Increment', 'ThinkingTime', 'TimePressure', 'MoveNumber', 'Move',
        'MoveColor', 'Centipawns', 'CentipawnsGain'
    ]) AS field_name
), classed AS (
    SELECT field_no,
        CASE
            WHEN x = '' THEN 'empty'
            WHEN lower(x) IN ('true', 'false') THEN 'boolean'
            WHEN regexp_full_match(x, '[+-]?\d+') AND try_cast(x AS INT) IS NOT NULL THEN 'int'
            WHEN regexp_full_match(x, '[+-]?\d+') AND try_cast(x AS BIGINT) IS NOT NULL
                THEN 'bigint'
            WHEN regexp_full_match(x, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?') THEN 'double'
            ELSE 'string'
        END AS kind
    FROM (SELECT generate_subscripts(f, 1) AS field_no, unnest(f) AS x FROM csv_fields)
), counted AS (
    SELECT field_no, field_name,
        count(*) FILTER (kind = 'empty') AS n_empty,
        count(*) FILTER (kind = 'boolean') AS n_boolean,
        count(*) FILTER (kind = 'int') AS n_int,
        count(*) FILTER (kind = 'bigint') AS n_bigint,
        count(*) FILTER (kind = 'double') AS n_double,
        count(*) FILTER (kind = 'string') AS n_string
    FROM names LEFT JOIN classed USING (field_no)
    GROUP BY field_no, field_name
)
SELECT field_no, field_name,
    CASE
        WHEN n_boolean > 0 AND n_int + n_bigint + n_double + n_string = 0 THEN 'boolean'
        WHEN n_boolean + n_string > 0 THEN 'string'
        WHEN n_double > 0 THEN 'double'
        WHEN n_bigint > 0 THEN 'bigint'
        WHEN n_int > 0 THEN 'int'
        ELSE 'string'
    END AS inferred_type,
    n_empty, n_boolean, n_int, n_bigint, n_double, n_string
FROM counted
