-- uses: rated_sides
WITH board AS (
    SELECT m.month_start, player, arg_max(new_rating, side_no) AS rating,
        max(s.month_start) = m.month_start AS active
    FROM (SELECT DISTINCT month_start FROM rated_sides) m
    JOIN rated_sides s ON s.month_start <= m.month_start
    GROUP BY m.month_start, player
)
SELECT *, rank() OVER (PARTITION BY month_start ORDER BY rating DESC) AS place FROM board
