WITH marked AS (
    SELECT *, edit_ts >= lag(edit_ts) OVER deal + INTERVAL 10 MINUTE AS after_pause
    FROM numbered_moves WINDOW deal AS (PARTITION BY opportunity_id ORDER BY move_no)
),
grouped AS (
    SELECT *, count(*) FILTER (after_pause) OVER deal AS burst
    FROM marked WINDOW deal AS (PARTITION BY opportunity_id ORDER BY move_no)
)
SELECT opportunity_id, min(edit_ts) AS start_ts, max(edit_ts) AS end_ts, count(*) AS n_moves
FROM grouped GROUP BY opportunity_id, burst HAVING n_moves >= 2
