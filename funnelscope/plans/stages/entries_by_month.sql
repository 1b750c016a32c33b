SELECT *, CAST(row_number() OVER busiest_first AS INT) AS position
FROM (
    SELECT CAST(year(edit_ts) AS INT) AS edit_year, CAST(month(edit_ts) AS INT) AS edit_month,
        new_value, count(DISTINCT event_seq) AS n_events
    FROM tracked WHERE new_value IS NOT NULL GROUP BY ALL
)
WINDOW busiest_first AS (PARTITION BY edit_year, edit_month ORDER BY n_events DESC, new_value)
