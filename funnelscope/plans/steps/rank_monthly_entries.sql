SELECT *, CAST(row_number() OVER busiest_first AS INT) AS position
FROM (
    SELECT CAST(year(edit_ts) AS INT) AS edit_year, CAST(month(edit_ts) AS INT) AS edit_month,
        stage, count(*) AS n_events, count(DISTINCT opportunity_id) AS n_deals
    FROM arrivals GROUP BY ALL
)
WINDOW busiest_first AS (PARTITION BY edit_year, edit_month ORDER BY n_events DESC, stage)
