SELECT [2, 3, 4, 1][quarter(edit_ts)] AS fiscal_quarter, count(DISTINCT event_seq) AS n_events,
    count(DISTINCT opportunity_id) AS n_deals
FROM tracked GROUP BY ALL
