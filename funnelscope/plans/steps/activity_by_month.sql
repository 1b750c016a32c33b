SELECT CAST(year(edit_ts) AS INT) AS edit_year, CAST(month(edit_ts) AS INT) AS edit_month,
    count(DISTINCT event_seq) AS n_events, count(DISTINCT opportunity_id) AS n_deals
FROM tracked GROUP BY ALL
