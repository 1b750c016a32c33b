SELECT CAST(edit_ts AS DATE) AS modified_date, count(DISTINCT event_seq) AS n_events,
    count(DISTINCT opportunity_id) AS n_deals
FROM tracked GROUP BY ALL
