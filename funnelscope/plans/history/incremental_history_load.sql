SELECT if(loaded_ts < DATE '2016-07-01', 'initial', strftime(loaded_ts, '%Y-%m')) AS batch,
    CAST(date_trunc('month', edit_ts) AS DATE) AS edit_month,
    count(DISTINCT event_seq) AS n_events, count(DISTINCT opportunity_id) AS n_deals,
    max(loaded_ts) AS last_loaded_ts
FROM field_history GROUP BY ALL
