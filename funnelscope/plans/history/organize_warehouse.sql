SELECT CAST(date_trunc('month', edit_ts) AS DATE) AS edit_month,
    count(*) AS n_rows, count(DISTINCT opportunity_id) AS n_deals
FROM field_history GROUP BY ALL
