SELECT fiscal_year, fiscal_period, count(DISTINCT event_seq) AS n_events,
    count(DISTINCT opportunity_id) AS n_deals
FROM clean_tracked GROUP BY ALL
