SELECT fiscal_period, field_event, count(DISTINCT event_seq) AS n_events,
    count(DISTINCT opportunity_id) AS n_deals,
    row_number() OVER (ORDER BY fiscal_period, field_event) AS position
FROM clean_tracked GROUP BY fiscal_period, field_event
