SELECT opportunity_id, event_seq, edit_ts, field_event, old_value, new_value,
    count(*) OVER (PARTITION BY opportunity_id) AS n_events
FROM (SELECT DISTINCT * FROM tracked)
QUALIFY row_number() OVER (PARTITION BY opportunity_id ORDER BY edit_ts, event_seq) = 1
