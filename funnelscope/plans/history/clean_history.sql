SELECT event_seq, opportunity_id, edit_ts, field_event, event, old_value, new_value,
    CAST(edit_ts AS DATE) AS modified_date, CAST(year(edit_ts) AS INT) AS edit_year,
    CAST(month(edit_ts) AS INT) AS edit_month
FROM cleaned
