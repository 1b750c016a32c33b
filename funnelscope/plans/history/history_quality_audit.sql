SELECT CAST(date_trunc('month', edit_ts) AS DATE) AS edit_month,
    count(*) AS n_rows,
    count(DISTINCT event_seq) AS n_events,
    count(DISTINCT event_seq) FILTER (field_event IS NULL) AS n_no_field,
    count(DISTINCT event_seq) FILTER (loaded_ts > edit_ts + INTERVAL 24 HOUR) AS n_late,
    count(DISTINCT event_seq) FILTER (created_ts IS NULL) AS n_unknown_deal,
    count(DISTINCT event_seq) FILTER (created_ts IS NOT NULL AND owners.owner_id IS NULL)
        AS n_no_owner,
    count(DISTINCT event_seq) FILTER (edit_ts < created_ts) AS n_before_creation
FROM field_history LEFT JOIN opportunities USING (opportunity_id) LEFT JOIN owners USING (owner_id)
GROUP BY ALL
