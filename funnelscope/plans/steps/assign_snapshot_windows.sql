SELECT event_seq, opportunity_id, edit_ts, first_to_date, last_to_date, n_snapshots
FROM tracked
JOIN (
    SELECT event_seq, min(to_date) AS first_to_date, max(to_date) AS last_to_date,
        CAST(count(DISTINCT to_date) AS INT) AS n_snapshots
    FROM tracked JOIN weeks ON edit_ts BETWEEN to_date - INTERVAL 12 MONTH AND to_date
    GROUP BY ALL
) USING (event_seq)
