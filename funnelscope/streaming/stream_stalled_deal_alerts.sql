SELECT event_seq, opportunity_id, stage, edit_ts AS entered_ts,
    edit_ts + INTERVAL 90 DAY AS due_ts,
    lead(edit_ts) OVER (PARTITION BY opportunity_id ORDER BY arrival_no) AS resolved_ts
FROM arrivals
QUALIFY status = 'open' AND due_ts <= (SELECT max(edit_ts) FROM field_history)
    AND (resolved_ts IS NULL OR resolved_ts > due_ts)
