WITH entries AS (
    SELECT opportunity_id, stage, min(edit_ts) AS entered_ts
    FROM arrivals SEMI JOIN rated USING (stage) GROUP BY ALL
)
SELECT entries.*, edit_ts AS converted_ts, new_value AS next_stage,
    CAST(date_diff('day', entered_ts, edit_ts) AS INT) AS days_to_convert
FROM entries
LEFT JOIN moves ON moves.opportunity_id = entries.opportunity_id AND old_value = stage
    AND new_ordinal > old_ordinal AND edit_ts >= entered_ts
WINDOW pair AS (PARTITION BY entries.opportunity_id, stage ORDER BY edit_ts, event_seq)
QUALIFY row_number() OVER pair = 1
