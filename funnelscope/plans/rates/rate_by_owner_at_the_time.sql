WITH credited AS (
    SELECT stage, opportunity_id, converted_ts,
        CASE
            WHEN bool_or(edit_ts <= first_touch_ts)
                THEN last(new_value ORDER BY edit_ts, event_seq) FILTER (edit_ts <= first_touch_ts)
            WHEN count(event_seq) > 0 THEN first(old_value ORDER BY edit_ts, event_seq)
            ELSE any_value(owner_id)
        END AS credited_id
    FROM members LEFT JOIN (FROM field_history WHERE field_event = 'Owner') USING (opportunity_id)
    GROUP BY stage, opportunity_id, converted_ts
)
SELECT credited_id AS owner_id, stage, count(converted_ts) / count(*) AS conversion_rate,
    count(converted_ts) AS numerator, count(*) AS denominator
FROM credited GROUP BY ALL
