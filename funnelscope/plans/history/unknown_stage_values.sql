WITH sides AS (SELECT *, unnest([old_value, new_value]) AS raw_value FROM field_history)
SELECT raw_value, count(DISTINCT event_seq) AS n_events,
    count(DISTINCT opportunity_id) AS n_deals,
    (
        SELECT stage FROM spellings
        WHERE lower(spelling) = translate(trim(raw_value, ' ' || chr(160)),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    ) AS suggested_stage,
    coalesce(raw_value IN (SELECT raw_value FROM sides WHERE field_event = 'SDR Created By'), false)
        AS is_staff_name
FROM sides
WHERE field_event = 'StageName'
    AND raw_value NOT IN (SELECT spelling FROM spellings UNION FROM noise_values)
GROUP BY raw_value
