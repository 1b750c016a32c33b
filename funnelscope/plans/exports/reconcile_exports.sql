WITH exported AS (
    SELECT opportunity_id, CAST(edit_ts AS DATE) AS edit_date, old_value, new_value
    FROM export_records WHERE field_event = 'StageName'
),
logged AS (
    SELECT opportunity_id, CAST(edit_ts AS DATE) AS edit_date,
        nullif(old_value, '') AS old_value, nullif(new_value, '') AS new_value
    FROM field_history WHERE field_event = 'StageName'
)
SELECT *, 'export_only' AS side FROM (FROM exported EXCEPT FROM logged)
UNION ALL
SELECT *, 'database_only' FROM (FROM logged EXCEPT FROM exported) AS missed
WHERE EXISTS (
    FROM exported WHERE opportunity_id = missed.opportunity_id AND edit_date >= missed.edit_date
)
