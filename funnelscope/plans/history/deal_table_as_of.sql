WITH days AS (
    SELECT CAST(DATE '2013-10-01' + INTERVAL (3 * n) MONTH AS DATE) AS as_of FROM range(13) AS q(n)
),
edited AS (
    SELECT as_of, opportunity_id, field_event,
        coalesce(
            last([new_value] ORDER BY edit_ts, event_seq) FILTER (edit_ts <= as_of),
            first([old_value] ORDER BY edit_ts, event_seq)) AS boxed
    FROM field_history, days
    WHERE field_event IN ('StageName', 'Owner', 'Amount', 'CloseDate')
    GROUP BY ALL
),
states AS (
    SELECT as_of, opportunity_id,
        coalesce(any_value(boxed) FILTER (field_event = 'StageName'), [current_stage])[1] AS named,
        coalesce(any_value(boxed) FILTER (field_event = 'Owner'), [owner_id])[1] AS owned_by,
        (any_value(boxed) FILTER (field_event = 'Amount'))[1] AS amount,
        (any_value(boxed) FILTER (field_event = 'CloseDate'))[1] AS close_date
    FROM (FROM opportunities JOIN days ON created_ts <= as_of)
    LEFT JOIN edited USING (as_of, opportunity_id)
    GROUP BY as_of, opportunity_id, current_stage, owner_id
)
SELECT as_of, opportunity_id, coalesce(stage, named) AS stage, owned_by AS owner_id, amount,
    close_date
FROM states LEFT JOIN spellings ON spelling = named
