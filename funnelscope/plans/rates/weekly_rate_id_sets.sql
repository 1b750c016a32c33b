WITH states AS (
    SELECT to_date, stage, opportunity_id,
        if(converted_ts IS NULL, 'unconverted', 'converted') AS state
    FROM weekly_members SEMI JOIN reported_deals USING (opportunity_id)
),
week_before AS (
    SELECT to_date + 7 AS to_date, stage, opportunity_id, state AS previous_state FROM states
)
SELECT to_date, stage, opportunity_id,
    coalesce(previous_state, 'out') AS previous_state, coalesce(state, 'out') AS state,
    conversion_rate, numerator, denominator
FROM states
FULL JOIN week_before USING (to_date, stage, opportunity_id)
JOIN weekly_rates USING (to_date, stage)
WHERE state IS DISTINCT FROM previous_state
