WITH judged AS (
    SELECT *,
        stage IS NOT NULL AND coalesce(current_stage NOT IN (stage, former_name), true) AS updated
    FROM opportunities
    LEFT JOIN (
        SELECT opportunity_id, arg_max(stage, arrival_no) AS stage, max(edit_ts) AS edit_ts
        FROM arrivals GROUP BY ALL
    ) USING (opportunity_id)
    LEFT JOIN funnel_stages USING (stage)
)
SELECT opportunity_id, current_stage AS previous_stage,
    if(updated, stage, current_stage) AS current_stage,
    if(updated, greatest(last_modified_ts, edit_ts), last_modified_ts) AS last_modified_ts, updated
FROM judged
