WITH wins AS (
    SELECT DISTINCT to_date, stage, opportunity_id, true AS won
    FROM weekly_touches WHERE old_value = stage AND new_value = 'Closed Won'
)
SELECT stage, count(won) / greatest(count(opportunity_id), 1) AS win_rate,
    count(won) AS numerator, count(opportunity_id) AS denominator
FROM rated LEFT JOIN members USING (stage) LEFT JOIN wins USING (to_date, stage, opportunity_id)
GROUP BY ALL
