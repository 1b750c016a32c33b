WITH logged AS (
    SELECT DISTINCT c.*, account_country
    FROM clean_tracked AS c LEFT JOIN opportunities USING (opportunity_id)
)
SELECT event_seq, 0 AS step, opportunity_id, edit_ts, event, field_event, old_value, new_value,
    NULL AS days_in_stage, account_country
FROM logged
UNION ALL
SELECT event_seq, next.ordinal - old_ordinal, opportunity_id, edit_ts, 'skipped', 'stage_skipped',
    passed.stage, next.stage, 0, account_country
FROM logged
JOIN funnel_stages AS passed ON passed.ordinal >= old_ordinal AND passed.ordinal < new_ordinal
JOIN funnel_stages AS next ON next.ordinal = passed.ordinal + 1
WHERE old_ordinal >= 1 AND new_ordinal > old_ordinal + 1
